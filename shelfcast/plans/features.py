"""From the monthly panel to the 25-column feature table.

The order of the steps fixes the values: outliers are removed, then each row
is labelled with the next surviving month, then months whose units net to zero
with a non-zero summed price are removed, and only then are the item price
range and the series windows computed.  The panel arrives hash-partitioned by
item, which satisfies every window here (all are keyed by the item plus other
columns), so the whole feature table needs no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, ForecastConfig
from shelfcast.functions.columns import infinite_unit_price, unit_price
from shelfcast.operators.windows import (key_extremes, lags_and_trend, next_period_label,
                                         rolling_stats, rolling_sum_median)
from shelfcast.plans.panel import PANEL_COLUMNS

BLOCK = "date_block_num"
UNITS = "item_cnt"
PRICE = "item_price"
LABEL = "item_cnt_month"
LABEL_BLOCK = "label_block"
# Keys of the series begin with the item, so that one sort of the rows serves the item's price range too.
PAIR_KEYS = ("item_id", "shop_id")
# Zero-filled months carry category 0, so a pair's selling and empty months
# form separate series under these keys.
SERIES_KEYS = ("item_id", "shop_id", "item_category_id")

PRICE_FEATURES = ["item_price_unit", "hist_min_item_price", "hist_max_item_price",
                  "price_increase", "price_decrease"]
ROLLING_FEATURES = ["item_cnt_min", "item_cnt_max", "item_cnt_mean", "item_cnt_std"]
LAG_FEATURES = ["item_cnt_shifted1", "item_cnt_shifted2", "item_cnt_shifted3", "item_trend"]
FEATURE_COLUMNS = PANEL_COLUMNS + [LABEL] + PRICE_FEATURES + ROLLING_FEATURES + LAG_FEATURES


def filter_outliers(panel: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Keep rows with units in [min_units, max_units] and summed price below the limit.

    Rows outside are removed, not clipped.
    """
    return panel.where(F.col(UNITS).between(config.min_units, config.max_units)
                       & (F.col(PRICE) < F.lit(config.price_below)))


def label_next_month(filtered: DataFrame) -> DataFrame:
    """``item_cnt_month``: units of the pair's next surviving row, null on its last."""
    return next_period_label(filtered, PAIR_KEYS, BLOCK, UNITS, LABEL)


def infinite_price_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows whose units net to zero while their summed price does not."""
    return labelled.where(infinite_unit_price(PRICE, UNITS))


def feature_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows minus those with an infinite unit price."""
    return labelled.where(~infinite_unit_price(PRICE, UNITS))


def add_price_features(rows: DataFrame) -> DataFrame:
    """Unit price, the item's summed-price range over all shops and months, and distances to it.

    The range spans every month of the item, later ones included, and zero-filled
    months count.
    """
    priced = rows.withColumn("item_price_unit", unit_price(PRICE, UNITS))
    ranged = key_extremes(priced, "item_id", PRICE, "hist_min_item_price", "hist_max_item_price")
    return ranged.withColumns({
        "price_increase": F.col(PRICE) - F.col("hist_min_item_price"),
        "price_decrease": F.col("hist_max_item_price") - F.col(PRICE),
    })


def add_history_features(rows: DataFrame, series_keys: Sequence[str] = SERIES_KEYS,
                         config: ForecastConfig = DEFAULT) -> DataFrame:
    """Rolling min/max/mean/std over the current and preceding rows, lags and trend."""
    rolled = rolling_stats(rows, series_keys, BLOCK, UNITS, rows=config.window_rows)
    return lags_and_trend(rolled, series_keys, BLOCK, UNITS, offsets=config.lags)


def add_rolling_sum_median(rows: DataFrame, series_keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return rolling_sum_median(rows, series_keys, BLOCK, UNITS)


def features_from_labelled(labelled: DataFrame, config: ForecastConfig = DEFAULT,
                           series_keys: Sequence[str] = SERIES_KEYS, keep: Sequence[str] = ()) -> DataFrame:
    """Feature table from filtered, labelled panel rows, followed by their columns ``keep``."""
    priced = add_price_features(feature_rows(labelled))
    return add_history_features(priced, series_keys, config).select(*FEATURE_COLUMNS, *keep)


def build_features(panel: DataFrame, config: ForecastConfig = DEFAULT,
                   series_keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The 25-column feature table; only ``item_cnt_month`` may be null."""
    labelled = label_next_month(filter_outliers(panel, config))
    return features_from_labelled(labelled, config, series_keys)


def features_with_label_month(panel: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """The feature table and ``label_block``, the month that the label was taken from."""
    labelled = label_next_month(filter_outliers(panel, config))
    dated = next_period_label(labelled, PAIR_KEYS, BLOCK, BLOCK, LABEL_BLOCK)
    return features_from_labelled(dated, config, keep=[LABEL_BLOCK])
