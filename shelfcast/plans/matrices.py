"""From the feature table to the training, validation and scoring matrices.

* Rows of months 0-2 are warm-up and discarded; 3-27 train, 28-32 validate,
  33 is the holdout.  The split is taken after every window ran on the full
  history.
* Five target means are fitted on labelled training rows only and attached to
  training and validation rows; keys unseen in training stay null.
* Validation nulls are filled with the shop's median over the validation rows.
* Each request takes the features of its pair's latest labelled row (month 32
  at the latest), is stamped with the last history month's calendar, and its
  nulls are filled by shop medians over the scoring rows, then column means.

Labelled history is hash-partitioned by item once; the latest-row window, the
item and pair encodings all run inside those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, ForecastConfig
from shelfcast.operators.encoding import DEFAULT_ENCODINGS, attach_target_means, fit_target_means
from shelfcast.operators.impute import fill_group_median, fill_mean
from shelfcast.operators.lookups import flag_membership
from shelfcast.operators.windows import latest_per_key
from shelfcast.plans.features import (BLOCK, FEATURE_COLUMNS, LABEL, LAG_FEATURES,
                                      PRICE_FEATURES, ROLLING_FEATURES)
from shelfcast.session import shuffle_partitions

ENCODING_FEATURES = list(DEFAULT_ENCODINGS)
# The 27 predictors, in matrix order.
PREDICTORS = (["shop_id", "item_id", "item_price", "mean_item_price", "item_cnt", "mean_item_cnt",
               "transactions", "year", "month"]
              + PRICE_FEATURES + ROLLING_FEATURES + LAG_FEATURES + ENCODING_FEATURES)
ID_PREDICTORS = {"shop_id": "bigint", "item_id": "bigint", "year": "int", "month": "int"}
# Predictors copied from a pair's history row onto its scoring rows.
CARRIED_PREDICTORS = [p for p in PREDICTORS if p not in ID_PREDICTORS]
MATRIX_COLUMNS = [BLOCK] + PREDICTORS + [LABEL]
SCORING_COLUMNS = ["id"] + PREDICTORS
SCORING_FRAME_COLUMNS = ["id", "source_block"] + PREDICTORS


def _predictor(name: str):
    return F.col(name).cast(ID_PREDICTORS.get(name, "double")).alias(name)


def split_name(config: ForecastConfig = DEFAULT):
    """'train', 'validation' or 'holdout' from the month counter; null for warm-up months."""
    b = F.col(BLOCK)
    t0, t1 = config.train_blocks
    v0, v1 = config.validation_blocks
    return (F.when(b.between(t0, t1), F.lit("train"))
            .when(b.between(v0, v1), F.lit("validation"))
            .when(b == config.holdout_block, F.lit("holdout")))


def time_split(features: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Feature rows with their ``split``; warm-up months are dropped."""
    return features.withColumn("split", split_name(config)).where(F.col("split").isNotNull())


def training_rows(features: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    t0, t1 = config.train_blocks
    return features.where(F.col(BLOCK).between(t0, t1) & F.col(LABEL).isNotNull())


def target_mean_encodings(features: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """The five encodings fitted on labelled training rows, as one long table."""
    return fit_target_means(training_rows(features, config), LABEL, DEFAULT_ENCODINGS)


def labelled_history(features: DataFrame, config: ForecastConfig = DEFAULT,
                     repartition: bool = False) -> DataFrame:
    """Labelled training and validation rows with their split and training-fitted encodings.

    Set ``repartition`` when ``features`` was read back from storage and has
    lost its partitioning by item.
    """
    t0, _ = config.train_blocks
    _, v1 = config.validation_blocks
    rows = features.where(F.col(BLOCK).between(t0, v1) & F.col(LABEL).isNotNull())
    if repartition:
        n = shuffle_partitions(rows.sparkSession, config.panel_partitions)
        rows = rows.repartition(n, "item_id")
    rows = rows.withColumn("split", split_name(config))
    return attach_target_means(rows, F.col("split") == "train", LABEL, DEFAULT_ENCODINGS)


def _matrix(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(BLOCK), *[_predictor(p) for p in PREDICTORS],
                       F.col(LABEL).cast("bigint").alias(LABEL))


def training_matrix(history: DataFrame) -> DataFrame:
    """Training rows: month, 27 predictors and label.  Their encodings are never null."""
    return _matrix(history.where(F.col("split") == "train"))


def validation_rows(history: DataFrame) -> DataFrame:
    """Validation rows as matrix columns, before any filling."""
    return _matrix(history.where(F.col("split") == "validation"))


def fill_validation(rows: DataFrame) -> DataFrame:
    """Fill missing encodings of validation rows with the shop's median.

    Only encodings can be missing here (feature columns never are), so only
    they are imputed; a shop without any value keeps its nulls.
    """
    return fill_group_median(rows, "shop_id", ENCODING_FEATURES).select(*MATRIX_COLUMNS)


def validation_matrix(history: DataFrame) -> DataFrame:
    """Validation rows with missing encodings filled by the shop's median."""
    return fill_validation(validation_rows(history))


def latest_history(history: DataFrame) -> DataFrame:
    """Each pair's most recent labelled training or validation row."""
    return latest_per_key(history, ["item_id", "shop_id"], BLOCK)


def latest_pairs(features: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """The pairs that have a latest history row."""
    t0, _ = config.train_blocks
    _, v1 = config.validation_blocks
    rows = features.where(F.col(BLOCK).between(t0, v1) & F.col(LABEL).isNotNull())
    return rows.select("shop_id", "item_id").distinct()


def scoring_frame(requests: DataFrame, latest: DataFrame,
                  config: ForecastConfig = DEFAULT) -> DataFrame:
    """One row per request with its pair's latest history features, before any filling.

    Rows carry the calendar of the last history month, although their features
    are at least one month older.
    """
    source = latest.select(
        "shop_id", "item_id", F.col(BLOCK).alias("source_block"),
        *[F.col(p).cast("double").alias(p) for p in CARRIED_PREDICTORS])
    joined = requests.select("id", "shop_id", "item_id").join(source, ["shop_id", "item_id"], "left")
    stamped = joined.withColumns({
        "year": F.lit(config.forecast_year).cast("int"),
        "month": F.lit(config.forecast_month).cast("int"),
    })
    return stamped.select(
        F.col("id"), F.col("source_block"),
        *[F.col(p).cast(ID_PREDICTORS.get(p, "double")).alias(p) for p in PREDICTORS])


def scoring_shop_median_fill(frame: DataFrame) -> DataFrame:
    """Scoring frame with nulls filled by the median of the same shop's scoring rows."""
    filled = fill_group_median(frame.select(*SCORING_COLUMNS), "shop_id", CARRIED_PREDICTORS)
    return filled.select(*SCORING_COLUMNS)


def scoring_matrix(frame: DataFrame) -> DataFrame:
    """Shop-median fill, then the column mean over all rows for what is still missing."""
    return fill_mean(scoring_shop_median_fill(frame), CARRIED_PREDICTORS).select(*SCORING_COLUMNS)


def holdout_features(features: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    return features.where(F.col(BLOCK) == config.holdout_block).select(*FEATURE_COLUMNS)


def cold_start_requests(requests: DataFrame, latest: DataFrame, panel: DataFrame) -> DataFrame:
    """Requests whose pair has no labelled history, and whether shop and item are in the panel.

    ``panel`` may be any table with the panel's shops and items.
    """
    cold = requests.select("id", "shop_id", "item_id").join(
        latest.select("shop_id", "item_id"), ["shop_id", "item_id"], "left_anti")
    with_shop = flag_membership(cold, panel, "shop_id", "shop_in_panel", bounded=True)
    with_item = flag_membership(with_shop, panel, "item_id", "item_in_panel")
    return with_item.select("id", "shop_id", "item_id", "shop_in_panel", "item_in_panel")
