"""Per-series window operators.

All windows order by the month counter and count rows, not months: when a month
is missing from a series, the previous row is the previous month present.  The
partition keys are parameters, so the same operators serve the per-pair and the
per-(shop, category, item) series.  Callers partition the data by item first,
which satisfies every window keyed by a superset of the item and lets all of
them share one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import trend


def _spec(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def next_period_label(df: DataFrame, keys: Sequence[str], order: str, value: str,
                      out: str = "item_cnt_month") -> DataFrame:
    """``out`` is ``value`` of the next row of the same key; null on the last row."""
    return df.withColumn(out, F.lead(value, 1).over(_spec(keys, order)))


def rolling_stats(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  rows: int = 3, prefix: str = "item_cnt") -> DataFrame:
    """Min, max, mean and sample standard deviation over this row and ``rows - 1`` before it.

    One row suffices; the deviation of a one-row frame is 0.
    """
    frame = _spec(keys, order).rowsBetween(-(rows - 1), Window.currentRow)
    v = F.col(value).cast("double")
    return df.withColumns({
        f"{prefix}_min": F.min(v).over(frame),
        f"{prefix}_max": F.max(v).over(frame),
        f"{prefix}_mean": F.avg(v).over(frame),
        f"{prefix}_std": F.coalesce(F.stddev_samp(v).over(frame), F.lit(0.0)),
    })


def lags_and_trend(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   offsets: Sequence[int] = (1, 2, 3), prefix: str = "item_cnt_shifted",
                   trend_col: str = "item_trend") -> DataFrame:
    """``value`` one, two, three ... rows back (0 when absent) and the trend over them."""
    spec = _spec(keys, order)
    lag_cols = {f"{prefix}{k}": F.coalesce(F.lag(F.col(value).cast("double"), k).over(spec),
                                           F.lit(0.0))
                for k in offsets}
    out = df.withColumns(lag_cols)
    return out.withColumn(trend_col, trend(value, list(lag_cols)))


def _median_of(values: Sequence[Column]) -> Column:
    """Exact median of up to three values, where trailing ones may be null."""
    a, b, c = values
    two = (a + b) / 2.0
    three = a + b + c - F.greatest(a, b, c) - F.least(a, b, c)
    return F.when(b.isNull(), a).when(c.isNull(), two).otherwise(three)


def rolling_sum_median(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       prefix: str = "item_cnt") -> DataFrame:
    """Sum and exact median over this row and up to two rows before it.

    Spark's exact ``median`` cannot run over a sliding frame, and the frame
    holds at most three values, so the median is written from the values
    themselves: the middle one of three, or the mean of two.
    """
    spec = _spec(keys, order)
    frame = spec.rowsBetween(-2, Window.currentRow)
    v = F.col(value).cast("double")
    vals = [v, F.lag(v, 1).over(spec), F.lag(v, 2).over(spec)]
    return df.withColumns({
        f"{prefix}_sum": F.sum(v).over(frame),
        f"{prefix}_median": _median_of(vals),
    })


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key (the key's latest row).

    A row-number window instead of ``dropDuplicates``, which would keep an
    arbitrary row.  ``order`` is unique within a key in the panel.
    """
    spec = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_latest_rank", F.row_number().over(spec))
            .where(F.col("_latest_rank") == 1)
            .drop("_latest_rank"))


def key_extremes(df: DataFrame, key: str, value: str, min_col: str, max_col: str) -> DataFrame:
    """Put the minimum and maximum of ``value`` over all rows of ``key`` on each row."""
    whole = Window.partitionBy(key)
    v = F.col(value).cast("double")
    return df.withColumns({min_col: F.min(v).over(whole), max_col: F.max(v).over(whole)})
