"""Distribution summaries of a panel: demand profiles, box summaries, joint bins, correlations.

These are the tables behind exploratory charts.  Each is a handful of
aggregates with partial (map-side) aggregation, so hot groups such as the
zero-filled category collapse before the shuffle.  Scalars shared by every row
(quartiles, axis ranges) are computed once as scalar subqueries instead of being
collected to the driver or cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def demand_profile(panel: DataFrame, key: str, value: str = "item_cnt",
                   prefix: str = "item_cnt") -> DataFrame:
    """Mean and total of ``value`` per distinct ``key``."""
    return (panel.groupBy(key)
            .agg(F.avg(value).alias(f"{prefix}_mean"),
                 F.sum(value).cast("bigint").alias(f"{prefix}_sum")))


def demand_profile_report(panel: DataFrame, keys: Sequence[str], value: str = "item_cnt",
                          prefix: str = "item_cnt") -> DataFrame:
    """Several one-key profiles in one pass (grouping sets), stacked as (dimension, value) rows."""
    keys = list(keys)
    grouped = (panel.select(*[F.col(k).cast("bigint").alias(k) for k in keys], value)
               .groupingSets([[k] for k in keys], *keys)
               .agg(F.avg(value).alias(f"{prefix}_mean"),
                    F.sum(value).cast("bigint").alias(f"{prefix}_sum"),
                    F.grouping_id().alias("_gid")))
    n = len(keys)
    dimension = None
    value_col = None
    for i, k in enumerate(keys):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        dimension = (F.when(cond, F.lit(k)) if dimension is None
                     else dimension.when(cond, F.lit(k)))
        value_col = (F.when(cond, F.col(k)) if value_col is None
                     else value_col.when(cond, F.col(k)))
    return grouped.select(dimension.alias("dimension"), value_col.alias("value"),
                          f"{prefix}_mean", f"{prefix}_sum")


def _box_from_quartiles(df: DataFrame, v: Column, quartiles: Column, whisker: float) -> DataFrame:
    q1, median, q3 = quartiles[0], quartiles[1], quartiles[2]
    iqr = q3 - q1
    low_fence = q1 - F.lit(whisker) * iqr
    high_fence = q3 + F.lit(whisker) * iqr
    summary = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.when(v >= low_fence, v)).alias("_low"),
        F.max(F.when(v <= high_fence, v)).alias("_high"),
        F.count_if((v < low_fence) | (v > high_fence)).alias("outlier_count"),
    )
    return summary.select(
        F.col("row_count").cast("bigint").alias("row_count"),
        q1.alias("q1"), median.alias("median"), q3.alias("q3"),
        F.least(F.col("_low"), q1).alias("lower_whisker"),
        F.greatest(F.col("_high"), q3).alias("upper_whisker"),
        F.col("outlier_count").cast("bigint").alias("outlier_count"),
    )


def box_summary(df: DataFrame, col: str, whisker: float = 1.5) -> DataFrame:
    """Exact box-plot summary: interpolated quartiles, whiskers and the outlier count.

    Quartiles use linear interpolation between the neighbours of position
    p(n - 1).  The upper whisker is the largest value within ``whisker`` IQRs
    above the third quartile, never below it; the lower one mirrors it.  The
    exact percentile aggregate keeps one counter per distinct value, which
    suits integer unit counts.
    """
    v = F.col(col).cast("double")
    quartiles = df.agg(F.percentile(v, [0.25, 0.5, 0.75]).alias("q")).scalar()
    return _box_from_quartiles(df, v, quartiles, whisker)


def approx_box_summary(df: DataFrame, col: str, whisker: float = 1.5,
                       accuracy: int = 10_000) -> DataFrame:
    """Box-plot summary with sketch-based quartiles.

    Each quartile is a value whose rank is within ``1 / accuracy`` of the row
    count from the exact position; memory is bounded by ``accuracy`` whatever
    the number of distinct values.  Whiskers and outliers are then exact for
    those quartiles.
    """
    v = F.col(col).cast("double")
    quartiles = df.agg(
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q")).scalar()
    return _box_from_quartiles(df, v, quartiles, whisker)


def _equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    raw = F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo)) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def joint_bins(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Joint and marginal counts of ``x`` against ``y`` in equal-width bins.

    Each axis is cut into ``bins`` bins between its minimum and maximum; the
    maximum falls into the last bin and a constant axis into bin 1.  Rows with
    both bins are cells; rows with one null bin are the other axis' margin.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    ranges = df.agg(F.struct(F.min(xv).alias("x_min"), F.max(xv).alias("x_max"),
                             F.min(yv).alias("y_min"), F.max(yv).alias("y_max"))
                    .alias("r")).scalar()
    binned = df.select(
        _equal_width_bin(xv, ranges["x_min"], ranges["x_max"], bins).alias("x_bin"),
        _equal_width_bin(yv, ranges["y_min"], ranges["y_max"], bins).alias("y_bin"),
    )
    counts = (binned.groupingSets([["x_bin", "y_bin"], ["x_bin"], ["y_bin"]], "x_bin", "y_bin")
              .agg(F.count(F.lit(1)).alias("row_count")))
    return counts.select(
        "x_bin", "y_bin", F.col("row_count").cast("bigint").alias("row_count"),
        ranges["x_min"].alias("x_min"), ranges["x_max"].alias("x_max"),
        ranges["y_min"].alias("y_min"), ranges["y_max"].alias("y_max"),
    )


def pairwise_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``measures``, in listed order.

    One pass computes all pairs; a pair involving a constant column gives null.
    """
    measures = list(measures)
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    cols = {m: F.col(m).cast("double") for m in measures}
    constant = {m: F.min(cols[m]) == F.max(cols[m]) for m in measures}
    # Spark's corr divides by zero for a constant column (an error under ANSI
    # mode), so the coefficient is built from the covariance and deviations.
    entries = [
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.when(constant[a] | constant[b], F.lit(None).cast("double"))
                 .otherwise(F.try_divide(F.covar_samp(cols[a], cols[b]),
                                         F.stddev_samp(cols[a]) * F.stddev_samp(cols[b])))
                 .alias("correlation"))
        for a, b in pairs
    ]
    return (df.agg(F.array(*entries).alias("pairs"))
            .select(F.inline("pairs")))
