"""How far the distributions of the same columns lie apart in two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import rounded
from shelfcast.operators.lookups import broadcast_if_within
from shelfcast.session import write_table

# Values that round to the same number here are equal; the shift keeps ordinary fractions away from the
# edges, where the last digit of a computation would decide.
DIGITS = 6
EDGE_SHIFT = 1.37e-7


def distribution_shift(first: DataFrame, second: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the largest gap between the two cumulative shares, and both means.

    Columns are told apart by ``column``.  Nulls are left out; where a table has no value, its mean and the
    distance are null.  Equal values are counted before they are ordered, and the order is cut into ranges
    whose totals are added up first, so that no task needs all values of a column.
    """
    def long(df: DataFrame, side: int) -> DataFrame:
        values = F.array(*[F.col(c).cast("double") for c in cols])
        return df.select(F.posexplode(values).alias("column", "value"), F.lit(side).alias("side"))

    def of_side(side: int) -> Column:
        return F.when(F.col("side") == side, F.col("value"))

    values = long(first, 0).unionByName(long(second, 1))
    counted = values.groupBy("column", rounded("value", DIGITS, EDGE_SHIFT).alias("at")).agg(*[
        f(of_side(side)).alias(f"{name}_{side}") for side in (0, 1) for f, name in ((F.count, "n"), (F.sum, "sum"))])
    ordered = write_table(counted.repartitionByRange("column", "at").withColumn("part", F.spark_partition_id()),
                          "counted-values")

    def before(side: int) -> Column:
        earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(f"n_{side}").over(earlier), F.lit(0)).alias(f"before_{side}")

    whole = Window.partitionBy("column")
    parts = ordered.groupBy("column", "part").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")).select(
        "column", "part", before(0), before(1), *[F.sum(f"n_{s}").over(whole).alias(f"all_{s}") for s in (0, 1)])

    def share(side: int) -> Column:
        inside = Window.partitionBy("column", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        return F.try_divide(F.col(f"before_{side}") + F.sum(f"n_{side}").over(inside), F.col(f"all_{side}"))

    gaps = ordered.join(broadcast_if_within(parts), ["column", "part"]).withColumn("gap", F.abs(share(0) - share(1)))
    return gaps.groupBy("column").agg(
        F.max("gap").alias("distance"),
        *[F.try_divide(F.sum(f"sum_{s}"), F.sum(f"n_{s}")).alias(f"{name}_mean")
          for s, name in ((0, "first"), (1, "second"))]
    ).withColumn("column", F.array(*map(F.lit, cols))[F.col("column")])
