"""Data-quality reports on the daily sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_items(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Per item id absent from the catalog: record count, unit sum, first and last block.

    Sales are aggregated per item first (partial aggregation collapses hot items),
    then the catalog removes known items with an anti join.
    """
    per_item = sales.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.sum("item_cnt_day").cast("bigint").alias("unit_sum"),
        F.min("date_block_num").alias("first_block"),
        F.max("date_block_num").alias("last_block"),
    )
    return per_item.join(items.select("item_id"), "item_id", "left_anti")


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Each distinct row occurring more than once, with its number of copies.

    Grouping treats two nulls as equal, so rows differing only by both having
    a missing value are copies.
    """
    return (df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
            .where(F.col(count_col) > 1))
