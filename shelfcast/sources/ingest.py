"""Typed daily sales and the quarantine of records whose sale day cannot be read.

Every input row lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import parse_sale_date

SALES_VALUE_COLUMNS = ["date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day",
                       "loaded_at"]


def _with_parsed(sales: DataFrame) -> DataFrame:
    return sales.withColumn("_parsed", parse_sale_date("date"))


def typed_daily_sales(sales: DataFrame) -> DataFrame:
    """Rows whose ``date`` is a real day written dd.mm.yyyy, with the day parsed."""
    parsed = _with_parsed(sales)
    return (parsed.where(F.col("_parsed").isNotNull())
            .select(F.col("_parsed").alias("date"), *SALES_VALUE_COLUMNS))


def rejected_daily_sales(sales: DataFrame) -> DataFrame:
    """Rows whose ``date`` cannot be read, with the raw text and the reason 'date'."""
    parsed = _with_parsed(sales)
    return (parsed.where(F.col("_parsed").isNull())
            .select(F.col("date").alias("raw_date"), *SALES_VALUE_COLUMNS,
                    F.lit("date").alias("reason")))
