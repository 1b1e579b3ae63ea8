"""Load the sales tables of record with their declared types, bound by column name.

Binding by name means the physical column order of the files never matters; a
cast to the declared type guards against a writer that widened or narrowed a
column.  Readers are lazy: Catalyst prunes the columns and pushes the filters of
each job into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of each table, in their documented order.
SALES_COLUMNS = {
    "date": "string",
    "date_block_num": "int",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "int",
    "loaded_at": "timestamp",
}
CATALOG_COLUMNS = {"item_id": "bigint", "item_name": "string", "item_category_id": "bigint"}
CATEGORY_COLUMNS = {"item_category_id": "bigint", "item_category_name": "string"}
SHOP_COLUMNS = {"shop_id": "bigint", "shop_name": "string"}
REQUEST_COLUMNS = {"id": "bigint", "shop_id": "bigint", "item_id": "bigint"}
DATED_REQUEST_COLUMNS = {"id": "bigint", "date_block_num": "int", "shop_id": "bigint", "item_id": "bigint"}

TABLE_COLUMNS = {
    "sales_train": SALES_COLUMNS,
    "item_catalog": CATALOG_COLUMNS,
    "item_categories": CATEGORY_COLUMNS,
    "shops": SHOP_COLUMNS,
    "forecast_requests": REQUEST_COLUMNS,
    "dated_requests": DATED_REQUEST_COLUMNS,
}


def bind_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in columns.items()])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of record (``<data_dir>/<name>.parquet``) with its declared types."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return bind_columns(raw, TABLE_COLUMNS[name])


@dataclass(frozen=True)
class SalesTables:
    """The five inputs of the forecasting preparation."""

    sales: DataFrame
    items: DataFrame
    categories: DataFrame
    shops: DataFrame
    requests: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> SalesTables:
    return SalesTables(
        sales=read_table(spark, data_dir, "sales_train"),
        items=read_table(spark, data_dir, "item_catalog"),
        categories=read_table(spark, data_dir, "item_categories"),
        shops=read_table(spark, data_dir, "shops"),
        requests=read_table(spark, data_dir, "forecast_requests"),
    )
