"""Header-row delimited text files: typed reads, inferred reads and writes.

Columns always bind by header name.  A schema given to Spark's CSV reader binds
by position, so typed reads read strings and cast by name instead; that keeps a
file with reordered columns correct.  Quotes inside quoted values are doubled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false"}
# A compressed file is read by a single task, so its rows are bounded.
WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header-row CSV as text, column by column."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)


def read_typed_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a header-row CSV and bind ``columns`` (name -> type) by header name."""
    raw = read_csv(spark, path)
    return raw.select([F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in columns.items()])


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header-row CSV with each column's type inferred from its values."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-row CSV (no row-index column) to a new folder, compressed with gzip."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, **WRITE_OPTIONS).csv(path)


def cast_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` by name and cast each to its type (whole-number doubles
    read back as integers are widened again)."""
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in columns.items()])
