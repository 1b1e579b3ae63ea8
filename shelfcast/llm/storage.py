"""Paths of the tables and small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def running_start(parts: DataFrame, part: str, order: str, size: str) -> DataFrame:
    """For one small row per part, the total ``size`` of all parts before it, as ``part_start``."""
    from pyspark.sql import Window

    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(part, F.coalesce(F.sum(size).over(before), F.lit(0)).alias("part_start"))


def identified(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text): ``version`` is a hash of the text and tells reused ids apart; a null
    text is an empty one."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("version"), text.alias("text"))


def keep_versions(docs: DataFrame, versions: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose id and text are among ``versions`` (doc_id, version), or with
    ``left_anti`` those that are not; a null id equals another."""
    some = versions.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    version = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(some, docs["doc_id"].cast("bigint").eqNullSafe(some["_id"]) & (version == some["_version"]), how)
