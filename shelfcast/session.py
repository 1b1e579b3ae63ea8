"""Where jobs put what they materialise, and how they cut lineage.

Intermediate and output tables go under the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster), so they survive
the loss of any executor.  Each run writes to a fresh, uniquely named sub-folder
and never touches paths it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for materialised tables.

    The session's checkpoint folder is used as configured.  Only a local-mode
    session without one gets a fresh temporary folder, since a machine-local
    folder is useless to a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs")
        configured = tempfile.mkdtemp(prefix="shelfcast-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for a table called ``name``."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a fresh path and return the table read back.

    Reading back cuts the lineage: later stages restart from the stored files
    instead of recomputing from the raw input when a task is retried.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as a Parquet table bucketed by ``key`` and return the table.

    The table lives under the work folder and is registered in the session
    catalog only to keep its bucketing: scans of it report hash partitioning by
    ``key``, so later stages keyed by it (joins, windows, aggregates) need no
    shuffle.  The data is first hash-partitioned the same way (a no-op when it
    already is), so each task writes exactly one bucket file.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    table = f"{name}_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.format("parquet").mode("errorifexists")
     .option("path", path).bucketBy(buckets, key).saveAsTable(table))
    return spark.table(table)


def shuffle_partitions(spark: SparkSession, override: int | None = None) -> int:
    if override:
        return int(override)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
