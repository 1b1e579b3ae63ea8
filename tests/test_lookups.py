"""Lookups broadcast a small side only after checking its size, and fall back to a shuffle join."""

from pyspark.sql import functions as F
from shelfcast.operators.lookups import broadcast_if_within


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_within_bound_is_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumn("k", F.col("id") % 5)
        dim = spark.range(5).withColumnRenamed("id", "k")
        joined = facts.join(broadcast_if_within(dim, max_rows=5), "k")
        assert "BroadcastHashJoin" in _plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_over_bound_is_a_shuffle_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = spark.range(1000).withColumn("k", F.col("id") % 5)
        dim = spark.range(5).withColumnRenamed("id", "k")
        joined = facts.join(broadcast_if_within(dim, max_rows=4), "k")
        assert "BroadcastHashJoin" not in _plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
