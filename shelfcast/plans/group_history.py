"""Past demand of a row's item, shop and category as further predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import broadcast_if_within
from shelfcast.plans.features import BLOCK, UNITS
from shelfcast.session import write_table

GROUP_LAGS = (1, 2, 3, 12)
GROUPS = {"item": "item_id", "shop": "shop_id", "category": "item_category_id"}


def lagged_means(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and month, the mean units that the key's rows had 1, 2, 3 and 12 months before."""
    means = rows.groupBy(key, BLOCK).agg(F.avg(UNITS).alias("mean"))
    later = means.withColumn("lag", F.explode(F.array(*map(F.lit, GROUP_LAGS))))
    return later.groupBy(key, (F.col(BLOCK) + F.col("lag")).alias(BLOCK)).agg(*[
        F.max(F.when(F.col("lag") == k, F.col("mean"))).alias(f"{name}_lag{k}") for k in GROUP_LAGS])


def group_history_features(features: DataFrame, items: DataFrame) -> DataFrame:
    """Keys of every feature row with the lagged mean units of its item, its shop and its category.

    Lags count calendar months.  One is null where its month has no row of the group.  The category is the
    item's own in the catalog, since empty months carry none; without one, its lags are null.  ``features`` is
    read several times, so it should be a stored table, by item for the least shuffling.
    """
    out = rows = (features.select(BLOCK, "shop_id", "item_id", UNITS)
                  .join(items.select("item_id", "item_category_id"), "item_id", "left"))
    for name, key in GROUPS.items():
        lags = lagged_means(rows, key, name)
        if key != "item_id":
            lags = broadcast_if_within(write_table(lags, f"{name}_history"))
        out = out.join(lags, [key, BLOCK], "left")
    return out.select(BLOCK, "shop_id", "item_id", *[f"{name}_lag{k}" for name in GROUPS for k in GROUP_LAGS])
