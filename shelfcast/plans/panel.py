"""From daily sales to the gap-free monthly panel.

Plan shape (one lazy DataFrame):

1. aggregate per (month, shop, item) with partial aggregation, so a hot item or
   shop is collapsed map-side before anything is shuffled;
2. keep the groups of requested shops and of requested items, each key on its
   own.  These are filters on group keys, so applying them to the aggregate
   keeps the same groups while joining far fewer rows;
3. look up each aggregated item's category in the catalog (an inner join on the
   small aggregate drops items missing from the catalog);
4. hash-partition the sparse monthly rows by item once;
5. generate the grid of every month x shop x item inside those partitions and
   zero-fill it.  When the session allows co-partitioning on a subset of the
   join keys (``spark.sql.requireAllClusterKeysForCoPartition=false``), this is
   a left join of grid and sparse rows inside the item partitions, and the
   dense rows never cross the network.  Otherwise the pairs of shop and item
   and the sparse rows are hash-partitioned by item once, and the empty months are
   made after that, in the partitions that every later window uses;
6. add the calendar fields.

The category is a function of the item (catalog ids are unique), so grouping by
(month, shop, item) before the lookup gives the same groups as grouping by
(month, shop, category, item) after it, on far fewer rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, ForecastConfig
from shelfcast.functions.columns import add_calendar
from shelfcast.operators.grid import densify_by_join, densify_pairs, key_grid, pair_grid
from shelfcast.operators.lookups import restrict_to_requests
from shelfcast.session import shuffle_partitions

REQUESTED_SALES_COLUMNS = ["date", "date_block_num", "shop_id", "item_category_id", "item_id",
                           "item_price", "item_cnt_day"]
MONTHLY_KEYS = ["date_block_num", "shop_id", "item_category_id", "item_id"]
MONTHLY_VALUES = ["item_price", "mean_item_price", "item_cnt", "mean_item_cnt", "transactions"]
MONTHLY_COLUMNS = MONTHLY_KEYS + MONTHLY_VALUES
PANEL_KEYS = ["date_block_num", "shop_id", "item_id"]
PANEL_VALUES = ["item_category_id"] + MONTHLY_VALUES
PANEL_COLUMNS = PANEL_KEYS + PANEL_VALUES + ["year", "month"]
PARTITION_ROWS = 1_000_000


def requested_sales(sales: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """Daily sales of requested shops and requested items, with the item's category.

    Seven columns; the category is null for an item missing from the catalog.
    """
    kept = restrict_to_requests(sales, requests)
    with_category = kept.join(items.select("item_id", "item_category_id"), "item_id", "left")
    return with_category.select(*REQUESTED_SALES_COLUMNS)


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Per (month, shop, item) of all sales: summed and mean price, summed and mean units, row count."""
    return sales.groupBy("date_block_num", "shop_id", "item_id").agg(
        F.coalesce(F.sum("item_price"), F.lit(0.0)).alias("item_price"),
        F.avg("item_price").alias("mean_item_price"),
        F.sum("item_cnt_day").cast("bigint").alias("item_cnt"),
        F.avg("item_cnt_day").alias("mean_item_cnt"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
    )


def requested_totals(totals: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """The monthly totals of requested shops and requested items that are in the catalog, with their category."""
    kept = restrict_to_requests(totals, requests)
    categorised = kept.join(items.select("item_id", "item_category_id"), "item_id", "inner")
    return categorised.select(*MONTHLY_COLUMNS)


def monthly_sales(sales: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """Per (month, shop, category, item): summed and mean price, summed and mean units, row count.

    ``item_price`` is the sum of the daily prices (0 when all are missing), not
    revenue; ``mean_item_price`` is their unweighted mean.  Sales of items
    missing from the catalog are left out.
    """
    # The request restriction tests group keys only, so it is applied to the
    # aggregate: the same groups survive, and only partially aggregated rows,
    # never raw records, are shuffled when the requested items are too many
    # to broadcast.
    return requested_totals(monthly_totals(sales), items, requests)


def monthly_by_item(monthly: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """The monthly rows, hash-partitioned by item.

    An explicit partition count is never coalesced by adaptive execution, so
    the dense grid built on these partitions keeps its parallelism.
    """
    spark = monthly.sparkSession
    n = shuffle_partitions(spark, config.panel_partitions)
    return monthly.repartition(n, "item_id")


def sized_for(requests: DataFrame, config: ForecastConfig, rows: int = PARTITION_ROWS) -> ForecastConfig:
    """``config`` with enough panel partitions to hold about ``rows`` dense rows each, at least the session's number.

    Every requested shop may meet every requested item, so the panel can grow faster than the sales.  A
    partition that is sorted in memory leaves nothing on disk.  A number set in ``config`` stays.
    """
    if config.panel_partitions:
        return config
    shops, items = requests.agg(F.count_distinct("shop_id"), F.count_distinct("item_id")).first()
    return replace(config, panel_partitions=max(shuffle_partitions(requests.sparkSession),
                                                -(-config.n_blocks * shops * items // rows)))


def panel_key_grid(monthly: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Every month x every shop x every item of the monthly aggregate."""
    by_item = monthly_by_item(monthly, config)
    return key_grid(by_item, config.n_blocks)


def co_partitioned_by_item(spark: SparkSession) -> bool:
    """Whether the session lets a join on (month, shop, item) reuse a partitioning by item alone.

    Each item holds at most months x shops panel rows, so partitioning the
    panel by item alone cannot create a partition larger than that bound.
    """
    return spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition", "true") == "false"


def build_panel(monthly: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Dense panel: one row per grid key, zero-filled, with ``year`` and ``month``.

    Empty months get 0 in every value, the category included.  A shop or item
    that sold only outside the panel's months has rows too, all of them empty.
    The result is hash-partitioned by item.
    """
    spark = monthly.sparkSession
    by_item = monthly_by_item(monthly, config)
    within = by_item.where(F.col("date_block_num").between(0, config.last_block))
    if co_partitioned_by_item(spark):
        dense = densify_by_join(within, key_grid(by_item, config.n_blocks), PANEL_KEYS, PANEL_VALUES)
    else:
        dense = densify_pairs(within, pair_grid(by_item), config.n_blocks, PANEL_VALUES,
                              shuffle_partitions(spark, config.panel_partitions))
    return add_calendar(dense, "date_block_num", config.base_year).select(*PANEL_COLUMNS)


def build_panel_from_tables(sales: DataFrame, items: DataFrame, requests: DataFrame,
                            config: ForecastConfig = DEFAULT) -> DataFrame:
    return build_panel(monthly_sales(sales, items, requests), config)
