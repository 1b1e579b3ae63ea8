"""The dense (month, shop, item) panel skeleton and zero filling.

Every item row is joined to the shops, chunk by chunk, and expanded with the
month counter.  The item keys come from the monthly
aggregate after it has been hash-partitioned by item.  The pairs of shop
and item are hash-partitioned by item once, before their months are filled in, so
the far more numerous dense rows never cross the network, and every later window
keyed by item (or by shop and item) uses the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import MAX_BROADCAST_ROWS
from shelfcast.session import shuffle_partitions, write_table

SHOP_CHUNKS = 16
# Shops that one chunk holds where there are too many to broadcast.
SHOPS_PER_CHUNK = 1000


def pair_grid(sparse_by_item: DataFrame, shop: str = "shop_id", item: str = "item_id",
              max_broadcast_shops: int = MAX_BROADCAST_ROWS,
              shops_per_chunk: int = SHOPS_PER_CHUNK) -> DataFrame:
    """Every shop x every item of ``sparse_by_item``.

    Shops are spread over chunks, and every item meets every chunk.  Up to ``max_broadcast_shops`` shops
    are broadcast, in ``SHOP_CHUNKS`` chunks; with ``sparse_by_item`` hash-partitioned by ``item`` the grid
    then inherits that partitioning.  More shops are joined by a shuffle.  Their chunks hold about
    ``shops_per_chunk`` each, and items are divided as well, so the join has many keys and none of them
    grows with the number of shops or items.  The shops are stored once, so counting them does not run the
    input again.
    """
    shops = write_table(sparse_by_item.select(shop).distinct(), "panel_shops")
    items = sparse_by_item.select(item).distinct()
    count = shops.count()

    def spread(chunks: int):
        return (shops.withColumn("chunk", F.pmod(F.xxhash64(shop), F.lit(chunks)).cast("int")),
                items.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))

    if count <= max_broadcast_shops:
        shops, items = spread(SHOP_CHUNKS)
        pairs = items.join(F.broadcast(shops), "chunk")
    else:
        shops, items = spread(-(-count // shops_per_chunk))
        parts = shuffle_partitions(shops.sparkSession)
        pairs = (items.withColumn("part", F.pmod(F.xxhash64(item), F.lit(parts)).cast("int"))
                 .join(shops.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))),
                       ["chunk", "part"]))
    return pairs.select(shop, item)


def key_grid(sparse_by_item: DataFrame, n_blocks: int, block: str = "date_block_num",
             shop: str = "shop_id", item: str = "item_id",
             max_broadcast_shops: int = MAX_BROADCAST_ROWS,
             shops_per_chunk: int = SHOPS_PER_CHUNK) -> DataFrame:
    """Every block 0..n_blocks-1 x every shop x every item of ``sparse_by_item``."""
    pairs = pair_grid(sparse_by_item, shop, item, max_broadcast_shops, shops_per_chunk)
    return pairs.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias(block), shop, item)


def densify_pairs(sparse_by_item: DataFrame, pairs: DataFrame, n_blocks: int, values: Sequence[str],
                  partitions: int, block: str = "date_block_num", shop: str = "shop_id",
                  item: str = "item_id") -> DataFrame:
    """A row for every block 0..n_blocks-1 of each pair: the sum of its sparse rows there, or zeros.

    The blocks of all sparse rows lie in that range, and their pairs are among ``pairs``.  A pair gathers
    its sparse rows, at most one per block, in a partition chosen by item, and its empty blocks are only
    made there.
    """
    types = {v: sparse_by_item.schema[v].dataType for v in values}
    block_type = sparse_by_item.schema[block].dataType
    zeros = [F.lit(0).cast(types[v]).alias(v) for v in values]
    sums = sparse_by_item.groupBy(block, shop, item).agg(*[
        F.sum(F.coalesce(F.col(v), F.lit(0).cast(types[v]))).cast(types[v]).alias(v) for v in values])
    sold = sums.select(shop, item, F.struct(block, *values).alias("sold"))
    gathered = (pairs.select(shop, item, F.lit(None).cast(sold.schema["sold"].dataType).alias("sold"))
                .unionByName(sold).repartition(partitions, item)
                .groupBy(shop, item).agg(F.collect_list("sold").alias("sold")))
    every_block = F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast(f"array<{block_type.simpleString()}>")
    empty = F.transform(F.array_except(every_block, F.col("sold")[block]),
                        lambda at: F.struct(at.alias(block), *zeros))
    return (gathered.select(shop, item, F.inline(F.concat("sold", empty)))
            .select(block, shop, item, *values))


def densify_by_join(sparse_by_item: DataFrame, grid: DataFrame, keys: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """The same result as :func:`densify_pairs`, written as a left join of the grid to the sparse rows.

    Both inputs are hash-partitioned by the item into the same number of
    parts.  When the session allows joins co-partitioned on a subset of their
    keys (``spark.sql.requireAllClusterKeysForCoPartition=false``), the join
    and every later window keyed by item run inside those partitions, so the
    dense rows never cross the network.
    """
    types = {v: sparse_by_item.schema[v].dataType for v in values}
    joined = grid.select(*keys).join(sparse_by_item.select(*keys, *values), list(keys), "left")
    return joined.select(*keys, *[F.coalesce(F.col(v), F.lit(0).cast(types[v])).alias(v)
                                  for v in values])

