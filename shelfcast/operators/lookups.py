"""Id lookups and key restrictions.

Dimensions expected to stay small (shops, categories) are broadcast, but only
after their rows have been counted against a bound: a dimension that outgrew it
falls back to a shuffle join instead of being sent whole to every executor.
Broadcasting them matters for skew, because the fact side then never shuffles
by shop, whose largest key may hold a third of all records.  The item catalog
and the request list grow with the data, so their joins are left to the
optimizer and to adaptive execution, which broadcasts them only when their
measured size is small and otherwise splits skewed keys of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup table may have to be broadcast; beyond it, a shuffle join.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_within(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else ``df`` as is.

    The count reads at most ``max_rows + 1`` rows of ``df``.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def enrich_sales(sales: DataFrame, items: DataFrame, shops: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """Attach item name and category, shop name and category name by real ids.

    Every sales row is kept; a lookup without a match yields nulls.
    """
    item_attrs = items.select("item_id", "item_name", "item_category_id")
    return (sales
            .join(item_attrs, "item_id", "left")
            .join(broadcast_if_within(shops.select("shop_id", "shop_name")), "shop_id", "left")
            .join(broadcast_if_within(categories.select("item_category_id",
                                                        "item_category_name")),
                  "item_category_id", "left"))


def restrict_to_requests(df: DataFrame, requests: DataFrame,
                         keys: Iterable[str] = ("shop_id", "item_id"),
                         bounded_keys: Iterable[str] = ("shop_id",)) -> DataFrame:
    """Keep rows whose value of each key occurs among the requests, key by key.

    Keys are tested separately, so a (shop, item) pair that was never requested
    together is kept when both the shop and the item were requested.  Keys in
    ``bounded_keys`` come from a small dimension; their distinct values are
    broadcast when they are within the bound.
    """
    bounded = set(bounded_keys)
    out = df
    for key in keys:
        wanted = requests.select(key).distinct()
        if key in bounded:
            wanted = broadcast_if_within(wanted)
        out = out.join(wanted, key, "left_semi")
    return out


def flag_membership(df: DataFrame, keys_df: DataFrame, key: str, flag: str,
                    bounded: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs in ``keys_df[key]``.

    With ``bounded``, the distinct keys are broadcast when they are within the bound.
    """
    marks = keys_df.select(key).distinct().withColumn(flag, F.lit(True))
    if bounded:
        marks = broadcast_if_within(marks)
    return (df.join(marks, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
