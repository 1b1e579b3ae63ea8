"""Target-mean encodings fitted on training rows only.

The encoding of a key is the plain mean of the label over the training rows
with that key (no smoothing; a training row's own label is included).  Rows
outside the fitting set never contribute, and keys unseen in training give null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.lookups import broadcast_if_within

# Name of each encoding and the key columns it averages over.
DEFAULT_ENCODINGS: dict[str, tuple[str, ...]] = {
    "shop_mean": ("shop_id",),
    "item_mean": ("item_id",),
    "shop_item_mean": ("shop_id", "item_id"),
    "year_mean": ("year",),
    "month_mean": ("month",),
}


def fit_target_means(train: DataFrame, label: str,
                     encodings: Mapping[str, Sequence[str]] = DEFAULT_ENCODINGS) -> DataFrame:
    """All encodings in one pass (grouping sets) as a long table.

    Columns: ``encoding``, every key column (null where not part of that
    encoding's key), ``value`` (mean label) and ``row_count``.
    """
    key_cols: list[str] = []
    for keys in encodings.values():
        for k in keys:
            if k not in key_cols:
                key_cols.append(k)
    n = len(key_cols)
    grouped = (train.groupingSets([list(keys) for keys in encodings.values()], *key_cols)
               .agg(F.avg(label).alias("value"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.grouping_id().alias("_gid")))
    name = None
    for enc, keys in encodings.items():
        gid = sum(1 << (n - 1 - i) for i, k in enumerate(key_cols) if k not in keys)
        cond = F.col("_gid") == gid
        name = F.when(cond, F.lit(enc)) if name is None else name.when(cond, F.lit(enc))
    return grouped.select(name.alias("encoding"), *key_cols, "value",
                          F.col("row_count").cast("bigint").alias("row_count"))


def attach_target_means(rows: DataFrame, is_fit: Column, label: str,
                        encodings: Mapping[str, Sequence[str]] = DEFAULT_ENCODINGS,
                        partition_key: str = "item_id") -> DataFrame:
    """Add one column per encoding, fitted on the rows where ``is_fit`` holds.

    Encodings whose key contains ``partition_key`` are window averages over the
    key of the fitting rows' labels: with the data partitioned by that key they
    need no join and no shuffle, and each window holds one item's rows only.
    The longest key comes first and begins with ``partition_key``, so the rows
    are sorted once for all of them.
    The others are keyed by small dimensions (shop, year, month); their
    aggregates are broadcast once their size has been checked.
    """
    fit_label = F.when(is_fit, F.col(label))
    out = rows
    for enc, keys in sorted(encodings.items(), key=lambda e: -len(e[1])):
        if partition_key in keys:
            others = [k for k in keys if k != partition_key]
            out = out.withColumn(enc, F.avg(fit_label).over(Window.partitionBy(partition_key, *others)))
        else:
            means = rows.where(is_fit).groupBy(*keys).agg(F.avg(label).alias(enc))
            out = out.join(broadcast_if_within(means), list(keys), "left")
    return out.select(*rows.columns, *encodings)
