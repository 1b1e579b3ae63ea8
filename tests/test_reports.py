"""Worked cases of the reports on shops, sales and requests, and of the wide shop grid.  All rows are made up."""

from pyspark.sql import functions as F

from shelfcast.operators import grid
from shelfcast.operators.grid import key_grid
from shelfcast.plans import matrices as mx

SALES = "date_block_num int, shop_id bigint, item_id bigint, item_cnt_day int"


def test_many_shops_meet_every_item_over_many_join_keys(spark, monkeypatch):
    sparse = spark.range(90).select((F.col("id") % 40).alias("shop_id"), F.col("id").alias("item_id"))
    stored = []
    monkeypatch.setattr(grid, "write_table", lambda df, name: stored.append(df.cache()) or stored[-1])
    small = key_grid(sparse, 2)
    wide = key_grid(sparse, 2, max_broadcast_shops=10, shops_per_chunk=8)
    assert wide.count() == small.count() == 2 * 40 * 90 and wide.exceptAll(small).count() == 0
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "chunk" in plan and "part" in plan
    assert -(-40 // 8) * int(spark.conf.get("spark.sql.shuffle.partitions")) > grid.SHOP_CHUNKS


def test_validation_rows_take_the_shop_s_median_for_a_missing_encoding(spark):
    """From features to the filled matrix: items 8 and 9 first sell after the training months."""
    rows = [(b, shop, item, float(item), b % 12, 2013 + b // 12, units) for b, item, units in
            [(3, 1, 1), (4, 2, 5), (5, 3, 9), (28, 1, 2), (28, 2, 2), (28, 3, 2), (29, 8, 4), (30, 9, 4)] for shop in (1, 2)]
    features = spark.createDataFrame(rows, "date_block_num int, shop_id bigint, item_id bigint, item_price double, month int,"
                                           "year int, item_cnt_month bigint")
    features = features.select("*", *[F.lit(1.0).alias(c) for c in mx.PREDICTORS
                                      if c not in features.columns and c not in mx.ENCODING_FEATURES])
    filled = mx.validation_matrix(mx.labelled_history(features)).collect()
    means = {r.item_id: r.item_mean for r in filled if r.shop_id == 1}
    assert means == {1: 1.0, 2: 5.0, 3: 9.0, 8: 5.0, 9: 5.0}
