"""Small hand-worked cases with known answers, built from rows made up for each test."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.config import ForecastConfig
from shelfcast.operators.encoding import attach_target_means
from shelfcast.operators.stats import box_summary, joint_bins, pairwise_correlations
from shelfcast.operators.grid import key_grid
from shelfcast.plans import features as feat
from shelfcast.plans import matrices as mx
from shelfcast.plans import panel as pn
from shelfcast.sources.ingest import rejected_daily_sales, typed_daily_sales

SALES_SCHEMA = ("date string, date_block_num int, shop_id bigint, item_id bigint, "
                "item_price double, item_cnt_day int, loaded_at timestamp")
LOADED = datetime.datetime(2013, 1, 2)


def sales_df(spark, rows):
    """rows: (block, shop, item, price, units); the sale day is the first of the month."""
    full = [(f"01.{(b % 12) + 1:02d}.{2013 + b // 12}", b, s, i, p, u, LOADED)
            for b, s, i, p, u in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def items_df(spark, rows):
    return spark.createDataFrame([(i, f"item {i}", c) for i, c in rows],
                                 "item_id bigint, item_name string, item_category_id bigint")


def requests_df(spark, pairs):
    return spark.createDataFrame([(n, s, i) for n, (s, i) in enumerate(pairs)],
                                 "id bigint, shop_id bigint, item_id bigint")


def test_worked_series_through_panel_and_features(spark):
    config = ForecastConfig(n_blocks=8)
    sales = sales_df(spark, [
        (0, 1, 10, 100.0, 1), (0, 1, 10, 120.0, 1),
        (2, 1, 10, 100.0, 4),
        (3, 1, 10, 100.0, 25),
        (4, 1, 10, 90.0, 6),
        (5, 1, 10, 100.0, 1), (5, 1, 10, 100.0, -1),
        (6, 1, 10, 80.0, 1),
    ])
    panel = pn.build_panel_from_tables(sales, items_df(spark, [(10, 7)]),
                                       requests_df(spark, [(1, 10)]), config)
    out = {r["date_block_num"]: r for r in feat.build_features(panel, config).collect()}
    assert sorted(out) == [0, 1, 2, 4, 6, 7]
    expected = {
        # block: category, summed price, units, label, unit price, min, max, mean, std,
        #        lag1, lag2, lag3, trend
        0: (7, 220, 2, 0, 110, 2, 2, 2, 0, 0, 0, 0, 0.5),
        1: (0, 0, 0, 4, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        2: (7, 100, 4, 6, 25, 2, 4, 3, 1.414214, 2, 0, 0, 0.5),
        4: (7, 90, 6, 0, 15, 2, 6, 4, 2, 4, 2, 0, 0),
        6: (7, 80, 1, 0, 80, 1, 6, 3.666667, 2.516611, 6, 4, 2, -2.75),
        7: (0, 0, 0, None, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    }
    cols = ["item_category_id", "item_price", "item_cnt", "item_cnt_month", "item_price_unit",
            "item_cnt_min", "item_cnt_max", "item_cnt_mean", "item_cnt_std",
            "item_cnt_shifted1", "item_cnt_shifted2", "item_cnt_shifted3", "item_trend"]
    for block, values in expected.items():
        row = out[block]
        for c, v in zip(cols, values):
            if v is None:
                assert row[c] is None, (block, c)
            else:
                assert row[c] == pytest.approx(v, abs=1e-6), (block, c, row[c])
        assert row["hist_min_item_price"] == 0 and row["hist_max_item_price"] == 220


def test_requests_filter_each_key_separately_and_grid(spark):
    sales = sales_df(spark, [(0, 1, 20, 5.0, 1), (0, 3, 10, 5.0, 1)])
    items = items_df(spark, [(10, 1), (20, 1)])
    requests = requests_df(spark, [(1, 10), (2, 20)])
    kept = pn.requested_sales(sales, items, requests).collect()
    assert [(r["shop_id"], r["item_id"]) for r in kept] == [(1, 20)]
    grid = pn.panel_key_grid(pn.monthly_sales(sales, items, requests), ForecastConfig(n_blocks=3))
    assert sorted(tuple(r) for r in grid.collect()) == [(0, 1, 20), (1, 1, 20), (2, 1, 20)]


def test_grid_holds_shops_that_sold_outside_its_months_only(spark):
    sales = sales_df(spark, [(0, 1, 10, 5.0, 1), (34, 2, 10, 5.0, 1)])
    monthly = pn.monthly_sales(sales, items_df(spark, [(10, 1)]), requests_df(spark, [(1, 10), (2, 10)]))
    panel = pn.build_panel(monthly, ForecastConfig(n_blocks=2)).collect()
    assert sorted((r["date_block_num"], r["shop_id"], r["item_cnt"]) for r in panel) == [
        (0, 1, 1), (0, 2, 0), (1, 1, 0), (1, 2, 0)]


def test_grid_is_the_same_with_shops_too_many_to_broadcast(spark):
    rows = spark.createDataFrame([(s, 10 * s % 70) for s in range(1, 40)], "shop_id bigint, item_id bigint")
    few, many = (key_grid(rows, 2, max_broadcast_shops=n).collect() for n in (100, 5))
    assert len(few) == 2 * 39 * 7 and sorted(few) == sorted(many)


def test_sale_of_unknown_item_leaves_no_monthly_row(spark):
    sales = sales_df(spark, [(0, 1, 10, 5.0, 1), (0, 1, 99, 5.0, 1)])
    monthly = pn.monthly_sales(sales, items_df(spark, [(10, 1)]),
                               requests_df(spark, [(1, 10), (1, 99)]))
    assert [r["item_id"] for r in monthly.collect()] == [10]


def test_null_prices_sum_to_zero_and_mean_to_null(spark):
    sales = sales_df(spark, [(0, 1, 10, None, 2), (0, 1, 10, None, 3)])
    row = pn.monthly_sales(sales, items_df(spark, [(10, 4)]), requests_df(spark, [(1, 10)])).first()
    assert row["item_price"] == 0.0 and row["mean_item_price"] is None
    assert row["item_cnt"] == 5 and row["transactions"] == 2 and row["mean_item_cnt"] == 2.5


def test_outlier_boundaries(spark):
    panel = spark.createDataFrame([(-1, 5.0), (0, 0.0), (20, 39999.0), (21, 5.0), (1, 40000.0)],
                                  "item_cnt bigint, item_price double")
    kept = [tuple(r) for r in feat.filter_outliers(panel).collect()]
    assert kept == [(0, 0.0), (20, 39999.0)]


def test_split_names(spark):
    df = spark.createDataFrame([(b,) for b in (2, 3, 27, 28, 32, 33)], "date_block_num int")
    got = [r[0] for r in df.select(mx.split_name()).collect()]
    assert got == [None, "train", "train", "validation", "validation", "holdout"]


def test_encodings_fit_on_training_rows_only(spark):
    rows = spark.createDataFrame(
        [(1, 10, 5, 1, "train"), (1, 11, 6, 3, "train"), (1, 12, 28, 7, "validation"),
         (2, 10, 29, 9, "validation")],
        "shop_id bigint, item_id bigint, date_block_num int, item_cnt_month bigint, split string")
    rows = rows.withColumns({"year": F.lit(2013), "month": F.lit(0)})
    out = {(r["shop_id"], r["date_block_num"]): r
           for r in attach_target_means(rows, F.col("split") == "train", "item_cnt_month").collect()}
    assert out[(1, 28)]["shop_mean"] == 2.0
    assert out[(2, 29)]["shop_mean"] is None
    assert out[(2, 29)]["item_mean"] == 1.0
    assert out[(1, 28)]["item_mean"] is None


def test_latest_row_and_forecast_calendar(spark):
    config = ForecastConfig()
    history = spark.createDataFrame(
        [(1, 10, b, float(b), 1) for b in (31, 32)],
        "shop_id bigint, item_id bigint, date_block_num int, item_price double, "
        "item_cnt_month bigint")
    for c in mx.CARRIED_PREDICTORS:
        if c not in history.columns:
            history = history.withColumn(c, F.lit(1.0))
    latest = mx.latest_history(history)
    frame = mx.scoring_frame(requests_df(spark, [(1, 10)]), latest, config).first()
    assert frame["source_block"] == 32 and frame["item_price"] == 32.0
    assert (frame["year"], frame["month"]) == (2015, 9)


def test_box_summary_worked_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v bigint")
    r = box_summary(df, "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert (r["lower_whisker"], r["upper_whisker"], r["outlier_count"]) == (1.0, 4.75, 1)
    assert r["row_count"] == 4


def test_joint_bins_edges_and_constant_axis(spark):
    df = spark.createDataFrame([(0, 5), (10, 5), (5, 5), (1, 5)], "x bigint, y bigint")
    rows = joint_bins(df, "x", "y", bins=20).collect()
    cells = {(r["x_bin"], r["y_bin"]): r["row_count"] for r in rows}
    # The maximum goes to the last bin, an inner edge to the upper bin, a
    # constant axis to bin 1.
    assert cells[(20, 1)] == 1 and cells[(11, 1)] == 1 and cells[(1, 1)] == 1
    assert cells[(3, 1)] == 1
    assert cells[(None, 1)] == 4
    assert sum(v for (x, y), v in cells.items() if y is None) == 4


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0)],
                               "a double, b double, c double")
    out = {(r[0], r[1]): r[2] for r in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert out[("a", "c")] is None and out[("b", "c")] is None
    assert out[("a", "b")] == pytest.approx(0.9933992677987828)


def test_dates_split_into_typed_and_quarantined(spark):
    raw = spark.createDataFrame(
        [(d, 0, 1, 1, 1.0, 1, LOADED) for d in
         ["02.01.2013", "2013-01-02", " 02.01.2013", "31.04.2013", "29.02.2016", "2.1.2013"]],
        SALES_SCHEMA)
    typed = typed_daily_sales(raw).collect()
    rejected = rejected_daily_sales(raw).collect()
    assert [r["date"] for r in typed] == [datetime.date(2013, 1, 2), datetime.date(2016, 2, 29)]
    assert sorted(r["raw_date"] for r in rejected) == sorted(
        ["2013-01-02", " 02.01.2013", "31.04.2013", "2.1.2013"])
    assert {r["reason"] for r in rejected} == {"date"}


def test_rolling_sum_and_median_over_short_frames(spark):
    df = spark.createDataFrame([(1, b, u) for b, u in enumerate([5, 1, 4, 2, 2])],
                               "k int, date_block_num int, item_cnt bigint")
    out = feat.add_rolling_sum_median(df, ["k"]).orderBy("date_block_num").collect()
    assert [r["item_cnt_sum"] for r in out] == [5, 6, 10, 7, 8]
    assert [r["item_cnt_median"] for r in out] == [5, 3, 4, 2, 2]
