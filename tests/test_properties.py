"""Laws the pipeline must keep on the real tables, checked against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.config import ForecastConfig
from shelfcast.plans import features as feat
from shelfcast.plans import matrices as mx
from shelfcast.plans import panel as pn
from shelfcast.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.001")


def test_panel_is_full_grid_with_unique_keys_and_same_units(tables):
    monthly = pn.monthly_sales(tables.sales, tables.items, tables.requests)
    panel = pn.build_panel(monthly)
    shops = monthly.select("shop_id").distinct().count()
    items = monthly.select("item_id").distinct().count()
    assert panel.count() == 34 * shops * items
    assert panel.select(*pn.PANEL_KEYS).distinct().count() == panel.count()
    total = lambda df: df.agg(F.sum("item_cnt")).first()[0]
    assert total(panel) == total(monthly)


def test_result_does_not_depend_on_partition_count(tables):
    monthly = pn.monthly_sales(tables.sales, tables.items, tables.requests)
    a = feat.build_features(pn.build_panel(monthly, ForecastConfig(panel_partitions=3)))
    b = feat.build_features(pn.build_panel(monthly, ForecastConfig(panel_partitions=11)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rolling_bounds_hold(tables):
    f = feat.build_features(pn.build_panel_from_tables(tables.sales, tables.items, tables.requests))
    bad = f.where((F.col("item_cnt_min") > F.col("item_cnt_mean") + 1e-9)
                  | (F.col("item_cnt_mean") > F.col("item_cnt_max") + 1e-9))
    assert bad.count() == 0
    assert f.where(F.col("price_increase") < 0).count() == 0
    assert f.where(F.col("price_decrease") < 0).count() == 0


def test_windows_match_brute_force(tables):
    """Label, rolling statistics and lags recomputed series by series in pandas."""
    panel = pn.build_panel_from_tables(tables.sales, tables.items, tables.requests)
    got = feat.build_features(panel).toPandas().set_index(pn.PANEL_KEYS).sort_index()
    p = feat.filter_outliers(panel).toPandas().sort_values(pn.PANEL_KEYS)
    p["label"] = p.groupby(["shop_id", "item_id"])["item_cnt"].shift(-1)
    p = p[~((p.item_cnt == 0) & (p.item_price != 0))]
    g = p.groupby(["shop_id", "item_category_id", "item_id"])["item_cnt"]
    p["mn"] = g.transform(lambda s: s.rolling(3, min_periods=1).min())
    p["sd"] = g.transform(lambda s: s.rolling(3, min_periods=1).std()).fillna(0)
    p["l3"] = g.shift(3).fillna(0)
    p = p.set_index(pn.PANEL_KEYS).sort_index()
    assert len(p) == len(got)
    np.testing.assert_allclose(got["item_cnt_min"], p["mn"])
    np.testing.assert_allclose(got["item_cnt_std"], p["sd"], atol=1e-9)
    np.testing.assert_allclose(got["item_cnt_shifted3"], p["l3"])
    assert (pd.isna(got["item_cnt_month"]) == pd.isna(p["label"])).all()
    both = ~pd.isna(p["label"])
    np.testing.assert_array_equal(got["item_cnt_month"][both].astype(float), p["label"][both])


def test_validation_labels_do_not_change_encodings(tables):
    features = feat.build_features(
        pn.build_panel_from_tables(tables.sales, tables.items, tables.requests))
    shifted = features.withColumn(
        "item_cnt_month",
        F.when(F.col("date_block_num") >= 28, F.col("item_cnt_month") + 100)
        .otherwise(F.col("item_cnt_month")))
    a = mx.training_matrix(mx.labelled_history(features))
    b = mx.training_matrix(mx.labelled_history(shifted))
    assert a.exceptAll(b).count() == 0


def test_one_scoring_row_per_request(tables):
    features = feat.build_features(
        pn.build_panel_from_tables(tables.sales, tables.items, tables.requests))
    latest = mx.latest_history(mx.labelled_history(features))
    scoring = mx.scoring_matrix(mx.scoring_frame(tables.requests, latest))
    assert scoring.count() == tables.requests.count()
    assert scoring.select("id").distinct().count() == tables.requests.count()
    nulls = scoring.select([F.sum(F.col(c).isNull().cast("int")) for c in scoring.columns]).first()
    assert sum(nulls) == 0


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_approx_box_summary_within_stated_rank_error(spark, accuracy):
    from shelfcast.operators.stats import approx_box_summary

    rng = np.random.default_rng(7)
    values = np.concatenate([rng.exponential(3.0, 20_000).round(3), np.full(500, 40.0)])
    rng.shuffle(values)
    rows = [(float(v),) for v in values] + [(None,)] * 10
    df = spark.createDataFrame(rows, "v double").repartition(7)
    out = approx_box_summary(df, "v", accuracy=accuracy).first()
    n = len(values)
    assert out["row_count"] == n + 10
    tolerance = n / accuracy + 1
    for p, q in ((0.25, out["q1"]), (0.5, out["median"]), (0.75, out["q3"])):
        below, at_most = int((values < q).sum()), int((values <= q).sum())
        assert below <= p * n + tolerance and at_most >= p * n - tolerance, (p, q)
    # Whiskers and outliers are exact for the quartiles returned.
    iqr = out["q3"] - out["q1"]
    lo, hi = out["q1"] - 1.5 * iqr, out["q3"] + 1.5 * iqr
    assert out["upper_whisker"] == max(values[values <= hi].max(), out["q3"])
    assert out["lower_whisker"] == min(values[values >= lo].min(), out["q1"])
    assert out["outlier_count"] == int(((values < lo) | (values > hi)).sum())
