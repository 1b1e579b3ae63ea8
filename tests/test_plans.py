"""The physical plans have the shape the design relies on."""

import glob
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT
from shelfcast.operators.encoding import attach_target_means
from shelfcast.plans import features as feat
from shelfcast.plans import matrices as mx
from shelfcast.plans import panel as pn
from shelfcast.plans.export import export_matrices
from shelfcast.session import work_dir
from shelfcast.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.001")


def test_grid_is_generated_without_a_join(tables):
    panel = pn.build_panel_from_tables(tables.sales, tables.items, tables.requests)
    text = plan_text(panel)
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "Generate explode" in text


def test_features_add_no_exchange_to_the_panel(tables):
    panel = pn.build_panel_from_tables(tables.sales, tables.items, tables.requests)
    features = feat.build_features(panel)
    assert plan_text(features).count("Exchange") == plan_text(panel).count("Exchange")


def test_no_python_evaluation_in_the_pipeline(tables):
    features = feat.build_features(
        pn.build_panel_from_tables(tables.sales, tables.items, tables.requests))
    latest = mx.latest_history(mx.labelled_history(features))
    text = plan_text(mx.scoring_matrix(mx.scoring_frame(tables.requests, latest)))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_prunes_columns_and_pushes_filters(tables):
    monthly = pn.monthly_sales(tables.sales, tables.items, tables.requests)
    text = plan_text(pn.build_panel(monthly))
    assert "ReadSchema: struct<date_block_num:int,shop_id:bigint,item_id:bigint" in text
    assert "loaded_at" not in text


def _features_from_stored_aggregate(tables, require_all_keys: str):
    """Features built from a bucketed aggregate, planned under the given co-partition setting."""
    from shelfcast.session import shuffle_partitions, write_bucketed

    spark = tables.sales.sparkSession
    monthly = pn.monthly_sales(tables.sales, tables.items, tables.requests)
    stored = write_bucketed(monthly, "monthly_sales", "item_id", shuffle_partitions(spark))
    previous = spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", require_all_keys)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features = feat.build_features(pn.build_panel(stored))
        return features, plan_text(features)
    finally:
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", previous)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_aggregate_to_features_shuffles_the_dense_rows_once(tables):
    _, text = _features_from_stored_aggregate(tables, "true")
    hash_exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(hash_exchanges) == 1, hash_exchanges
    assert "item_id" in hash_exchanges[0]


def test_co_partitioned_panel_never_shuffles_the_dense_rows(tables):
    _, text = _features_from_stored_aggregate(tables, "false")
    assert "SortMergeJoin" in text
    assert "Exchange hashpartitioning" not in text


def test_empty_months_are_made_after_the_exchange(tables):
    _, text = _features_from_stored_aggregate(tables, "true")
    lines = text.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # Parents print above their children.
    assert any("Generate inline" in line for line in lines[:exchange])
    assert not any("date_block_num" in line for line in lines[exchange:] if "Generate explode" in line)


def test_large_panels_get_more_partitions(spark):
    requests = spark.range(12).select((F.col("id") % 3).alias("shop_id"), (F.col("id") % 4).alias("item_id"))
    sizes = [pn.sized_for(requests, config, rows).panel_partitions for config, rows in (
        (DEFAULT, 10), (DEFAULT, 1000), (replace(DEFAULT, panel_partitions=2), 10))]
    assert sizes == [41, int(spark.conf.get("spark.sql.shuffle.partitions")), 2]


def test_matrix_files_are_written_without_a_stored_copy(tables):
    before = set(glob.glob(work_dir(tables.sales.sparkSession).removeprefix("file:") + "/*_matrix-*"))
    assert len(export_matrices(tables)) == 3
    assert before == set(glob.glob(work_dir(tables.sales.sparkSession).removeprefix("file:") + "/*_matrix-*"))


def test_both_zero_fill_plans_give_the_same_features(tables):
    by_union, _ = _features_from_stored_aggregate(tables, "true")
    by_join, _ = _features_from_stored_aggregate(tables, "false")
    assert by_union.count() == by_join.count()
    assert by_union.exceptAll(by_join).count() == 0
    assert by_join.exceptAll(by_union).count() == 0


def test_item_restriction_joins_the_aggregate_not_the_raw_records(tables):
    spark = tables.sales.sparkSession
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        monthly = pn.monthly_sales(tables.sales, tables.items, tables.requests)
        lines = plan_text(monthly).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    semi = next(i for i, line in enumerate(lines) if "LeftSemi" in line and "item_id" in line)
    final_aggregate = next(i for i, line in enumerate(lines)
                           if "HashAggregate(keys=[date_block_num" in line)
    # Parents print above their children: the item filter sits above the aggregate.
    assert semi < final_aggregate, "\n".join(lines)


def _sorts(df) -> int:
    return plan_text(df).count("Sort [")


def test_rows_are_sorted_once_for_the_label_and_the_price_range(spark):
    panel = spark.createDataFrame([], ", ".join(f"{c} bigint" for c in pn.PANEL_COLUMNS)).repartition(2, "item_id")
    labelled = feat.label_next_month(panel)
    assert _sorts(feat.add_price_features(labelled)) == _sorts(labelled) == 1


def test_rows_are_sorted_once_for_the_encodings_by_item_and_pair(spark):
    rows = spark.createDataFrame([], "shop_id bigint, item_id bigint, units bigint").repartition(2, "item_id")
    keys = {"item_mean": ("item_id",), "pair_mean": ("shop_id", "item_id")}
    encoded = attach_target_means(rows, F.lit(True), "units", keys)
    assert encoded.columns == ["shop_id", "item_id", "units", "item_mean", "pair_mean"]
    assert _sorts(encoded) == 1
