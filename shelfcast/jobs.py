"""Runnable jobs: each takes a SparkSession and the folder holding the tables of record.

Every job reads ``sales_train``, ``item_catalog``, ``forecast_requests`` (and,
where needed, ``shops`` and ``item_categories``) from ``data_dir`` and returns a
DataFrame.  Jobs that produce a table of record write it under the session's
checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, ForecastConfig
from shelfcast.operators import stats
from shelfcast.operators.lookups import enrich_sales as enrich
from shelfcast.operators.quality import duplicate_rows, orphan_items
from shelfcast.operators.shift import distribution_shift
from shelfcast.plans import dated
from shelfcast.plans import features as feat
from shelfcast.plans import forecast as fc
from shelfcast.plans import matrices as mx
from shelfcast.plans import model_checks as checks
from shelfcast.plans import panel as pn
from shelfcast.plans import reports
from shelfcast.plans.group_history import group_history_features as group_history
from shelfcast.plans.model_choice import choose_model, stored_model
from shelfcast.plans.export import (MATRIX_TYPES, SCORING_TYPES, build_matrices, export_matrices,
                                    reload_matrices, stage_counts, write_matrix)
from shelfcast.session import fresh_path, shuffle_partitions, write_bucketed, write_table
from shelfcast.sources.ingest import rejected_daily_sales, typed_daily_sales
from shelfcast.sources.tables import SalesTables, load_tables, read_table
from shelfcast.sources.text import cast_columns, read_csv, read_inferred_csv, write_csv

PANEL_TYPES = {
    "date_block_num": "int", "shop_id": "bigint", "item_id": "bigint",
    "item_category_id": "bigint", "item_price": "double", "mean_item_price": "double",
    "item_cnt": "bigint", "mean_item_cnt": "double", "transactions": "bigint",
    "year": "int", "month": "int",
}
PANEL_MEASURES = ["item_price", "mean_item_price", "item_cnt", "mean_item_cnt", "transactions"]
PROFILE_KEYS = ["month", "item_category_id", "shop_id"]


# ---------------------------------------------------------------- shared stages

def _tables(spark: SparkSession, data_dir: str) -> SalesTables:
    return load_tables(spark, data_dir)


def _monthly(t: SalesTables) -> DataFrame:
    return pn.monthly_sales(t.sales, t.items, t.requests)


def _store_by_item(df: DataFrame, name: str, config: ForecastConfig) -> DataFrame:
    n = shuffle_partitions(df.sparkSession, config.panel_partitions)
    return write_bucketed(df, name, "item_id", n)


def _panel(t: SalesTables, config: ForecastConfig) -> DataFrame:
    # The grid reads the monthly aggregate three times (rows, items, shops);
    # storing the small aggregate first, bucketed by item, keeps that to one
    # scan of the sales and lets the whole panel build run without a shuffle.
    return pn.build_panel(_store_by_item(_monthly(t), "monthly_sales", config), config)


def _labelled(t: SalesTables, config: ForecastConfig) -> DataFrame:
    return feat.label_next_month(feat.filter_outliers(_panel(t, config), config))


def _feature_rows(t: SalesTables, config: ForecastConfig) -> DataFrame:
    return feat.feature_rows(_labelled(t, config))


def _features(t: SalesTables, config: ForecastConfig) -> DataFrame:
    return feat.build_features(_panel(t, config), config)


def _history(t: SalesTables, config: ForecastConfig) -> DataFrame:
    # The encodings read the feature rows four times (the item and pair
    # windows, and the shop, year and month aggregates); storing the features
    # first, bucketed by item, makes those plain scans instead of four
    # rebuilds of the panel.
    return mx.labelled_history(_store_by_item(_features(t, config), "feature_table", config),
                               config)


def _latest(t: SalesTables, config: ForecastConfig) -> DataFrame:
    return mx.latest_history(_history(t, config))


def _scoring_frame(t: SalesTables, config: ForecastConfig) -> DataFrame:
    return mx.scoring_frame(t.requests, _latest(t, config), config)


# ---------------------------------------------------------------- daily sales

def ingest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily sales: well-formed rows with the sale day parsed.

    Writes the typed table and the quarantine of unreadable rows; returns the
    typed table.
    """
    t = _tables(spark, data_dir)
    write_table(rejected_daily_sales(t.sales), "rejected_sales_rows")
    return write_table(typed_daily_sales(t.sales), "daily_sales")


def rejected_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of sales rows whose sale day cannot be read, raw values kept."""
    t = _tables(spark, data_dir)
    return write_table(rejected_daily_sales(t.sales), "rejected_sales_rows")


def orphan_sales_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold item ids missing from the catalog, with their record count, units and months."""
    t = _tables(spark, data_dir)
    return orphan_items(t.sales, t.items)


def duplicate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales records occurring more than once with identical values, and their copies."""
    t = _tables(spark, data_dir)
    return duplicate_rows(t.sales, "copies")


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales record with item name and category, shop name and category name."""
    t = _tables(spark, data_dir)
    sales = t.sales.select("date", "date_block_num", "shop_id", "item_id", "item_price",
                           "item_cnt_day")
    return enrich(sales, t.items, t.shops, t.categories).select(
        "date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day",
        "item_name", "item_category_id", "shop_name", "item_category_name")


# ---------------------------------------------------------------- monthly panel

def requested_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of requested shops and requested items (each key on its own), seven columns."""
    t = _tables(spark, data_dir)
    return pn.requested_sales(t.sales, t.items, t.requests)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price and unit totals and means per shop, category and item."""
    return _monthly(_tables(spark, data_dir))


def panel_key_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month x every shop x every item of the monthly aggregate."""
    monthly = _store_by_item(_monthly(_tables(spark, data_dir)), "monthly_sales", DEFAULT)
    return pn.panel_key_grid(monthly, DEFAULT)


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free monthly panel, written as a table bucketed by item and read back."""
    return _store_by_item(_panel(_tables(spark, data_dir), DEFAULT), "monthly_panel", DEFAULT)


def panel_handoff_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as header-row text without a row index and read it back with inferred types."""
    panel = _panel(_tables(spark, data_dir), DEFAULT)
    path = fresh_path(spark, "panel_handoff")
    write_csv(panel, path)
    return cast_columns(read_inferred_csv(spark, path), PANEL_TYPES)


def panel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` panel rows in key order (a top-k on each end, no full sort)."""
    panel = _panel(_tables(spark, data_dir), DEFAULT)
    keys = pn.PANEL_KEYS
    head = panel.orderBy(*keys).limit(n).withColumn("part", F.lit("head"))
    tail = (panel.orderBy(*[F.col(k).desc() for k in keys]).limit(n)
            .withColumn("part", F.lit("tail")))
    return head.unionByName(tail).select("part", *pn.PANEL_COLUMNS)


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and number of (shop, item) series of the panel."""
    panel = _panel(_tables(spark, data_dir), DEFAULT)
    series = panel.select("shop_id", "item_id").distinct().agg(
        F.count(F.lit(1)).alias("series_count"))
    rows = panel.agg(F.count(F.lit(1)).alias("row_count"))
    return rows.select(
        F.col("row_count").cast("bigint"),
        F.lit(len(panel.columns)).cast("int").alias("column_count"),
        series.scalar().cast("bigint").alias("series_count"))


# ---------------------------------------------------------------- panel profiles

def month_of_year_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality: mean and total monthly units per month of year over the dense panel."""
    return stats.demand_profile(_panel(_tables(spark, data_dir), DEFAULT), "month")


def category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and total monthly units per category (empty months count under category 0)."""
    return stats.demand_profile(_panel(_tables(spark, data_dir), DEFAULT), "item_category_id")


def shop_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and total monthly units per shop over the dense panel."""
    return stats.demand_profile(_panel(_tables(spark, data_dir), DEFAULT), "shop_id")


def demand_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, category and shop profiles in one pass over the panel."""
    return stats.demand_profile_report(_panel(_tables(spark, data_dir), DEFAULT), PROFILE_KEYS)


def category_month_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, records and selling pairs per real category and month (before zero filling).

    Monthly rows are unique per (month, shop, category, item), so counting rows
    of a (month, category) group counts its distinct selling pairs.
    """
    monthly = _monthly(_tables(spark, data_dir))
    return monthly.groupBy("date_block_num", "item_category_id").agg(
        F.sum("item_cnt").cast("bigint").alias("item_cnt_sum"),
        F.sum("transactions").cast("bigint").alias("transactions_sum"),
        F.count(F.lit(1)).cast("bigint").alias("selling_pairs"))


def units_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier count of monthly units over the dense panel."""
    return stats.box_summary(_panel(_tables(spark, data_dir), DEFAULT), "item_cnt")


def approx_units_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based box summary (rank error at most 1/10,000 of the row count)."""
    return stats.approx_box_summary(_panel(_tables(spark, data_dir), DEFAULT), "item_cnt")


def units_price_joint_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint and marginal 20 x 20 bin counts of monthly units against summed price."""
    return stats.joint_bins(_panel(_tables(spark, data_dir), DEFAULT), "item_cnt", "item_price")


def units_transactions_joint_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint and marginal 20 x 20 bin counts of monthly units against sales records."""
    return stats.joint_bins(_panel(_tables(spark, data_dir), DEFAULT), "item_cnt",
                            "transactions")


def panel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the panel's price and unit measures."""
    return stats.pairwise_correlations(_panel(_tables(spark, data_dir), DEFAULT), PANEL_MEASURES)


# ---------------------------------------------------------------- features

def outlier_filtered_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with units in [0, 20] and summed price below 40,000."""
    return feat.filter_outliers(_panel(_tables(spark, data_dir), DEFAULT), DEFAULT)


def next_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filtered row's units of the pair's next surviving month."""
    labelled = _labelled(_tables(spark, data_dir), DEFAULT)
    return labelled.select("date_block_num", "shop_id", "item_id", "item_cnt", "item_cnt_month")


def infinite_unit_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of filtered months whose units net to zero while the price does not."""
    labelled = _labelled(_tables(spark, data_dir), DEFAULT)
    rows = feat.infinite_price_rows(labelled).select(
        "date_block_num", "shop_id", "item_id", "item_category_id", "item_price", "item_cnt",
        "item_cnt_month")
    return write_table(rows, "infinite_unit_price_rows")


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed monthly price per unit of every feature row."""
    rows = feat.add_price_features(_feature_rows(_tables(spark, data_dir), DEFAULT))
    return rows.select("date_block_num", "shop_id", "item_id", "item_price", "item_cnt",
                       "item_price_unit")


def item_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest summed monthly price of each item over its feature rows."""
    rows = _feature_rows(_tables(spark, data_dir), DEFAULT)
    return rows.groupBy("item_id").agg(
        F.min("item_price").alias("hist_min_item_price"),
        F.max("item_price").alias("hist_max_item_price"))


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price, item price range and distances of this month's price to it."""
    rows = feat.add_price_features(_feature_rows(_tables(spark, data_dir), DEFAULT))
    return rows.select("date_block_num", "shop_id", "item_id", *feat.PRICE_FEATURES)


def rolling_unit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row rolling min, max, mean and sample deviation of units per series."""
    rows = feat.add_history_features(_feature_rows(_tables(spark, data_dir), DEFAULT))
    return rows.select("date_block_num", "shop_id", "item_id", "item_category_id",
                       *feat.ROLLING_FEATURES)


def unit_lags_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units one to three rows back per series and the trend over them."""
    rows = feat.add_history_features(_feature_rows(_tables(spark, data_dir), DEFAULT))
    return rows.select("date_block_num", "shop_id", "item_id", *feat.LAG_FEATURES)


def rolling_unit_sum_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row rolling sum and exact median of units per series."""
    rows = feat.add_rolling_sum_median(_feature_rows(_tables(spark, data_dir), DEFAULT))
    return rows.select("date_block_num", "shop_id", "item_id", "item_cnt_sum",
                       "item_cnt_median")


def conventional_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling statistics, lags and trend per (shop, item) pair, empty months included."""
    rows = feat.add_history_features(_feature_rows(_tables(spark, data_dir), DEFAULT),
                                     feat.PAIR_KEYS)
    return rows.select("date_block_num", "shop_id", "item_id", *feat.ROLLING_FEATURES,
                       *feat.LAG_FEATURES)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column feature table, written bucketed by item and read back."""
    return _store_by_item(_features(_tables(spark, data_dir), DEFAULT), "feature_table", DEFAULT)


# ---------------------------------------------------------------- matrices

def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, validation or holdout assignment of each feature row after the warm-up."""
    split = mx.time_split(_features(_tables(spark, data_dir), DEFAULT), DEFAULT)
    return split.select("date_block_num", "shop_id", "item_id", "split", "item_cnt_month")


def target_mean_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-fitted mean next-month units by shop, item, pair, year and month."""
    return mx.target_mean_encodings(_features(_tables(spark, data_dir), DEFAULT), DEFAULT)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training matrix (month, 27 predictors, label), written as a header-row file."""
    return write_matrix(mx.training_matrix(_history(_tables(spark, data_dir), DEFAULT)),
                        "training_matrix", MATRIX_TYPES)


def validation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation matrix with shop-median-filled encodings, written as a header-row file."""
    # The rows are read twice by the fill (shop medians, then the rows
    # themselves), so they are stored once instead of being recomputed.
    rows = write_table(mx.validation_rows(_history(_tables(spark, data_dir), DEFAULT)),
                       "validation_rows")
    return write_matrix(mx.fill_validation(rows), "validation_matrix", MATRIX_TYPES)


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete predictor row per request id, written as a header-row file."""
    # The frame is read by both fills and by the rows themselves; store it once.
    frame = write_table(_scoring_frame(_tables(spark, data_dir), DEFAULT), "scoring_frame")
    return write_matrix(mx.scoring_matrix(frame), "scoring_matrix", SCORING_TYPES)


def latest_history_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's most recent labelled training or validation row."""
    latest = _latest(_tables(spark, data_dir), DEFAULT)
    return latest.select("shop_id", "item_id", "date_block_num", "item_cnt", "item_cnt_month")


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their pair's latest history features, before any filling."""
    return _scoring_frame(_tables(spark, data_dir), DEFAULT)


def scoring_shop_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring frame with nulls filled by the same shop's median."""
    frame = write_table(_scoring_frame(_tables(spark, data_dir), DEFAULT), "scoring_frame")
    return mx.scoring_shop_median_fill(frame)


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the last history month, kept apart."""
    return mx.holdout_features(_features(_tables(spark, data_dir), DEFAULT), DEFAULT)


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without labelled history, flagged by shop and item presence in the panel."""
    t = _tables(spark, data_dir)
    # The panel has every shop and item of the monthly aggregate, so membership is tested there.
    monthly = _store_by_item(_monthly(t), "monthly_sales", DEFAULT)
    features = _store_by_item(feat.build_features(pn.build_panel(monthly, DEFAULT), DEFAULT), "feature_table",
                              DEFAULT)
    return mx.cold_start_requests(t.requests, mx.latest_pairs(features, DEFAULT), monthly)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every preparation stage, for monitoring a run."""
    return stage_counts(_tables(spark, data_dir), DEFAULT)


def export_model_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole preparation and write the three matrices; report rows and columns of each file."""
    reports = []
    for name, path in export_matrices(_tables(spark, data_dir), DEFAULT).items():
        file = read_csv(spark, path)
        reports.append(file.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("matrix"), "row_count", F.lit(len(file.columns)).cast("int").alias("column_count")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def exported_matrices_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three matrices as text and read all their rows back with declared types."""
    return reload_matrices(spark, export_matrices(_tables(spark, data_dir), DEFAULT))


# ---------------------------------------------------------------- history behind the forecasts

def renamed_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop id with the id its shop carries today, and its own months and units."""
    t = _tables(spark, data_dir)
    return reports.renamed_shops(t.shops, t.sales)


def pair_sales_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and number of selling months of each requested shop and item pair."""
    t = _tables(spark, data_dir)
    return reports.pair_sales_span(t.sales, t.items, t.requests)


def sales_outside_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and units of the months that the panel leaves out."""
    return reports.sales_outside_history(_monthly(_tables(spark, data_dir)), DEFAULT)


def request_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: how many forecast requests have labelled history, and how many rest on filled predictors."""
    t = _tables(spark, data_dir)
    latest = write_table(_latest(t, DEFAULT), "latest_history")
    return reports.request_history_coverage(latest, mx.scoring_frame(t.requests, latest, DEFAULT))


def sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the records and units of each month grew as late records were loaded."""
    return reports.sales_revisions(_tables(spark, data_dir).sales)


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per category in the months after an item's first sale."""
    t = _tables(spark, data_dir)
    return reports.launch_curves(t.sales, t.items)


def group_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past mean units of each feature row's item, shop and category."""
    t = _tables(spark, data_dir)
    keys_and_units = _features(t, DEFAULT).select("date_block_num", "shop_id", "item_id", "item_cnt")
    return group_history(_store_by_item(keys_and_units, "feature_units", DEFAULT), t.items)


# ---------------------------------------------------------------- forecasts

def _stored_matrices(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_matrices(_tables(spark, data_dir), DEFAULT)


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped next-month forecast per request id from a forest fitted on training rows.

    Writes the validation report (model and naive error) beside the forecasts
    and returns the stored forecasts.
    """
    m = _stored_matrices(spark, data_dir)
    model = fc.fit_forecaster(m["train"])
    write_table(fc.validation_report(model, m["validation"]), "forecast_validation_error")
    return write_table(fc.forecast(model, m["scoring"]), "next_month_forecast")


def forecast_validation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows, model RMSE and naive RMSE of the next-month forecaster."""
    m = _stored_matrices(spark, data_dir)
    return fc.validation_report(fc.fit_forecaster(m["train"]), m["validation"])


def stacked_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request id: three base forecasts and their learned combination.

    Base models fit on training rows; the combiner fits on their validation
    forecasts.  Writes the per-model validation errors beside the forecasts.
    """
    m = _stored_matrices(spark, data_dir)
    model = fc.fit_stack(m["train"], m["validation"])
    write_table(fc.stacked_validation_report(model, m["validation"]), "stacked_validation_error")
    return write_table(fc.stacked_forecast(model, m["scoring"]), "stacked_forecast")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation month: the error of a forecaster refitted on what was known by then, and the naive one."""
    features = feat.features_with_label_month(_panel(_tables(spark, data_dir), DEFAULT), DEFAULT)
    return checks.rolling_origin_backtest(_store_by_item(features, "dated_features", DEFAULT), DEFAULT)


def stacked_validation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation month: the errors of the base models, of their combination and of the naive forecast."""
    m = _stored_matrices(spark, data_dir)
    return checks.stacked_errors(m["train"], m["validation"])


def predictor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predictor: how much the forecaster's validation error grows when its values are exchanged."""
    m = _stored_matrices(spark, data_dir)
    return checks.predictor_importance(m["train"], m["validation"])


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model setting: its errors on later months and whether it was chosen.

    The chosen model is stored, read back and used to write a forecast per request id.
    """
    m = _stored_matrices(spark, data_dir)
    report, path = choose_model(m["train"], m["validation"])
    write_table(fc.forecast(stored_model(path), m["scoring"]), "chosen_model_forecast")
    return report


def predictor_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predictor: how far its values at scoring time lie from those that the forecaster learned from."""
    m = _stored_matrices(spark, data_dir)
    return (distribution_shift(m["train"], m["scoring"], mx.PREDICTORS)
            .withColumnsRenamed({"column": "predictor", "first_mean": "training_mean", "second_mean": "scoring_mean"}))


def demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's forecasts by shop, category, both and in total, beside last month's and last year's sales."""
    t = _tables(spark, data_dir)
    return write_table(reports.demand_plan(next_month_forecast(spark, data_dir), t.requests, t.items, t.sales),
                       "demand_plan")


# ---------------------------------------------------------------- requests of several months

def _all_monthly_totals(t: SalesTables) -> DataFrame:
    return _store_by_item(pn.monthly_totals(t.sales), "monthly_totals", DEFAULT)


def dated_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete predictor row per dated request, only from what sold before its month."""
    t = _tables(spark, data_dir)
    return dated.dated_scoring_matrix(_all_monthly_totals(t), t.items, read_table(spark, data_dir, "dated_requests"))


def dated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated request's forecast from earlier sales, beside what then sold and what sold the month before."""
    t = _tables(spark, data_dir)
    return dated.dated_forecasts(_all_monthly_totals(t), t.items, read_table(spark, data_dir, "dated_requests"))
