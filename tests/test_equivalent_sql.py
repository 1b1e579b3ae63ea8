"""Every job with an equivalent SQL statement returns the same rows as DuckDB does."""

import pytest

from compare import assert_same_rows, duckdb_result
from shelfcast import jobs
from shelfcast.plans.equivalent_sql import STATEMENTS

# Jobs also checked on the small copy of the tables with nulls, repeated rows
# and repeated keys.
ODD_CHECKED = ["ingest_daily_sales", "rejected_sales_rows", "orphan_sales_items",
               "duplicate_sales_rows", "enrich_sales", "monthly_sales", "monthly_panel",
               "feature_table", "training_matrix", "validation_matrix", "scoring_matrix",
               "cold_start_requests"]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_smallest_tables(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duckdb_result(STATEMENTS[name], data_dir))


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_sql_odd_tables(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duckdb_result(STATEMENTS[name], data_dir))
