"""Each job's result stated as one SQL query (DuckDB dialect) over the tables of record.

The tests run these statements in DuckDB, with each table registered as a view
under its own name, and compare them with the Spark jobs.  They are written
for clarity, not speed: plain joins, window functions and grouping, one common
chain of named subqueries per pipeline stage.
"""

from __future__ import annotations

# Columns carried from a pair's latest history row onto its scoring rows.
_CARRIED = ["item_price", "mean_item_price", "item_cnt", "mean_item_cnt", "transactions",
            "item_price_unit", "hist_min_item_price", "hist_max_item_price", "price_increase",
            "price_decrease", "item_cnt_min", "item_cnt_max", "item_cnt_mean", "item_cnt_std",
            "item_cnt_shifted1", "item_cnt_shifted2", "item_cnt_shifted3", "item_trend",
            "shop_mean", "item_mean", "shop_item_mean", "year_mean", "month_mean"]
_PREDICTORS = (["shop_id", "item_id"] + _CARRIED[:5] + ["year", "month"] + _CARRIED[5:])
_MATRIX_SELECT = ", ".join(
    ["date_block_num"]
    + [f"{c}::BIGINT AS {c}" if c in ("shop_id", "item_id") else
       f"{c}::INT AS {c}" if c in ("year", "month") else f"{c}::DOUBLE AS {c}"
       for c in _PREDICTORS]
    + ["item_cnt_month::BIGINT AS item_cnt_month"])

PANEL_CHAIN = """
requested AS (
    SELECT * FROM sales_train
    WHERE shop_id IN (SELECT shop_id FROM forecast_requests)
      AND item_id IN (SELECT item_id FROM forecast_requests)
),
monthly AS (
    SELECT r.date_block_num, r.shop_id, c.item_category_id, r.item_id,
           coalesce(sum(r.item_price), 0)::DOUBLE AS item_price,
           avg(r.item_price)::DOUBLE AS mean_item_price,
           sum(r.item_cnt_day)::BIGINT AS item_cnt,
           avg(r.item_cnt_day)::DOUBLE AS mean_item_cnt,
           count(*)::BIGINT AS transactions
    FROM requested r JOIN item_catalog c ON r.item_id = c.item_id
    GROUP BY r.date_block_num, r.shop_id, c.item_category_id, r.item_id
),
grid AS (
    SELECT b.range::INT AS date_block_num, s.shop_id, i.item_id
    FROM range(34) b
    CROSS JOIN (SELECT DISTINCT shop_id FROM monthly) s
    CROSS JOIN (SELECT DISTINCT item_id FROM monthly) i
),
panel AS (
    SELECT g.date_block_num, g.shop_id, g.item_id,
           coalesce(m.item_category_id, 0)::BIGINT AS item_category_id,
           coalesce(m.item_price, 0)::DOUBLE AS item_price,
           coalesce(m.mean_item_price, 0)::DOUBLE AS mean_item_price,
           coalesce(m.item_cnt, 0)::BIGINT AS item_cnt,
           coalesce(m.mean_item_cnt, 0)::DOUBLE AS mean_item_cnt,
           coalesce(m.transactions, 0)::BIGINT AS transactions,
           (2013 + g.date_block_num // 12)::INT AS year,
           (g.date_block_num % 12)::INT AS month
    FROM grid g LEFT JOIN monthly m
      ON g.date_block_num = m.date_block_num AND g.shop_id = m.shop_id AND g.item_id = m.item_id
)"""

FEATURE_CHAIN = PANEL_CHAIN + """,
labelled AS (
    SELECT *, lead(item_cnt) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num)
              AS item_cnt_month
    FROM panel WHERE item_cnt BETWEEN 0 AND 20 AND item_price < 40000
),
feature_rows AS (
    SELECT * FROM labelled WHERE NOT (item_cnt = 0 AND item_price <> 0)
),
features AS (
    SELECT date_block_num, shop_id, item_id, item_category_id, item_price, mean_item_price,
           item_cnt, mean_item_cnt, transactions, year, month, item_cnt_month,
           CASE WHEN item_cnt = 0 THEN 0.0 ELSE item_price / item_cnt END AS item_price_unit,
           min(item_price) OVER (PARTITION BY item_id) AS hist_min_item_price,
           max(item_price) OVER (PARTITION BY item_id) AS hist_max_item_price,
           item_price - min(item_price) OVER (PARTITION BY item_id) AS price_increase,
           max(item_price) OVER (PARTITION BY item_id) - item_price AS price_decrease,
           min(item_cnt) OVER s3::DOUBLE AS item_cnt_min,
           max(item_cnt) OVER s3::DOUBLE AS item_cnt_max,
           avg(item_cnt) OVER s3::DOUBLE AS item_cnt_mean,
           coalesce(stddev_samp(item_cnt) OVER s3, 0)::DOUBLE AS item_cnt_std,
           coalesce(lag(item_cnt, 1) OVER s, 0)::DOUBLE AS item_cnt_shifted1,
           coalesce(lag(item_cnt, 2) OVER s, 0)::DOUBLE AS item_cnt_shifted2,
           coalesce(lag(item_cnt, 3) OVER s, 0)::DOUBLE AS item_cnt_shifted3,
           (item_cnt - coalesce(lag(item_cnt, 1) OVER s, 0) - coalesce(lag(item_cnt, 2) OVER s, 0)
            - coalesce(lag(item_cnt, 3) OVER s, 0)) / 4.0 AS item_trend
    FROM feature_rows
    WINDOW s AS (PARTITION BY shop_id, item_category_id, item_id ORDER BY date_block_num),
           s3 AS (PARTITION BY shop_id, item_category_id, item_id ORDER BY date_block_num
                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)"""

MATRIX_CHAIN = FEATURE_CHAIN + """,
history AS (
    SELECT *, CASE WHEN date_block_num <= 27 THEN 'train' ELSE 'validation' END AS split
    FROM features WHERE date_block_num BETWEEN 3 AND 32 AND item_cnt_month IS NOT NULL
),
history_encoded AS (
    SELECT h.*,
           avg(CASE WHEN split = 'train' THEN item_cnt_month END)
               OVER (PARTITION BY shop_id) AS shop_mean,
           avg(CASE WHEN split = 'train' THEN item_cnt_month END)
               OVER (PARTITION BY item_id) AS item_mean,
           avg(CASE WHEN split = 'train' THEN item_cnt_month END)
               OVER (PARTITION BY shop_id, item_id) AS shop_item_mean,
           avg(CASE WHEN split = 'train' THEN item_cnt_month END)
               OVER (PARTITION BY year) AS year_mean,
           avg(CASE WHEN split = 'train' THEN item_cnt_month END)
               OVER (PARTITION BY month) AS month_mean
    FROM history h
),
latest AS (
    SELECT * FROM history_encoded
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num DESC) = 1
),
scoring_frame AS (
    SELECT r.id, l.date_block_num AS source_block, r.shop_id, r.item_id,
           """ + ", ".join(
    f"l.{c}::DOUBLE AS {c}" if c not in ("year", "month") else
    ("2015::INT AS year" if c == "year" else "9::INT AS month")
    for c in _PREDICTORS[2:]) + """
    FROM forecast_requests r LEFT JOIN latest l ON r.shop_id = l.shop_id AND r.item_id = l.item_id
),
scoring_shop_fill AS (
    SELECT id, shop_id, item_id, """ + ", ".join(
    f"coalesce({c}, median({c}) OVER (PARTITION BY shop_id))::DOUBLE AS {c}"
    if c not in ("year", "month") else c for c in _PREDICTORS[2:]) + """
    FROM scoring_frame
)"""


def _with(chain: str, body: str) -> str:
    return "WITH " + chain.strip() + "\n" + body.strip() + "\n"


REQUESTED_SALES_SQL = _with(PANEL_CHAIN, """
SELECT r.date, r.date_block_num, r.shop_id, c.item_category_id, r.item_id, r.item_price,
       r.item_cnt_day
FROM requested r LEFT JOIN item_catalog c ON r.item_id = c.item_id
""")

MONTHLY_SALES_SQL = _with(PANEL_CHAIN, "SELECT * FROM monthly")

PANEL_KEY_GRID_SQL = _with(PANEL_CHAIN, "SELECT * FROM grid")

MONTHLY_PANEL_SQL = _with(PANEL_CHAIN, "SELECT * FROM panel")

PANEL_SHAPE_SQL = _with(PANEL_CHAIN, """
SELECT count(*)::BIGINT AS row_count, 11::INT AS column_count,
       count(DISTINCT (shop_id, item_id))::BIGINT AS series_count
FROM panel
""")

PANEL_PREVIEW_SQL = _with(PANEL_CHAIN, """
SELECT * FROM (
    SELECT 'head' AS part, * FROM panel ORDER BY date_block_num, shop_id, item_id LIMIT 5)
UNION ALL
SELECT * FROM (
    SELECT 'tail' AS part, * FROM panel
    ORDER BY date_block_num DESC, shop_id DESC, item_id DESC LIMIT 5)
""")

MONTH_OF_YEAR_DEMAND_SQL = _with(PANEL_CHAIN, """
SELECT month, avg(item_cnt)::DOUBLE AS item_cnt_mean, sum(item_cnt)::BIGINT AS item_cnt_sum
FROM panel GROUP BY month
""")

CATEGORY_DEMAND_SQL = _with(PANEL_CHAIN, """
SELECT item_category_id, avg(item_cnt)::DOUBLE AS item_cnt_mean,
       sum(item_cnt)::BIGINT AS item_cnt_sum
FROM panel GROUP BY item_category_id
""")

SHOP_DEMAND_SQL = _with(PANEL_CHAIN, """
SELECT shop_id, avg(item_cnt)::DOUBLE AS item_cnt_mean, sum(item_cnt)::BIGINT AS item_cnt_sum
FROM panel GROUP BY shop_id
""")

DEMAND_PROFILE_REPORT_SQL = _with(PANEL_CHAIN, """
SELECT 'month' AS dimension, month::BIGINT AS value, avg(item_cnt)::DOUBLE AS item_cnt_mean,
       sum(item_cnt)::BIGINT AS item_cnt_sum FROM panel GROUP BY month
UNION ALL
SELECT 'item_category_id', item_category_id::BIGINT, avg(item_cnt)::DOUBLE,
       sum(item_cnt)::BIGINT FROM panel GROUP BY item_category_id
UNION ALL
SELECT 'shop_id', shop_id::BIGINT, avg(item_cnt)::DOUBLE, sum(item_cnt)::BIGINT
FROM panel GROUP BY shop_id
""")

CATEGORY_MONTH_DEMAND_SQL = _with(PANEL_CHAIN, """
SELECT date_block_num, item_category_id, sum(item_cnt)::BIGINT AS item_cnt_sum,
       sum(transactions)::BIGINT AS transactions_sum,
       count(DISTINCT (shop_id, item_id))::BIGINT AS selling_pairs
FROM monthly GROUP BY date_block_num, item_category_id
""")

UNITS_BOX_SUMMARY_SQL = _with(PANEL_CHAIN, """,
q AS (
    SELECT quantile_cont(item_cnt::DOUBLE, 0.25) AS q1,
           quantile_cont(item_cnt::DOUBLE, 0.5) AS median,
           quantile_cont(item_cnt::DOUBLE, 0.75) AS q3
    FROM panel
)
SELECT count(*)::BIGINT AS row_count, q.q1, q.median, q.q3,
       least(min(CASE WHEN p.item_cnt >= q.q1 - 1.5 * (q.q3 - q.q1) THEN p.item_cnt END),
             q.q1)::DOUBLE AS lower_whisker,
       greatest(max(CASE WHEN p.item_cnt <= q.q3 + 1.5 * (q.q3 - q.q1) THEN p.item_cnt END),
                q.q3)::DOUBLE AS upper_whisker,
       count(*) FILTER (WHERE p.item_cnt < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR p.item_cnt > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outlier_count
FROM panel p, q GROUP BY q.q1, q.median, q.q3
""")


def _joint_bins_sql(x: str, y: str) -> str:
    return _with(PANEL_CHAIN, f""",
r AS (
    SELECT min({x})::DOUBLE AS x_min, max({x})::DOUBLE AS x_max,
           min({y})::DOUBLE AS y_min, max({y})::DOUBLE AS y_max FROM panel
),
b AS (
    SELECT CASE WHEN r.x_max = r.x_min THEN 1
                ELSE least(floor(20.0 * ({x} - r.x_min) / (r.x_max - r.x_min)) + 1, 20) END::INT
               AS x_bin,
           CASE WHEN r.y_max = r.y_min THEN 1
                ELSE least(floor(20.0 * ({y} - r.y_min) / (r.y_max - r.y_min)) + 1, 20) END::INT
               AS y_bin
    FROM panel, r
)
SELECT x_bin, y_bin, count(*)::BIGINT AS row_count, r.x_min, r.x_max, r.y_min, r.y_max
FROM b, r GROUP BY GROUPING SETS ((x_bin, y_bin), (x_bin), (y_bin)), r.x_min, r.x_max,
     r.y_min, r.y_max
""")


UNITS_PRICE_JOINT_BINS_SQL = _joint_bins_sql("item_cnt", "item_price")
UNITS_TRANSACTIONS_JOINT_BINS_SQL = _joint_bins_sql("item_cnt", "transactions")

_MEASURES = ["item_price", "mean_item_price", "item_cnt", "mean_item_cnt", "transactions"]
PANEL_CORRELATIONS_SQL = _with(PANEL_CHAIN, "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN min({a}) = max({a}) OR min({b}) = max({b}) THEN NULL "
    f"ELSE corr({a}::DOUBLE, {b}::DOUBLE) END::DOUBLE AS correlation FROM panel"
    for i, a in enumerate(_MEASURES) for b in _MEASURES[i + 1:]))

OUTLIER_FILTERED_PANEL_SQL = _with(PANEL_CHAIN, """
SELECT * FROM panel WHERE item_cnt BETWEEN 0 AND 20 AND item_price < 40000
""")

NEXT_MONTH_LABEL_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id, item_cnt, item_cnt_month FROM labelled
""")

INFINITE_UNIT_PRICE_ROWS_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id, item_category_id, item_price, item_cnt, item_cnt_month
FROM labelled WHERE item_cnt = 0 AND item_price <> 0
""")

UNIT_PRICE_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id, item_price, item_cnt, item_price_unit FROM features
""")

ITEM_PRICE_RANGE_SQL = _with(FEATURE_CHAIN, """
SELECT item_id, min(item_price) AS hist_min_item_price, max(item_price) AS hist_max_item_price
FROM feature_rows GROUP BY item_id
""")

PRICE_FEATURES_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id, item_price_unit, hist_min_item_price,
       hist_max_item_price, price_increase, price_decrease
FROM features
""")

ROLLING_UNIT_STATS_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id, item_category_id, item_cnt_min, item_cnt_max,
       item_cnt_mean, item_cnt_std
FROM features
""")

UNIT_LAGS_AND_TREND_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id, item_cnt_shifted1, item_cnt_shifted2,
       item_cnt_shifted3, item_trend
FROM features
""")

ROLLING_UNIT_SUM_MEDIAN_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id,
       sum(item_cnt) OVER s3::DOUBLE AS item_cnt_sum,
       median(item_cnt) OVER s3::DOUBLE AS item_cnt_median
FROM feature_rows
WINDOW s3 AS (PARTITION BY shop_id, item_category_id, item_id ORDER BY date_block_num
              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
""")

CONVENTIONAL_WINDOW_FEATURES_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id,
       min(item_cnt) OVER p3::DOUBLE AS item_cnt_min,
       max(item_cnt) OVER p3::DOUBLE AS item_cnt_max,
       avg(item_cnt) OVER p3::DOUBLE AS item_cnt_mean,
       coalesce(stddev_samp(item_cnt) OVER p3, 0)::DOUBLE AS item_cnt_std,
       coalesce(lag(item_cnt, 1) OVER p, 0)::DOUBLE AS item_cnt_shifted1,
       coalesce(lag(item_cnt, 2) OVER p, 0)::DOUBLE AS item_cnt_shifted2,
       coalesce(lag(item_cnt, 3) OVER p, 0)::DOUBLE AS item_cnt_shifted3,
       (item_cnt - coalesce(lag(item_cnt, 1) OVER p, 0) - coalesce(lag(item_cnt, 2) OVER p, 0)
        - coalesce(lag(item_cnt, 3) OVER p, 0)) / 4.0 AS item_trend
FROM feature_rows
WINDOW p AS (PARTITION BY shop_id, item_id ORDER BY date_block_num),
       p3 AS (PARTITION BY shop_id, item_id ORDER BY date_block_num
              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
""")

FEATURE_TABLE_SQL = _with(FEATURE_CHAIN, "SELECT * FROM features")

TIME_SPLIT_SQL = _with(FEATURE_CHAIN, """
SELECT date_block_num, shop_id, item_id,
       CASE WHEN date_block_num <= 27 THEN 'train' WHEN date_block_num <= 32 THEN 'validation'
            ELSE 'holdout' END AS split,
       item_cnt_month
FROM features WHERE date_block_num >= 3
""")

HOLDOUT_FEATURES_SQL = _with(FEATURE_CHAIN, "SELECT * FROM features WHERE date_block_num = 33")

TARGET_MEAN_ENCODINGS_SQL = _with(MATRIX_CHAIN, """,
train AS (SELECT * FROM history WHERE split = 'train')
SELECT 'shop_mean' AS encoding, shop_id, NULL::BIGINT AS item_id, NULL::INT AS year,
       NULL::INT AS month, avg(item_cnt_month)::DOUBLE AS value, count(*)::BIGINT AS row_count
FROM train GROUP BY shop_id
UNION ALL
SELECT 'item_mean', NULL, item_id, NULL, NULL, avg(item_cnt_month), count(*)
FROM train GROUP BY item_id
UNION ALL
SELECT 'shop_item_mean', shop_id, item_id, NULL, NULL, avg(item_cnt_month), count(*)
FROM train GROUP BY shop_id, item_id
UNION ALL
SELECT 'year_mean', NULL, NULL, year, NULL, avg(item_cnt_month), count(*)
FROM train GROUP BY year
UNION ALL
SELECT 'month_mean', NULL, NULL, NULL, month, avg(item_cnt_month), count(*)
FROM train GROUP BY month
""")

TRAINING_MATRIX_SQL = _with(MATRIX_CHAIN, f"""
SELECT {_MATRIX_SELECT} FROM history_encoded WHERE split = 'train'
""")

VALIDATION_MATRIX_SQL = _with(MATRIX_CHAIN, """,
validation AS (
    SELECT * REPLACE (""" + ", ".join(
    f"coalesce({c}, median({c}) OVER (PARTITION BY shop_id)) AS {c}"
    for c in ["shop_mean", "item_mean", "shop_item_mean", "year_mean", "month_mean"]) + """)
    FROM history_encoded WHERE split = 'validation'
)
""" + f"SELECT {_MATRIX_SELECT} FROM validation")

LATEST_HISTORY_PER_PAIR_SQL = _with(MATRIX_CHAIN, """
SELECT shop_id, item_id, date_block_num, item_cnt, item_cnt_month FROM latest
""")

SCORING_FRAME_SQL = _with(MATRIX_CHAIN, "SELECT * FROM scoring_frame")

SCORING_SHOP_MEDIAN_FILL_SQL = _with(MATRIX_CHAIN, "SELECT * FROM scoring_shop_fill")

SCORING_MATRIX_SQL = _with(MATRIX_CHAIN, "SELECT id, " + ", ".join(
    c if c in ("shop_id", "item_id", "year", "month") else
    f"coalesce({c}, avg({c}) OVER ())::DOUBLE AS {c}" for c in _PREDICTORS)
    + " FROM scoring_shop_fill")

COLD_START_REQUESTS_SQL = _with(MATRIX_CHAIN, """
SELECT r.id, r.shop_id, r.item_id,
       r.shop_id IN (SELECT shop_id FROM panel) AS shop_in_panel,
       r.item_id IN (SELECT item_id FROM panel) AS item_in_panel
FROM forecast_requests r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.shop_id = r.shop_id AND l.item_id = r.item_id)
""")

SPLIT_SIZES_SQL = _with(MATRIX_CHAIN, """,
cold AS (
    SELECT r.id FROM forecast_requests r
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.shop_id = r.shop_id AND l.item_id = r.item_id)
)
SELECT 'requested_sales' AS stage, (SELECT count(*) FROM requested)::BIGINT AS row_count
UNION ALL SELECT 'monthly_sales', (SELECT count(*) FROM monthly)
UNION ALL SELECT 'monthly_panel', (SELECT count(*) FROM panel)
UNION ALL SELECT 'outlier_filtered_panel', (SELECT count(*) FROM labelled)
UNION ALL SELECT 'infinite_unit_price_rows',
    (SELECT count(*) FROM labelled WHERE item_cnt = 0 AND item_price <> 0)
UNION ALL SELECT 'feature_table', (SELECT count(*) FROM features)
UNION ALL SELECT 'training_matrix', (SELECT count(*) FROM history WHERE split = 'train')
UNION ALL SELECT 'validation_matrix', (SELECT count(*) FROM history WHERE split = 'validation')
UNION ALL SELECT 'holdout_features', (SELECT count(*) FROM features WHERE date_block_num = 33)
UNION ALL SELECT 'scoring_matrix', (SELECT count(*) FROM forecast_requests)
UNION ALL SELECT 'cold_start_requests', (SELECT count(*) FROM cold)
""")

EXPORT_MODEL_MATRICES_SQL = _with(MATRIX_CHAIN, """
SELECT 'train' AS matrix, (SELECT count(*) FROM history WHERE split = 'train')::BIGINT
       AS row_count, 29::INT AS column_count
UNION ALL SELECT 'validation', (SELECT count(*) FROM history WHERE split = 'validation'), 29
UNION ALL SELECT 'scoring', (SELECT count(*) FROM forecast_requests), 28
""")

_RELOADED = ", ".join(f"{c}::{'INT' if c in ('year', 'month') else 'BIGINT' if c in ('shop_id', 'item_id') else 'DOUBLE'}"
                      f" AS {c}" for c in _PREDICTORS)
EXPORTED_MATRICES_RELOAD_SQL = f"""
SELECT 'train' AS matrix, NULL::BIGINT AS id, date_block_num, {_RELOADED}, item_cnt_month FROM ({TRAINING_MATRIX_SQL})
UNION ALL SELECT 'validation', NULL, date_block_num, {_RELOADED}, item_cnt_month FROM ({VALIDATION_MATRIX_SQL})
UNION ALL SELECT 'scoring', id, NULL, {_RELOADED}, NULL FROM ({SCORING_MATRIX_SQL})
"""

RENAMED_SHOPS_SQL = """
WITH own AS (
    SELECT h.shop_id, lower(regexp_replace(h.shop_name, '[\\s\\p{Z}\\p{P}\\p{S}]', '', 'g')) AS plain,
           min(s.date_block_num) AS first_block, max(s.date_block_num) AS last_block,
           coalesce(sum(s.item_cnt_day), 0)::BIGINT AS unit_sum
    FROM shops h LEFT JOIN sales_train s ON s.shop_id = h.shop_id GROUP BY h.shop_id, h.shop_name
)
SELECT shop_id, first_value(shop_id) OVER (
           PARTITION BY plain, CASE WHEN plain = '' THEN shop_id END
           ORDER BY last_block DESC NULLS LAST, shop_id DESC) AS current_shop_id,
       first_block::INT AS first_block, last_block::INT AS last_block, unit_sum
FROM own
"""

PAIR_SALES_SPAN_SQL = _with(PANEL_CHAIN, """
SELECT r.shop_id, r.item_id, min(CASE WHEN r.item_cnt_day > 0 THEN r.date_block_num END)::INT AS first_block,
       max(CASE WHEN r.item_cnt_day > 0 THEN r.date_block_num END)::INT AS last_block,
       count(DISTINCT CASE WHEN r.item_cnt_day > 0 THEN r.date_block_num END)::BIGINT AS selling_months
FROM requested r WHERE r.item_id IN (SELECT item_id FROM item_catalog WHERE item_category_id IS NOT NULL)
GROUP BY r.shop_id, r.item_id
""")

SALES_OUTSIDE_HISTORY_SQL = _with(PANEL_CHAIN, """
SELECT date_block_num, sum(transactions)::BIGINT AS record_count, sum(item_cnt)::BIGINT AS unit_sum
FROM monthly WHERE date_block_num < 0 OR date_block_num > 33 GROUP BY date_block_num
""")

REQUEST_HISTORY_COVERAGE_SQL = _with(MATRIX_CHAIN, f"""
SELECT f.shop_id, count(*)::BIGINT AS request_count,
       avg(CASE WHEN f.source_block IS NULL THEN 0 ELSE 1 END)::DOUBLE AS pair_share,
       avg(CASE WHEN f.shop_id IN (SELECT shop_id FROM latest) THEN 1 ELSE 0 END)::DOUBLE AS shop_share,
       avg(CASE WHEN f.item_id IN (SELECT item_id FROM latest) THEN 1 ELSE 0 END)::DOUBLE AS item_share,
       sum(CASE WHEN {" OR ".join(f"f.{c} IS NULL" for c in _PREDICTORS)} THEN 1 ELSE 0 END)::BIGINT AS imputed_count
FROM scoring_frame f GROUP BY f.shop_id
""")

ORPHAN_SALES_ITEMS_SQL = """
SELECT item_id, count(*)::BIGINT AS record_count, sum(item_cnt_day)::BIGINT AS unit_sum,
       min(date_block_num)::INT AS first_block, max(date_block_num)::INT AS last_block
FROM sales_train
WHERE item_id NOT IN (SELECT item_id FROM item_catalog)
GROUP BY item_id
"""

DUPLICATE_SALES_ROWS_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at,
       count(*)::BIGINT AS copies
FROM sales_train
GROUP BY date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at
HAVING count(*) > 1
"""

ENRICH_SALES_SQL = """
SELECT s.date, s.date_block_num, s.shop_id, s.item_id, s.item_price, s.item_cnt_day,
       i.item_name, i.item_category_id, sh.shop_name, c.item_category_name
FROM sales_train s
LEFT JOIN item_catalog i ON s.item_id = i.item_id
LEFT JOIN shops sh ON s.shop_id = sh.shop_id
LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id
"""

_WELL_FORMED = ("regexp_full_match(date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') "
                "AND try_strptime(date, '%d.%m.%Y') IS NOT NULL")

INGEST_DAILY_SALES_SQL = f"""
SELECT strptime(date, '%d.%m.%Y')::DATE AS date, date_block_num, shop_id, item_id, item_price,
       item_cnt_day, loaded_at
FROM sales_train WHERE {_WELL_FORMED}
"""

REJECTED_SALES_ROWS_SQL = f"""
SELECT date AS raw_date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at,
       'date' AS reason
FROM sales_train WHERE NOT ({_WELL_FORMED})
"""

# Every job with an equivalent statement, by job name.
STATEMENTS = {
    "ingest_daily_sales": INGEST_DAILY_SALES_SQL,
    "rejected_sales_rows": REJECTED_SALES_ROWS_SQL,
    "orphan_sales_items": ORPHAN_SALES_ITEMS_SQL,
    "duplicate_sales_rows": DUPLICATE_SALES_ROWS_SQL,
    "enrich_sales": ENRICH_SALES_SQL,
    "requested_sales": REQUESTED_SALES_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "panel_key_grid": PANEL_KEY_GRID_SQL,
    "monthly_panel": MONTHLY_PANEL_SQL,
    "panel_handoff_reload": MONTHLY_PANEL_SQL,
    "panel_preview": PANEL_PREVIEW_SQL,
    "panel_shape": PANEL_SHAPE_SQL,
    "month_of_year_demand": MONTH_OF_YEAR_DEMAND_SQL,
    "category_demand": CATEGORY_DEMAND_SQL,
    "shop_demand": SHOP_DEMAND_SQL,
    "demand_profile_report": DEMAND_PROFILE_REPORT_SQL,
    "category_month_demand": CATEGORY_MONTH_DEMAND_SQL,
    "units_box_summary": UNITS_BOX_SUMMARY_SQL,
    "units_price_joint_bins": UNITS_PRICE_JOINT_BINS_SQL,
    "units_transactions_joint_bins": UNITS_TRANSACTIONS_JOINT_BINS_SQL,
    "panel_correlations": PANEL_CORRELATIONS_SQL,
    "outlier_filtered_panel": OUTLIER_FILTERED_PANEL_SQL,
    "next_month_label": NEXT_MONTH_LABEL_SQL,
    "infinite_unit_price_rows": INFINITE_UNIT_PRICE_ROWS_SQL,
    "unit_price": UNIT_PRICE_SQL,
    "item_price_range": ITEM_PRICE_RANGE_SQL,
    "price_features": PRICE_FEATURES_SQL,
    "rolling_unit_stats": ROLLING_UNIT_STATS_SQL,
    "unit_lags_and_trend": UNIT_LAGS_AND_TREND_SQL,
    "rolling_unit_sum_median": ROLLING_UNIT_SUM_MEDIAN_SQL,
    "conventional_window_features": CONVENTIONAL_WINDOW_FEATURES_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "time_split": TIME_SPLIT_SQL,
    "holdout_features": HOLDOUT_FEATURES_SQL,
    "target_mean_encodings": TARGET_MEAN_ENCODINGS_SQL,
    "training_matrix": TRAINING_MATRIX_SQL,
    "validation_matrix": VALIDATION_MATRIX_SQL,
    "latest_history_per_pair": LATEST_HISTORY_PER_PAIR_SQL,
    "scoring_frame": SCORING_FRAME_SQL,
    "scoring_shop_median_fill": SCORING_SHOP_MEDIAN_FILL_SQL,
    "scoring_matrix": SCORING_MATRIX_SQL,
    "cold_start_requests": COLD_START_REQUESTS_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "export_model_matrices": EXPORT_MODEL_MATRICES_SQL,
    "exported_matrices_reload": EXPORTED_MATRICES_RELOAD_SQL,
    "renamed_shops": RENAMED_SHOPS_SQL,
    "pair_sales_span": PAIR_SALES_SPAN_SQL,
    "sales_outside_history": SALES_OUTSIDE_HISTORY_SQL,
    "request_history_coverage": REQUEST_HISTORY_COVERAGE_SQL,
}
