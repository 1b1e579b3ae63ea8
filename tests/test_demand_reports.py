"""Reports on late records, launches, past group demand and plans against plain versions.  All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.columns import rounded
from shelfcast.operators.shift import distribution_shift
from shelfcast.plans.group_history import group_history_features

SALES = "date_block_num int, shop_id bigint, item_id bigint, item_cnt_day int"


def some_sales(n=400, months=9, seed=3):
    draw = random.Random(seed)
    return [(draw.randrange(months), draw.randrange(4), draw.randrange(12), draw.choice([-2, -1, 1, 1, 2, 5]))
            for _ in range(n)]


def test_past_demand_of_groups_equals_a_plain_mean(spark):
    rows = list({r[:3]: r for r in some_sales(250, 16)}.values())
    category = {item: item % 3 for item in range(11)}  # the last item is missing from the catalog
    found = group_history_features(
        spark.createDataFrame(rows, "date_block_num int, shop_id bigint, item_id bigint, item_cnt bigint"),
        spark.createDataFrame(list(category.items()), "item_id bigint, item_category_id bigint")).collect()
    assert len(found) == len(rows)

    def mean(block, same):
        units = [n for b, shop, item, n in rows if b == block and same(shop, item)]
        return pytest.approx(sum(units) / len(units)) if units else None

    for r in found:
        for k in (1, 2, 3, 12):
            then = r.date_block_num - k
            assert r[f"item_lag{k}"] == mean(then, lambda _, item: item == r.item_id)
            assert r[f"shop_lag{k}"] == mean(then, lambda shop, _: shop == r.shop_id)
            own = category.get(r.item_id)
            assert r[f"category_lag{k}"] == mean(then, lambda _, item: own is not None and category.get(item) == own)


def test_distribution_shift_equals_a_plain_comparison(spark):
    draw = random.Random(1)
    first = [(draw.choice([None, .1 + .2, 1., 2.]), draw.gauss(0, 1), None, 1.) for _ in range(300)]
    second = [(draw.choice([.3, 2., 7.]), draw.gauss(.4, 2), 1., 1. + 1e-12) for _ in range(200)]
    cols = ["a", "b", "c", "d"]
    schema = ", ".join(f"{c} double" for c in cols)
    one, two = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    found = {r["column"]: tuple(r)[1:] for r in distribution_shift(one, two, cols).collect()}
    for i, name in enumerate(cols):
        xs, ys = ([round(r[i], 6) for r in rows if r[i] is not None] for rows in (first, second))
        if not xs:
            assert found[name] == (None, None, 1.)
            continue
        gap = max(abs(sum(x <= v for x in xs) / len(xs) - sum(y <= v for y in ys) / len(ys)) for v in xs + ys)
        assert found[name] == (pytest.approx(gap), pytest.approx(sum(xs) / len(xs), abs=1e-6),
                               pytest.approx(sum(ys) / len(ys), abs=1e-6))
    swapped = distribution_shift(two, one.unionByName(one), cols).collect()
    assert {r["column"]: r.distance for r in swapped} == {c: pytest.approx(v[0]) for c, v in found.items()}


def test_whole_numbers_are_not_rounded_again(spark):
    values = [0.0, -3.0, 1e300, 2.5, 0.1 + 0.2, 1234.5678915, -0.0000004, float("nan"), float("inf"), None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert rows.where(~rounded("v", 6).eqNullSafe(F.round("v", 6))).isEmpty()
