"""Buyers' reviews against the same reports written as SQL, on the regular and the odd tables."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from shelfsight.operators.baskets import bought_together
from shelfsight.operators.periods import Window
from shelfsight.operators.reviews import compare_windows
from shelfsight.plans import reviews as R
from tests.compare import assert_same, same_rows

REPORTS = [
    (R.promotion_week_review, R.PROMOTION_WEEK_REVIEW_SQL),
    (R.abc_classes_sku, R.ABC_CLASSES_SKU_SQL),
    (R.sales_growth_bridge, R.SALES_GROWTH_BRIDGE_SQL),
    (R.brands_bought_together, R.BRANDS_BOUGHT_TOGETHER_SQL),
    (R.stock_on_hand_history, R.STOCK_ON_HAND_HISTORY_SQL),
    (R.stockout_spells, R.STOCKOUT_SPELLS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_overlapping_windows_each_count_their_lines(spark):
    day = lambda n: dt.date(2024, 5, n)
    lines = spark.createDataFrame([("a", day(1), 4), ("a", day(2), 6), ("b", day(1), 5), ("c", day(2), None)],
                                  "BrandName string, OrderDate date, Sales int")
    got = compare_windows(lines, "Brand", Window(day(2), day(2)), {"OnBoth": Window(day(1), day(2))})
    assert {tuple(r) for r in got.collect()} == {("a", 6.0, 6 / 10 - 1), ("c", 0.0, None)}


def test_pairs_match_all_pairs_of_every_order(spark):
    rnd = random.Random(7)
    rows = [(f"{rnd.choice(['SO-', ''])}{rnd.randint(1, 30)}{rnd.choice(['-1', '-2', ''])}", rnd.choice([*"abcde", None]),
             rnd.choice([1, 2, 0, -1, None])) for _ in range(400)]
    orders = defaultdict(set)
    for line, brand, quantity in rows:
        if brand and (quantity or 0) > 0:
            orders[line.rpartition("-")[0] or line].add(brand)
    single = Counter(b for basket in orders.values() for b in basket)
    pairs = Counter(p for basket in orders.values() for p in itertools.combinations(sorted(basket), 2))
    got = bought_together(spark.createDataFrame(rows, "LineID string, BrandName string, Quantity long"))
    same_rows([tuple(r) for r in got.collect()],
              [(a, b, n, n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items()])


def test_growth_effects_add_up_to_the_change(spark, odd):
    rows = R.sales_growth_bridge(spark, odd).collect()
    assert rows
    for r in rows:
        assert math.isclose(r.LastPeriod + r.NewProducts + r.DroppedProducts + r.Volume + r.Price, r.CurrentPeriod, abs_tol=1e-6)
