"""Sketches, forecasts and models: checked against brute force, exact SQL and held-out accuracy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfsight.operators import demand, models
from shelfsight.plans import insights as IN
from tests.compare import assert_same, duck
from shelfsight.plans.lines_sql import DATED_LINES_SQL
from shelfsight.sources.tables import ORDER_LINES_SCHEMA, read_order_lines


def test_smoothed_demand_matches_sql(spark, sf001, odd):
    assert assert_same(IN.smoothed_demand_brand(spark, sf001), sf001, IN.SMOOTHED_DEMAND_BRAND_SQL, rel=1e-9) > 0
    assert_same(IN.smoothed_demand_brand(spark, odd), odd, IN.SMOOTHED_DEMAND_BRAND_SQL, rel=1e-9)


def test_distinct_estimates_within_bounds(spark, odd):
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in IN.approx_distinct_skus_brand_month(spark, odd).collect()}
    _, exact = duck(odd, DATED_LINES_SQL + """
        SELECT BrandName, year(OrderDate), month(OrderDate), COUNT(*), COUNT(DISTINCT SKU)
        FROM lines GROUP BY ALL""")
    assert len(got) == len(exact)
    for brand, y, m, n, distinct in exact:
        lines, estimate = got[(brand, y, m)]
        assert lines == n
        if distinct < 100:
            assert estimate == distinct
        else:
            assert abs(estimate - distinct) <= 0.05 * distinct


def test_quantiles_within_rank_bounds(spark, odd):
    got = {r["CategoryName"]: r for r in IN.approx_unit_price_quantiles(spark, odd).collect()}
    _, prices = duck(odd, "SELECT CategoryName, CAST(UnitPrice AS DOUBLE) FROM order_lines WHERE UnitPrice IS NOT NULL")
    groups = {}
    for cat, price in prices:
        groups.setdefault(cat, []).append(price)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        arr = np.array(values)
        n = len(arr)
        assert got[cat]["Lines"] == n
        for p, col in ((0.5, "P50"), (0.9, "P90")):
            v = got[cat][col]
            assert v in set(values)
            assert (arr <= v).sum() >= (p - 0.01) * n
            assert (arr >= v).sum() >= (1 - p - 0.01) * n


def test_top_skus_within_bounds(spark, odd):
    got = {r["SKU"]: r["Units"] for r in IN.approx_top_skus_quantity(spark, odd).collect()}
    _, exact = duck(odd, DATED_LINES_SQL + "SELECT SKU, CAST(SUM(Quantity) AS BIGINT) FROM lines WHERE Quantity IS NOT NULL GROUP BY SKU")
    total = sum(u for _, u in exact)
    units = dict(exact)
    for sku, u in units.items():
        if u >= 0.002 * total:
            assert sku in got
        if u < 0.001 * total:
            assert sku not in got
    for sku, u in got.items():
        assert abs(u - units[sku]) <= 0.0001 * total


def _holt(series, alpha=0.3, beta=0.1):
    level, trend = series[0], (series[1] if len(series) > 1 else series[0]) - series[0]
    for x in series[1:]:
        prev = level
        level = alpha * x + (1 - alpha) * (level + trend)
        trend = beta * (level - prev) + (1 - beta) * trend
    return max(level + trend, 0.0)


def test_holt_forecast_matches_brute_force(spark):
    # made-up monthly units for three brands over six months, one with a gap
    rows = []
    units = {"Up": [1, 2, 3, 5, 8, 13], "Flat": [4, 4, 4, 4, 4, 4], "Gap": [3, 0, 0, 6, 0, 2]}
    seq = 0
    for brand, series in units.items():
        for i, q in enumerate(series):
            if q == 0:
                continue
            seq += 1
            rows.append(_line(seq, dt.date(2024, i + 1, 10), brand, q))
    lines = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    got = {r["BrandName"]: r for r in demand.holt_forecast(lines, "Brand", "2024-01", "2024-06").collect()}
    for brand, series in units.items():
        assert math.isclose(got[brand]["ForecastQuantity"], _holt([float(x) for x in series]), rel_tol=1e-12)
        assert got[brand]["LastQuantity"] == series[-1]
        assert got[brand]["ForecastMonth"] == dt.date(2024, 7, 1)


def _seasonal(series, total, alphas=(0.1, 0.3, 0.5)):
    """(error, no season, weight, forecast) of the best smoothing, by plain loops."""
    n, factors = len(series), []
    for month in range(12):
        near = {k: total[max(k - 6, 0):k + 6] for k in range(month, n, 12)}
        ratios = [total[k] * len(x) / sum(x) for k, x in near.items() if sum(x)]
        factors.append(max(sum(ratios) / len(ratios), 0.05) if ratios and n >= 12 else 1.0)
    tried = []
    for plain in (False, True):
        season = [1.0] * 12 if plain else factors
        for alpha in alphas:
            level, error = series[0] / season[0], 0.0
            for i in range(1, n):
                if i >= n - n // 2:
                    error += abs(series[i] - level * season[i % 12])
                level = alpha * series[i] / season[i % 12] + (1 - alpha) * level
            tried.append((error, plain, alpha, max(level * season[n % 12], 0.0)))
    return min(tried)


@pytest.mark.parametrize("end", ["2024-12", "2024-03", "2023-07", "2023-01"])
def test_seasonal_forecast_matches_plain_loops(spark, end):
    # made-up units: a brand with a November peak, one without a season, one that sells seldom
    last = (int(end[:4]) - 2023) * 12 + int(end[-2:])
    units = {"Peak": [10 + i + 40 * (i % 12 == 10) for i in range(last)], "Even": [20 + i % 3 for i in range(last)],
             "Seldom": [5 * (i % 7 == 0) for i in range(last)]}
    rows = [_line(100 * k + i, dt.date(2023 + i // 12, i % 12 + 1, 9), brand, q)
            for k, (brand, series) in enumerate(units.items()) for i, q in enumerate(series) if q]
    lines = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    got = {r["BrandName"]: r for r in demand.seasonal_forecast(lines, "Brand", "2023-01", end).collect()}
    total = [sum(month) for month in zip(*units.values())]
    for brand, series in units.items():
        error, plain, alpha, forecast = _seasonal(series, total)
        assert got[brand]["ForecastQuantity"] == pytest.approx(forecast)
        assert got[brand]["PastError"] == pytest.approx(error / max(last // 2, 1))
        assert got[brand]["LastQuantity"] == series[-1] and got[brand]["ForecastMonth"] == dt.date(2023 + last // 12, last % 12 + 1, 1)
    if end == "2024-12":
        assert got["Peak"]["Seasonal"]


def test_seasonal_forecast_misses_less_than_the_trend(spark, sf001):
    lines = read_order_lines(spark, sf001)
    sold = {r["BrandName"]: r["Units"] for r in demand.monthly_units(lines).collect()}
    missed = {demand.seasonal_forecast: 0.0, demand.holt_forecast: 0.0}
    for forecast in missed:
        for end in ("2024-04", "2024-08", "2024-11"):
            missed[forecast] += sum(abs(r["ForecastQuantity"] - sold[r["BrandName"]][12 + int(end[-2:])])
                                    for r in forecast(lines, "Brand", "2023-01", end).collect())
    assert missed[demand.seasonal_forecast] < 0.92 * missed[demand.holt_forecast]


def _line(seq, day, brand, qty, stock=10, price="10"):
    from decimal import Decimal
    return (f"SO{seq:012d}-01", seq, f"{day.month}/{day.day}/{day.year % 100:02d}", "Cat", "Sub", brand, 1,
            "Ana", "Li", f"SK{brand}", "title", Decimal(price), Decimal("0"), Decimal("5"), qty, stock,
            dt.datetime(day.year, day.month, day.day, 12))


def test_clusters_recover_made_up_shapes(spark):
    # made-up brands with three clearly different monthly sales shapes
    shapes = {
        "holiday": [1] * 10 + [10, 10] + [1] * 10 + [10, 10],
        "summer": [1] * 5 + [10, 10, 10] + [1] * 9 + [10, 10, 10] + [1] * 2,
        "rising": list(range(1, 25)),
    }
    rows, seq = [], 0
    for kind, shape in shapes.items():
        for copy in range(4):
            for i, q in enumerate(shape):
                seq += 1
                rows.append(_line(seq, dt.date(2023 + i // 12, i % 12 + 1, 5), f"{kind}{copy}", q * (copy + 1)))
    lines = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    got = {r["BrandName"]: r["Cluster"] for r in models.sales_curve_clusters(lines, "Brand", k=3).collect()}
    for kind in shapes:
        assert len({got[f"{kind}{c}"] for c in range(4)}) == 1
    assert len({got[f"{kind}0"] for kind in shapes}) == 3


def test_stockout_model_beats_chance_on_held_out_months(spark, sf001):
    panel = models.stock_panel(read_order_lines(spark, sf001)).where(F.col("StockOut").isNotNull())
    train = panel.where(F.col("Month") < "2024-05-01")
    test = panel.where(F.col("Month") >= "2024-05-01")
    assembler, model = models.fit_stockout_model(train)
    scored = models.score_stockout(assembler, model, test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="RiskScore", labelCol="StockOut").evaluate(scored)
    assert auc > 0.58


@pytest.mark.parametrize("job", [IN.demand_forecast_brand, IN.brand_sales_clusters, IN.stockout_risk_model])
def test_free_form_jobs_run_on_odd_rows(spark, odd, job):
    assert job(spark, odd).count() > 0


def test_forecast_carries_the_latest_stock_reading_of_the_span(spark, odd):
    got = {r["BrandName"]: r for r in IN.demand_forecast_brand(spark, odd).collect()}
    _, latest = duck(odd, DATED_LINES_SQL + """
        SELECT BrandName, arg_max_null(Stock, RowSeq) FROM lines
        WHERE OrderDate BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY BrandName""")
    assert len(got) == len(latest)
    for brand, stock in latest:
        assert got[brand]["Stock"] == stock
        if stock is not None and got[brand]["ForecastQuantity"] > 0:
            expected = round(stock / got[brand]["ForecastQuantity"] * 30)
            assert abs(got[brand]["ProjectedDaysOfSupply"] - expected) <= 1


def test_models_without_anything_to_learn_from(spark, odd):
    lines = read_order_lines(spark, odd)
    assert models.sales_curve_clusters(lines.where("false")).count() == 0
    assert models.stockout_risk(lines.where("false")).count() == 0
    one_month = models.stockout_risk(lines.where("OrderDate = '9/17/24'")).collect()
    assert one_month and all(r.RiskScore is None for r in one_month)
