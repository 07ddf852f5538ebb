"""Plan shape and cross-report laws.

Plans: building a report runs no Spark job; no report evaluates Python per row;
on a typed table the date range reaches the Parquet reader; each report scans
the line table once. Laws: the reports add up to one another, and results do
not depend on how the input is partitioned.
"""

import math

import pytest
from pyspark.sql import DataFrameWriter

from shelfsight.operators import growth, kpis, matrix, pnl, reviews, turnover
from shelfsight.operators.load import ORDER_DAY, load_lines
from shelfsight.__main__ import reports
from shelfsight.plans import lines as line_jobs, sales
from shelfsight.sources.tables import LoadedTables, read_order_lines
from tests.compare import same_rows

# every named job that only reads: loads, page refreshes, upserts, ranked classes, baskets, streams and model fits write or train
_WRITES_OR_TRAINS = {"ingest_order_lines", "load_sales_table", "load_partner_lines", "nightly_sales_refresh",
                     "daily_summary_refresh", "abc_classes_sku", "brands_bought_together", "upsert_latest_line_version", "sales_page_refresh",
                     "overview_page_refresh", "inventory_page_refresh", "brand_sales_clusters",
                     "stockout_risk_model"}
REPORT_JOBS = [job for name, job in sorted(reports().items())
               if not name.startswith("stream_") and name not in _WRITES_OR_TRAINS]
# its total is a scalar subquery over the same per-SKU shuffle, reused when the plan runs
_REUSED_SCAN = {"approx_top_skus_quantity"}
# a second scan reads these two columns only
_KEY_SCAN = {"quality_report": "ReadSchema: struct<LineID:string,RowSeq:bigint>",
             "demand_forecast_brand": "ReadSchema: struct<OrderDate:string,Quantity:bigint>"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_building_runs_no_job_and_no_python(spark, sf001, job):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = job(spark, sf001)
    plan = _plan(df)
    assert set(tracker.getJobIdsForGroup(None)) == before
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if job.__name__ in _KEY_SCAN:
        assert plan.count("order_lines.parquet") == 2 and _KEY_SCAN[job.__name__] in plan
    elif job.__name__ not in _REUSED_SCAN:
        assert plan.count("order_lines.parquet") == 1


def test_product_classes_read_the_lines_once_and_never_in_python(spark, odd, monkeypatch):
    stored = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, write=DataFrameWriter.parquet: (
        stored.append(_plan(self._df)), write(self, path)))
    classes = reviews.abc_classes(read_order_lines(spark, odd), 2024)
    assert len(stored) == 1 and stored[0].count("order_lines.parquet") == 1
    assert "order_lines.parquet" not in _plan(classes)
    assert "EvalPython" not in stored[0] + _plan(classes)


@pytest.fixture(scope="module")
def typed(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("typed"))
    result = load_lines(spark, read_order_lines(spark, odd), out, with_measures=True)
    return result.lines(spark)


@pytest.mark.parametrize("report", [
    lambda t: kpis.period_kpis(t, "Sales", "2024-09-30"),
    lambda t: growth.growth_by(t, "Brand", "MTD", "2024-09-30"),
    lambda t: matrix.monthly_matrix(t, 2024, "Category"),
    lambda t: turnover.turnover(t, "Brand", 3, as_of="2024-09-30"),
])
def test_date_range_reaches_the_parquet_reader(typed, report):
    plan = _plan(report(typed))
    pushed = plan[plan.index("PushedFilters"):].split("]", 1)[0]
    assert ORDER_DAY in pushed and ("GreaterThanOrEqual" in pushed or "LessThanOrEqual" in pushed)


def test_named_reports_read_the_loaded_table(spark, odd, tmp_path):
    result = load_lines(spark, read_order_lines(spark, odd), str(tmp_path), with_measures=True)
    loaded = LoadedTables(odd, result.lines)
    for job in (sales.growth_brand_mtd, sales.team_scorecard):
        report = job(spark, loaded)
        assert "order_lines.parquet" not in _plan(report)
        same_rows([tuple(r) for r in report.collect()], [tuple(r) for r in job(spark, odd).collect()])
    plan = _plan(sales.growth_brand_mtd(spark, loaded))
    assert ORDER_DAY in plan[plan.index("PushedFilters"):].split("]", 1)[0]


def test_sales_equals_profit_plus_cost(spark, odd):
    for r in pnl.monthly_pnl(read_order_lines(spark, odd)).collect():
        assert math.isclose(r["Sales"], r["Profit"] + r["Cost"], rel_tol=1e-12, abs_tol=1e-6)


def test_growth_groups_add_up_to_the_kpis(spark, odd):
    raw = read_order_lines(spark, odd)
    kpi = {r["Range"]: r["CurrentPeriod"] for r in kpis.period_kpis(raw, "Sales", "2024-09-30").collect()}
    for dim in ("Category", "Team", "Brand"):
        for rng in ("YTD", "QTD", "MTD"):
            total = sum(r[rng] for r in growth.growth_by(raw, dim, rng, "2024-09-30").collect())
            assert math.isclose(total, kpi[rng], rel_tol=1e-9)


def test_matrix_rows_add_up_and_drill_downs_add_up_to_their_parent(spark, odd):
    raw = read_order_lines(spark, odd)
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    ytd = {r["CategoryName"]: r["YTD"] for r in growth.growth_by(raw, "Category", "YTD", "2024-09-30").collect()}
    for r in matrix.monthly_matrix(raw, 2024, "Category").collect():
        assert math.isclose(sum(r[m] or 0 for m in months), ytd[r["CategoryName"]], rel_tol=1e-9)
    parent = {r["TeamID"]: r for r in matrix.monthly_matrix(raw, 2024, "Team").collect()}[0]
    child = matrix.monthly_matrix(raw, 2024, "Team", member=0).collect()
    for m in months:
        assert math.isclose(sum(r[m] or 0 for r in child), parent[m] or 0, rel_tol=1e-9, abs_tol=1e-9)


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = read_order_lines(spark, odd)
    shuffled = raw.repartition(13, "SKU")
    for report in (lambda t: turnover.turnover(t, "Brand"), lambda t: growth.growth_all_dimensions(t),
                   lambda t: kpis.kpi_history(t, "2024-01-01", "2024-03-31")):
        same_rows([tuple(r) for r in report(shuffled).collect()], [tuple(r) for r in report(raw).collect()])


@pytest.mark.parametrize("report", [
    lambda t: growth.growth_by(t, "Brand", "YTD"),
    lambda t: growth.growth_all_dimensions(t),
    lambda t: matrix.monthly_matrix(t, 2024, "Brand"),
    lambda t: turnover.turnover(t, "SKU"),
    lambda t: pnl.monthly_pnl(t),
])
def test_grouped_reports_combine_before_the_shuffle(spark, sf001, report):
    # a hot brand or product collapses to one partial row per task before any exchange
    plan = _plan(report(read_order_lines(spark, sf001)))
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "partial_" in plan[first_exchange:]


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    jobs = [line_jobs.quality_report, line_jobs.late_lines_by_team, sales.kpi_history_daily]
    expected = [[tuple(r) for r in job(spark, odd).collect()] for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job, rows in zip(jobs, expected):
            same_rows([tuple(r) for r in job(spark, odd).collect()], rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
