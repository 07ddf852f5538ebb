"""Load and hygiene jobs against the same reports written as SQL, and the laws they promise."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfsight.operators.lines import LineVersionTable, latest_versions
from shelfsight.operators.load import load_lines
from shelfsight.plans import lines as L
from shelfsight.sources.tables import read_order_lines
from shelfsight.plans.lines_sql import PARSED_LINES_SQL
from tests.compare import assert_same, duck, same_rows

REPORTS = [
    (L.ingest_order_lines, L.INGEST_ORDER_LINES_SQL),
    (L.load_sales_table, L.LOAD_SALES_TABLE_SQL),
    (L.load_partner_lines, L.LOAD_PARTNER_LINES_SQL),
    (L.nightly_sales_refresh, L.NIGHTLY_SALES_REFRESH_SQL),
    (L.daily_summary_refresh, L.DAILY_SUMMARY_REFRESH_SQL),
    (L.enrich_order_lines, L.ENRICH_ORDER_LINES_SQL),
    (L.dedupe_order_lines, L.DEDUPE_ORDER_LINES_SQL),
    (L.upsert_latest_line_version, L.UPSERT_LATEST_LINE_VERSION_SQL),
    (L.quality_report, L.QUALITY_REPORT_SQL),
    (L.catalog_conformance, L.CATALOG_CONFORMANCE_SQL),
    (L.late_lines_by_team, L.LATE_LINES_BY_TEAM_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_quality_report_has_every_check(spark, odd):
    rows = L.quality_report(spark, odd).collect()
    assert len(rows) == 27
    counts = {r["check"]: r["lines"] for r in rows}
    assert counts["rows"] == spark.read.parquet(f"{odd}/order_lines.parquet").count()
    assert counts["repeated_rows"] > 0 and counts["amended_line_ids"] > 0


def test_load_keeps_every_row_once(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    result = load_lines(spark, raw, scratch)
    typed = result.lines(spark)
    quarantine = result.quarantine(spark)
    assert typed.count() + quarantine.count() == raw.count()
    assert dict(typed.dtypes)["OrderDate"] == "date"
    _, expected = duck(odd, PARSED_LINES_SQL + "SELECT RowSeq FROM parsed WHERE parsed_date IS NULL")
    same_rows([(r[0],) for r in quarantine.select("RowSeq").collect()], expected)


def test_line_table_merge_is_order_and_batch_independent(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    expected = [tuple(r) for r in latest_versions(raw).collect()]
    # newest rows first, in three batches, then the whole delivery again
    newest_first = raw.withColumn("_b", F.ntile(3).over(Window.orderBy(F.col("RowSeq").desc())))
    table = LineVersionTable(spark, f"{scratch}/lines")
    for b in (1, 2, 3):
        table.merge(newest_first.where(F.col("_b") == b).drop("_b"))
    table.merge(raw)
    same_rows([tuple(r) for r in table.current().collect()], expected)
    assert table.current_version() == 4


def test_line_table_log_and_compaction(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    expected = [tuple(r) for r in latest_versions(raw).collect()]
    newest_first = raw.withColumn("_b", F.ntile(3).over(Window.orderBy(F.col("RowSeq").desc())))
    table = LineVersionTable(spark, f"{scratch}/log")
    table.append(newest_first.where(F.col("_b") == 1).drop("_b"), 0)
    table.append(newest_first.where(F.col("_b") == 2).drop("_b"), 1)
    table.append(newest_first.where(F.col("_b") == 2).drop("_b"), 1)  # a replayed batch
    table.compact()
    table.append(newest_first.where(F.col("_b") == 3).drop("_b"), 2)
    table.append(raw, 3)
    same_rows([tuple(r) for r in table.current().collect()], expected)
    table.compact()
    assert table.base.state() == (2, 3)
    same_rows([tuple(r) for r in table.current().collect()], expected)


def test_a_batch_that_lands_during_compaction_is_kept(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    early, late = raw.where("RowSeq % 2 = 0"), raw.where("RowSeq % 2 = 1")
    table = LineVersionTable(spark, f"{scratch}/busy")
    table.append(early, 0)
    read = table.current

    def landing(*args):
        state = read(*args)
        table.append(late, 1)
        return state

    table.current = landing
    table.compact()
    got = LineVersionTable(spark, f"{scratch}/busy").current()
    same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in latest_versions(raw).collect()])
