"""Streaming jobs: final state against the same jobs written as SQL, and restarts over files arriving in batches."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfsight.operators.lines import latest_versions
from shelfsight.plans import streams as ST
from shelfsight.sources.tables import ORDER_LINES_SCHEMA, read_order_lines
from shelfsight.streaming import jobs
from tests.compare import assert_same, duck, same_rows

JOBS = [
    (ST.stream_ingest_order_lines, ST.STREAM_INGEST_ORDER_LINES_SQL),
    (ST.stream_upsert_line_versions, ST.STREAM_UPSERT_LINE_VERSIONS_SQL),
    (ST.stream_latest_stock, ST.STREAM_LATEST_STOCK_SQL),
    (ST.stream_period_kpis, ST.STREAM_PERIOD_KPIS_SQL),
    (ST.stream_monthly_sales_late_cutoff, ST.STREAM_MONTHLY_SALES_LATE_CUTOFF_SQL),
    (ST.stream_turnover_status, ST.STREAM_TURNOVER_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_final_state_matches_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def _land(spark, odd, landing, part, parts=3):
    """Write one slice of the odd table (by position in RowSeq order) as a new file in the landing folder."""
    lines = read_order_lines(spark, odd)
    sliced = lines.withColumn("_part", F.ntile(parts).over(Window.orderBy("RowSeq")))
    sliced.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{landing}/part-{part}")


def test_restarts_neither_lose_nor_repeat(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    out = jobs.StreamOutputs(os.path.join(scratch, "out"))
    source = f"{landing}/*"
    _land(spark, odd, landing, 1)
    jobs.ingest_stream(spark, source, out)
    kpis = jobs.period_kpis_stream(spark, source, out)
    table = jobs.upsert_stream(spark, source, out)
    for part in (2, 3):
        _land(spark, odd, landing, part)
        # a restart: the same jobs, the same checkpoints, more files
        jobs.ingest_stream(spark, source, out)
        jobs.period_kpis_stream(spark, source, out)
        jobs.upsert_stream(spark, source, out)
    # the whole delivery arrives once more: nothing may change
    read_order_lines(spark, odd).coalesce(1).write.parquet(f"{landing}/part-again")
    ingested = jobs.ingest_stream(spark, source, out)
    jobs.period_kpis_stream(spark, source, out)
    jobs.upsert_stream(spark, source, out)

    typed = ingested.lines(spark)
    _, expected = duck(odd, ST.STREAM_INGEST_ORDER_LINES_SQL)
    same_rows([tuple(r) for r in typed.collect()], expected)
    assert typed.count() == typed.select("RowSeq").distinct().count()
    rows = read_order_lines(spark, odd).select("RowSeq").distinct().count()
    assert ingested.quarantine(spark).count() == rows - typed.count() > 0

    _, expected = duck(odd, ST.STREAM_PERIOD_KPIS_SQL)
    same_rows([tuple(r) for r in kpis.read().collect()], expected)

    same_rows([tuple(r) for r in table.current().collect()],
              [tuple(r) for r in latest_versions(read_order_lines(spark, odd)).collect()])


def test_closed_months_are_emitted_once_with_final_on_time_figures(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    out = jobs.StreamOutputs(os.path.join(scratch, "out"))
    source = f"{landing}/*"
    for part in (1, 2, 3):
        _land(spark, odd, landing, part)
        tables = jobs.monthly_sales_cutoff_stream(spark, source, out)
    closed = tables.read_closed()
    keys = ["Year", "Month", "CategoryName"]
    assert closed.count() == closed.select(*keys).distinct().count() > 0
    final = tables.figures.read()
    joined = closed.alias("c").join(final.alias("f"), [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys])
    assert joined.count() == closed.count()
    assert joined.where((F.col("c.Lines") != F.col("f.Lines"))
                        | (F.abs(F.col("c.Sales") - F.col("f.Sales")) > 1e-6)).count() == 0
    # every closed month closed before the latest load time seen
    last = spark.read.parquet(f"{landing}/*").agg(F.max("LoadedAt")).first()[0]
    assert closed.where(F.make_date("Year", "Month", F.lit(1)) > F.lit(last.date())).count() == 0


def test_a_line_delivered_months_late_is_kept(spark, odd, scratch):
    landing = os.path.join(scratch, "late-landing")
    lines = spark.read.schema(ORDER_LINES_SCHEMA).parquet(f"{odd}/order_lines.parquet")
    newest = lines.where("OrderDate = '9/17/24'").limit(1)
    newest.write.parquet(f"{landing}/1")
    late = newest.withColumns({"RowSeq": F.lit(-5).cast("bigint"), "LoadedAt": F.expr("LoadedAt - INTERVAL 87 DAYS")})
    out = jobs.StreamOutputs(os.path.join(scratch, "late"))
    jobs.ingest_stream(spark, f"{landing}/*", out)
    late.write.parquet(f"{landing}/2")
    typed = jobs.ingest_stream(spark, f"{landing}/*", out).lines(spark)
    assert sorted(r.RowSeq for r in typed.collect())[0] == -5 and typed.count() == 2


def test_ingest_keeps_no_state_and_drops_copies(spark, odd, scratch):
    landing, out = os.path.join(scratch, "blocks"), jobs.StreamOutputs(os.path.join(scratch, "blocks-out"))
    _land(spark, odd, landing, 1)
    table = jobs.ingest_stream(spark, f"{landing}/*", out)
    first = table.lines(spark).count()
    _land(spark, odd, landing, 2)
    jobs.ingest_stream(spark, f"{landing}/*", out)
    rows = table.lines(spark)
    assert rows.count() == rows.select("RowSeq").distinct().count() > first > 0
    assert not os.path.exists(f"{out.checkpoints}/lines/state")
