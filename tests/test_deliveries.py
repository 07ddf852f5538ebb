"""Deliveries merged into the bucketed sales table, and the daily summary that they keep up to date."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsight.operators import growth, kpis, turnover
from shelfsight.operators.bucket_table import BucketTable
from shelfsight.operators.deliveries import DailySummary, SalesTable, summary_as_lines
from shelfsight.operators.ingest import enrich, typed_lines
from shelfsight.operators.lines import latest_versions
from shelfsight.session import work_dir
from shelfsight.sources.tables import ORDER_LINES_SCHEMA, read_order_lines
from tests.compare import same_rows


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_a_small_delivery_rewrites_only_its_buckets(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    table = BucketTable(spark, scratch, ORDER_LINES_SCHEMA, buckets=16)
    assert table.read().count() == 0
    newest = raw.agg(F.max("RowSeq")).first()[0]
    table.merge(raw.where(F.col("RowSeq") < newest))
    first = table._folders(table.version())
    changed = table.merge(raw.where(F.col("RowSeq") == newest))
    second = table._folders(table.version())
    assert len(changed) == 1 and [b for b in second if second[b] != first.get(b)] == changed
    same_rows(rows_of(table.read()), rows_of(latest_versions(raw)))
    assert table.merge(raw) == [] and table.version() == 2
    assert sorted(os.listdir(f"{scratch}/data")) == ["version=1", "version=2"]


def test_a_merge_writes_rows_only_into_the_table_and_derives_columns_there(spark, scratch):
    table = BucketTable(spark, scratch, T.StructType.fromDDL("k string, seq long, v long, twice long"), "k", "seq", buckets=4,
                        derived=["twice"], derive=lambda rows: rows.withColumn("twice", F.col("v") * 2))
    others = set(os.listdir(work_dir(spark)))
    for rows in ([("a", 1, 1), ("a", 3, 2), ("b", 1, 3), (None, 9, 9)], [("a", 3, 7), ("a", 2, 8), ("b", 2, 4), ("c", 1, 5)]):
        table.merge(spark.createDataFrame(rows, "k string, seq long, v long"))
    assert sorted(rows_of(table.read())) == [("a", 3, 2, 4), ("b", 2, 4, 8), ("c", 1, 5, 10)]
    assert set(os.listdir(work_dir(spark))) == others


def test_a_merge_reads_the_delivery_once_to_compare_keys_and_once_to_write(spark, scratch):
    table = BucketTable(spark, scratch, T.StructType.fromDDL("k string, seq long"), "k", "seq", buckets=4)
    read = spark.sparkContext.accumulator(0)

    def delivery(*rows):
        def counted(row):
            read.add(1)
            return row
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), "k string, seq long")

    assert table.merge(delivery((None, 1))) == [] and table.version() is None
    for rows, reads in (([("a", 1), ("a", 2), ("b", 1)], 1), ([("a", 3), ("c", 1)], 2), ([("a", 3), ("c", 1)], 1)):
        before = read.value
        table.merge(delivery(*rows))
        assert read.value - before == reads * len(rows)
    assert sorted(rows_of(table.read())) == [("a", 3), ("b", 1), ("c", 1)] and table.version() == 2


def test_the_sales_table_tells_what_a_delivery_changed(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    table = SalesTable(spark, scratch, buckets=4)
    assert table.merge(raw.where("false"), "none").count() == 0
    first = table.merge(raw.where("RowSeq % 3 > 0"), "one").collect()
    assert first and all(r.LinesBefore == 0 and r.SalesBefore == 0 for r in first)
    assert table.merge(raw.where("RowSeq % 3 = 0"), "two").count() > 0
    assert table.merge(raw.where("RowSeq % 3 = 0"), "two").count() == 0
    same_rows(rows_of(table.lines()), rows_of(latest_versions(enrich(typed_lines(raw)))))
    assert table.quarantine().count() + typed_lines(raw).count() == raw.count()


@pytest.fixture
def summary(spark, odd, scratch):
    """Deliveries that came twice, were folded in between and came once more."""
    raw, part = read_order_lines(spark, odd), F.format_string("part-%d", F.col("RowSeq") % 4)
    table = DailySummary(spark, scratch)
    assert table.read() is None
    table.fold()
    table.apply(raw.where("RowSeq % 4 < 2"), part)
    table.apply(raw.where("RowSeq % 4 = 1"), part)
    table.fold()
    table.apply(raw.where("RowSeq % 4 = 1"), part)
    table.apply(raw.where("RowSeq % 4 > 1"), part)
    return table


def test_deliveries_count_once_however_they_are_cut(spark, odd, summary, tmp_path):
    raw = read_order_lines(spark, odd)
    whole = DailySummary(spark, str(tmp_path))
    whole.apply(raw, F.lit("all"))
    same_rows(rows_of(summary.read()), rows_of(whole.read()))
    summary.fold()
    same_rows(rows_of(summary.read()), rows_of(whole.read()))
    assert summary.quarantine().count() + typed_lines(raw).count() == raw.count()


@pytest.mark.parametrize("report", [
    lambda t: kpis.period_kpis(t, "Sales", "2024-09-30"),
    lambda t: kpis.period_kpis(t, "Quantity", "2024-09-30", to_date=True),
    lambda t: growth.growth_by(t, "Brand", "MTD", "2024-09-30"),
    lambda t: growth.growth_all_dimensions(t),
    lambda t: turnover.turnover(t, "Category", 3, as_of="2024-09-30"),
    lambda t: turnover.turnover(t, "Team"),
])
def test_reports_from_the_summary_equal_those_from_the_lines(spark, odd, summary, report):
    same_rows(rows_of(report(summary_as_lines(summary.read()))), rows_of(report(read_order_lines(spark, odd))))
