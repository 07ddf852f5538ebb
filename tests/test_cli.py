"""The command line lists and runs the named reports."""

from shelfsight.__main__ import main, reports
from tests.compare import same_rows


def test_report_writes_parquet(spark, sf001, scratch):
    assert main(["report", "growth_brand_mtd", "--tables", sf001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_report_reads_the_loaded_table(spark, sf001, scratch):
    assert main(["load", "--tables", sf001, "--out", f"{scratch}/sales"]) == 0
    for out, extra in (("raw", []), ("typed", ["--loaded", f"{scratch}/sales"])):
        assert main(["report", "growth_brand_mtd", "--tables", sf001, "--out", f"{scratch}/{out}", *extra]) == 0
    same_rows(*[[tuple(r) for r in spark.read.parquet(f"{scratch}/{out}").collect()] for out in ("raw", "typed")])


def test_shown_reports_are_in_order(spark, sf001, capfd):
    assert main(["report", "growth_category_ytd", "--tables", sf001]) == 0
    shown = [line.split("|")[1].strip() for line in capfd.readouterr().out.splitlines() if line.startswith("|")][1:]
    assert len(shown) > 1 and shown == sorted(shown, key=lambda name: (name != "NULL", name))
