"""Text exports: bad values cost only their own line, and exports with different columns load together.

All exports in this file are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfsight.operators.text_lines import load_text_lines, read_values
from shelfsight.plans.lines import load_partner_lines
from shelfsight.sources.tables import read_exports
from tests.compare import same_rows

HEADER = "LineID,RowSeq,OrderDate,UnitPrice,Discount,Cost,Quantity,Stock,LoadedAt\n"


def load(spark, tmp_path, *exports):
    paths = []
    for i, text in enumerate(exports):
        (tmp_path / f"{i}.csv").write_text(text, encoding="utf-8", newline="")
        paths.append(str(tmp_path / f"{i}.csv"))
    return load_text_lines(spark, read_exports(spark, paths), str(tmp_path / "out"))


def test_a_bad_value_quarantines_only_its_own_line(spark, tmp_path):
    stamp = "2024-09-18T01:02:03.000004Z"
    values = {"n/a": "malformed", "2.5": "unfit", "2.0": 2, "-3": -3, "1e3": "malformed", " 1": "malformed", "+1": "malformed",
              "9223372036854775807": 2 ** 63 - 1, "9223372036854775808": "unfit", "٣": "malformed", "007": 7, "1\n": "malformed",
              ".5": "malformed", "5.": "malformed", "1,000": "malformed", "": None, "9" * 60: "unfit", "-0.000": 0}
    rows = "".join(f'A-{i},{i},9/17/24,2.50,0,1,"{v}",4,{stamp}\n' for i, v in enumerate(values))
    result = load(spark, tmp_path, HEADER + rows + f"B,99,9/31/24,10.00005,0,1,x,1,soon\nC,100,,1,1,1,1,1,{stamp}\n")
    lines = {r.LineID: r for r in result.lines(spark).collect()}
    bad = {r.LineID: r for r in result.quarantine(spark).collect()}
    for i, (text, expected) in enumerate(values.items()):
        if isinstance(expected, str):
            assert (bad[f"A-{i}"].Quantity, bad[f"A-{i}"].Rejected) == (text, [f"Quantity: {expected}"])
        else:
            assert lines[f"A-{i}"].Quantity == expected
    assert lines["A-2"].Sales == Decimal("5.0000") and lines["A-2"].OrderDate == dt.date(2024, 9, 17)
    assert bad["B"].Rejected == ["LoadedAt: malformed", "OrderDate: malformed", "Quantity: malformed", "UnitPrice: unfit"]
    assert (bad["B"].OrderDate, bad["B"].UnitPrice) == ("9/31/24", "10.00005")
    assert bad["C"].Rejected == ["OrderDate: missing"]
    assert len(lines) + len(bad) == len(values) + 2 == result.all(spark).count()


def test_every_value_is_read_once_also_for_its_reason(spark):
    raw = spark.createDataFrame([("9/17/24", "", "1", "2.5")], "OrderDate string, LoadedAt string, Quantity string, UnitPrice string")
    plan = read_values(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(part) for part in ("gettimestamp(", "as timestamp)", "as bigint)", "as decimal(18,4))")] == [1, 1, 1, 1]


def test_missing_text_and_repeated_lines_stay_as_they_are(spark):
    rows = [(None, None, None), ("", "", ""), ("9/17/24", "", None), ("9/17/24", "x", "5"), ("9/17/24", "x", "5")]
    read = read_values(spark.createDataFrame(rows, "OrderDate string, Quantity string, Stock string")).collect()
    day, missing = dt.date(2024, 9, 17), ["OrderDate: missing"]
    assert [(*r[:3], r.Rejected, r.RawText and tuple(r.RawText)) for r in read] == [
        (None, None, None, missing, rows[0]), (None, None, None, missing, rows[1]), (day, None, None, [], None),
        *[(day, None, 5, ["Quantity: malformed"], rows[3])] * 2]


def test_exports_with_other_columns_load_in_any_order(spark, tmp_path):
    old = HEADER.replace("LineID", "LineID,ProductTitle") + 'A,"",1,9/17/24,1,0,1,2,3,\nB,,2,9/17/24,1,0,1,2,3,\n'
    new = 'Channel,"a.b",Stock,Quantity,Cost,Discount,UnitPrice,OrderDate,RowSeq,LineID\n" web\r\n""x""",,1,1,1,0,1,9/18/24,3,C\n'
    loads = []
    for name, exports in (("one", (old, new)), ("two", (new, old))):
        (tmp_path / name).mkdir()
        loads.append(load(spark, tmp_path / name, *exports).lines(spark))
    assert loads[0].columns == loads[1].columns
    same_rows(*([tuple(r) for r in df.collect()] for df in loads))
    rows = {r.LineID: r for r in loads[0].collect()}
    assert (rows["A"].ProductTitle, rows["B"].ProductTitle, rows["C"].ProductTitle) == ("", None, None)
    assert (rows["A"].Channel, rows["C"].Channel, rows["C"]["a.b"]) == (None, ' web\r\n"x"', None)


def test_partner_lines_are_loaded_or_quarantined_once(spark, sf001):
    rows = load_partner_lines(spark, sf001)
    reasons = {r.reason for r in rows.select(F.explode("Rejected").alias("reason")).distinct().collect()}
    assert {"OrderDate: missing", "OrderDate: malformed", "Quantity: malformed", "Quantity: unfit"} <= reasons
    assert rows.count() == rows.select("ExportRow").distinct().count() == spark.read.parquet(f"{sf001}/partner_lines.parquet").count()
