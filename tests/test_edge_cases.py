"""Hand-computed edge cases: thirteen made-up order lines and a made-up 21-month ramp.

The expected values follow from the report definitions: whole current periods
against to-date prior windows, clamped prior-year days, rounding half away from
zero, band edges, team 0, no-demand stock and the positional 13/8 split.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfsight.operators import growth, kpis, matrix, pnl, turnover
from shelfsight.operators.ingest import enrich, typed_lines
from shelfsight.sources.tables import ORDER_LINES_SCHEMA, read_order_lines_csv

# made-up lines; columns deliberately out of the usual order, and no LineID, SKU or dates of loading
EDGE_CSV = """RowSeq,OrderDate,CategoryName,SubcategoryName,BrandName,TeamID,BuyerFirstName,BuyerLastName,UnitPrice,Discount,Cost,Quantity,Stock
1,1/15/23,Apparel,Coats,Alder,1,Ana,Li,100,10,50,2,40
2,8/20/23,Apparel,Shirts,Alder,1,Ana,Li,50,0,20,4,30
3,9/10/23,Beauty,Skin,Birch,0,Bo,Wu,20,20,5,3,10
4,09/30/23,Home,Lamps,Cedar,2,Cy,,80,5,40,2,4
5,10/1/23,Apparel,Coats,Alder,1,Ana,Li,100,0,50,1,25
6,2/29/24,Apparel,Coats,Alder,1,Ana,Li,100,20,50,3,20
7,9/30/24,Apparel,Shirts,Alder,1,Ana,Li,50,5,20,4,12
8,9/5/24,Apparel,Coats,Alder,1,Ana,Li,100,0,50,1,8
9,7/4/24,Beauty,Skin,Birch,0,Bo,Wu,20,0,5,17,5
10,8/9/24,Toys,Blocks,Dune,2,Cy,,10,0,4,4,3
11,11/2/24,Toys,Kites,Elm,2,Cy,,30,0,10,2,6
12,3/3/24,Beauty,Hair,Fir,0,Bo,Wu,10,0,4,0,7
13,4/4/24,Beauty,Hair,Gum,0,Bo,Wu,10,0,4,1,
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "lines.csv"
    path.write_text(EDGE_CSV)
    return read_order_lines_csv(spark, str(path)).cache()


def _kpi(df, as_of, to_date=False):
    return {r["Range"]: r for r in kpis.period_kpis(df, "Sales", as_of, to_date).collect()}


def test_csv_binds_by_name(edge):
    assert edge.columns == [f.name for f in ORDER_LINES_SCHEMA.fields]
    row = edge.where(F.col("RowSeq") == 4).first()
    assert row["OrderDate"] == "09/30/23" and row["BuyerLastName"] is None and float(row["Discount"]) == 5


def test_enrich_totals_and_buyer_names(edge):
    rows = enrich(typed_lines(edge)).collect()
    assert sum(r["Sales"] for r in rows) == 1600
    assert sum(r["Profit"] for r in rows) == 870
    assert sorted(r["RowSeq"] for r in rows if r["BuyerName"] is None) == [4, 10, 11]


@pytest.mark.parametrize("as_of,to_date,rng,cur,prior,grow", [
    ("2024-09-30", False, "YTD", 970, 530, 0.830189),
    ("2024-09-30", False, "QTD", 660, 350, 0.885714),
    ("2024-09-30", False, "MTD", 280, 150, 0.866667),
    ("2024-09-30", True, "YTD", 910, 530, 0.716981),
    ("2024-08-15", False, "QTD", 660, 200, 2.3),
    ("2024-08-15", True, "QTD", 380, 0, None),
    ("2024-08-31", False, "QTD", 660, 350, 0.885714),
    ("2024-02-29", False, "MTD", 240, 0, None),
])
def test_period_kpis(edge, as_of, to_date, rng, cur, prior, grow):
    row = _kpi(edge, as_of, to_date)[rng]
    assert row["CurrentPeriod"] == cur and row["LastPeriod"] == prior
    if grow is None:
        assert row["Growth"] is None
    else:
        assert math.isclose(row["Growth"], grow, abs_tol=5e-7)


def test_empty_input_gives_three_zero_rows(spark):
    empty = spark.createDataFrame([], ORDER_LINES_SCHEMA)
    rows = kpis.period_kpis(empty, "Sales", "2024-09-30").collect()
    assert [(r["Range"], r["CurrentPeriod"], r["LastPeriod"], r["Growth"]) for r in rows] == [
        ("YTD", 0, 0, None), ("QTD", 0, 0, None), ("MTD", 0, 0, None)]
    assert growth.growth_by(empty, "Brand").count() == 0
    assert turnover.turnover(empty, "Brand").count() == 0


def test_growth_by_brand(edge):
    got = {r["BrandName"]: (r["YTD"], r["YTD_Growth"]) for r in growth.growth_by(edge, "Brand", "YTD").collect()}
    assert set(got) == {"Alder", "Birch", "Dune", "Elm", "Fir", "Gum"}
    assert got["Alder"][0] == 520 and math.isclose(got["Alder"][1], 0.368421, abs_tol=5e-7)
    assert got["Birch"] == (340, None)
    assert {b: got[b] for b in ("Dune", "Elm", "Fir", "Gum")} == {
        "Dune": (40, None), "Elm": (60, None), "Fir": (0, None), "Gum": (10, None)}


def _cells(df, key):
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    return {r[key]: {m: r[m] for m in months if r[m] is not None} for r in df.collect()}


def test_matrices_and_drill_down(edge):
    assert _cells(matrix.monthly_matrix(edge, 2024, "Category"), "CategoryName") == {
        "Apparel": {"Feb": 240, "Sep": 280}, "Beauty": {"Mar": 0, "Apr": 10, "Jul": 340},
        "Toys": {"Aug": 40, "Nov": 60}}
    assert _cells(matrix.monthly_matrix(edge, 2024, "Brand", member="Alder"), "SubcategoryName") == {
        "Coats": {"Feb": 240, "Sep": 100}, "Shirts": {"Sep": 180}}
    assert _cells(matrix.monthly_matrix(edge, 2024, "Team", member=0), "BrandName") == {
        "Birch": {"Jul": 340}, "Fir": {"Mar": 0}, "Gum": {"Apr": 10}}


def test_turnover_and_status_by_brand(edge):
    report = turnover.with_stock_status(turnover.turnover(edge, "Brand"), "Turnover")
    got = {r["BrandName"]: r for r in report.collect()}
    expected = {
        "Alder": (200, 2500, 3, 25, 375, 250, "🥶"), "Birch": (170, 0, 10, 10, 0, 30, "😥"),
        "Cedar": (150, 300, 2, 4, 60, 60, "😊"), "Dune": (40, 30, 4, 3, 23, 23, "🥵"),
        "Elm": (60, 180, 2, 6, 90, 90, "🥶"), "Fir": (0, 70, 0, 7, None, None, "🥶"),
        "Gum": (10, None, 1, None, None, None, "🥵"),
    }
    assert set(got) == set(expected)
    for brand, (avg_s, sv, avg_q, stock, dollar, units, status) in expected.items():
        r = got[brand]
        assert (r["AvgSales_12M"], r["StockValue"], r["AvgQuantity_12M"], r["Stock"]) == (avg_s, sv, avg_q, stock)
        assert (r["DollarTurnover"], r["Turnover"], r["TurnoverStatus"]) == (dollar, units, status)


def test_trailing_turnover_uses_latest_row_of_latest_month(edge):
    got = {r["BrandName"]: r for r in turnover.turnover(edge, "Brand", 3, as_of="2024-09-30").collect()}
    assert set(got) == {"Alder", "Birch", "Dune"}
    assert (got["Alder"]["Stock"], got["Alder"]["DollarTurnover"], got["Alder"]["Turnover"]) == (8, 86, 48)


@pytest.fixture(scope="module")
def ramp(spark):
    # made-up ramp: one line a month, January 2023 to September 2024, quantity i and stock 100 - i
    from decimal import Decimal
    rows = []
    for i in range(1, 22):
        y, m = 2023 + (i - 1) // 12, (i - 1) % 12 + 1
        rows.append((f"SO{i:012d}-01", i, f"{m}/15/{y % 100}", "Cat", "Sub", "Only", 1, "Ana", "Li", "SK1", "t",
                     Decimal(10), Decimal(0), Decimal(6), i, 100 - i, dt.datetime(y, m, 16)))
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def test_pnl_series_split_by_position_and_by_year(ramp):
    by_pos = {r["Item"]: r for r in pnl.pnl_series(ramp).collect()}
    assert by_pos["Sales"]["LastYear"] == [10.0 * i for i in range(1, 14)]
    assert by_pos["Sales"]["CurrentYear"] == [10.0 * i for i in range(14, 22)]
    assert by_pos["Cost"]["CurrentYear"] == [6.0 * i for i in range(14, 22)]
    by_year = {r["Item"]: r for r in pnl.pnl_series_calendar(ramp, 2024).collect()}
    assert by_year["Sales"]["LastYear"] == [10.0 * i for i in range(1, 13)]
    assert by_year["Sales"]["CurrentYear"] == [10.0 * i for i in range(13, 22)]


def test_short_series_give_short_lists(ramp):
    short = {r["Item"]: r for r in pnl.pnl_series(ramp.where(F.col("RowSeq") <= 5)).collect()}
    assert short["Profit"]["LastYear"] == [4.0 * i for i in range(1, 6)] and short["Profit"]["CurrentYear"] == []


def test_ramp_turnover_merges_years_by_month_number(ramp):
    r = turnover.turnover(ramp, "Brand").first()
    assert r["Quantity_12M"] == [14, 16, 18, 20, 22, 24, 26, 28, 30, 10, 11, 12]
    assert (r["AvgQuantity_12M"], r["Stock"], r["Turnover"]) == (19.25, 88, 137)
    t = turnover.turnover(ramp, "Brand", 3, as_of="2024-02-29").first()
    assert t["Quantity_3M"] == [12, 13, 14]
    assert (t["AvgQuantity_3M"], t["Stock"], t["Turnover"]) == (13, 86, 198)


def test_nan_marks_undefined_values_when_asked(edge):
    kpi = {r["Range"]: r for r in kpis.period_kpis(edge, "Sales", "2024-02-29", nan=True).collect()}
    assert math.isnan(kpi["MTD"]["Growth"]) and not math.isnan(kpi["YTD"]["Growth"])
    birch = {r["BrandName"]: r for r in growth.growth_by(edge, "Brand", "YTD", nan=True).collect()}["Birch"]
    assert birch["YTD"] == 340 and math.isnan(birch["YTD_Growth"])
    apparel = {r["CategoryName"]: r for r in matrix.monthly_matrix(edge, 2024, "Category", nan=True).collect()}
    assert apparel["Apparel"]["Feb"] == 240 and math.isnan(apparel["Apparel"]["Jan"])
