"""Loading CSV exports with quoted fields and columns of their own."""

from shelfsight.operators.load import load_lines
from shelfsight.operators.pnl import pnl_series, pnl_series_calendar
from shelfsight.operators.turnover import dead_stock, dead_stock_value
from shelfsight.sources.tables import read_order_lines, read_order_lines_csv


def test_quotes_line_breaks_and_extra_columns_survive_the_load(spark, tmp_path):
    # Made-up export with a doubled quote, a comma and a line break inside quoted fields.
    (tmp_path / "export.csv").write_text(
        'Channel,LineID,RowSeq,OrderDate,ProductTitle,Quantity\n'
        'web,SO1-1,1,9/17/24,"Lamp 12"", white",2\nshop,SO1-2,2,2024-09-17,"Two\nlines",1\n', encoding="utf-8")
    result = load_lines(spark, read_order_lines_csv(spark, str(tmp_path / "export.csv")), str(tmp_path / "out"))
    valid, = result.lines(spark).collect()
    bad, = result.quarantine(spark).collect()
    assert (valid.ProductTitle, valid.Quantity, valid.Channel) == ('Lamp 12", white', 2, "web")
    assert (bad.ProductTitle, bad.Channel) == ("Two\nlines", "shop")


def test_series_without_dated_lines_have_three_empty_rows(spark, odd):
    none = read_order_lines(spark, odd).where("false")
    for rows in (pnl_series(none).collect(), pnl_series_calendar(none).collect()):
        assert len(rows) == 3 and all(r.CurrentYear == r.LastYear == [] for r in rows)


def test_dead_stock_value_adds_up_to_the_products(spark, odd):
    lines = read_order_lines(spark, odd)
    products = sum(r.StockValue or 0 for r in dead_stock(lines).collect())
    brands = [r.StockValue for r in dead_stock_value(lines).collect()]
    assert products > 0 and abs(sum(brands) - products) < 1e-6 * products
