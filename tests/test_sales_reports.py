"""Sales page reports against the same reports written as SQL, on the regular and the odd tables."""

import pytest

from shelfsight.plans import sales as S
from tests.compare import assert_same

REPORTS = [
    (S.period_kpis_sales, S.PERIOD_KPIS_SALES_SQL),
    (S.period_kpis_profit, S.PERIOD_KPIS_PROFIT_SQL),
    (S.period_kpis_quantity, S.PERIOD_KPIS_QUANTITY_SQL),
    (S.period_kpis_to_date, S.PERIOD_KPIS_TO_DATE_SQL),
    (S.kpi_history_daily, S.KPI_HISTORY_DAILY_SQL),
    (S.period_rows, S.PERIOD_ROWS_SQL),
    (S.growth_category_ytd, S.GROWTH_CATEGORY_YTD_SQL),
    (S.growth_team_qtd, S.GROWTH_TEAM_QTD_SQL),
    (S.growth_brand_mtd, S.GROWTH_BRAND_MTD_SQL),
    (S.growth_subcategory_ytd, S.GROWTH_SUBCATEGORY_YTD_SQL),
    (S.growth_buyer_ytd, S.GROWTH_BUYER_YTD_SQL),
    (S.growth_category_ytd_to_date, S.GROWTH_CATEGORY_YTD_TO_DATE_SQL),
    (S.growth_all_dimensions, S.GROWTH_ALL_DIMENSIONS_SQL),
    (S.growth_history_brand_monthly, S.GROWTH_HISTORY_BRAND_MONTHLY_SQL),
    (S.growth_history_category_quarterly, S.GROWTH_HISTORY_CATEGORY_QUARTERLY_SQL),
    (S.kpi_history_daily_to_date, S.KPI_HISTORY_DAILY_TO_DATE_SQL),
    (S.growth_history_team_quarterly_profit, S.GROWTH_HISTORY_TEAM_QUARTERLY_PROFIT_SQL),
    (S.team_scorecard, S.TEAM_SCORECARD_SQL),
    (S.brand_rank_ytd, S.BRAND_RANK_YTD_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
