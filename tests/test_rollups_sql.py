"""Rollups agree with their SQL statements on the test tables, dirty copy included."""

from __future__ import annotations

import pytest

from procura.operators import rollups
from procura.plans import jobs
from tests.conftest import assert_same_rows, duckdb_rows, tables_dir

CASES = [
    (jobs.supplier_kpis_job, rollups.SUPPLIER_KPIS_SQL),
    (jobs.supplier_scorecard_job, rollups.SUPPLIER_SCORECARD_SQL),
    (jobs.monthly_trends_job, rollups.MONTHLY_TRENDS_SQL),
    (jobs.category_scorecard_job, rollups.CATEGORY_SCORECARD_SQL),
    (jobs.country_scorecard_job, rollups.COUNTRY_SCORECARD_SQL),
    (jobs.supplier_monthly_kpis_job, rollups.SUPPLIER_MONTHLY_KPIS_SQL),
    (jobs.spend_by_country_category_job, rollups.SPEND_BY_COUNTRY_CATEGORY_SQL),
    (jobs.cumulative_category_spend_job, rollups.CUMULATIVE_CATEGORY_SPEND_SQL),
    (jobs.top_suppliers_by_spend_job, rollups.TOP_SUPPLIERS_BY_SPEND_SQL),
    (jobs.month_over_month_trends_job, rollups.MONTH_OVER_MONTH_TRENDS_SQL),
    (jobs.rolling_supplier_on_time_job, rollups.ROLLING_SUPPLIER_ON_TIME_SQL),
    (jobs.lead_time_stats_job, rollups.LEAD_TIME_STATS_SQL),
    (jobs.delivery_delay_histogram_job, rollups.DELIVERY_DELAY_HISTOGRAM_SQL),
    (jobs.watchlist_performance_job, rollups.WATCHLIST_PERFORMANCE_SQL),
    (jobs.defect_cost_by_supplier_job, rollups.DEFECT_COST_BY_SUPPLIER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rollup_matches_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duckdb_rows(sql, folder)
    assert_same_rows(got, want)
