"""Star-schema reports against reference SQL over the shop tables."""

from __future__ import annotations

import pytest

from lakeetl.plans import star as s
from tests.oracle import assert_same_rows

CASES = [
    (s.sales_enriched, s.SALES_ENRICHED_SQL),
    (s.sales_units_by_territory_month, s.SALES_UNITS_BY_TERRITORY_MONTH_SQL),
    (s.customer_order_summary, s.CUSTOMER_ORDER_SUMMARY_SQL),
    (s.product_revenue_rank, s.PRODUCT_REVENUE_RANK_SQL),
    (s.sales_monthly_subcategory_revenue, s.SALES_MONTHLY_SUBCATEGORY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert assert_same_rows(job(spark, sf_dir), sql, sf_dir) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_dir, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/odd"), sql, f"{data_dir}/odd")
