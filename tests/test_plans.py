"""Plan shape: no cartesian products, no Python evaluation in report plans,
and only the needed feed columns are read."""

import re

import pytest

from tests.helpers import data_dir
from tillcraft.plans import reports

REPORTS = ["top_products_by_day_type", "store_quarterly_growth", "supplier_contribution",
           "seasonal_sales", "monthly_volatility", "product_affinity", "basket_pair_counts",
           "yearly_revenue_rollup", "half_year_sales", "daily_sales_spikes",
           "store_day_type_revenue", "product_quarterly_growth", "supplier_half_year_growth",
           "store_daily_spikes", "yearly_store_growth", "store_supplier_share",
           "top_customers_by_revenue", "sales_by_gender_month", "order_size_profile",
           "product_sales_span", "unsold_products", "customer_cohorts", "hourly_sales_profile",
           "approx_distinct_customers", "approx_line_sale_quantiles"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, name):
    plan = plan_of(getattr(reports, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad
    # Windows over fact data are always partitioned.
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not spec.startswith(("specifiedwindowframe", "unspecifiedframe")), spec


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(reports.store_quarterly_growth(spark, data_dir("sf0.001")))
    txn_scan = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "order_date" in s]
    assert txn_scan
    for s in txn_scan:
        for unused in ("time_id", "weekday", "quarter", "year:"):
            assert unused not in s
