"""Every report equals its DuckDB statement over the raw feeds.

Run on the small scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from tests.helpers import assert_rows_equal, data_dir, duck, spark_rows
from tillcraft.plans import reports as rp
from tillcraft.plans import warehouse as wh

CASES = [
    ("top_products_by_day_type", True),
    ("store_quarterly_growth", False),
    ("supplier_contribution", False),
    ("seasonal_sales", False),
    ("monthly_volatility", False),
    ("product_affinity", True),
    ("basket_pair_counts", False),
    ("yearly_revenue_rollup", False),
    ("half_year_sales", False),
    ("daily_sales_spikes", False),
    ("store_daily_spikes", False),
    ("store_quarterly_view", False),
    ("store_quarterly_for_year", False),
    ("store_day_type_revenue", False),
    ("product_quarterly_growth", False),
    ("supplier_half_year_growth", False),
    ("yearly_store_growth", False),
    ("store_supplier_share", False),
    ("top_customers_by_revenue", True),
    ("sales_by_gender_month", False),
    ("order_size_profile", False),
    ("product_sales_span", False),
    ("unsold_products", False),
    ("customer_cohorts", False),
    ("hourly_sales_profile", False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_report_matches_sql(spark, folder, name, ordered):
    path = data_dir(folder)
    actual = spark_rows(getattr(rp, name)(spark, path))
    expected = duck(path).execute(getattr(rp, f"{name.upper()}_SQL")).fetchall()
    # Percentages are rounded to two places; allow a tie to round either way.
    assert_rows_equal(actual, expected, ordered=ordered, tol=0.0100001)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table,sql", [("sales_lines", "SALES_LINES_SQL"),
                                       ("rejects", "REJECTS_SQL"),
                                       ("sales_orders", "SALES_ORDERS_SQL")])
def test_warehouse_tables_match_sql(spark, folder, table, sql):
    path = data_dir(folder)
    actual = spark_rows(wh.warehouse(spark, path).table(table))
    expected = duck(path).execute(getattr(wh, sql)).fetchall()
    assert_rows_equal(actual, expected)
