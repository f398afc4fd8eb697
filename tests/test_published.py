"""Reports over the published warehouse equal reports over the raw feeds,
and a year filter prunes the month-partitioned sales lines."""

from tests.helpers import assert_rows_equal, data_dir, spark_rows
from tillcraft.operators import reports as r
from tillcraft.plans.loads import nightly_refresh
from tillcraft.plans.warehouse import PublishedWarehouse, warehouse


def test_reports_from_published_tables(spark, tmp_path):
    path = data_dir("sf0.001")
    counts = {x.table_name: x.row_count for x in nightly_refresh(spark, path, str(tmp_path)).collect()}
    pub = PublishedWarehouse.current(spark, str(tmp_path))
    assert pub.sales_lines.count() == counts["sales_lines"]
    raw = warehouse(spark, path)
    assert_rows_equal(spark_rows(r.store_quarterly_growth(pub.sales_lines, 2018)),
                      spark_rows(r.store_quarterly_growth(raw.sales_lines, 2018)))
    assert_rows_equal(spark_rows(r.supplier_contribution(pub.sales_lines, pub.master)),
                      spark_rows(r.supplier_contribution(raw.sales_lines, raw.master)))
    plan = r.store_quarterly_growth(pub.sales_lines, 2018)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "2018-01" in plan
    # A second refresh publishes the same tables.
    again = {x.table_name: x.row_count for x in nightly_refresh(spark, path, str(tmp_path)).collect()}
    assert again == counts
