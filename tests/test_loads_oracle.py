"""Load jobs equal their DuckDB statements; sketches meet their error bounds."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, data_dir, duck, spark_rows
from tillcraft.plans import loads, reports
from tillcraft.plans.warehouse import warehouse

CASES = [("load_products", False), ("load_suppliers", False), ("load_stores", False),
         ("load_customers", False), ("product_master", False), ("product_price_rejects", False),
         ("customer_duplicate_lines", False), ("build_time_dim", False),
         ("stage_transactions", False), ("earliest_transactions", True),
         ("export_clean_products_csv", False), ("route_feeds_by_columns", False),
         ("nightly_refresh", False)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_load_matches_sql(spark, folder, name, ordered):
    path = data_dir(folder)
    actual = spark_rows(getattr(loads, name)(spark, path))
    expected = duck(path).execute(getattr(loads, f"{name.upper()}_SQL")).fetchall()
    assert_rows_equal(actual, expected, ordered=ordered)


def test_unknown_feed_layout_is_refused(spark):
    from tillcraft.sources.feeds import route_feeds
    good = spark.createDataFrame([(1, "Ada", "F", "f.csv", 2)],
                                 "customer_id long, customer_name string, gender string, "
                                 "src_file string, src_line long")
    odd = good.withColumnRenamed("gender", "sex")
    routed = route_feeds({"c": good.toDF(*[f" {c.upper()} " for c in good.columns])})
    assert routed["c"][0] == "customers"
    with pytest.raises(ValueError):
        route_feeds({"c": good, "x": odd})


def test_csv_export_keeps_awkward_names(spark, tmp_path):
    # Invented product names with commas, quotes, a line break and accents.
    rows = [(1, 'Lamp, "Deluxe"', "1.50", 1, 1), (2, "Multi\nline", "2.00", 1, 1),
            (3, "Crème brûlée set", "3.00", None, 1), (4, None, "4.00", 1, None)]
    feed = spark.createDataFrame(rows, "product_id long, product_name string, "
                                       "product_price string, supplier_id long, store_id long")
    from tillcraft.operators.dimensions import load_products
    from tillcraft.sources.csv_files import csv_scan, csv_sink
    products = load_products(feed)
    csv_sink(products.limit(1), str(tmp_path / "p"))
    with pytest.raises(Exception):
        csv_sink(products, str(tmp_path / "p"))  # an existing export is kept ...
    csv_sink(products, str(tmp_path / "p"), replace=True)  # ... unless replacing is asked for
    back = csv_scan(spark, str(tmp_path / "p"), {"product_id": "bigint",
                                                "product_price": "decimal(12,2)",
                                                "supplier_id": "bigint", "store_id": "bigint"})
    assert_rows_equal(spark_rows(back.select(*products.columns)), spark_rows(products))


def test_approx_distinct_within_five_percent(spark):
    lines = warehouse(spark, data_dir("sf0.01")).sales_lines
    exact = {(r.store_name, r.month): r.n for r in lines.groupBy(
        "store_name", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    got = {(r.store_name, r.month): r.customers_estimate
           for r in reports.approx_distinct_customers(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    path = data_dir("sf0.01")
    pdf = warehouse(spark, path).sales_lines.select("store_name", "sale").toPandas()
    got = reports.approx_line_sale_quantiles(spark, path).collect()
    assert len(got) == pdf.store_name.nunique(dropna=False)
    for r in got:
        sales = pdf[pdf.store_name.isna()].sale if r.store_name is None else \
            pdf[pdf.store_name == r.store_name].sale
        assert r.lines == len(sales)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (sales == v).any()
            below, at_most = (sales < v).mean(), (sales <= v).mean()
            assert below - 0.01 <= q <= at_most + 0.01
