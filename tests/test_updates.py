"""Jobs that add to tables which already hold rows."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, data_dir, spark_rows
from tillcraft.operators.reports import store_quarterly_sales
from tillcraft.plans import loads, reports
from tillcraft.plans.warehouse import warehouse
from tillcraft.streaming.heavy_hitters import HeavyHitters


def test_quarterly_view_sees_lines_added_later(spark, tmp_path):
    path, table = data_dir("sf0.001"), str(tmp_path / "lines")
    lines = warehouse(spark, path).sales_lines
    lines.where("order_id % 2 = 0").write.parquet(table)
    view = reports.store_quarterly_view(spark, path, "quarters_so_far", lines_path=table)
    half = view.agg(F.sum("total_quarterly_sales")).first()[0]
    lines.where("order_id % 2 <> 0").write.mode("append").parquet(table)
    assert_rows_equal(spark_rows(spark.table("quarters_so_far")), spark_rows(store_quarterly_sales(lines)))
    assert spark.table("quarters_so_far").agg(F.sum("total_quarterly_sales")).first()[0] > half


def test_order_totals_add_to_existing_ones(spark, tmp_path):
    path = data_dir("sf0.001")
    once = loads.merge_sales_orders(spark, path, str(tmp_path / "once"))
    twice = loads.merge_sales_orders(spark, path, str(tmp_path / "twice"), existing=str(tmp_path / "once"))
    doubled = once.withColumn("quantity", F.col("quantity") * 2).withColumn("sale", F.col("sale") * 2)
    assert_rows_equal(spark_rows(twice), spark_rows(doubled))


def test_landed_files_reach_their_tables(spark, tmp_path):
    wh = warehouse(spark, data_dir("sf0.001"))
    products, unknown = wh.feed("product_feed"), wh.feed("customer_feed").drop("gender")
    with pytest.raises(ValueError, match="unknown column layout"):
        loads.load_landed(spark, {"a": products, "b": unknown}, str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()
    shouting = products.select(*[F.col(c).cast("string").alias(f" {c.upper()} ") for c in reversed(products.columns)])
    assert spark_rows(loads.load_landed(spark, {"a": shouting}, str(tmp_path / "loaded"))) == [
        ("a", "products", products.count())]
    assert_rows_equal(spark_rows(spark.read.parquet(str(tmp_path / "loaded" / "products"))), spark_rows(wh.products))


def test_oldest_lines_need_no_full_sort(spark):
    plan = loads.earliest_transactions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan and "Scan ExistingRDD" not in plan


def test_heavy_hitters_count_late_copies_once(spark, tmp_path):
    # Invented lines: chunk 1 brings the whole of chunk 0 again.
    schema = "src_file string, src_line long, product_id long"
    first = spark.createDataFrame([("a", i, i % 3) for i in range(30)], schema)
    second = spark.createDataFrame([("b", i, 1) for i in range(10)], schema)
    hitters = HeavyHitters(spark, str(tmp_path))
    hitters.process(first, 0)
    hitters.process(first.union(second), 1)
    assert sorted(spark_rows(hitters.report(0.01))) == [(0, 10.0), (1, 20.0), (2, 10.0)]
