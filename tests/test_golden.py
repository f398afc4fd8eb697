"""A small hand-worked warehouse: every value below was worked out by hand.

The products, customers and transactions are invented for this test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tillcraft.operators import dimensions as dims
from tillcraft.operators import reports as r
from tillcraft.operators.enrich import enrich_lines, unmatched_lines
from tillcraft.operators.merge import fold_lines, merge_additive
from tillcraft.operators.staging import split_lines

PRODUCTS = [(1, "Kettle", "$10.00", 1, "Acme", 1, "North"),
            (2, "Lamp", "20.00$", 2, "Bright", 1, "North"),
            (3, "Radio", "5.50", 2, "Brite", 2, "South"),
            (4, "Sofa", "1,299.99", 3, "Cosy, Ltd", 2, "South"),
            (5, "Desk", "", 3, "Cosy, Ltd", 2, "South")]
CUSTOMERS = [(1, "Ada", "Female"), (2, "Ben", "Male"), (1, "Ada Again", "Female")]
TXN = [(1, "2017-01-02 10:00:00", 1, 1, 1), (1, "2017-01-02 10:00:00", 2, 1, 2),
       (2, "2017-01-07 09:00:00", 1, 2, 1), (3, "2017-06-30 23:59:59", 1, 1, 1),
       (4, "2017-07-01 00:00:00", 1, 2, 9), (4, "2017-07-01 00:00:00", 2, 2, 1),
       (4, "2017-07-01 00:00:00", 3, 2, None), (5, "2017-12-31 12:00:00", 3, 1, 2),
       (6, "2019-03-01 08:00:00", 3, 2, 4), (7, "2019-03-01 08:00:00", 4, 1, 1),
       (8, "2019-03-02 08:00:00", 1, 9, 1), (9, "2019-02-30 08:00:00", 1, 1, 1)]


@pytest.fixture(scope="module")
def wh(spark):
    pf = spark.createDataFrame(
        [(*p, "products.csv", i + 2) for i, p in enumerate(PRODUCTS)],
        "product_id long, product_name string, product_price string, supplier_id long, "
        "supplier_name string, store_id long, store_name string, src_file string, src_line long")
    cf = spark.createDataFrame(
        [(*c, "customers.csv", i + 2) for i, c in enumerate(CUSTOMERS)],
        "customer_id long, customer_name string, gender string, src_file string, src_line long")
    base = dt.datetime(2020, 1, 1)
    # One copy of the first line is delivered twice.
    rows = [(*t, "tx.csv", i + 2, base + dt.timedelta(seconds=i)) for i, t in enumerate(TXN)]
    tx = spark.createDataFrame(rows + rows[:1],
                               "order_id long, order_date string, product_id long, "
                               "customer_id long, quantity_ordered long, src_file string, "
                               "src_line long, landed_at timestamp_ntz")
    products, suppliers, stores = dims.load_products(pf), dims.load_suppliers(pf), \
        dims.load_stores(pf)
    customers = dims.load_customers(cf)
    master = dims.product_master(products, suppliers, stores)
    staged, undatable = split_lines(tx)
    lines = enrich_lines(staged, customers, master)
    return dict(products=products, suppliers=suppliers, stores=stores, customers=customers,
                master=master, staged=staged, lines=lines,
                rejects=unmatched_lines(staged, undatable, customers, master))


def test_dimensions(wh):
    assert sorted(spark_rows(wh["products"].select("product_id", "product_price"))) == [
        (1, Decimal("10.00")), (2, Decimal("20.00")), (3, Decimal("5.50"))]
    assert sorted(spark_rows(wh["customers"])) == [(1, "Ada", "Female"), (2, "Ben", "Male")]
    assert sorted(spark_rows(wh["suppliers"])) == [(1, "Acme"), (2, "Bright"), (3, "Cosy, Ltd")]
    assert sorted(spark_rows(wh["stores"])) == [(1, "North"), (2, "South")]
    assert wh["staged"].count() == 11


def test_enrichment_and_rejects(wh):
    totals = wh["lines"].agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("sale")).first()
    assert tuple(totals) == (9, 21, Decimal("213.00"))
    assert sorted((x.order_id, x.reason) for x in wh["rejects"].collect()) == [
        (7, "missing_product"), (8, "missing_customer"), (9, "missing_date")]


def test_additive_merge(wh):
    orders = {x.order_id: x for x in fold_lines(wh["lines"]).collect()}
    assert len(orders) == 6
    assert (orders[1].product_name, orders[1].quantity, orders[1].sale) == ("Kettle", 3,
                                                                             Decimal("50.00"))
    assert (orders[4].product_name, orders[4].quantity, orders[4].sale) == ("Kettle", 10,
                                                                             Decimal("110.00"))
    # Any split that keeps line order gives the same totals.
    lines = wh["lines"]
    first = merge_additive(None, lines.where("line_no = 1"))
    both = merge_additive(first, lines.where("line_no > 1"))
    assert sorted(spark_rows(both)) == sorted(spark_rows(fold_lines(lines)))


def test_reports(spark, wh, tmp_path):
    lines, master = wh["lines"], wh["master"]
    d = Decimal
    assert spark_rows(r.top_products_by_day_type(lines)) == [
        ("2017-01", "Weekday", "Lamp", d("40.00")), ("2017-01", "Weekday", "Kettle", d("10.00")),
        ("2017-01", "Weekend", "Kettle", d("10.00")), ("2017-06", "Weekday", "Kettle", d("10.00")),
        ("2017-07", "Weekend", "Kettle", d("90.00"))]
    assert spark_rows(r.store_quarterly_growth(lines, 2017)) == [
        ("North", "Q1", 2017, d("60.00"), None), ("North", "Q2", 2017, d("10.00"), -83.33),
        ("North", "Q3", 2017, d("110.00"), 1000.0), ("South", "Q3", 2017, d("0.00"), None),
        ("South", "Q4", 2017, d("11.00"), None)]
    assert spark_rows(r.supplier_contribution(lines, master)) == [
        ("North", "Acme", "Kettle", d("120.00")), ("North", "Bright", "Lamp", d("60.00")),
        ("South", "Bright", "Radio", d("33.00"))]
    assert spark_rows(r.seasonal_sales(lines)) == [
        ("Kettle", "Summer", "North", d("100.00")), ("Kettle", "Winter", "North", d("20.00")),
        ("Lamp", "Summer", "North", d("20.00")), ("Lamp", "Winter", "North", d("40.00")),
        ("Radio", "Spring", "South", d("22.00")), ("Radio", "Summer", "South", d("0.00")),
        ("Radio", "Winter", "South", d("11.00"))]
    vol = {(x.store_name, x.supplier_name, x.month): x.volatility_percentage
           for x in r.monthly_volatility(lines).collect()}
    assert [vol[("North", "Acme", m)] for m in ("2017-01", "2017-06", "2017-07")] == [
        None, -50.0, 800.0]
    assert [vol[("South", "Bright", m)] for m in ("2017-07", "2017-12", "2019-03")] == [
        None, None, 100.0]
    assert spark_rows(r.product_affinity(lines)) == [
        ("Kettle", "Lamp", 2), ("Kettle", "Radio", 1), ("Lamp", "Radio", 1)]
    rollup = spark_rows(r.yearly_revenue_rollup(lines, master))
    assert len(rollup) == 13 and rollup[0] == (None, None, None, None, d("213.00"), 15)
    assert spark_rows(r.half_year_sales(lines)) == [
        ("Kettle", "H1", d("30.00"), 3), ("Kettle", "H2", d("90.00"), 9),
        ("Lamp", "H1", d("40.00"), 2), ("Lamp", "H2", d("20.00"), 1),
        ("Radio", "H1", d("22.00"), 4), ("Radio", "H2", d("11.00"), 2)]
    spikes = r.daily_sales_spikes(lines).collect()
    assert len(spikes) == 9
    assert [(x.product_name, str(x.sale_date)) for x in spikes if x.status == "Outlier"] == [
        ("Kettle", "2017-07-01")]
    assert {x.product_name: x.avg_daily_sales for x in spikes} == {
        "Kettle": 30.0, "Lamp": 30.0, "Radio": 11.0}
    lines.write.parquet(str(tmp_path / "lines"))
    assert r.store_quarterly_view(spark, r.path_table(str(tmp_path / "lines")), "golden_quarters").count() == 6
    assert spark_rows(r.store_quarterly_for_year(spark, "golden_quarters", 2019)) == [
        ("South", 2019, 1, d("22.00"))]
    assert spark_rows(r.product_affinity(fold_lines(lines).withColumn("line_no", F.lit(1)))) == []


def test_conform_columns(spark):
    from tillcraft.operators.cleaning import conform_columns, normalise_headers
    raw = normalise_headers(spark.createDataFrame([("1", "x")], "`Order ID` string, `Extra` string"))
    assert raw.columns == ["order_id", "extra"]
    out = conform_columns(raw, {"order_id": "bigint"}, {"order_date": "timestamp_ntz"})
    assert out.first().asDict() == {"order_id": 1, "extra": "x", "order_date": None}
    with pytest.raises(ValueError):
        conform_columns(raw, {"product_price": "string"})
