"""Sales reports over the line-grain fact ``sales_lines``.

Each function takes DataFrames and returns a DataFrame; grouping is by
names exactly as stored (a NULL name is its own group). Money sums stay in
decimal so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.functions import day_type, half_year, month_label, season
from tillcraft.operators.analytics import flag_above_mean, percent_of, period_change, top_k

REVENUE = "decimal(28,2)"


def top_products_by_day_type(lines: DataFrame, k: int = 5) -> DataFrame:
    """Revenue by month, day type and product name; one global limit of k."""
    grouped = (lines.groupBy(month_label("order_date").alias("month"),
                             day_type("order_date").alias("day_type"), "product_name")
               .agg(F.sum("sale").alias("total_revenue")))
    return top_k(grouped, [F.col("month").asc_nulls_first(), F.col("total_revenue").desc(),
                           F.col("day_type").asc_nulls_first(),
                           F.col("product_name").asc_nulls_first()], k)


def in_calendar_year(lines: DataFrame, year: int) -> DataFrame:
    """Lines of one calendar year, as a timestamp range (a pushed-down
    predicate). Lines read from a month-partitioned table also get a filter
    on ``order_month``, which prunes the other months' folders."""
    start, end = f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"
    out = lines.where((F.col("order_date") >= F.lit(start).cast("timestamp_ntz"))
                      & (F.col("order_date") < F.lit(end).cast("timestamp_ntz")))
    if "order_month" in lines.columns:
        out = out.where(F.col("order_month").between(f"{year}-01", f"{year}-12"))
    return out


def store_quarterly_growth(lines: DataFrame, year: int = 2017) -> DataFrame:
    """Quarterly revenue per store in one year, with growth over the previous
    quarter with sales. The year filter is a timestamp range, so it reaches
    the scan as a pushed-down predicate."""
    in_year = in_calendar_year(lines, year)
    grouped = (in_year.groupBy("store_name", F.quarter("order_date").alias("q"))
               .agg(F.sum("sale").alias("quarterly_revenue")))
    out = period_change(grouped, ["store_name"], ["q"], "quarterly_revenue", "growth_rate")
    return (out.select("store_name", F.concat(F.lit("Q"), F.col("q").cast("string")).alias("quarter"),
                       F.lit(year).cast("int").alias("year"), "quarterly_revenue", "growth_rate")
            .orderBy(F.col("store_name").asc_nulls_first(), "quarter"))


def in_master(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Lines whose product still has a supplier and store in the dimensions.

    The dimension joins only filter (they are on keys and select nothing), so
    they are written as one semi-join.
    """
    return lines.join(master.select("product_id"), "product_id", "left_semi")


def supplier_contribution(lines: DataFrame, master: DataFrame) -> DataFrame:
    return (in_master(lines, master)
            .groupBy("store_name", "supplier_name", "product_name")
            .agg(F.sum("sale").alias("total_sales"))
            .orderBy(F.col("store_name").asc_nulls_first(), F.col("supplier_name").asc_nulls_first(),
                     F.col("total_sales").desc(), F.col("product_name").asc_nulls_first()))


def seasonal_sales(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("product_name", season("order_date").alias("season"), "store_name")
            .agg(F.sum("sale").alias("total_sales"))
            .orderBy(F.col("product_name").asc_nulls_first(), F.col("season").asc_nulls_first(),
                     F.col("store_name").asc_nulls_first()))


def monthly_volatility(lines: DataFrame) -> DataFrame:
    monthly = (lines.groupBy("store_name", "supplier_name", month_label("order_date").alias("month"))
               .agg(F.sum("sale").alias("revenue")))
    return period_change(monthly, ["store_name", "supplier_name"], ["month"], "revenue",
                         "volatility_percentage", prev_out="prev_revenue").select(
        "store_name", "supplier_name", "month", "revenue", "prev_revenue", "volatility_percentage")


def lines_per_order_product(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pre-aggregate to one row per (order, product) with its line count.

    Pair counts then multiply counts instead of joining every line with every
    line, so repeated products in an order cost nothing extra.
    """
    return (lines.groupBy("order_id", "product_id", *(extra or []))
            .agg(F.count(F.lit(1)).alias("n")))


def order_pairs(per_order: DataFrame, cols: list[str]) -> DataFrame:
    """Pairs (a, b) of distinct products sharing an order, a.product_id < b.product_id."""
    a = per_order.select("order_id", *[F.col(c).alias(f"a_{c}") for c in ["product_id", "n", *cols]])
    b = per_order.select("order_id", *[F.col(c).alias(f"b_{c}") for c in ["product_id", "n", *cols]])
    return a.join(b, (a.order_id == b.order_id) & (F.col("a_product_id") < F.col("b_product_id")))


def product_affinity(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k name pairs that most often share an order, counted over line pairs."""
    per_order = lines_per_order_product(lines, ["product_name"])
    pairs = order_pairs(per_order, ["product_name"])
    counted = (pairs.groupBy(F.col("a_product_name").alias("product_a"),
                             F.col("b_product_name").alias("product_b"))
               .agg(F.sum(F.col("a_n") * F.col("b_n")).cast("bigint").alias("frequency")))
    return top_k(counted, [F.col("frequency").desc(), F.col("product_a").asc_nulls_first(),
                           F.col("product_b").asc_nulls_first()], k)


def basket_pair_counts(lines: DataFrame) -> DataFrame:
    """Every product-id pair sharing an order: orders holding both, and line pairs."""
    pairs = order_pairs(lines_per_order_product(lines), [])
    return (pairs.groupBy(F.col("a_product_id").alias("product_a"),
                          F.col("b_product_id").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("a_n") * F.col("b_n")).cast("bigint").alias("line_pairs")))


def yearly_revenue_rollup(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Rollup over store, supplier, product and year with a grand total."""
    # Summed to the finest level first: the rollup repeats each row it reads once per level.
    finest = (in_master(lines, master)
              .groupBy("store_name", "supplier_name", "product_name", F.year("order_date").alias("year"))
              .agg(F.sum("sale").alias("revenue")))
    return (finest.rollup("store_name", "supplier_name", "product_name", "year")
            .agg(F.sum("revenue").cast(REVENUE).alias("total_revenue"),
                 F.grouping_id().cast("int").alias("grouping_id"))
            .orderBy(*[F.col(c).asc_nulls_first() for c in
                       ["year", "store_name", "supplier_name", "product_name"]]))


def half_year_sales(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("product_name", half_year("order_date").alias("half"))
            .agg(F.sum("sale").alias("total_revenue"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"))
            .orderBy(F.col("product_name").asc_nulls_first(), "half"))


def daily_spikes(lines: DataFrame, key: str, factor: float = 2) -> DataFrame:
    daily = (lines.groupBy(key, F.to_date("order_date").alias("sale_date"))
             .agg(F.sum("sale").alias("daily_sales")))
    return (flag_above_mean(daily, [key], "daily_sales", factor, "avg_daily_sales", "status")
            .select(key, "sale_date", "daily_sales", "avg_daily_sales", "status")
            .orderBy(F.col(key).asc_nulls_first(), "sale_date"))


def daily_sales_spikes(lines: DataFrame, factor: float = 2) -> DataFrame:
    return daily_spikes(lines, "product_name", factor)


def store_daily_spikes(lines: DataFrame, factor: float = 2) -> DataFrame:
    return daily_spikes(lines, "store_name", factor)


def store_quarterly_sales(lines: DataFrame) -> DataFrame:
    """Sales per store, calendar year and quarter number."""
    return (lines.groupBy("store_name", F.year("order_date").alias("year"),
                          F.quarter("order_date").alias("quarter"))
            .agg(F.sum("sale").alias("total_quarterly_sales")))


def path_table(path: str) -> str:
    """A Parquet folder as a table in SQL; its files are listed anew at each query."""
    return "parquet.`" + path.replace("`", "``") + "`"


def store_quarterly_view(spark: SparkSession, lines: str,
                         name: str = "store_quarterly_sales") -> DataFrame:
    """Create or replace a temporary view of quarterly sales per store.

    The view is kept as a statement over the sales lines table ``lines``, so
    every query sees lines added since. No copy of the view's rows is stored.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW `{name}` AS
        SELECT store_name, year(order_date) AS year, quarter(order_date) AS quarter,
               sum(sale) AS total_quarterly_sales
        FROM {lines}
        GROUP BY store_name, year(order_date), quarter(order_date)""")
    return spark.table(name)


def store_quarterly_for_year(spark: SparkSession, name: str = "store_quarterly_sales",
                             year: int = 2019) -> DataFrame:
    """One year of the quarterly view; the filter on the view's ``year`` is
    pushed through its aggregation to the lines."""
    return (spark.table(name).where(F.col("year") == year)
            .orderBy(F.col("store_name").asc_nulls_first(), "year", "quarter"))


def store_day_type_revenue(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("store_name", day_type("order_date").alias("day_type"))
            .agg(F.sum("sale").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def product_quarterly_growth(lines: DataFrame) -> DataFrame:
    q = (lines.groupBy("product_id", F.year("order_date").alias("year"),
                       F.quarter("order_date").alias("quarter"))
         .agg(F.sum("sale").alias("revenue")))
    return period_change(q, ["product_id"], ["year", "quarter"], "revenue", "growth_pct")


def supplier_half_year_growth(lines: DataFrame) -> DataFrame:
    h = (lines.groupBy("supplier_id", F.year("order_date").alias("year"),
                       half_year("order_date").alias("half"))
         .agg(F.sum("sale").alias("revenue")))
    return period_change(h, ["supplier_id"], ["year", "half"], "revenue", "growth_pct")


def yearly_store_growth(lines: DataFrame) -> DataFrame:
    y = (lines.groupBy("store_id", F.year("order_date").alias("year"))
         .agg(F.min("store_name").alias("store_name"), F.sum("sale").alias("revenue")))
    return period_change(y, ["store_id"], ["year"], "revenue", "growth_pct").select(
        "store_id", "store_name", "year", "revenue", "growth_pct")


def store_supplier_share(lines: DataFrame) -> DataFrame:
    pairs = lines.groupBy("store_name", "supplier_name").agg(F.sum("sale").alias("revenue"))
    store_total = F.sum("revenue").over(Window.partitionBy("store_name"))
    return pairs.withColumn(
        "share_pct",
        percent_of(F.col("revenue"), store_total))


def top_customers_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    per_customer = (lines.groupBy("customer_id")
                    .agg(F.min("customer_name").alias("customer_name"),
                         F.count_distinct("order_id").alias("orders"),
                         F.sum("sale").alias("revenue")))
    return top_k(per_customer, [F.col("revenue").desc(), F.col("customer_id").asc()], k)


def sales_by_gender_month(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(month_label("order_date").alias("month"), "gender")
            .agg(F.sum("sale").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count_distinct("customer_id").alias("customers")))


def order_size_profile(lines: DataFrame) -> DataFrame:
    """Orders per month of their first line, with mean lines and value.

    The order's month is that of its lowest line, the same row the
    order-grain fact keeps, so no join with the order table is needed.
    """
    per_order = (lines.groupBy("order_id")
                 .agg(F.min_by("order_date", "line_no").alias("order_date"),
                      F.count(F.lit(1)).alias("n"), F.sum("sale").alias("value")))
    return (per_order.groupBy(month_label("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").cast("bigint").alias("lines"),
                 F.sum("value").alias("_value"))
            .select("month", "orders", "lines",
                    (F.col("lines") / F.col("orders")).alias("avg_lines"),
                    (F.col("_value").cast("double") / F.col("orders")).alias("avg_order_value")))


def product_sales_span(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("product_id")
            .agg(F.min("order_date").alias("first_sale"), F.max("order_date").alias("last_sale"),
                 F.count_distinct(F.to_date("order_date")).alias("active_days"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def unsold_products(master: DataFrame, lines: DataFrame) -> DataFrame:
    # Distinct first: an anti-join cannot split the lines of a product that sells very often.
    return (master.join(lines.select("product_id").distinct(), "product_id", "left_anti")
            .select("product_id", "product_name", "supplier_id", "store_id"))


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Active customers and revenue per (first-purchase month, activity month).

    Lines are first reduced to one row per customer and month; the cohort is
    the minimum month over that customer's rows (a window of at most one row
    per month), so the fact is never joined back to a customer table.
    """
    monthly = (lines.groupBy("customer_id", month_label("order_date").alias("activity_month"))
               .agg(F.sum("sale").alias("revenue")))
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return (monthly.withColumn("cohort_month", cohort)
            .groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("store_name", F.hour("order_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sale").alias("revenue")))


def approx_distinct_customers(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct customers per store and month from a mergeable HLL sketch.

    Each group's sketch holds at most 2^lg_k registers (relative error about
    1.04 / 2^(lg_k/2), 0.8% at the default); small groups are counted exactly
    from the sketch's coupon list before it switches to registers.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
    return (lines.groupBy("store_name", month_label("order_date").alias("month"))
            .agg(sketch.cast("double").alias("customers_estimate")))


def approx_line_sale_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line sale per store from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("sale", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("store_name")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("store_name", "lines",
                    *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))
