"""Report jobs over the warehouse built from the feeds in a folder.

Each ``*_SQL`` constant is the same report stated in DuckDB SQL over the raw
feeds (through the warehouse CTEs); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcraft.operators import reports as r
from tillcraft.plans.warehouse import SALES_LINES_CTES, warehouse


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).sales_lines


def top_products_by_day_type(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return r.top_products_by_day_type(_lines(spark, folder), k)


def store_quarterly_growth(spark: SparkSession, folder: str, year: int = 2017) -> DataFrame:
    return r.store_quarterly_growth(_lines(spark, folder), year)


def supplier_contribution(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return r.supplier_contribution(wh.sales_lines, wh.master)


def seasonal_sales(spark: SparkSession, folder: str) -> DataFrame:
    return r.seasonal_sales(_lines(spark, folder))


def monthly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return r.monthly_volatility(_lines(spark, folder))


def product_affinity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return r.product_affinity(_lines(spark, folder), k)


def yearly_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return r.yearly_revenue_rollup(wh.sales_lines, wh.master)


def half_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    return r.half_year_sales(_lines(spark, folder))


def daily_sales_spikes(spark: SparkSession, folder: str, factor: float = 2) -> DataFrame:
    return r.daily_sales_spikes(_lines(spark, folder), factor)


def store_quarterly_view(spark: SparkSession, folder: str, name: str = "store_quarterly_sales",
                         lines_path: str | None = None, database: str | None = None) -> DataFrame:
    """Define the quarterly view; nothing is computed or stored until it is read.

    Over the sales lines of a published ``database``, or of a table at
    ``lines_path``, each query sees the lines of its time. Without either, the
    view enriches the feeds in ``folder`` at each query.
    """
    if database is None and lines_path is None:
        r.store_quarterly_sales(_lines(spark, folder)).createOrReplaceTempView(name)
        return spark.table(name)
    return r.store_quarterly_view(spark, f"{database}.sales_lines" if database else r.path_table(lines_path), name)


def store_quarterly_for_year(spark: SparkSession, folder: str, year: int = 2019,
                             name: str = "store_quarterly_sales",
                             lines_path: str | None = None, database: str | None = None) -> DataFrame:
    """One year of quarterly store sales, read from the named view."""
    store_quarterly_view(spark, folder, name, lines_path, database)
    return r.store_quarterly_for_year(spark, name, year)


def store_day_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return r.store_day_type_revenue(_lines(spark, folder))


def product_quarterly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return r.product_quarterly_growth(_lines(spark, folder))


def supplier_half_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    return r.supplier_half_year_growth(_lines(spark, folder))


def store_daily_spikes(spark: SparkSession, folder: str, factor: float = 2) -> DataFrame:
    return r.store_daily_spikes(_lines(spark, folder), factor)


def yearly_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    return r.yearly_store_growth(_lines(spark, folder))


def store_supplier_share(spark: SparkSession, folder: str) -> DataFrame:
    return r.store_supplier_share(_lines(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return r.top_customers_by_revenue(_lines(spark, folder), k)


def sales_by_gender_month(spark: SparkSession, folder: str) -> DataFrame:
    return r.sales_by_gender_month(_lines(spark, folder))


def order_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    return r.order_size_profile(_lines(spark, folder))


def product_sales_span(spark: SparkSession, folder: str) -> DataFrame:
    return r.product_sales_span(_lines(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return r.unsold_products(wh.master, wh.sales_lines)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return r.customer_cohorts(_lines(spark, folder))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return r.hourly_sales_profile(_lines(spark, folder))


def basket_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return r.basket_pair_counts(_lines(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_distinct_customers(_lines(spark, folder))


def approx_line_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_line_sale_quantiles(_lines(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of the reports.

_W = f"WITH {SALES_LINES_CTES}"
_MONTH = "strftime(order_date, '%Y-%m')"
_DAY_TYPE = "CASE WHEN isodow(order_date) <= 5 THEN 'Weekday' ELSE 'Weekend' END"
_IN_MASTER = "product_id IN (SELECT product_id FROM product_master)"


def _pct(cur: str, prev: str) -> str:
    return f"round(CAST(({cur} - {prev}) * 100 AS DOUBLE) / CAST(NULLIF({prev}, 0) AS DOUBLE), 2)"


TOP_PRODUCTS_BY_DAY_TYPE_SQL = f"""{_W}
SELECT {_MONTH} AS month, {_DAY_TYPE} AS day_type, product_name, sum(sale) AS total_revenue
FROM sales_lines GROUP BY ALL
ORDER BY month, total_revenue DESC, day_type, product_name NULLS FIRST LIMIT 5"""

STORE_QUARTERLY_GROWTH_SQL = f"""{_W},
q AS (SELECT store_name, quarter(order_date) AS qn, sum(sale) AS quarterly_revenue
      FROM sales_lines WHERE year(order_date) = 2017 GROUP BY ALL)
SELECT store_name, 'Q' || qn AS quarter, 2017 AS year, quarterly_revenue,
       {_pct('quarterly_revenue', 'lag(quarterly_revenue) OVER (PARTITION BY store_name ORDER BY qn)')}
         AS growth_rate
FROM q"""

SUPPLIER_CONTRIBUTION_SQL = f"""{_W}
SELECT store_name, supplier_name, product_name, sum(sale) AS total_sales
FROM sales_lines WHERE {_IN_MASTER} GROUP BY ALL"""

SEASONAL_SALES_SQL = f"""{_W}
SELECT product_name,
       CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_date) IN (6, 7, 8) THEN 'Summer'
            WHEN month(order_date) IN (9, 10, 11) THEN 'Fall' END AS season,
       store_name, sum(sale) AS total_sales
FROM sales_lines GROUP BY ALL"""

MONTHLY_VOLATILITY_SQL = f"""{_W},
m AS (SELECT store_name, supplier_name, {_MONTH} AS month, sum(sale) AS revenue
      FROM sales_lines GROUP BY ALL),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY store_name, supplier_name ORDER BY month)
             AS prev_revenue FROM m)
SELECT store_name, supplier_name, month, revenue, prev_revenue,
       {_pct('revenue', 'prev_revenue')} AS volatility_percentage FROM p"""

_PER_ORDER = """per_order AS (SELECT order_id, product_id, product_name, count(*) AS n
                FROM sales_lines GROUP BY ALL)"""

PRODUCT_AFFINITY_SQL = f"""{_W}, {_PER_ORDER}
SELECT a.product_name AS product_a, b.product_name AS product_b, sum(a.n * b.n) AS frequency
FROM per_order a JOIN per_order b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL ORDER BY frequency DESC, product_a NULLS FIRST, product_b NULLS FIRST LIMIT 5"""

BASKET_PAIR_COUNTS_SQL = f"""{_W}, {_PER_ORDER}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       sum(a.n * b.n) AS line_pairs
FROM per_order a JOIN per_order b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL"""

YEARLY_REVENUE_ROLLUP_SQL = f"""{_W}
SELECT store_name, supplier_name, product_name, year(order_date) AS year,
       sum(sale) AS total_revenue,
       grouping(store_name, supplier_name, product_name, year(order_date)) AS grouping_id
FROM sales_lines WHERE {_IN_MASTER}
GROUP BY ROLLUP (store_name, supplier_name, product_name, year(order_date))"""

HALF_YEAR_SALES_SQL = f"""{_W}
SELECT product_name, CASE WHEN month(order_date) BETWEEN 1 AND 6 THEN 'H1' ELSE 'H2' END AS half,
       sum(sale) AS total_revenue, sum(quantity) AS total_quantity
FROM sales_lines GROUP BY ALL"""


def _spikes(key: str) -> str:
    return f"""{_W},
d AS (SELECT {key}, CAST(order_date AS DATE) AS sale_date, sum(sale) AS daily_sales
      FROM sales_lines GROUP BY ALL)
SELECT {key}, sale_date, daily_sales,
       CAST(sum(daily_sales) OVER w AS DOUBLE) / count(*) OVER w AS avg_daily_sales,
       CASE WHEN daily_sales * count(*) OVER w > 2 * sum(daily_sales) OVER w
            THEN 'Outlier' ELSE 'Normal' END AS status
FROM d WINDOW w AS (PARTITION BY {key})"""


DAILY_SALES_SPIKES_SQL = _spikes("product_name")
STORE_DAILY_SPIKES_SQL = _spikes("store_name")

STORE_QUARTERLY_VIEW_SQL = f"""{_W}
SELECT store_name, year(order_date) AS year, quarter(order_date) AS quarter,
       sum(sale) AS total_quarterly_sales FROM sales_lines GROUP BY ALL"""

STORE_QUARTERLY_FOR_YEAR_SQL = f"""{_W}
SELECT store_name, year(order_date) AS year, quarter(order_date) AS quarter,
       sum(sale) AS total_quarterly_sales FROM sales_lines
WHERE year(order_date) = 2019 GROUP BY ALL"""

STORE_DAY_TYPE_REVENUE_SQL = f"""{_W}
SELECT store_name, {_DAY_TYPE} AS day_type, sum(sale) AS revenue, sum(quantity) AS quantity,
       count(*) AS lines
FROM sales_lines GROUP BY ALL"""

PRODUCT_QUARTERLY_GROWTH_SQL = f"""{_W},
q AS (SELECT product_id, year(order_date) AS year, quarter(order_date) AS quarter,
             sum(sale) AS revenue FROM sales_lines GROUP BY ALL)
SELECT *, {_pct('revenue', 'lag(revenue) OVER (PARTITION BY product_id ORDER BY year, quarter)')}
          AS growth_pct FROM q"""

SUPPLIER_HALF_YEAR_GROWTH_SQL = f"""{_W},
h AS (SELECT supplier_id, year(order_date) AS year,
             CASE WHEN month(order_date) <= 6 THEN 'H1' ELSE 'H2' END AS half,
             sum(sale) AS revenue FROM sales_lines GROUP BY ALL)
SELECT *, {_pct('revenue', 'lag(revenue) OVER (PARTITION BY supplier_id ORDER BY year, half)')}
          AS growth_pct FROM h"""

YEARLY_STORE_GROWTH_SQL = f"""{_W},
y AS (SELECT store_id, min(store_name) AS store_name, year(order_date) AS year,
             sum(sale) AS revenue FROM sales_lines GROUP BY store_id, year(order_date))
SELECT *, {_pct('revenue', 'lag(revenue) OVER (PARTITION BY store_id ORDER BY year)')}
          AS growth_pct FROM y"""

STORE_SUPPLIER_SHARE_SQL = f"""{_W},
p AS (SELECT store_name, supplier_name, sum(sale) AS revenue FROM sales_lines GROUP BY ALL)
SELECT *, round(CAST(revenue * 100 AS DOUBLE)
                / CAST(NULLIF(sum(revenue) OVER (PARTITION BY store_name), 0) AS DOUBLE), 2)
          AS share_pct FROM p"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""{_W}
SELECT customer_id, min(customer_name) AS customer_name, count(DISTINCT order_id) AS orders,
       sum(sale) AS revenue
FROM sales_lines GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT 10"""

SALES_BY_GENDER_MONTH_SQL = f"""{_W}
SELECT {_MONTH} AS month, gender, sum(sale) AS revenue, sum(quantity) AS quantity,
       count(DISTINCT customer_id) AS customers
FROM sales_lines GROUP BY ALL"""

ORDER_SIZE_PROFILE_SQL = f"""{_W},
o AS (SELECT order_id, arg_min(order_date, line_no) AS order_date, count(*) AS n,
             sum(sale) AS value FROM sales_lines GROUP BY order_id)
SELECT {_MONTH} AS month, count(*) AS orders, sum(n) AS lines, sum(n) / count(*) AS avg_lines,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_order_value
FROM o GROUP BY ALL"""

PRODUCT_SALES_SPAN_SQL = f"""{_W}
SELECT product_id, min(order_date) AS first_sale, max(order_date) AS last_sale,
       count(DISTINCT CAST(order_date AS DATE)) AS active_days, count(*) AS lines,
       sum(quantity) AS quantity
FROM sales_lines GROUP BY product_id"""

UNSOLD_PRODUCTS_SQL = f"""{_W}
SELECT product_id, product_name, supplier_id, store_id FROM product_master
WHERE product_id NOT IN (SELECT product_id FROM sales_lines)"""

CUSTOMER_COHORTS_SQL = f"""{_W},
c AS (SELECT customer_id, min({_MONTH}) AS cohort_month FROM sales_lines GROUP BY customer_id)
SELECT cohort_month, {_MONTH} AS activity_month, count(DISTINCT l.customer_id) AS customers,
       sum(sale) AS revenue
FROM sales_lines l JOIN c USING (customer_id) GROUP BY ALL"""

HOURLY_SALES_PROFILE_SQL = f"""{_W}
SELECT store_name, hour(order_date) AS hour, count(*) AS lines, sum(sale) AS revenue
FROM sales_lines GROUP BY ALL"""
