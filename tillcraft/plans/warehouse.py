"""The warehouse built from raw feeds, as one lazily evaluated set of tables.

Nothing is computed until a table is used, and each table is one Spark plan
over the feeds, so a report only reads the feed columns it needs. The
``transactions`` and ``time_dim`` tables share a gap-free ``time_id`` that is
computed once per build.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators import dimensions as dims
from tillcraft.operators.enrich import enrich_lines, unmatched_lines
from tillcraft.operators.merge import fold_lines
from tillcraft.operators.numbering import dense_sequence
from tillcraft.operators.staging import (
    CALENDAR_COLUMNS, LINE_COLUMNS, split_lines, staging_rows)
from tillcraft.sources import read_feed

WAREHOUSE_TABLES = ("suppliers", "stores", "products", "customers", "time_dim",
                    "transactions", "sales_lines", "rejects", "sales_orders")
#: Tables written in folders by month of sale.
DATED_TABLES = ("time_dim", "transactions", "sales_lines", "sales_orders")
TIME_ORDER = ["order_date", "order_id", "line_no"]


class Warehouse:
    """All warehouse tables derived from the feeds in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, feeds: dict[str, DataFrame] | None = None):
        """``feeds`` gives feeds by name that are not read from ``folder``."""
        self.spark = spark
        self.folder = folder
        self._feeds: dict[str, DataFrame] = dict(feeds or {})

    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = read_feed(self.spark, self.folder, name)
        return self._feeds[name]

    @cached_property
    def products(self) -> DataFrame:
        return dims.load_products(self.feed("product_feed"))

    @cached_property
    def suppliers(self) -> DataFrame:
        return dims.load_suppliers(self.feed("product_feed"))

    @cached_property
    def stores(self) -> DataFrame:
        return dims.load_stores(self.feed("product_feed"))

    @cached_property
    def customers(self) -> DataFrame:
        return dims.load_customers(self.feed("customer_feed"))

    @cached_property
    def master(self) -> DataFrame:
        return dims.product_master(self.products, self.suppliers, self.stores)

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame]:
        return split_lines(self.feed("txn_feed"))

    @property
    def staged(self) -> DataFrame:
        """Staged lines with source columns, without the time key."""
        return self._split[0]

    @property
    def undatable(self) -> DataFrame:
        return self._split[1]

    @cached_property
    def staged_calendar(self) -> DataFrame:
        """Staged lines that also carry the source's copied calendar fields."""
        return split_lines(self.feed("txn_feed"), columns=LINE_COLUMNS + CALENDAR_COLUMNS)[0]

    @cached_property
    def staged_keyed(self) -> DataFrame:
        """Staged lines with calendar fields and ``time_id`` (materialised once)."""
        return dense_sequence(self.staged_calendar, TIME_ORDER, "time_id")

    def staged_keyed_at(self, path: str) -> DataFrame:
        """Staged lines with ``time_id``, numbered rows written as a table at ``path``."""
        from tillcraft.sources.tables import publish
        return dense_sequence(self.staged_calendar, TIME_ORDER, "time_id",
                              materialise=lambda d: publish(d, path))

    @cached_property
    def transactions(self) -> DataFrame:
        return staging_rows(self.staged_keyed)

    @cached_property
    def time_dim(self) -> DataFrame:
        return dims.time_dim(self.staged_keyed)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return enrich_lines(self.staged, self.customers, self.master)

    @cached_property
    def rejects(self) -> DataFrame:
        return unmatched_lines(self.staged, self.undatable, self.customers, self.master)

    @cached_property
    def sales_orders(self) -> DataFrame:
        return fold_lines(self.sales_lines)

    def table(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(name)
        return getattr(self, name)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


class PublishedWarehouse:
    """The tables written by a warehouse refresh, read back for reporting.

    Dated tables keep their ``order_month`` partition column, so reports
    that filter on it read only the matching folders instead of re-staging
    the raw feeds.
    """

    def __init__(self, spark: SparkSession, root: str, build: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.build = build

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> "PublishedWarehouse":
        """The build that the last successful refresh below ``root`` published."""
        latest = (spark.read.parquet(f"{root.rstrip('/')}/_builds")
                  .orderBy(F.col("built_at").desc(), F.col("build").desc()).first())
        return cls(spark, root, latest["build"])

    def table(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(name)
        return self.spark.read.parquet(f"{self.root}/{name}/build={self.build}")

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def master(self) -> DataFrame:
        return dims.product_master(self.table("products"), self.table("suppliers"),
                                   self.table("stores"))


# ---------------------------------------------------------------------------
# DuckDB statements of the warehouse tables, over views named
# after the feeds. Used by the tests as an independent statement of the rules.

SALES_LINES_CTES = r"""
distinct_lines AS (
  SELECT * EXCLUDE (_copy) FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, src_line ORDER BY order_id) AS _copy
    FROM txn_feed) WHERE _copy = 1
),
parsed_lines AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                                '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'),
                           '%Y-%m-%d %H:%M:%S') END AS order_date)
  FROM distinct_lines
),
staged AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_id
                                    ORDER BY landed_at, src_file, src_line) AS INTEGER) AS line_no
  FROM parsed_lines WHERE order_date IS NOT NULL
),
products AS (
  SELECT product_id, product_name, CAST(trim(replace(product_price, '$', '')) AS DECIMAL(12,2)) AS product_price,
         supplier_id, store_id
  FROM product_feed
  WHERE regexp_full_match(trim(replace(product_price, '$', '')), '[+-]?[0-9]+(\.[0-9]+)?')
),
suppliers AS (
  SELECT k.supplier_id, n.supplier_name
  FROM (SELECT DISTINCT supplier_id FROM product_feed WHERE supplier_id IS NOT NULL) k
  LEFT JOIN (SELECT supplier_id, arg_min(supplier_name, product_id) AS supplier_name
             FROM product_feed WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
             GROUP BY supplier_id) n USING (supplier_id)
),
stores AS (
  SELECT k.store_id, n.store_name
  FROM (SELECT DISTINCT store_id FROM product_feed WHERE store_id IS NOT NULL) k
  LEFT JOIN (SELECT store_id, arg_min(store_name, product_id) AS store_name
             FROM product_feed WHERE store_id IS NOT NULL AND store_name IS NOT NULL
             GROUP BY store_id) n USING (store_id)
),
customers AS (
  SELECT customer_id, customer_name, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_file, src_line) AS _first
    FROM customer_feed) WHERE _first = 1
),
product_master AS (
  SELECT p.product_id, p.product_name, p.product_price, p.supplier_id, s.supplier_name,
         p.store_id, t.store_name
  FROM products p JOIN suppliers s ON p.supplier_id = s.supplier_id
  JOIN stores t ON p.store_id = t.store_id
),
sales_lines AS (
  SELECT l.order_id, l.line_no, l.order_date, l.product_id, m.product_name, l.customer_id,
         c.customer_name, c.gender, coalesce(l.quantity_ordered, 0) AS quantity,
         m.product_price, m.supplier_id, m.supplier_name, m.store_id, m.store_name,
         CAST(coalesce(l.quantity_ordered, 0) * m.product_price AS DECIMAL(18,2)) AS sale
  FROM staged l JOIN customers c ON l.customer_id = c.customer_id
  JOIN product_master m ON l.product_id = m.product_id
)"""

SALES_LINES_SQL = f"WITH {SALES_LINES_CTES}\nSELECT * FROM sales_lines"

REJECTS_SQL = f"""WITH {SALES_LINES_CTES}
SELECT src_file, src_line, order_id, NULL::INTEGER AS line_no, NULL::TIMESTAMP AS order_date,
       product_id, customer_id, quantity_ordered, 'missing_date' AS reason
FROM parsed_lines WHERE order_date IS NULL
UNION ALL
SELECT l.src_file, l.src_line, l.order_id, l.line_no, l.order_date, l.product_id,
       l.customer_id, l.quantity_ordered,
       CASE WHEN c.customer_id IS NULL THEN 'missing_customer' ELSE 'missing_product' END
FROM staged l LEFT JOIN customers c ON l.customer_id = c.customer_id
LEFT JOIN product_master m ON l.product_id = m.product_id
WHERE c.customer_id IS NULL OR m.product_id IS NULL"""

SALES_ORDERS_SQL = f"""WITH {SALES_LINES_CTES}
SELECT order_id, arg_min_null(order_date, line_no) AS order_date, arg_min_null(product_id, line_no) AS product_id,
       arg_min_null(product_name, line_no) AS product_name, arg_min_null(customer_id, line_no) AS customer_id,
       arg_min_null(customer_name, line_no) AS customer_name, arg_min_null(gender, line_no) AS gender,
       sum(quantity) AS quantity, arg_min_null(product_price, line_no) AS product_price,
       arg_min_null(supplier_id, line_no) AS supplier_id, arg_min_null(supplier_name, line_no) AS supplier_name,
       arg_min_null(store_id, line_no) AS store_id, arg_min_null(store_name, line_no) AS store_name,
       CAST(sum(sale) AS DECIMAL(18,2)) AS sale
FROM sales_lines GROUP BY order_id"""
