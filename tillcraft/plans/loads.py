"""Warehouse load jobs over the raw feeds in a folder.

Each job builds its table from the feeds, writes it (to ``target`` or to a
fresh folder below ``spark.checkpoint.dir``) and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.operators import dimensions as dims
from tillcraft.operators.cleaning import conform_columns
from tillcraft.operators.companies import supplier_companies
from tillcraft.operators.enrich import SALES_LINE_COLUMNS, undatable_rejects
from tillcraft.operators.merge import merge_additive
from tillcraft.operators.staging import staging_rows
from tillcraft.plans.catalog import describe_tables, make_current, name_tables, new_build
from tillcraft.plans.warehouse import (
    SALES_LINES_CTES, TIME_ORDER, WAREHOUSE_TABLES, Warehouse, warehouse)
from tillcraft.schemas import CUSTOMER_FEED_SCHEMA, PRODUCT_FEED_SCHEMA, TXN_FEED_SCHEMA
from tillcraft.session import scratch_path
from tillcraft.sources.csv_files import csv_scan, csv_sink
from tillcraft.sources.feeds import FEED_COLUMNS, route_feeds
from tillcraft.sources.jdbc import jdbc_sink
from tillcraft.sources.layouts import read_mixed_layouts
from tillcraft.sources.tables import publish, read_if_written, write_table


def _target(spark: SparkSession, target: str | None, label: str) -> str:
    return target or scratch_path(spark, label)


def load_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Products with a readable price (see ``product_price_rejects``)."""
    return publish(warehouse(spark, folder).products, _target(spark, target, "products"))


def product_price_rejects(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quarantine of product rows with unreadable prices, raw text kept."""
    rows = dims.product_price_rejects(warehouse(spark, folder).feed("product_feed"))
    return publish(rows, _target(spark, target, "product_price_rejects"))


def load_suppliers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return publish(warehouse(spark, folder).suppliers, _target(spark, target, "suppliers"))


def load_stores(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return publish(warehouse(spark, folder).stores, _target(spark, target, "stores"))


def load_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return publish(warehouse(spark, folder).customers, _target(spark, target, "customers"))


def customer_duplicate_lines(spark: SparkSession, folder: str,
                             target: str | None = None) -> DataFrame:
    """Quarantine of customer lines skipped because their id came earlier."""
    rows = dims.customer_duplicate_lines(warehouse(spark, folder).feed("customer_feed"))
    return publish(rows, _target(spark, target, "customer_duplicate_lines"))


def resolve_supplier_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier ids that share a name, also over other suppliers, as one company."""
    return supplier_companies(warehouse(spark, folder).feed("product_feed"))


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).master


def stage_transactions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Staged transactions; writes ``transactions``, ``time_dim`` and the
    undatable lines to ``rejects`` in the same load, under ``target``."""
    return _stage(warehouse(spark, folder), _target(spark, target, "staging"))


def _stage(wh: Warehouse, root: str) -> DataFrame:
    publish(wh.time_dim, f"{root}/time_dim")
    publish(undatable_rejects(wh.undatable), f"{root}/rejects")
    return publish(wh.transactions, f"{root}/transactions")


def build_time_dim(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return publish(warehouse(spark, folder).time_dim, _target(spark, target, "time_dim"))


def earliest_transactions(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The n oldest staged lines: the first chunk of the enrichment loop.

    Time keys follow the same order, so these lines have the keys 1 to n and
    only they are numbered; each task keeps its own n oldest lines.
    """
    oldest = warehouse(spark, folder).staged.orderBy(*TIME_ORDER).limit(n)
    position = F.row_number().over(Window.orderBy(*TIME_ORDER)).cast("bigint")
    return staging_rows(oldest.withColumn("time_id", position))


def enrich_sales_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return publish(warehouse(spark, folder).sales_lines, _target(spark, target, "sales_lines"))


def reject_unmatched_transactions(spark: SparkSession, folder: str,
                                  target: str | None = None) -> DataFrame:
    return publish(warehouse(spark, folder).rejects, _target(spark, target, "rejects"))


def merge_sales_orders(spark: SparkSession, folder: str, target: str | None = None,
                       existing: str | None = None) -> DataFrame:
    """Order totals of the feed's sales lines, added to those at ``existing``.

    New orders are inserted; known ones add quantity and sale and keep their
    other values. The merged table is written to a new place and the earlier
    one stays as it was.
    """
    totals = spark.read.parquet(existing) if existing else None
    return publish(merge_additive(totals, warehouse(spark, folder).sales_lines),
                   _target(spark, target, "sales_orders"))


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))


def publish_fact(df: DataFrame, path: str) -> DataFrame:
    """Write a dated table partitioned by ``order_month`` (``yyyy-MM``) so
    readers filtering on the month read only those folders; returns the
    table with its own columns."""
    columns = df.columns
    write_table(_by_month(df), path, partition_by=["order_month"])
    written = read_if_written(df.sparkSession, path)
    if written is None:  # without rows there is no month whose files would tell the layout
        df.sparkSession.createDataFrame([], df.schema).write.parquet(f"{path}/order_month=none")
        written = df.sparkSession.read.parquet(path)
    return written.select(*columns)


def build_all(spark: SparkSession, folder: str, root: str, part: str = "",
              feeds: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write every warehouse table below ``root`` in dependency order and
    return the written tables. Staging is written before the facts so the
    facts are built from the written staging tables; dated tables are
    partitioned by order month. ``part`` names a folder to write in each
    table's own folder; ``feeds`` gives feeds that are not read from ``folder``."""
    wh = Warehouse(spark, folder, feeds)
    part = f"/{part}" if part else ""
    out: dict[str, DataFrame] = {}
    for name in ("suppliers", "stores", "products", "customers"):
        out[name] = publish(wh.table(name), f"{root}/{name}{part}")
    keyed = wh.staged_keyed_at(f"{root}/_staged{part}")
    out["time_dim"] = publish_fact(dims.time_dim(keyed), f"{root}/time_dim{part}")
    out["transactions"] = publish_fact(staging_rows(keyed), f"{root}/transactions{part}")
    from tillcraft.operators.enrich import enrich_lines, unmatched_lines
    from tillcraft.operators.merge import fold_lines
    master = dims.product_master(out["products"], out["suppliers"], out["stores"])
    out["sales_lines"] = publish_fact(enrich_lines(keyed, out["customers"], master),
                                      f"{root}/sales_lines{part}")
    out["rejects"] = publish(unmatched_lines(keyed, wh.undatable, out["customers"], master),
                             f"{root}/rejects{part}")
    out["sales_orders"] = publish_fact(fold_lines(out["sales_lines"]), f"{root}/sales_orders{part}")
    return out


def nightly_refresh(spark: SparkSession, folder: str, target: str | None = None,
                    database: str | None = None, feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the whole warehouse and report each table's row count.

    Each table gets a new build folder; only when every step has succeeded is
    the build named as the current one, for all tables at once. A failed run
    publishes nothing, a rerun yields the same tables, and earlier builds are
    kept. With a ``database``, its nine tables show the current build in SQL.
    ``feeds`` gives feeds by name that are not read from ``folder``.
    """
    root = _target(spark, target, "warehouse")
    build = new_build()
    tables = build_all(spark, folder, root, f"build={build}", feeds)
    counts = [(name, tables[name].count()) for name in WAREHOUSE_TABLES]
    make_current(spark, root, build)
    if database:
        name_tables(spark, database, root)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_warehouse_catalog(spark: SparkSession, folder: str, target: str | None = None,
                              database: str = "retail") -> DataFrame:
    """Refresh the warehouse, make its tables available to SQL users in
    ``database``, and describe every column as read through those names."""
    nightly_refresh(spark, folder, target, database)
    return describe_tables(spark, database)


def export_clean_products_csv(spark: SparkSession, folder: str, target: str | None = None,
                              replace: bool = False) -> DataFrame:
    """Export cleaned products as a headered CSV folder and read it back.

    ``replace=True`` replaces an earlier export in ``target``; without a
    target the export goes to a new folder.
    """
    path = _target(spark, target, "products_csv")
    csv_sink(warehouse(spark, folder).products, path, replace=replace)
    return csv_scan(spark, path, {
        "product_id": "bigint", "product_price": "decimal(12,2)",
        "supplier_id": "bigint", "store_id": "bigint"}).select(
        "product_id", "product_name", "product_price", "supplier_id", "store_id")


def load_landed(spark: SparkSession, landed: dict[str, DataFrame], root: str) -> DataFrame:
    """Recognise each landed frame by its columns, load it below ``root`` and
    report its rows.

    Frames with the same layout are loaded together. An unknown layout raises
    before anything is loaded.
    """
    routed = route_feeds(landed)
    layouts = {"products": ("product_feed", PRODUCT_FEED_SCHEMA),
               "customers": ("customer_feed", CUSTOMER_FEED_SCHEMA),
               "transactions": ("txn_feed", TXN_FEED_SCHEMA)}
    feeds: dict[str, DataFrame] = {}
    for target, frame in routed.values():
        feed, layout = layouts[target]
        frame = conform_columns(frame, dict(column.split() for column in layout.split(", ")))
        feeds[feed] = feeds[feed].unionByName(frame) if feed in feeds else frame
    wh = Warehouse(spark, root, feeds)
    if "product_feed" in feeds:
        publish(wh.products, f"{root}/products")
    if "customer_feed" in feeds:
        publish(wh.customers, f"{root}/customers")
    if "txn_feed" in feeds:
        _stage(wh, root)
    parts = [frame.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(source).alias("source"), F.lit(target).alias("target"), "rows")
             for source, (target, frame) in routed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_feeds_by_columns(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Send each feed in ``folder`` to its load and report rows per feed."""
    wh = warehouse(spark, folder)
    return load_landed(spark, {name: wh.feed(name) for name in FEED_COLUMNS},
                       _target(spark, target, "landed"))


def load_transaction_files(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Load CSV transaction files below ``landing`` as one table, whatever their layout.

    Each delivered line counts once and its sale time stays the text that was
    delivered. Files that lack a column other than ``order_date`` are refused and
    listed, with the missing column, in ``<target>/refused_files``.
    """
    lines, refused = read_mixed_layouts(
        spark, landing, {"src_file": "string", "src_line": "bigint", "order_id": "bigint", "product_id": "bigint",
                         "customer_id": "bigint", "quantity_ordered": "bigint"}, {"order_date": "string"})
    publish(refused, f"{target}/refused_files")
    columns = ["src_file", "src_line", "order_id", "order_date", "product_id", "customer_id", "quantity_ordered"]
    return publish(lines.select(*columns).dropDuplicates(["src_file", "src_line"]), f"{target}/transactions")


def export_sales_to_database(spark: SparkSession, folder: str, url: str, table: str,
                             properties: dict[str, str] | None = None,
                             batch_size: int = 1000) -> DataFrame:
    """Append the sales lines to a database table in batches; return the table."""
    jdbc_sink(warehouse(spark, folder).sales_lines.select(*SALES_LINE_COLUMNS), url, table,
              properties, batch_size)
    return spark.read.jdbc(url, table, properties=properties or {})


def incremental_sales_load(spark: SparkSession, folder: str, target: str | None = None,
                           files_per_run: int = 2500) -> DataFrame:
    """Load the feed's landing files in runs of ``files_per_run`` files, each
    file once, and return the running order totals.

    State lives under ``target``: calling this again loads only files that
    arrived since, and a run stopped part-way is redone without double
    counting.
    """
    from tillcraft.streaming.incremental import load_pending
    from tillcraft.streaming.ledger import SalesLedger
    root = _target(spark, target, "incremental")
    wh = warehouse(spark, folder)
    ledger = SalesLedger.with_snapshot(spark, root, wh.customers, wh.master)
    load_pending(wh.feed("txn_feed"), ledger, files_per_run)
    return ledger.sales_orders()


# ---------------------------------------------------------------------------
# DuckDB statements of the loads, over views named after the feeds.

_W = f"WITH {SALES_LINES_CTES}"

LOAD_PRODUCTS_SQL = f"{_W}\nSELECT * FROM products"
LOAD_SUPPLIERS_SQL = f"{_W}\nSELECT * FROM suppliers"
LOAD_STORES_SQL = f"{_W}\nSELECT * FROM stores"
LOAD_CUSTOMERS_SQL = f"{_W}\nSELECT * FROM customers"
PRODUCT_MASTER_SQL = f"{_W}\nSELECT * FROM product_master"

PRODUCT_PRICE_REJECTS_SQL = f"""{_W}
SELECT product_id, product_name, product_price AS raw_price FROM product_feed
WHERE product_id NOT IN (SELECT product_id FROM products)"""

CUSTOMER_DUPLICATE_LINES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_file, src_line) AS rn
  FROM customer_feed),
firsts AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.src_file, r.src_line, r.customer_id, r.customer_name, r.gender,
       NOT (r.customer_name IS NOT DISTINCT FROM f.customer_name
            AND r.gender IS NOT DISTINCT FROM f.gender) AS differs
FROM ranked r JOIN firsts f USING (customer_id) WHERE r.rn > 1"""

_KEYED = """keyed AS (
  SELECT * EXCLUDE (time_id),
         row_number() OVER (ORDER BY order_date, order_id, line_no) AS time_id FROM staged)"""

BUILD_TIME_DIM_SQL = f"""{_W}, {_KEYED}
SELECT time_id, order_date, coalesce(year, year(order_date)) AS year,
       coalesce(month, month(order_date)) AS month, coalesce(day, day(order_date)) AS day,
       coalesce(CAST(weekday AS VARCHAR), dayname(order_date)) AS weekday,
       coalesce(CAST(quarter AS VARCHAR), 'Q' || quarter(order_date)) AS quarter
FROM keyed"""

STAGE_TRANSACTIONS_SQL = f"""{_W}, {_KEYED}
SELECT order_id, line_no, order_date, product_id, customer_id, quantity_ordered,
       CAST(0 AS DECIMAL(18,2)) AS total_sale, CAST(1 AS BIGINT) AS store_id, time_id
FROM keyed"""

EARLIEST_TRANSACTIONS_SQL = f"""{_W}, {_KEYED}
SELECT order_id, line_no, order_date, product_id, customer_id, quantity_ordered,
       CAST(0 AS DECIMAL(18,2)) AS total_sale, CAST(1 AS BIGINT) AS store_id, time_id
FROM keyed ORDER BY order_date, order_id, line_no LIMIT 500"""

EXPORT_CLEAN_PRODUCTS_CSV_SQL = LOAD_PRODUCTS_SQL

ROUTE_FEEDS_BY_COLUMNS_SQL = """
SELECT 'product_feed' AS source, 'products' AS target, count(*) AS rows FROM product_feed
UNION ALL SELECT 'customer_feed', 'customers', count(*) FROM customer_feed
UNION ALL SELECT 'txn_feed', 'transactions', count(*) FROM txn_feed"""

NIGHTLY_REFRESH_SQL = f"""{_W}, {_KEYED},
rejects AS (
  SELECT 1 AS r FROM parsed_lines WHERE order_date IS NULL
  UNION ALL
  SELECT 1 FROM staged l LEFT JOIN customers c ON l.customer_id = c.customer_id
  LEFT JOIN product_master m ON l.product_id = m.product_id
  WHERE c.customer_id IS NULL OR m.product_id IS NULL)
SELECT 'suppliers' AS table_name, count(*) AS row_count FROM suppliers
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'time_dim', count(*) FROM keyed
UNION ALL SELECT 'transactions', count(*) FROM keyed
UNION ALL SELECT 'sales_lines', count(*) FROM sales_lines
UNION ALL SELECT 'rejects', count(*) FROM rejects
UNION ALL SELECT 'sales_orders', count(DISTINCT order_id) FROM sales_lines"""
