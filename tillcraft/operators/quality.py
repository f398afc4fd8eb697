"""Data-quality checks on the raw feeds and the staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.functions import day_name, month_label, quarter_label

_MICROS_PER_HOUR = 3_600_000_000


def name_conflicts(feed: DataFrame, key: str, name: str, kind: str) -> DataFrame:
    """Values of ``key`` that carry two or more distinct ``name`` values.

    ``members`` are the distinct names as text, sorted; NULL keys and names
    are ignored. ``collect_set`` de-duplicates map-side, so a hot key sends
    only its distinct names through the shuffle.
    """
    return (feed.where(F.col(key).isNotNull() & F.col(name).isNotNull())
            .groupBy(key)
            .agg(F.array_sort(F.collect_set(F.col(name).cast("string"))).alias("members"))
            .where(F.size("members") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("subject"),
                    "members", F.size("members").cast("int").alias("n")))


def dimension_name_conflicts(product_feed: DataFrame) -> DataFrame:
    """Supplier and store ids with several spellings, and supplier names
    shared by several ids."""
    return (name_conflicts(product_feed, "supplier_id", "supplier_name", "supplier_id")
            .unionByName(name_conflicts(product_feed, "store_id", "store_name", "store_id"))
            .unionByName(name_conflicts(product_feed, "supplier_name", "supplier_id",
                                        "supplier_name")))


def calendar_field_mismatches(staged: DataFrame) -> DataFrame:
    """Copied calendar fields that disagree with the line's own sale time."""
    d = F.col("order_date")
    fields = [
        ("year", F.col("year").cast("string"), F.year(d).cast("string")),
        ("month", F.col("month").cast("string"), F.month(d).cast("string")),
        ("day", F.col("day").cast("string"), F.dayofmonth(d).cast("string")),
        ("weekday", F.col("weekday").cast("string"), day_name(d)),
        ("quarter", F.col("quarter").cast("string"), quarter_label(d)),
    ]
    checks = F.array(*[F.struct(F.lit(n).alias("field"), c.alias("copied"), v.alias("derived"))
                       for n, c, v in fields])
    return (staged.select("order_id", "line_no", F.inline(checks))
            .where(F.col("copied").isNotNull() & (F.col("copied") != F.col("derived"))))


def late_arrivals_by_month(staged: DataFrame, late_hours: float = 24) -> DataFrame:
    """Per sale month: lines, lines landing over ``late_hours`` after the sale,
    and the largest delay in hours (negative when landed before the sale)."""
    delay = F.timestamp_diff("MICROSECOND", F.col("order_date"),
                             F.col("landed_at").cast("timestamp_ntz"))
    return (staged.withColumn("_delay", delay)
            .groupBy(month_label("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_delay") > F.lit(late_hours * _MICROS_PER_HOUR), 1))
                 .alias("late_lines"),
                 (F.max("_delay") / F.lit(_MICROS_PER_HOUR)).alias("max_delay_hours")))


def redelivered_lines(txn: DataFrame) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return (txn.groupBy("src_file", "src_line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("order_id").alias("order_id"))
            .where(F.col("copies") > 1)
            .select("src_file", "src_line", "order_id", "copies"))


def reconciliation(txn: DataFrame, rejects: DataFrame, lines: DataFrame,
                   orders: DataFrame) -> DataFrame:
    """One row balancing delivered lines against rejects and sales.

    Each source is aggregated to one partial row; the partial rows are
    stacked and combined by one final aggregation, so no join is needed.
    """
    parts = [
        txn.agg(F.count(F.lit(1)).alias("delivered_rows")),
        txn.select("src_file", "src_line").distinct()
           .agg(F.count(F.lit(1)).alias("distinct_lines")),
        rejects.agg(*[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in
                      ("missing_date", "missing_customer", "missing_product")]),
        lines.agg(F.count(F.lit(1)).alias("sales_lines"),
                  F.sum("quantity").cast("bigint").alias("total_quantity"),
                  F.sum("sale").cast("decimal(28,2)").alias("total_sale")),
        orders.agg(F.count(F.lit(1)).alias("orders")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(
        *[F.max(c).alias(c) for c in ("delivered_rows", "distinct_lines", "missing_date",
                                      "missing_customer", "missing_product", "sales_lines",
                                      "orders")],
        F.coalesce(F.max("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.max("total_sale"), F.lit(0)).cast("decimal(28,2)").alias("total_sale"))
