"""Dimension loads from the wide raw feeds.

All "first value" choices take one row's values through ``min_by`` over an
explicit ordering, so results never depend on partitioning; ``min_by`` is a
partial aggregate, so hot keys are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.functions import day_name, parse_price, quarter_label

FEED_ORDER = ("src_file", "src_line")


def load_products(product_feed: DataFrame) -> DataFrame:
    """Products with a readable price; other rows are dropped (see price rejects)."""
    return (product_feed
            .withColumn("price", parse_price("product_price"))
            .where(F.col("price").isNotNull())
            .select("product_id", "product_name",
                    F.col("price").alias("product_price"), "supplier_id", "store_id"))


def product_price_rejects(product_feed: DataFrame) -> DataFrame:
    """Product rows whose price is unreadable, with the raw text kept."""
    return (product_feed.where(parse_price("product_price").isNull())
            .select("product_id", "product_name",
                    F.col("product_price").alias("raw_price")))


def first_name_by_key(product_feed: DataFrame, key: str, name: str) -> DataFrame:
    """One row per non-null ``key``; the name of its lowest product_id row
    among rows with a non-null name (NULL when every name is NULL)."""
    return (product_feed.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(name, F.when(F.col(name).isNotNull(),
                                       F.col("product_id"))).alias(name)))


def load_suppliers(product_feed: DataFrame) -> DataFrame:
    return first_name_by_key(product_feed, "supplier_id", "supplier_name")


def load_stores(product_feed: DataFrame) -> DataFrame:
    return first_name_by_key(product_feed, "store_id", "store_name")


def load_customers(customer_feed: DataFrame) -> DataFrame:
    """One row per customer_id, copied from its first line in feed order."""
    first = F.min_by(F.struct("customer_name", "gender"), F.struct(*FEED_ORDER))
    return (customer_feed.groupBy("customer_id").agg(first.alias("c"))
            .select("customer_id", "c.customer_name", "c.gender"))


def customer_duplicate_lines(customer_feed: DataFrame) -> DataFrame:
    """Feed lines skipped by :func:`load_customers` because their id came earlier.

    ``differs`` marks a skipped line whose name or gender is not identical
    (NULL-safe) to the id's first line: a correction the load ignores.
    """
    first = (customer_feed.groupBy("customer_id")
             .agg(F.min_by(F.struct(*FEED_ORDER, "customer_name", "gender"),
                           F.struct(*FEED_ORDER)).alias("f")))
    return (customer_feed.join(first, "customer_id")
            .where(~((F.col("src_file") == F.col("f.src_file"))
                     & (F.col("src_line") == F.col("f.src_line"))))
            .select("src_file", "src_line", "customer_id", "customer_name", "gender",
                    (~(F.col("customer_name").eqNullSafe(F.col("f.customer_name"))
                       & F.col("gender").eqNullSafe(F.col("f.gender")))).alias("differs")))


def product_master(products: DataFrame, suppliers: DataFrame, stores: DataFrame) -> DataFrame:
    """Products with their supplier and store names; unmatched products drop out."""
    return (products
            .join(suppliers, "supplier_id")
            .join(stores, "store_id")
            .select("product_id", "product_name", "product_price",
                    "supplier_id", "supplier_name", "store_id", "store_name"))


def time_dim(staged: DataFrame) -> DataFrame:
    """Time rows for staged lines carrying ``time_id`` and the copied fields.

    Copied calendar fields win when present, even when they disagree with
    the sale time; a missing field is derived from ``order_date``.
    """
    d = F.col("order_date")
    return staged.select(
        "time_id", "order_date",
        F.coalesce(F.col("year"), F.year(d)).cast("int").alias("year"),
        F.coalesce(F.col("month"), F.month(d)).cast("int").alias("month"),
        F.coalesce(F.col("day"), F.dayofmonth(d)).cast("int").alias("day"),
        F.coalesce(F.col("weekday").cast("string"), day_name(d)).alias("weekday"),
        F.coalesce(F.col("quarter").cast("string"), quarter_label(d)).alias("quarter"),
    )
