"""Enrichment of staged lines with customer and product master data.

This is the batch form of the stream-to-table join: every staged line is
joined to the whole customer dimension and the whole product master. The
joins are plain equi-joins; adaptive execution broadcasts a dimension only
when its measured size is under the broadcast threshold and otherwise runs a
sort-merge join whose skewed partitions (a product on a tenth of all lines)
are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_LINE_COLUMNS = [
    "order_id", "line_no", "order_date", "product_id", "product_name",
    "customer_id", "customer_name", "gender", "quantity", "product_price",
    "supplier_id", "supplier_name", "store_id", "store_name", "sale",
]
SALES_ORDER_COLUMNS = [c for c in SALES_LINE_COLUMNS if c != "line_no"]
REJECT_COLUMNS = [
    "src_file", "src_line", "order_id", "line_no", "order_date", "product_id",
    "customer_id", "quantity_ordered", "reason",
]


def enrich_lines(staged: DataFrame, customers: DataFrame, master: DataFrame,
                 keep: list[str] | None = None) -> DataFrame:
    """Line-grain sales fact: staged lines with a known customer and product.

    NULL keys never match. A NULL quantity counts as 0; ``sale`` is quantity
    times the master price, with no discount or tax. The store is the
    product's store. ``keep`` names extra staged columns to carry along.
    """
    cust = customers.select("customer_id", "customer_name", "gender")
    prod = master.select("product_id", "product_name", "product_price",
                         "supplier_id", "supplier_name", "store_id", "store_name")
    quantity = F.coalesce(F.col("quantity_ordered"), F.lit(0)).cast("bigint")
    return (staged.drop("store_id", "supplier_id", "product_name", "customer_name")
            .join(cust, "customer_id")
            .join(prod, "product_id")
            .withColumn("quantity", quantity)
            .withColumn("sale", (F.col("quantity") * F.col("product_price"))
                        .cast("decimal(18,2)"))
            .select(*SALES_LINE_COLUMNS, *(keep or [])))


def undatable_rejects(undatable: DataFrame) -> DataFrame:
    """Lines without a readable sale time, in the layout of the rejects table."""
    return undatable.select(
        "src_file", "src_line", "order_id", F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("order_date"), "product_id",
        "customer_id", "quantity_ordered", F.lit("missing_date").alias("reason"))


def unmatched_lines(staged: DataFrame, undatable: DataFrame, customers: DataFrame,
                    master: DataFrame) -> DataFrame:
    """Every line that does not become a sales line, with its first reason.

    Reasons in order: ``missing_date`` (not staged), ``missing_customer``
    (NULL or unknown customer), ``missing_product`` (NULL or unknown product).
    Together with :func:`enrich_lines` this partitions the distinct lines.
    """
    known_c = customers.select("customer_id", F.lit(True).alias("_has_customer"))
    known_p = master.select("product_id", F.lit(True).alias("_has_product"))
    staged_rejects = (staged
                      .join(known_c, "customer_id", "left")
                      .join(known_p, "product_id", "left")
                      .where(F.col("_has_customer").isNull() | F.col("_has_product").isNull())
                      .withColumn("reason", F.when(F.col("_has_customer").isNull(),
                                                   F.lit("missing_customer"))
                                  .otherwise(F.lit("missing_product"))))
    return staged_rejects.select(*REJECT_COLUMNS).unionByName(undatable_rejects(undatable))
