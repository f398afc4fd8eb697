"""Additive upsert of sales lines into the order-grain fact.

A new order is inserted with the values of its lowest line; a known order
adds quantity and sale and keeps the values it already has. Expressed as one
grouped aggregation (``sum`` plus ``min_by`` of one struct), which Spark
combines map-side, so an order with very many lines never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.enrich import SALES_ORDER_COLUMNS

_KEPT = [c for c in SALES_ORDER_COLUMNS if c not in ("order_id", "quantity", "sale")]


def _fold(rows: DataFrame) -> DataFrame:
    first = F.min_by(F.struct(*_KEPT), F.struct("_rank", "line_no"))
    return (rows.groupBy("order_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sale").cast("decimal(18,2)").alias("sale"),
                 first.alias("_first"))
            .select("order_id", *[F.col(f"_first.{c}").alias(c) for c in _KEPT],
                    "quantity", "sale")
            .select(*SALES_ORDER_COLUMNS))


def fold_lines(lines: DataFrame) -> DataFrame:
    """Order-grain fact from line-grain sales lines."""
    return _fold(lines.withColumn("_rank", F.lit(1)))


def merge_additive(target: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge sales lines (or earlier partial totals) into existing order totals.

    ``target`` rows rank before ``lines``; within the lines the lowest
    ``line_no`` supplies the kept values.
    """
    updates = lines.withColumn("_rank", F.lit(1))
    if target is None:
        return _fold(updates)
    base = target.select(*SALES_ORDER_COLUMNS).withColumn("_rank", F.lit(0)).withColumn("line_no", F.lit(0))
    return _fold(base.unionByName(updates.select(*base.columns)))
