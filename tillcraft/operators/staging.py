"""Staging of delivered transaction lines.

A delivered line is identified by ``(src_file, src_line)``; redelivered copies
are identical, so one copy is kept. A line is staged when its sale time reads
strictly (see :func:`tillcraft.functions.parse_sale_time`); its ``line_no``
numbers the order's staged lines by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.functions import parse_sale_time

ARRIVAL_ORDER = ("landed_at", "src_file", "src_line")

# Feed columns that staging, enrichment and rejects need.
LINE_COLUMNS = ("order_id", "order_date", "product_id", "customer_id", "quantity_ordered",
                "src_file", "src_line", "landed_at")
# Calendar fields copied from the source system, for the time dimension.
CALENDAR_COLUMNS = ("year", "month", "day", "weekday", "quarter")


def distinct_lines(txn: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """One row per delivered line; copies of a line collapse to one.

    Copies are identical in every column, so a ``distinct`` over the needed
    columns keeps exactly one row per ``(src_file, src_line)``. All columns
    are grouping keys, so this is a hash aggregation whose map-side partial
    step collapses copies before the shuffle, even when one line was
    delivered very many times.
    """
    return txn.select(*columns).distinct()


def with_sale_time(lines: DataFrame) -> DataFrame:
    """Replace the raw ``order_date`` text by its strictly parsed timestamp."""
    return lines.withColumn("raw_order_date", F.col("order_date")).withColumn(
        "order_date", parse_sale_time("order_date"))


def number_lines(staged: DataFrame, offset: DataFrame | None = None) -> DataFrame:
    """Number each order's lines 1, 2, ... by landed_at, src_file, src_line.

    ``offset`` (``order_id, lines_before``) shifts the numbering of orders
    that already have staged lines from earlier loads. Lines without a sale
    time are not staged: they get no number and do not count.
    """
    undated = F.col("order_date").isNull()
    w = Window.partitionBy("order_id").orderBy(undated, *ARRIVAL_ORDER)
    numbered = staged.withColumn("line_no", F.when(~undated, F.row_number().over(w)))
    if offset is not None:
        numbered = (numbered.join(offset, "order_id", "left")
                    .withColumn("line_no", (F.col("line_no")
                                            + F.coalesce("lines_before", F.lit(0))))
                    .drop("lines_before"))
    return numbered.withColumn("line_no", F.col("line_no").cast("int"))


def split_lines(txn: DataFrame, offset: DataFrame | None = None,
                columns: tuple[str, ...] = LINE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Split the feed into staged lines and lines with an unreadable sale time.

    Returns ``(staged, undatable)``. Both keep the source ``columns``; staged
    rows carry the parsed ``order_date`` and ``line_no``.
    """
    parsed = with_sale_time(distinct_lines(txn, columns))
    staged = number_lines(parsed.where(F.col("order_date").isNotNull()), offset)
    undatable = parsed.where(F.col("order_date").isNull())
    return staged, undatable


def staging_rows(staged: DataFrame) -> DataFrame:
    """Project staged lines to the ``transactions`` table layout.

    ``total_sale`` and ``store_id`` are placeholders (0.00 and store 1); the
    sale amount and the real store are set by enrichment.
    """
    return staged.select(
        "order_id", "line_no", "order_date", "product_id", "customer_id",
        "quantity_ordered",
        F.lit(0).cast("decimal(18,2)").alias("total_sale"),
        F.lit(1).cast("bigint").alias("store_id"),
        "time_id",
    )
