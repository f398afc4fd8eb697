"""Retry rejected lines once the master data they lacked has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.operators.enrich import REJECT_COLUMNS, enrich_lines, unmatched_lines
from tillcraft.operators.merge import fold_lines, merge_additive
from tillcraft.sources.versions import VersionedTables


def first_load(tables: VersionedTables, staged: DataFrame, undatable: DataFrame, customers: DataFrame,
               master: DataFrame) -> None:
    """Load staged lines into ``sales_lines``, ``rejects`` and ``sales_orders``.

    The staged lines feed two tables, so they are written once instead of being staged twice.
    """
    staged = tables.spark.read.parquet(tables.write("staged", staged.select(*(c for c in REJECT_COLUMNS if c != "reason"))))
    lines = tables.write("sales_lines", enrich_lines(staged, customers, master))
    rejects = tables.write("rejects", unmatched_lines(staged, undatable, customers, master))
    orders = tables.write("sales_orders", fold_lines(tables.spark.read.parquet(lines)))
    tables.commit(replaced={"sales_lines": lines, "rejects": rejects, "sales_orders": orders})


def replay_rejects(tables: VersionedTables, customers: DataFrame, master: DataFrame) -> int:
    """Turn rejects whose product is now in ``master`` into sales lines; returns their number.

    Recovered lines keep their ``line_no``, are appended to the sales lines, leave
    the rejects, and add to the order totals, all in one commit. A line is in the
    rejects or in the sales lines, never in both, so a further replay finds nothing
    and changes nothing.
    """
    known = master.select("product_id", F.lit(True).alias("_arrived"))
    retried = F.coalesce((F.col("reason") == "missing_product") & F.col("_arrived"), F.lit(False))
    rejects = tables.read("rejects").join(known, "product_id", "left")
    recovered = tables.write("sales_lines", enrich_lines(rejects.where(retried), customers, master))
    lines = tables.spark.read.parquet(recovered)
    found = lines.count()
    if found:
        tables.commit(added={"sales_lines": recovered}, replaced={
            "rejects": tables.write("rejects", rejects.where(~retried).select(*REJECT_COLUMNS)),
            "sales_orders": tables.write("sales_orders", merge_additive(tables.read("sales_orders"), lines))})
    return found
