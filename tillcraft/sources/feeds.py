"""The four raw feeds of the warehouse and their recognition by column set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column sets that identify each landed feed, and the load each one feeds.
FEED_COLUMNS: dict[str, tuple[str, frozenset[str]]] = {
    "product_feed": ("products", frozenset({
        "product_id", "product_name", "product_price", "supplier_id",
        "supplier_name", "store_id", "store_name", "src_file", "src_line"})),
    "customer_feed": ("customers", frozenset({
        "customer_id", "customer_name", "gender", "src_file", "src_line"})),
    "txn_feed": ("transactions", frozenset({
        "order_id", "order_date", "product_id", "customer_id", "quantity_ordered",
        "time_id", "year", "month", "day", "weekday", "quarter", "src_file",
        "src_line", "landed_at"})),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw feed by name; raises on an unknown feed name."""
    if name not in FEED_COLUMNS and name != "key_requests":
        raise ValueError(f"unknown feed {name!r}")
    return read_table(spark, folder, name)


def normalise_columns(columns: list[str]) -> frozenset[str]:
    return frozenset(c.strip().lower() for c in columns)


def route_feeds(frames: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """Match each landed frame to its load by its full set of column names.

    Names are compared after trimming and lower-casing; order does not
    matter. A frame whose column set matches no known feed raises
    ``ValueError`` before anything is handed on. Returns ``source -> (target,
    frame)`` with the columns renamed to their normalised form.
    """
    routed: dict[str, tuple[str, DataFrame]] = {}
    for source, frame in frames.items():
        found = normalise_columns(frame.columns)
        target = next((t for t, cols in FEED_COLUMNS.values() if cols == found), None)
        if target is None:
            raise ValueError(
                f"feed {source!r} has an unknown column layout: {sorted(found)}")
        renamed = frame.toDF(*[c.strip().lower() for c in frame.columns])
        routed[source] = (target, renamed)
    return routed
