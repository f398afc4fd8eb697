"""Gap-free sequence keys over a total order, without a single-partition sort.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the ordering (sampling splits even a hot value range),
each partition is sorted and numbered locally, the result is checkpointed so
the partition layout is fixed, and each partition's offset is the running
total of the per-partition counts, a table with one row per partition.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.session import checkpoint_root

_LOG = logging.getLogger(__name__)
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits
#: Feeds take some thirty times their compressed size once their rows are in a task's memory.
_TARGET_PARTITION_BYTES = 8 * 1024 * 1024


def scanned_bytes(df: DataFrame) -> int | None:
    """Bytes of all tables that ``df`` reads, or None if Spark does not know them.

    The optimizer's estimate for a join multiplies its sides, and rows from memory
    count as endless, so only the sizes of the scans are added up. A checkpoint keeps the
    estimate of what it was made from, such as a join, so it counts for no more than its
    partitions usually hold.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    unknown = int(plan.conf().defaultSizeInBytes())
    leaves = plan.collectLeaves()
    total = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        size = int(str(leaf.stats().sizeInBytes()))
        if size >= unknown:
            return None
        if leaf.nodeName() == "LogicalRDD":
            size = min(size, leaf.rdd().getNumPartitions() * _TARGET_PARTITION_BYTES)
        total += size
    return total


def range_partitions(df: DataFrame, target_bytes: int = _TARGET_PARTITION_BYTES) -> int:
    """Partitions for range-partitioning ``df``: about ``target_bytes`` of its
    input each, never fewer than the session's shuffle partitions, which also
    serve where the size of the input is unknown."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = scanned_bytes(df)
    if size is None:
        _LOG.info("input size unknown, using %d range partitions", base)
        return base
    return max(base, -(-size // target_bytes))


@contextmanager
def sized_shuffles(df: DataFrame) -> Iterator[None]:
    """While ``df`` is computed, its scans and shuffles have as many tasks as its input calls for.

    With a fixed number of shuffle partitions the share of each task, and the memory to
    sort it, would grow with the input. So would that of a task that reads files, up to
    Spark's limit for one, which many row groups fit in. Adaptive execution joins
    partitions that turn out small, and splits that of a hot join key as soon as it is
    larger than those: the lines of one product compress so well that a few hundred MB
    of them, which Spark would leave whole, fill some gigabytes of a task's memory.
    """
    conf = df.sparkSession.conf
    set_now = df._jdf.queryExecution().optimizedPlan().conf()
    read = min(set_now.filesMaxPartitionBytes(), _TARGET_PARTITION_BYTES)
    # A task still takes up to 32 small files, such as a table in folders by month has.
    opening = min(set_now.filesOpenCostInBytes(), read // 32)
    known = df.sparkSession._jvm.org.apache.spark.sql.internal.SQLConf
    hot = min(set_now.getConf(known.SKEW_JOIN_SKEWED_PARTITION_THRESHOLD()),
              set_now.getConf(known.ADVISORY_PARTITION_SIZE_IN_BYTES()))
    sized = {"spark.sql.shuffle.partitions": str(range_partitions(df)),
             "spark.sql.files.maxPartitionBytes": f"{read}b", "spark.sql.files.openCostInBytes": f"{opening}b",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{hot}b"}
    before = {name: conf.get(name) for name in sized}
    try:
        for name, value in sized.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def dense_sequence(df: DataFrame, order_cols: list[str], name: str,
                   start: int = 1, partitions: int | None = None,
                   materialise: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_cols``.

    ``order_cols`` must form a unique key, so the numbering is deterministic.
    The locally numbered rows are fixed by a reliable checkpoint, or by
    ``materialise`` (for example writing them as a table that is needed
    anyway), so counts and positions always come from the same rows.
    """
    spark = df.sparkSession
    n = partitions or range_partitions(df)
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    if materialise is None:
        checkpoint_root(spark)
        with sized_shuffles(df):
            ranged = ranged.checkpoint(eager=True)
    else:
        ranged = materialise(ranged)
    ranged = (ranged
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce("_off", F.lit(0)) + F.col("_local")
                               + F.lit(start)).cast("bigint"))
            .drop("_mid", "_part", "_local", "_off"))
