"""Near-duplicate vectors: binary codes find candidates, the vectors themselves decide.

1. Equal vectors become one class with a count, so copies are never compared.
2. Each class gets a binary code (iterative quantisation) and several keys cut from
   it. Under each key, classes whose codes differ in few bits are put in one group.
   Only codes travel here, and a task reports groups, not pairs.
3. Groups that overlap become one candidate group. Its vectors are compared in
   double precision, in pairs of blocks, so that a large group is dealt over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.binary_codes import BinaryIndex
from tillcraft.llm.blocks import column, ragged_index
from tillcraft.operators.components import connected_components
from tillcraft.session import scratch_path

#: Vectors of a candidate group that a task compares with as many others.
BLOCK_ROWS = 2048
_CHUNK = 1024


def unit_vectors(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter lists count as filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), ragged_index(np.zeros(len(sizes), np.int64), sizes)] = lists.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def linked_groups(rows: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest row that each of ``rows`` rows reaches over near rows.

    ``near(some, others)`` tells which of the others are near to which of the rows.
    A group is walked from one row on, and only rows outside it are looked at
    again, so one group of nearly all rows costs little more than its size.
    """
    group, left = np.arange(rows), np.arange(rows)

    def walk(left: np.ndarray) -> np.ndarray:
        first, queue, left = left[0], left[:1], left[1:]
        while len(queue) and len(left):
            hit = near(queue[:_CHUNK], left).any(axis=0)
            group[left[hit]] = first
            queue, left = np.concatenate([queue[_CHUNK:], left[hit]]), left[~hit]
        return left

    while len(left) > _CHUNK:
        left = walk(left)
    if len(left):
        left = left[near(left, left).sum(axis=1) > 1]
    while len(left):
        left = walk(left)
    return group


def _sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows with equal ``keys``, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(batch.schema.get_field_index(key)).to_numpy() for key in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for begin, end in zip(edges[:-1], edges[1:]):
            key = tuple(values[:, begin])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _candidate_edges(classes: DataFrame, index: BinaryIndex, width: int) -> DataFrame:
    """``a, b``: classes of one group of near codes under a common key, each with its group's first."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, keys = index.encode(unit_vectors(batch.column(1), width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), index.tables)),
                     *(pa.array(np.repeat(half.view(np.int64), index.tables)) for half in np.ascontiguousarray(codes.T))],
                    ["key", "class", "high", "low"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _sorted_groups(batches, ["key"]):
            ids = column(bucket, "class").to_numpy()
            high, low = column(bucket, "high").to_numpy(), column(bucket, "low").to_numpy()

            def near(some: np.ndarray, others: np.ndarray) -> np.ndarray:
                # np.bitwise_count reads signed numbers by their absolute value.
                return sum(np.bitwise_count((part[some, None] ^ part[others]).view(np.uint64)) for part in (high, low)) <= index.radius

            group = linked_groups(len(ids), near)
            linked = group != np.arange(len(ids))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[group[linked]]), pa.array(ids[linked])], ["a", "b"])

    return (classes.select("class", "values").mapInArrow(keyed, "key long, class long, high long, low long")
            .repartition("key").sortWithinPartitions("key").mapInArrow(grouped, "a long, b long"))


def _compared(groups: DataFrame, width: int, cosine: float) -> DataFrame:
    """``class, links, first``: copies linked to a class in a block pair, and the first class it reaches there."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in _sorted_groups(batches, ["group", "low", "high"]):
            ids, copies = column(task, "class").to_numpy(), column(task, "copies").to_numpy()
            vectors = unit_vectors(column(task, "values"), width)
            block, low, high = (column(task, name).to_numpy() for name in ("block", "low", "high"))

            def near(some: np.ndarray, others: np.ndarray) -> np.ndarray:
                return vectors[some] @ vectors[others].T >= cosine

            links = np.zeros(len(ids), np.int64)
            ours, theirs = np.flatnonzero(block == low), np.flatnonzero(block == high)
            for at in range(0, len(ours), _CHUNK):
                some = ours[at:at + _CHUNK]
                linked = near(some, theirs) & (some[:, None] != theirs)
                links[some] += linked @ copies[theirs]
                if low[0] != high[0]:
                    links[theirs] += copies[some] @ linked
            group = linked_groups(len(ids), near)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[group])], ["class", "links", "first"])

    return (groups.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
            .mapInArrow(compare, "class long, links long, first long"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, sample: int = 20_000, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked if their cosine is at least ``cosine``; none below that is
    linked. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest identifier reachable over links, and its vector is ``kept``. The
    codes are learned from at most ``sample`` vectors, but all are indexed; pairs
    right at the threshold are found with a probability of about 0.97, closer ones more surely.

    Vectors that are null, empty, zero or hold a null or non-finite number, and rows
    without an identifier, link with nothing. Repeated rows link with each other.
    Shorter vectors count as filled up with zeros. Other columns are ignored,
    whatever their names, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("values"))
    sound = F.expr("id is not null and exists(values, x -> x <> 0) and "
                   "forall(values, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    path = scratch_path(spark, "vector-classes")
    (given.filter(sound).groupBy("values").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
     .select("class", "values", "copies").write.parquet(path))
    classes = spark.read.parquet(path)
    rows, width = classes.agg(F.count("*"), F.max(F.size("values"))).first()
    own = given.withColumn("sound", F.coalesce(sound, F.lit(False)))
    if not rows:
        links = spark.createDataFrame([], "class long, links long, component long")
    else:
        drawn = classes.orderBy(F.xxhash64("class")).limit(sample).select("values").toArrow()
        index = BinaryIndex.fit(unit_vectors(column(drawn, "values"), width), rows, cosine)
        groups = connected_components(_candidate_edges(classes, index, width), "a", "b")
        blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("long")
        sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
        dealt = (groups.join(sizes, "component").withColumnRenamed("node", "class").join(classes, "class")
                 .withColumn("block", F.pmod(F.xxhash64("class"), blocks))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
                 .select(F.col("component").alias("group"), F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"), "block", "class", "copies", "values"))
        path = scratch_path(spark, "vector-links")
        _compared(dealt, width, cosine).write.parquet(path)
        compared = spark.read.parquet(path)
        components = connected_components(compared.filter("class != first"), "first", "class")
        links = (compared.groupBy("class").agg(F.sum("links").alias("links"))
                 .join(components.select(F.col("node").alias("class"), "component"), "class", "left"))
    known = classes.join(links, "class", "left").select(
        "values", F.lit(True).alias("sound"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component"))
    return (own.join(known, ["values", "sound"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
