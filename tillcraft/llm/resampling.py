"""Importance resampling: draw the documents that look most like a target text collection.

Every run of one to three words falls into one of a fixed number of buckets. A
bucket's gain compares its share of the target's runs with its share of the
corpus. A document's weight is the sum of its gains; with Gumbel noise added, the
highest scores are a weighted sample without replacement.

The cutoff among all scores comes from weighted medians of medians: each task
reports the median of the keys still in question in its partition, the driver
takes the weighted median of these few values, and a fixed share of the keys is
out of question after each pass. Only the drawn documents are then sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.blocks import blocks, column
from tillcraft.llm.ngram_buckets import RunBuckets
from tillcraft.operators.numbering import dense_sequence
from tillcraft.session import scratch_path

#: Longest run of words that counts as a feature.
RUN_WORDS = 3

Key = tuple[int, int]


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket over all of ``texts`` (one column); at most ``buckets`` rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in blocks(batches):
            total += RunBuckets(column(block, "text"), RUN_WORDS, buckets).counts(buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of ``target`` and of ``docs``."""
    here, there = (_bucket_counts(table.select("text"), buckets).tolist() for table in (docs, target))
    all_here, all_there = sum(here) + buckets, sum(there) + buckets
    return np.array([math.floor(1000 * math.log(float(t + 1) * all_here / (float(s + 1) * all_there)))
                     for s, t in zip(here, there)], np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            runs = RunBuckets(column(block, "text"), RUN_WORDS, len(gains))
            yield pa.RecordBatch.from_arrays(
                [column(block, "doc_id"), pa.array(runs.n_words), pa.array(runs.sums(np.ones(len(gains)))),
                 pa.array(runs.sums(gains))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def _gumbel(seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the document alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _median(places: np.ndarray, loss: np.ndarray, doc_id: np.ndarray) -> Key:
    order = places[np.lexsort((doc_id[places], loss[places]))]
    middle = order[(len(order) - 1) // 2]
    return int(loss[middle]), int(doc_id[middle])


def cutoff_key(keys: DataFrame, rank: int) -> Key:
    """The ``rank``-th smallest ``(loss, doc_id)`` of ``keys``, which has at least that many rows.

    One pass splits the keys still in question at the pivot, and reports sizes and
    medians of both sides for each partition, so the next pivot is known at once.
    """
    low: Key = (-1 << 63, -1 << 63)
    high: Key = ((1 << 63) - 1, (1 << 63) - 1)
    pivot = low
    while True:
        def split(batches: Iterator[pa.RecordBatch], low=low, high=high, pivot=pivot) -> Iterator[pa.RecordBatch]:
            parts = [(column(block, "loss").to_numpy(), column(block, "doc_id").to_numpy()) for block in blocks(batches)]
            if not parts:
                return
            loss, doc_id = (np.concatenate(values) for values in zip(*parts))

            def before(key: Key) -> np.ndarray:
                return (loss < key[0]) | (loss == key[0]) & (doc_id < key[1])

            def after(key: Key) -> np.ndarray:
                return (loss > key[0]) | (loss == key[0]) & (doc_id > key[1])

            open_ = after(low) & before(high)
            sides = [np.flatnonzero(open_ & side) for side in (before(pivot), ~before(pivot) & ~after(pivot), after(pivot))]
            found = [(side, len(places), *_median(places, loss, doc_id)) for side, places in enumerate(sides) if len(places)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("side", "n", "loss", "doc_id"), row)) for row in found],
                pa.schema([("side", pa.int64()), ("n", pa.int64()), ("loss", pa.int64()), ("doc_id", pa.int64())]))

        open_rows = keys.filter(F.col("loss").between(low[0], high[0]))  # skips row groups, as files are sorted by loss
        reports = open_rows.mapInArrow(split, "side long, n long, loss long, doc_id long").collect()  # three rows a partition
        less, same = (sum(r.n for r in reports if r.side == side) for side in (0, 1))
        if less < rank <= less + same:
            return pivot
        side = 0 if rank <= less else 2
        if side == 0:
            high = pivot
        else:
            rank, low = rank - less - same, pivot
        medians = sorted((r.loss, r.doc_id, r.n) for r in reports if r.side == side)
        half = np.searchsorted(2 * np.cumsum([n for *_, n in medians]), sum(n for *_, n in medians))
        pivot = medians[half][:2]


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10000,
             seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) are drawn and ranked from 1 by falling score, ties by smaller
    ``doc_id``; ``rank`` is null for all others. Whole texts count, however long;
    null and empty ones have no features and weight 0. Repeated rows are documents
    of their own, of which no more than the share are drawn. A row without
    ``doc_id`` is weighed but never drawn. Other columns are ignored, whatever
    their names, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scored = (_weights(docs, bucket_gains(docs, target, buckets))
              .withColumn("score", F.col("weight") + _gumbel(seed))
              .withColumn("loss", F.when((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull(), -F.col("score"))))
    path = scratch_path(spark, "resampling")
    scored.sortWithinPartitions("loss", "doc_id").write.parquet(path)
    scored = spark.read.parquet(path)
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    able = scored.filter("loss is not null")
    wanted = percent * able.count() // 100
    if not wanted:
        return scored.select(*columns, unranked)
    loss, doc_id = cutoff_key(able.select("loss", "doc_id"), wanted)
    drawn = F.coalesce((F.col("loss") < loss) | (F.col("loss") == loss) & (F.col("doc_id") <= doc_id), F.lit(False))
    ranked = dense_sequence(scored.filter(drawn), ["loss", "doc_id"], "rank")
    return (ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
            .unionByName(scored.filter(~drawn).select(*columns, unranked)))
