"""Find and remove benchmark passages in training documents, with an FM-index for each shard of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcraft.llm.blocks import BLOCK_BYTES, blocks, column, ragged_index, segment_sums
from tillcraft.llm.fm_index import FMIndex
from tillcraft.llm.words import Words

#: Benchmark text that a task holds at once; a larger benchmark is searched in several blocks.
BENCHMARK_BLOCK_BYTES = 8 << 20


class Windows:
    """A block of benchmark items as windows of word numbers."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], width: int) -> None:
        words = Words(pa.array(texts, pa.string()))
        coded = words.values.dictionary_encode()
        self.vocabulary = coded.dictionary
        symbols = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 2  # 0 ends the text, 1 parts runs
        self.item_ids = item_ids
        by_size: dict[int, tuple[list, list]] = {}
        for item, (begin, end) in enumerate(zip(words.of_text[:-1], words.of_text[1:])):
            size = min(width, end - begin)
            if size:
                rows, items = by_size.setdefault(int(size), ([], []))
                cut = np.lib.stride_tricks.sliding_window_view(symbols[begin:end], size)
                rows.append(cut)
                items.append(np.full(len(cut), item))
        #: For each size: distinct windows, and the items that hold each, as offsets and item numbers.
        self.groups = []
        for rows, items in by_size.values():
            distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            held = np.unique(np.stack([which.ravel(), np.concatenate(items)], axis=1), axis=0)
            self.groups.append((distinct, np.searchsorted(held[:, 0], np.arange(len(distinct) + 1)), held[:, 1]))
        self.shortest = min(by_size, default=0)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end (in words) of every occurrence, and the distinct (text, item) pairs as rows."""
        none = np.zeros(0, np.int64)
        if not self.shortest or not len(words.begins):
            return none, none, np.zeros((0, 2), np.int64)
        known = pc.index_in(words.values, value_set=self.vocabulary.cast(pa.large_string()))
        symbols = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) + 2
        # Runs of benchmark words within one text; a shorter run than the shortest window holds none.
        broken = np.concatenate([[True], (symbols[1:] == 1) | (symbols[:-1] == 1), [True]])
        broken[words.of_text] = True
        at = np.flatnonzero(broken)
        begins, sizes = at[:-1], np.diff(at)
        long = (sizes >= self.shortest) & (symbols[begins] > 1)
        begins, sizes = begins[long], sizes[long]
        if not len(begins):
            return none, none, np.zeros((0, 2), np.int64)
        # The shard's index holds these runs with a separator behind each.
        places = ragged_index(begins, sizes + 1)
        text = symbols[np.minimum(places, len(symbols) - 1)]
        text[np.cumsum(sizes + 1) - 1] = 1
        index = FMIndex(text)
        found_begins, found_ends, pairs = [none], [none], [np.zeros((0, 2), np.int64)]
        for windows, offsets, items in self.groups:
            which, where = index.find(windows)
            begin = places[where]
            found_begins.append(begin)
            found_ends.append(begin + windows.shape[1])
            counts = np.diff(offsets)[which]
            in_text = np.searchsorted(words.of_text, begin, side="right") - 1
            pairs.append(np.stack([np.repeat(in_text, counts), items[ragged_index(offsets[which], counts)]], axis=1))
        return np.concatenate(found_begins), np.concatenate(found_ends), np.unique(np.concatenate(pairs), axis=0)


def _benchmark_blocks(benchmark: DataFrame, width: int, item_col: str, text_col: str) -> Iterator[Windows]:
    """The benchmark in blocks of bounded size; the driver holds one at a time."""
    ids, texts, size, empty = [], [], 0, True
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= BENCHMARK_BLOCK_BYTES:
            yield Windows(ids, texts, width)
            ids, texts, size, empty = [], [], 0, False
    if texts or empty:
        yield Windows(ids, texts, width)


_STATE = "__hits array<struct<begin:bigint,end:bigint>>, __items array<string>, __words bigint, __n_hit bigint"


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _search(docs: DataFrame, benchmark: DataFrame, width: int, text_col: str, item_col: str,
            item_text_col: str) -> DataFrame:
    """``docs`` with hit spans (in bytes), hit items and word counts; one pass for each benchmark block."""
    names = docs.columns
    rows = docs.select("*", F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)").alias("__hits"),
                       F.expr("cast(array() as array<string>)").alias("__items"), F.lit(0).cast("bigint").alias("__words"), F.lit(0).cast("bigint").alias("__n_hit"))
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string(_STATE).fields])
    for windows in _benchmark_blocks(benchmark, width, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, BLOCK_BYTES):
                words = Words(column(block, text_col))
                begins, ends, pairs = shared.value.search(words)
                # Earlier blocks' spans count as occurrences too, so that overlaps merge.
                held = column(block, "__hits")
                if len(held.flatten()):
                    text = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                    base = words.text_offsets[text]
                    begins = np.concatenate([begins, np.searchsorted(words.begins, held.flatten().field("begin").to_numpy() + base)])
                    ends = np.concatenate([ends, np.searchsorted(words.begins, held.flatten().field("end").to_numpy() + base)])
                n = len(words.begins)
                hit = np.cumsum(np.bincount(begins, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0
                inner = np.concatenate([[False], hit[1:] & hit[:-1]]) if n else hit
                inner[words.of_text[words.of_text < n]] = False  # a span ends with its text
                first = np.flatnonzero(hit & ~inner)
                last = np.flatnonzero(hit & ~np.concatenate([inner[1:], [False]])) if n else first
                text = np.searchsorted(words.of_text, first, side="right") - 1
                base = words.text_offsets[text]
                spans = pa.StructArray.from_arrays(
                    [pa.array(words.begins[first] - base), pa.array(words.ends[last] - base)], ["begin", "end"])
                names_of = shared.value.item_ids
                before = column(block, "__items").to_pylist()
                items = [sorted({*old, *(names_of[i] for i in pairs[a:b, 1] if names_of[i] is not None)})
                         for old, a, b in zip(before, *(np.searchsorted(pairs[:, 0], np.arange(len(before)) + k) for k in (0, 1)))]
                hits = _lists(np.searchsorted(text, np.arange(len(before) + 1)), spans)
                yield pa.RecordBatch.from_arrays(
                    [*(column(block, name) for name in names), hits, pa.array(items, pa.list_(pa.string())),
                     pa.array(np.diff(words.of_text)), pa.array(segment_sums(hit, words.of_text))],
                    [*names, "__hits", "__items", "__words", "__n_hit"])

        rows = rows.mapInArrow(scan, schema)
    return rows


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
                        text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id, n_words, n_hit, spans, item_ids`` for every document.

    A document word is hit if it lies in an occurrence of ``width`` consecutive
    words of a benchmark item (of all words of a shorter item). ``spans`` are the
    merged hit runs as byte ranges, ``item_ids`` the distinct items with an
    occurrence, sorted. Texts without words, nulls included, have no hits, and an
    item without words has no windows. Items without an identifier hit words but
    are not listed.
    """
    found = _search(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark, width,
                    "text", item_col, item_text_col)
    return found.select(F.col("id").alias(id_col), F.col("__words").alias("n_words"), F.col("__n_hit").alias("n_hit"),
                        F.col("__hits").alias("spans"), F.col("__items").alias("item_ids"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text.

    All rows and columns stay, whatever their names; texts without a passage are untouched. Hits are as
    in :func:`find_benchmark_text`.
    """
    # The search adds columns; numbered names keep those of ``docs`` out of their way.
    names, text_at = docs.columns, docs.columns.index(text_col)
    text_col = f"column_{text_at}"
    found = _search(docs.toDF(*(f"column_{at}" for at in range(len(names)))), benchmark, width, text_col, item_col, item_text_col)
    kept = F.expr(f"""array_join(transform(sequence(0, size(__hits)), i -> decode(substring(
        cast(`{text_col}` as binary),
        int(if(i = 0, 0, __hits[i - 1].end)) + 1,
        int(if(i = size(__hits), octet_length(`{text_col}`), __hits[i].begin) - if(i = 0, 0, __hits[i - 1].end))
        ), 'UTF-8')), '')""")
    return found.select(*(F.when(F.size("__hits") > 0, kept).otherwise(F.col(text_col)).alias(name) if at == text_at
                          else F.col(f"column_{at}").alias(name) for at, name in enumerate(names)))
