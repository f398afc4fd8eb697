"""Exact duplicates: partitions by length and content hash own compressed radix tries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.blocks import BLOCK_BYTES


def _common_prefix(a: bytes, b: bytes) -> int:
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    low = 0
    while end - low > 1:
        middle = (low + end) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            end = middle
    return low


class PatriciaTrie:
    """A compressed radix trie over byte strings.

    A terminal node keeps the owner (the chosen identifier) and the number of
    rows of its string. Edges hold whole byte runs, so equal strings are
    compared in a few slices.
    """

    def __init__(self, largest: bool) -> None:
        self._pick = max if largest else min
        self._root: list = [b"", {}, None]  # edge label, children by first byte, terminal

    def insert(self, text: bytes, owner: int | None, copies: int) -> bool:
        """Add ``copies`` rows of ``text``; true if the string is new."""
        node, rest = self._root, text
        while rest:
            child = node[1].get(rest[0])
            if child is None:
                child = node[1][rest[0]] = [rest, {}, None]
                node, rest = child, b""
                break
            shared = _common_prefix(child[0], rest)
            if shared < len(child[0]):
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][rest[0]] = child = upper
            node, rest = child, rest[shared:]
        if node[2] is None:
            node[2] = [owner, copies]
            return True
        known = node[2]
        known[0] = owner if known[0] is None else known[0] if owner is None else self._pick(known[0], owner)
        known[1] += copies
        return False

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every string with its owner and number of rows."""
        stack = [(self._root, b"")]
        while stack:
            node, above = stack.pop()
            text = above + node[0]
            if node[2] is not None:
                yield text, *node[2]
            stack.extend((child, text) for child in node[1].values())


_PARTIAL = "n_bytes bigint, content_hash bigint, text binary, keep_id bigint, copies bigint"


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "largest", held_bytes: int = 4 * BLOCK_BYTES) -> DataFrame:
    """One row per distinct text: ``text_sha256, keep_id, group_size``.

    Each scan task first merges its own copies in tries, one subtree for each
    (length, content hash), and passes full subtrees on to the shuffle once it
    holds ``held_bytes`` of text, so a text with very many copies leaves a task
    as one row. The partition that owns a (length, content hash) merges those
    rows in a trie over the full bytes; Spark's sort brings one subtree at a time
    and spills the others. A null text counts as empty. A null identifier never
    wins over another.
    """
    largest = {"largest": True, "smallest": False}[keep]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[tuple[int, int], PatriciaTrie] = {}
        held = 0
        for batch in batches:
            for n_bytes, content_hash, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
                subtree = tries.get((n_bytes, content_hash))
                if subtree is None:
                    subtree = tries[n_bytes, content_hash] = PatriciaTrie(largest)
                held += (n_bytes + 500) * subtree.insert(text, owner, copies)
                if held >= held_bytes:
                    yield emit(tries)
                    tries, held = {}, 0
        if tries:
            yield emit(tries)

    def emit(tries: dict[tuple[int, int], PatriciaTrie]) -> pa.RecordBatch:
        rows = [(*key, *item) for key, trie in tries.items() for item in trie.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
            ["n_bytes", "content_hash", "text", "keep_id", "copies"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, trie = None, PatriciaTrie(largest)

        def done(trie: PatriciaTrie, out: list) -> None:
            out.extend((hashlib.sha256(text).hexdigest(), owner, copies) for text, owner, copies in trie.items())

        def batch_of(out: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))],
                ["text_sha256", "keep_id", "group_size"])

        for batch in batches:
            out: list = []
            for n_bytes, content_hash, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if (n_bytes, content_hash) != current:
                    done(trie, out)
                    current, trie = (n_bytes, content_hash), PatriciaTrie(largest)
                trie.insert(text, owner, copies)
            if out:
                yield batch_of(out)
        out = []
        done(trie, out)
        if out:
            yield batch_of(out)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.octet_length(text).cast("bigint").alias("n_bytes"), F.xxhash64(text).alias("content_hash"),
                       text.cast("binary").alias("text"), F.col(id_col).cast("bigint").alias("keep_id"),
                       F.lit(1).cast("bigint").alias("copies"))
    owned = (rows.mapInArrow(combine, _PARTIAL).repartition("n_bytes", "content_hash")
             .sortWithinPartitions("n_bytes", "content_hash"))
    return owned.mapInArrow(own, "text_sha256 string, keep_id bigint, group_size bigint")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "largest") -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    Rows that repeat the kept identifier with the same text are one document and
    are all marked as kept, and so are all rows of a group without any identifier.
    """
    groups = exact_groups(docs, id_col, text_col, keep)
    marked = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                         F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return (marked.join(groups, "text_sha256", "left")
            .select(F.col("doc_id").alias(id_col), "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "largest") -> DataFrame:
    """The documents without exact copies; other columns pass through unchanged."""
    copies = (mark_exact_copies(docs, id_col, text_col, keep).filter(~F.col("kept"))
              .select(F.col(id_col).alias("_copy_id"), F.col("text_sha256").alias("_copy_sha")).distinct())
    sha = F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256)
    return docs.join(copies, docs[id_col].eqNullSafe(copies["_copy_id"]) & (sha == copies["_copy_sha"]), "left_anti")
