"""Remove long passages that occur in several documents, by sparse distributed prefix doubling.

A suffix array would rank every byte position. Here only synchronised positions
are ranked: in each window of ``length`` bytes, the one whose first ``STEP`` bytes
hash lowest. Equal windows choose the same position, so nothing is missed, and
about one position in fourteen remains.

Positions start with the rank of their first ``STEP`` bytes. Each round pairs that
rank with the rank of the bytes next to it, at a growing offset, and Spark brings
equal pairs together. Positions that become unique leave; those whose whole
surroundings are equal have passed the threshold at once. Ranks are 64-bit
fingerprints, which need no global numbering.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.blocks import blocks, column, ragged_index, utf8
from tillcraft.llm.hashing import SubstringHashes, mixed
from tillcraft.session import scratch_path

#: Bytes of the first rank.
STEP = 24
#: Bytes of text for each bit of the filters that tell tasks which ranks repeat. A filter that is too
#: full lets unique positions through to the next round, where they leave but cost work and disk.
FILTER_SHARE = 12
#: Filters have 2 to the power of this many bits, by the size of the corpus: 8 MB to 256 MB.
FILTER_BITS = (26, 31)
#: Bits of a rank that are shuffled where a chance collision only costs work.
CODE_BITS = 40
#: Positions in a stretch, on average.
CHUNK = 16
_HASH_BLOCK = 1 << 20
#: Single windows handed on together. A text full of repeats has one at nearly every byte.
_WINDOWS = 1 << 17
#: Windows looked at together, few enough for a processor's cache.
_TILE = 1 << 15
#: A run of window starts: the document, bits of its text that tell rows of one identifier apart, and the run.
_PLACED = "id bigint, check int, place bigint"


class Positions:
    """The synchronised positions of a block of texts, each with the run of window starts that chose it."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        data, offsets = utf8(texts)
        none = np.zeros(0, np.int64)
        self.offsets, self.length = offsets, length
        self.at = self.first = self.last = self.text = none
        if len(data) < length:
            return
        self.hashes = SubstringHashes(data)
        runs = [self._runs(at, min(at + _TILE, len(data) - length + 1)) for at in range(0, len(data) - length + 1, _TILE)]
        first, at = (np.concatenate(part) for part in zip(*runs))
        new = np.concatenate([[True], at[1:] != at[:-1]])
        first, at = first[new], at[new]
        # Runs begin anew with each text, and end with its last window.
        heads = offsets[:-1][np.diff(offsets) >= length]
        run = np.searchsorted(first, heads, side="right") - 1
        cut = first[run] != heads
        first, at = (np.insert(old, run[cut] + 1, more) for old, more in ((first, heads[cut]), (at, at[run[cut]])))
        text = np.searchsorted(offsets, first, side="right") - 1
        end = offsets[text + 1] - length
        last = np.minimum(np.append(first[1:] - 1, len(data)), end)
        inside = first <= end
        self.at, self.text, self.first, self.last = at[inside], text[inside], first[inside], last[inside]

    def _runs(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the chosen position changes among the windows from ``begin`` to ``end``, and the positions."""
        width = self.length - STEP + 1  # places for the first STEP bytes within a window
        place = np.uint64((1 << 32) - 1)
        least = self.hashes.all_of(STEP, begin, end + width - 1) & ~place
        least |= np.arange(begin, end + width - 1, dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        return new + begin, (least[new] & place).astype(np.int64)

    def ranks(self) -> np.ndarray:
        """Fingerprints of the first ``STEP`` bytes, mixed anew, as the hashes that chose the positions are all low."""
        return mixed(self.hashes.between(self.at, self.at + STEP), 9) if len(self.at) else np.zeros(0, np.uint64)


def filter_bits(text_bytes: int) -> int:
    """The exponent of the filters' size for a corpus with so much text."""
    least, most = FILTER_BITS
    return min(max((text_bytes // FILTER_SHARE).bit_length(), least), most)


def _marked(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes >> np.uint64(65 - (64 * len(bits)).bit_length())
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _filter_of(codes: DataFrame, size: int) -> Broadcast:
    """A bitmap of the ``code`` column (``CODE_BITS`` wide) with 2 to the power of ``size`` bits; Spark merges its words."""
    slot = F.shiftright("code", CODE_BITS - size)
    words = (codes.select(F.shiftright(slot, 6).cast("int").alias("word"), F.expr(
        f"shiftleft(1L, int(shiftright(code, {CODE_BITS - size}) & 63))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return codes.sparkSession.sparkContext.broadcast(bits)


def pieces(sizes: np.ndarray, most: int) -> list[slice]:
    """Cuts a row of items where the sum of their ``sizes`` passes a multiple of ``most``."""
    ends = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(ends, np.arange(most, ends[-1] if len(ends) else 0, most), side="right"))
    return [slice(begin, end) for begin, end in zip([0, *cuts], [*cuts, len(sizes)]) if begin < end]


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def _short(codes: np.ndarray) -> pa.Array:
    return _signed(codes >> np.uint64(64 - CODE_BITS))


def _place(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Window starts ``first`` to ``last`` of a text in one number."""
    return first << 31 | (last - first)


def _settled(rows: DataFrame, more: str) -> DataFrame:
    """Rows of equal ``around`` in documents behind the smallest are settled; those of the smallest stay open."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, head = None, None
        for batch in batches:
            around, ids = (batch.column(c).to_numpy() for c in ("around", "id"))
            new = np.concatenate([[around[0] != before], around[1:] != around[:-1]])
            heads = np.concatenate([[ids[0] if head is None else head], ids[new]])
            settled = ids > heads[np.cumsum(new)]
            before, head = around[-1], heads[-1]
            others = batch.schema.names[4:]  # a settled row needs no more than its place
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:4], pa.array(settled), *(pa.array(batch.column(c).to_numpy(), mask=settled) for c in others)],
                ["id", "check", "place", "settled", *others])

    return (rows.repartition("around").sortWithinPartitions("around", "id")
            .mapInArrow(settle, f"{_PLACED}, settled boolean{more}"))


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """``id, check, places``: the window starts of each text whose ``length`` bytes also start in a document with a smaller id."""
    spark = docs.sparkSession
    size = filter_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Positions, np.ndarray]]:
        for block in blocks(batches, _HASH_BLOCK):
            found = Positions(column(block, "text"), length)
            if len(found.at):
                yield block, found, found.ranks()

    def identity(block: pa.Table, found: Positions, first: np.ndarray, last: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
        base = found.offsets[text]
        return [column(block, "id").to_numpy()[text], column(block, "check").to_numpy()[text], _place(first - base, last - base)]

    # Long repeats first: stretches of about CHUNK positions, cut where the text itself says so. Where a
    # smaller document has the same stretch, all of its windows are settled by one row.
    def stretches(found: Positions, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = ranks % np.uint64(CHUNK) == 0
        cut[0] = True
        cut[1:] |= found.text[1:] != found.text[:-1]
        begins = np.flatnonzero(cut)
        return begins, np.append(begins[1:], len(cut)) - 1

    def long_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, ranks in scanned(batches):
            begins, ends = stretches(found, ranks)
            first, last = found.first[begins], found.last[ends]
            around = found.hashes.between(first, last + length)
            own = identity(block, found, first, last, found.text[begins])
            yield pa.RecordBatch.from_arrays([_signed(around), *map(pa.array, own)], ["around", "id", "check", "place"])

    path = scratch_path(spark, "long-repeats")
    _settled(docs.mapInArrow(long_parts, f"around bigint, {_PLACED}"), "").write.parquet(path)
    long_ = spark.read.parquet(path)
    unsettled = _filter_of(long_.filter("not settled").select("id", "place").mapInArrow(_position_codes, "code bigint"), size)

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Positions, np.ndarray, np.ndarray]]:
        """Positions outside settled stretches. The smallest document with a window always has it there."""
        for block, found, ranks in scanned(batches):
            begins, ends = stretches(found, ranks)
            ids, _, place = identity(block, found, found.first[begins], found.last[ends], found.text[begins])
            keep = np.repeat(_marked(unsettled.value, _position_code(ids, place)), ends - begins + 1)
            yield block, found, ranks, np.flatnonzero(keep)

    def first_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ranks, keep in remaining(batches):
            yield pa.RecordBatch.from_arrays([_short(ranks[keep])], ["code"])

    repeated = docs.mapInArrow(first_ranks, "code bigint").groupBy("code").agg(F.count("*").alias("n")).filter("n > 1")
    seen_twice = _filter_of(repeated, size)

    half = (length - STEP + 1) // 2

    def sides(found: Positions, ranks: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of ``STEP`` + ``half`` bytes: those from each position on, and those that end with its first rank."""
        at, rank = found.at[keep], ranks[keep]
        begin, end = found.offsets[found.text[keep]], found.offsets[found.text[keep] + 1]
        return (mixed(found.hashes.between(at, np.minimum(at + STEP + half, end)) ^ rank, 1),
                mixed(found.hashes.between(np.maximum(at - half, begin), at + STEP) ^ rank, 2))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, ranks, keep in remaining(batches):
            keep = keep[_marked(seen_twice.value, ranks[keep])]
            at, first, last = found.at[keep], found.first[keep], found.last[keep]
            around = mixed(found.hashes.between(first, last + length) + (at - first).astype(np.uint64), 3)
            own = identity(block, found, first, last, found.text[keep])
            yield pa.RecordBatch.from_arrays([_signed(around), *map(pa.array, own), *map(_short, sides(found, ranks, keep))],
                                             ["around", "id", "check", "place", "right", "left"])

    path = scratch_path(spark, "repeats")
    rows = docs.mapInArrow(surroundings, f"around bigint, {_PLACED}, right bigint, left bigint")
    _settled(rows, ", right bigint, left bigint").write.parquet(path)
    ranked = spark.read.parquet(path)
    settled = long_.union(ranked.select(long_.columns)).filter("settled").drop("settled")

    # Second length: open positions that share the rank and one side with other surroundings. Tasks look
    # the sides up in a filter, so only the ranks of the sides are shuffled.
    open_ = ranked.filter("not settled")
    shared = _filter_of(open_.select(F.explode(F.array("right", "left")).alias("code"))
                        .groupBy("code").agg(F.count("*").alias("n")).filter("n > 1"), size)

    def half_open_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right, left = (batch.column(side).to_numpy().view(np.uint64) << np.uint64(64 - CODE_BITS) for side in ("right", "left"))
            yield from _position_codes([batch.filter(pa.array(_marked(shared.value, right) | _marked(shared.value, left)))])

    half_open = _filter_of(open_.select("id", "place", "right", "left").mapInArrow(half_open_codes, "code bigint"), size)

    def edge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for block, found, ranks, keep in remaining(batches):
            ids, check, place = identity(block, found, found.first[keep], found.last[keep], found.text[keep])
            marked = _marked(half_open.value, _position_code(ids, place)) & _marked(seen_twice.value, ranks[keep])
            keep, ids, check = keep[marked], ids[marked], check[marked]
            right, left = (_marked(shared.value, codes) for codes in sides(found, ranks, keep))
            # Windows that hold a side which no other open position has are nowhere else.
            at = found.at[keep]
            first = np.where(left, found.first[keep], np.maximum(found.first[keep], at - half + 1))
            last = np.where(right, found.last[keep], np.minimum(found.last[keep], at + STEP + half - length - 1))
            sizes = np.maximum(last - first + 1, 0)
            base = found.offsets[found.text[keep]]
            for part in pieces(sizes, _WINDOWS):
                starts = ragged_index(first[part], sizes[part])
                at = starts - np.repeat(base[part], sizes[part])
                yield [found.hashes.between(starts, starts + length), np.repeat(ids[part], sizes[part]),
                       np.repeat(check[part], sizes[part]), _place(at, at)]

    # Last length: single windows of the few positions at the edges of a repeat. However many documents
    # share a rank or a window, tasks send on no more than its smallest and largest document.
    def in_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window, ids, _, _ in edge_windows(batches):
            yield pa.RecordBatch.from_arrays([_signed(window), pa.array(ids)], ["window", "id"])

    path = scratch_path(spark, "shared-windows")
    (docs.mapInArrow(in_documents, "window bigint, id bigint").groupBy("window")
     .agg(F.min("id").alias("owner"), F.max("id").alias("last")).filter("owner < last").drop("last").write.parquet(path))
    owners = spark.read.parquet(path)
    in_several = _filter_of(owners.select(F.shiftrightunsigned("window", 64 - CODE_BITS).alias("code")), size)

    def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window, *own in edge_windows(batches):
            keep = _marked(in_several.value, window)
            yield pa.RecordBatch.from_arrays([_signed(window[keep]), *(pa.array(x[keep]) for x in own)],
                                             ["window", "id", "check", "place"])

    single = (docs.mapInArrow(shared_windows, f"window bigint, {_PLACED}").join(owners, "window")
              .filter("id > owner").select("id", "check", "place"))
    return settled.union(single).groupBy("id", "check").agg(F.collect_list("place").alias("places"))


def _position_code(ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mixed(mixed(ids.astype(np.uint64)) ^ place.astype(np.uint64), 5)


def _position_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [_short(_position_code(batch.column("id").to_numpy(), batch.column("place").to_numpy()))], ["code"])


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, spans, kept`` for every row.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller identifier. Repeats are judged on the texts as given and
    never reach over the end of a document. ``spans`` are the removed byte ranges,
    ``kept`` the remaining bytes (a cut may fall inside a character). Null texts are
    empty. Rows without an identifier are not compared and stay whole.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("check", F.expr("hash(text) & 8388607"))
    found = repeated_runs(rows.dropna(subset=["id"]), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts, places = column(block, "text"), column(block, "places").fill_null([])
            data, offsets = utf8(texts)
            n_places = places.value_lengths().to_numpy()
            place = places.flatten().to_numpy()
            first = (place >> 31) + offsets[np.repeat(np.arange(len(texts)), n_places)]
            last = first + (place & 0x7FFFFFFF) + length
            change = np.bincount(first, minlength=len(data) + 1) - np.bincount(last, minlength=len(data) + 1)
            gone = np.cumsum(change)[:len(data)] > 0
            starts = gone & np.concatenate([[True], ~gone[:-1]]) if len(data) else gone
            inner = offsets[offsets < len(data)]
            starts[inner] = gone[inner]  # a span ends with its text
            stops = gone & np.concatenate([starts[1:] | ~gone[1:], [True]]) if len(data) else gone
            begin, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
            text = np.searchsorted(offsets, begin, side="right") - 1
            spans = pa.ListArray.from_arrays(
                np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), pa.StructArray.from_arrays(
                    [pa.array(begin - offsets[text]), pa.array(end - offsets[text])], ["begin", "end"]))
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
                None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[~gone]))])
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [column(block, "id"), pa.array(sizes), pa.array(sizes - np.diff(left)), spans, kept.cast(pa.binary())],
                ["id", "n_bytes", "n_removed", "spans", "kept"])

    return (rows.join(found, ["id", "check"], "left").select("id", "text", "places")
            .mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, spans array<struct<begin:bigint,end:bigint>>, kept binary")
            .withColumnRenamed("id", id_col))
