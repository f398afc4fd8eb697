"""Near duplicates by SetSketch registers over word shingles, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.blocks import blocks, column, ragged_index, segment_sums, utf8
from tillcraft.llm.hashing import SubstringHashes, mixed
from tillcraft.operators.components import connected_components
from tillcraft.session import scratch_path

#: Registers are the rounded logarithms of hash minima to this base; close to 1, so two sets share a
#: register about as often as their minimum.
BASE = 1.02
#: Two sets of similarity 0.8 share none of 24 bands of 4 registers in 3 of a million cases.
BANDS, ROWS = 24, 4
#: Shingles that a task compares at once. Larger candidate groups are dealt over several tasks.
GROUP_SHINGLES = 4_000_000

_HASH_BITS = 47
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(texts: pa.Array, words: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and each text's offsets.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle has its whole sequence as the only one.
    """
    data, offsets = utf8(texts)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    joins = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    joins = joins[inside[joins] & inside[joins + 1]]
    at = np.flatnonzero(inside[1:] != inside[:-1])
    begins = np.insert(at[0::2], np.searchsorted(at[0::2], joins), joins)
    ends = np.insert(at[1::2], np.searchsorted(at[1::2], joins), joins)
    word = SubstringHashes(_LOWER[data]).between(begins, ends)
    of_text = np.searchsorted(begins, offsets)
    sizes = np.diff(of_text)
    per_text = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    starts = of_text[:-1]
    document = np.repeat(np.arange(len(texts)), per_text)
    first = np.arange(len(document)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + starts[document]
    hashed = np.zeros(len(document), np.uint64)
    for k in range(words if len(word) else 0):
        there = first + k < of_text[1:][document]
        onward = mixed(hashed * np.uint64(3) + word[np.minimum(first + k, len(word) - 1)], k + 1)
        hashed = np.where(there, onward, hashed)
    keys = document << _HASH_BITS | (hashed >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & ((1 << _HASH_BITS) - 1), np.searchsorted(keys >> _HASH_BITS, np.arange(len(texts) + 1))


def registers(shingles: np.ndarray, offsets: np.ndarray, number: int = BANDS * ROWS) -> np.ndarray:
    """SetSketch registers of each set, one row for each; an empty set has zeros.

    Register i holds how many steps of ``BASE`` the smallest of the set's i-th
    hash values lies below 1. Registers of a union are the larger ones of its parts.
    """
    out = np.zeros((len(offsets) - 1, number), np.uint16)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    low = mixed(shingles.astype(np.uint64)).astype(np.uint32)
    salts = mixed(np.arange(2 * number, dtype=np.uint64), 7).astype(np.uint32)
    for i in range(number):
        values = low * (salts[2 * i] | np.uint32(1)) + salts[2 * i + 1]
        values ^= values >> np.uint32(15)
        least = np.minimum.reduceat(values * np.uint32(0x2C1B3C6D), offsets[filled])
        out[filled, i] = np.floor(1 - np.log((least + 0.5) / 2.0**32) / np.log(BASE))
    return out


def plausible(one: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers allow that sets are as similar as ``similarity``.

    Registers agree independently with a probability of at least the similarity.
    A set is ruled out only where the likelihood of its number of equal registers
    under that probability is below that of the best estimate by more than e^-20.
    """
    n = len(one)
    share = np.clip((others == one).sum(axis=1) / n, 1e-9, 1 - 1e-9)
    evidence = n * (share * np.log(share / similarity) + (1 - share) * np.log((1 - share) / (1 - similarity)))
    return (share >= similarity) | (evidence <= 20)


class Overlaps:
    """Counts of the shingles that one set shares with many others.

    Shingles that at least one set in 64 has are bits of a table, which takes no more
    than eight bytes for each shingle of the sets. The rest have short lists of holders.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        n = len(offsets) - 1
        row = np.repeat(np.arange(n), np.diff(offsets))
        position = np.argsort(shingles, kind="stable")
        new = np.flatnonzero(np.concatenate([[True], np.diff(shingles[position]) != 0])) if len(shingles) else np.zeros(0, np.int64)
        holders = np.diff(np.append(new, len(shingles)))
        code = np.empty(len(shingles), np.int64)
        code[position] = np.repeat(np.arange(len(new)), holders)
        frequent = (holders > 1) & (64 * holders >= n)
        bit = np.cumsum(frequent) - 1
        self.bits = np.zeros((n, int(frequent.sum() + 63) // 64), np.uint64)
        used = frequent[code]
        places = bit[code[used]]
        np.bitwise_or.at(self.bits, (row[used], places >> 6), np.uint64(1) << (places & 63).astype(np.uint64))
        rare = ((holders > 1) & ~frequent)[code]
        self._codes, self._offsets = code[rare], np.concatenate([[0], np.cumsum(rare)])[offsets]
        self._rows, self._begins, self._holders = row[position], new, holders
        self._shared = np.zeros(n, np.int64)

    def __call__(self, x: int, others: np.ndarray) -> np.ndarray:
        common = np.empty(len(others), np.int64)
        step = max(1, (1 << 19) // max(1, self.bits.shape[1]))
        for at in range(0, len(others), step):
            part = others[at:at + step]
            common[at:at + step] = np.bitwise_count(self.bits[part] & self.bits[x]).sum(axis=1, dtype=np.int64)
        rare = self._codes[self._offsets[x]:self._offsets[x + 1]]
        if len(rare):
            holders = self._rows[ragged_index(self._begins[rare], self._holders[rare])]
            np.add.at(self._shared, holders, 1)
            common += self._shared[others]
            self._shared[holders] = 0
        return common


def linked_sets(shingles: np.ndarray, offsets: np.ndarray, similarity_percent: int) -> np.ndarray:
    """Components of sets with a Jaccard similarity of ``similarity_percent`` or more, as the number of a member.

    Starts from one set, takes all unvisited sets that are similar to it, goes on
    from each of these, and so on. Sets that were reached are never compared again,
    so a large group of copies costs about one comparison for each copy. No link is
    left out. Registers rule sets out first where reading them takes less than an
    exact comparison.
    """
    n = len(offsets) - 1
    sizes, overlaps = np.diff(offsets), Overlaps(shingles, offsets)
    sketch = registers(shingles, offsets) if overlaps.bits.shape[1] * 8 > BANDS * ROWS else None
    component = np.full(n, -1)
    unvisited = np.arange(n)
    while len(unvisited):
        frontier, unvisited = [int(unvisited[0])], unvisited[1:]
        name = component[frontier[0]] = frontier[0]
        while frontier and len(unvisited):
            x = frontier.pop()
            size = sizes[unvisited]
            near = unvisited[(100 * size >= similarity_percent * sizes[x]) & (100 * sizes[x] >= similarity_percent * size)]
            if sketch is not None:
                near = near[plausible(sketch[x], sketch[near], similarity_percent / 100)]
            if not len(near):
                continue
            common = overlaps(x, near)
            found = near[100 * common >= similarity_percent * (sizes[x] + sizes[near] - common)]
            if len(found):
                component[found] = name
                frontier.extend(found.tolist())
                unvisited = unvisited[component[unvisited] < 0]
    return component


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 2 << 20):
            for at in range(0, block.num_rows, 1 << 14):
                part = block.slice(at, 1 << 14)
                shingles, offsets = shingle_sets(column(part, "text"), words)
                digests = [segment_sums(mixed(shingles.astype(np.uint64), salt).astype(np.int64), offsets) for salt in (11, 12)]
                table = registers(shingles, offsets)
                keys = np.zeros((part.num_rows, BANDS), np.uint64)
                for band in range(BANDS):
                    for row in range(ROWS):
                        keys[:, band] = mixed(keys[:, band] * np.uint64(5) + table[:, band * ROWS + row], band + 1)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [column(part, "id"), pa.array(np.diff(offsets), pa.int64()), *(pa.array(d) for d in digests), lists],
                    ["id", "n_shingles", "digest_a", "digest_b", "bands"])

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>")


def _confirm(grouped: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified components within each (grp, part): ``id, component`` with the smallest identifier of each."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []

        def done() -> pa.RecordBatch:
            sets, offsets, held = [], [0], 0
            for at in range(0, len(texts), 1 << 12):
                shingles, ends = shingle_sets(pa.array(texts[at:at + (1 << 12)], pa.string()), words)
                sets.append(shingles)
                offsets.extend((ends[1:] + held).tolist())
                held += len(shingles)
            component = linked_sets(np.concatenate(sets), np.array(offsets), percent)
            least = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(least, component, np.array(ids, np.int64))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(least[component])], ["id", "component"])

        for batch in batches:
            for grp, part, id_, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (grp, part) != key:
                    if ids:
                        yield done()
                    key, ids, texts = (grp, part), [], []
                ids.append(id_)
                texts.append(text)
        if ids:
            yield done()

    return (grouped.select("grp", "part", "id", "text").repartition("grp", "part").sortWithinPartitions("grp", "part", "id")
            .mapInArrow(confirm, "id bigint, component bigint"))


def _numbers(count: str) -> Column:
    """One row for each number from 0 up to ``count``."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _link_tasks(texts: DataFrame, large: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, component`` of groups that were dealt over tasks, with the links between tasks.

    First one member of each task's largest component meets every task, which
    connects a large family of near copies. Two documents that are still apart and
    share a band are then compared: one of them at least lies outside its group's
    largest component, and each block of those meets each block of all.
    """
    main = (large.groupBy("grp", "part", "component").agg(F.count("*").alias("n"))
            .groupBy("grp", "part").agg(F.max_by("component", "n").alias("id")))
    heads = main.join(large.select("id", "parts"), "id").select("id", "grp", _numbers("parts").alias("part"))
    again = large.select("id", "grp", "part").union(heads).distinct()
    links = large.select("id", "component").union(_confirm(texts.join(again, "id"), words, percent)).checkpoint()
    found = connected_components(links, "id", "component").select(F.col("node").alias("id"), "component")
    sized = classes.select(F.col("first_id").alias("id"), "n_shingles", "bands")
    members = large.select("id", "grp").join(found, "id").join(sized, "id").checkpoint()
    banded = members.select("id", "component", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    largest = (members.groupBy("grp", "component").agg(F.count("*").alias("n"))
               .groupBy("grp").agg(F.max_by("component", "n").alias("largest")))
    apart = (members.drop("bands").join(banded.join(shared, "band", "left_semi").select("id").distinct(), "id", "left_semi")
             .join(largest, "grp").withColumn("outside", F.col("component") != F.col("largest")).checkpoint())
    found = members.select("id", "component")
    if apart.isEmpty():
        return found
    blocks_of = lambda size: F.greatest(F.lit(1), F.ceil(F.sum(size) / GROUP_SHINGLES)).cast("int")
    counts = apart.groupBy("grp").agg(blocks_of(F.col("n_shingles")).alias("parts"),
                                      blocks_of(F.when(F.col("outside"), F.col("n_shingles"))).alias("rows"))
    placed = (apart.join(counts, "grp")
              .withColumns({"part": F.pmod(F.xxhash64("id"), "parts").cast("int"),
                            "row": F.pmod(F.xxhash64("id", F.lit(1)), "rows").cast("int")}))
    meeting = (placed.select("id", "grp", "part", "parts", _numbers("rows").alias("row"))
               .union(placed.filter("outside").select("id", "grp", _numbers("parts").alias("part"), "parts", "row"))
               .select("id", "grp", F.expr("row * parts + part").alias("part")).distinct())
    links = found.union(_confirm(texts.join(meeting, "id"), words, percent)).checkpoint()
    return connected_components(links, "id", "component").select(F.col("node").alias("id"), "component")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest identifier
    that a chain of links reaches. Null, empty and blank texts have no shingles and
    stay alone. Rows without an identifier are alone too, with a null component, and
    kept. Rows that share an identifier are one document.

    Documents with equal sets are merged before anything else. Those that share a
    band of registers form candidate groups, and only their texts are read again,
    to confirm links on full sets. A group with more than ``GROUP_SHINGLES``
    shingles is dealt over several tasks, and those documents of it that may still
    have a link to another task meet once more, in blocks of the same size.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "signatures")
    _signatures(rows, words).write.parquet(path)
    signed = spark.read.parquet(path)
    digest = ["digest_a", "digest_b"]
    classes = (signed.filter("n_shingles > 0 and id is not null").groupBy(*digest, "n_shingles")
               .agg(F.min("id").alias("first_id"), F.min("bands").alias("bands")))
    banded = classes.select("first_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("first_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    candidates = connected_components(banded.join(leaders, "band").select("leader", "first_id"), "leader", "first_id")
    members = (candidates.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
               .select(F.col("node").alias("id"), F.col("component").alias("grp"), "n_shingles"))
    parts = members.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts"))
    dealt = (members.join(parts, "grp")
             .select("id", "grp", "parts", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")))
    texts = rows.dropna(subset=["id"])
    found = _confirm(texts.join(dealt, "id"), words, percent).distinct().checkpoint()
    large = dealt.filter("parts > 1").join(found, "id").checkpoint()
    if not large.isEmpty():
        linked = _link_tasks(texts, large, classes, words, percent)
        found = found.join(large.select("id"), "id", "left_anti").union(linked)
    named = (classes.join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select(*digest, "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
    return (signed.join(named, [*digest, "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest identifier."""
    copies = near_duplicates(docs, words, percent, id_col, text_col).filter(~F.col("kept")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti")
