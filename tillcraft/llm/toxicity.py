"""Toxicity scores from class-conditional Kneser-Ney models of how words are spelled.

Two models, of toxic and of ordinary text, predict each letter of a word from the
letters before it, and its first letter from the end of the word before. Both discount their counts and give what that frees, and the
weight of a prior, to the counts of both classes together, which in turn back off
to the number of different contexts that a letter follows. So rare expressions are
judged by what is known of their stems, and letters that say nothing of the class cancel out.

Each word compares its two log-likelihoods. The document's score is the logarithm
of the words' mean likelihood ratio: a document is toxic for a few telling words, which
a mean of logarithms over all words would drown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.blocks import blocks, column, ragged_index, segment_sums, utf8
from tillcraft.llm.words import Words
from tillcraft.session import scratch_path

#: Taken off each count, as the first sightings say least.
DISCOUNT = 0.75
#: Sightings that the counts of both classes together stand for in each class.
PRIOR = 10.0
#: A word can speak for toxicity up to this logarithm of its ratio, and never against it.
TELLING = 5.0
#: Rows of the model that are sent to every task. What the rarest letter sequences say beyond this is joined.
MODEL_ROWS = 1 << 22
#: Labels of up to this many bytes are sent to the documents; more are joined by shuffling both.
BROADCAST_BYTES = 32 << 20
#: Text that a task takes apart at once.
BLOCK_BYTES = 2 << 20
#: One labelled text in this many is kept from a first model, to turn scores into probabilities.
_FOLDS = 3


#: Keeps what precedes a letter in a sequence.
_CONTEXT = np.uint64(~255 & (1 << 64) - 1)


class _Spellings:
    """The letters of a block's words, each packed with the seven bytes before it into one number.

    A word ends with a space, which no word contains. Its first letter follows the last three
    bytes of the word before it, so it differs from place to place (``first``). The other
    letters follow the word's own beginning, so they are kept once for each distinct word (``letters``).
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        self.of_text = words.of_text
        coded = words.values.dictionary_encode()
        self.word = coded.indices.to_numpy(zero_copy_only=False)
        data, offsets = utf8(coded.dictionary)
        sizes = np.diff(offsets)
        begins = offsets[:-1] + np.arange(len(sizes))
        of_letter = np.repeat(np.arange(len(sizes)), sizes + 1)
        letters = np.full(len(data) + len(sizes), 32, np.uint64)
        letters[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data
        place = np.arange(len(letters)) - begins[of_letter]
        grams = letters.copy()
        for back in range(1, 8):
            inside = np.flatnonzero(place >= back)
            grams[inside] |= letters[inside - back] << np.uint64(8 * back)
        ends = grams[begins + sizes] << np.uint64(8) & np.uint64((1 << 40) - 1)
        before = np.concatenate([[0], self.word[:-1]])[:len(self.word)]
        self.first = letters[begins[self.word]] | ends[before]
        starts = self.of_text[:-1][self.of_text[:-1] < len(self.word)]
        self.first[starts] = letters[begins[self.word[starts]]]
        self.letters, self.of_letter = grams[place > 0], of_letter[place > 0]
        self.offsets = offsets


def _known(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _look_up(grams: np.ndarray, keys: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ratio of each sequence, whether the model has it, and whether it has its context."""
    if not len(keys):
        return np.zeros(len(grams)), np.zeros(len(grams), bool), np.zeros(len(grams), bool)
    at, seen = _known(keys, grams)
    # A letter that never followed a known context has that context's own ratio, under the letter 0.
    context, met = _known(keys, grams & _CONTEXT)
    return np.where(seen, ratios[at], np.where(met, ratios[context], 0.0)), seen, met


def _scores(texts: pa.Array, keys: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The score of each text under a model: sorted letter sequences, and the logarithm of each one's ratio."""
    spelled = _Spellings(texts)
    if not len(spelled.word) or not len(keys):
        return np.zeros(len(texts))
    letters, first = (_look_up(grams, keys, ratios)[0] for grams in (spelled.letters, spelled.first))
    word = segment_sums(letters, spelled.offsets)[spelled.word] + first
    telling = np.expm1(np.clip(word, 0.0, TELLING))
    return np.log1p(segment_sums(telling, spelled.of_text) / np.maximum(np.diff(spelled.of_text), 1))


def _open_words(texts: pa.Array, keys: np.ndarray, ratios: np.ndarray) -> list[pa.Array]:
    """What each text's words tell as far as a model with the frequent sequences only can say.

    Gives the sum over the words it knows whole, the number of all words, and a list with the parts of the other
    words: one part for all letters it knows, and one for each other letter, with the ratio that holds if no
    rarer sequence is known.
    """
    spelled = _Spellings(texts)
    word, offsets = spelled.word, spelled.offsets
    (letters, seen, met), (first, first_seen, first_met) = (
        _look_up(grams, keys, ratios) for grams in (spelled.letters, spelled.first))
    missing = segment_sums((~seen).astype(np.int64), offsets)
    known = segment_sums(np.where(seen, letters, 0.0), offsets)[word] + np.where(first_seen, first, 0.0)
    is_open = (missing[word] > 0) | ~first_seen
    told = segment_sums(np.where(is_open, 0.0, np.expm1(np.clip(known, 0.0, TELLING))), spelled.of_text)

    whole, begins = np.flatnonzero(is_open), np.flatnonzero(~first_seen)
    inside = np.flatnonzero(~seen)[ragged_index((np.cumsum(missing) - missing)[word], missing[word])]
    place = np.concatenate([whole, begins, np.repeat(np.arange(len(word)), missing[word])])
    order = np.argsort(place, kind="stable")
    none = np.zeros(len(whole), np.uint64)
    grams = np.concatenate([none, spelled.first[begins], spelled.letters[inside]])[order]
    no_gram = np.concatenate([none == 0, np.zeros(len(place) - len(whole), bool)])[order]
    no_context = np.concatenate([none == 0, first_met[begins], met[inside]])[order]
    ratio = np.concatenate([known[whole], first[begins], letters[inside]])[order]
    parts = pa.StructArray.from_arrays(
        [pa.array(place[order]), pa.array(grams.view(np.int64), mask=no_gram),
         pa.array((grams & _CONTEXT).view(np.int64), mask=no_context), pa.array(ratio)], ["word", "gram", "context", "ratio"])
    ends = np.searchsorted(place[order], spelled.of_text).astype(np.int32)
    return [pa.array(told), pa.array(np.diff(spelled.of_text)), pa.ListArray.from_arrays(ends, parts)]


def _joined_scores(texts: DataFrame, frequent: Broadcast, rare: DataFrame) -> DataFrame:
    """``tag, score`` for every row of ``texts`` (``tag, text``) under a model too large for a task.

    Words that the ``frequent`` sequences know whole are judged where the text is. Only
    the letters of other words are joined with the ``rare`` sequences (``gram, ratio``).
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([column(block, "tag"), *_open_words(column(block, "text"), *frequent.value)],
                                             ["tag", "told", "words", "parts"])

    spark, kind = texts.sparkSession, texts.schema["tag"].dataType.simpleString()
    path = scratch_path(spark, "open-words")  # written, so that the numbers of the rows stay
    (texts.mapInArrow(judge, f"tag {kind}, told double, words long, "
                             "parts array<struct<word: long, gram: long, context: long, ratio: double>>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    judged = spark.read.parquet(path)
    by_gram = rare.select("gram", F.col("ratio").alias("own"))
    by_context = rare.select(F.col("gram").alias("context"), F.col("ratio").alias("shared"))
    word = F.sum(F.coalesce("own", "shared", "ratio"))
    telling = F.expm1(F.least(F.greatest(word, F.lit(0.0)), F.lit(TELLING)))
    rest = (judged.select("row", F.inline("parts")).join(by_gram, "gram", "left").join(by_context, "context", "left")
            .groupBy("row", "word").agg(telling.alias("telling")).groupBy("row").agg(F.sum("telling").alias("rest")))
    total = F.col("told") + F.coalesce("rest", F.lit(0.0))
    return judged.drop("parts").join(rest, "row", "left").select("tag", F.log1p(total / F.greatest("words", F.lit(1))).alias("score"))


@dataclass
class ToxicityModel:
    """Ratios of letter sequences, and the line that turns a score into a probability.

    ``rare`` has the sequences that are too many for ``table``, if there are any.
    """

    table: Broadcast | None
    slope: float
    intercept: float
    rare: DataFrame | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        score = np.zeros(len(texts)) if self.table is None else _scores(texts, *self.table.value)
        return 1 / (1 + np.exp(-(self.slope * score + self.intercept)))

    def joined_probabilities(self, texts: DataFrame) -> DataFrame:
        """``tag, score`` for ``tag, text``, with the rare sequences."""
        score = 1 / (1 + F.exp(-(self.slope * F.col("score") + self.intercept)))
        return _joined_scores(texts, self.table, self.rare).select("tag", score.alias("score"))


def _line(score: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a light penalty so that separable classes converge."""
    x = np.stack([score, np.ones(len(score))], axis=1)
    at = np.array([0.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (rows * (toxic - p)) - 0.01 * at
        curvature = (x * (rows * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        at = at + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(at[0], 0.0)), float(at[1])


def _ratios(grams: DataFrame) -> DataFrame:
    """``gram, times, first, whole``: how often each letter sequence was seen, and what it adds to a word's log ratio in both models.

    ``grams`` has the counts ``t0, o0`` of toxic and ordinary text in the part that the
    first model leaves out, and ``t1, o1`` in the rest.
    """
    models = {"first": (F.col("t1"), F.col("o1")), "whole": (F.col("t0") + F.col("t1"), F.col("o0") + F.col("o1"))}
    context = F.col("gram").bitwiseAND(~255).alias("context")
    follows = grams.groupBy(F.col("gram").bitwiseAND(255).alias("letter")).agg(F.count("*").alias("contexts"))
    kinds = grams.count()
    sums = [number.alias(f"{name}_{model}") for model, (t, o) in models.items() for name, number in (
        ("nt", F.sum(t)), ("no", F.sum(o)), ("kt", F.count_if(t > 0)), ("ko", F.count_if(o > 0)))]
    contexts = grams.groupBy(context).agg(*sums, F.count("*").alias("kinds"))

    def ratio(model: str, counts: tuple[Column, Column] | None) -> Column:
        """Log ratio of a letter's probabilities; without counts, of one never seen after the context."""
        sides = []
        n = {c: F.col(f"n{c}_{model}") for c in "to"}
        if counts:
            both = F.greatest(counts[0] + counts[1] - DISCOUNT, F.lit(0.0))
            shared = (both + (DISCOUNT * F.col("kinds") + 0.1) * F.col("contexts") / kinds) / (n["t"] + n["o"] + 0.1)
        for at, c in enumerate("to"):
            free = PRIOR + DISCOUNT * F.col(f"k{c}_{model}")
            own = F.greatest(counts[at] - DISCOUNT, F.lit(0.0)) + free * shared if counts else free
            sides.append(own / (n[c] + PRIOR))
        return F.log(sides[0] / sides[1]).cast("float").alias(model)

    seen = (grams.withColumn("context", context).withColumn("letter", F.col("gram").bitwiseAND(255))
            .join(contexts, "context").join(F.broadcast(follows), "letter"))  # at most 256 letters
    times = [(F.col("nt_whole") + F.col("no_whole")).alias("times"), (models["whole"][0] + models["whole"][1]).alias("times")]
    return (seen.select("gram", times[1], *(ratio(model, counts) for model, counts in models.items()))
            .unionByName(contexts.select(F.col("context").alias("gram"), times[0], *(ratio(model, None) for model in models))))


def _split(table: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The sequences seen most often, no more than ``MODEL_ROWS`` of them, and all others, if there are any."""
    level = F.floor(4 * F.log2("times"))  # at most 256 levels
    sizes = sorted(((r.level, r.rows) for r in table.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect()), reverse=True)
    kept = 0
    for at, rows in sizes:
        kept += rows
        if kept > MODEL_ROWS:
            return table.where(level > at), table.where(level <= at)
    return table, None


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from every labelled document.

    Null labels, texts and identifiers are left out; an identifier with several
    labels counts as toxic if one of them says so. The probability line is fitted on
    texts that a first model has not seen; copies of a text stay together. With one
    class only, every score is that class's share.
    """
    spark = docs.sparkSession
    labels = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")))
    sizes = {row.toxic: row.rows for row in labels.groupBy("toxic").agg(F.count("*").alias("rows")).collect()}
    n_toxic, n_ordinary = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_ordinary:
        share = (n_toxic + 0.5) / (n_toxic + n_ordinary + 1)
        return ToxicityModel(None, 0.0, float(np.log(share / (1 - share))))
    if 24 * (n_toxic + n_ordinary) <= BROADCAST_BYTES:
        labels = F.broadcast(labels)
    labelled = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .filter(F.col("text").isNotNull()).join(labels, "id")
                .select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            spelled = _Spellings(column(block, "text"))
            side = (column(block, "toxic").to_numpy() > 0) + 2 * (column(block, "fold").to_numpy() > 0)
            side = np.repeat(side, np.diff(spelled.of_text))
            grams, which = np.unique(np.concatenate([spelled.letters, spelled.first]), return_inverse=True)
            columns = [pa.array(grams.view(np.int64))]
            for part in range(4):
                times = np.bincount(spelled.word[side == part], minlength=len(spelled.offsets) - 1)
                seen = np.concatenate([times[spelled.of_letter], side == part])
                columns.append(pa.array(np.bincount(which, seen, len(grams)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["gram", "o0", "t0", "o1", "t1"])

    names = ["o0", "t0", "o1", "t1"]
    path = scratch_path(spark, "letter-counts")
    (labelled.mapInArrow(count, "gram bigint, o0 bigint, t0 bigint, o1 bigint, t1 bigint")
     .groupBy("gram").agg(*(F.sum(name).alias(name) for name in names)).write.parquet(path))
    ratios = scratch_path(spark, "letter-ratios")
    _ratios(spark.read.parquet(path)).write.parquet(ratios)
    frequent, rare = _split(spark.read.parquet(ratios))
    table = frequent.select("gram", "first", "whole").toArrow()  # at most MODEL_ROWS
    keys = column(table, "gram").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    first, whole = (spark.sparkContext.broadcast((keys[order], column(table, name).to_numpy()[order])) for name in ("first", "whole"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [column(block, "toxic"), pa.array(_scores(column(block, "text"), *first.value).round(3))], ["toxic", "score"])

    unseen = labelled.filter("fold = 0")
    judged = unseen.mapInArrow(judge, "toxic int, score double") if rare is None else _joined_scores(
        unseen.select(F.col("toxic").alias("tag"), "text"), first, rare.select("gram", F.col("first").alias("ratio"))).select(
            F.col("tag").alias("toxic"), F.round("score", 3).alias("score"))
    found = (judged.groupBy("score", "toxic").agg(F.count("*").alias("rows")).toPandas())  # at most 5,000 scores a class
    first.destroy()  # tasks need not hold both models
    line = _line(*(found[c].to_numpy() for c in ("score", "toxic", "rows"))) if len(found) else (0.0, 0.0)
    return ToxicityModel(whole, *line, None if rare is None else rare.select("gram", F.col("whole").alias("ratio")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row: the probability that a text is toxic. Texts without words get that of a
    neutral text. Whole texts count, however long; other columns are ignored."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([column(block, "id"), pa.array(model.probabilities(column(block, "text")))], ["id", "score"])

    if model.rare is not None:
        return (model.joined_probabilities(docs.select(F.col(id_col).alias("tag"), F.col(text_col).alias("text")))
                .withColumnRenamed("tag", id_col))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay, whatever their names."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            yield from block.filter(pa.array(model.probabilities(column(block, text_col)) < threshold)).to_batches()

    if model.rare is not None:
        digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
        toxic = model.joined_probabilities(docs.select(digest.alias("tag"), docs[text_col].alias("text"))).where(F.col("score") >= threshold)
        return docs.join(toxic, digest == toxic["tag"], "left_anti")
    return docs.mapInArrow(keep, docs.schema)
