"""Language identification by cross-parsing against suffix automata.

A text is cut into the fewest phrases that each occur in a language's sample,
word by word. The language whose sample needs the fewest bits for those phrases
has most in common with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.blocks import blocks, column, segment_sums, utf8
from tillcraft.llm.words import Words

#: A model holds at most this many letters of sample text for each language ...
SAMPLE_BYTES = 40_000
#: ... from at most this many documents, with a piece of so many characters of each.
SAMPLE_DOCS, PIECE_CHARS = 400, 120
UNKNOWN = "und"

# A-Z and a-z, 38 classes of bytes beyond ASCII, and the border of a word.
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 64
_CLASSES = 27 + 64


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Transitions of the automaton that reads every substring of ``text``; row 0 is no state, row 1 the start."""
    follow: list[dict[int, int]] = [{}, {}]
    longest, link, last = [0, 0], [0, 0], 1
    for symbol in text.tolist():
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        new, at, last = len(follow) - 1, last, len(follow) - 1
        while at and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at:
            target = follow[at][symbol]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                follow.append(dict(follow[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                clone = len(follow) - 1
                link[target] = link[new] = clone
                while at and follow[at].get(symbol) == target:
                    follow[at][symbol] = clone
                    at = link[at]
    table = np.zeros((len(follow), _CLASSES), np.int32)
    for state, edges in enumerate(follow):
        table[state, list(edges)] = list(edges.values())
    return table


@dataclass
class LanguageModel:
    languages: list[str]
    automata: list[np.ndarray]
    phrase_bits: list[float]

    def word_bits(self, words: pa.Array) -> np.ndarray:
        """Bits that each word's phrases cost in each language; all words are parsed side by side."""
        data, offsets = utf8(words)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = offsets[:-1][order], sizes[order]
        symbols = _CLASS[data]
        longest = int(sizes[0]) if len(sizes) else 0
        # How many words still have a letter at each step; the border ends every word and begins the next.
        open_ = np.searchsorted(-sizes, -np.arange(longest), side="left")
        out = np.zeros((len(words), len(self.languages)))
        for k, (table, bits) in enumerate(zip(self.automata, self.phrase_bits)):
            state = np.full(len(words), table[1, 0], np.int32)
            phrases = np.ones(len(words), np.int32)
            for at in range(longest + 1):
                n = open_[at] if at < longest else 0
                ending = slice(n, open_[at - 1] if at else len(words))
                if ending.start < ending.stop:  # the border behind these words
                    phrases[ending] += table[state[ending], 0] == 0
                if not n:
                    break
                letters = symbols[starts[:n] + at]
                onward = table[state[:n], letters]
                stuck = onward == 0
                phrases[:n] += stuck
                state[:n] = np.where(stuck, table[1, letters], onward)
                # A letter that the sample lacks is a phrase of its own.
                state[:n][state[:n] == 0] = 1
            out[order, k] = phrases * bits
        return out

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The language of each text, and how far it is ahead of the second: 0 to 1."""
        words = Words(texts)
        coded = words.values.dictionary_encode()
        bits = self.word_bits(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        costs = np.stack([segment_sums(column_, words.of_text) for column_ in bits.T], axis=1)
        letter = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        best = costs.argmin(axis=1)
        ranked = np.sort(costs, axis=1)
        second = ranked[:, min(1, ranked.shape[1] - 1)]
        score = np.where(letter & (second > 0), 1 - ranked[:, 0] / np.maximum(second, 1e-9) / 2, 0.5 * letter)
        names = pa.array(self.languages, pa.string()).take(pa.array(best))
        return pc.if_else(pa.array(letter), names, UNKNOWN), score


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Build an automaton for each labelled language from a bounded sample of its documents.

    The sample holds texts with small hash values, the same at every run, and each
    distinct text once. A long text gives a piece from a place that depends on its hash,
    so that a header or licence that many texts share does not stand for them. Phrases cost the logarithm of the sample's length, so a
    language with little text pays less for its shorter matches. Rows without text,
    letters or language are left out.
    """
    labelled = docs.filter(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    # Copies have one hash and are drawn together, so only distinct texts count.
    texts = {row.lang: row.n for row in labelled.groupBy(F.col(lang_col).alias("lang"))
             .agg(F.approx_count_distinct(F.xxhash64(text_col)).alias("n")).collect()}
    if not texts:
        raise ValueError("no labelled document has a letter")
    # Twice the wanted share of the hash range, so that chance does not leave too few.
    share = F.create_map(*(F.lit(x) for lang, n in texts.items() for x in (lang, min(1.0, 2 * SAMPLE_DOCS / n))))
    size = F.char_length(text_col)
    at = F.pmod(F.xxhash64(F.xxhash64(text_col)), F.greatest(size - PIECE_CHARS, F.lit(0)) + 1).cast("int") + 1
    piece = F.substring(F.col(text_col), at, F.lit(PIECE_CHARS))
    # A piece of a longer text may begin and end within a word.
    whole_words = F.when(size > PIECE_CHARS, F.regexp_replace(piece, r"^\S+\s|\s\S+$", "")).otherwise(piece)
    sample = (labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"), whole_words.alias("piece"))
              .filter((F.shiftrightunsigned("hash", 11) / float(1 << 53)) < share[F.col("lang")])
              .groupBy("lang", "hash").agg(F.min("piece").alias("piece")).toPandas().sort_values(["lang", "hash"]))
    model = LanguageModel([], [], [])
    for lang, found in sample.groupby("lang", sort=True):
        words = Words(pa.array(found["piece"].head(SAMPLE_DOCS), pa.string()))
        data, offsets = utf8(words.values)
        text = np.insert(_CLASS[data], offsets, 0)[:SAMPLE_BYTES]
        if text.any():
            model.languages.append(lang)
            model.automata.append(suffix_automaton(text))
            model.phrase_bits.append(float(np.log2(len(text) + 1)))
    if not model.languages:
        raise ValueError("no labelled document has a letter")
    return model


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` of every row; ``und`` and 0 for a null text or one without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            names, score = shared.value.predict(column(block, "text"))
            yield pa.RecordBatch.from_arrays([column(block, "id"), names, pa.array(score, pa.float64())],
                                             ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))
