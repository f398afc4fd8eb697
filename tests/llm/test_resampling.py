"""Importance resampling against a plain count of every run of words, on invented texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from tillcraft.llm.ngram_buckets import joined
from tillcraft.llm.resampling import resample

BUCKETS = 500
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def brute_force(docs, target, percent, min_words):
    def features(text):
        words = WORD.findall((text or "").encode().translate(LOWER))
        return len(words), [zlib.crc32(b" ".join(words[i:i + n])) % BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    def count(texts):
        counts = [0] * BUCKETS
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
        return counts

    here, there = count(text for _, text in docs), count(target)
    ratio = [(t + 1) * (sum(here) + BUCKETS) / ((s + 1) * (sum(there) + BUCKETS)) for s, t in zip(here, there)]
    gains = [math.floor(1000 * math.log(r)) for r in ratio]
    rows, able = [], []
    for doc, text in docs:
        n_words, found = features(text)
        share = (int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gains[bucket] for bucket in found)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))])
        if n_words >= min_words:
            able.append((-rows[-1][3], doc))
    rank = {doc: n + 1 for n, (_, doc) in enumerate(sorted(able)[:percent * len(able) // 100])}
    return sorted((*row, rank.get(row[0])) for row in rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["Apple", "pear", "été", "日本", "x" * 300, "9", "plum", "fig", "of", "the"]
    made = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    return made + [(400, None), (401, ""), (402, " .,\n"), (403, "pear-fig " * 40_000), (404, made[7][1])]


@pytest.mark.parametrize("percent", [0, 5, 37, 100])
def test_weights_and_ranks(spark, texts, percent):
    target = ["apple pear plum", None, "the fig of the pear"]
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, text string, weight int, rank string").repartition(7)
    items = spark.createDataFrame([(text,) for text in target], "text string")
    got = resample(docs, items, percent, min_words=10, buckets=BUCKETS)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(texts, target, percent, 10)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four")] * 10 + [(None, "one two three four")], "doc_id long, text string")
    ranks = [r["rank"] for r in resample(docs, docs.limit(0), percent=50, min_words=2).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 11
    assert resample(docs.limit(0), docs).count() == 0


def test_checksums_of_joined_texts():
    parts = [(b"", b"a"), (b"one", b" two"), (b"x" * 999, b"y" * 70_001), (b"left", b"")]
    left, right = (np.array([zlib.crc32(pair[i]) for pair in parts], np.uint32) for i in (0, 1))
    assert joined(left, right, np.array([len(b) for _, b in parts])).tolist() == [zlib.crc32(a + b) for a, b in parts]
