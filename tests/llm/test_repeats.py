"""The filters of repeated passages keep up with the corpus, and their size changes no result."""

import numpy as np

from tillcraft.llm import repeats


def test_filters_grow_with_the_corpus():
    for text_bytes in (1 << 29, 6 << 30, 20 << 30):
        assert text_bytes <= repeats.FILTER_SHARE << repeats.filter_bits(text_bytes)
    assert repeats.filter_bits(0) == repeats.FILTER_BITS[0]


def test_larger_filters_remove_the_same_bytes(spark, monkeypatch):
    # Made-up texts: every third one holds the same passage.
    passage = " ".join(f"shared{n}" for n in range(12))
    docs = spark.createDataFrame([(n, f"text {n * n} {passage if n % 3 == 0 else n} end {n}") for n in range(30)], "doc_id long, text string")

    def removed():
        return sorted(tuple(row) for row in repeats.remove_repeats(docs).select("doc_id", "n_removed").collect())

    found = removed()
    assert sum(n > 0 for _, n in found) == 9
    monkeypatch.setattr(repeats, "FILTER_BITS", (28, 31))
    assert removed() == found


def test_windows_are_handed_on_in_bounded_pieces():
    sizes = np.random.default_rng(3).integers(0, 28, 5000)
    parts = repeats.pieces(sizes, 1000)
    assert np.array_equal(np.concatenate([sizes[part] for part in parts]), sizes)
    assert max(sizes[part].sum() for part in parts) < 1000 + 28
    assert repeats.pieces(sizes[:0], 1000) == []


def test_pieces_of_windows_remove_the_same_bytes(spark, monkeypatch):
    # Made-up texts that share passages of many lengths.
    words = [f"word{n}" for n in range(40)]
    docs = spark.createDataFrame([(n, " ".join(words[n % 7:n % 7 + 9 + n % 5]) + f" end {n * n}") for n in range(60)], "doc_id long, text string")

    def removed():
        return sorted(tuple(row) for row in repeats.remove_repeats(docs).select("doc_id", "n_removed").collect())

    found = removed()
    assert any(n for _, n in found)
    monkeypatch.setattr(repeats, "_WINDOWS", 16)
    assert removed() == found
