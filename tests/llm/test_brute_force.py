"""Near duplicates and repeated passages against plain versions, on random texts that the tests invent."""

import random

import numpy as np

from tillcraft.llm import near_dedup, repeats


def _components(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for i in range(400):
        if i and rng.random() < 0.6:  # a copy of an earlier text with a few other words
            words = rng.choice(texts)[1].split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(500)}"
        else:
            words = [f"word{rng.randrange(3000)}" for _ in range(rng.randint(3, 70))]
        texts.append((i, " ".join(words)))
    sets = {i: {(a, b) for a, b in zip(t.split(), t.split()[1:])} for i, t in texts}
    links = [(i, j) for i in sets for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=2).collect()
    assert len(links) > 100
    assert {r.doc_id: r.component_id for r in found} == _components(links, sets)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_many_texts_from_one_template_stay_apart():
    core = np.arange(1, 21) * 1_000_003
    rng = np.random.default_rng(3)
    n = 20_000
    sets = np.sort(np.hstack([np.tile(core, (n, 1)), rng.integers(1 << 40, 1 << 46, (n, 3))]), axis=1)
    sets[-1] = sets[0]
    found = near_dedup.linked_sets(sets.ravel(), np.arange(n + 1) * 23, 80)
    assert found[0] == found[-1] and len(np.unique(found)) == n - 1


def test_repeated_passages_equal_every_window(spark):
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [letters(n) for n in (49, 50, 51, 64, 90, 400, 3000)]
    texts = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            begin = rng.randrange(len(passage) // 2)  # passages overlap in other places each time
            parts += [letters(rng.randint(0, 60)), passage[begin:rng.randint(begin, len(passage))]]
        texts.append((rng.randrange(10**9), "".join(parts)))
    owner, want = {}, []
    for i, text in sorted(texts):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if owner.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        want.append((i, sum(gone), bytes(b for b, g in zip(data, gone) if not g)))
    found = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(5)).collect()
    assert sum(n for _, n, _ in want) > 10_000
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == want
