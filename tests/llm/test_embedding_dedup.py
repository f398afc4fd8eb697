"""Near-duplicate vectors against a comparison of all pairs, on invented vectors."""

import numpy as np
import pytest

from tillcraft.llm import embedding_dedup
from tillcraft.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, values int, class string"


def brute_force(ids, vectors, cosine=0.9):
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    reach = ids.copy()
    while True:
        least = np.minimum(reach, np.where(linked, reach, ids.max()).min(axis=1))
        if (least == reach).all():
            return linked.sum(axis=1), reach
        reach = least


def found(spark, ids, vectors):
    rows = [(int(i), [float(x) for x in v], 1, "x") for i, v in zip(ids, vectors)]
    result = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(result) == len(ids) and all(r.kept == (r.vec_id == r.component_id) for r in result.values())
    return np.array([result[i].n_links for i in ids]), np.array([result[i].component_id for i in ids])


def beside(rng, vectors, cosine):
    """Partners at about the given cosine."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine ** 2) * aside


@pytest.mark.parametrize("block_rows", [2048, 50])
def test_close_groups_and_copies_are_found_exactly(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    single = rng.normal(size=(900, 64))
    hot = beside(rng, np.repeat(single[:1], 400, axis=0), 0.98)
    vectors = np.vstack([single, hot, np.repeat(single[5:6], 300, axis=0), 3 * single[7:9], beside(rng, single[20:60], 0.97)])
    vectors = vectors.astype(np.float32)
    ids = rng.permutation(len(vectors)) + 10
    links, components = found(spark, ids, vectors)
    want_links, want_components = brute_force(ids, vectors)
    assert (links == want_links).all() and (components == want_components).all()


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(4)
    single = rng.normal(size=(6000, 64))
    vectors = np.vstack([single, beside(rng, single[:1500], 0.905)]).astype(np.float32)
    ids = np.arange(len(vectors))
    links, _ = found(spark, ids, vectors)
    want, _ = brute_force(ids, vectors)
    assert (links <= want).all() and links.sum() >= 0.93 * want.sum()


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [1.0, float("inf")]),
            (7, [1.0, 0.0]), (8, [2.0, 0.0]), (9, [5.0]), (10, [-1.0, 0.0]), (7, [1.0, 0.0]), (None, [1.0, 0.0]), (11, [0.0, 3.0])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    result = sorted((tuple(r) for r in near_duplicate_vectors(frame).collect()), key=str)
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 10, 11)]
    assert result == sorted([*alone, (None, 0, None, False), (7, 3, 7, True), (7, 3, 7, True), (8, 3, 7, False), (9, 3, 7, False)], key=str)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
