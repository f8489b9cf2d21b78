"""Nearest vectors against comparing every pair."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from plainstats.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, ids string, part string"


def frame(spark, rows):
    return spark.createDataFrame([(k, v, "x", "y") for k, v in rows], SCHEMA)


def exact(rows, queries, k=10):
    """The ids and distances of each query's nearest others, ties to smaller ids."""
    ids = np.array([k for k, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    found = {}
    for place in np.flatnonzero(np.isin(ids, queries)):
        distances = np.sqrt(((x - x[place]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distances)) if ids[j] != ids[place]][:k]
        found[int(ids[place])] = [(int(ids[j]), distances[j]) for j in order]
    return found


def by_query(found):
    answers = defaultdict(list)
    for row in sorted(found.collect(), key=lambda row: (row["query_id"], row["rank"])):
        assert row["rank"] == len(answers[row["query_id"]]) + 1
        answers[row["query_id"]].append((row["vec_id"], row["score"]))
    return answers


def test_clustered_vectors_reach_nine_tenths_of_the_true_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    rows = [(k, (centres[k % 30] + 0.3 * rng.normal(size=24)).tolist()) for k in range(6000)]
    vectors = frame(spark, rows)
    found = by_query(neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), halvings=4, sample_rows=2000))
    wanted = exact(rows, range(0, 6000, 50))
    assert found.keys() == wanted.keys() and all(len(own) == 10 for own in found.values())
    true = {(q, vec_id): score for q, own in wanted.items() for vec_id, score in own}
    hits = [(q, vec_id, score) for q, own in found.items() for vec_id, score in own if (q, vec_id) in true]
    assert len(hits) >= 0.9 * len(true)
    assert all(np.isclose(score, true[q, vec_id], rtol=1e-12) for q, vec_id, score in hits)


def test_ties_copies_and_unusable_vectors(spark, monkeypatch):
    """With full coverage the answer is exact, whatever the blocks."""
    monkeypatch.setattr(neighbours, "_VECTORS", 40)
    monkeypatch.setattr(neighbours, "_QUERIES", 7)
    rng = np.random.default_rng(4)
    rows = [(k, [1.0, 2.0, 3.0]) for k in range(0, 300, 3)]  # a third are copies
    rows += [(k, rng.integers(0, 3, 3).astype(float).tolist()) for k in range(300) if k % 3]
    rows = [(k, v) for k, v in rows if any(v)]
    odd = [(900, None), (910, [0.0, 0.0, 0.0]), (920, [float("nan"), 1.0, 1.0]), (930, [1.0, None, 1.0])]
    odd += [(940, [float("inf"), 1.0, 1.0]), (950, [1.0, 2.0]), (960, [])]
    vectors = frame(spark, rows + odd)
    found = by_query(neighbours.nearest(vectors, vectors.where("vec_id % 10 = 0"), coverage=1.0, halvings=3))
    wanted = exact(rows, range(0, 300, 10))
    assert {q: [k for k, _ in own] for q, own in found.items()} == {q: [k for k, _ in own] for q, own in wanted.items()}


def test_few_vectors_are_all_found(spark):
    vectors = frame(spark, [(k, [float(k), 1.0]) for k in range(6)])
    found = by_query(neighbours.nearest(vectors, vectors, coverage=0.1))
    assert {q: len(own) for q, own in found.items()} == dict.fromkeys(range(6), 5)
    assert neighbours.nearest(vectors.limit(1), vectors.limit(1)).count() == 0
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
