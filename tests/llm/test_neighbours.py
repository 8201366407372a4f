import numpy as np
import pytest

from meteolake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, query_id, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    score = x @ x[ids == query_id][0]
    return [(i, s) for s, i in sorted((-s, i) for i, s in zip(ids.tolist(), score.tolist(), strict=True) if i != query_id)][:k]


@pytest.mark.parametrize("unit", [True, False])
def test_recall_against_all_pairs(spark, monkeypatch, unit):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1000)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 0.7
    x = x / np.linalg.norm(x, axis=1, keepdims=True) if unit else x
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest(neighbours.build_index(vectors, 10), vectors.where("vec_id % 20 = 0"), 10).toPandas()
    assert len(got) == 1500 and (got.groupby("query_id")["rank"].max() == 10).all()
    hits = sum(len({i for i, _ in exact(rows, q, 10)} & set(g.vec_id)) for q, g in got.groupby("query_id"))
    assert hits >= 0.95 * 1500


def test_ties_repeats_unusable_vectors_and_few_candidates(spark):
    rows = [(i, [1.0, 0.0], "x") for i in range(200, 100, -1)] + [(1, [0.5, 0.5], "x"), (1, [0.5, 0.5], "x"), (2, [0.0, 1.0], "x")]
    odd = [(3, None, "x"), (4, [0.0, 0.0], "x"), (5, [float("nan"), 1.0], "x"), (6, [None, 1.0], "x"), (7, [], "x"), (None, [1.0, 1.0], "x"), (8, [1.0, 2.0, 3.0], "x"), (9, [float("inf"), 0.0], "x")]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    got = neighbours.nearest(neighbours.build_index(vectors, 5), vectors, 5).toPandas()
    by_query = {q: g.sort_values("rank").vec_id.tolist() for q, g in got.groupby("query_id")}
    assert by_query[1] == [2, 101, 102, 103, 104] and by_query[103] == [101, 102, 104, 105, 106] and by_query[2] == [1, 101, 102, 103, 104]
    assert not {3, 4, 5, 6, 7, 8, 9} & set(by_query)
    few = spark.createDataFrame(rows[-3:], SCHEMA)
    assert neighbours.nearest(neighbours.build_index(few, 5), few, 5).count() == 2


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(neighbours.build_index(none, 5), none, 5).count() == 0
