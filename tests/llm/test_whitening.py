import math

import numpy as np
import pytest

from meteolake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.fixture(scope="module")
def rows():
    """Correlated vectors, one of them a thousand times, and odd ones."""
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]) @ rng.normal(size=(6, 6)) + rng.normal(size=6)
    good = [*vectors.astype(np.float32).tolist(), *[vectors[0].astype(np.float32).tolist()] * 1000]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [1.0] * 5 + [math.inf], [1.0, 2.0]]
    return [(i, v, "x") for i, v in enumerate(good + odd)], np.array(good)


def test_equals_whitening_in_plain_numbers(spark, rows):
    rows, good = rows
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = whitening.fit(vectors, 4)
    x = np.floor(1024 * good).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    assert (model.n, model.sums) == (n, sums.tolist())
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    found = whitening.whiten(vectors, model)
    got = {r.vec_id: r for r in found.collect()}
    assert sorted(got) == list(range(n))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([got[i].whitened for i in range(n)])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-7)
    assert [int(got[i].deviation) for i in range(n)] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert whitening.identity_error(found, 4) < 1e-9


def test_sums_leave_before_they_overflow(spark):
    rng = np.random.default_rng(5)
    big = (rng.normal(size=(200, 2)) * 200_000).tolist()
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(big)], "vec_id long, embedding array<double>").coalesce(1)
    x = np.floor(1024 * np.array(big)) + 100_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(whitening.fit(vectors).variances, values, rtol=1e-9)


def test_without_differing_vectors_there_is_no_model(spark, rows):
    vectors = spark.createDataFrame(rows[0], SCHEMA)
    assert whitening.fit(vectors.limit(0)) is None
    assert whitening.fit(vectors.where("vec_id = 0 or vec_id between 700 and 800")) is None
