"""Whitening of embeddings: their strongest components, uncorrelated and of unit variance.

Covariances come from variances alone (polarisation): the variance of the sum of two dimensions exceeds
the sum of their variances by twice their covariance.  So tasks only add up squares, of each dimension and of each
pair's sum.  Entries are whole numbers in fixed steps and are centred first, so all sums are exact and don't depend
on how rows are split.  What reaches the driver is one number for each pair of dimensions.

Vectors that are null or empty, hold a null or non-finite entry, or have another length than most take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entry c counts as the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 1024, 100_000
#: Rows whose squares are summed at once.
BLOCK_ROWS = 2048
#: Variances below this share of the total are rounding, not directions to project on.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors' ``sums`` by dimension, their ``total`` variance, and the strongest components (columns of ``axes``) with their ``variances``."""

    n: int
    sums: list[int]
    total: float
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total).tolist()


def _usable(vector: str, length: int | None = None) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return finite & (F.size(vector) > 0 if length is None else F.size(vector) == length)


def _whole(vectors: pa.Array, length: int) -> np.ndarray:
    """The vectors' entries as whole numbers, one row each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.floor(STEPS * values)
    if np.abs(steps).max(initial=0) >= 2 ** 52:
        raise OverflowError("an embedding's entry is too large for exact sums")
    return steps.astype(np.int64).reshape(-1, length) + SHIFT


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield _whole(batch.column(0).slice(start, BLOCK_ROWS), length)


def _centre(n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each dimension as a whole number, and what the centred entries still add up to."""
    return np.array([s // n for s in sums]), np.array([s % n for s in sums])


def _squares(vectors: DataFrame, length: int, middle: np.ndarray) -> DataFrame:
    """``a``, ``b`` and ``total``: squares of dimension a (a = b) or of the sum of two, over all centred vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, room = np.zeros((length, length), np.int64), 2 ** 63 - 1

        def told() -> pa.RecordBatch:
            a, b = np.triu_indices(length)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(totals[a, b])], ["a", "b", "total"])

        for whole in _blocks(batches, length):
            whole -= middle
            square = (2 * int(np.abs(whole).max(initial=1))) ** 2
            rows = (2 ** 63 - 1) // square
            if not rows:
                raise OverflowError("an embedding's entry is too large for exact sums")
            for start in range(0, len(whole), rows):
                block = whole[start:start + rows]
                if len(block) * square > room:  # the sums so far leave as rows of their own
                    yield told()
                    totals, room = np.zeros_like(totals), 2 ** 63 - 1
                room -= len(block) * square
                for a in range(length):
                    both = block[:, a:] + block[:, a:a + 1]
                    both[:, 0] = block[:, a]
                    totals[a, a:] += np.einsum("ij,ij->j", both, both)
        yield told()

    return (vectors.mapInArrow(add, "a long, b long, total long").groupBy("a", "b")
            .agg(F.sum(F.col("total").cast("decimal(19,0)")).alias("total")))


def fit(vectors: DataFrame, components: int = 8, vector: str = "embedding") -> Whitening | None:
    """The strongest components of all usable vectors; None if there are no usable ones or all are equal."""
    lengths = vectors.where(_usable(vector)).groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return None
    length, n = usual
    usable = vectors.where(_usable(vector, length)).select(vector)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, length):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(block.sum(0))], ["a", "total"])

    found = usable.mapInArrow(add, "a long, total long").groupBy("a").agg(F.sum(F.col("total").cast("decimal(19,0)")).alias("total"))
    sums = [int(row.total) for row in found.orderBy("a").collect()]
    middle, left = _centre(n, sums)
    # n * n times the variances, as whole numbers of any size
    varies = np.zeros((length, length), object)
    for a, b, total in _squares(usable, length, middle).collect():
        varies[a, b] = n * int(total) - int(left[a] if a == b else left[a] + left[b]) ** 2
    own = np.diag(varies)
    twice = np.triu(varies - own[:, None] - own, 1)
    covariance = (np.diag(2 * own) + twice + twice.T).astype(float) / (2.0 * n * n)
    variances, axes = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    strongest = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * total]
    return Whitening(n, sums, total, variances[strongest], axes[:, strongest]) if strongest else None


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key``, ``whitened`` (a number for each component) and ``deviation`` of every usable vector.

    ``deviation`` is the exact sum over dimensions of (n * x - sum of all x) squared, of the whole numbers x.
    Vectors of another length than the model's have no row; other columns are ignored.
    """
    n, length = model.n, len(model.sums)
    middle, left = _centre(n, model.sums)
    project = model.axes / np.sqrt(model.variances)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _whole(batch.column(1), length) - middle
            values = (block - left / n) @ project
            ends = pa.array(np.arange(len(block) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel())), pa.array((block * block).sum(1)), pa.array((block * left).sum(1))],
                [key, "whitened", "squares", "mixed"])

    kind = vectors.schema[key].dataType.simpleString()
    found = (vectors.where(_usable(vector, length)).select(key, vector)
             .mapInArrow(each, f"`{key}` {kind}, whitened array<double>, squares long, mixed long"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    deviation = F.lit(Decimal(n * n)) * whole("squares") - F.lit(Decimal(2 * n)) * whole("mixed") + F.lit(Decimal(sum(int(x) ** 2 for x in left)))
    return found.select(key, "whitened", deviation.cast("decimal(38,0)").alias("deviation"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    entry = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*(F.covar_pop(entry(i), entry(j)) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))
