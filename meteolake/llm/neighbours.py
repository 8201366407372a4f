"""Nearest neighbours by inner product with one navigable small-world graph per shard.

Equal vectors are one node.  A shard's nodes, in random order, form layers: each upper layer is a short
prefix of the one below.  A layer is a flat array of neighbour numbers, a fixed count per node, chosen
so that no link is spanned by a closer neighbour.  A search enters at the top, walks towards the query
and keeps the best ``beam`` nodes of the lowest layer.  Queries meet every shard in blocks, and the
shards' results merge to the best ``k``.

Vectors that are null, empty or zero, or that hold null, NaN or infinity, take no part.  Vectors of
different lengths aren't compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.term_blocks import written

SHARD_ROWS, QUERY_BLOCK = 8192, 4096
#: Links of a node; nodes of one layer for each node of the layer above; candidates for links.
LINKS, SHRINK, CANDIDATES = 24, 16, 48
INDEX = "dim int, shard int, members binary, ends binary, vectors binary, layers array<binary>"
HITS = "query_id long, vec_id long, score double"


def _spread(near: np.ndarray, near_score: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Of candidates (best first) those that no chosen one is closer to than the node, then the best others."""
    between = np.einsum("bid,bjd->bij", points[near], points[near])
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        covered = (chosen & (between[:, i] > near_score[:, i, None])).any(1)
        chosen[:, i] = ~covered & (chosen.sum(1) < count)
    return np.take_along_axis(near, np.argsort(~chosen, axis=1, kind="stable")[:, :count], 1)


def _layer(points: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each point, ``LINKS`` a row; a row's last link is a ring through all points."""
    n, half = len(points), LINKS // 2
    links = np.tile(np.arange(n, dtype=np.int32)[:, None], (1, LINKS))
    links[:, -1] = (np.arange(n) + 1) % n
    if n <= 2:
        return links
    own = np.zeros((n, min(half, n - 1)), np.int32)
    for start in range(0, n, 512):
        score = points[start:start + 512] @ points.T
        rows = np.arange(len(score))
        score[rows, start + rows] = -np.inf
        near = np.argpartition(-score, min(CANDIDATES, n - 1) - 1, axis=1)[:, :min(CANDIDATES, n - 1)]
        near_score = np.take_along_axis(score, near, 1)
        order = np.argsort(-near_score, axis=1)
        own[start:start + 512] = _spread(np.take_along_axis(near, order, 1), np.take_along_axis(near_score, order, 1), points, half)
    links[:, :own.shape[1]] = own
    # Links back, nearest first, as long as the target has room.
    source, target = np.repeat(np.arange(n), own.shape[1]), own.ravel()
    order = np.lexsort((-np.einsum("nd,nd->n", points[source], points[target]), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    room = place < LINKS - 1 - half
    links[target[room], half + place[room]] = source[room]
    return links


def _build(key: tuple, group: pa.Table) -> pa.Table:
    group = group.sort_by("order")
    vectors = group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(group.num_rows, -1)
    members = group["members"].combine_chunks()
    points, layers, n = _lifted(vectors), [], group.num_rows
    while True:
        layers.append(_layer(points[:n]).tobytes())
        if n <= SHRINK * 4:
            break
        n //= SHRINK
    return pa.table({
        "dim": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int32()),
        "members": pa.array([members.flatten().to_numpy().tobytes()], pa.binary()),
        "ends": pa.array([np.cumsum(members.value_lengths().to_numpy()).astype(np.int64).tobytes()], pa.binary()),
        "vectors": pa.array([vectors.tobytes()], pa.binary()), "layers": pa.array([layers], pa.list_(pa.binary()))})


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """One more coordinate gives all vectors the same length, so that the largest inner product is the nearest point."""
    longest = np.linalg.norm(vectors.astype(np.float64), axis=1)
    scaled = vectors / longest.max()
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (longest / longest.max()) ** 2))]).astype(np.float32)


def _walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` nodes found for each query from its entry nodes (all queries in step), -1 for none."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    node = np.full((len(queries), beam), -1)
    node[:, :entry.shape[1]] = entry
    seen[rows, node] = True
    score = np.where(node >= 0, np.einsum("qd,qkd->qk", queries, vectors[node]), -np.inf)
    open_ = node >= 0
    active = np.arange(len(queries))
    while len(active):
        rank = np.argsort(np.where(open_[active], -score[active], np.inf), axis=1)[:, :4]
        chosen = np.where(np.take_along_axis(open_[active], rank, 1), np.take_along_axis(node[active], rank, 1), -1)
        open_[active[:, None], rank] = False
        near = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        new = np.where(near >= 0, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -np.inf)
        all_score = np.concatenate([score[active], new], 1)
        keep = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        score[active] = np.take_along_axis(all_score, keep, 1)
        node[active] = np.take_along_axis(np.concatenate([node[active], near], 1), keep, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], near >= 0], 1), keep, 1)
        active = active[open_[active].any(1)]
    return node, score


def search_shard(queries: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray], beam: int) -> np.ndarray:
    """Node numbers, ``beam`` for each query, -1 where there are no more."""
    top = len(layers[-1])
    entry = np.argmax(queries @ vectors[:top].T, axis=1)[:, None]
    for links in layers[-2:0:-1]:
        node, score = _walk(queries, vectors[:len(links)], links, entry, 4)
        entry = np.take_along_axis(node, np.argmax(score, axis=1)[:, None], 1)
    return _walk(queries, vectors, layers[0], entry, beam)[0]


def _search(batches: Iterator[pa.RecordBatch], k: int, beam: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row]
            dim = value("dim").as_py()
            vectors = np.frombuffer(value("vectors").as_buffer(), np.float32).reshape(-1, dim)
            members, ends = (np.frombuffer(value(x).as_buffer(), np.int64) for x in ("members", "ends"))
            layers = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, LINKS) for x in value("layers")]
            ids, all_queries = value("query_ids").values.to_numpy(), value("queries").values.flatten().to_numpy().reshape(-1, dim)
            for start in range(0, len(ids), 512):
                own, queries = ids[start:start + 512], all_queries[start:start + 512]
                node = search_shard(queries, vectors, layers, beam)
                query, place = np.nonzero(node >= 0)
                node = node[query, place]
                score = (queries[query].astype(np.float64) * vectors[node]).sum(1)
                count = ends[node] - np.where(node > 0, ends[node - 1], 0)
                query, score = np.repeat(query, count), np.repeat(score, count)
                found = members[np.repeat(ends[node] - np.cumsum(count), count) + np.arange(count.sum())]
                other = found != own[query]
                query, score, found = query[other], score[other], found[other]
                order = np.lexsort((found, -score, query))
                query, score, found = query[order], score[order], found[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays([pa.array(own[query[best]]), pa.array(found[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])


def _smallest(rows: DataFrame, key: list[str], count: int) -> DataFrame:
    return rows.withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy("vec_id"))).where(F.col("_n") <= count).drop("_n")


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Write one row per shard with its graph.  Of equal vectors the ``k + 1`` smallest ids are kept: no search for ``k`` needs more."""
    rows = usable(vectors).distinct()
    shards = -(-rows.count() // SHARD_ROWS) or 1
    # A vector that many rows share is thinned in parts first, so no task gets all of its rows.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    nodes = _smallest(_smallest(rows, ["embedding", "part"], k + 1).drop("part"), ["embedding"], k + 1)
    nodes = nodes.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
    nodes = nodes.select("embedding", "members", F.size("embedding").alias("dim"), F.xxhash64("embedding").alias("order"))
    nodes = nodes.withColumn("shard", F.pmod(F.shiftright("order", 20), F.lit(shards)).cast("int"))
    return written(nodes.groupBy("dim", "shard").applyInArrow(_build, INDEX))


def nearest(index: DataFrame, queries: DataFrame, k: int, beam: int = 96) -> DataFrame:
    """The ``k`` rows of largest inner product for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A query's own id is no result.  Equal scores go by the smaller ``vec_id``.  Fewer candidates than
    ``k`` are all returned.
    """
    queries = usable(queries)
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    queries = (queries.groupBy(F.size("embedding").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
               .select("dim", F.col("rows.vec_id").alias("query_ids"), F.col("rows.embedding").alias("queries")))
    shards = index.agg(F.max("shard")).first()[0] or 0
    pairs = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards)))).join(index, ["dim", "shard"])
    hits = pairs.mapInArrow(lambda batches: _search(batches, k, max(beam, 2 * k)), HITS)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
