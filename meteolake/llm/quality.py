"""Text quality by language models of trusted and of toxic text.

The model is an interpolated modified Kneser-Ney model over the bytes of a text, so it needs no
vocabulary and covers every language.  Its counts are joined and summed by n-gram in Spark.  A document
passes if its perplexity isn't above what trusted documents of its language show: a high quantile over all
of them, each scored by a model that has not seen it.  A few insults vanish in a text's mean, so it must also
have no short stretch that the model of toxic text expects much more than that of trusted text does.

An n-gram is a number: its bytes, the latest lowest.  A text starts after zero bytes, which stand for
nothing else.  Null and empty texts have no perplexity and don't pass.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.fingerprints import chunks, flat_bytes, release_memory, releasing
from meteolake.llm.term_blocks import small_side, summaries, term_blocks, written

ORDER = 5
#: N-grams of all orders that tasks may hold as arrays (12 bytes each); a larger model is joined instead.
HELD_NGRAMS = 8_000_000
#: Bytes of text whose n-grams a task counts at once; it needs some 40 times as much memory.
COUNTED_BYTES = 4 << 20
#: Trusted documents are scored for the thresholds in so many parts, each by a model of the other parts.
FOLDS = 5
#: The share of trusted documents below the threshold, and what a text of n bytes may add to it: slack / sqrt(n).
QUANTILE, SLACK = 0.998, 3.0
#: Bytes of the stretches in which toxic words are looked for.
STRETCH = 24
#: With so many trusted documents a language's own quantile weighs as much as that of all languages.
ENOUGH = 500


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and the offsets of the texts."""
    data, offsets = flat_bytes(texts)
    before = np.full(len(data), ORDER, np.uint8)  # bytes of the same text before each one, as far as they matter
    for back in range(ORDER - 1):
        before[offsets[:-1][np.diff(offsets) > back] + back] = back
    codes = data.astype(np.int64)
    for back in range(1, ORDER):
        codes[back:] |= np.left_shift(data[:-back] * (before[back:] >= back), 8 * back, dtype=np.int64)
    return codes, offsets


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    codes, offsets = _ngrams(texts)
    place, distinct = pd.factorize(codes)
    return offsets, place, pa.array(distinct)


def _summarise(offsets: np.ndarray, usual: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text its surprise, and the most that a stretch of it is likelier as toxic text (logs), from the log probabilities of its bytes."""
    size, starts = np.diff(offsets), offsets[:-1]
    sums = np.concatenate([[0], np.cumsum(usual)])
    surprise, worst = sums[starts] - sums[offsets[1:]], np.zeros(len(size))
    if len(usual):
        np.cumsum(toxic - usual, out=sums[1:])
        since = np.arange(1 - STRETCH, len(sums) - STRETCH)
        np.maximum(since, np.repeat(starts, size), out=since)
        gain = sums[since]
        np.subtract(sums[1:], gain, out=gain)
        worst[size > 0] = np.maximum.reduceat(gain, starts[size > 0])
    return surprise, worst


def count_ngrams(docs: DataFrame, text: str = "text", part: str | None = None, parts: int = 1) -> DataFrame:
    """How often each n-gram of the highest order occurs in each part of the corpus: ``ngram``, ``count_0``, ``count_1`` and so on."""
    names = [f"count_{i}" for i in range(parts)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, text, COUNTED_BYTES):
            codes, offsets = _ngrams(piece.column(text))
            place, distinct = pd.factorize(codes)
            del codes
            if part:
                place += np.repeat(piece.column(part).to_numpy() * len(distinct), np.diff(offsets))
            found = np.bincount(place, minlength=parts * len(distinct)).reshape(parts, len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct), *map(pa.array, found)], ["ngram", *names])

    counts = docs.select(text, *([F.col(part).cast("long").alias(part)] if part else [])).mapInArrow(releasing(count), ", ".join(f"{c} long" for c in ("ngram", *names)))
    return counts.groupBy("ngram").agg(*(F.sum(c).alias(c) for c in names))


def _discount(counts: DataFrame) -> Column:
    """What an n-gram of ``counts`` gives to unseen ones: by model, and whether it was seen once, twice or more often."""
    found = {-1: [0.5, 1.0, 1.5]}
    for model, *n in counts.groupBy("model").agg(*(F.count_if(F.col("count") == i) for i in range(1, 5))).collect():
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        found[model] = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) if n[i - 1] and n[i] else 0.5 * i for i in (1, 2, 3)]
    by_model = F.create_map(*(F.lit(x) for pair in found.items() for x in pair))
    return by_model[F.col("model")][F.least("count", F.lit(3)).cast("int") - 1]


def train(docs: DataFrame, text: str = "text", part: str | None = None, models: Sequence[Collection[int]] = ((0,),)) -> DataFrame:
    """Models by number ``model``: for each ``size`` and ``ngram`` the log probability ``seen`` and, as a context, the log weight ``rest`` of the shorter model.

    Column ``part`` numbers the parts of ``docs`` from 0; ``models`` has the parts that train each model.
    """
    counts = count_ngrams(docs, text, part, 1 + max(i for own in models for i in own))
    each = (F.struct(F.lit(n).alias("model"), sum(F.col(f"count_{i}") for i in own).alias("count")) for n, own in enumerate(models))
    counts = written(counts.select("ngram", F.inline(F.array(*each))).where("count > 0"))
    shorter = None
    orders = [counts]
    for size in range(ORDER - 1, 0, -1):  # below the highest order a count is the number of different bytes before
        orders.insert(0, written(orders[0].groupBy("model", (F.col("ngram").bitwiseAND(F.lit((1 << 8 * size) - 1))).alias("ngram")).agg(F.count("*").alias("count"))))
    found = []
    for size, counts in enumerate(orders, 1):
        less = _discount(counts)
        context = F.shiftright("ngram", 8)
        contexts = counts.groupBy("model", context.alias("context")).agg(F.sum("count").alias("total"), F.sum(less).alias("freed"))
        own = counts.withColumn("context", context).join(contexts, ["model", "context"]).withColumn("share", F.greatest(F.col("count") - less, F.lit(0.0)) / F.col("total"))
        below = F.lit(1 / 256)
        if shorter is not None:
            own = own.withColumn("suffix", F.col("ngram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))).join(shorter, ["model", "suffix"])
            below = F.col("below")
        own = written(own.select("model", "ngram", (F.col("share") + F.col("freed") / F.col("total") * below).alias("p")))
        shorter = own.select("model", F.col("ngram").alias("suffix"), F.col("p").alias("below"))
        found.append(own.select("model", F.lit(size).alias("size"), "ngram", F.log("p").cast("float").alias("seen"), F.lit(None).cast("float").alias("rest")))
        found.append(contexts.select("model", F.lit(size - 1).alias("size"), F.col("context").alias("ngram"), F.lit(None).cast("float").alias("seen"), F.log(F.col("freed") / F.col("total")).cast("float").alias("rest")))
    return written(reduce(DataFrame.unionByName, found))


class _Tables:
    """The model as sorted arrays, to look up many n-grams at once."""

    def __init__(self, model: pa.Table):
        self.tables = {}
        for kind in ("seen", "rest"):
            some = model.filter(pa.compute.is_valid(model[kind]))
            size, ngram, value = (some[c].to_numpy() for c in ("size", "ngram", kind))
            for n in np.unique(size).tolist():
                own = np.flatnonzero(size == n)
                own = own[np.argsort(ngram[own])]
                self.tables[kind, n] = ngram[own], value[own]

    def _find(self, kind: str, size: int, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables.get((kind, size), (np.full(1, -1), np.zeros(1, np.float32)))
        at = np.minimum(np.searchsorted(keys, ngrams), len(keys) - 1)
        return keys[at] == ngrams, values[at]

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        found, rest = np.zeros(len(ngrams)), np.arange(len(ngrams))
        for size in range(ORDER, 0, -1):
            own = ngrams[rest] & ((1 << 8 * size) - 1)
            known, value = self._find("seen", size, own)
            found[rest[known]] += value[known]
            rest, own = rest[~known], own[~known]
            known, value = self._find("rest", size - 1, own >> 8)
            found[rest[known]] += value[known]
        found[rest] -= math.log(256)
        return found


def _joined_log_probability(ngrams: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    """``term`` and its log probability under each of ``models``, by name, by a join with their n-grams."""
    keys = []
    for size in range(1, ORDER + 1):
        code = F.col("term").bitwiseAND(F.lit((1 << 8 * size) - 1))
        keys += [F.struct(F.lit(n).alias("key"), F.lit(length).alias("size"), part.alias("ngram"), F.lit(whole).alias("whole"))
                 for n, length, part, whole in ((size, size, code, True), (-size, size - 1, F.shiftright(code, 8), False))]
    known = reduce(DataFrame.unionByName, (m.select(F.lit(name).alias("name"), "size", "ngram", F.col("seen").isNotNull().alias("whole"), F.coalesce("seen", "rest").cast("double").alias("value")) for name, m in models.items()))
    found = ngrams.select("term", F.inline(F.array(*keys))).join(known, ["size", "ngram", "whole"], "left")
    value = lambda name, key: F.max(F.when((F.col("name") == name) & (F.col("key") == key), F.col("value")))
    scores = []
    for name in models:
        score = F.lit(-math.log(256))
        for size in range(1, ORDER + 1):
            score = F.coalesce(value(name, size), F.coalesce(value(name, -size), F.lit(0.0)) + score)
        scores.append(score.alias(name))
    return found.groupBy("term").agg(*scores)


def hold(model: DataFrame) -> Broadcast | None:
    """The model as arrays for every task, or nothing if it is too large for that."""
    if model.count() > HELD_NGRAMS:
        return None
    tables = model.sparkSession.sparkContext.broadcast(_Tables(model.toArrow()))
    release_memory()
    return tables


def add_scores(docs: DataFrame, usual: DataFrame, toxic: DataFrame, tables: tuple[Broadcast | None, Broadcast | None], text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with the mean ``_surprise`` per byte and the log ratio of the most toxic stretch, ``_toxicity``.

    ``tables`` has ``hold()`` of both models.  If one is missing, the n-grams of ``docs`` are joined with the models.
    """
    mean = F.col("_surprise") / F.nullif(F.octet_length(text), F.lit(0))
    if None in tables:
        copy = "_text"
        blocks = term_blocks(docs.withColumn(copy, F.col(text)), copy, docs.columns, T.LongType(), _occurrences)
        ngrams = blocks.select(F.explode("terms").alias("term")).distinct()
        values = _joined_log_probability(ngrams, {"usual": usual, "toxic": toxic})
        return summaries(blocks, values, ["usual", "toxic"], ["_surprise", "_toxicity"], _summarise).withColumn("_surprise", mean)

    @F.arrow_udf("struct<_surprise: double, _toxicity: double>")
    def scores(texts: pa.Array) -> pa.Array:
        found = [(np.zeros(0), np.zeros(0))]
        for piece in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            offsets, place, distinct = _occurrences(piece.column(0))
            found.append(_summarise(offsets, *(t.value.log_probability(distinct.to_numpy())[place] for t in tables)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["_surprise", "_toxicity"])

    return docs.withColumn("_scores", scores(F.col(text))).select(*docs.columns, "_scores.*").withColumn("_surprise", mean)


def _excess(perplexity: str, text: str) -> Column:
    """Short texts vary more by chance, so they may stray further."""
    return F.col(perplexity) - F.try_divide(F.lit(SLACK), F.sqrt(F.octet_length(text)))


def score_quality(docs: DataFrame, trusted: DataFrame, into: str = "quality", toxic: DataFrame | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``into``: ``perplexity`` and its ``threshold`` (logs per byte), ``toxicity`` and its ``toxicity_limit`` (log ratios), and ``passes``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  ``trusted`` and ``toxic`` have the ``doc_id`` of trusted and of toxic
    documents.  Without any trusted ones all texts pass; a language without any has the limits of all languages.
    Without toxic ones only perplexity counts.
    """
    marked = trusted.select("doc_id", F.lit(False).alias("bad"))
    if toxic is not None:
        marked = marked.union(toxic.select("doc_id", F.lit(True)))
    marked = small_side(marked.groupBy("doc_id").agg(F.max("bad").alias("bad")))
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS))  # copies of a text are left out together
    known = docs.select("doc_id", "text", "lang").join(marked, "doc_id").withColumn("fold", F.when(F.col("bad"), FOLDS).otherwise(fold))
    others = [[i for i in range(FOLDS) if i != left_out] for left_out in range(FOLDS)]
    models = train(known, part="fold", models=[*others, range(FOLDS), [FOLDS]])
    *unseen, usual, bad = (models.where(F.col("model") == n) for n in range(FOLDS + 2))
    held, any_toxic = hold(bad), bool(bad.limit(1).count())
    sure = reduce(DataFrame.unionByName, (add_scores(known.where(F.col("fold") == n), m, bad, (hold(m), held)) for n, m in enumerate(unseen)))
    high = lambda value: F.percentile_approx(value, F.lit(QUANTILE), F.lit(10_000))
    # Not by the score: Spark would move that filter below the join with the labels and score every document for it.
    limits = written(sure.where(F.octet_length("text") > 0).rollup("lang").agg(
        high(_excess("_surprise", "text")).alias("_limit"), high(F.col("_toxicity")).alias("_toxic_limit"), F.count("*").alias("n"), F.grouping("lang").alias("all")))
    names = ["_limit", "_toxic_limit"]
    overall = dict(zip(names, limits.where(F.col("all") == 1).agg(*(F.max(c) for c in names)).first(), strict=True))
    # The quantile of a few documents is too low, never too high: it is only raised.
    pulled = lambda c: F.greatest(c, (F.col("n") * F.col(c) + ENOUGH * F.lit(overall[c])) / (F.col("n") + ENOUGH)).alias(c)
    own = small_side(limits.where(F.col("all") == 0).select(F.col("lang").alias("_lang"), *map(pulled, names)))
    scored = add_scores(docs, usual, bad, (hold(usual), held)).join(own, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    limit, toxic_limit = (F.coalesce(c, F.lit(float("inf") if overall[c] is None else overall[c])) for c in names)
    if not any_toxic:
        toxic_limit = F.lit(float("inf"))
    return scored.withColumn(into, F.struct(
        F.col("_surprise").alias("perplexity"), (limit + F.try_divide(F.lit(SLACK), F.sqrt(F.octet_length("text")))).alias("threshold"),
        F.col("_toxicity").alias("toxicity"), toxic_limit.alias("toxicity_limit"),
        F.coalesce((_excess("_surprise", "text") <= limit + 1e-6) & (F.col("_toxicity") <= toxic_limit + 1e-6), F.lit(False)).alias("passes"))).select(*docs.columns, into)
