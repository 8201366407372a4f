"""Benchmark passages in a corpus, by binary search in suffix arrays of the corpus.

Each run of documents gets a suffix array over its words, ordered by the fingerprint of the words
that must match.  Every benchmark suffix is looked up in it, and hits that continue each other merge
into the longest verbatim match, with its place.  Only suffixes whose first words start some
benchmark suffix enter the array; no other can be found.

Null and empty texts have no words and no matches.  A benchmark item with fewer words than the
window matches as a whole.  Repeated rows are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.fingerprints import LETTERS_AND_DIGITS, RangeHash, Words, chunks, flat_bytes
from meteolake.llm.term_blocks import written

#: Benchmark text searched for in one pass over the corpus; more text takes more passes.
PASS_BYTES = 32 << 20
MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])
_STARTS = 1 << 20


def _words(texts: pa.Array) -> tuple[Words, RangeHash]:
    words = Words(*flat_bytes(texts), LETTERS_AND_DIGITS, lower=True)
    return words, RangeHash(words.hash)


class BenchmarkSuffixes:
    """Fingerprints of all windows of the benchmark, by their number of words."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        words, ranges = _words(texts)
        sizes = np.diff(words.offsets)
        self.item_ids, self.by_length = item_ids, {}
        for length in np.unique(np.minimum(sizes, window)).tolist():
            if length:
                items = np.flatnonzero(sizes >= window if length == window else sizes == length)
                count = sizes[items] - length + 1
                item = np.repeat(items, count)
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = words.offsets[item] + place
                opens = np.zeros(_STARTS, bool)
                opens[ranges(start, start + min(length, 2)) % _STARTS] = True
                self.by_length[length] = ranges(start, start + length), item, place, opens


def _search(test: BenchmarkSuffixes, words: Words, ranges: RangeHash) -> tuple[np.ndarray, ...]:
    """Longest matches: document, item, first word in the document, number of words."""
    text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
    found = []
    for length, (wanted, item, place, opens) in test.by_length.items():
        start = np.arange(max(0, len(text_end) - length + 1))
        start = start[start + length <= text_end[start]]
        start = start[opens[ranges(start, start + min(length, 2)) % _STARTS]]
        suffixes = ranges(start, start + length)
        order = np.argsort(suffixes)
        first = np.searchsorted(suffixes, wanted, "left", order)
        count = np.searchsorted(suffixes, wanted, "right", order) - first
        test_suffix = np.repeat(np.arange(len(wanted)), count)
        at = start[order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]]
        diagonal = at - place[test_suffix]
        order = np.lexsort((at, diagonal, item[test_suffix]))
        at, diagonal, which = at[order], diagonal[order], item[test_suffix[order]]
        opens_run = np.ones(len(at), bool)
        opens_run[1:] = (np.diff(at) != 1) | (np.diff(diagonal) != 0) | (np.diff(which) != 0)
        runs = np.flatnonzero(opens_run)
        found.append((which[runs], at[runs], np.diff(np.append(runs, len(at))) + length - 1))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    item, at, size = map(np.concatenate, zip(*found, strict=True))
    doc = np.searchsorted(words.offsets, at, "right") - 1
    order = np.lexsort((at, doc))
    return doc[order], item[order], (at - words.offsets[doc])[order], size[order]


def _finder(test: Broadcast):
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = test.value
        for texts, earlier in batches:
            done = []
            for piece in chunks(iter([pa.RecordBatch.from_arrays([texts, earlier], ["text", "earlier"])]), "text"):
                words, ranges = _words(piece.column("text"))
                doc, item, start, size = _search(own, words, ranges)
                sizes = np.diff(words.offsets)
                before, known = piece.column("earlier"), [None] * piece.num_rows
                if before.null_count < len(before):
                    known = [x and x["matches"] for x in before.to_pylist()]
                ends = np.searchsorted(doc, np.arange(piece.num_rows + 1))
                for i in range(piece.num_rows):
                    own_rows = slice(ends[i], ends[i + 1])
                    matches = (known[i] or []) + [
                        {"item_id": own.item_ids[a], "start": b, "length": c}
                        for a, b, c in zip(item[own_rows].tolist(), start[own_rows].tolist(), size[own_rows].tolist(), strict=True)]
                    hit = np.zeros(sizes[i] if matches else 0, bool)
                    for m in matches:
                        hit[m["start"]:m["start"] + m["length"]] = True
                    done.append({"n_words": int(sizes[i]), "n_hit": int(hit.sum()), "matches": matches})
            yield pa.array(done, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())])))]))

    return find


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "found", window: int = 10) -> DataFrame:
    """All rows and columns of ``docs`` with a column ``into``: words, words inside matches, and the matches.

    ``benchmark`` has ``item_id`` and ``text``.  Tasks hold ``PASS_BYTES`` of it at most: a larger one
    is searched part by part, each part in a pass of its own over the corpus.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.octet_length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    docs = docs.withColumn(into, F.lit(None).cast(FOUND))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow().combine_chunks()
        texts = pa.concat_arrays(part["text"].chunks) if part.num_rows else pa.array([], pa.string())
        test = spark.sparkContext.broadcast(BenchmarkSuffixes(part["item_id"].to_pylist(), texts, window))
        docs = docs.withColumn(into, _finder(test)(F.col(text), F.col(into)))
        if i + 1 < passes:
            docs = written(docs)
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""
    into = "found"
    while into in docs.columns:
        into += "_"
    return find_matches(docs, benchmark, text, into, window).where(F.col(f"{into}.n_hit") == 0).drop(into)
