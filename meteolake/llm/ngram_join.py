"""Near-duplicate documents by exact Jaccard similarity of word n-grams, with a grouped prefix join.

Equal n-gram sets are one set.  Each set lists its n-grams rarest first.  Two sets can only be similar
enough if the openings of their lists (their prefixes) share an n-gram, so:

1. sets of one size with equal prefixes form a group, and groups are listed by the n-grams of their prefix;
2. n-grams that only one group has are dropped, the rest is expanded to the groups' member sets;
3. sets that share an n-gram are compared exactly, unless their sizes or sketches already rule them out.

What counts is who is connected, not every link.  So each list is first compared with one, then a few of
its own sets only; after that, sets that are already connected aren't compared again.  Sets that are still apart
are compared with every set of their lists.

The order of n-grams decides how much there is to compare, never the result.  It comes from counts in a
table of fixed size, over all documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meteolake.llm.fingerprints import BETWEEN_SPACES, RangeHash, Words, chunks, flat_bytes, mix, release_memory, releasing
from meteolake.llm.term_blocks import Workspace, small_side

#: Counters for the order of n-grams, and the parts they are summed in.
SLOTS, RANGES = 1 << 20, 16
#: Least and most bits of a set's sketch, and sets whose sketches are compared at once.
SKETCH_BITS, BLOCK_SETS = (64, 4096), 256
#: Prefix entries that one task sorts.
BUCKET_ENTRIES = 1_000_000
#: Sets of each list that the others are compared with first.
HUBS = 4
PIECE = "bucket int, tokens array<long>, sets array<long>, sizes array<int>"
LISTED = "token long, set long, size int"


class Shingles:
    """The distinct n-grams of each text: ``doc`` and ``gram`` sorted by both, ``size`` and ``key`` of each set."""

    def __init__(self, texts: pa.Array, n: int):
        words = Words(*flat_bytes(texts), BETWEEN_SPACES, lower=True)
        count = np.diff(words.offsets)
        grams = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
        doc = np.repeat(np.arange(len(count)), grams)
        start = words.offsets[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(grams) - grams, grams)
        gram = RangeHash(words.hash)(start, start + np.minimum(count, n)[doc])
        # The text's number and 48 bits of the fingerprint, as one number to sort.
        both = np.unique(doc.astype(np.uint64) << np.uint64(48) | gram >> np.uint64(16))
        self.doc, self.gram = (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1)
        self.size = np.bincount(self.doc, minlength=len(count))
        self.ends = np.concatenate([[0], np.cumsum(self.size)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.gram), dtype=np.uint64)])
        self.key = mix(sums[self.ends[1:]] - sums[self.ends[:-1]] + self.size.astype(np.uint64))


def _pack(grams: np.ndarray) -> bytes:
    """Six bytes for each n-gram."""
    return grams.astype(np.uint32).tobytes() + (grams >> np.uint64(32)).astype(np.uint16).tobytes()


def _unpack(packed: pa.Buffer) -> np.ndarray:
    n = len(packed) // 6
    return np.frombuffer(packed, np.uint16, n, 4 * n).astype(np.uint64) << np.uint64(32) | np.frombuffer(packed, np.uint32, n)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(28)).astype(np.int64)


def _packed_counts(counts: np.ndarray) -> bytes:
    """A part of the slots' counts, compressed: a small task has few n-grams and needs little room."""
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, SLOTS // RANGES * 8, "zstd", asbytes=True), np.uint64)


def _sketches(sets: Shingles) -> pa.Array:
    """For each set whether an odd number of its n-grams fall in each of about twice as many classes, in bits.

    Where two sketches differ, only one set has some n-gram.  So the differing bits are a lower bound of how many
    n-grams only one of them has.  A sketch can be folded to half its size.
    """
    least, most = SKETCH_BITS
    bits = np.clip(1 << np.ceil(np.log2(np.maximum(2 * sets.size, 1))).astype(np.int64), least, most)
    starts = np.concatenate([[0], np.cumsum(bits)])
    odd = np.bincount(starts[sets.doc] + (sets.gram.astype(np.int64) & (bits[sets.doc] - 1)), minlength=starts[-1]) & 1
    packed = np.packbits(odd.astype(np.uint8), bitorder="little")
    return pa.BinaryArray.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(packed)])


def _by_width(sketches: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sketches of one width at a time: where they are, and their bits as a row of words each."""
    sketches = sketches.to_pylist()
    width = np.array([len(s) // 8 for s in sketches])
    places = [np.flatnonzero(width == w) for w in np.unique(width)]
    return [(at, np.frombuffer(b"".join(sketches[i] for i in at), np.uint64).reshape(len(at), -1)) for at in places]


def _folded(words: np.ndarray, width: int) -> np.ndarray:
    while words.shape[1] > width:
        half = words.shape[1] // 2
        words = words[:, :half] ^ words[:, half:]
    return words


def _describe(docs: DataFrame, text: str, doc_id: str, n: int) -> DataFrame:
    """Per document the size, key and sketch of its set (nulls without words); per task rows with parts of its slots' counts."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("size", T.LongType()), T.StructField("key", T.LongType()),
                           T.StructField("sketch", T.BinaryType()), T.StructField("range", T.IntegerType()), T.StructField("task", T.IntegerType()), T.StructField("counts", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint64)
        for piece in chunks(batches, text):
            sets = Shingles(piece.column(text), n)
            counts += np.bincount(_slot(sets.gram), minlength=SLOTS).astype(np.uint64)
            yield rows(doc_id=piece.column(doc_id), size=pa.array(sets.size), key=pa.array(sets.key.view(np.int64), mask=sets.size == 0), sketch=_sketches(sets))
        task = TaskContext.get().partitionId()
        yield rows(range=pa.array(range(RANGES), pa.int32()), task=pa.array([task] * RANGES, pa.int32()), counts=pa.array([_packed_counts(x) for x in np.split(counts, RANGES)]))

    return docs.select(doc_id, text).mapInArrow(releasing(describe), schema)


def _slot_counts(described: DataFrame) -> np.ndarray:
    """How many n-grams of all documents' sets fall in each slot: ``SLOTS`` numbers, summed up step by step."""
    def add(key: tuple, some: pa.Table) -> pa.Table:
        total = sum(_counts(x.as_py()) for x in some["counts"])
        return pa.table({"range": pa.array([key[0].as_py()], pa.int32()), "task": pa.array([key[1].as_py()], pa.int32()), "counts": pa.array([_packed_counts(total)], pa.binary())})

    parts = described.where("range is not null").select("range", "task", "counts")
    tasks = (parts.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        tasks = -(-tasks // 32)
        parts = parts.groupBy("range", F.floor(F.col("task") / 32).cast("int").alias("group")).applyInArrow(add, "range int, task int, counts binary")
        if tasks <= 1:
            break
    found = np.zeros((RANGES, SLOTS // RANGES), np.int64)
    for row in parts.collect():
        found[row["range"]] = _counts(row["counts"])
    return found.ravel()


def _listed(docs: DataFrame, text: str, n: int, percent: int, frequency: Broadcast, buckets: int) -> DataFrame:
    """Lists of groups that share an n-gram of their prefixes, and (size negative) the sets of each group.

    ``token`` stands for the list: n-grams that the same groups share have one list.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, text):
            sets = Shingles(piece.column(text), n)
            own = np.zeros(len(sets.size), bool)
            own[np.unique(sets.key, return_index=True)[1]] = True
            own &= sets.size > 0
            order = np.argsort(sets.doc << 40 | frequency.value[_slot(sets.gram)], kind="stable")
            place = np.arange(len(order)) - sets.ends[sets.doc]
            opening = np.flatnonzero(own[sets.doc] & (place <= sets.size[sets.doc] - (percent * sets.size[sets.doc] + 99) // 100))
            gram, doc = sets.gram[order[opening]], sets.doc[opening]
            sums = np.zeros(len(own), np.uint64)
            np.add.at(sums, doc, mix(gram))
            group = mix(sums ^ mix(sets.size.astype(np.uint64)))
            members = np.flatnonzero(own)
            token = np.concatenate([gram, group[members]])
            columns = (token.view(np.int64), np.concatenate([group[doc], sets.key[members]]).view(np.int64),
                       np.concatenate([sets.size[doc], -sets.size[members]]))
            bucket = (token % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            if len(found):
                offsets = pa.array(np.append(first, len(order)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order], t)) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *lists], ["bucket", "tokens", "sets", "sizes"])

    def shared(pieces: pa.Table) -> pa.Table:
        token, group, size = (pieces[c].combine_chunks().flatten().to_numpy() for c in ("tokens", "sets", "sizes"))
        order = np.lexsort((group, token))
        token, group, size = token[order], group[order], size[order]
        new = np.append(True, (token[1:] != token[:-1]) | (group[1:] != group[:-1]))[:len(token)]
        token, group, size = token[new], group[new], size[new]
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1])[:len(token)])
        count = np.diff(np.append(first, len(token)))
        if len(first):
            name = mix(np.add.reduceat(mix(group.view(np.uint64)), first) + count.astype(np.uint64)).view(np.int64)
            one = np.zeros(len(first), bool)
            one[np.unique(name, return_index=True)[1]] = True
            listed = np.repeat(one & (count > 1), count) & (size > 0)
            token = np.where(size > 0, np.repeat(name, count), token)
            wanted = listed | (size < 0)
            token, group, size = token[wanted], group[wanted], size[wanted]
        return pa.table({"token": token, "set": group, "size": size})

    def listed(key: tuple, pieces: pa.Table) -> pa.Table:
        found = shared(pieces)
        release_memory()
        return found

    return docs.select(text).mapInArrow(releasing(prefixes), PIECE).groupBy("bucket").applyInArrow(listed, LISTED).distinct()


def _similar(pairs: DataFrame, own: DataFrame, docs: DataFrame, text: str, doc_id: str, words: int, percent: int, work: Workspace) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets have the wanted similarity, compared n-gram by n-gram."""
    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches, text):
            sets = Shingles(piece.column(text), words)
            grams = pa.array([_pack(sets.gram[a:b]) for a, b in zip(sets.ends[:-1].tolist(), sets.ends[1:].tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(sets.key.view(np.int64)), grams], ["key", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                x, y = (_unpack(v.as_buffer()) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    def side(sets: DataFrame, name: str) -> DataFrame:
        return sets.select(F.col("key").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in sets.columns if c != "key"))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    chosen = small_side(own.join(wanted, "key", "left_semi").select(F.col("doc_id").alias(doc_id)).distinct())
    sets = work.write(docs.join(chosen, doc_id, "left_semi").select(text).mapInArrow(releasing(with_grams), "key long, grams binary"))
    return pairs.join(side(sets, "a"), "a").join(side(sets, "b"), "b").mapInArrow(releasing(compare), "a long, b long")


def connected(links: DataFrame, steps: int | None = None, work: Workspace | None = None) -> DataFrame:
    """``node`` and the least ``label`` that it is connected with, for every node of ``links`` (``a``, ``b``).

    With ``steps``, labels travel over so many links only; nodes with equal labels are connected all the same.
    """
    work = work or Workspace(links.sparkSession)
    both = work.write(links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")).distinct())
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label"))
    while True:
        before = labels
        for _ in range(steps or 2):
            near = both.join(labels.select(F.col("node").alias("other"), F.col("label").alias("seen")), "other").groupBy("node").agg(F.min("seen").alias("seen"))
            labels = labels.join(near, "node").select("node", F.least("label", "seen").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = work.write(labels.join(jump, "label", "left").select("node", F.least("label", "further").alias("label")))
        if steps or not labels.join(before.withColumnRenamed("label", "old"), "node").where("label < old").limit(1).count():
            return labels


def _candidates(lists: DataFrame, sketches: DataFrame, percent: int, hubs: int | None) -> DataFrame:
    """Pairs of sets with different labels in one list that may be similar: with a few of its sets, or all that are left.

    Sketches bound what two sets can have in common.  They are compared block by block, so that pairs they rule
    out never become rows.
    """
    apart = lists.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low < high").select("token", "n")
    lists = lists.join(apart, "token")
    if hubs:
        # A single one is the same in all lists of a cluster, several differ.
        order = Window.partitionBy("token").orderBy(F.xxhash64("set") if hubs == 1 else F.xxhash64("token", "set"))
        some = lists.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= hubs).drop("nth")
    else:  # sets outside the largest connected part of their list
        parts = lists.groupBy("token", "label").agg(F.count("*").alias("members"))
        largest = parts.groupBy("token").agg(F.max_by("label", F.struct("members", "label")).alias("largest"))
        some = lists.join(largest, "token").where("label != largest").drop("largest")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("set"), F.ceil(F.col("n") / BLOCK_SETS))
        values = F.struct("set", "label", "size", "sketch")
        return rows.join(sketches, "set").groupBy("token", block.alias(f"block_{name}")).agg(F.collect_list(values).alias(name))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = x.values, y.values
                number = lambda name: (x.field(name).to_numpy()[:, None], y.field(name).to_numpy()[None])
                (size_x, size_y), (label_x, label_y), (set_x, set_y) = map(number, ("size", "label", "set"))
                least, most = np.minimum(size_x, size_y).astype(np.int64), np.maximum(size_x, size_y).astype(np.int64)
                wanted = (label_x != label_y) & (100 * least >= percent * most)
                for (at_x, words_x), (at_y, words_y) in itertools.product(_by_width(x.field("sketch")), _by_width(y.field("sketch"))):
                    i, j = np.nonzero(wanted[np.ix_(at_x, at_y)])
                    width = min(words_x.shape[1], words_y.shape[1])
                    words_x, words_y, step = _folded(words_x, width), _folded(words_y, width), (1 << 20) // width
                    for k in range(0, len(i), step):
                        a, b = i[k:k + step], j[k:k + step]
                        differ = np.bitwise_count(words_x[a] ^ words_y[b]).sum(1, dtype=np.int64)
                        a, b = at_x[a], at_y[b]
                        near = (100 + percent) * differ <= (100 - percent) * (size_x[a, 0] + size_y[0, b]).astype(np.int64)
                        a, b = set_x[a[near], 0], set_y[0, b[near]]
                        found.append((np.minimum(a, b), np.maximum(a, b)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    pairs = blocks(lists, "x").join(blocks(some, "y"), "token").select("x", "y").mapInArrow(releasing(possible), "a long, b long")
    return pairs.distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` connected by links.

    Two texts link if their sets of ``words``-word shingles have at least ``percent`` % of their union in
    common.  Words are what white space parts, A-Z in lower case; a text of fewer words is one shingle.  Null
    and blank texts have none and no links.  Repeated rows are rows with equal texts.
    """
    spark = docs.sparkSession
    result, work = Workspace(spark), Workspace(spark)
    docs = docs.withColumn(text, F.col(text).cast("string"))
    described = work.write(_describe(docs, text, doc_id, words))
    frequency = _slot_counts(described)
    release_memory()
    own = described.where("range is null").select("doc_id", "size", "key")
    sets = work.write(described.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    buckets = int((own.agg(F.sum("size")).first()[0] or 0) * (1 - percent / 100) / BUCKET_ENTRIES) + 1
    opening = Workspace(spark)
    found = opening.write(_listed(docs, text, words, percent, spark.sparkContext.broadcast(frequency), buckets))

    members = found.where("size < 0").select(F.col("token").alias("group"), F.col("set").alias("member"))
    large = members.groupBy("group").count().where("count > 1")
    lists = work.write(found.where("size > 0").withColumnRenamed("set", "group").join(members, "group").select("token", F.col("member").alias("set"), "size")
                       .union(found.where("size < 0").join(large, F.col("token") == F.col("group"), "left_semi").select("token", "set", -F.col("size"))))
    opening.clear()
    sketches = sets.select(F.col("key").alias("set"), "sketch")
    links = labels = None
    for hubs in (1, HUBS, None):
        step = Workspace(spark)
        labelled = lists.withColumn("label", F.col("set"))
        if labels:
            labelled = step.write(lists.join(labels, F.col("set") == F.col("node"), "left").select(*lists.columns, F.coalesce("label", "set").alias("label")))
        pairs = step.write(_candidates(labelled, sketches, percent, hubs))
        new = work.write(_similar(pairs, sets, docs, text, doc_id, words, percent, step))
        if not links or new.limit(1).count():
            links = links.union(new) if links else new
            labels = work.write(connected(links, 2 if hubs == 1 else None, step))
        step.clear()
    own = own.join(labels, F.col("key") == F.col("node"), "left").select("doc_id", "size", F.coalesce("label", "key").alias("label"))
    least = own.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    found = result.write(own.join(least, "label", "left").select(F.col("doc_id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")))
    work.clear()
    return found


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each component, that of the least ``doc_id``, with all columns of ``docs``.

    Rows with equal ``doc_id`` and text are one document, and one of them stays.  Rows that share a ``doc_id`` but not
    the text are told apart.  A row without ``doc_id`` stays only if no row with one is in its component.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    keyed = docs.withColumn(row, F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(F.col(text).cast("string")).alias("text")))
    found = near_duplicates(keyed, words, percent, text, row)
    others = small_side(found.where(F.col("component_id") != F.col(row)).select(row).distinct())
    kept = keyed.join(others, row, "left_anti")
    repeated = small_side(found.groupBy(row).count().where(F.col("count") > 1).select(row))
    once = kept.join(repeated, row, "left_semi").dropDuplicates([row])
    return kept.join(repeated, row, "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))
