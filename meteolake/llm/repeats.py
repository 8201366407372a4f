"""Windows of a corpus that occur more than once, found without moving or sorting every window.

A window is ``length`` consecutive units (bytes or words) of one text.  It is led by its least ``digit``:
of the runs of ``length // 3`` units inside, the one with the least fingerprint, the first of equals.
Consecutive windows with the same leader form a group, some 35 bytes long.  Groups are compared in passes,
each on a longer part of the text, and only what stays undecided goes on:

1. by leader: a leader that occurs once rules out all its windows;
2. by the whole text of the group: equal groups have equal windows;
3. groups with the same leader and different text: window by window.

Texts are kept in blocks.  A block sends one entry per distinct key and pass, so a passage that many
texts share costs a row per block at most, and gets back whether the key also occurs elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meteolake.llm.fingerprints import BETWEEN_SPACES, CHUNK_BYTES, RangeHash, Words, byte_hash, chunks, flat_bytes, mix, release_memory
from meteolake.session import checkpoint_dir

#: Blocks whose entries one task compares.
BLOCKS_PER_BUCKET = 12
#: Blocks that one task reads with the answers to them; they reach its worker process together.
BLOCKS_PER_TASK = 4
#: Windows whose leaders are found at a time.
WINDOWS_AT_A_TIME = 1 << 18
ENTRIES = "bucket int, block long, docs array<long>, keys array<long>, values array<long>"
ANSWERS = "block long, bucket int, answers binary"
#: An answer's bits: an equal entry comes earlier; there is an equal entry; entries of this key differ.
EARLIER, ELSEWHERE, MIXED = 1, 2, 4


class Bytes:
    """Texts as bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flat_bytes(texts)
        self.ranges = byte_hash(self.data)

    def kept(self, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of the texts, and its offsets."""
        return self.data[~removed], np.concatenate([[0], np.cumsum(~removed)])[self.offsets]


class SpacedWords:
    """Texts as words between white space; what is left is joined by single spaces."""

    def __init__(self, texts: pa.Array):
        data, self.ends = flat_bytes(texts)
        self.words = Words(data, self.ends, BETWEEN_SPACES)
        self.offsets, self.ranges = self.words.offsets, RangeHash(self.words.hash)

    def kept(self, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = np.flatnonzero(~removed)
        text = np.searchsorted(self.offsets, rest, "right") - 1
        goes_on = np.zeros(len(rest), bool)
        goes_on[:-1] = text[1:] == text[:-1]
        data = np.append(self.words.data, np.uint8(0))
        data[self.words.end[rest[goes_on]]] = 32
        edges = np.zeros(len(data) + 1, np.int32)
        edges[self.words.start[rest]] = 1
        np.add.at(edges, self.words.end[rest] + goes_on, -1)
        inside = np.cumsum(edges[:-1]) > 0
        return data[inside], np.concatenate([[0], np.cumsum(inside)])[self.ends]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """In order of first occurrence: places of the distinct keys; each key's number; whether it is a first; how often it occurs."""
    _, first, number, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return first[order], rank[number], is_first, count[number]


class Groups:
    """The groups of windows of one block and what is known about them."""

    def __init__(self, units: Bytes | SpacedWords, length: int):
        self.units, self.length, self.size = units, length, int(units.offsets[-1])
        sizes = np.maximum(np.diff(units.offsets) - length + 1, 0)
        start = np.repeat(units.offsets[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        if not len(start):
            self.first = self.last = self.entry = np.zeros(0, np.int64)
            self.key = self.value = np.zeros(0, np.uint64)
            self.is_first, self.count = np.zeros(0, bool), np.zeros(0, np.int64)
            return
        self.first, self.last, key = self._led(start)
        span = units.ranges(self.first, self.last + length) | np.uint64(1)
        _, _, self.is_first, self.count = _distinct(mix(key) + span)
        self.entry, self.number, _, _ = _distinct(key)
        spans = np.bincount(self.number, self.is_first)
        self.key, self.value = key[self.entry], np.where(spans == 1, span[self.entry], np.uint64(0))

    def _led(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last window of each group, and its leader's fingerprint."""
        size, before, opens, keys = self.length // 3, None, [], []
        for done in range(0, len(start), WINDOWS_AT_A_TIME):
            part = start[done:done + WINDOWS_AT_A_TIME]
            low = part[0]
            digits = self.units.ranges.windows(size, low, part[-1] + self.length)
            places = np.arange(low, low + len(digits), dtype=np.uint64)
            leader = _least((digits >> np.uint64(32) << np.uint64(32)) | places, self.length - size + 1)[part - low]
            new = np.flatnonzero(np.append(leader[0] != before, leader[1:] != leader[:-1]))
            opens.append(done + new)
            keys.append(digits[(leader[new] & np.uint64(0xFFFFFFFF)).astype(np.int64) - low])
            before = leader[-1]
        opens = np.concatenate(opens)
        return start[opens], start[np.append(opens[1:], len(start)) - 1], np.concatenate(keys)

    def doc_of(self, start: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.units.offsets, start, "right") - 1

    def settle(self, answers: np.ndarray) -> None:
        """Take the answers to the leaders' entries; collect the windows that stay undecided."""
        self.answer = answers[self.number] if len(self.first) else np.zeros(0, np.uint8)
        undecided = np.flatnonzero((self.answer & MIXED > 0) & (self.answer & EARLIER == 0) & self.is_first)
        sizes = self.last[undecided] - self.first[undecided] + 1
        self.windows = np.repeat(self.first[undecided] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys = self.units.ranges(self.windows, self.windows + self.length)
        self.window_entry, self.window_number, self.window_first, self.window_count = _distinct(keys)
        self.window_key = keys[self.window_entry]

    def removed(self, answers: np.ndarray, keep_first: bool) -> np.ndarray:
        """Which units repeated windows cover; with ``keep_first`` each window's first occurrence stays."""
        def gone(answer, is_first, count):
            return ~is_first | (answer & EARLIER > 0) if keep_first else (count > 1) | (answer & ELSEWHERE > 0)

        edges = np.zeros(self.size + 1, np.int64)
        groups = gone(self.answer, self.is_first, self.count)
        windows = self.windows[gone(answers[self.window_number], self.window_first, self.window_count)] if len(self.windows) else self.windows
        for start, end in ((self.first[groups], self.last[groups] + self.length), (windows, windows + self.length)):
            edges += np.bincount(start, minlength=len(edges)) - np.bincount(end, minlength=len(edges))
        return np.cumsum(edges[:-1]) > 0


def _entries(block: int, docs: np.ndarray, keys: np.ndarray, values: np.ndarray, buckets: int) -> Iterator[tuple]:
    for bucket, rows in _by_bucket(keys, buckets):
        yield bucket, block, docs[rows], keys[rows].view(np.int64), values[rows].view(np.int64)


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(rows):
            yield int(bucket[rows[0]]), rows


def _collected(keys: np.ndarray, buckets: int, answers: dict[int, np.ndarray]) -> np.ndarray:
    found = np.zeros(len(keys), np.uint8)
    for bucket, rows in _by_bucket(keys, buckets):
        found[rows] = answers[bucket]
    return found


def _compare(key: tuple, entries: pa.Table) -> pa.Table:
    """Answer all entries of one bucket."""
    entries = entries.sort_by("block").combine_chunks()
    flat = lambda name: entries[name].combine_chunks().flatten().to_numpy()
    docs, keys, values = flat("docs"), flat("keys"), flat("values")
    order = np.lexsort((docs, values, keys))
    keys, values = keys[order], values[order]
    same_key = keys[1:] == keys[:-1]
    same = same_key & (values[1:] == values[:-1]) & (values[1:] != 0)
    first = np.flatnonzero(np.append(True, ~same_key))
    last = np.append(first[1:], len(keys)) - 1
    mixed = np.repeat((values[first] != values[last]) | (values[first] == 0), last - first + 1)
    found = (mixed * MIXED).astype(np.uint8)
    found[1:][same] |= EARLIER | ELSEWHERE
    found[:-1][same] |= ELSEWHERE
    answers = np.empty_like(found)
    answers[order] = found
    ends = np.cumsum(entries["keys"].combine_chunks().value_lengths().to_numpy()).tolist()
    parts = [answers[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    return pa.table({"block": entries["block"], "bucket": entries["bucket"], "answers": pa.array(parts, pa.binary())})


def _text_blocks(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Write the texts in compressed blocks, by ``doc_id`` within a block, with the rows' other columns."""
    kept = T.StructType([f for f in docs.schema if f.name != text])
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(kept)), T.StructField("docs", T.ArrayType(T.LongType())),
                           T.StructField("texts", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(chunks(batches, text, CHUNK_BYTES)):
            batch = batch.take(pa.compute.sort_indices(batch.column(doc_id), null_placement="at_start"))
            rows = pa.StructArray.from_arrays([batch.column(f.name) for f in kept], fields=list(arrow.field("rows").type.value_type))
            texts = pa.BufferOutputStream()
            with pa.ipc.new_stream(texts, pa.schema([("text", pa.string())]), options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(pa.RecordBatch.from_arrays([batch.column(text)], ["text"]))
            whole = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values).cast(kind)
            ids = pa.compute.fill_null(batch.column(doc_id).cast(pa.int64()), np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays([
                pa.array([first + number]), whole(rows, arrow.field("rows").type), whole(ids, arrow.field("docs").type),
                pa.array([texts.getvalue().to_pybytes()], pa.binary())], schema=arrow)

    checkpoint_dir(docs.sparkSession)
    return docs.mapInArrow(blocks, schema).checkpoint()


def remove_repeats(docs: DataFrame, units: Callable[[pa.Array], Bytes | SpacedWords], length: int, keep_first: bool,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``text`` replaced by what is left of it (binary), and ``n_units``, ``n_removed`` and ``n_spans``.

    Those columns replace columns of the same names.  Of equal windows the first is that of the smallest
    ``doc_id``, then of the earliest start; rows that repeat a ``doc_id`` come in any order.
    """
    docs = docs.drop("n_units", "n_removed", "n_spans").withColumn(text, F.col(text).cast("string"))
    blocks = _text_blocks(docs, text, doc_id)
    n_blocks = blocks.count()
    buckets, tasks = (-(-n_blocks // n) or 1 for n in (BLOCKS_PER_BUCKET, BLOCKS_PER_TASK))
    entry_type, result = to_arrow_schema(T.StructType.fromDDL(ENTRIES)), docs.drop(text).schema
    for name, kind in ((text, T.BinaryType()), ("n_units", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType())):
        result = result.add(name, kind)
    result_type = to_arrow_schema(result)

    def each_block(use: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Open one block at a time; nothing of it is left when the next is opened."""
        def groups(texts: pa.Buffer) -> Groups:
            opened = pa.ipc.open_stream(texts).read_all()["text"].combine_chunks()
            return Groups(units(opened if isinstance(opened, pa.Array) else pa.concat_arrays(opened.chunks)), length)

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    value = lambda name: batch.column(name)[i]
                    answers = [{x["bucket"]: np.frombuffer(x["answers"], np.uint8) for x in value(name).as_py() or []} for name in ("one", "two") if name in batch.schema.names]
                    yield from use(value("block").as_py(), value("docs").values.to_numpy(), value("rows").values if "rows" in batch.schema.names else None,
                                   groups(value("texts").as_buffer()), *answers)
                    release_memory()
        return blocks

    def packed(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        if rows := list(found):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), entry_type, strict=True)], schema=entry_type)

    def by_leader(block: int, ids: np.ndarray, _, groups: Groups) -> Iterator[pa.RecordBatch]:
        yield from packed(_entries(block, ids[groups.doc_of(groups.first[groups.entry])], groups.key, groups.value, buckets))

    def by_window(block: int, ids: np.ndarray, _, groups: Groups, one: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        groups.settle(_collected(groups.key, buckets, one))
        starts = groups.windows[groups.window_entry]
        yield from packed(_entries(block, ids[groups.doc_of(starts)], groups.window_key, np.ones(len(starts), np.uint64), buckets))

    def rest(_, ids: np.ndarray, rows: pa.StructArray, groups: Groups, one: dict[int, np.ndarray], two: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        groups.settle(_collected(groups.key, buckets, one))
        removed = groups.removed(_collected(groups.window_key, buckets, two), keep_first)
        offsets = groups.units.offsets
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(removed))]
        opens[inner] = removed[inner]
        count = lambda flags: pa.array(np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]))
        data, ends = groups.units.kept(removed)
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        yield pa.RecordBatch.from_arrays([*rows.flatten(), left.cast(pa.binary()), pa.array(np.diff(offsets)), count(removed), count(opens)], schema=result_type)

    def answered(entries: DataFrame, name: str) -> DataFrame:
        answers = entries.groupBy("bucket").applyInArrow(_compare, ANSWERS)
        return answers.repartition(tasks, "block").groupBy("block").agg(F.collect_list(F.struct("bucket", "answers")).alias(name))

    # Both uses have the same columns, so Spark moves the texts once.
    dealt = blocks.repartition(tasks, "block")
    one = answered(blocks.select("block", "docs", "texts").mapInArrow(each_block(by_leader), ENTRIES), "one").checkpoint()
    two = answered(dealt.join(one, "block", "left").mapInArrow(each_block(by_window), ENTRIES), "two")
    return dealt.join(one, "block", "left").join(two, "block", "left").mapInArrow(each_block(rest), result)
