"""Tasks need little memory for a text and hand it back when they end."""

import tracemalloc

import numpy as np
import pyarrow as pa

from meteolake.llm import fingerprints, quality
from meteolake.llm.ngram_join import Shingles

LETTERS = np.random.default_rng(1).choice(np.frombuffer(b"abcdefgh ", np.uint8), 2 << 20).tobytes().decode()


def peak(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scores_and_shingles_take_little_memory():
    texts, values = pa.array([LETTERS]), np.zeros(len(LETTERS))
    fingerprints.release_memory()
    assert peak(lambda: Shingles(texts, 5)) < 35 * len(LETTERS)
    assert peak(lambda: quality._ngrams(texts)) < 22 * len(LETTERS)
    assert peak(lambda: quality._summarise(np.array([0, len(LETTERS)]), values, values)) < 28 * len(LETTERS)


def test_a_task_that_has_ended_holds_nothing():
    def task(batches):
        for batch in batches:
            sets = Shingles(batch.column(0), 5)
            yield pa.RecordBatch.from_arrays([pa.array(sets.size)], ["size"])

    batch = pa.RecordBatch.from_arrays([pa.array([LETTERS])], ["text"])
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in fingerprints.releasing(task)(iter([batch]))) == 1
        assert tracemalloc.get_traced_memory()[0] < len(LETTERS)
    finally:
        tracemalloc.stop()
