import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meteolake.llm import fingerprints, repeats
from meteolake.llm.factor_dedup import remove_repeated_words
from meteolake.llm.suffix_dedup import dedup_texts, remove_repeated_bytes


def corpus(seed):
    """Made-up texts with shared passages, near copies, runs of one letter and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(n))
    shared = [prose(12) for _ in range(4)]
    texts = [None, "", "a" * 150, "a" * 70, "x " * 80, " \n", prose(3), "é" * 60]
    for _ in range(60):
        texts.append(" ".join(rng.choice([prose(rng.randint(1, 9)), rng.choice(shared), "a " * rng.randint(1, 40)]) for _ in range(rng.randint(1, 5))))
    for _ in range(40):
        words = rng.choice(texts[8:]).split()
        words[rng.randrange(len(words))] = "edit"
        texts.append(rng.choice([" ", "\n"]).join(words))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts, strict=True))


def expected(sequences, length, keep_first):
    windows = [[tuple(s[i:i + length]) for i in range(len(s) - length + 1)] for s in sequences]
    counts, seen, result = Counter(w for ws in windows for w in ws), set(), []
    for s, ws in zip(sequences, windows, strict=True):
        gone = [False] * len(s)
        for i, w in enumerate(ws):
            if (w in seen) if keep_first else counts[w] > 1:
                gone[i:i + length] = [True] * length
            seen.add(w)
        result.append(gone)
    return result


@pytest.mark.parametrize("chunk", [300, 1 << 20])
@pytest.mark.parametrize("keep_first,length", [(True, 20), (False, 6)])
def test_same_as_looking_at_every_window(spark, monkeypatch, chunk, keep_first, length):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    docs = corpus(length)
    df = spark.createDataFrame([(i, t, f"s{i}") for i, t in docs], "doc_id long, text string, n_spans string").repartition(3)
    got = {r.doc_id: r for r in (remove_repeated_bytes if keep_first else remove_repeated_words)(df, length).collect()}
    split = (lambda t: [bytes([b]) for b in (t or "").encode()]) if keep_first else (lambda t: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")])
    docs.sort()
    units = [split(t) for _, t in docs]
    for (i, _), own, gone in zip(docs, units, expected(units, length, keep_first), strict=True):
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = (b"" if keep_first else b" ").join(u for u, g in zip(own, gone, strict=True) if not g)
        assert (got[i].n_units, got[i].n_removed, got[i].n_spans, bytes(got[i].text)) == (len(own), sum(gone), spans, left), i


def test_repeated_rows_keep_one_copy_and_columns_stay(spark):
    text = "The quick brown fox jumps over the lazy dog."
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, text + " é", None)], "doc_id long, text string, source string")
    got = dedup_texts(docs, 20)
    assert got.schema == docs.schema
    assert sorted(r.text for r in got.collect()) == ["", "", " é", text]


def test_no_documents(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_columns_and_characters_of_texts_without_repeats_survive(spark):
    from meteolake.llm.suffix_dedup import dedup_texts
    long = "made up for this test, " * 3 + "long enough to be found again"
    rows = [(1, "a \ufffd b", "mine"), (2, long, None), (3, f"{long}!", "x"), (4, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans string")
    got = {r.doc_id: (r.text, r.n_spans) for r in dedup_texts(docs, 60).collect()}
    assert got[1] == ("a \ufffd b", "mine") and got[2] == (long, None) and got[3] == ("!", "x") and got[4][1] == "y"


def test_finding_the_groups_of_a_block_takes_little_memory():
    letters = np.random.default_rng(1).integers(97, 123, 2 << 20, np.uint8).tobytes().decode()
    units = repeats.Bytes(pa.array([letters]))
    repeats.Groups(units, 200)
    tracemalloc.start()
    repeats.Groups(units, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 35 * len(letters)


def test_groups_do_not_depend_on_how_many_windows_are_taken_at_a_time(monkeypatch):
    units = repeats.Bytes(pa.array([text for _, text in corpus(3)]))
    whole = repeats.Groups(units, 20)
    monkeypatch.setattr(repeats, "WINDOWS_AT_A_TIME", 7)
    parts = repeats.Groups(units, 20)
    for name in ("first", "last", "key", "value", "entry", "is_first", "count"):
        assert np.array_equal(getattr(whole, name), getattr(parts, name)), name
