import random
import re

import pytest

from meteolake.llm import ngram_join


def corpus(seed):
    """Made-up texts: near copies at every distance, copies, common phrases and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: rng.choices(["red", "Ünder", "blue", "sea", "sky", "run", "far", "low", "sun", "ice"], k=n)
    base = [prose(rng.randint(3, 60)) for _ in range(12)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Two  words", "a b c d", "a b c d e"]
    for _ in range(220):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["new", "odd", f"w{rng.randint(0, 99)}"])
        texts.append(rng.choice([" ", "\n"]).join(words + (["the", "same", "last", "line"] if rng.random() < 0.3 else [])))
    ids = list(range(1000, 1000 + len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts, strict=True))


def expected(docs, n, percent):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, x in sets.items():
        for j, y in sets.items():
            if i < j and x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((top(i), top(j)))
                component[b] = a
    return {i: (len(x), top(i)) for i, x in sets.items()}


@pytest.mark.parametrize("n,percent,hubs", [(4, 85, 4), (5, 80, 1), (2, 60, 1)])
def test_same_as_all_pairs(spark, monkeypatch, n, percent, hubs):
    monkeypatch.setattr(ngram_join, "HUBS", hubs)
    monkeypatch.setattr(ngram_join, "BUCKET_ENTRIES", 300)
    docs = corpus(n)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, label string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(df, n, percent).collect()}
    assert got == expected(docs, n, percent)


def test_one_of_each_group_stays_with_its_columns(spark):
    text = "a b c d e f g h i j k l m n o p"
    docs = spark.createDataFrame([(3, text, "a"), (2, text.upper(), "b"), (5, "", "c"), (6, None, "d"), (7, "", "e"), (8, "x", "f"), (8, "x", "f")],
                                 "doc_id long, text string, size string")
    got = ngram_join.drop_near_duplicates(docs)
    assert got.schema == docs.schema and sorted(r.doc_id for r in got.collect()) == [2, 5, 6, 7, 8]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 3)], "a long, b long")
    assert {tuple(r) for r in ngram_join.connected(links).collect()} == {(i, 100) for i in range(100, 161)} | {(3, 3), (7, 3)}


def test_no_documents(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
