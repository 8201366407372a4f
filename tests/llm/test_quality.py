import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meteolake.llm import quality

SCHEMA = "doc_id long, text string, lang string, threshold string"


def prose(rng, n, parts=("the", "sea", "is", "low", "and", "red", "sun", "far")):
    return " ".join(rng.choices(parts, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: plain words in two languages, junk, and odd rows."""
    rng = random.Random(2)
    good = [(i, prose(rng, rng.randint(5, 60)), "en") for i in range(400)] + [(i, prose(rng, 40, ("süß", "und", "rot", "weit")), "de") for i in range(400, 700)]
    junk = [(i, "".join(rng.choices("QXZ!|#9", k=200)), "en") for i in range(1000, 1060)]
    return [(*r, "x") for r in good + junk + [(2000, None, "en"), (2001, "", None), (2002, prose(rng, 30), None), (2003, prose(rng, 30), "fr"), (0, good[0][1], "en")]]


@pytest.mark.parametrize("held", [quality.HELD_NGRAMS, 0])
def test_junk_fails_and_unlabelled_good_text_passes(spark, monkeypatch, docs, held):
    monkeypatch.setattr(quality, "HELD_NGRAMS", held)
    df = spark.createDataFrame(docs, SCHEMA)
    got = quality.score_quality(df, df.where("doc_id % 2 = 0 and doc_id < 700").select("doc_id"), "_q").collect()
    assert len(got) == len(docs)
    passes = {r.doc_id: r._q.passes for r in got}
    assert not any(passes[i] for i in (*range(1000, 1060), 2000, 2001)) and passes[2002] and passes[2003]
    assert sum(passes[i] for i in range(1, 700, 2)) >= 0.97 * 350


def test_probabilities_of_the_next_byte_add_up_to_one(spark, docs):
    model = quality._Tables(quality.train(spark.createDataFrame(docs[:300], SCHEMA)).toArrow())
    for context in (b"the ", b"he s", b"\0\0\0\0", b"zzzz"):
        code = int.from_bytes(context, "big") << 8
        assert math.isclose(np.exp(model.log_probability(code + np.arange(256))).sum(), 1, abs_tol=0.01)


def test_without_trusted_text_everything_with_text_passes(spark, docs):
    df = spark.createDataFrame(docs[-5:], SCHEMA)
    got = quality.score_quality(df, df.select("doc_id").limit(0)).collect()
    assert {r.doc_id for r in got if r.quality["passes"]} == {2002, 2003, 0}
    assert quality.score_quality(df.limit(0), df.select("doc_id")).count() == 0


def test_a_language_with_few_trusted_texts_keeps_its_clean_texts(spark, docs):
    """Made-up texts: one language has ten trusted ones among those of another."""
    rng = random.Random(3)
    few = [(i, prose(rng, rng.randint(10, 60), ("mare", "sole", "rosso", "vento", "lento")), "it", "x") for i in range(3000, 3300)]
    df = spark.createDataFrame(docs[:400] + few, SCHEMA)
    got = quality.score_quality(df, df.where("doc_id < 400 or doc_id between 3000 and 3009").select("doc_id")).where("lang = 'it'").collect()
    assert sum(r.quality["passes"] for r in got) >= 0.98 * len(few)


@pytest.mark.parametrize("held", [quality.HELD_NGRAMS, 0])
def test_a_few_toxic_words_in_a_long_text_fail_it(spark, monkeypatch, docs, held):
    """Made-up texts: an insult in every hundred plain words, some of them labelled."""
    monkeypatch.setattr(quality, "HELD_NGRAMS", held)
    rng = random.Random(4)
    toxic = [(i, f"{prose(rng, 50)} you pathetic clown {prose(rng, 50)}", "en", "x") for i in range(4000, 4060)]
    df = spark.createDataFrame(docs[:400] + toxic, SCHEMA)
    got = quality.score_quality(df, df.where("doc_id < 300").select("doc_id"), toxic=df.where("doc_id between 4000 and 4029").select("doc_id"))
    passes = {r.doc_id: r.quality["passes"] for r in got.collect()}
    assert not any(passes[i] for i in range(4030, 4060)) and sum(passes[i] for i in range(300, 400)) >= 97


def kneser_ney(texts: list[bytes]):
    """The model in plain Python: the log probability of the last byte of ``ngram`` after the others."""
    order, tops = quality.ORDER, Counter()
    for text in texts:
        padded = bytes(order - 1) + text
        tops.update(padded[i:i + order] for i in range(len(text)))
    counts = {order: tops}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts, followers = {}, {}
    for n, own in counts.items():
        times = Counter(own.values())
        y = times[1] / (times[1] + 2 * times[2]) if times[1] else 0.5
        discounts[n] = [min(max(i - (i + 1) * y * times[i + 1] / times[i], 0.05), i - 0.05) if times[i] and times[i + 1] else 0.5 * i for i in (1, 2, 3)]
        followers[n] = defaultdict(list)
        for gram, count in own.items():
            followers[n][gram[:-1]].append(count)
    discount = lambda n, count: discounts[n][min(count, 3) - 1]

    def probability(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        n, shorter = len(gram), probability(gram[1:])
        known = followers[n].get(gram[:-1])
        if not known:
            return shorter
        count = counts[n][gram]
        share = count - discount(n, count) if count else 0
        return (share + sum(discount(n, c) for c in known) * shorter) / sum(known)

    return lambda gram: math.log(probability(gram))


@pytest.mark.parametrize("held", [True, False])
def test_scores_equal_those_of_a_plain_model(spark, docs, held):
    texts = [t for _, t, *_ in docs[:60]]
    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    probability = kneser_ney([t.encode() for t in texts])
    unseen = [t for _, t, *_ in docs[60:90]] + ["süß?", "Q", "the the"]
    tables = (quality.hold(model),) * 2 if held else (None, None)
    got = quality.add_scores(spark.createDataFrame([(t,) for t in unseen], "text string"), model, model, tables).collect()
    for row in got:
        padded = bytes(quality.ORDER - 1) + row.text.encode()
        want = -sum(probability(padded[i:i + quality.ORDER]) for i in range(len(row.text.encode())))
        assert math.isclose(row["_surprise"], want / len(row.text.encode()), rel_tol=1e-5)
