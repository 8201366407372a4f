import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteolake.llm import quality_rules


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_those_of_plain_python(spark):
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40, "é|<\n\né|<\n x y\n"]
    texts += [" ".join(rng.choices(["to", "be", "or", "nöt", "#1", "a\nb"], k=rng.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    got = {r.doc_id: r for r in quality_rules.add_statistics(docs).collect()}
    for i, text in enumerate(texts):
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == statistics(text), text


def test_rules_find_both_kinds_of_bad_rows(spark):
    """Made-up statistics: rows are bad above a limit, or in a corner of two others."""
    rng = random.Random(8)
    rows = [(rng.random(), rng.random(), rng.random()) for _ in range(4000)]
    bad = lambda a, b, c: a > 0.9 or (b < 0.3 and c > 0.7)
    texts = spark.createDataFrame([(*r, bad(*r)) for r in rows] + [(0.5, 0.5, 0.5, None)], "a double, b double, c double, bad boolean")
    rules = quality_rules.learn(texts, F.col("bad"), ["a", "b", "c"])
    new = [(rng.random(), rng.random(), rng.random()) for _ in range(2000)]
    got = spark.createDataFrame(new, "a double, b double, c double").withColumn("kept", quality_rules.accepted(rules)).collect()
    wrong = [r for r in got if r.kept == bad(r.a, r.b, r.c)]
    assert len(wrong) < 0.06 * len(new) and sum(not r.kept for r in wrong) < 0.01 * len(new)
    assert all(str(rule).startswith("reject if ") for rule in rules)


def test_one_kind_of_label_gives_no_rules(spark):
    texts = spark.createDataFrame([(0.1, True)] * 30, "a double, bad boolean")
    assert quality_rules.learn(texts, F.col("bad"), ["a"]) == quality_rules.learn(texts.limit(0), F.col("bad"), ["a"]) == []
    assert texts.where(quality_rules.accepted([])).count() == 30


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    base = f"{data_root}/sf0.1"
    texts = quality_rules.add_statistics(spark.read.parquet(f"{base}/documents.parquet"))
    return texts.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").withColumn("seen", F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0).cache()


def test_accuracy_on_unseen_documents(labelled):
    rules = quality_rules.learn(labelled.where("seen"), F.col("quality") == 0)
    print(*rules, sep="\n")
    good, bad = (labelled.where(f"not seen and quality = {q}").agg(F.avg(quality_rules.accepted(rules).cast("int"))).first()[0] for q in (1, 0))
    print(good, bad)
    assert good > 0.99 and bad < 0.2
