import re

import pytest

from meteolake.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(doc), len(hit), found


@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_same_words_as_a_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    items = [("a", "one two three four five six seven"), ("b", "ONE! zwei"), ("c", "größe"), ("d", ""), ("e", None), ("f", "... !"),
             ("g", "three four five six nine ten"), ("a", "ten eleven twelve thirteen")]
    texts = ["zero one two three four five, six seven eight", "three four five six nine", "x one zwei one ZWEI größe.", "", None, "größer",
             "one two three one two three four", "ten eleven twelve thirteen " * 3000, "one two", "!?"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*texts, *texts])], "doc_id long, text string, matches string")
    got = decontaminate.find_matches(docs, spark.createDataFrame(items, "item_id string, text string"), window=4).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        assert (r.found.n_words, r.found.n_hit, {m.item_id for m in r.found.matches}) == expected(r.text, items, 4)


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "x a b c d e f y")], "doc_id long, text string")
    row = decontaminate.find_matches(docs, spark.createDataFrame([(7, "a b c d e f g")], "item_id long, text string"), window=3).first()
    assert [tuple(m) for m in row.found.matches] == [("7", 1, 6)]


def test_dropping_keeps_columns_and_an_empty_benchmark_drops_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (2, "a b", 6)], "doc_id long, text string, found int")
    assert decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, "a b c")], "item_id long, text string")).collect() == [docs.collect()[1]]
    assert decontaminate.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 2
