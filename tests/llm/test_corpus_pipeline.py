"""Each stage of the corpus pipeline on made-up documents, odd rows and empty tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_spans string, quality string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "se", "ti") for b in ("da", "fen", "gor", "hul", "jam", "kos", "lin", "mep")]


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


SHARED, EXAM = prose("shared", 60), prose("exam", 12)
ODD = [(900, None), (901, ""), (None, prose("no id")), (902, "� one � two"), (903, "three words only"), (904, "long " * 60_000)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Labels that trust the first 150 documents, and a benchmark with one question."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.range(150).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", EXAM), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or ""), "mine", "mine") for i, text in rows], SCHEMA)


def applied(spark, stage, rows, base):
    """What a stage keeps; columns and their values must survive."""
    kept = stage(spark, table(spark, rows), base)
    assert kept.columns == table(spark, []).columns
    found = kept.collect()
    assert all((r.lang, r.source, r.n_spans, r.quality) == ("en", "web", "mine", "mine") for r in found)
    return sorted(((r.doc_id, r.text) for r in found), key=str)


def test_quality_drops_junk_and_keeps_prose(spark, base):
    good = [(i, prose(i)) for i in range(200)]
    junk = [(i, "".join(random.Random(i).choices("QXZ!|#9", k=400))) for i in range(300, 310)]
    kept = applied(spark, corpus_pipeline.keep_good_text, good + [good[3]] + junk + ODD[:3], base)
    ids = [i for i, _ in kept]
    assert not set(ids) & {i for i, _ in junk}
    assert len(set(ids) & {i for i, _ in good}) >= 198 and ids.count(3) == 2 and None in ids


def test_one_of_each_group_of_near_duplicates_stays(spark, base):
    text = prose("copied", 200)
    groups = [(1, text), (2, text), (3, text + " end"), (4, "start " + text), (5, prose("other")), (5, prose("same id, other text"))]
    kept = applied(spark, corpus_pipeline.keep_one_of_near_duplicates, groups + ODD, base)
    assert kept == sorted([groups[0], groups[4], groups[5], *ODD], key=str)


def test_later_copies_of_a_passage_are_cut(spark, base):
    rows = [(1, f"{prose('a')} {SHARED}"), (2, f"{prose('b')} {SHARED} {prose('c')}"), (3, prose("d"))]
    kept = dict(applied(spark, corpus_pipeline.cut_repeated_passages, rows + ODD[:5], base))
    assert kept[1] == rows[0][1] and kept[3] == rows[2][1] and kept[902] == ODD[3][1]
    assert kept[2].startswith(prose("b")[:-1]) and kept[2].endswith(prose("c")[1:]) and SHARED[5:-5] not in kept[2]
    assert len(kept) == 8


def test_documents_with_benchmark_passages_go(spark, base):
    rows = [(1, f"{prose('a')} {EXAM.upper()} {prose('b')}"), (2, prose("c")), (3, " ".join(EXAM.split()[:9]))]
    kept = applied(spark, corpus_pipeline.drop_benchmark_passages, rows + ODD, base)
    assert kept == sorted([rows[1], rows[2], *ODD], key=str)


def test_token_ids_decode_to_the_texts(spark, base):
    tokens = corpus_pipeline.tokenize(spark, table(spark, [(1, prose("a")), (1, prose("a")), *ODD]), base).collect()
    assert len(tokens) == 8 and all(r.decodes for r in tokens)
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens for r in tokens)
    assert {r.doc_id for r in tokens if r.n_tokens == 0} == {900, 901}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_empty_tables(spark, tmp_path, base, stage):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert stage(spark, table(spark, []), str(tmp_path)).count() == 0
