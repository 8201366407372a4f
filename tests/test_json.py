"""Which texts count as JSON, and documents of any depth.  All texts are made up for the test."""

from __future__ import annotations

import json

import pytest

from meteolake.functions import json as J
from meteolake.plans.audit import payload_field_profile_df
from meteolake.schemas import CATALOGUE_SNAPSHOTS, WEATHER_RESPONSES

VALID = ['{"a": 1}', ' [1, 2] ', '"x"', "null", "0.5e3", '{"a": 1, "a": 2}', '{"a": "]"}', "[]", "{}", '"end of the document"']
INVALID = ['{"a": 1} x', "1 2", "1, 2", "", " ", '{"a": ', "[1]]", '{"a":1}] [', "{'a': 1}", "nope", "[1,]", "1],[2", None]


def test_exactly_whole_json_texts_parse(spark):
    got = spark.createDataFrame([(t,) for t in VALID + INVALID], "text string").select("text", J.parse("text").isNotNull().alias("ok")).collect()
    assert {r.text: r.ok for r in got} == {**dict.fromkeys(VALID, True), **dict.fromkeys(INVALID, False)}


def test_the_last_of_repeated_names_counts(spark):
    row = spark.createDataFrame([('{"a": 1, "a": {"b": 2}}',)], "text string").select(J.get(J.parse("text"), "$.a.b", "int")).first()
    assert row[0] == 2


@pytest.mark.parametrize("depth", [3, 30])
def test_profile_of_a_deep_document(spark, depth):
    text = '[{"A": ' * depth + 'null, "]": "[["' + "}]" * depth
    assert json.loads(text)
    snapshots = spark.createDataFrame([(1, 1, "x", None, 200, text)] * 2 + [(2, 1, "x", None, 500, "[]")], CATALOGUE_SNAPSHOTS)
    got = {(r.path, r.json_type): (r.documents, r.occurrences) for r in payload_field_profile_df(snapshots, spark.createDataFrame([], WEATHER_RESPONSES)).collect()}
    want = {("$" + "[].A" * i + tail, kind): (1, 1) for i in range(depth) for tail, kind in (("", "array"), ("[]", "object"))}
    assert got == want | {("$" + "[].A" * depth, "null"): (1, 1), ("$" + "[].A" * (depth - 1) + "[].]", "string"): (1, 1)}


def test_profile_shuffles_one_row_for_each_document(spark):
    """Documents of 3,003 values each, made up for the test, and a number too long for Python's own whole numbers."""
    text = '{"a b": [' + ", ".join(["1, null, true"] * 1000) + '], "c": ' + "9" * 5000 + "}"
    snapshots = spark.createDataFrame([(i, 1, "x", None, 200, text) for i in (1, 2, 2, 3)], CATALOGUE_SNAPSHOTS)
    profile = payload_field_profile_df(snapshots, spark.createDataFrame([], WEATHER_RESPONSES))
    assert {(r.path, r.json_type): (r.documents, r.occurrences) for r in profile.collect()} == {
        ("$", "object"): (3, 3), ("$.a b", "array"): (3, 3), ("$.a b[]", "number"): (3, 3000), ("$.a b[]", "null"): (3, 3000),
        ("$.a b[]", "boolean"): (3, 3000), ("$.c", "number"): (3, 3)}
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate [document") < plan.index("BatchEvalPython"), plan
