"""What large inputs must not do: move day rows twice, or send unfolded records through the driver.  All payloads are made up."""

from __future__ import annotations

import json
from datetime import date, datetime

import pandas as pd

from meteolake.plans.catalogue import catalogue_snapshot_diff_df
from meteolake.plans.payloads import payload_daily_rows_df
from meteolake.plans.revisions import gap_fill_interpolation_df, value_revisions_df
from meteolake.schemas import CATALOGUE_SNAPSHOTS, DAILY_MEASURES, WEATHER_RESPONSES


def response(number: int, times: list[str], values: list) -> tuple:
    payload = json.dumps({"daily": {"time": times, **{m: values for m in DAILY_MEASURES}}})
    at = datetime(2024, 2, number)
    return (number, 1, "AAA", 0.0, 0.0, date(2024, 1, 1), date(2024, 1, 3), at, at, 200, 1, None, payload)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revisions_leave_repeated_dates_in_the_payload(spark):
    """The second value of a date in one payload is no version, nor is a logged copy; no shuffle by response is needed."""
    rows = [response(1, ["2024-01-01", "2024-01-01", "2024-01-02"], [1.0, 9.0, 2.0]), response(2, ["2024-01-01", "2024-01-02"], [1.0, 3.0])]
    found = value_revisions_df(spark.createDataFrame(rows + rows[:1], WEATHER_RESPONSES))
    assert [(r.obs_date, r.versions, r.max_temp_change_c) for r in found.collect()] == [(date(2024, 1, 2), 2, 1.0)]
    assert "response_id" not in "".join(line for line in plan(found).splitlines() if "Aggregate" in line)


def test_first_days_keep_their_position(spark):
    days = payload_daily_rows_df(spark.createDataFrame([response(1, ["2024-01-02", "2024-01-02", "x", "2024-01-01"], [1.0, 2.0, 3.0, 4.0])], WEATHER_RESPONSES), repeats=False)
    assert sorted((r.position, r.max_temp_c) for r in days.collect()) == [(0, 1.0), (3, 4.0)]


def test_gaps_are_filled_in_one_window(spark):
    """Frames that reach to the end of a response would be read again for every day."""
    filled = gap_fill_interpolation_df(spark.createDataFrame([response(1, [f"2024-01-0{i}" for i in range(1, 7)], [None, 1.0, None, None, 4.0, None])], WEATHER_RESPONSES))
    assert [r.max_temp_c for r in filled.orderBy("position").collect()] == [None, 1.0, 2.0, 3.0, 4.0, None]
    assert "unboundedfollowing" not in plan(filled)


def test_snapshots_are_compared_without_a_join_of_their_records(spark):
    record = lambda code, name: {"cca3": code, "name": {"common": name}}
    payloads = [[record("A", "a"), record("B", "b")], [record("B", "c"), record("C", None)], [record("B", "c"), record("C", None)]]
    snapshots = spark.createDataFrame([(i, i, "x", datetime(2024, 1, i), 200, json.dumps(p)) for i, p in enumerate(payloads, 1)], CATALOGUE_SNAPSHOTS)
    found = catalogue_snapshot_diff_df(snapshots)
    assert sorted(tuple(r) for r in found.collect()) == [(2, "A", 1, "removed"), (2, "B", 1, "changed"), (2, "C", 1, "added")]
    assert "BroadcastExchange" not in plan(found)
