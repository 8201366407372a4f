"""Versions of facts, report figures run by run, and the source's health, against plain recomputations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meteolake import queries as Q
from meteolake.plans import history, monitoring, reports
from meteolake.plans.loads import refresh_all_runs_df
from meteolake.sources import tables as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(data_root, odd_dir, request):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


def test_figures_after_the_last_run_equal_a_full_recomputation(spark, base):
    changes = Q.report_changes_by_run(spark, base).cache()
    facts = refresh_all_runs_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base), T.weather_responses(spark, base), T.daily_weather(spark, base))
    last = {r.country_code: r for r in changes.groupBy("country_code").agg(F.max_by(F.struct(*changes.columns), "days").alias("r")).select("r.*").collect()}
    whole = history.report_figures(facts).groupBy("country_code").agg(*history.merged_figures()).collect()
    assert last and {r.country_code for r in whole} >= set(last)
    for row in whole:
        if row.country_code in last:
            assert tuple(last[row.country_code])[3:] == tuple(row)[1:]
    runs = {r.run_id: i for i, r in enumerate(T.fetch_runs(spark, base).orderBy("as_of", "started_at", "run_id").collect())}
    before = {}
    for row in sorted(changes.collect(), key=lambda r: runs[r.run_id]):
        assert row.days - row.days_added == before.get(row.country_code, row.days - row.days_added)
        before[row.country_code] = row.days


def test_past_reports_see_only_what_was_known(spark, base):
    facts, responses, countries = T.daily_weather(spark, base), T.weather_responses(spark, base), T.country_dimension(spark, base)
    versions = history.fact_revision_history_df(facts, responses).cache()
    moment = dt.datetime(2024, 6, 1)
    known = history.facts_known_at(versions, moment)
    assert known.count() == known.select("country_code", "obs_date").distinct().count()
    then = history.fact_revision_history_df(facts, responses.where(F.col("loaded_at") <= F.lit(moment))).where("known_to is null")
    assert known.exceptAll(then.select(*known.columns)).count() == then.select(*known.columns).exceptAll(known).count() == 0
    history.publish_past_reports(versions, countries)
    between = "(TIMESTAMP_NTZ '2024-06-01', DATE '2024-01-01', DATE '2024-02-15')"
    for name, report in (("temperature_ranking", reports.temperature_ranking_df), ("precipitation_ranking", reports.precipitation_ranking_df), ("period_summary", reports.period_summary_df)):
        got = spark.sql(f"SELECT * FROM {name}_at{between}").collect()
        assert sorted(map(str, got)) == sorted(map(str, report(known, countries, "2024-01-01", "2024-02-15").collect()))


def test_health_from_summaries_is_within_its_error(spark, base):
    span = 90
    logged = T.weather_responses(spark, base).dropDuplicates(["response_id"]).join(T.fetch_runs(spark, base).select("run_id", "region"), "run_id").select(
        "region", F.to_date("requested_at").alias("day"), "location_code", "http_status", (F.col("loaded_at") - F.col("requested_at")).alias("delay")).collect()
    by_day = defaultdict(list)
    for row in logged:
        by_day[row.region, row.day].append(row)
    got = Q.source_health_rolling(spark, base, span).collect()
    assert {(r.region, r.day) for r in got} == set(by_day) and len(got) == len(by_day)
    for row in got:
        rows = [x for i in range(span) for x in by_day.get((row.region, row.day - dt.timedelta(days=i)), [])]
        codes, delays = len({x.location_code for x in rows} - {None}), sorted(x.delay.total_seconds() for x in rows if x.delay is not None)
        assert (row.requests, row.failed) == (len(rows), sum(x.http_status != 200 for x in rows))
        assert abs(row.approx_locations - codes) <= (1 if codes < 20 else 0.05 * codes)
        for value, q in ((row.p50_delay_s, 0.5), (row.p99_delay_s, 0.99)):
            if not delays:
                assert value is None
                continue
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - value) < 1e-6]
            assert min(abs(r - q * len(delays)) for r in ranks) <= 0.01 * len(delays) + 1
    summaries = monitoring.source_health_daily_df(T.fetch_runs(spark, base), T.weather_responses(spark, base))
    days = [r.day for r in got]
    assert {r.region: r.requests for r in monitoring.source_health_between(summaries, min(days), max(days)).collect()} == {
        region: sum(len(v) for (g, _), v in by_day.items() if g == region) for region, _ in by_day}
