"""The refresh pipeline on the two-run scenario, and its rerun behaviour."""

from __future__ import annotations

import datetime as dt
import json
from tests import golden


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_pure_plans_agree_with_the_pipeline(spark, scratch):
    from meteolake import queries as Q
    base = f"{scratch}/tables"
    golden.write_tables(spark, base)
    counts = Q.weather_refresh_run(spark, base, run_id=1).first().asDict()
    assert counts == {"run_id": 1, "catalogue_ok": True, "countries_received": 9, "requested": 6, "failed": 1,
                      "staged": 5, "candidate_rows": 6, "inserted_rows": 6, "rejected": 2}
    assert Q.fact_load_run(spark, base, run_id=1).count() == 6
    # The stored dimension is empty here; run 2 upserts its one-country snapshot.
    assert [tuple(r)[:3] for r in Q.dimension_load_run(spark, base, run_id=2).collect()] == [("AAA", "Alba", "Newalpha")]
    assert [tuple(r) for r in Q.reports_after_refresh(spark, base, run_id=1).collect()] == [
        ("Alpha", "Alba", 4.67), ("Beta", "Borea", -4.5)]
    staged = {r.location_code: r.run_id for r in Q.catalogue_extract_run(spark, base, run_id=2).collect()}
    assert staged == {"AAA": 2, "BBB": 1, "GGG": 1, "HHH": 1, "TUNDMATU": 1}
    stale = {r.location_code for r in Q.stale_staged_payloads(spark, base, run_id=2).collect()}
    assert stale == {"BBB", "GGG", "HHH", "TUNDMATU"}
    reqs = Q.weather_requests(spark, base, run_id=1)
    assert sorted(r.request_key for r in reqs.collect()) == ["AAA", "BBB", "FFF", "GGG", "HHH", "TUNDMATU"]
    shapes = {r.position: r.reason for r in Q.catalogue_record_shapes(spark, base).where("snapshot_id = 1").collect()}
    assert shapes == {0: "ok", 1: "ok", 2: "no_capital", 3: "no_coordinates", 4: "bad_coordinate_count",
                      5: "ok", 6: "ok", 7: "ok", 8: "null_code"}


def _response(response_id, run_id, code, hour, payload, status=200):
    t = dt.datetime(2024, 2, 2, hour)
    return (response_id, run_id, code, 1.0, 2.0, None, None, t, t if status == 200 else None, status, 1, None, payload)


def _days(first, *warmth):
    """A made-up weather payload with one day for each maximum temperature."""
    n = len(warmth)
    return json.dumps({"daily": {"time": [str(first + dt.timedelta(days=i)) for i in range(n)], "temperature_2m_max": warmth, "temperature_2m_min": [0] * n,
                                 "precipitation_sum": [0] * n, "wind_speed_10m_max": [0] * n, "sunshine_duration": [0] * n}})
