"""Statistical and approximate queries against brute-force versions in pandas.

The brute-force versions hold each group in memory, which is fine for the
small test tables; the queries themselves never do.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from meteolake import queries as Q
from meteolake.plans.climate import temperature_precipitation_correlation_df
from meteolake.schemas import DAILY_WEATHER

WHICH = ["sf0.01", "odd"]


def _base(data_root, odd_dir, which):
    return f"{data_root}/sf0.01" if which == "sf0.01" else odd_dir


def _table(base, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{base}/{name}.parquet')").df()


def _key(v):
    if isinstance(v, pd.Timestamp):
        return v.date()
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _close(a, b, tol=1e-6):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return _key(a) is None and _key(b) is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("which", WHICH)
def test_iterative_outlier_trim_matches_brute_force(spark, data_root, odd_dir, which):
    base = _base(data_root, odd_dir, which)
    facts = _table(base, "daily_weather")
    want = {}
    for code, g in facts.groupby("country_code", dropna=False):
        m = ((g["max_temp_c"] + g["min_temp_c"]) / 2).to_numpy()
        kept, rounds = m, 0
        while len(kept) >= 3:
            mu, sd = kept.mean(), kept.std(ddof=1)
            keep = ~(np.abs(kept - mu) > 3 * sd)
            if keep.all():
                break
            kept, rounds = kept[keep], rounds + 1
        want[_key(code)] = (len(m), len(kept), rounds, kept.mean() if len(kept) else None,
                            kept.std(ddof=1) if len(kept) >= 2 else None)
    got = {r.country_code: r for r in Q.iterative_outlier_trim(spark, base).collect()}
    assert set(got) == set(want)
    for code, (days, kept_days, rounds, mean, sd) in want.items():
        r = got[code]
        assert (r.days, r.kept_days, r.rounds) == (days, kept_days, rounds), code
        assert _close(r.trimmed_mean_c, mean) and _close(r.trimmed_sd_c, sd), code


@pytest.mark.parametrize("which", WHICH)
def test_seasonal_model_matches_least_squares(spark, data_root, odd_dir, which):
    base = _base(data_root, odd_dir, which)
    rows = Q.refresh_all_runs(spark, base).toPandas()
    want = {}
    for code, g in rows.groupby("country_code", dropna=False):
        if g["obs_date"].nunique() < 10:
            continue
        t = np.array([(d - pd.Timestamp("1970-01-01").date()).days for d in g["obs_date"]], dtype=float)
        w = 2 * np.pi * t / 365.25
        x = np.column_stack([np.ones_like(w), np.sin(w), np.cos(w)])
        y = ((g["max_temp_c"] + g["min_temp_c"]) / 2).to_numpy()
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        rmse = float(np.sqrt(np.mean((y - x @ coef) ** 2)))
        want[_key(code)] = (len(g), *coef, math.hypot(coef[1], coef[2]), rmse)
    got = {r.country_code: r for r in Q.seasonal_temperature_model(spark, base).collect()}
    assert set(got) == set(want)
    for code, (days, a, b, c, amp, rmse) in want.items():
        r = got[code]
        assert r.days == days
        for x, y in [(r.intercept_c, a), (r.sin_coef, b), (r.cos_coef, c), (r.amplitude_c, amp), (r.rmse_c, rmse)]:
            assert _close(x, y, 1e-5), (code, x, y)


def test_sample_days_per_country(spark, odd_dir):
    facts = _table(odd_dir, "daily_weather")
    sizes = facts.groupby("country_code", dropna=False).size()
    stored = {tuple(_key(v) for v in r) for r in facts.itertuples(index=False, name=None)}
    k, seeds = 5, range(40)
    hits: dict = {}
    for seed in seeds:
        got = Q.sample_days_per_country(spark, odd_dir, k=k, seed=seed).toPandas()
        per = got.groupby("country_code", dropna=False).size()
        assert {_key(c): n for c, n in per.items()} == {_key(c): min(k, n) for c, n in sizes.items()}
        sample = [tuple(_key(v) for v in r) for r in got.itertuples(index=False, name=None)]
        assert len(set(sample)) == len(sample) and set(sample) <= stored
        for r in sample:
            hits[r[:2]] = hits.get(r[:2], 0) + 1
    again = Q.sample_days_per_country(spark, odd_dir, k=k, seed=0).toPandas()
    first = Q.sample_days_per_country(spark, odd_dir, k=k, seed=0).toPandas()
    assert sorted(map(str, again.itertuples(index=False))) == sorted(map(str, first.itertuples(index=False)))
    # Inclusion frequency of each code's days: mean over the code within 4 standard errors of k/n.
    for code, n in sizes.items():
        if n <= k:
            continue
        p = k / n
        freq = [hits.get((_key(code), d), 0) / len(seeds)
                for d in map(_key, facts.loc[facts["country_code"].isna() if _key(code) is None
                                             else facts["country_code"] == code, "obs_date"])]
        se = math.sqrt(p * (1 - p) / (len(seeds) * n))
        assert abs(np.mean(freq) - p) <= 4 * se + 1e-9, code
        assert max(freq) < 1.0 or p > 0.5, code


@pytest.mark.parametrize("which", WHICH)
def test_heavy_hitters_within_error(spark, data_root, odd_dir, which):
    base = _base(data_root, odd_dir, which)
    resp = _table(base, "weather_responses").drop_duplicates("response_id")
    n = len(resp)
    counts = {_key(c): v for c, v in resp.groupby("location_code", dropna=False).size().items()}
    phi, e = 0.005, 0.001
    got = {r.location_code: r.estimated_requests for r in Q.heavy_hitter_locations_approx(spark, base).collect()}
    for code, c in counts.items():
        if c >= phi * n:
            assert code in got, code
        if c < (phi - e) * n:
            assert code not in got, code
    for code, est in got.items():
        assert counts[code] - e * n <= est <= counts[code] + e * n


@pytest.mark.parametrize("which", WHICH)
def test_distinct_locations_within_error(spark, data_root, odd_dir, which):
    base = _base(data_root, odd_dir, which)
    want = duckdb.connect().execute(f"""
        SELECT r.region, CAST(date_trunc('month', r.as_of) AS DATE) AS month,
               COUNT(DISTINCT w.response_id) AS requests, COUNT(DISTINCT w.location_code) AS locations
        FROM read_parquet('{base}/weather_responses.parquet') w
        JOIN read_parquet('{base}/fetch_runs.parquet') r ON r.run_id = w.run_id
        GROUP BY ALL""").fetchall()
    got = {(r.region, r.month): r for r in Q.distinct_locations_approx(spark, base).collect()}
    assert set(got) == {(a, b) for a, b, _, _ in want}
    for region, month, requests, locations in want:
        r = got[(region, month)]
        assert r.requests == requests
        assert abs(r.approx_locations - locations) <= (1 if locations < 20 else 0.05 * locations)


def _rank_ok(values, v, q):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(r - q * n) <= 0.01 * n for r in ranks) or (
        n < 100 and sorted(values)[max(1, math.ceil(q * n)) - 1] == v)


@pytest.mark.parametrize("which", WHICH)
def test_fetch_delay_quantiles_within_error(spark, data_root, odd_dir, which):
    base = _base(data_root, odd_dir, which)
    resp = _table(base, "weather_responses").drop_duplicates("response_id")
    runs = _table(base, "fetch_runs")[["run_id", "region"]]
    j = resp[resp["loaded_at"].notna()].merge(runs, on="run_id")
    j["d"] = (j["loaded_at"] - j["requested_at"]).dt.total_seconds()
    got = {r.region: r for r in Q.fetch_delay_quantiles_approx(spark, base).collect()}
    assert set(got) == set(j["region"])
    for region, g in j.groupby("region"):
        vals = g["d"].round(6).tolist()
        r = got[region]
        assert r.responses == len(vals)
        for v, q in [(r.p50_s, 0.5), (r.p90_s, 0.9), (r.p99_s, 0.99)]:
            assert _rank_ok(vals, round(v, 6), q), (region, q, v)


@pytest.mark.parametrize("which", WHICH)
def test_precipitation_quantiles_within_error(spark, data_root, odd_dir, which):
    base = _base(data_root, odd_dir, which)
    facts = _table(base, "daily_weather")
    got = {r.country_code: r for r in Q.precipitation_quantiles_approx(spark, base).collect()}
    groups = dict(list(facts.groupby("country_code", dropna=False)))
    assert set(got) == {_key(c) for c in groups}
    for code, g in groups.items():
        vals = g["precipitation_mm"].tolist()
        r = got[_key(code)]
        assert r.days == len(vals)
        for v, q in [(r.p50_mm, 0.5), (r.p95_mm, 0.95)]:
            assert _rank_ok(vals, v, q), (code, q, v)


def test_iterative_outlier_trim_goes_on_until_nothing_is_dropped(spark):
    """Each round drops the largest value of a geometric series, down to ten, which can't have an outlier."""
    import datetime as dt

    from meteolake.plans.climate import iterative_outlier_trim_df
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(i), 10.0 ** i, 10.0 ** i) for i in range(115)] + [("BBB", dt.date(2024, 1, 1), 1.0, 1.0)]
    facts = spark.createDataFrame(rows, "country_code string, obs_date date, max_temp_c double, min_temp_c double").coalesce(1)
    got = {r.country_code: (r.days, r.kept_days, r.rounds) for r in iterative_outlier_trim_df(facts).collect()}
    assert got == {"AAA": (115, 10, 105), "BBB": (1, 1, 0)}


def test_correlation_is_null_where_a_measure_never_varies(spark):
    day = lambda code, n, high, rain: (code, dt.date(2024, 1, n), high, 0.1, rain, 1.0, 1.0)
    rows = [day(code, n, high, rain) for code, series in {
        "DRY": [(1.0, 0.0), (2.0, 0.0), (4.0, 0.0)], "EVEN": [(0.7, 1.0), (0.7, 2.0), (0.7, 4.0)],
        "ONE": [(1.0, 1.0)], "UP": [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], None: [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0)]}.items()
        for n, (high, rain) in enumerate(series, 1)]
    found = temperature_precipitation_correlation_df(spark.createDataFrame(rows, DAILY_WEATHER).repartition(5)).collect()
    assert {r.country_code: (r.days, r.correlation and round(r.correlation, 9)) for r in found} == {
        "DRY": (3, None), "EVEN": (3, None), "ONE": (1, None), "UP": (3, 1.0), None: (3, -1.0)}


def test_no_sketch_of_locations_is_kept_for_single_responses(spark, sf001):
    plan = Q.distinct_locations_approx(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    sketched = [line.split("functions=")[0] for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketched and not any("response_id" in keys for keys in sketched)
