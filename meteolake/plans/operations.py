"""Monitoring of the fetches: outcomes, failures, delays, hot keys, bursts.

These read the response log and the run table.  Counts are of distinct
``response_id`` values, because the log holds some rows twice.  Where a count
per location code is needed, it is a plain aggregation: Spark combines it on
the map side, so the hot codes (one code may hold a large share of all rows)
reach the reducers as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import json as J
from meteolake.functions.dates import month_start, seconds_between
from meteolake.functions.geo import HAVERSINE_KM_SQL, haversine_km
from meteolake.functions.numeric import as_decimal, round_half_up
from meteolake.operators.keys import distinct_by
from meteolake.plans.payloads import PAYLOAD_REJECTS_SQL, distinct_responses, payload_rejects_df, usable_flag
from meteolake.plans.catalogue import successful_snapshots


def response_outcomes_df(responses: DataFrame) -> DataFrame:
    v = J.parse(F.col("payload"))
    outcome = (F.when(F.col("http_status").isNull(), F.lit("timeout"))
               .when(F.col("http_status") != 200, F.lit("http_error"))
               .when(F.col("__v").isNull(), F.lit("bad_body"))
               .when(~J.is_non_empty_object(J.get(F.col("__v"), "$.daily")), F.lit("no_daily"))
               .otherwise(F.lit("ok")))
    # Repeated rows go last: only the outcome is shuffled, not the payload.
    r = responses.select("response_id", "run_id", "location_code", "http_status", "attempts", v.alias("__v"))
    return distinct_responses(r.select("response_id", "run_id", "location_code", "http_status", "attempts", outcome.alias("outcome")))


def failed_requests(responses: DataFrame) -> DataFrame:
    """Responses routed to the failed side, with their outcome."""
    return response_outcomes_df(responses).where(F.col("outcome") != "ok")


def response_metadata_df(responses: DataFrame) -> DataFrame:
    r = responses.where(F.col("http_status") == 200)
    v = r.select("response_id", "location_code", "latitude", "longitude",
                 J.parse(F.col("payload")).alias("__v")).where(F.col("__v").isNotNull())
    x = F.col("__v")
    tz = J.get(x, "$.timezone")
    off = J.get(x, "$.utc_offset_seconds")
    meta = v.select(
        "response_id", "location_code", "latitude", "longitude",
        J.number_or_null(x, "$.latitude").alias("returned_latitude"),
        J.number_or_null(x, "$.longitude").alias("returned_longitude"),
        F.when(J.is_string(tz), J.get(tz, "$", "string")).alias("timezone"),
        F.when(J.is_integer(off), J.get(off, "$", "int")).alias("utc_offset_seconds"),
        J.number_or_null(x, "$.elevation").alias("elevation_m"),
    )
    return distinct_responses(meta.select(
        "response_id", "location_code", "returned_latitude", "returned_longitude", "timezone",
        "utc_offset_seconds", "elevation_m",
        haversine_km(F.col("latitude"), F.col("longitude"),
                     F.col("returned_latitude"), F.col("returned_longitude")).alias("offset_km")))


def _with_region(responses: DataFrame, runs: DataFrame) -> DataFrame:
    return responses.join(runs.select("run_id", "region", "as_of"), "run_id")


def fetch_failure_summary_df(runs: DataFrame, responses: DataFrame) -> DataFrame:
    s = F.col("http_status")
    kind = (F.when(s.isNull(), F.lit("timeout"))
            .when(s == 429, F.lit("rate_limited"))
            .when(s.between(500, 599), F.lit("server_error"))
            .when(s.between(400, 499), F.lit("client_error"))
            .when((s == 200) & ~usable_flag(s, F.col("payload")), F.lit("bad_body")))
    failed = responses.select("response_id", "run_id", "location_code", "attempts", kind.alias("kind"))
    return (_with_region(distinct_responses(failed.where(F.col("kind").isNotNull())), runs)
            .groupBy("region", "kind")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("location_code").alias("locations"),
                 round_half_up(F.avg(as_decimal(F.col("attempts"))), 2).alias("mean_attempts")))


def quarantine_summary_df(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Rejected payloads and days per run, region and reason.

    Counts are first taken per payload (one shuffle keyed by response id, so
    a hot location code is spread over many keys), then per run and reason.
    """
    rejects = payload_rejects_df(responses, keep=["response_id", "run_id", "location_code"])
    per_payload = (rejects.groupBy("run_id", "response_id", "reason")
                   .agg(F.count("position").alias("days")))
    per_run = (per_payload.groupBy("run_id", "reason")
               .agg(F.count(F.lit(1)).alias("payloads"), F.sum("days").cast("bigint").alias("days")))
    return (per_run.join(runs.select("run_id", "region", "as_of"), "run_id", "left")
            .select("run_id", "region", "as_of", "reason", "payloads", "days"))


def _delay_micros():
    return (F.unix_micros(F.col("loaded_at").cast("timestamp"))
            - F.unix_micros(F.col("requested_at").cast("timestamp")))


def late_arrivals_df(responses: DataFrame) -> DataFrame:
    r = distinct_responses(responses.where(F.col("loaded_at").isNotNull())
                           .select("response_id", "run_id", "requested_at", "loaded_at"))
    return (r.select("run_id", _delay_micros().alias("d"))
            .groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(F.col("d") > F.lit(3_600_000_000), F.lit(1))).alias("late"),
                 (F.max("d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s")))


def duplicate_response_rows_df(responses: DataFrame) -> DataFrame:
    # First find repeated ids on the id column alone (a narrow shuffle), then
    # compare whole rows only for those ids.
    repeated = (responses.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    rows = responses.join(repeated.select("response_id"), "response_id", "left_semi")
    whole = F.struct(*[F.col(c) for c in responses.columns])
    agree = (rows.groupBy("response_id")
             .agg(F.min(whole).alias("lo"), F.max(whole).alias("hi"))
             .select("response_id", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))
    return repeated.join(agree, "response_id").select(
        "response_id", F.col("copies").cast("int").alias("copies"), "identical")


def requests_per_location(responses: DataFrame) -> DataFrame:
    """Distinct requests per location code (NULL is one code)."""
    return (responses.select("location_code", "response_id").distinct()
            .groupBy("location_code").agg(F.count(F.lit(1)).alias("requests")))


def most_polled_locations_df(responses: DataFrame, k: int = 20) -> DataFrame:
    per_code = requests_per_location(responses)
    total = responses.select(F.count_distinct("response_id")).first()[0]
    top = per_code.orderBy(F.desc("requests"), F.asc_nulls_last("location_code")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc_nulls_last("location_code"))
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"), "location_code", "requests",
        round_half_up(as_decimal(F.col("requests")) / F.lit(total).cast("decimal(20,0)"), 4).alias("share"))


def heavy_hitter_locations_df(responses: DataFrame, phi: float = 0.005) -> DataFrame:
    """Codes holding at least ``phi`` of all requests.

    Counts are exact (a map-side combined aggregation), which satisfies any
    error bound asked of an approximate answer.
    """
    per_code = requests_per_location(responses)
    total = responses.select(F.count_distinct("response_id")).first()[0]
    return per_code.where(F.col("requests") >= F.lit(phi * total)).select(
        "location_code", F.col("requests").alias("estimated_requests"))


def fetch_delay_quantiles_df(runs: DataFrame, responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    r = _with_region(distinct_responses(responses.where(F.col("loaded_at").isNotNull())
                                        .select("response_id", "run_id", "requested_at", "loaded_at")), runs)
    d = seconds_between(F.col("loaded_at"), F.col("requested_at"))
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("region").agg(F.count(F.lit(1)).alias("responses"), q.alias("__q"))
            .select("region", "responses", F.col("__q")[0].alias("p50_s"),
                    F.col("__q")[1].alias("p90_s"), F.col("__q")[2].alias("p99_s")))


def distinct_locations_df(runs: DataFrame, responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    r = _with_region(responses.select("response_id", "run_id", "location_code"), runs)
    # Copies go first: counting distinct ids beside the estimate would keep a whole sketch for every single id.
    once = r.select("region", month_start(F.col("as_of")).alias("month"), "response_id", "location_code").distinct()
    return (once.groupBy("region", "month")
            .agg(F.count("response_id").alias("requests"),
                 F.approx_count_distinct("location_code", rsd).alias("approx_locations")))


def run_history_report_df(runs: DataFrame, snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    cat_ok = successful_snapshots(snapshots).select("run_id").distinct().withColumn("__cat_ok", F.lit(True))
    req = (distinct_responses(responses.select("response_id", "run_id", "attempts", usable_flag().alias("usable")))
           .groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count(F.when(F.col("usable"), F.lit(1))).alias("ok"),
                F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retried")))
    duration = ((F.unix_micros(F.col("finished_at").cast("timestamp"))
                 - F.unix_micros(F.col("started_at").cast("timestamp"))) / F.lit(1_000_000)).cast("bigint")
    state = (F.when(F.col("__cat_ok").isNull(), F.lit("catalogue_failed"))
             .when(F.col("finished_at").isNull(), F.lit("stopped"))
             .otherwise(F.lit("finished")))
    j = runs.join(cat_ok, "run_id", "left").join(req, "run_id", "left")
    return j.select(
        "run_id", "region", "as_of", state.alias("state"), duration.alias("duration_s"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("ok", F.lit(0)).cast("bigint").alias("ok"),
        (F.coalesce("requests", F.lit(0)) - F.coalesce("ok", F.lit(0))).cast("bigint").alias("failed"),
        F.coalesce("retried", F.lit(0)).cast("bigint").alias("retried"))


def request_bursts_df(runs: DataFrame, responses: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Runs of requests without a quiet gap of more than ``quiet_minutes``.

    Requests within one ``quiet_minutes`` slot of the clock always share a burst, so they are summed
    before anything is ordered: a region's window holds a few dozen slots a day, however busy it is.
    """
    r = _with_region(distinct_responses(responses.select(
        "response_id", "run_id", "requested_at", "http_status", "attempts")), runs)
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    slot = F.floor(F.unix_micros(F.col("requested_at").cast("timestamp")) / F.lit(quiet_minutes * 60_000_000))
    slots = r.groupBy("region", slot.alias("__slot")).agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count(F.when(failed, F.lit(1))).alias("failed"), F.max("attempts").alias("attempts"))
    w = Window.partitionBy("region").orderBy("first")
    gap = seconds_between(F.col("first"), F.lag("last").over(w))
    starts = slots.withColumn("__new", F.when(gap.isNull() | (gap > quiet_minutes * 60), 1).otherwise(0))
    bursts = starts.withColumn("__burst", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (bursts.groupBy("region", "__burst")
            .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
                 F.sum("requests").alias("requests"), F.sum("failed").alias("failed"),
                 F.max("attempts").cast("int").alias("max_attempts"))
            .drop("__burst"))


# Reference SQL (DuckDB) over the input tables, used by the tests.
RESPONSE_OUTCOMES_SQL = """
SELECT response_id, run_id, location_code, http_status, attempts,
  CASE WHEN http_status IS NULL THEN 'timeout'
       WHEN http_status <> 200 THEN 'http_error'
       WHEN payload IS NULL OR NOT json_valid(payload) THEN 'bad_body'
       WHEN coalesce(json_type(payload, '$.daily') <> 'OBJECT', true) OR len(json_keys(payload, '$.daily')) = 0
            THEN 'no_daily'
       ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses)
"""

LATE_ARRIVALS_SQL = """
SELECT run_id, COUNT(*) AS responses,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(requested_at) > 3600000000) AS late,
       CAST(trunc(MAX(epoch_us(loaded_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses WHERE loaded_at IS NOT NULL)
GROUP BY run_id
"""

RUN_HISTORY_REPORT_SQL = """
SELECT r.run_id, r.region, r.as_of,
       CASE WHEN NOT EXISTS (SELECT 1 FROM catalogue_snapshots c WHERE c.run_id = r.run_id AND c.http_status = 200)
            THEN 'catalogue_failed' WHEN r.finished_at IS NULL THEN 'stopped' ELSE 'finished' END AS state,
       CAST(trunc((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS duration_s,
       coalesce(q.requests, 0) AS requests, coalesce(q.ok, 0) AS ok,
       coalesce(q.requests, 0) - coalesce(q.ok, 0) AS failed, coalesce(q.retried, 0) AS retried
FROM fetch_runs r LEFT JOIN (
  SELECT run_id, COUNT(*) AS requests,
         COUNT(*) FILTER (WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)) AS ok,
         COUNT(*) FILTER (WHERE attempts > 1) AS retried
  FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses) GROUP BY run_id) q ON q.run_id = r.run_id
"""

FETCH_FAILURE_SUMMARY_SQL = """
SELECT region, kind, COUNT(*) AS failures, COUNT(DISTINCT location_code) AS locations,
       CAST(round(AVG(CAST(attempts AS DECIMAL(18,6))), 2) AS DOUBLE) AS mean_attempts
FROM (SELECT r.region, w.location_code, w.attempts,
        CASE WHEN w.http_status IS NULL THEN 'timeout' WHEN w.http_status = 429 THEN 'rate_limited'
             WHEN w.http_status BETWEEN 500 AND 599 THEN 'server_error'
             WHEN w.http_status BETWEEN 400 AND 499 THEN 'client_error'
             WHEN w.http_status = 200 AND (w.payload IS NULL OR NOT json_valid(w.payload)) THEN 'bad_body' END AS kind
      FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses) w JOIN fetch_runs r ON r.run_id = w.run_id)
WHERE kind IS NOT NULL GROUP BY region, kind
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT q.run_id, r.region, r.as_of, q.reason, q.payloads, q.days
FROM (SELECT w.run_id, j.reason, COUNT(DISTINCT j.response_id) AS payloads, COUNT(j.position) AS days
      FROM ({PAYLOAD_REJECTS_SQL}) j
      JOIN (SELECT DISTINCT ON (response_id) response_id, run_id FROM weather_responses) w
        ON w.response_id = j.response_id
      GROUP BY w.run_id, j.reason) q
LEFT JOIN fetch_runs r ON r.run_id = q.run_id
"""

MOST_POLLED_LOCATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, location_code ASC NULLS LAST) AS INTEGER) AS rank_no,
       location_code, requests,
       CAST(round(CAST(requests AS DECIMAL(20,6)) / (SELECT COUNT(DISTINCT response_id) FROM weather_responses), 4) AS DOUBLE) AS share
FROM (SELECT location_code, COUNT(DISTINCT response_id) AS requests FROM weather_responses GROUP BY location_code)
ORDER BY rank_no LIMIT 20
"""

DUPLICATE_RESPONSE_ROWS_SQL = """
SELECT response_id, CAST(COUNT(*) AS INTEGER) AS copies, COUNT(DISTINCT w) = 1 AS identical
FROM (SELECT response_id, w FROM weather_responses w) GROUP BY response_id HAVING COUNT(*) > 1
"""

REQUEST_BURSTS_SQL = """
SELECT region, MIN(requested_at) AS burst_start, MAX(requested_at) AS burst_end, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed, MAX(attempts) AS max_attempts
FROM (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(requested_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY region ORDER BY requested_at, response_id ROWS UNBOUNDED PRECEDING) AS burst
      FROM (SELECT w.*, r.region, lag(w.requested_at) OVER (PARTITION BY r.region ORDER BY w.requested_at, w.response_id) AS prev
            FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses) w JOIN fetch_runs r ON r.run_id = w.run_id))
GROUP BY region, burst
"""

_NUMBER_TYPES_SQL = "('BIGINT', 'UBIGINT', 'DOUBLE')"
RESPONSE_METADATA_SQL = f"""
SELECT response_id, location_code, returned_latitude, returned_longitude, timezone, utc_offset_seconds, elevation_m,
       {HAVERSINE_KM_SQL.format(lat1="latitude", lon1="longitude", lat2="returned_latitude", lon2="returned_longitude")}
           AS offset_km
FROM (
  SELECT response_id, location_code, latitude, longitude,
         CASE WHEN json_type(payload, '$.latitude') IN {_NUMBER_TYPES_SQL}
              THEN CAST(json_extract(payload, '$.latitude') AS DOUBLE) END AS returned_latitude,
         CASE WHEN json_type(payload, '$.longitude') IN {_NUMBER_TYPES_SQL}
              THEN CAST(json_extract(payload, '$.longitude') AS DOUBLE) END AS returned_longitude,
         CASE WHEN json_type(payload, '$.timezone') = 'VARCHAR' THEN json_extract_string(payload, '$.timezone') END
             AS timezone,
         CASE WHEN json_type(payload, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(payload, '$.utc_offset_seconds') AS INTEGER) END AS utc_offset_seconds,
         CASE WHEN json_type(payload, '$.elevation') IN {_NUMBER_TYPES_SQL}
              THEN CAST(json_extract(payload, '$.elevation') AS DOUBLE) END AS elevation_m
  FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses WHERE http_status = 200)
  WHERE payload IS NOT NULL AND json_valid(payload))
"""
