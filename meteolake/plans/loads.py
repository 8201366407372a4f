"""The load: staging, dimension upsert, fact insert-if-absent, run counts.

Keys and winners:

* staging keeps, per location code, the newest usable response (greatest
  ``loaded_at``, then ``response_id``) among runs up to the run's date; a
  code whose later fetches fail keeps its older payload;
* the dimension is replaced per code by the records of the region's newest
  catalogue snapshot (a later array element wins), countries absent from it
  are kept;
* facts are first-write-wins: a (code, date) already stored never changes,
  and within a payload the lowest position of a repeated date wins.

NULL codes are one code throughout (null-safe keys).  These functions are
pure plans; :mod:`meteolake.plans.pipeline` writes their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.keys import (anti_join_null_safe, distinct_by, earliest_per_key,
                                      insert_missing, latest_per_key, upsert)
from meteolake.plans.catalogue import (DIMENSION_LOAD_RUN_SQL, country_records, dimension_records, good_catalogues, run_context,
                                       successful_snapshots)
from meteolake.plans.payloads import (FACT_MEASURES, PAYLOAD_DAILY_ROWS_SQL, PAYLOAD_REJECTS_SQL, _days, daily_rows_from_parsed,
                                      parse_weather_payloads, rejects_from_parsed, usable_flag)
from meteolake.schemas import FACT_COLUMNS

FACT_KEY = ["country_code", "obs_date"]
STAGE_COLUMNS = ["location_code", "response_id", "run_id", "loaded_at", "payload"]


def staged_payloads(runs: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Newest usable payload per location code over runs dated up to ``as_of``."""
    eligible = runs.where(F.col("as_of") <= F.lit(as_of)).select("run_id")
    usable = (responses.join(eligible, "run_id", "left_semi")
              .where(usable_flag())
              .select(*STAGE_COLUMNS))
    return latest_per_key(usable, ["location_code"], ["loaded_at", "response_id"])


def catalogue_extract_run_df(runs: DataFrame, responses: DataFrame, run_id: int | None = None) -> DataFrame:
    run = run_context(runs, run_id)
    return staged_payloads(runs, responses, run.as_of)


def newest_region_snapshot(runs: DataFrame, snapshots: DataFrame, region: str, as_of) -> DataFrame:
    """The region's newest status-200 snapshot of runs dated up to ``as_of`` (0 or 1 row)."""
    region_runs = runs.where((F.col("region") == F.lit(region)) & (F.col("as_of") <= F.lit(as_of))).select("run_id")
    snaps = successful_snapshots(snapshots).join(region_runs, "run_id", "left_semi")
    return snaps.orderBy(F.desc("loaded_at"), F.desc("snapshot_id")).limit(1)


def snapshot_dimension_rows(snapshot: DataFrame) -> DataFrame:
    """Dimension rows of one snapshot, the later array element winning per code."""
    recs = dimension_records(country_records(snapshot, keep=["snapshot_id"]))
    latest = latest_per_key(recs, ["country_code"], ["position"])
    return latest.select("country_code", "country_name", "capital", "latitude", "longitude")


def dimension_load_run_df(runs: DataFrame, snapshots: DataFrame, dimension: DataFrame,
                          run_id: int | None = None) -> DataFrame:
    run = run_context(runs, run_id)
    rows = snapshot_dimension_rows(newest_region_snapshot(runs, snapshots, run.region, run.as_of))
    return upsert(dimension, rows, ["country_code"])


def staged_day_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Candidate fact rows, rejects and all day rows of staged payloads.

    Returns ``(candidates, rejects, days)``.  Candidates hold one row per
    (code, date), the lowest position of a repeated date winning; rejects hold
    whole payloads (``position`` NULL) and days with a bad date; ``days``
    holds every loadable day row, repeated dates included (the candidate
    count a load reports).
    """
    keep = ["location_code", "response_id"]
    parsed = parse_weather_payloads(staged.select(*keep, "payload"), keep=keep)
    days = daily_rows_from_parsed(parsed, keep)
    candidates = earliest_per_key(
        days.withColumnRenamed("location_code", "country_code"), FACT_KEY, ["position"]
    ).select(*FACT_COLUMNS)
    return candidates, rejects_from_parsed(parsed, keep), days


def fact_load_run_df(runs: DataFrame, responses: DataFrame, facts: DataFrame,
                     run_id: int | None = None) -> DataFrame:
    run = run_context(runs, run_id)
    candidates, _, _ = staged_day_rows(staged_payloads(runs, responses, run.as_of))
    return insert_missing(facts.select(*FACT_COLUMNS), candidates, FACT_KEY)


def run_catalogue(snapshots: DataFrame, run_id: int) -> DataFrame:
    """The newest catalogue a run received; no row when all it got was an error or something else than a JSON array."""
    own = good_catalogues(snapshots.where(F.col("run_id") == F.lit(run_id)))
    return own.orderBy(F.desc("loaded_at"), F.desc("snapshot_id")).limit(1)


COUNT_COLUMNS = ["countries_received", "requested", "failed", "staged",
                 "candidate_rows", "inserted_rows", "rejected"]


def weather_refresh_counts(runs: DataFrame, snapshots: DataFrame, responses: DataFrame,
                           facts: DataFrame, run_id: int | None = None) -> DataFrame:
    """Load counts of one run as a one-row frame (see :func:`weather_refresh_run_df`).

    The counts are a few Spark actions over the run's plans; the staged
    payloads are parsed once and kept for the duration of the counting.
    """
    spark = runs.sparkSession
    run = run_context(runs, run_id)
    schema = "run_id bigint, catalogue_ok boolean, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    snap = run_catalogue(snapshots, run.run_id)
    if not snap.count():
        return spark.createDataFrame([(run.run_id, False, *([0] * len(COUNT_COLUMNS)))], schema)
    countries = country_records(snap, keep=["snapshot_id"]).count()
    own = distinct_by(responses.where(F.col("run_id") == F.lit(run.run_id))
                      .select("response_id", "http_status", "payload"), ["response_id"])
    requested, failed = own.agg(F.count(F.lit(1)), F.count(F.when(~usable_flag(), F.lit(1)))).first()
    staged = staged_payloads(runs, responses, run.as_of)
    keep = ["location_code", "response_id"]
    parsed = parse_weather_payloads(staged.select(*keep, "payload"), keep=keep).persist()
    try:
        n_staged, whole = parsed.agg(F.count(F.lit(1)), F.count(F.col("payload_reject"))).first()
        n_days, bad_days = _days(parsed, keep).agg(
            F.count(F.col("obs_date")), F.count(F.when(F.col("obs_date").isNull(), F.lit(1)))).first()
        candidates = earliest_per_key(
            daily_rows_from_parsed(parsed, keep).withColumnRenamed("location_code", "country_code"),
            FACT_KEY, ["position"]).select(*FACT_KEY)
        inserted = anti_join_null_safe(candidates, facts.select(*FACT_KEY), FACT_KEY).count()
        counts = (n_staged, n_days, inserted, whole + bad_days)
    finally:
        parsed.unpersist()
    n_staged, n_days, n_inserted, n_rejected = counts
    return spark.createDataFrame(
        [(run.run_id, True, countries, requested, failed, n_staged, n_days, n_inserted, n_rejected)], schema)


def weather_refresh_run_df(runs, snapshots, responses, dimension, facts, run_id=None) -> DataFrame:
    return weather_refresh_counts(runs, snapshots, responses, facts, run_id)


def run_order_columns() -> list[str]:
    return ["as_of", "started_at", "run_id"]


def runs_with_catalogue(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Runs that received a catalogue; all others stopped there and load nothing."""
    return runs.join(good_catalogues(snapshots).select("run_id"), "run_id", "left_semi")


def newest_payload_per_run(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run and code the usable response that the run transforms, the newest one, with the run's place in the order of runs.

    The runs are joined here and not to the day rows: Spark takes rows unfolded from payloads for much smaller than they
    are, and would send all of them through the driver to every task.
    """
    usable = responses.where(usable_flag()).select("run_id", "location_code", "response_id", "loaded_at", "payload")
    # A merge join deals both sides by run, as the pick needs them anyway, and sends no payload through the driver either.
    ordered = usable.join(runs.select(*run_order_columns()).hint("merge"), "run_id")
    return latest_per_key(ordered, ["run_id", "location_code"], ["loaded_at", "response_id"])


def transformed_days(runs: DataFrame, snapshots: DataFrame, responses: DataFrame, fill_nulls: bool = True) -> DataFrame:
    """The day rows that each run transforms, with the run's place in the order of runs.

    With ``fill_nulls`` off, measures that the payload had as null stay null.
    """
    keep = [*run_order_columns(), "location_code"]
    newest = newest_payload_per_run(runs_with_catalogue(runs, snapshots), responses)
    days = daily_rows_from_parsed(parse_weather_payloads(newest.select(*keep, "payload"), keep=keep), keep, fill_nulls)
    return days.withColumnRenamed("location_code", "country_code")


def first_by_run(days: DataFrame, *values: str) -> DataFrame:
    """Per (code, date) the ``values`` of the earliest run, with that run's place in the order of runs."""
    # The columns that decide are part of the row that is kept, so each is moved once.
    first = F.min(F.struct(*run_order_columns(), "position", *values)).alias("first")
    return days.groupBy(*FACT_KEY).agg(first).select(*FACT_KEY, "first.*")


def first_deliveries(runs: DataFrame, snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Per (code, date) the day row that the earliest run delivered, with that run's place in the order of runs."""
    return first_by_run(transformed_days(runs, snapshots, responses), *FACT_MEASURES)


def refresh_all_runs_df(runs: DataFrame, snapshots: DataFrame, responses: DataFrame, facts: DataFrame) -> DataFrame:
    """Replay every run in date order; the earliest run delivering a (code, date) wins.

    Runs that received no catalogue contribute nothing.  Each run transforms, per code, its own
    newest usable response.  Instead of looping over runs, the replay is one
    aggregation: per (code, date) the candidate with the smallest
    (as_of, started_at, run_id, position) is exactly what sequential
    first-write-wins loads would keep.
    """
    first = first_deliveries(runs, snapshots, responses)
    return insert_missing(facts.select(*FACT_COLUMNS), first.select(*FACT_COLUMNS), FACT_KEY)


def load_counts_history_df(runs: DataFrame, snapshots: DataFrame, responses: DataFrame, facts: DataFrame) -> DataFrame:
    """Load counts of every run of the replay in :func:`refresh_all_runs_df`.

    One row per run, in run order within its region: requests and failures
    (each logged response once), day rows transformed from the run's own
    newest usable payload per code, rows the run adds to the fact table
    (first write wins over earlier runs and the stored facts), rejected
    payloads and days, and the running total of added rows per region.

    The transformed day slots are written once with ``checkpoint()``: both
    the per-run counts and the first-write-wins aggregation read them, so the
    JSON is parsed a single time.
    """
    from meteolake.functions.dates import strict_iso_date
    from meteolake.plans.payloads import distinct_responses
    from meteolake.session import checkpoint_dir
    checkpoint_dir(runs.sparkSession)
    received = good_catalogues(snapshots).select("run_id", F.lit(True).alias("__ok")).distinct()
    ordered = runs.join(received, "run_id", "left").select(
        "run_id", "region", *[c for c in run_order_columns() if c != "run_id"], F.coalesce("__ok", F.lit(False)).alias("catalogue_ok"))
    # The flag is taken before the dedup shuffle, so no payload text moves for the counts.
    logged = distinct_responses(responses.select("response_id", "run_id", usable_flag().alias("__ok")))
    fetched = logged.groupBy("run_id").agg(F.count(F.lit(1)).alias("requested"),
                                           F.count(F.when(~F.col("__ok"), F.lit(1))).alias("failed"))
    # Copies of a logged response are identical, so picking per (run, code) needs no dedup first.
    per_run = newest_payload_per_run(ordered.where("catalogue_ok"), responses)
    keep = [*run_order_columns(), "location_code"]
    parsed = parse_weather_payloads(per_run.select(*keep, "payload"), keep=keep)
    # One slot per position below the shortest array; a rejected payload
    # (NULL length) or an empty one gives a single slot without a position.
    slots = (parsed
             .select(*keep, "payload_reject",
                     F.posexplode_outer(F.slice(F.col("time"), 1, F.col("shortest"))).alias("position", "raw_time"))
             .select(*keep, "payload_reject", "position",
                     strict_iso_date(F.col("raw_time")).alias("obs_date"))
             .checkpoint())
    counts = slots.groupBy("run_id").agg(
        F.count("obs_date").alias("candidate_rows"),
        (F.count("payload_reject")
         + F.count(F.when(F.col("position").isNotNull() & F.col("obs_date").isNull(), F.lit(1)))).alias("rejected"))
    first = earliest_per_key(
        slots.where(F.col("obs_date").isNotNull()).select(
            F.col("location_code").alias("country_code"), "obs_date", "as_of", "started_at", "run_id", "position"),
        FACT_KEY, [*run_order_columns(), "position"])
    inserted = (anti_join_null_safe(first, facts.select(*FACT_KEY), FACT_KEY)
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted_rows")))
    out = ordered.join(fetched, "run_id", "left").join(counts, "run_id", "left").join(inserted, "run_id", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
         for c in ["requested", "failed", "candidate_rows", "inserted_rows", "rejected"]}
    w = (Window.partitionBy("region").orderBy(*run_order_columns())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (out.select("region", "run_id", "as_of", "started_at", "catalogue_ok", *n.values())
            .select("region", "run_id", "as_of", "catalogue_ok", *n,
                    F.sum("inserted_rows").over(w).cast("bigint").alias("inserted_total")))


def facts_latest_revision_df(facts: DataFrame, responses: DataFrame) -> DataFrame:
    from meteolake.plans.payloads import payload_daily_rows_df
    days = payload_daily_rows_df(responses, copies=True).withColumnRenamed("location_code", "country_code")
    # Newest response wins; inside one response the lowest position of a date.
    newest = latest_per_key(days, FACT_KEY, ["loaded_at", "response_id", F.negative(F.col("position"))])
    return upsert(facts.select(*FACT_COLUMNS), newest.select(*FACT_COLUMNS), FACT_KEY)


def stale_staged_payloads_df(runs: DataFrame, responses: DataFrame, run_id: int | None = None) -> DataFrame:
    run = run_context(runs, run_id)
    staged = staged_payloads(runs, responses, run.as_of)
    stale = staged.where(F.col("run_id") != F.lit(run.run_id))
    failed_here = (responses.where((F.col("run_id") == F.lit(run.run_id)) & ~usable_flag())
                   .select("location_code").distinct().withColumn("__failed", F.lit(True)))
    j = stale.join(failed_here, stale["location_code"].eqNullSafe(failed_here["location_code"]), "left")
    return j.select(
        stale["location_code"], F.col("run_id").alias("staged_run_id"),
        F.col("loaded_at").alias("staged_loaded_at"),
        F.datediff(F.lit(run.as_of), F.to_date("loaded_at")).cast("int").alias("age_days"),
        F.coalesce(F.col("__failed"), F.lit(False)).alias("failed_in_run"))


def dimension_without_weather_df(dimension: DataFrame, responses: DataFrame) -> DataFrame:
    r = responses.select("location_code", "response_id", usable_flag().alias("__ok"))
    per_code = (r.groupBy("location_code")
                .agg(F.max("__ok").alias("__any_ok"),
                     F.count_distinct(F.when(~F.col("__ok"), F.col("response_id"))).alias("__failed")))
    dim = dimension.where(F.col("country_code").isNotNull())
    j = dim.join(per_code, dim["country_code"] == per_code["location_code"], "left")
    return j.where(~F.coalesce(F.col("__any_ok"), F.lit(False))).select(
        "country_code", "country_name", "capital",
        F.coalesce(F.col("__failed"), F.lit(0)).cast("bigint").alias("attempts_failed"))


def orphan_facts_df(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    per_code = (facts.groupBy("country_code")
                .agg(F.count(F.lit(1)).alias("fact_rows"),
                     F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")))
    known = dimension.where(F.col("country_code").isNotNull()).select("country_code")
    # A plain equality never matches a NULL code, so NULL is always an orphan.
    return per_code.join(known, "country_code", "left_anti")


# Reference SQL (DuckDB) over the input tables, used by the tests, for the
# default run (the latest by as_of, started_at, run_id).
_LATEST_RUN_SQL = "(SELECT as_of FROM fetch_runs ORDER BY as_of DESC, started_at DESC, run_id DESC LIMIT 1)"

CATALOGUE_EXTRACT_RUN_SQL = f"""
SELECT location_code, response_id, run_id, loaded_at, payload FROM (
  SELECT w.*, row_number() OVER (PARTITION BY w.location_code ORDER BY w.loaded_at DESC, w.response_id DESC) AS rn
  FROM weather_responses w JOIN fetch_runs r ON r.run_id = w.run_id
  WHERE r.as_of <= {_LATEST_RUN_SQL} AND w.http_status = 200 AND w.payload IS NOT NULL AND json_valid(w.payload))
WHERE rn = 1
"""


def fact_load_run_sql(daily_rows_sql: str) -> str:
    """Stored facts plus new candidates of the staged payloads (first write wins)."""
    return f"""
WITH staged AS ({CATALOGUE_EXTRACT_RUN_SQL}),
days AS (SELECT d.* FROM ({daily_rows_sql}) d WHERE d.response_id IN (SELECT response_id FROM staged)),
cand AS (SELECT location_code AS country_code, obs_date, max_temp_c, min_temp_c, precipitation_mm, max_wind_kmh,
                sunshine_hours
         FROM (SELECT *, row_number() OVER (PARTITION BY location_code, obs_date ORDER BY position) AS rn FROM days)
         WHERE rn = 1)
SELECT * FROM daily_weather
UNION ALL
SELECT c.* FROM cand c WHERE NOT EXISTS (
  SELECT 1 FROM daily_weather f WHERE f.country_code IS NOT DISTINCT FROM c.country_code AND f.obs_date = c.obs_date)
"""


FACT_LOAD_RUN_SQL = fact_load_run_sql(PAYLOAD_DAILY_ROWS_SQL)

ORPHAN_FACTS_SQL = """
SELECT country_code, COUNT(*) AS fact_rows, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date
FROM daily_weather f
WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code FROM country_dimension WHERE country_code IS NOT NULL)
GROUP BY country_code
"""

DIMENSION_WITHOUT_WEATHER_SQL = """
SELECT d.country_code, d.country_name, d.capital,
       (SELECT COUNT(DISTINCT response_id) FROM weather_responses w
        WHERE w.location_code = d.country_code
          AND NOT coalesce(w.http_status = 200 AND w.payload IS NOT NULL AND json_valid(w.payload), false))
       AS attempts_failed
FROM country_dimension d
WHERE d.country_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM weather_responses w WHERE w.location_code = d.country_code AND w.http_status = 200
    AND w.payload IS NOT NULL AND json_valid(w.payload))
"""

FACTS_LATEST_REVISION_SQL = f"""
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_code, obs_date
                                              ORDER BY loaded_at DESC, response_id DESC, position) AS rn
                 FROM ({PAYLOAD_DAILY_ROWS_SQL})) WHERE rn = 1)
SELECT CASE WHEN c.obs_date IS NOT NULL THEN c.location_code ELSE f.country_code END AS country_code,
       coalesce(c.obs_date, f.obs_date) AS obs_date,
       CASE WHEN c.obs_date IS NOT NULL THEN c.max_temp_c ELSE f.max_temp_c END AS max_temp_c,
       CASE WHEN c.obs_date IS NOT NULL THEN c.min_temp_c ELSE f.min_temp_c END AS min_temp_c,
       CASE WHEN c.obs_date IS NOT NULL THEN c.precipitation_mm ELSE f.precipitation_mm END AS precipitation_mm,
       CASE WHEN c.obs_date IS NOT NULL THEN c.max_wind_kmh ELSE f.max_wind_kmh END AS max_wind_kmh,
       CASE WHEN c.obs_date IS NOT NULL THEN c.sunshine_hours ELSE f.sunshine_hours END AS sunshine_hours
FROM daily_weather f FULL OUTER JOIN c
  ON f.country_code IS NOT DISTINCT FROM c.location_code AND f.obs_date = c.obs_date
"""

# Runs that received a catalogue.
_CATALOGUE_OK_SQL = """run_id IN (SELECT run_id FROM catalogue_snapshots
  WHERE CASE WHEN http_status = 200 AND json_valid(payload) THEN json_type(payload) = 'ARRAY' END)"""

def first_deliveries_sql(daily_rows_sql: str) -> str:
    """The day row that the earliest run delivered for each (code, date), from the given flattening of payloads."""
    return f"""
WITH ok AS (SELECT run_id, as_of, started_at FROM fetch_runs WHERE {_CATALOGUE_OK_SQL}),
chosen AS (
  SELECT response_id, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, location_code ORDER BY loaded_at DESC, response_id DESC) AS rn
    FROM weather_responses WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload))
  WHERE rn = 1),
days AS (SELECT d.*, c.run_id FROM ({daily_rows_sql}) d JOIN chosen c ON c.response_id = d.response_id)
SELECT location_code AS country_code, obs_date, max_temp_c, min_temp_c, precipitation_mm, max_wind_kmh, sunshine_hours
FROM (SELECT days.*, row_number() OVER (PARTITION BY location_code, obs_date
                                        ORDER BY ok.as_of, ok.started_at, ok.run_id, position) AS rn
      FROM days JOIN ok ON ok.run_id = days.run_id)
WHERE rn = 1
"""


REFRESH_ALL_RUNS_SQL = f"""
SELECT * FROM daily_weather
UNION ALL
SELECT c.* FROM ({first_deliveries_sql(PAYLOAD_DAILY_ROWS_SQL)}) c WHERE NOT EXISTS (
  SELECT 1 FROM daily_weather f WHERE f.country_code IS NOT DISTINCT FROM c.country_code AND f.obs_date = c.obs_date)
"""

REPORTS_AFTER_REFRESH_SQL = f"""
WITH dim AS ({DIMENSION_LOAD_RUN_SQL}), facts AS ({FACT_LOAD_RUN_SQL})
SELECT d.capital, d.country_name,
       CAST(sign(S) * ((abs(S) + n) // (2 * n)) / 100.0 AS DOUBLE) AS avg_temp_c
FROM (SELECT country_code, COUNT(*) AS n, SUM(CAST(round((max_temp_c + min_temp_c) * 100) AS BIGINT)) AS S
      FROM facts WHERE country_code IS NOT NULL GROUP BY country_code) f
JOIN dim d ON d.country_code = f.country_code
ORDER BY avg_temp_c DESC, f.country_code
"""

_LATEST_RUN_ROW_SQL = "(SELECT * FROM fetch_runs ORDER BY as_of DESC, started_at DESC, run_id DESC LIMIT 1)"
_USABLE_SQL = "(w.http_status = 200 AND w.payload IS NOT NULL AND json_valid(w.payload))"

STALE_STAGED_PAYLOADS_SQL = f"""
SELECT s.location_code, s.run_id AS staged_run_id, s.loaded_at AS staged_loaded_at,
       CAST(date_diff('day', CAST(s.loaded_at AS DATE), r.as_of) AS INTEGER) AS age_days,
       EXISTS (SELECT 1 FROM weather_responses w
               WHERE w.run_id = r.run_id AND w.location_code IS NOT DISTINCT FROM s.location_code
                 AND NOT coalesce({_USABLE_SQL}, false)) AS failed_in_run
FROM ({CATALOGUE_EXTRACT_RUN_SQL}) s, {_LATEST_RUN_ROW_SQL} r
WHERE s.run_id <> r.run_id
"""

WEATHER_REFRESH_RUN_SQL = f"""
WITH r AS {_LATEST_RUN_ROW_SQL},
snap AS (SELECT s.payload FROM catalogue_snapshots s JOIN r ON s.run_id = r.run_id 
         WHERE CASE WHEN s.http_status = 200 AND json_valid(s.payload) THEN json_type(s.payload) = 'ARRAY' END
         ORDER BY s.loaded_at DESC, s.snapshot_id DESC LIMIT 1),
own AS (SELECT DISTINCT ON (response_id) w.* FROM weather_responses w JOIN r ON w.run_id = r.run_id),
staged AS ({CATALOGUE_EXTRACT_RUN_SQL}),
counts AS (
  SELECT (SELECT count(*) FROM snap) > 0 AS ok,
         (SELECT CAST(json_array_length(payload) AS BIGINT) FROM snap) AS countries_received,
         (SELECT count(*) FROM own) AS requested,
         (SELECT count(*) FROM own w WHERE NOT coalesce({_USABLE_SQL}, false)) AS failed,
         (SELECT count(*) FROM staged) AS staged,
         (SELECT count(*) FROM ({PAYLOAD_DAILY_ROWS_SQL}) d WHERE d.response_id IN (SELECT response_id FROM staged))
             AS candidate_rows,
         (SELECT count(*) FROM ({FACT_LOAD_RUN_SQL})) - (SELECT count(*) FROM daily_weather) AS inserted_rows,
         (SELECT count(*) FROM ({PAYLOAD_REJECTS_SQL}) j WHERE j.response_id IN (SELECT response_id FROM staged))
             AS rejected)
SELECT r.run_id, c.ok AS catalogue_ok,
       CAST(CASE WHEN c.ok THEN c.countries_received ELSE 0 END AS BIGINT) AS countries_received,
       CAST(CASE WHEN c.ok THEN c.requested ELSE 0 END AS BIGINT) AS requested,
       CAST(CASE WHEN c.ok THEN c.failed ELSE 0 END AS BIGINT) AS failed,
       CAST(CASE WHEN c.ok THEN c.staged ELSE 0 END AS BIGINT) AS staged,
       CAST(CASE WHEN c.ok THEN c.candidate_rows ELSE 0 END AS BIGINT) AS candidate_rows,
       CAST(CASE WHEN c.ok THEN c.inserted_rows ELSE 0 END AS BIGINT) AS inserted_rows,
       CAST(CASE WHEN c.ok THEN c.rejected ELSE 0 END AS BIGINT) AS rejected
FROM r, counts c
"""

LOAD_COUNTS_HISTORY_SQL = f"""
WITH runs AS (SELECT run_id, region, as_of, started_at,
                     {_CATALOGUE_OK_SQL} AS catalogue_ok FROM fetch_runs),
logged AS (SELECT DISTINCT ON (response_id) * FROM weather_responses),
fetched AS (
  SELECT run_id, COUNT(*) AS requested,
         COUNT(*) FILTER (WHERE NOT coalesce(http_status = 200 AND payload IS NOT NULL AND json_valid(payload), false)) AS failed
  FROM logged GROUP BY run_id),
chosen AS (
  SELECT c.response_id, c.run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, location_code ORDER BY loaded_at DESC, response_id DESC) AS rn
    FROM logged WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)) c
  JOIN runs r ON r.run_id = c.run_id AND r.catalogue_ok
  WHERE rn = 1),
days AS (SELECT d.location_code, d.obs_date, d.position, c.run_id FROM ({PAYLOAD_DAILY_ROWS_SQL}) d
         JOIN chosen c ON c.response_id = d.response_id),
cand AS (SELECT run_id, COUNT(*) AS candidate_rows FROM days GROUP BY run_id),
rej AS (SELECT c.run_id, COUNT(*) AS rejected FROM ({PAYLOAD_REJECTS_SQL}) j
        JOIN chosen c ON c.response_id = j.response_id GROUP BY c.run_id),
first AS (
  SELECT * FROM (
    SELECT days.*, row_number() OVER (PARTITION BY location_code, obs_date
                                      ORDER BY r.as_of, r.started_at, r.run_id, position) AS rn
    FROM days JOIN runs r ON r.run_id = days.run_id)
  WHERE rn = 1),
ins AS (
  SELECT run_id, COUNT(*) AS inserted_rows FROM first f
  WHERE NOT EXISTS (SELECT 1 FROM daily_weather d
                    WHERE d.country_code IS NOT DISTINCT FROM f.location_code AND d.obs_date = f.obs_date)
  GROUP BY run_id)
SELECT r.region, r.run_id, r.as_of, r.catalogue_ok,
       coalesce(requested, 0) AS requested, coalesce(failed, 0) AS failed,
       coalesce(candidate_rows, 0) AS candidate_rows, coalesce(inserted_rows, 0) AS inserted_rows,
       coalesce(rejected, 0) AS rejected,
       CAST(SUM(coalesce(inserted_rows, 0)) OVER (PARTITION BY r.region ORDER BY r.as_of, r.started_at, r.run_id
                                               ROWS UNBOUNDED PRECEDING) AS BIGINT) AS inserted_total
FROM runs r LEFT JOIN fetched USING (run_id) LEFT JOIN cand USING (run_id)
LEFT JOIN ins USING (run_id) LEFT JOIN rej USING (run_id)
"""
