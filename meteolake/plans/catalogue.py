"""Country catalogue snapshots: flattening, validation, history and requests.

A catalogue snapshot is one JSON array of country objects.  Only a few fields
matter: ``cca3``, ``name.common``, ``capital`` (a list) and
``capitalInfo.latlng`` (latitude, longitude).  Two filters decide what a record
does, and they differ on purpose:

* *fetchable* - weather is requested when ``capital`` is a non-empty array
  and ``latlng`` has exactly two elements (nulls allowed);
* *in the dimension* - a record enters the dimension when the first
  ``latlng`` element exists and is not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import json as J
from meteolake.functions.dates import window_end, window_start
from meteolake.operators.keys import anti_join_null_safe, distinct_by, latest_per_key
from meteolake.schemas import DAILY_MEASURES, UNKNOWN_CAPITAL, UNKNOWN_CODE


def successful_snapshots(snapshots: DataFrame) -> DataFrame:
    """Status-200 snapshots, each logged snapshot once."""
    return distinct_by(snapshots.where(F.col("http_status") == 200), ["snapshot_id"])


def good_catalogues(snapshots: DataFrame) -> DataFrame:
    """Snapshots that hold a catalogue - status 200 and a JSON array - each logged one once."""
    ok = (F.col("http_status") == 200) & J.is_array(J.parse(F.col("payload")))
    return distinct_by(snapshots.where(ok), ["snapshot_id"])


def country_records(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each snapshot's country array.

    Columns: the ``keep`` columns, ``position`` (0-based), the raw fields
    ``cca3``, ``common_name``, ``capitals`` (array), ``latlng`` (array), and
    the flags ``cca3_present`` (the key exists, even when null) and
    ``capital_present``.  Elements that are not objects give all-null fields.
    """
    keep = keep if keep is not None else ["snapshot_id", "run_id", "region", "loaded_at"]
    arr = J.get(J.parse(F.col("payload")), "$", "array<variant>")
    elems = snapshots.select(*keep, F.posexplode(arr).alias("position", "__e"))
    e = F.col("__e")
    cca3_v = J.get(e, "$.cca3")
    capital_v = J.get(e, "$.capital")
    return elems.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        J.get(e, "$.cca3", "string").alias("cca3"),
        # A key present with JSON null reads back as a VOID variant, a missing key as NULL.
        cca3_v.isNotNull().alias("cca3_present"),
        J.get(e, "$.name.common", "string").alias("common_name"),
        F.when(J.is_array(capital_v), J.get(capital_v, "$", "array<string>")).alias("capitals"),
        capital_v.isNotNull().alias("capital_present"),
        J.get(e, "$.capitalInfo.latlng", "array<double>").alias("latlng"),
    )


def _fetchable(rec=None) -> Column:
    return F.coalesce((F.size("capitals") > 0) & (F.size("latlng") == 2), F.lit(False))


def _locatable() -> Column:
    return F.coalesce(F.get(F.col("latlng"), 0).isNotNull(), F.lit(False))


def catalogue_countries_df(snapshots: DataFrame) -> DataFrame:
    recs = country_records(successful_snapshots(snapshots), keep=["snapshot_id", "region"])
    return recs.select(
        "snapshot_id", "region", "position", "cca3", "common_name",
        F.size("capitals").cast("int").alias("capital_count"),
        F.get(F.col("capitals"), 0).alias("first_capital"),
        F.size("latlng").cast("int").alias("latlng_size"),
        F.get(F.col("latlng"), 0).alias("latitude"),
        F.get(F.col("latlng"), 1).alias("longitude"),
    )


def catalogue_record_shapes_df(snapshots: DataFrame) -> DataFrame:
    recs = country_records(successful_snapshots(snapshots), keep=["snapshot_id"])
    reason = (F.when(F.coalesce(F.size("capitals"), F.lit(0)) == 0, F.lit("no_capital"))
              .when(F.coalesce(F.size("latlng"), F.lit(0)) == 0, F.lit("no_coordinates"))
              .when(F.size("latlng") != 2, F.lit("bad_coordinate_count"))
              .when(F.get(F.col("latlng"), 0).isNull(), F.lit("null_latitude"))
              .when(F.col("cca3").isNull(), F.lit("null_code"))
              .when(F.col("common_name").isNull(), F.lit("no_name"))
              .otherwise(F.lit("ok")))
    return recs.select("snapshot_id", "position", "cca3",
                       _fetchable().alias("fetchable"), _locatable().alias("in_dimension"),
                       reason.alias("reason"))


def _record_fields() -> list[Column]:
    return [F.col("common_name"), F.get(F.col("capitals"), 0), F.get(F.col("latlng"), 0), F.get(F.col("latlng"), 1)]


def duplicate_codes_in_snapshot_df(snapshots: DataFrame) -> DataFrame:
    recs = country_records(successful_snapshots(snapshots), keep=["snapshot_id"]).where(F.col("cca3").isNotNull())
    # The whole latlng array counts here, not only the two coordinates.
    fields = F.struct(F.col("common_name").alias("n"), F.get(F.col("capitals"), 0).alias("c"),
                      F.col("latlng").alias("l"))
    # Identical records hash equal; count distinct field tuples null-safely via to_json.
    return (recs.groupBy("snapshot_id", "cca3")
            .agg(F.count(F.lit(1)).cast("int").alias("occurrences"),
                 F.max("position").cast("int").alias("winning_position"),
                 (F.count_distinct(F.to_json(fields)) > 1).alias("differs"))
            .where(F.col("occurrences") > 1))


def dimension_records(recs: DataFrame) -> DataFrame:
    """Dimension fields of records that have a latitude (see module doc)."""
    capital = (F.when(F.size("capitals") > 0, F.get(F.col("capitals"), 0))
               .otherwise(F.lit(UNKNOWN_CAPITAL)))
    return recs.where(_locatable()).select(
        *[c for c in recs.columns if c in ("snapshot_id", "run_id", "region", "loaded_at", "position")],
        F.col("cca3").alias("country_code"),
        F.col("common_name").alias("country_name"),
        capital.alias("capital"),
        F.get(F.col("latlng"), 0).alias("latitude"),
        F.get(F.col("latlng"), 1).alias("longitude"),
    )


def catalogue_snapshot_diff_df(snapshots: DataFrame) -> DataFrame:
    """Countries added, removed or changed between a region's consecutive snapshots.

    Each record is set beside its successor's and its predecessor's by one grouping.  Spark takes records unfolded from
    payloads for much smaller than they are, and would send one side of a join of them through the driver.
    """
    w = Window.partitionBy("region").orderBy("loaded_at", "snapshot_id")
    order = successful_snapshots(snapshots.select("snapshot_id", "region", "loaded_at", "http_status")).select(
        "snapshot_id", F.lag("snapshot_id").over(w).alias("before"), F.lead("snapshot_id").over(w).alias("after"))
    snaps = successful_snapshots(snapshots.select("snapshot_id", "http_status", "payload")).join(order.hint("merge"), "snapshot_id")
    recs = country_records(snaps, keep=["snapshot_id", "before", "after"]).where(F.col("cca3").isNotNull())
    # Within a snapshot the highest position wins.
    latest = latest_per_key(
        recs.select("snapshot_id", "before", "after", "cca3", "position",
                    F.struct(*[c.alias(f"f{i}") for i, c in enumerate(_record_fields())]).alias("fields")),
        ["snapshot_id", "cca3"], ["position"])
    absent = F.lit(None).cast(latest.schema["fields"].dataType)
    side = lambda snapshot, previous, new, old: F.struct(
        F.col(snapshot).alias("snapshot_id"), F.col(previous).alias("previous_snapshot_id"), new.alias("new"), old.alias("old"))
    sides = latest.select("cca3", F.inline(F.array(side("snapshot_id", "before", F.col("fields"), absent),
                                                   side("after", "snapshot_id", absent, F.col("fields")))))
    compared = (sides.where(F.col("snapshot_id").isNotNull() & F.col("previous_snapshot_id").isNotNull())
                .groupBy("snapshot_id", "cca3", "previous_snapshot_id").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("new").eqNullSafe(F.col("old")), "changed"))
    return compared.select("snapshot_id", "cca3", "previous_snapshot_id", change.alias("change")).where(F.col("change").isNotNull())


def catalogue_snapshot_log_df(snapshots: DataFrame) -> DataFrame:
    arr = J.get(J.parse(F.col("payload")), "$", "array<variant>")
    return (successful_snapshots(snapshots)
            .select("snapshot_id", "run_id", "region", "loaded_at", "payload",
                    F.size(arr).cast("int").alias("countries"))
            .where(F.col("countries").isNotNull()))


def failed_catalogue_fetches(snapshots: DataFrame) -> DataFrame:
    """Catalogue fetches that did not succeed, for reporting."""
    return distinct_by(snapshots.where(F.col("http_status") != 200), ["snapshot_id"]).select(
        "snapshot_id", "run_id", "region", "loaded_at", "http_status")


def latest_catalogue_snapshot_df(snapshots: DataFrame) -> DataFrame:
    ok = snapshots.where((F.col("http_status") == 200) & F.col("payload").isNotNull())
    return latest_per_key(ok.select("region", "snapshot_id", "run_id", "loaded_at", "payload"),
                          ["region"], ["loaded_at", "snapshot_id"])


HISTORY_FIELDS = ["country_name", "capital", "latitude", "longitude"]
HISTORY_COLUMNS = ["country_code", "valid_from", "valid_to", *HISTORY_FIELDS, "is_current"]


def _snapshot_dimension_records(snapshots: DataFrame) -> DataFrame:
    """Per (snapshot, code) the dimension fields, the highest position winning."""
    recs = dimension_records(country_records(successful_snapshots(snapshots),
                                             keep=["snapshot_id", "loaded_at"]))
    recs = recs.where(F.col("country_code").isNotNull())
    return latest_per_key(recs, ["snapshot_id", "country_code"], ["position"]).select(
        "country_code", "loaded_at", "snapshot_id", *HISTORY_FIELDS)


def _versions(recs: DataFrame) -> DataFrame:
    """Collapse each code's records, ordered by load time, into versions.

    A version starts where the fields differ (null-safe) from the previous
    record; it is valid until the next version starts.  The window runs per
    code over its records, one per snapshot.
    """
    w = Window.partitionBy("country_code").orderBy("loaded_at", "snapshot_id")
    prev = F.lag(F.struct(*HISTORY_FIELDS)).over(w)
    starts = (recs.withColumn("__prev", prev)
              .where(F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(F.struct(*HISTORY_FIELDS))))
    return starts.select(
        "country_code",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        *HISTORY_FIELDS,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def dimension_versions(snapshots: DataFrame) -> DataFrame:
    """Validity intervals of each code's name, capital and coordinates."""
    return _versions(_snapshot_dimension_records(snapshots))


def merge_dimension_history(open_versions: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new snapshots into a stored history; return ``(closed, still_open)``.

    ``open_versions`` holds the current version of each code (``valid_to``
    NULL).  Each open version is placed before the code's new records and the
    versions are rebuilt from there, so a record equal to the open version
    extends it and a changed one closes it.  ``closed`` holds only versions
    closed by this merge (to append to the stored closed versions, which are
    never rewritten); ``still_open`` is the next set of open versions.
    Records loaded at or before a code's open version are taken as merged
    already, so passing a snapshot twice changes nothing.
    """
    stored = open_versions.select(
        "country_code", F.col("valid_from").alias("loaded_at"),
        F.lit(None).cast("bigint").alias("snapshot_id"), *HISTORY_FIELDS)
    fresh = _snapshot_dimension_records(snapshots)
    since = open_versions.select(F.col("country_code").alias("__k"), F.col("valid_from").alias("__from"))
    fresh = (fresh.join(since, fresh["country_code"] == since["__k"], "left")
             .where(F.col("__from").isNull() | (F.col("loaded_at") > F.col("__from")))
             .select(*stored.columns))
    versions = _versions(stored.unionByName(fresh))
    return versions.where(F.col("valid_to").isNotNull()), versions.where(F.col("valid_to").isNull())


def run_context(runs: DataFrame, run_id: int | None = None):
    """The run row for ``run_id``; by default the latest run.

    Returns a Row with ``run_id``, ``region``, ``as_of``, ``started_at`` and
    ``finished_at`` - one small row brought to the driver to parameterise plans.
    """
    if run_id is None:
        row = runs.orderBy(F.desc("as_of"), F.desc("started_at"), F.desc("run_id")).limit(1).first()
    else:
        row = runs.where(F.col("run_id") == F.lit(run_id)).limit(1).first()
    if row is None:
        raise ValueError(f"no run {run_id!r}")
    return row


def request_key(recs_code: str = "cca3") -> Column:
    """Request key of a record: its code, the placeholder when the key is missing."""
    return F.when(F.col("cca3_present"), F.col(recs_code)).otherwise(F.lit(UNKNOWN_CODE))


def weather_requests_df(runs: DataFrame, snapshots: DataFrame, run_id: int | None = None) -> DataFrame:
    run = run_context(runs, run_id)
    snap = successful_snapshots(snapshots.where(F.col("run_id") == F.lit(run.run_id)))
    return requests_from_catalogues(snap.withColumn("as_of", F.lit(run.as_of)))


def requests_from_catalogues(catalogues: DataFrame) -> DataFrame:
    """The weather requests of any number of runs; ``catalogues`` has ``run_id``, ``as_of`` and ``payload``."""
    recs = country_records(catalogues, keep=["run_id", "as_of"]).where(_fetchable())
    return recs.select(
        F.col("run_id"), "position",
        request_key().alias("request_key"),
        F.get(F.col("latlng"), 0).alias("latitude"),
        F.get(F.col("latlng"), 1).alias("longitude"),
        window_start(F.col("as_of")).alias("start_date"),
        window_end(F.col("as_of")).alias("end_date"),
        F.array(*[F.lit(m) for m in DAILY_MEASURES]).alias("measures"),
        F.lit("auto").alias("timezone"),
    )


def resume_stopped_runs_df(runs: DataFrame, snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    stopped = runs.where(F.col("finished_at").isNull()).select("run_id", "as_of")
    snap = successful_snapshots(snapshots).join(stopped.select("run_id"), "run_id", "left_semi")
    recs = country_records(snap, keep=["run_id"]).where(_fetchable()).select(
        "run_id", "position", request_key().alias("location_code"),
        F.get(F.col("latlng"), 0).alias("latitude"), F.get(F.col("latlng"), 1).alias("longitude"))
    owed = latest_per_key(recs, ["run_id", "location_code"], ["position"])
    answered = responses.where(F.col("http_status").isin(200, 404)).select("run_id", "location_code")
    todo = anti_join_null_safe(owed, answered, ["run_id", "location_code"])
    return todo.join(stopped, "run_id").select(
        "run_id", "location_code", "latitude", "longitude",
        window_start(F.col("as_of")).alias("start_date"), window_end(F.col("as_of")).alias("end_date"))


# Reference SQL (DuckDB) over the input tables, used by the tests.
LATEST_CATALOGUE_SNAPSHOT_SQL = """
SELECT region, snapshot_id, run_id, loaded_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY loaded_at DESC, snapshot_id DESC) AS rn
  FROM catalogue_snapshots WHERE http_status = 200 AND payload IS NOT NULL)
WHERE rn = 1
"""

CATALOGUE_SNAPSHOT_LOG_SQL = """
SELECT snapshot_id, run_id, region, loaded_at, payload, CAST(json_array_length(payload) AS INTEGER) AS countries
FROM (SELECT DISTINCT ON (snapshot_id) * FROM catalogue_snapshots WHERE http_status = 200)
WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
"""

# The country records of every successful snapshot, flattened with DuckDB's
# JSON functions: one row per array element, fields as ``country_records``.
COUNTRY_RECORDS_SQL = """
    SELECT snapshot_id, run_id, region, loaded_at, CAST(i AS INTEGER) AS position,
           json_extract_string(el, '$.cca3') AS cca3,
           json_extract(el, '$.cca3') IS NOT NULL AS cca3_present,
           json_extract_string(el, '$.name.common') AS common_name,
           CASE WHEN json_type(el, '$.capital') = 'ARRAY' THEN CAST(json_array_length(el, '$.capital') AS INTEGER) END
               AS capital_count,
           CASE WHEN json_type(el, '$.capital') = 'ARRAY' THEN json_extract_string(el, '$.capital[0]') END
               AS first_capital,
           CASE WHEN json_type(el, '$.capitalInfo.latlng') = 'ARRAY'
                THEN CAST(json_array_length(el, '$.capitalInfo.latlng') AS INTEGER) END AS latlng_size,
           CASE WHEN json_type(el, '$.capitalInfo.latlng') = 'ARRAY'
                THEN TRY_CAST(json_extract(el, '$.capitalInfo.latlng') AS DOUBLE[]) END AS latlng,
           el
    FROM (SELECT *, json_extract(payload, '$[' || i || ']') AS el
          FROM (SELECT DISTINCT ON (snapshot_id) * FROM catalogue_snapshots WHERE http_status = 200) s,
               range(CAST(CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
                               THEN json_array_length(payload) ELSE 0 END AS BIGINT)) r(i))"""

CATALOGUE_COUNTRIES_SQL = f"""
SELECT snapshot_id, region, position, cca3, common_name, capital_count, first_capital, latlng_size,
       latlng[1] AS latitude, latlng[2] AS longitude
FROM ({COUNTRY_RECORDS_SQL})
"""

CATALOGUE_RECORD_SHAPES_SQL = f"""
SELECT snapshot_id, position, cca3,
       coalesce(capital_count > 0 AND latlng_size = 2, false) AS fetchable,
       coalesce(latlng[1] IS NOT NULL, false) AS in_dimension,
       CASE WHEN coalesce(capital_count, 0) = 0 THEN 'no_capital'
            WHEN coalesce(latlng_size, 0) = 0 THEN 'no_coordinates'
            WHEN latlng_size <> 2 THEN 'bad_coordinate_count'
            WHEN latlng[1] IS NULL THEN 'null_latitude'
            WHEN cca3 IS NULL THEN 'null_code'
            WHEN common_name IS NULL THEN 'no_name'
            ELSE 'ok' END AS reason
FROM ({COUNTRY_RECORDS_SQL})
"""

DUPLICATE_CODES_IN_SNAPSHOT_SQL = f"""
SELECT snapshot_id, cca3, CAST(count(*) AS INTEGER) AS occurrences, CAST(max(position) AS INTEGER) AS winning_position,
       count(DISTINCT {{'n': common_name, 'c': first_capital, 'l': latlng}}) > 1 AS differs
FROM ({COUNTRY_RECORDS_SQL}) WHERE cca3 IS NOT NULL
GROUP BY snapshot_id, cca3 HAVING count(*) > 1
"""

# Dimension fields per (snapshot, code), the highest position winning.
_SNAPSHOT_DIMENSION_SQL = f"""
    SELECT snapshot_id, region, loaded_at, cca3 AS country_code, common_name AS country_name,
           CASE WHEN coalesce(capital_count, 0) > 0 THEN first_capital ELSE 'Tundmatu' END AS capital,
           latlng[1] AS latitude, latlng[2] AS longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, cca3 ORDER BY position DESC) AS rn
          FROM ({COUNTRY_RECORDS_SQL}) WHERE cca3 IS NOT NULL AND latlng[1] IS NOT NULL)
    WHERE rn = 1"""

DIMENSION_HISTORY_SQL = f"""
SELECT country_code, valid_from, lead(valid_from) OVER w AS valid_to, country_name, capital, latitude, longitude,
       lead(valid_from) OVER w IS NULL AS is_current
FROM (
  SELECT country_code, loaded_at AS valid_from, snapshot_id, country_name, capital, latitude, longitude,
         lag({{'n': country_name, 'c': capital, 'la': latitude, 'lo': longitude}})
             OVER (PARTITION BY country_code ORDER BY loaded_at, snapshot_id) AS prev
  FROM ({_SNAPSHOT_DIMENSION_SQL}))
WHERE prev IS NULL OR prev IS DISTINCT FROM {{'n': country_name, 'c': capital, 'la': latitude, 'lo': longitude}}
WINDOW w AS (PARTITION BY country_code ORDER BY valid_from, snapshot_id)
"""

CATALOGUE_SNAPSHOT_DIFF_SQL = f"""
WITH snaps AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY region ORDER BY loaded_at, snapshot_id) AS previous_snapshot_id
  FROM (SELECT DISTINCT ON (snapshot_id) * FROM catalogue_snapshots WHERE http_status = 200)),
recs AS (
  SELECT snapshot_id, cca3, {{'n': common_name, 'c': first_capital, 'la': latlng[1], 'lo': latlng[2]}} AS f
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, cca3 ORDER BY position DESC) AS rn
        FROM ({COUNTRY_RECORDS_SQL}) WHERE cca3 IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT * FROM snaps WHERE previous_snapshot_id IS NOT NULL)
SELECT p.snapshot_id, n.cca3, p.previous_snapshot_id,
       CASE WHEN o.cca3 IS NULL THEN 'added' ELSE 'changed' END AS change
FROM pairs p JOIN recs n ON n.snapshot_id = p.snapshot_id
LEFT JOIN recs o ON o.snapshot_id = p.previous_snapshot_id AND o.cca3 = n.cca3
WHERE o.cca3 IS NULL OR o.f IS DISTINCT FROM n.f
UNION ALL
SELECT p.snapshot_id, o.cca3, p.previous_snapshot_id, 'removed' AS change
FROM pairs p JOIN recs o ON o.snapshot_id = p.previous_snapshot_id
WHERE NOT EXISTS (SELECT 1 FROM recs n WHERE n.snapshot_id = p.snapshot_id AND n.cca3 = o.cca3)
"""

# The run a one-run job takes by default: the latest by as_of, started_at, run_id.
_LATEST_RUN_ROW_SQL = "(SELECT * FROM fetch_runs ORDER BY as_of DESC, started_at DESC, run_id DESC LIMIT 1)"
_MEASURE_LIST_SQL = ("['temperature_2m_max', 'temperature_2m_min', 'precipitation_sum', 'wind_speed_10m_max', "
                     "'sunshine_duration']")

WEATHER_REQUESTS_SQL = f"""
SELECT r.run_id, c.position, CASE WHEN c.cca3_present THEN c.cca3 ELSE 'TUNDMATU' END AS request_key,
       c.latlng[1] AS latitude, c.latlng[2] AS longitude,
       CAST(r.as_of - 33 AS DATE) AS start_date, CAST(r.as_of - 3 AS DATE) AS end_date,
       {_MEASURE_LIST_SQL} AS measures, 'auto' AS timezone
FROM ({COUNTRY_RECORDS_SQL}) c JOIN {_LATEST_RUN_ROW_SQL} r ON r.run_id = c.run_id
WHERE coalesce(c.capital_count > 0 AND c.latlng_size = 2, false)
"""

RESUME_STOPPED_RUNS_SQL = f"""
WITH stopped AS (SELECT run_id, as_of FROM fetch_runs WHERE finished_at IS NULL),
recs AS (
  SELECT run_id, position, CASE WHEN cca3_present THEN cca3 ELSE 'TUNDMATU' END AS location_code,
         latlng[1] AS latitude, latlng[2] AS longitude
  FROM ({COUNTRY_RECORDS_SQL})
  WHERE run_id IN (SELECT run_id FROM stopped) AND coalesce(capital_count > 0 AND latlng_size = 2, false)),
owed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, location_code ORDER BY position DESC) AS rn
                        FROM recs) WHERE rn = 1)
SELECT o.run_id, o.location_code, o.latitude, o.longitude,
       CAST(s.as_of - 33 AS DATE) AS start_date, CAST(s.as_of - 3 AS DATE) AS end_date
FROM owed o JOIN stopped s ON s.run_id = o.run_id
WHERE NOT EXISTS (SELECT 1 FROM weather_responses w
                  WHERE w.run_id = o.run_id AND w.location_code IS NOT DISTINCT FROM o.location_code
                    AND w.http_status IN (200, 404))
"""

# The dimension after the default run's load: the region's newest snapshot
# up to the run's as_of, upserted into the stored dimension.
DIMENSION_LOAD_RUN_SQL = f"""
WITH r AS {_LATEST_RUN_ROW_SQL},
snap AS (
  SELECT s.snapshot_id FROM catalogue_snapshots s JOIN fetch_runs fr ON fr.run_id = s.run_id, r
  WHERE s.http_status = 200 AND fr.region = r.region AND fr.as_of <= r.as_of
  ORDER BY s.loaded_at DESC, s.snapshot_id DESC LIMIT 1),
recs AS (
  SELECT cca3 AS country_code, common_name AS country_name,
         CASE WHEN coalesce(capital_count, 0) > 0 THEN first_capital ELSE 'Tundmatu' END AS capital,
         latlng[1] AS latitude, latlng[2] AS longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY cca3 ORDER BY position DESC) AS rn
        FROM ({COUNTRY_RECORDS_SQL}) WHERE snapshot_id IN (SELECT snapshot_id FROM snap) AND latlng[1] IS NOT NULL)
  WHERE rn = 1)
SELECT d.country_code, d.country_name, d.capital, d.latitude, d.longitude FROM country_dimension d
WHERE NOT EXISTS (SELECT 1 FROM recs WHERE recs.country_code IS NOT DISTINCT FROM d.country_code)
UNION ALL
SELECT * FROM recs
"""
