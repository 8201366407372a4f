"""Weather payloads: validation, flattening into daily rows, rejects.

A weather response body is a JSON object whose ``daily`` member holds six
arrays aligned by position: ``time`` and the five measures.  Flattening
follows these rules:

* a payload that is not JSON, has no non-empty ``daily`` object, lacks one of
  the six arrays (or has a non-array in its place), or holds a measure
  element that is neither a number nor null is rejected whole;
* otherwise positions 0 .. shortest length - 1 become day rows; days past
  the shortest array are cut off, not rejected;
* a day whose ``time`` is not a strict ``yyyy-MM-dd`` date is rejected;
* null measures become 0.0 (or stay null in the keep-nulls variant), and
  sunshine seconds become hours with two decimals, binary ties to even.

Everything is column expressions over one ``try_parse_json`` per payload; no
row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import json as J
from meteolake.functions.dates import strict_iso_date
from meteolake.functions.numeric import round_half_even_binary, zero_fill
from meteolake.operators.keys import distinct_by
from meteolake.schemas import DAILY_MEASURES, MEASURE_TO_FACT

ARRAYS = ["time", *DAILY_MEASURES]
FACT_MEASURES = [MEASURE_TO_FACT[m] for m in DAILY_MEASURES]


def usable_flag(status: Column | str = "http_status", payload: Column | str = "payload") -> Column:
    """A response is usable when it has status 200 and a body that is valid JSON."""
    status = F.col(status) if isinstance(status, str) else status
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce((status == 200) & J.parse(payload).isNotNull(), F.lit(False))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each logged response once (rows repeated in the log are copies)."""
    return distinct_by(responses, ["response_id"])


def spread(responses: DataFrame) -> DataFrame:
    """Deal the rows over all cores if the input has fewer splits than cores, as parsing takes most of the time.

    A larger input keeps every core busy as it is, and its payloads stay where they are.
    """
    few = responses.rdd.getNumPartitions() < responses.sparkSession.sparkContext.defaultParallelism
    return responses.repartition("response_id") if few else responses


_TYPED_DAILY = ("daily struct<time: array<string>, "
                + ", ".join(f"{m}: array<double>" for m in DAILY_MEASURES) + ">")


def _once(*cols: Column) -> Column:
    """Wrap values in a one-row generator.

    Catalyst pushes filters down through projections and inlines the
    projected expressions, which would repeat a JSON parse for every
    reference.  Predicates are never pushed below a generator, so values
    produced by one are computed exactly once per row.
    """
    return F.explode(F.array(F.struct(*cols)))


def parse_weather_payloads(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse payloads and classify them.

    Adds ``payload_reject`` (``not_json``, ``no_daily``, ``missing_array``,
    ``bad_number`` or NULL when the payload can load), the ``time`` array as
    text, the five measure arrays as doubles and ``shortest`` (the length of
    the shortest of the six arrays, NULL for a rejected payload).  ``keep``
    lists the input columns to carry along (default: all but the payload).

    The payload is parsed twice, each time once: to VARIANT, which decides
    validity and the JSON type of every array (a number sent as text is
    caught here), and with a typed ``from_json``, the fast path to the values.
    """
    keep = keep if keep is not None else [c for c in responses.columns if c != "payload"]
    payload = F.col("payload")
    parsed = responses.select(*keep, _once(J.parse(payload).alias("v"),
                                           F.from_json(payload, _TYPED_DAILY).alias("j")).alias("__p"))
    v = F.col("__p.v")
    kinds = parsed.select(*keep, "__p", _once(
        *[J.kind(J.get(v, f"$.daily.{a}")).alias(a) for a in ARRAYS]).alias("__k"))
    all_arrays = None
    for a in ARRAYS:
        c = F.coalesce(F.col(f"__k.{a}").startswith("ARRAY<"), F.lit(False))
        all_arrays = c if all_arrays is None else all_arrays & c
    all_numeric = None
    for m in DAILY_MEASURES:
        c = F.coalesce(F.col(f"__k.{m}").rlike(J.NUMERIC_ARRAY), F.lit(False))
        all_numeric = c if all_numeric is None else all_numeric & c
    # With all six arrays present ``daily`` is a non-empty object, so the
    # object check (which copies the object) runs only for the rare payloads
    # that miss an array.
    reject = (F.when(v.isNull(), F.lit("not_json"))
              .when(all_arrays & all_numeric, F.lit(None).cast("string"))
              .when(all_arrays, F.lit("bad_number"))
              .when(~J.is_non_empty_object(J.get(v, "$.daily")), F.lit("no_daily"))
              .otherwise(F.lit("missing_array")))
    out = kinds.select(*keep, reject.alias("payload_reject"),
                       *[F.col(f"__p.j.daily.{a}").alias(a) for a in ARRAYS])
    sizes = [F.size(F.col(a)) for a in ARRAYS]
    return out.withColumn(
        "shortest", F.when(F.col("payload_reject").isNull(), F.least(*sizes)).cast("int"))


def _first_of_date() -> Column:
    """For each position whether no earlier one has the same time."""
    time = F.col("time")
    return F.when(F.size(F.array_distinct(time)) == F.size(time), F.array_repeat(F.lit(True), F.size(time))).otherwise(
        F.transform(time, lambda t, i: F.array_position(time, t) == i + 1))


def _days(parsed: DataFrame, keep: list[str], repeats: bool = True) -> DataFrame:
    """Positions below the shortest length of loadable payloads, one row each; without ``repeats`` only the first of each time."""
    if not repeats:
        first = parsed.withColumn("first", _first_of_date())
        zipped = F.slice(F.arrays_zip(*ARRAYS, "first"), 1, F.col("shortest"))
        days = first.select(*keep, F.posexplode(zipped).alias("position", "__d")).where("__d.first")
        return _day_columns(days, keep)
    zipped = F.arrays_zip(*[F.col(a) for a in ARRAYS])
    # A rejected payload has a NULL length, so its slice is NULL and explodes to nothing.
    cut = F.slice(zipped, 1, F.col("shortest"))
    return _day_columns(parsed.select(*keep, F.posexplode(cut).alias("position", "__d")), keep)


def _day_columns(days: DataFrame, keep: list[str]) -> DataFrame:
    return days.select(*keep, "position",
                       F.col("__d.time").alias("raw_time"),
                       strict_iso_date(F.col("__d.time")).alias("obs_date"),
                       *[F.col(f"__d.{m}").alias(m) for m in DAILY_MEASURES])


def daily_rows_from_parsed(parsed: DataFrame, keep: list[str], fill_nulls: bool = True, repeats: bool = True) -> DataFrame:
    """Day rows with a valid date; measures zero-filled unless ``fill_nulls`` is False.

    Without ``repeats`` a date that a payload lists several times gives one row, that of the lowest position.
    """
    days = _days(parsed, keep, repeats).where(F.col("obs_date").isNotNull())
    measures = []
    for m in DAILY_MEASURES:
        src = F.col(m)
        if m == "sunshine_duration":
            secs = zero_fill(src) if fill_nulls else src
            measures.append(round_half_even_binary(secs / F.lit(3600.0), 2).alias(MEASURE_TO_FACT[m]))
        else:
            measures.append((zero_fill(src) if fill_nulls else src).alias(MEASURE_TO_FACT[m]))
    return days.select(*keep, F.col("position").cast("int").alias("position"), "obs_date", *measures)


ROW_KEEP = ["response_id", "location_code", "loaded_at"]


def payload_daily_rows_df(responses: DataFrame, fill_nulls: bool = True, copies: bool = False, repeats: bool = True) -> DataFrame:
    """The day rows of every loadable payload; without ``repeats`` only the first of each date in a payload.

    With ``copies`` a response that is logged several times gives its rows several times.  Callers that keep
    one row per key lose nothing by that, and no payload has to be moved to drop the copies first.
    """
    usable = responses.where(F.col("http_status") == 200)
    usable = usable.select(*ROW_KEEP, "payload")
    parsed = parse_weather_payloads(spread(usable) if copies else distinct_responses(usable), keep=ROW_KEEP)
    return daily_rows_from_parsed(parsed, ROW_KEEP, fill_nulls, repeats)


def payload_rejects_df(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Whole payloads and single days that cannot load, with a reason.

    ``keep`` lists the response columns carried along (default: the response
    id and location code).
    """
    keep = keep or ["response_id", "location_code"]
    ok = responses.where(F.col("http_status") == 200)
    rejects = rejects_from_parsed(parse_weather_payloads(spread(ok.select(*keep, "payload")), keep=keep), keep)
    # Copies of a logged response are dropped here, where few rows are left and none holds a payload.
    return distinct_by(rejects, ["response_id", "position"])


def rejects_from_parsed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rejects of parsed payloads: whole ones (``position`` NULL) and days with a bad date."""
    # One pass over the parse: a rejected payload (NULL length) explodes to a
    # single slot without a position, a loadable one to one slot per day.
    slots = parsed.select(*keep, "payload_reject", F.posexplode_outer(
        F.slice(F.col("time"), 1, F.col("shortest"))).alias("position", "raw_time"))
    whole = F.col("payload_reject").isNotNull()
    bad_date = F.col("position").isNotNull() & strict_iso_date(F.col("raw_time")).isNull()
    return (slots.where(whole | bad_date)
            .select(*keep, F.col("position").cast("int").alias("position"),
                    F.coalesce(F.col("payload_reject"), F.lit("bad_date")).alias("reason"),
                    F.when(~whole, F.col("raw_time")).alias("raw_value")))


def truncated_day_counts_df(responses: DataFrame) -> DataFrame:
    keep = ["response_id", "location_code"]
    ok = responses.where(F.col("http_status") == 200)
    v = ok.select(*keep, J.parse(F.col("payload")).alias("__v")).where(F.col("__v").isNotNull())
    raw = {a: J.get(F.col("__v"), f"$.daily.{a}") for a in ARRAYS}
    all_arrays = None
    for a in ARRAYS:
        c = J.is_array(raw[a])
        all_arrays = c if all_arrays is None else all_arrays & c
    lengths = v.where(all_arrays).select(
        *keep, *[F.size(J.get(raw[a], "$", "array<variant>")).alias(f"len_{a}") for a in ARRAYS])
    lens = [F.col(f"len_{a}") for a in ARRAYS]
    cut = (lengths
           .select(*keep, F.col("len_time").cast("int").alias("time_length"),
                    F.greatest(*lens).cast("int").alias("longest"),
                    F.least(*lens).cast("int").alias("shortest"))
           .withColumn("days_lost", (F.col("longest") - F.col("shortest")).cast("int"))
           .where(F.col("days_lost") > 0))
    return distinct_responses(cut)


# Reference SQL (DuckDB) over the input tables, used by the tests.  It states
# the flattening rules with DuckDB's JSON functions, independently of the
# VARIANT-based expressions above.
_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
_CLASSIFIED_SQL = f"""
    SELECT response_id, location_code, loaded_at, payload,
      CASE
        WHEN payload IS NULL OR NOT json_valid(payload) THEN 'not_json'
        WHEN coalesce(json_type(payload, '$.daily') <> 'OBJECT', true)
             OR len(json_keys(payload, '$.daily')) = 0 THEN 'no_daily'
        WHEN NOT (coalesce(json_type(payload, '$.daily.time') = 'ARRAY', false)
             AND coalesce(json_type(payload, '$.daily.temperature_2m_max') = 'ARRAY', false)
             AND coalesce(json_type(payload, '$.daily.temperature_2m_min') = 'ARRAY', false)
             AND coalesce(json_type(payload, '$.daily.precipitation_sum') = 'ARRAY', false)
             AND coalesce(json_type(payload, '$.daily.wind_speed_10m_max') = 'ARRAY', false)
             AND coalesce(json_type(payload, '$.daily.sunshine_duration') = 'ARRAY', false)) THEN 'missing_array'
        WHEN NOT (coalesce(list_bool_and(list_transform(json_extract(payload, '$.daily.temperature_2m_max[*]'), lambda e: json_type(e) IN {_NUMERIC_TYPES})), true)
             AND coalesce(list_bool_and(list_transform(json_extract(payload, '$.daily.temperature_2m_min[*]'), lambda e: json_type(e) IN {_NUMERIC_TYPES})), true)
             AND coalesce(list_bool_and(list_transform(json_extract(payload, '$.daily.precipitation_sum[*]'), lambda e: json_type(e) IN {_NUMERIC_TYPES})), true)
             AND coalesce(list_bool_and(list_transform(json_extract(payload, '$.daily.wind_speed_10m_max[*]'), lambda e: json_type(e) IN {_NUMERIC_TYPES})), true)
             AND coalesce(list_bool_and(list_transform(json_extract(payload, '$.daily.sunshine_duration[*]'), lambda e: json_type(e) IN {_NUMERIC_TYPES})), true))
             THEN 'bad_number'
      END AS reject
    FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses WHERE http_status = 200)"""

_DAYS_SQL = f"""
    SELECT c.response_id, c.location_code, c.loaded_at, CAST(i AS INTEGER) AS position,
           json_extract_string(c.payload, '$.daily.time[' || i || ']') AS t,
           CAST(json_extract(c.payload, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS tmax,
           CAST(json_extract(c.payload, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS tmin,
           CAST(json_extract(c.payload, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS pr,
           CAST(json_extract(c.payload, '$.daily.wind_speed_10m_max[' || i || ']') AS DOUBLE) AS wi,
           CAST(json_extract(c.payload, '$.daily.sunshine_duration[' || i || ']') AS DOUBLE) AS su
    FROM ({_CLASSIFIED_SQL}) c,
         range(CAST(least(json_array_length(c.payload, '$.daily.time'),
                     json_array_length(c.payload, '$.daily.temperature_2m_max'),
                     json_array_length(c.payload, '$.daily.temperature_2m_min'),
                     json_array_length(c.payload, '$.daily.precipitation_sum'),
                     json_array_length(c.payload, '$.daily.wind_speed_10m_max'),
                     json_array_length(c.payload, '$.daily.sunshine_duration')) AS BIGINT)) r(i)
    WHERE c.reject IS NULL"""

_STRICT_DATE_SQL = "CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END"

PAYLOAD_DAILY_ROWS_SQL = f"""
SELECT response_id, location_code, loaded_at, position, obs_date,
       coalesce(tmax, 0.0) AS max_temp_c, coalesce(tmin, 0.0) AS min_temp_c, coalesce(pr, 0.0) AS precipitation_mm,
       coalesce(wi, 0.0) AS max_wind_kmh, CAST(printf('%.2f', coalesce(su, 0.0) / 3600.0) AS DOUBLE) AS sunshine_hours
FROM (SELECT *, {_STRICT_DATE_SQL} AS obs_date FROM ({_DAYS_SQL}))
WHERE obs_date IS NOT NULL
"""

DAILY_ROWS_KEEP_NULLS_SQL = f"""
SELECT response_id, location_code, loaded_at, position, obs_date,
       tmax AS max_temp_c, tmin AS min_temp_c, pr AS precipitation_mm, wi AS max_wind_kmh,
       CAST(printf('%.2f', su / 3600.0) AS DOUBLE) AS sunshine_hours
FROM (SELECT *, {_STRICT_DATE_SQL} AS obs_date FROM ({_DAYS_SQL}))
WHERE obs_date IS NOT NULL
"""

PAYLOAD_REJECTS_SQL = f"""
SELECT response_id, location_code, CAST(NULL AS INTEGER) AS position, reject AS reason, CAST(NULL AS VARCHAR) AS raw_value
FROM ({_CLASSIFIED_SQL}) WHERE reject IS NOT NULL
UNION ALL
SELECT response_id, location_code, position, 'bad_date' AS reason, t AS raw_value
FROM (SELECT *, {_STRICT_DATE_SQL} AS obs_date FROM ({_DAYS_SQL})) WHERE obs_date IS NULL
"""

TRUNCATED_DAY_COUNTS_SQL = """
SELECT response_id, location_code, CAST(lt AS INTEGER) AS time_length,
       CAST(greatest(lt, l1, l2, l3, l4, l5) AS INTEGER) AS longest, CAST(least(lt, l1, l2, l3, l4, l5) AS INTEGER) AS shortest,
       CAST(greatest(lt, l1, l2, l3, l4, l5) - least(lt, l1, l2, l3, l4, l5) AS INTEGER) AS days_lost
FROM (
  SELECT response_id, location_code,
         json_array_length(payload, '$.daily.time') AS lt,
         json_array_length(payload, '$.daily.temperature_2m_max') AS l1,
         json_array_length(payload, '$.daily.temperature_2m_min') AS l2,
         json_array_length(payload, '$.daily.precipitation_sum') AS l3,
         json_array_length(payload, '$.daily.wind_speed_10m_max') AS l4,
         json_array_length(payload, '$.daily.sunshine_duration') AS l5
  FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses WHERE http_status = 200)
  WHERE payload IS NOT NULL AND json_valid(payload)
    AND coalesce(json_type(payload, '$.daily.time') = 'ARRAY', false)
    AND coalesce(json_type(payload, '$.daily.temperature_2m_max') = 'ARRAY', false)
    AND coalesce(json_type(payload, '$.daily.temperature_2m_min') = 'ARRAY', false)
    AND coalesce(json_type(payload, '$.daily.precipitation_sum') = 'ARRAY', false)
    AND coalesce(json_type(payload, '$.daily.wind_speed_10m_max') = 'ARRAY', false)
    AND coalesce(json_type(payload, '$.daily.sunshine_duration') = 'ARRAY', false))
WHERE greatest(lt, l1, l2, l3, l4, l5) > least(lt, l1, l2, l3, l4, l5)
"""
