"""Checks of the saved raw documents and of what was stored from them."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.keys import distinct_by, earliest_per_key
from meteolake.plans.payloads import FACT_MEASURES, PAYLOAD_DAILY_ROWS_SQL, payload_daily_rows_df
from meteolake.schemas import FACT_COLUMNS

#: Python types of parsed JSON values; all others are numbers.
_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _field_counts() -> Callable[..., Column]:
    """A function that counts the values in a JSON text: a JSON object with a number for each ``type path``, null if it isn't JSON."""
    types = _JSON_TYPES

    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def count(text):
        try:
            # Whole numbers of any length are read as floats: only their type matters.
            todo = [("$", [json.loads(text, parse_int=float, parse_constant=refuse)])]
        except (TypeError, ValueError, RecursionError):
            return None
        found = defaultdict(int)
        while todo:  # all values of one path at a time, so long arrays of numbers cost little
            path, values = todo.pop()
            kinds = Counter(map(type, values)) if len(values) > 1 else dict.fromkeys(map(type, values), 1)
            for kind, n in kinds.items():
                found[f"{types.get(kind, 'number')} {path}"] += n
            if list in kinds:
                todo.append((f"{path}[]", [e for v in values if type(v) is list for e in v]))
            if dict in kinds:
                members = defaultdict(list)
                for v in values:
                    if type(v) is dict:
                        for name, member in v.items():
                            members[name].append(member)
                todo += [(f"{path}.{name}", inside) for name, inside in members.items()]
        return json.dumps(found)

    return F.udf(count, "string")


def payload_field_profile_df(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Every field of the saved documents with its JSON types, how often and when each occurs.

    A path starts with ``$`` and adds ``.name`` or ``[]`` for each level.  Documents are counted where they were read, each
    in one row; copies of a logged row are dropped after that, and documents with equal counts are added up as one.
    """
    fields = _field_counts()
    side = lambda df, source, key: distinct_by(
        df.where(F.col("http_status") == 200).select(F.lit(source).alias("source"), F.col(key).alias("document"), "loaded_at", fields("payload").alias("fields")),
        ["document"])
    documents = side(snapshots, "catalogue", "snapshot_id").unionByName(side(responses, "weather", "response_id"))
    alike = documents.where(F.col("fields").isNotNull()).groupBy("source", "fields").agg(
        F.count("*").alias("documents"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    field = alike.select("source", "documents", "first", "last", F.explode(F.from_json("fields", "map<string,bigint>")).alias("field", "n"))
    json_type = F.substring_index("field", " ", 1)
    return field.groupBy("source", F.expr("substr(field, instr(field, ' ') + 1)").alias("path"), json_type.alias("json_type")).agg(
        F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("n")).alias("occurrences"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"))


def fact_source_audit_df(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Each stored fact with the responses that delivered its day, and whether one has the same values.

    ``status`` is ``no_source``, ``zero_filled`` (five stored zeros where a source has a value), ``match`` or ``differs``.
    Equal deliveries of a day are counted before the join, so a much polled location joins a few rows for each day.
    """
    first, last = facts.agg(F.min("obs_date"), F.max("obs_date")).first()
    days = payload_daily_rows_df(responses, copies=True).where(F.col("obs_date").between(F.lit(first), F.lit(last)))
    once = earliest_per_key(days, ["response_id", "obs_date"], ["position"])
    delivered = once.groupBy(F.col("location_code").alias("_code"), F.col("obs_date").alias("_date"), *(F.col(m).alias(f"_{m}") for m in FACT_MEASURES)).agg(
        F.count("*").alias("_n"), F.min("response_id").alias("_response"))
    same_day = facts["country_code"].eqNullSafe(delivered["_code"]) & (facts["obs_date"] == delivered["_date"])
    equal, zero, some = F.lit(True), F.lit(True), F.lit(False)
    for m in FACT_MEASURES:
        equal, zero, some = equal & (F.col(m) == F.col(f"_{m}")), zero & (F.col(m) == 0), some | (F.col(f"_{m}") != 0)
    traced = facts.join(delivered, same_day, "left").groupBy(*FACT_COLUMNS).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("sources"), F.coalesce(F.sum(F.when(equal, F.col("_n"))), F.lit(0)).alias("matching"),
        F.min(F.when(equal, F.col("_response"))).alias("source_response_id"), F.max(some).alias("some"))
    status = (F.when(F.col("sources") == 0, "no_source").when(zero & F.col("some"), "zero_filled")
              .when(F.col("matching") > 0, "match").otherwise("differs"))
    return traced.select("country_code", "obs_date", status.alias("status"), "sources", "matching", "source_response_id")


# Reference SQL (DuckDB) over the input tables, used by the tests.
PAYLOAD_FIELD_PROFILE_SQL = """
WITH RECURSIVE documents AS (
  SELECT DISTINCT ON (snapshot_id) 'catalogue' AS source, snapshot_id AS document, loaded_at, payload FROM catalogue_snapshots
  WHERE http_status = 200 AND json_valid(payload)
  UNION ALL
  SELECT DISTINCT ON (response_id) 'weather', response_id, loaded_at, payload FROM weather_responses
  WHERE http_status = 200 AND json_valid(payload)),
fields AS (
  SELECT source, document, loaded_at, '$' AS path, CAST(payload AS JSON) AS v FROM documents
  UNION ALL
  SELECT source, document, loaded_at, path || CASE WHEN json_type(v) = 'ARRAY' THEN '[]' ELSE '.' || k END,
         CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[' || k || ']') ELSE json_extract(v, '$."' || k || '"') END
  FROM (SELECT *, unnest(CASE json_type(v) WHEN 'ARRAY' THEN CAST(range(CAST(json_array_length(v) AS BIGINT)) AS VARCHAR[])
                                           WHEN 'OBJECT' THEN json_keys(v) END) AS k
        FROM fields WHERE json_type(v) IN ('ARRAY', 'OBJECT')))
SELECT source, path,
       CASE WHEN json_type(v) IN ('ARRAY', 'OBJECT', 'BOOLEAN', 'NULL') THEN lower(json_type(v))
            WHEN json_type(v) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(DISTINCT document) AS documents, count(*) AS occurrences,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fields GROUP BY ALL
"""

FACT_SOURCE_AUDIT_SQL = f"""
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id, obs_date ORDER BY position) AS rn FROM ({PAYLOAD_DAILY_ROWS_SQL}))
  WHERE rn = 1),
traced AS (
  SELECT f.*, w.response_id,
         w.max_temp_c = f.max_temp_c AND w.min_temp_c = f.min_temp_c AND w.precipitation_mm = f.precipitation_mm
           AND w.max_wind_kmh = f.max_wind_kmh AND w.sunshine_hours = f.sunshine_hours AS same,
         w.max_temp_c <> 0 OR w.min_temp_c <> 0 OR w.precipitation_mm <> 0 OR w.max_wind_kmh <> 0 OR w.sunshine_hours <> 0 AS has_value
  FROM daily_weather f LEFT JOIN once w ON w.location_code IS NOT DISTINCT FROM f.country_code AND w.obs_date = f.obs_date)
SELECT country_code, obs_date,
       CASE WHEN count(response_id) = 0 THEN 'no_source'
            WHEN max_temp_c = 0 AND min_temp_c = 0 AND precipitation_mm = 0 AND max_wind_kmh = 0 AND sunshine_hours = 0 AND bool_or(has_value) THEN 'zero_filled'
            WHEN bool_or(same) THEN 'match' ELSE 'differs' END AS status,
       count(response_id) AS sources, count(*) FILTER (WHERE same) AS matching, min(response_id) FILTER (WHERE same) AS source_response_id
FROM traced
GROUP BY country_code, obs_date, max_temp_c, min_temp_c, precipitation_mm, max_wind_kmh, sunshine_hours
"""
