"""Payload-level corrections: interpolated gaps and detected source revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.keys import earliest_per_key
from meteolake.plans.payloads import (DAILY_ROWS_KEEP_NULLS_SQL, FACT_MEASURES, PAYLOAD_DAILY_ROWS_SQL,
                                      payload_daily_rows_df)


def gap_fill_interpolation_df(responses: DataFrame) -> DataFrame:
    """Fill null measures by linear interpolation in position within each response.

    The window is one response (at most a few dozen days), so every
    partition is small.  A null with no known value on one side stays null.
    """
    rows = payload_daily_rows_df(responses, fill_nulls=False)
    cols, filled = [], []
    for m in FACT_MEASURES:
        known = f"(CASE WHEN {m} IS NOT NULL THEN named_struct('v', {m}, 'p', position) END) IGNORE NULLS OVER (PARTITION BY response_id ORDER BY position)"
        rows = rows.withColumn(f"__b_{m}", F.expr(f"lag{known}")).withColumn(f"__a_{m}", F.expr(f"lead{known}"))
        v, before, after = F.col(m), F.col(f"__b_{m}"), F.col(f"__a_{m}")
        interp = before["v"] + (after["v"] - before["v"]) * (F.col("position") - before["p"]) / (after["p"] - before["p"])
        cols.append(F.coalesce(v, interp).alias(m))
        filled.append(F.when(v.isNull() & before.isNotNull() & after.isNotNull(), 1).otherwise(0))
    total = filled[0]
    for f in filled[1:]:
        total = total + f
    return rows.select("response_id", "location_code", "loaded_at", "position", "obs_date", *cols,
                       total.cast("int").alias("filled_measures"))


def value_revisions_df(responses: DataFrame) -> DataFrame:
    """(code, date) pairs delivered by several responses with differing values.

    A response gives one row for a date, so several versions come from several responses, and copies of a logged
    response add none.
    """
    days = payload_daily_rows_df(responses, copies=True, repeats=False)
    versions = days.groupBy("location_code", "obs_date", *FACT_MEASURES).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    return (versions.groupBy("location_code", "obs_date")
            .agg(F.count(F.lit(1)).cast("int").alias("versions"),
                 F.min("first").alias("first_loaded_at"),
                 F.max("last").alias("last_loaded_at"),
                 (F.max("max_temp_c") - F.min("max_temp_c")).alias("max_temp_change_c"))
            .where(F.col("versions") >= 2))


def first_delivery_facts_df(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Batch form of the streaming fact ingest: stored facts plus earliest deliveries."""
    from meteolake.operators.keys import insert_missing
    from meteolake.schemas import FACT_COLUMNS
    from meteolake.streaming.jobs import first_delivery_order
    days = payload_daily_rows_df(responses, copies=True).withColumnRenamed("location_code", "country_code")
    first = earliest_per_key(days, ["country_code", "obs_date"], first_delivery_order())
    return insert_missing(facts.select(*FACT_COLUMNS), first.select(*FACT_COLUMNS), ["country_code", "obs_date"])


def heat_alerts_df(responses: DataFrame, threshold_c: float = 35.0) -> DataFrame:
    """Batch form of the streaming heat alerts."""
    hot = payload_daily_rows_df(responses, copies=True).where(F.col("max_temp_c") >= F.lit(threshold_c))
    return (hot.groupBy("location_code", "obs_date")
            .agg(F.min("loaded_at").alias("first_alert_at"), F.max("max_temp_c").alias("peak_temp_c"),
                 F.count_distinct("response_id").cast("int").alias("deliveries")))


def latest_usable_payloads_df(responses: DataFrame) -> DataFrame:
    """Batch form of the streaming staging: newest usable payload per code."""
    from meteolake.operators.keys import latest_per_key
    from meteolake.plans.payloads import usable_flag
    cols = ["location_code", "response_id", "run_id", "loaded_at", "payload"]
    return latest_per_key(responses.where(usable_flag()).select(*cols), ["location_code"],
                          ["loaded_at", "response_id"])


# Reference SQL (DuckDB) over the input tables, used by the tests.

# Day rows with only the lowest position of each date within a response.
_FIRST_POSITION_ROWS_SQL = f"""
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id, obs_date ORDER BY position) AS rn
                   FROM ({PAYLOAD_DAILY_ROWS_SQL})) WHERE rn = 1"""

VALUE_REVISIONS_SQL = f"""
SELECT location_code, obs_date,
       CAST(count(DISTINCT {{'a': max_temp_c, 'b': min_temp_c, 'c': precipitation_mm, 'd': max_wind_kmh,
                             'e': sunshine_hours}}) AS INTEGER) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       max(max_temp_c) - min(max_temp_c) AS max_temp_change_c
FROM ({_FIRST_POSITION_ROWS_SQL})
GROUP BY location_code, obs_date
HAVING count(DISTINCT response_id) >= 2
   AND count(DISTINCT {{'a': max_temp_c, 'b': min_temp_c, 'c': precipitation_mm, 'd': max_wind_kmh,
                        'e': sunshine_hours}}) >= 2
"""

_MEASURES = ["max_temp_c", "min_temp_c", "precipitation_mm", "max_wind_kmh", "sunshine_hours"]
_BEFORE = "OVER (PARTITION BY response_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_AFTER = "OVER (PARTITION BY response_id ORDER BY position ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
_NEIGHBOURS_SQL = ",\n".join(
    f"last_value({m} IGNORE NULLS) {_BEFORE} AS {m}_pv, "
    f"last_value(CASE WHEN {m} IS NOT NULL THEN position END IGNORE NULLS) {_BEFORE} AS {m}_pp, "
    f"first_value({m} IGNORE NULLS) {_AFTER} AS {m}_nv, "
    f"first_value(CASE WHEN {m} IS NOT NULL THEN position END IGNORE NULLS) {_AFTER} AS {m}_np"
    for m in _MEASURES)
GAP_FILL_INTERPOLATION_SQL = f"""
SELECT response_id, location_code, loaded_at, position, obs_date,
       {", ".join(f"coalesce({m}, {m}_pv + ({m}_nv - {m}_pv) * (position - {m}_pp) / ({m}_np - {m}_pp)) AS {m}"
                  for m in _MEASURES)},
       CAST({" + ".join(f"CASE WHEN {m} IS NULL AND {m}_pv IS NOT NULL AND {m}_nv IS NOT NULL THEN 1 ELSE 0 END"
                        for m in _MEASURES)} AS INTEGER) AS filled_measures
FROM (SELECT *, {_NEIGHBOURS_SQL} FROM ({DAILY_ROWS_KEEP_NULLS_SQL}))
"""
