"""Facts over time: repairs of missing measures, what each run changed in the reports, and every version of a fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.numeric import as_decimal, midrange, round_half_up
from meteolake.operators.keys import anti_join_null_safe, upsert
from meteolake.plans.loads import FACT_KEY, first_by_run, first_deliveries, run_order_columns, transformed_days
from meteolake.plans.payloads import DAILY_ROWS_KEEP_NULLS_SQL, FACT_MEASURES, PAYLOAD_DAILY_ROWS_SQL, payload_daily_rows_df
from meteolake.schemas import FACT_COLUMNS


def _same_day(left: DataFrame, right: DataFrame) -> Column:
    return left["country_code"].eqNullSafe(right["_code"]) & (left["obs_date"] == right["_date"])


def _count(flags: list[Column]) -> Column:
    return sum((F.when(flag, 1).otherwise(0) for flag in flags), F.lit(0)).cast("int")


def repair_zero_filled_facts_df(runs: DataFrame, snapshots: DataFrame, responses: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts whose zeros stand for missing measures, with the newest values that the source did deliver.

    Facts are ``facts`` and what replaying all runs adds to them.  A measure of an added fact is missing if its payload
    had null there; a fact of ``facts`` has all five missing if all are zero.  ``missing`` counts them, ``repaired``
    those that took a value; the rest stay 0.
    """
    gap = F.greatest(*(F.col(m).isNull() for m in FACT_MEASURES))
    # A day without a gap only has to be known as the first; its values need not be moved.
    days = transformed_days(runs, snapshots, responses, fill_nulls=False).withColumn("gappy", F.when(gap, F.struct(*FACT_MEASURES)))
    gappy = first_by_run(days, "gappy").where(F.col("gappy").isNotNull()).select(*FACT_KEY, "gappy.*")
    inserted = anti_join_null_safe(gappy, facts.select(*FACT_KEY), FACT_KEY)
    all_zero = F.lit(True)
    for m in FACT_MEASURES:
        all_zero = all_zero & (F.col(m) == 0)
    emptied = facts.where(all_zero).select(*FACT_KEY, *(F.lit(None).cast("double").alias(m) for m in FACT_MEASURES))
    holes = inserted.unionByName(emptied)
    once = payload_daily_rows_df(responses, fill_nulls=False, copies=True, repeats=False)
    newest = once.groupBy(F.col("location_code").alias("_code"), F.col("obs_date").alias("_date")).agg(
        *(F.max_by(m, F.when(F.col(m).isNotNull(), F.struct("loaded_at", "response_id"))).alias(f"_{m}") for m in FACT_MEASURES))
    found = holes.join(newest, _same_day(holes, newest), "left")
    return found.select(
        *FACT_KEY, *(F.coalesce(m, f"_{m}", F.lit(0.0)).alias(m) for m in FACT_MEASURES), _count([F.col(m).isNull() for m in FACT_MEASURES]).alias("missing"),
        _count([F.col(m).isNull() & F.col(f"_{m}").isNotNull() for m in FACT_MEASURES]).alias("repaired"))


def repaired_facts_df(facts: DataFrame, repairs: DataFrame) -> DataFrame:
    """``facts`` with the repaired rows in place of theirs; all others are unchanged."""
    return upsert(facts.select(*FACT_COLUMNS), repairs.select(*FACT_COLUMNS), FACT_KEY)


def report_figures(facts: DataFrame, *keys: str) -> DataFrame:
    """What the reports need of each code (and other ``keys``), in a form that adds up: see :func:`merged_figures`."""
    return facts.groupBy("country_code", *keys).agg(
        F.count("*").alias("days"), F.min("obs_date").alias("period_start"), F.max("obs_date").alias("period_end"),
        F.sum(as_decimal(midrange())).alias("temp_sum"), F.max("max_temp_c").alias("highest_temp_c"), F.min("min_temp_c").alias("lowest_temp_c"),
        F.sum(as_decimal(F.col("precipitation_mm"))).alias("precipitation_sum"), F.max("max_wind_kmh").alias("max_wind_kmh"),
        F.sum(as_decimal(F.col("sunshine_hours"))).alias("sunshine_sum"))


def merged_figures(over=lambda column: column) -> list[Column]:
    """The report columns of several rows of :func:`report_figures` together, as aggregates or over a window."""
    total = lambda column: over(F.sum(column))
    return [total("days").alias("days"), over(F.min("period_start")).alias("period_start"), over(F.max("period_end")).alias("period_end"),
            round_half_up(total("temp_sum") / total("days")).alias("avg_temp_c"), over(F.max("highest_temp_c")).alias("highest_temp_c"),
            over(F.min("lowest_temp_c")).alias("lowest_temp_c"), round_half_up(total("precipitation_sum")).alias("total_precipitation_mm"),
            over(F.max("max_wind_kmh")).alias("max_wind_kmh"), round_half_up(total("sunshine_sum")).alias("total_sunshine_hours")]


def report_changes_by_run_df(runs: DataFrame, snapshots: DataFrame, responses: DataFrame, facts: DataFrame) -> DataFrame:
    """The report figures of each country after every run that adds facts to it, when all runs are replayed.

    Facts are summed up once by code and run; a running merge of these few rows then gives the figures after each run.
    """
    order = run_order_columns()
    added = anti_join_null_safe(first_deliveries(runs, snapshots, responses), facts.select(*FACT_KEY), FACT_KEY)
    figures = report_figures(added, *order).unionByName(report_figures(facts), allowMissingColumns=True)
    so_far = Window.partitionBy("country_code").orderBy(*(F.asc_nulls_first(c) for c in order)).rowsBetween(Window.unboundedPreceding, 0)
    return figures.select("run_id", "country_code", F.col("days").alias("days_added"), *merged_figures(lambda column: column.over(so_far))).where("run_id is not null")


def fact_revision_history_df(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Every version of each daily fact with the time in which it was the newest known.

    The stored fact comes first (``known_from`` null).  Each later delivery with other values starts a version, which
    ends when the next one starts (``known_to``, null for the newest).
    """
    values = F.struct(*((F.col(m) + 0.0).alias(m) for m in FACT_MEASURES))  # adding 0 makes a negative zero positive
    days = payload_daily_rows_df(responses.where(F.col("loaded_at").isNotNull()), copies=True)
    delivered = days.groupBy(F.col("location_code").alias("country_code"), "obs_date", F.col("loaded_at").alias("known_from")).agg(
        F.max_by(values, F.struct("response_id", -F.col("position"))).alias("now"))
    stored = facts.select(*FACT_KEY, F.lit(None).cast("timestamp_ntz").alias("known_from"), values.alias("now"))
    by_time = Window.partitionBy(*FACT_KEY).orderBy(F.asc_nulls_first("known_from"))
    versions = stored.unionByName(delivered).withColumn("before", F.lag("now").over(by_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return versions.select(*FACT_KEY, "known_from", F.lead("known_from").over(by_time).alias("known_to"), "now.*")


def facts_known_at(history: DataFrame, moment) -> DataFrame:
    """The facts that were known at a past moment, at most one per code and date."""
    at = F.lit(moment).cast("timestamp_ntz")
    known = (F.col("known_from").isNull() | (F.col("known_from") <= at)) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(known).select(*FACT_COLUMNS)


# Reports by name for any past moment and date range: SQL table functions over the views that publish_past_reports registers.
_KNOWN_SQL = """(SELECT f.* FROM fact_history f WHERE (f.known_from IS NULL OR f.known_from <= moment)
  AND (f.known_to IS NULL OR f.known_to > moment) AND f.obs_date BETWEEN first_day AND last_day)"""
PAST_REPORTS = {
    "temperature_ranking_at": ("capital STRING, country_name STRING, avg_temp_c DOUBLE", f"""
      SELECT capital, country_name, CAST(round(avg(CAST((max_temp_c + min_temp_c) / 2 AS DECIMAL(18, 6))), 2) AS DOUBLE)
      FROM {_KNOWN_SQL} JOIN report_countries USING (country_code) GROUP BY country_code, capital, country_name"""),
    "precipitation_ranking_at": ("country_name STRING, total_precipitation_mm DOUBLE", f"""
      SELECT country_name, CAST(round(sum(CAST(precipitation_mm AS DECIMAL(18, 6))), 2) AS DOUBLE)
      FROM {_KNOWN_SQL} JOIN report_countries USING (country_code) GROUP BY country_code, country_name"""),
    "period_summary_at": (
        "country_name STRING, period_start DATE, period_end DATE, highest_temp_c DOUBLE, lowest_temp_c DOUBLE, "
        "total_precipitation_mm DOUBLE, max_wind_kmh DOUBLE, total_sunshine_hours DOUBLE", f"""
      SELECT country_name, min(obs_date), max(obs_date), max(max_temp_c), min(min_temp_c),
             CAST(round(sum(CAST(precipitation_mm AS DECIMAL(18, 6))), 2) AS DOUBLE), max(max_wind_kmh),
             CAST(round(sum(CAST(sunshine_hours AS DECIMAL(18, 6))), 2) AS DOUBLE)
      FROM {_KNOWN_SQL} JOIN report_countries USING (country_code) GROUP BY country_code, country_name"""),
}


def publish_past_reports(history: DataFrame, dimension: DataFrame) -> None:
    """Register the reports as table functions of a moment, a first and a last day.

    ``SELECT * FROM temperature_ranking_at(TIMESTAMP_NTZ '2024-03-01', DATE '2024-01-01', DATE '2024-01-31')``
    """
    history.createOrReplaceTempView("fact_history")
    dimension.createOrReplaceTempView("report_countries")
    for name, (columns, body) in PAST_REPORTS.items():
        history.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(moment TIMESTAMP_NTZ, first_day DATE, last_day DATE) "
                                 f"RETURNS TABLE ({columns}) RETURN {body}")


# Reference SQL (DuckDB) over the input tables, used by the tests.
FACT_REVISION_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT location_code AS country_code, obs_date, loaded_at AS known_from,
         {", ".join(f"{m} + 0.0 AS {m}" for m in FACT_MEASURES)}
  FROM (SELECT *, row_number() OVER (PARTITION BY location_code, obs_date, loaded_at ORDER BY response_id DESC, position) AS rn
        FROM ({PAYLOAD_DAILY_ROWS_SQL}) WHERE loaded_at IS NOT NULL)
  WHERE rn = 1),
versions AS (
  SELECT *, lag(row({", ".join(FACT_MEASURES)})) OVER w AS before
  FROM (SELECT country_code, obs_date, NULL::TIMESTAMP AS known_from, {", ".join(f"{m} + 0.0 AS {m}" for m in FACT_MEASURES)} FROM daily_weather
        UNION ALL SELECT * FROM delivered)
  WINDOW w AS (PARTITION BY country_code, obs_date ORDER BY known_from NULLS FIRST))
SELECT country_code, obs_date, known_from,
       lead(known_from) OVER (PARTITION BY country_code, obs_date ORDER BY known_from NULLS FIRST) AS known_to, {", ".join(FACT_MEASURES)}
FROM versions WHERE before IS DISTINCT FROM row({", ".join(FACT_MEASURES)})
"""


def repair_zero_filled_facts_sql(first_deliveries_sql: str) -> str:
    """``first_deliveries_sql`` gives the facts that a replay of all runs would insert, nulls kept."""
    once = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id, obs_date ORDER BY position) AS rn
                               FROM ({DAILY_ROWS_KEEP_NULLS_SQL})) WHERE rn = 1)"""
    newest = ", ".join(f"arg_max({m}, row(loaded_at IS NOT NULL, loaded_at, response_id)) FILTER (WHERE {m} IS NOT NULL) AS {m}" for m in FACT_MEASURES)
    count = lambda condition: " + ".join(f"CASE WHEN {condition.format(m=m)} THEN 1 ELSE 0 END" for m in FACT_MEASURES)
    return f"""
WITH holes AS (
  SELECT c.* FROM ({first_deliveries_sql}) c
  WHERE NOT EXISTS (SELECT 1 FROM daily_weather f WHERE f.country_code IS NOT DISTINCT FROM c.country_code AND f.obs_date = c.obs_date)
    AND ({" OR ".join(f"c.{m} IS NULL" for m in FACT_MEASURES)})
  UNION ALL
  SELECT country_code, obs_date, NULL, NULL, NULL, NULL, NULL FROM daily_weather WHERE {" AND ".join(f"{m} = 0" for m in FACT_MEASURES)}),
newest AS (SELECT location_code, obs_date, {newest} FROM {once} GROUP BY ALL)
SELECT h.country_code, h.obs_date, {", ".join(f"coalesce(h.{m}, n.{m}, 0.0) AS {m}" for m in FACT_MEASURES)},
       CAST({count("h.{m} IS NULL")} AS INTEGER) AS missing, CAST({count("h.{m} IS NULL AND n.{m} IS NOT NULL")} AS INTEGER) AS repaired
FROM holes h LEFT JOIN newest n ON n.location_code IS NOT DISTINCT FROM h.country_code AND n.obs_date = h.obs_date
"""
