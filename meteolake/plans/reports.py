"""Reports over the star schema (daily facts joined to the country dimension).

Facts join dimension rows with an equal, non-null code; orphan facts and
countries without facts drop out.  Reports group by code but show names, so
two codes sharing a name give two rows.  Means and totals are computed on
exact decimals and rounded half away from zero, so results do not depend on
how rows are split across tasks.

Every report aggregates facts per code (or per code and period) first and
joins the small result to the dimension afterwards: the join then moves one
row per group, not one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.dates import month_start, window_end, window_start
from meteolake.functions.numeric import as_decimal, midrange, round_half_up

DIM_KEY = "country_code"


def _dimension(dimension: DataFrame, *cols: str) -> DataFrame:
    return dimension.where(F.col(DIM_KEY).isNotNull()).select(DIM_KEY, *cols)


def _in_range(facts: DataFrame, from_date=None, to_date=None) -> DataFrame:
    if from_date is not None:
        facts = facts.where(F.col("obs_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        facts = facts.where(F.col("obs_date") <= F.lit(to_date).cast("date"))
    return facts


def _mean2(col: Column) -> Column:
    return round_half_up(F.avg(as_decimal(col)), 2)


def _sum2(col: Column) -> Column:
    return round_half_up(F.sum(as_decimal(col)), 2)


def temperature_ranking_df(facts: DataFrame, dimension: DataFrame, from_date=None, to_date=None) -> DataFrame:
    per_code = (_in_range(facts, from_date, to_date).where(F.col(DIM_KEY).isNotNull())
                .groupBy(DIM_KEY).agg(_mean2(midrange()).alias("avg_temp_c")))
    return rank_by_temperature(per_code, dimension)


def rank_by_temperature(per_code: DataFrame, dimension: DataFrame) -> DataFrame:
    return (per_code.join(_dimension(dimension, "capital", "country_name"), DIM_KEY)
            .orderBy(F.desc("avg_temp_c"), F.asc(DIM_KEY))
            .select("capital", "country_name", "avg_temp_c"))


def precipitation_ranking_df(facts: DataFrame, dimension: DataFrame, from_date=None, to_date=None) -> DataFrame:
    per_code = (_in_range(facts, from_date, to_date).where(F.col(DIM_KEY).isNotNull())
                .groupBy(DIM_KEY).agg(_sum2(F.col("precipitation_mm")).alias("total_precipitation_mm")))
    return rank_by_precipitation(per_code, dimension)


def rank_by_precipitation(per_code: DataFrame, dimension: DataFrame) -> DataFrame:
    return (per_code.join(_dimension(dimension, "country_name"), DIM_KEY)
            .orderBy(F.desc("total_precipitation_mm"), F.asc(DIM_KEY))
            .select("country_name", "total_precipitation_mm"))


def period_summary_df(facts: DataFrame, dimension: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return period_summary_by_code(facts, dimension, from_date, to_date).drop(DIM_KEY)


def period_summary_by_code(facts: DataFrame, dimension: DataFrame, from_date=None, to_date=None) -> DataFrame:
    per_code = (_in_range(facts, from_date, to_date).where(F.col(DIM_KEY).isNotNull())
                .groupBy(DIM_KEY).agg(
                    F.min("obs_date").alias("period_start"),
                    F.max("obs_date").alias("period_end"),
                    F.max("max_temp_c").alias("highest_temp_c"),
                    F.min("min_temp_c").alias("lowest_temp_c"),
                    _sum2(F.col("precipitation_mm")).alias("total_precipitation_mm"),
                    F.max("max_wind_kmh").alias("max_wind_kmh"),
                    _sum2(F.col("sunshine_hours")).alias("total_sunshine_hours")))
    return name_periods(per_code, dimension)


def name_periods(per_code: DataFrame, dimension: DataFrame) -> DataFrame:
    return per_code.join(_dimension(dimension, "country_name"), DIM_KEY).select(
        DIM_KEY, "country_name", "period_start", "period_end", "highest_temp_c", "lowest_temp_c",
        "total_precipitation_mm", "max_wind_kmh", "total_sunshine_hours")


def run_window(as_of) -> tuple[Column, Column]:
    """The lagged 31-day window a run dated ``as_of`` requests."""
    a = F.lit(as_of).cast("date")
    return window_start(a), window_end(a)


def period_summary_window_df(facts: DataFrame, dimension: DataFrame, as_of) -> DataFrame:
    start, end = run_window(as_of)
    return period_summary_df(facts.where(F.col("obs_date").between(start, end)), dimension)


def sunshine_ranking_df(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    per_code = (facts.where(F.col(DIM_KEY).isNotNull()).groupBy(DIM_KEY)
                .agg(F.count(F.lit(1)).alias("days"), _mean2(F.col("sunshine_hours")).alias("avg_sunshine_hours")))
    return (per_code.join(_dimension(dimension, "country_name"), DIM_KEY)
            .orderBy(F.desc("avg_sunshine_hours"), F.asc(DIM_KEY))
            .select("country_name", "days", "avg_sunshine_hours"))


def monthly_climate_summary_df(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    per_month = (facts.where(F.col(DIM_KEY).isNotNull())
                 .groupBy(DIM_KEY, month_start(F.col("obs_date")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("days"),
                      _mean2(midrange()).alias("mean_temp_c"),
                      _sum2(F.col("precipitation_mm")).alias("total_precipitation_mm"),
                      F.max("max_wind_kmh").alias("max_wind_kmh"),
                      _sum2(F.col("sunshine_hours")).alias("total_sunshine_hours")))
    return per_month.join(_dimension(dimension, "country_name"), DIM_KEY).select(
        DIM_KEY, "month", "country_name", "days", "mean_temp_c", "total_precipitation_mm",
        "max_wind_kmh", "total_sunshine_hours")


def monthly_temperature_rank_df(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    per_month = (facts.where(F.col(DIM_KEY).isNotNull())
                 .groupBy(DIM_KEY, month_start(F.col("obs_date")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("days"), _mean2(midrange()).alias("avg_temp_c")))
    rows = per_month.join(_dimension(dimension, "country_name"), DIM_KEY)
    # rank = 1 + countries of the month with a strictly greater rounded mean.
    # Ranking the distinct rounded values keeps each window partition small
    # (at most one row per 0.01 degree), however many countries a month has.
    values = rows.groupBy("month", "avg_temp_c").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("month").orderBy(F.desc("avg_temp_c")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select("month", "avg_temp_c",
                          (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias("temp_rank"))
    return rows.join(ranks, ["month", "avg_temp_c"]).select(
        "month", DIM_KEY, "country_name", "days", "avg_temp_c", "temp_rank")


def latitude_band_summary_df(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    per_code = (facts.where(F.col(DIM_KEY).isNotNull()).groupBy(DIM_KEY)
                .agg(F.count(F.lit(1)).alias("__days"),
                     F.sum(as_decimal(midrange())).alias("__temp"),
                     F.sum(as_decimal(F.col("precipitation_mm"))).alias("__precip")))
    dim = _dimension(dimension, "latitude").where(F.col("latitude").isNotNull())
    banded = per_code.join(dim, DIM_KEY).withColumn(
        "band_start", (F.floor(F.col("latitude") / 10) * 10).cast("int"))
    return (banded.groupBy("band_start")
            .agg(F.count_distinct(DIM_KEY).alias("countries"),
                 F.sum("__days").alias("days"),
                 round_half_up(F.sum("__temp") / F.sum("__days"), 2).alias("mean_temp_c"),
                 round_half_up(F.sum("__precip") / F.sum("__days"), 2).alias("mean_precipitation_mm"))
            .orderBy("band_start"))


def frost_days_df(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    per_code = (facts.where(F.col(DIM_KEY).isNotNull()).groupBy(DIM_KEY)
                .agg(F.count(F.lit(1)).alias("days"),
                     F.count(F.when(F.col("min_temp_c") < 0, F.lit(1))).alias("frost_days"),
                     F.count(F.when(F.col("max_temp_c") < 0, F.lit(1))).alias("ice_days")))
    return per_code.join(_dimension(dimension, "country_name"), DIM_KEY).select(
        DIM_KEY, "country_name", "days", "frost_days", "ice_days")


def hottest_days_top_k_df(facts: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    joined = facts.select(DIM_KEY, "obs_date", "max_temp_c").join(_dimension(dimension, "country_name"), DIM_KEY)
    order = [F.desc("max_temp_c"), F.asc(DIM_KEY), F.asc("obs_date")]
    top = joined.orderBy(*order).limit(k)
    # The window below sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      DIM_KEY, "country_name", "obs_date", "max_temp_c")


def degree_days_monthly_df(facts: DataFrame, dimension: DataFrame, base_c: float = 18.0) -> DataFrame:
    m = as_decimal(midrange())
    base = F.lit(base_c).cast("decimal(18,6)")
    per_month = (facts.where(F.col(DIM_KEY).isNotNull())
                 .join(_dimension(dimension), DIM_KEY, "left_semi")
                 .groupBy(DIM_KEY, month_start(F.col("obs_date")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("days"),
                      round_half_up(F.sum(F.greatest(F.lit(0).cast("decimal(18,6)"), base - m)), 2)
                      .alias("heating_degree_days"),
                      round_half_up(F.sum(F.greatest(F.lit(0).cast("decimal(18,6)"), m - base)), 2)
                      .alias("cooling_degree_days")))
    return per_month.select(DIM_KEY, "month", "days", "heating_degree_days", "cooling_degree_days")


def grid_cell_daily_mean_df(facts: DataFrame, dimension: DataFrame, cell_deg: float = 5.0) -> DataFrame:
    dim = (_dimension(dimension, "latitude", "longitude")
           .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select(DIM_KEY,
                   (F.floor(F.col("latitude") / cell_deg) * cell_deg).cast("double").alias("lat_cell"),
                   (F.floor(F.col("longitude") / cell_deg) * cell_deg).cast("double").alias("lon_cell")))
    joined = facts.join(dim, DIM_KEY)
    return (joined.groupBy("lat_cell", "lon_cell", "obs_date")
            .agg(F.count_distinct(DIM_KEY).alias("countries"),
                 F.avg(midrange()).alias("avg_temp_c"),
                 F.sum("precipitation_mm").alias("total_precipitation_mm")))


# Reference SQL (DuckDB) over the input tables, used by the tests.  Means of
# temperatures are computed in integer hundredths: S sums (max + min) * 100,
# so the mean in hundredths is S / 2n, rounded half away from zero.
_MEAN_TEMP_SQL = "CAST(sign(S) * ((abs(S) + n) // (2 * n)) / 100.0 AS DOUBLE)"
_FACT_SUMS_SQL = """
    SELECT country_code, COUNT(*) AS n,
           SUM(CAST(round((max_temp_c + min_temp_c) * 100) AS BIGINT)) AS S,
           CAST(round(SUM(CAST(precipitation_mm AS DECIMAL(18,6))), 2) AS DOUBLE) AS P,
           CAST(round(SUM(CAST(sunshine_hours AS DECIMAL(18,6))), 2) AS DOUBLE) AS H
    FROM daily_weather WHERE country_code IS NOT NULL GROUP BY country_code"""

TEMPERATURE_RANKING_SQL = f"""
SELECT d.capital, d.country_name, {_MEAN_TEMP_SQL} AS avg_temp_c
FROM ({_FACT_SUMS_SQL}) f JOIN country_dimension d ON d.country_code = f.country_code
ORDER BY avg_temp_c DESC, f.country_code
"""

PRECIPITATION_RANKING_SQL = f"""
SELECT d.country_name, P AS total_precipitation_mm
FROM ({_FACT_SUMS_SQL}) f JOIN country_dimension d ON d.country_code = f.country_code
ORDER BY total_precipitation_mm DESC, f.country_code
"""

PERIOD_SUMMARY_SQL = """
SELECT d.country_name, MIN(f.obs_date) AS period_start, MAX(f.obs_date) AS period_end,
       MAX(f.max_temp_c) AS highest_temp_c, MIN(f.min_temp_c) AS lowest_temp_c,
       CAST(round(SUM(CAST(f.precipitation_mm AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_precipitation_mm,
       MAX(f.max_wind_kmh) AS max_wind_kmh,
       CAST(round(SUM(CAST(f.sunshine_hours AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_sunshine_hours
FROM daily_weather f JOIN country_dimension d ON d.country_code = f.country_code
GROUP BY d.country_code, d.country_name
"""

SUNSHINE_RANKING_SQL = """
SELECT d.country_name, COUNT(*) AS days,
       CAST(sign(SUM(h)) * ((abs(SUM(h)) * 2 + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DOUBLE) AS avg_sunshine_hours
FROM (SELECT country_code, CAST(round(sunshine_hours * 100) AS BIGINT) AS h FROM daily_weather) f
JOIN country_dimension d ON d.country_code = f.country_code
GROUP BY d.country_code, d.country_name
ORDER BY avg_sunshine_hours DESC, d.country_code
"""

FROST_DAYS_SQL = """
SELECT f.country_code, d.country_name, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE min_temp_c < 0) AS frost_days,
       COUNT(*) FILTER (WHERE max_temp_c < 0) AS ice_days
FROM daily_weather f JOIN country_dimension d ON d.country_code = f.country_code
GROUP BY f.country_code, d.country_name
"""

MONTHLY_CLIMATE_SUMMARY_SQL = """
SELECT f.country_code, CAST(date_trunc('month', obs_date) AS DATE) AS month, d.country_name, COUNT(*) AS days,
       CAST(sign(SUM(s)) * ((abs(SUM(s)) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DOUBLE) AS mean_temp_c,
       CAST(round(SUM(CAST(precipitation_mm AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_precipitation_mm,
       MAX(max_wind_kmh) AS max_wind_kmh,
       CAST(round(SUM(CAST(sunshine_hours AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_sunshine_hours
FROM (SELECT *, CAST(round((max_temp_c + min_temp_c) * 100) AS BIGINT) AS s FROM daily_weather) f
JOIN country_dimension d ON d.country_code = f.country_code
GROUP BY f.country_code, month, d.country_name
"""

DEGREE_DAYS_MONTHLY_SQL = """
SELECT f.country_code, CAST(date_trunc('month', obs_date) AS DATE) AS month, COUNT(*) AS days,
       CAST(round(SUM(greatest(0, 18 - CAST((max_temp_c + min_temp_c) / 2 AS DECIMAL(18,6)))), 2) AS DOUBLE)
           AS heating_degree_days,
       CAST(round(SUM(greatest(0, CAST((max_temp_c + min_temp_c) / 2 AS DECIMAL(18,6)) - 18)), 2) AS DOUBLE)
           AS cooling_degree_days
FROM daily_weather f JOIN country_dimension d ON d.country_code = f.country_code
GROUP BY f.country_code, month
"""

HOTTEST_DAYS_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY max_temp_c DESC, f.country_code, obs_date) AS INTEGER) AS rank_no,
       f.country_code, d.country_name, obs_date, max_temp_c
FROM daily_weather f JOIN country_dimension d ON d.country_code = f.country_code
ORDER BY rank_no LIMIT 10
"""

LATITUDE_BAND_SUMMARY_SQL = """
SELECT CAST(floor(d.latitude / 10) * 10 AS INTEGER) AS band_start, COUNT(DISTINCT f.country_code) AS countries,
       COUNT(*) AS days,
       CAST(round(SUM(CAST((max_temp_c + min_temp_c) / 2 AS DECIMAL(18,6))) / COUNT(*), 2) AS DOUBLE) AS mean_temp_c,
       CAST(round(SUM(CAST(precipitation_mm AS DECIMAL(18,6))) / COUNT(*), 2) AS DOUBLE) AS mean_precipitation_mm
FROM daily_weather f JOIN country_dimension d ON d.country_code = f.country_code
WHERE d.latitude IS NOT NULL
GROUP BY band_start ORDER BY band_start
"""

GRID_CELL_DAILY_MEAN_SQL = """
SELECT CAST(floor(d.latitude / 5) * 5 AS DOUBLE) AS lat_cell, CAST(floor(d.longitude / 5) * 5 AS DOUBLE) AS lon_cell,
       f.obs_date, COUNT(DISTINCT f.country_code) AS countries,
       AVG((max_temp_c + min_temp_c) / 2) AS avg_temp_c, SUM(precipitation_mm) AS total_precipitation_mm
FROM daily_weather f JOIN country_dimension d ON d.country_code = f.country_code
WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL
GROUP BY lat_cell, lon_cell, f.obs_date
"""

# The default date window of the windowed reports: the last 31 stored days.
_LAST_31_DAYS_SQL = ("obs_date BETWEEN (SELECT max(obs_date) FROM daily_weather) - 30 "
                     "AND (SELECT max(obs_date) FROM daily_weather)")
_WINDOW_FACT_SUMS_SQL = f"""
    SELECT country_code, COUNT(*) AS n,
           SUM(CAST(round((max_temp_c + min_temp_c) * 100) AS BIGINT)) AS S,
           CAST(round(SUM(CAST(precipitation_mm AS DECIMAL(18,6))), 2) AS DOUBLE) AS P
    FROM daily_weather WHERE country_code IS NOT NULL AND {_LAST_31_DAYS_SQL} GROUP BY country_code"""

TEMPERATURE_RANKING_WINDOW_SQL = f"""
SELECT d.capital, d.country_name, {_MEAN_TEMP_SQL} AS avg_temp_c
FROM ({_WINDOW_FACT_SUMS_SQL}) f JOIN country_dimension d ON d.country_code = f.country_code
ORDER BY avg_temp_c DESC, f.country_code
"""

PRECIPITATION_RANKING_WINDOW_SQL = f"""
SELECT d.country_name, P AS total_precipitation_mm
FROM ({_WINDOW_FACT_SUMS_SQL}) f JOIN country_dimension d ON d.country_code = f.country_code
ORDER BY total_precipitation_mm DESC, f.country_code
"""

PERIOD_SUMMARY_WINDOW_SQL = f"""
SELECT d.country_name, MIN(f.obs_date) AS period_start, MAX(f.obs_date) AS period_end,
       MAX(f.max_temp_c) AS highest_temp_c, MIN(f.min_temp_c) AS lowest_temp_c,
       CAST(round(SUM(CAST(f.precipitation_mm AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_precipitation_mm,
       MAX(f.max_wind_kmh) AS max_wind_kmh,
       CAST(round(SUM(CAST(f.sunshine_hours AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_sunshine_hours
FROM daily_weather f JOIN country_dimension d ON d.country_code = f.country_code
WHERE {_LAST_31_DAYS_SQL}
GROUP BY d.country_code, d.country_name
"""

MONTHLY_TEMPERATURE_RANK_SQL = """
SELECT month, country_code, country_name, days, avg_temp_c,
       CAST(rank() OVER (PARTITION BY month ORDER BY avg_temp_c DESC) AS INTEGER) AS temp_rank
FROM (
  SELECT f.country_code, CAST(date_trunc('month', obs_date) AS DATE) AS month, d.country_name, COUNT(*) AS days,
         CAST(sign(SUM(s)) * ((abs(SUM(s)) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DOUBLE) AS avg_temp_c
  FROM (SELECT *, CAST(round((max_temp_c + min_temp_c) * 100) AS BIGINT) AS s FROM daily_weather) f
  JOIN country_dimension d ON d.country_code = f.country_code
  GROUP BY f.country_code, month, d.country_name)
"""
