"""Time-series analytics over the stored daily facts.

The fact table holds one row per (code, date), so a window partitioned by
code holds at most one row per calendar day of that code's history - the
partitions stay bounded however large the table grows.  NULL codes form one
series of their own, as in the loads.
"""

from __future__ import annotations

import itertools

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.dates import epoch_day
from meteolake.functions.numeric import as_decimal, midrange, round_half_up
from meteolake.operators.keys import null_safe_join_condition
from meteolake.operators.runs import missing_ranges, runs_summary

CODE = "country_code"


def _by_code():
    return Window.partitionBy(CODE)


def weekly_rollup_df(facts: DataFrame) -> DataFrame:
    return (facts.groupBy(CODE, F.date_trunc("week", F.col("obs_date")).cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg(midrange()).alias("avg_temp_c"),
                 F.sum("precipitation_mm").alias("total_precipitation_mm"),
                 F.max("max_wind_kmh").alias("max_wind_kmh"),
                 F.sum("sunshine_hours").alias("total_sunshine_hours")))


def temperature_anomaly_df(facts: DataFrame) -> DataFrame:
    m = midrange()
    w = _by_code()
    x = facts.select(CODE, "obs_date", m.alias("mean_temp_c"))
    stats = x.select("*", F.avg("mean_temp_c").over(w).alias("__mu"),
                     F.stddev_samp("mean_temp_c").over(w).alias("__sd"),
                     F.count(F.lit(1)).over(w).alias("__n"))
    z = F.when((F.col("__n") >= 2) & (F.col("__sd") != 0),
               (F.col("mean_temp_c") - F.col("__mu")) / F.col("__sd"))
    return stats.select(CODE, "obs_date", "mean_temp_c",
                        (F.col("mean_temp_c") - F.col("__mu")).alias("anomaly_c"),
                        z.alias("z_score")).withColumn(
        "is_unusual", F.coalesce(F.abs(F.col("z_score")) >= 2, F.lit(False)))


def record_high_days_df(facts: DataFrame) -> DataFrame:
    w = Window.partitionBy(CODE).orderBy("obs_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    x = facts.select(CODE, "obs_date", "max_temp_c",
                     F.max("max_temp_c").over(before).alias("previous_record_c"))
    records = x.where(F.col("previous_record_c").isNull() | (F.col("max_temp_c") > F.col("previous_record_c")))
    return records.select(CODE, "obs_date", "max_temp_c", "previous_record_c",
                          F.row_number().over(w).cast("int").alias("record_number"))


def largest_daily_swing_df(facts: DataFrame) -> DataFrame:
    w = Window.partitionBy(CODE).orderBy("obs_date")
    x = facts.select(CODE, "obs_date", midrange().alias("m"))
    pairs = (x.select(CODE, "obs_date", "m",
                      F.lag("obs_date").over(w).alias("__pd"), F.lag("m").over(w).alias("__pm"))
             .where(F.datediff("obs_date", "__pd") == 1)
             .select(CODE, "obs_date", (F.col("m") - F.col("__pm")).alias("swing")))
    best = F.min_by(F.struct("obs_date", "swing"), F.struct(F.negative(F.abs("swing")), F.col("obs_date")))
    return (pairs.groupBy(CODE).agg(F.count(F.lit(1)).alias("pairs"), best.alias("__b"))
            .select(CODE, "pairs", F.col("__b.obs_date").alias("swing_date"), F.col("__b.swing").alias("swing_c")))


def median_temperature_exact_df(facts: DataFrame) -> DataFrame:
    q = F.percentile(midrange(), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (facts.groupBy(CODE).agg(F.count(F.lit(1)).alias("days"), q.alias("__q"))
            .select(CODE, "days", F.col("__q")[0].alias("p25_c"), F.col("__q")[1].alias("median_c"),
                    F.col("__q")[2].alias("p75_c"), (F.col("__q")[2] - F.col("__q")[0]).alias("iqr_c")))


def rolling_precipitation_7d_df(facts: DataFrame) -> DataFrame:
    w = Window.partitionBy(CODE).orderBy(epoch_day(F.col("obs_date"))).rangeBetween(-6, 0)
    return facts.select(
        CODE, "obs_date",
        round_half_up(F.sum(as_decimal(F.col("precipitation_mm"))).over(w), 2).alias("precip_7d_mm"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"))


def heat_wave_spells_df(facts: DataFrame, threshold_c: float = 30.0, min_days: int = 3) -> DataFrame:
    spells = runs_summary(facts, [CODE], "obs_date", F.col("max_temp_c") >= F.lit(threshold_c),
                          F.max("max_temp_c").alias("peak_temp_c"))
    return spells.where(F.col("run_days") >= min_days).select(
        CODE, F.col("run_start").alias("spell_start"), F.col("run_end").alias("spell_end"),
        F.col("run_days").alias("days"), "peak_temp_c")


def dry_spell_longest_df(facts: DataFrame, dry_below_mm: float = 1.0) -> DataFrame:
    spells = runs_summary(facts, [CODE], "obs_date", F.col("precipitation_mm") < F.lit(dry_below_mm))
    best = F.max_by(F.struct("run_days", "run_start", "run_end"),
                    F.struct(F.col("run_days"), F.negative(epoch_day(F.col("run_start")))))
    return (spells.groupBy(CODE).agg(best.alias("__b"))
            .select(CODE, F.col("__b.run_days").alias("longest_days"),
                    F.col("__b.run_start").alias("spell_start"), F.col("__b.run_end").alias("spell_end")))


def date_coverage_gaps_df(facts: DataFrame) -> DataFrame:
    return missing_ranges(facts, [CODE], "obs_date")


def gap_backfill_requests_df(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    gaps = date_coverage_gaps_df(facts.where(F.col(CODE).isNotNull()))
    dim = dimension.where(F.col(CODE).isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return gaps.join(dim.select(CODE, "latitude", "longitude"), CODE).select(
        F.col(CODE).alias("request_key"), "latitude", "longitude",
        F.col("gap_start").alias("start_date"), F.col("gap_end").alias("end_date"))


def zero_filled_days_df(facts: DataFrame) -> DataFrame:
    measures = ["max_temp_c", "min_temp_c", "precipitation_mm", "max_wind_kmh", "sunshine_hours"]
    all_zero = None
    for m in measures:
        c = F.col(m) == F.lit(0.0)  # -0.0 == 0.0 holds
        all_zero = c if all_zero is None else all_zero & c
    per_code = facts.groupBy(CODE).agg(F.count(F.lit(1)).alias("days"),
                                       F.count(F.when(all_zero, F.lit(1))).alias("all_zero_days"))
    return per_code.withColumn(
        "share", round_half_up(as_decimal(F.col("all_zero_days")) / as_decimal(F.col("days")), 4))


def temperature_trend_slope_df(facts: DataFrame) -> DataFrame:
    x = epoch_day(F.col("obs_date")).cast("double")
    y = midrange()
    per_code = facts.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("days"), F.count_distinct("obs_date").alias("__dates"),
        F.regr_slope(y, x).alias("slope_c_per_day"), F.regr_intercept(y, x).alias("__b0"),
        F.min(x).alias("__x0"))
    return per_code.where(F.col("__dates") >= 2).select(
        CODE, "days", "slope_c_per_day",
        (F.col("__b0") + F.col("slope_c_per_day") * F.col("__x0")).alias("intercept_c"))


def temperature_precipitation_correlation_df(facts: DataFrame) -> DataFrame:
    m, p = midrange(), F.col("precipitation_mm")
    # ``corr`` divides by the spread inside the aggregate, which is an error for a code whose values are all equal.
    per_code = facts.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop(m, p).alias("__c"),
        F.stddev_pop(m).alias("__sm"), F.stddev_pop(p).alias("__sp"),
        ((F.min(m) < F.max(m)) & (F.min(p) < F.max(p))).alias("__varies"))
    r = F.try_divide(F.try_divide("__c", "__sm"), F.col("__sp"))
    return per_code.select(CODE, "days", F.when(F.col("__varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
                           .alias("correlation"))


def precipitation_quantiles_df(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("precipitation_mm", [0.5, 0.95], accuracy)
    return (facts.groupBy(CODE).agg(F.count(F.lit(1)).alias("days"), q.alias("__q"))
            .select(CODE, "days", F.col("__q")[0].alias("p50_mm"), F.col("__q")[1].alias("p95_mm")))


def sample_days_per_country_df(facts: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Uniform sample of ``k`` days per code.

    Each fact gets a pseudo-random priority from a hash of the seed and its
    key, so the choice does not depend on file layout or partitioning; the
    ``k`` smallest priorities per code are a uniform sample without
    replacement.  Spark trims each partition to its top ``k`` before the
    shuffle.
    """
    prio = F.xxhash64(F.lit(seed), F.col(CODE), F.col("obs_date"))
    w = Window.partitionBy(CODE).orderBy(prio, F.col("obs_date"))
    return (facts.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn"))


def iterative_outlier_trim_df(facts: DataFrame, z: float = 3.0, min_kept: int = 3) -> DataFrame:
    """Drop days beyond ``z`` sample standard deviations until none are dropped.

    Each round is one window and one filter for all codes together.  A code that drops nothing is
    settled and leaves; the loop ends when all have.  Lineage is cut with ``checkpoint()`` every round.
    """
    from meteolake.session import checkpoint_dir
    checkpoint_dir(facts.sparkSession)
    days = facts.groupBy(CODE).agg(F.count(F.lit(1)).alias("days"))
    kept, settled = facts.select(CODE, midrange().alias("m")), None
    w = Window.partitionBy(CODE)
    for rounds in itertools.count():
        stats = kept.select(CODE, "m", F.avg("m").over(w).alias("__mu"), F.stddev_samp("m").over(w).alias("__sd"),
                            F.count(F.lit(1)).over(w).alias("__n"))
        drop = (F.col("__n") >= min_kept) & (F.abs(F.col("m") - F.col("__mu")) > F.lit(z) * F.col("__sd"))
        marked = (stats.withColumn("__drop", F.coalesce(drop, F.lit(False)))
                  .select(CODE, "m", "__drop", F.max("__drop").over(w).alias("__open")).checkpoint())
        done = marked.where(~F.col("__open")).groupBy(F.col(CODE).alias("__k")).agg(
            F.count(F.lit(1)).alias("kept_days"), F.lit(rounds).alias("rounds"), F.avg("m").alias("trimmed_mean_c"),
            F.stddev_samp("m").alias("trimmed_sd_c"))
        settled = (settled.unionByName(done) if settled else done).checkpoint()
        kept = marked.where(F.col("__open") & ~F.col("__drop")).select(CODE, "m")
        if kept.limit(1).count() == 0:
            break
    return (days.join(settled, F.col(CODE).eqNullSafe(F.col("__k")))
            .select(CODE, "days", "kept_days", "rounds", "trimmed_mean_c", "trimmed_sd_c"))


def seasonal_temperature_model_df(facts: DataFrame, min_dates: int = 10) -> DataFrame:
    """Least-squares fit m ~ a + b sin(w) + c cos(w), w = 2 pi t / 365.25, per code.

    The normal equations need nine sums per code, one aggregation; the 3x3
    system is solved in closed form as column expressions.  A second pass
    over the rows gives the residuals.
    """
    t = epoch_day(F.col("obs_date")).cast("double")
    w = F.lit(2 * math.pi) * t / F.lit(365.25)
    x = facts.select(CODE, "obs_date", midrange().alias("y"), F.sin(w).alias("s"), F.cos(w).alias("c"))
    sums = x.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("days"), F.count_distinct("obs_date").alias("__dates"),
        F.sum("s").alias("S"), F.sum("c").alias("C"), F.sum(F.col("s") * F.col("s")).alias("SS"),
        F.sum(F.col("c") * F.col("c")).alias("CC"), F.sum(F.col("s") * F.col("c")).alias("SC"),
        F.sum("y").alias("Y"), F.sum(F.col("s") * F.col("y")).alias("SY"), F.sum(F.col("c") * F.col("y")).alias("CY"),
    ).where(F.col("__dates") >= min_dates)
    n, S, C, SS, CC, SC, Y, SY, CY = [F.col(c).cast("double") for c in ("days", "S", "C", "SS", "CC", "SC", "Y", "SY", "CY")]

    def det3(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31)

    d = det3(n, S, C, S, SS, SC, C, SC, CC)
    a = det3(Y, S, C, SY, SS, SC, CY, SC, CC) / d
    b = det3(n, Y, C, S, SY, SC, C, CY, CC) / d
    c = det3(n, S, Y, S, SS, SY, C, SC, CY) / d
    coef = sums.select(F.col(CODE).alias("__k"), "days", a.alias("intercept_c"), b.alias("sin_coef"),
                       c.alias("cos_coef"))
    j = x.join(coef, x[CODE].eqNullSafe(coef["__k"]))
    resid = F.col("y") - (F.col("intercept_c") + F.col("sin_coef") * F.col("s") + F.col("cos_coef") * F.col("c"))
    out = j.groupBy("__k", "days", "intercept_c", "sin_coef", "cos_coef").agg(
        F.sqrt(F.avg(resid * resid)).alias("rmse_c"))
    out = out.select(
        F.col("__k").alias(CODE), "days", "intercept_c", "sin_coef", "cos_coef",
        F.sqrt(F.col("sin_coef") ** 2 + F.col("cos_coef") ** 2).alias("amplitude_c"), "rmse_c")
    return out


# Reference SQL (DuckDB) over the input tables, used by the tests.
WEEKLY_ROLLUP_SQL = """
SELECT country_code, CAST(date_trunc('week', obs_date) AS DATE) AS week_start, COUNT(*) AS days,
       AVG((max_temp_c + min_temp_c) / 2) AS avg_temp_c, SUM(precipitation_mm) AS total_precipitation_mm,
       MAX(max_wind_kmh) AS max_wind_kmh, SUM(sunshine_hours) AS total_sunshine_hours
FROM daily_weather GROUP BY country_code, week_start
"""

ZERO_FILLED_DAYS_SQL = """
SELECT country_code, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE max_temp_c = 0 AND min_temp_c = 0 AND precipitation_mm = 0
                        AND max_wind_kmh = 0 AND sunshine_hours = 0) AS all_zero_days,
       CAST(round(CAST(all_zero_days AS DECIMAL(18,6)) / CAST(days AS DECIMAL(18,6)), 4) AS DOUBLE) AS share
FROM daily_weather GROUP BY country_code
"""

DATE_COVERAGE_GAPS_SQL = """
SELECT country_code, obs_date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - obs_date - 1 AS INTEGER) AS missing_days
FROM (SELECT country_code, obs_date, lead(obs_date) OVER (PARTITION BY country_code ORDER BY obs_date) AS nxt
      FROM daily_weather)
WHERE nxt - obs_date > 1
"""

ROLLING_PRECIPITATION_7D_SQL = """
SELECT a.country_code, a.obs_date,
       CAST(round(SUM(CAST(b.precipitation_mm AS DECIMAL(18,6))), 2) AS DOUBLE) AS precip_7d_mm,
       CAST(COUNT(*) AS INTEGER) AS days_present
FROM daily_weather a JOIN daily_weather b
  ON a.country_code IS NOT DISTINCT FROM b.country_code AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY a.country_code, a.obs_date
"""

RECORD_HIGH_DAYS_SQL = """
SELECT country_code, obs_date, max_temp_c, prev AS previous_record_c,
       CAST(row_number() OVER (PARTITION BY country_code ORDER BY obs_date) AS INTEGER) AS record_number
FROM (SELECT *, max(max_temp_c) OVER (PARTITION BY country_code ORDER BY obs_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM daily_weather)
WHERE prev IS NULL OR max_temp_c > prev
"""

MEDIAN_TEMPERATURE_EXACT_SQL = """
SELECT country_code, COUNT(*) AS days,
       quantile_cont((max_temp_c + min_temp_c) / 2, 0.25) AS p25_c,
       quantile_cont((max_temp_c + min_temp_c) / 2, 0.5) AS median_c,
       quantile_cont((max_temp_c + min_temp_c) / 2, 0.75) AS p75_c,
       p75_c - p25_c AS iqr_c
FROM daily_weather GROUP BY country_code
"""

TEMPERATURE_ANOMALY_SQL = """
SELECT country_code, obs_date, m AS mean_temp_c, m - mu AS anomaly_c,
       CASE WHEN n >= 2 AND sd <> 0 THEN (m - mu) / sd END AS z_score,
       coalesce(abs(CASE WHEN n >= 2 AND sd <> 0 THEN (m - mu) / sd END) >= 2, false) AS is_unusual
FROM (SELECT country_code, obs_date, (max_temp_c + min_temp_c) / 2 AS m,
             avg((max_temp_c + min_temp_c) / 2) OVER w AS mu,
             stddev_samp((max_temp_c + min_temp_c) / 2) OVER w AS sd, count(*) OVER w AS n
      FROM daily_weather WINDOW w AS (PARTITION BY country_code))
"""

HEAT_WAVE_SPELLS_SQL = """
SELECT country_code, MIN(obs_date) AS spell_start, MAX(obs_date) AS spell_end, CAST(COUNT(*) AS INTEGER) AS days,
       MAX(max_temp_c) AS peak_temp_c
FROM (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY country_code ORDER BY obs_date) AS INTEGER) AS g
      FROM daily_weather WHERE max_temp_c >= 30.0)
GROUP BY country_code, g HAVING COUNT(*) >= 3
"""

DRY_SPELL_LONGEST_SQL = """
SELECT country_code, CAST(arg_max(n, n * 100000 - epoch(s) / 86400) AS INTEGER) AS longest_days,
       arg_max(s, n * 100000 - epoch(s) / 86400) AS spell_start, arg_max(e, n * 100000 - epoch(s) / 86400) AS spell_end
FROM (SELECT country_code, MIN(obs_date) AS s, MAX(obs_date) AS e, COUNT(*) AS n
      FROM (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY country_code ORDER BY obs_date) AS INTEGER) AS g
            FROM daily_weather WHERE precipitation_mm < 1.0)
      GROUP BY country_code, g)
GROUP BY country_code
"""

LARGEST_DAILY_SWING_SQL = """
SELECT country_code, COUNT(*) AS pairs,
       arg_min(obs_date, (-abs(sw), epoch(obs_date))) AS swing_date, arg_min(sw, (-abs(sw), epoch(obs_date))) AS swing_c
FROM (SELECT country_code, obs_date, m - lag(m) OVER w AS sw, obs_date - lag(obs_date) OVER w AS dd
      FROM (SELECT country_code, obs_date, (max_temp_c + min_temp_c) / 2 AS m FROM daily_weather)
      WINDOW w AS (PARTITION BY country_code ORDER BY obs_date))
WHERE dd = 1
GROUP BY country_code
"""

TEMPERATURE_TREND_SLOPE_SQL = """
SELECT country_code, COUNT(*) AS days,
       regr_slope((max_temp_c + min_temp_c) / 2, epoch(obs_date) / 86400) AS slope_c_per_day,
       regr_intercept((max_temp_c + min_temp_c) / 2, epoch(obs_date) / 86400)
         + regr_slope((max_temp_c + min_temp_c) / 2, epoch(obs_date) / 86400) * MIN(epoch(obs_date) / 86400)
         AS intercept_c
FROM daily_weather GROUP BY country_code HAVING COUNT(DISTINCT obs_date) >= 2
"""

TEMPERATURE_PRECIPITATION_CORRELATION_SQL = """
SELECT country_code, COUNT(*) AS days,
       CASE WHEN COUNT(*) >= 2 AND var_pop((max_temp_c + min_temp_c) / 2) > 0 AND var_pop(precipitation_mm) > 0
            THEN corr((max_temp_c + min_temp_c) / 2, precipitation_mm) END AS correlation
FROM daily_weather GROUP BY country_code
"""

GAP_BACKFILL_REQUESTS_SQL = f"""
SELECT g.country_code AS request_key, d.latitude, d.longitude, g.gap_start AS start_date, g.gap_end AS end_date
FROM ({DATE_COVERAGE_GAPS_SQL}) g JOIN country_dimension d ON d.country_code = g.country_code
WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL
"""
