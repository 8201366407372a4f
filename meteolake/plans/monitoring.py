"""Load on the weather source: a schedule within its request limit, and its health from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.dates import seconds_between
from meteolake.plans.payloads import distinct_responses

#: Seconds in which the source allows a limited number of requests.
LIMIT_SECONDS = 60
#: Precision of the stored sketches: about 1 % for distinct codes, 0.4 % of the ranks for delays.
DISTINCT_PRECISION, DELAY_PRECISION = 13, 800


def request_budget_schedule_df(responses: DataFrame, limit: int = 5) -> DataFrame:
    """When each request may go out so that at most ``limit`` do in any minute, in their order and as early as possible.

    With ``limit`` lanes that take turns, a request waits only for the one before it in its lane.  The request at place k of
    a lane leaves at the latest of "asked at j, then k - j minutes on" over all places j up to k, so a running maximum
    gives all times at once.  Order and maximum are found within each hour; a small table by hour carries them on.
    """
    hour = F.date_trunc("hour", "requested_at").alias("hour")
    asked = distinct_responses(responses.select("response_id", "run_id", "requested_at")).select("*", hour)
    by_hour = asked.groupBy("hour").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nth = F.row_number().over(Window.partitionBy("hour").orderBy("requested_at", "response_id")) - 1
    placed = asked.withColumn("nth", nth).join(by_hour.select("hour", before.alias("before")), "hour").withColumn("nth", F.col("before") + F.col("nth"))
    turn = F.floor(F.col("nth") / limit).cast("long") * LIMIT_SECONDS * 1_000_000
    micros = F.unix_micros(F.col("requested_at").cast("timestamp"))
    placed = placed.select("response_id", "run_id", "requested_at", "hour", (F.col("nth") % limit).alias("lane"), turn.alias("turn"), (micros - turn).alias("start"))
    earlier = placed.groupBy("lane", "hour").agg(F.max("start").alias("start")).select(
        "lane", "hour", F.max("start").over(Window.partitionBy("lane").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    so_far = F.max("start").over(Window.partitionBy("lane", "hour").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0))
    sent = placed.withColumn("so_far", so_far).join(earlier, ["lane", "hour"])
    wait = F.greatest("so_far", "earlier") - F.col("start")
    seconds = (wait.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return sent.select("response_id", "run_id", (F.col("requested_at") + F.make_dt_interval(secs=seconds)).alias("sent_at"), (wait / 1e6).alias("wait_s"))


def source_health_daily_df(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """One summary per region and day: requests, failures, and sketches of the requested codes and of fetch delays.

    Summaries merge: those of any days together answer for the whole time without the response log.
    """
    logged = distinct_responses(responses.select("response_id", "run_id", "location_code", "requested_at", "loaded_at", "http_status"))
    delay = seconds_between(F.col("loaded_at"), F.col("requested_at"))
    return logged.join(runs.select("run_id", "region"), "run_id").groupBy("region", F.to_date("requested_at").alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(~F.col("http_status").eqNullSafe(200)).alias("failed"), F.count(delay).alias("loaded"),
        F.hll_sketch_agg("location_code", F.lit(DISTINCT_PRECISION)).alias("locations"), F.kll_sketch_agg_double(delay, F.lit(DELAY_PRECISION)).alias("delays"))


def _merged(over=lambda column: column) -> list:
    """The figures of several summaries together."""
    quantile = lambda q: F.when(over(F.sum("loaded")) > 0, F.kll_sketch_get_quantile_double(over(F.kll_merge_agg_double("delays")), F.lit(q)))
    return [over(F.sum("requests")).alias("requests"), over(F.sum("failed")).alias("failed"),
            F.hll_sketch_estimate(over(F.hll_union_agg("locations"))).alias("approx_locations"),
            quantile(0.5).alias("p50_delay_s"), quantile(0.99).alias("p99_delay_s")]


def source_health_between(summaries: DataFrame, first, last) -> DataFrame:
    """The health of each region from ``first`` to ``last``, both included, from its daily summaries alone."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("region").agg(*_merged())


def source_health_rolling_df(summaries: DataFrame, span: int = 90) -> DataFrame:
    """For each region and day with requests the health over the ``span`` days up to it, from daily summaries."""
    days = Window.partitionBy("region").orderBy(F.unix_date("day")).rangeBetween(1 - span, 0)
    return summaries.select("region", "day", *_merged(lambda column: column.over(days)))


# Reference SQL (DuckDB) over the input tables, used by the tests.
REQUEST_BUDGET_SCHEDULE_SQL = """
WITH asked AS (
  SELECT response_id, run_id, requested_at, row_number() OVER (ORDER BY requested_at, response_id) - 1 AS n
  FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses)),
sent AS (
  SELECT *, max(epoch_us(requested_at) - (n // 5) * 60000000) OVER (PARTITION BY n % 5 ORDER BY n) + (n // 5) * 60000000 AS us FROM asked)
SELECT response_id, run_id, make_timestamp(us) AS sent_at, (us - epoch_us(requested_at)) / 1e6 AS wait_s FROM sent
"""
