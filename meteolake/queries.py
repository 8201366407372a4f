"""Named jobs, each a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``
(``fetch_runs``, ``catalogue_snapshots``, ``weather_responses``,
``country_dimension``, ``daily_weather``).  Each function reads what it needs
and returns a lazy DataFrame; nothing is collected except, where a job is
parameterised by a run, the one row describing that run.

Parameters default as follows: a job about one run uses the latest run (by
``as_of``, then start time); date-bounded reports use the last 31 stored
days; other parameters have the defaults documented on each plan function.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.plans import audit
from meteolake.plans import catalogue as cat
from meteolake.plans import climate as clim
from meteolake.plans import geography as geo
from meteolake.plans import history
from meteolake.plans import loads
from meteolake.plans import monitoring
from meteolake.plans import operations as ops
from meteolake.plans import payloads as pay
from meteolake.plans import reports as rep
from meteolake.sources import tables as T


def _facts(spark, base):
    return T.daily_weather(spark, base)


def _dim(spark, base):
    return T.country_dimension(spark, base)


def last_stored_days(facts: DataFrame, days: int = 31):
    """(from, to) covering the last ``days`` dates present in the facts."""
    last = facts.agg(F.max("obs_date")).first()[0]
    if last is None:
        return None, None
    return last - timedelta(days=days - 1), last


# Catalogue -------------------------------------------------------------------

def catalogue_countries(spark: SparkSession, base: str) -> DataFrame:
    """One row per country object of every successful catalogue snapshot."""
    return cat.catalogue_countries_df(T.catalogue_snapshots(spark, base))


def catalogue_record_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Whether each catalogue record is fetched, enters the dimension, and why not."""
    return cat.catalogue_record_shapes_df(T.catalogue_snapshots(spark, base))


def duplicate_codes_in_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Codes listed more than once in one snapshot, where the later record wins."""
    return cat.duplicate_codes_in_snapshot_df(T.catalogue_snapshots(spark, base))


def dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of each country's name, capital and coordinates."""
    return cat.dimension_versions(T.catalogue_snapshots(spark, base))


def catalogue_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Countries added, removed or changed between consecutive snapshots of a region."""
    return cat.catalogue_snapshot_diff_df(T.catalogue_snapshots(spark, base))


def catalogue_snapshot_log(spark: SparkSession, base: str) -> DataFrame:
    """Append-only log of successful catalogue responses with their country counts."""
    return cat.catalogue_snapshot_log_df(T.catalogue_snapshots(spark, base))


def latest_catalogue_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Newest successful catalogue snapshot per region."""
    return cat.latest_catalogue_snapshot_df(T.catalogue_snapshots(spark, base))


def weather_requests(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Weather requests a run builds from its catalogue snapshot."""
    return cat.weather_requests_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base), run_id)


def resume_stopped_runs(spark: SparkSession, base: str) -> DataFrame:
    """Requests stopped runs still owe."""
    return cat.resume_stopped_runs_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base),
                                      T.weather_responses(spark, base))


# Responses and operations ---------------------------------------------------

def response_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every weather response routed to ok or a failure reason."""
    return ops.response_outcomes_df(T.weather_responses(spark, base))


def response_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Grid point, time zone, offset and elevation returned per usable response."""
    return ops.response_metadata_df(T.weather_responses(spark, base))


def fetch_failure_summary(spark: SparkSession, base: str) -> DataFrame:
    """Failures per region and kind."""
    return ops.fetch_failure_summary_df(T.fetch_runs(spark, base), T.weather_responses(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Responses loaded more than an hour after their request, per run."""
    return ops.late_arrivals_df(T.weather_responses(spark, base))


def duplicate_response_rows(spark: SparkSession, base: str) -> DataFrame:
    """Response ids logged more than once and whether the copies agree."""
    return ops.duplicate_response_rows_df(T.weather_responses(spark, base))


def most_polled_locations(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Top-k location codes by number of weather requests."""
    return ops.most_polled_locations_df(T.weather_responses(spark, base), k)


def heavy_hitter_locations_approx(spark: SparkSession, base: str, phi: float = 0.005) -> DataFrame:
    """Location codes holding at least ``phi`` of all requests."""
    return ops.heavy_hitter_locations_df(T.weather_responses(spark, base), phi)


def fetch_delay_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate fetch delay quantiles per region."""
    return ops.fetch_delay_quantiles_df(T.fetch_runs(spark, base), T.weather_responses(spark, base))


def distinct_locations_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct location codes per region and month."""
    return ops.distinct_locations_df(T.fetch_runs(spark, base), T.weather_responses(spark, base))


def run_history_report(spark: SparkSession, base: str) -> DataFrame:
    """One line per refresh run: state, duration and request outcomes."""
    return ops.run_history_report_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base),
                                     T.weather_responses(spark, base))


def request_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of requests per region separated by quiet gaps of over 30 minutes."""
    return ops.request_bursts_df(T.fetch_runs(spark, base), T.weather_responses(spark, base))


# Payloads ----------------------------------------------------------------------

def payload_daily_rows(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned daily rows of every usable payload."""
    return pay.payload_daily_rows_df(T.weather_responses(spark, base))


def daily_rows_keep_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Daily rows with missing measures kept as null."""
    return pay.payload_daily_rows_df(T.weather_responses(spark, base), fill_nulls=False)


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected payloads and days per run, region and reason."""
    return ops.quarantine_summary_df(T.fetch_runs(spark, base), T.weather_responses(spark, base))


def payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Payloads and days that cannot load, with a reason."""
    return pay.payload_rejects_df(T.weather_responses(spark, base))


def truncated_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Days lost per payload because its arrays differ in length."""
    return pay.truncated_day_counts_df(T.weather_responses(spark, base))


def gap_fill_interpolation(spark: SparkSession, base: str) -> DataFrame:
    """Daily rows with missing measures interpolated linearly within each payload."""
    from meteolake.plans.revisions import gap_fill_interpolation_df
    return gap_fill_interpolation_df(T.weather_responses(spark, base))


def value_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Days the source delivered with different values over time."""
    from meteolake.plans.revisions import value_revisions_df
    return value_revisions_df(T.weather_responses(spark, base))


# Loads -------------------------------------------------------------------------

def catalogue_extract_run(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Staged payload per location code once a run's fetches are in."""
    return loads.catalogue_extract_run_df(T.fetch_runs(spark, base), T.weather_responses(spark, base), run_id)


def dimension_load_run(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """The dimension after a run's upsert from its region's newest snapshot."""
    return loads.dimension_load_run_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base),
                                       _dim(spark, base), run_id)


def fact_load_run(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """The fact table after a run inserts its new (code, date) rows."""
    return loads.fact_load_run_df(T.fetch_runs(spark, base), T.weather_responses(spark, base),
                                  _facts(spark, base), run_id)


def weather_refresh_run(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Load counts of one region's whole refresh."""
    return loads.weather_refresh_run_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base),
                                        T.weather_responses(spark, base), _dim(spark, base),
                                        _facts(spark, base), run_id)


def load_counts_history(spark: SparkSession, base: str) -> DataFrame:
    """Per region, the load counts of every run of the replay over time."""
    return loads.load_counts_history_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base), T.weather_responses(spark, base),
                                        _facts(spark, base))


def refresh_all_runs(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after replaying every run in order, first write winning."""
    return loads.refresh_all_runs_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base), T.weather_responses(spark, base),
                                     _facts(spark, base))


def facts_latest_revision(spark: SparkSession, base: str) -> DataFrame:
    """The fact table with the newest delivery of each day replacing older values."""
    return loads.facts_latest_revision_df(_facts(spark, base), T.weather_responses(spark, base))


def stale_staged_payloads(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Staged codes whose payload comes from an older run."""
    return loads.stale_staged_payloads_df(T.fetch_runs(spark, base), T.weather_responses(spark, base), run_id)


def dimension_without_weather(spark: SparkSession, base: str) -> DataFrame:
    """Dimension countries that never got a usable weather response."""
    return loads.dimension_without_weather_df(_dim(spark, base), T.weather_responses(spark, base))


def orphan_facts(spark: SparkSession, base: str) -> DataFrame:
    """Stored facts whose code has no dimension row."""
    return loads.orphan_facts_df(_facts(spark, base), _dim(spark, base))


def reports_after_refresh(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Temperature ranking on the star schema right after one run's loads."""
    runs = T.fetch_runs(spark, base)
    dim = loads.dimension_load_run_df(runs, T.catalogue_snapshots(spark, base), _dim(spark, base), run_id)
    facts = loads.fact_load_run_df(runs, T.weather_responses(spark, base), _facts(spark, base), run_id)
    return rep.temperature_ranking_df(facts, dim)


# Reports -----------------------------------------------------------------------

def temperature_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Capitals by mean daily temperature, warmest first."""
    return rep.temperature_ranking_df(_facts(spark, base), _dim(spark, base))


def precipitation_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Countries by total precipitation, wettest first."""
    return rep.precipitation_ranking_df(_facts(spark, base), _dim(spark, base))


def period_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-country summary of all stored days."""
    return rep.period_summary_df(_facts(spark, base), _dim(spark, base))


def temperature_ranking_window(spark: SparkSession, base: str, from_date=None, to_date=None) -> DataFrame:
    """Temperature ranking over a date range (default: the last 31 stored days)."""
    facts = _facts(spark, base)
    if from_date is None and to_date is None:
        from_date, to_date = last_stored_days(facts)
    return rep.temperature_ranking_df(facts, _dim(spark, base), from_date, to_date)


def precipitation_ranking_window(spark: SparkSession, base: str, from_date=None, to_date=None) -> DataFrame:
    """Precipitation ranking over a date range (default: the last 31 stored days)."""
    facts = _facts(spark, base)
    if from_date is None and to_date is None:
        from_date, to_date = last_stored_days(facts)
    return rep.precipitation_ranking_df(facts, _dim(spark, base), from_date, to_date)


def period_summary_window(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per-country summary over the 31 days a run dated ``as_of`` requests.

    By default ``as_of`` is three days after the last stored date, so the
    window ends on it.
    """
    facts = _facts(spark, base)
    if as_of is None:
        last = facts.agg(F.max("obs_date")).first()[0]
        as_of = last + timedelta(days=3) if last is not None else None
    if as_of is None:
        return rep.period_summary_df(facts.limit(0), _dim(spark, base))
    return rep.period_summary_window_df(facts, _dim(spark, base), as_of)


def sunshine_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Countries by mean daily sunshine hours."""
    return rep.sunshine_ranking_df(_facts(spark, base), _dim(spark, base))


def monthly_climate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per country and calendar month climate."""
    return rep.monthly_climate_summary_df(_facts(spark, base), _dim(spark, base))


def monthly_temperature_rank(spark: SparkSession, base: str) -> DataFrame:
    """League table per calendar month by mean temperature."""
    return rep.monthly_temperature_rank_df(_facts(spark, base), _dim(spark, base))


def latitude_band_summary(spark: SparkSession, base: str) -> DataFrame:
    """Climate per 10-degree latitude band of the capitals."""
    return rep.latitude_band_summary_df(_facts(spark, base), _dim(spark, base))


def frost_days(spark: SparkSession, base: str) -> DataFrame:
    """Frost and ice days per country."""
    return rep.frost_days_df(_facts(spark, base), _dim(spark, base))


def hottest_days_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k hottest country-days."""
    return rep.hottest_days_top_k_df(_facts(spark, base), _dim(spark, base), k)


def degree_days_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Heating and cooling degree days per country and month."""
    return rep.degree_days_monthly_df(_facts(spark, base), _dim(spark, base))


def grid_cell_daily_mean(spark: SparkSession, base: str) -> DataFrame:
    """Daily climate per 5-degree grid cell."""
    return rep.grid_cell_daily_mean_df(_facts(spark, base), _dim(spark, base))


# Time series --------------------------------------------------------------------

def weekly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Weekly climate per country."""
    return clim.weekly_rollup_df(_facts(spark, base))


def temperature_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Daily temperature anomaly against each country's own mean."""
    return clim.temperature_anomaly_df(_facts(spark, base))


def record_high_days(spark: SparkSession, base: str) -> DataFrame:
    """Days that set a new record high for their country."""
    return clim.record_high_days_df(_facts(spark, base))


def largest_daily_swing(spark: SparkSession, base: str) -> DataFrame:
    """Largest day-to-day change of mean temperature per country."""
    return clim.largest_daily_swing_df(_facts(spark, base))


def median_temperature_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles of daily mean temperature per country."""
    return clim.median_temperature_exact_df(_facts(spark, base))


def rolling_precipitation_7d(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day rolling precipitation over calendar days."""
    return clim.rolling_precipitation_7d_df(_facts(spark, base))


def heat_wave_spells(spark: SparkSession, base: str, threshold_c: float = 30.0) -> DataFrame:
    """Runs of three or more consecutive hot days."""
    return clim.heat_wave_spells_df(_facts(spark, base), threshold_c)


def dry_spell_longest(spark: SparkSession, base: str) -> DataFrame:
    """Longest run of dry days per country."""
    return clim.dry_spell_longest_df(_facts(spark, base))


def date_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing days inside each country's stored period."""
    return clim.date_coverage_gaps_df(_facts(spark, base))


def gap_backfill_requests(spark: SparkSession, base: str) -> DataFrame:
    """Backfill requests for missing days at the dimension coordinates."""
    return clim.gap_backfill_requests_df(_facts(spark, base), _dim(spark, base))


def zero_filled_days(spark: SparkSession, base: str) -> DataFrame:
    """Days with every measure exactly zero, the trace of null filling."""
    return clim.zero_filled_days_df(_facts(spark, base))


def temperature_trend_slope(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares trend of daily mean temperature per country."""
    return clim.temperature_trend_slope_df(_facts(spark, base))


def temperature_precipitation_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of daily mean temperature and precipitation per country."""
    return clim.temperature_precipitation_correlation_df(_facts(spark, base))


def precipitation_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of daily precipitation."""
    return clim.precipitation_quantiles_df(_facts(spark, base))


def sample_days_per_country(spark: SparkSession, base: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Uniform random sample of k stored days per country."""
    return clim.sample_days_per_country_df(_facts(spark, base), k, seed)


def iterative_outlier_trim(spark: SparkSession, base: str) -> DataFrame:
    """Per-country mean and spread after repeatedly trimming 3-sigma outliers."""
    return clim.iterative_outlier_trim_df(_facts(spark, base))


def seasonal_temperature_model(spark: SparkSession, base: str) -> DataFrame:
    """Annual-cycle temperature model per location from the replayed delivery history."""
    facts = loads.refresh_all_runs_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base), T.weather_responses(spark, base),
                                      _facts(spark, base))
    return clim.seasonal_temperature_model_df(facts)


# Geography -----------------------------------------------------------------------

def nearest_capital(spark: SparkSession, base: str) -> DataFrame:
    """Nearest other capital per dimension country."""
    return geo.nearest_capital_df(_dim(spark, base))


def neighbour_temperature_difference(spark: SparkSession, base: str) -> DataFrame:
    """Daily temperature difference to the nearest other capital."""
    return geo.neighbour_temperature_difference_df(_dim(spark, base), _facts(spark, base))


def coordinate_mismatch(spark: SparkSession, base: str, threshold_km: float = 25.0) -> DataFrame:
    """Dimension coordinates far from the newest request point."""
    return geo.coordinate_mismatch_df(_dim(spark, base), T.weather_responses(spark, base), threshold_km)


def facts_with_dimension_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Facts with the name and capital valid on their date."""
    return geo.facts_with_dimension_as_of_df(_facts(spark, base), T.catalogue_snapshots(spark, base))


def country_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Names shared by several codes."""
    return geo.country_name_collisions_df(_dim(spark, base))


# Streaming -----------------------------------------------------------------------
# Each job streams the response log folder through Structured Streaming until
# all available input is consumed, writing under a fresh folder inside the
# session's checkpoint folder, and returns the resulting table.


# Audits of raw documents and stored facts -------------------------------------

def payload_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the saved documents by JSON type, with how often and when it occurs."""
    return audit.payload_field_profile_df(T.catalogue_snapshots(spark, base), T.weather_responses(spark, base))


def fact_source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stored fact equals what a saved response delivered."""
    return audit.fact_source_audit_df(_facts(spark, base), T.weather_responses(spark, base))


def repair_zero_filled_facts(spark: SparkSession, base: str) -> DataFrame:
    """Facts with zeros for missing measures, repaired from what the source did deliver."""
    return history.repair_zero_filled_facts_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base), T.weather_responses(spark, base), _facts(spark, base))


def report_changes_by_run(spark: SparkSession, base: str) -> DataFrame:
    """The report figures of each country after every run that added facts to it."""
    return history.report_changes_by_run_df(T.fetch_runs(spark, base), T.catalogue_snapshots(spark, base), T.weather_responses(spark, base), _facts(spark, base))


def fact_revision_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each daily fact, with the time in which it was the newest known."""
    return history.fact_revision_history_df(_facts(spark, base), T.weather_responses(spark, base))


# The source's limits and health ------------------------------------------------

def request_budget_schedule(spark: SparkSession, base: str, limit: int = 5) -> DataFrame:
    """When each weather request may go out within the source's limit per minute, and how long it waits."""
    return monitoring.request_budget_schedule_df(T.weather_responses(spark, base), limit)


def source_health_rolling(spark: SparkSession, base: str, span: int = 90) -> DataFrame:
    """Requests, failures, distinct locations and delays per region over the days up to each day."""
    return monitoring.source_health_rolling_df(monitoring.source_health_daily_df(T.fetch_runs(spark, base), T.weather_responses(spark, base)), span)
