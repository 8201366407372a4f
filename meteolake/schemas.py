"""Schemas of the input tables and of the star schema the loads produce."""

from pyspark.sql import types as T

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("last_stage", T.StringType()),
])

CATALOGUE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("location_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("payload", T.StringType()),
])

COUNTRY_DIMENSION = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("capital", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

DAILY_WEATHER = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("max_temp_c", T.DoubleType()),
    T.StructField("min_temp_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("max_wind_kmh", T.DoubleType()),
    T.StructField("sunshine_hours", T.DoubleType()),
])

FACT_COLUMNS = DAILY_WEATHER.names
DIMENSION_COLUMNS = COUNTRY_DIMENSION.names

INPUT_SCHEMAS = {
    "fetch_runs": FETCH_RUNS,
    "catalogue_snapshots": CATALOGUE_SNAPSHOTS,
    "weather_responses": WEATHER_RESPONSES,
    "country_dimension": COUNTRY_DIMENSION,
    "daily_weather": DAILY_WEATHER,
}

# The five daily measures the weather archive is asked for, in request order.
DAILY_MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
    "sunshine_duration",
]

# Fact column fed by each daily measure (sunshine is converted to hours).
MEASURE_TO_FACT = {
    "temperature_2m_max": "max_temp_c",
    "temperature_2m_min": "min_temp_c",
    "precipitation_sum": "precipitation_mm",
    "wind_speed_10m_max": "max_wind_kmh",
    "sunshine_duration": "sunshine_hours",
}

# Key used for a catalogue record without a code, and the capital a
# dimension row gets when the record names none.
UNKNOWN_CODE = "TUNDMATU"
UNKNOWN_CAPITAL = "Tundmatu"
