"""A two-run scenario with hand-derived results.

All names, codes, coordinates and measures are made up for the test.  Run 1
stages five payloads (one fetch fails with 503), loads a dimension of eight
countries and six facts; run 2 sees a catalogue of one renamed capital and a
revised day that must not replace the stored one.
"""

from __future__ import annotations

import datetime as dt
import json

RUN1_CATALOGUE = [
    {"cca3": "AAA", "name": {"common": "Alba"}, "capital": ["Alpha", "Alt"], "capitalInfo": {"latlng": [59.5, 24.75]}},
    {"cca3": "BBB", "name": {"common": "Borea"}, "capital": ["Beta"], "capitalInfo": {"latlng": [0, 0]}},
    {"cca3": "CCC", "name": {"common": "Cora"}, "capitalInfo": {"latlng": [10, 20]}},
    {"cca3": "DDD", "name": {"common": "Dora"}, "capital": ["Delta"], "capitalInfo": {}},
    {"cca3": "EEE", "name": {"common": "Eira"}, "capital": ["Eps"], "capitalInfo": {"latlng": [1, 2, 3]}},
    {"cca3": "FFF", "name": {"common": "Fara"}, "capital": ["Phi"], "capitalInfo": {"latlng": [5, 6]}},
    {"cca3": "GGG", "name": {"common": "Gala"}, "capital": ["Gamma"], "capitalInfo": {"latlng": [7, 8]}},
    {"cca3": "HHH", "name": {"common": "Hela"}, "capital": ["Eta"], "capitalInfo": {"latlng": [9, 10]}},
    {"name": {"common": "Nocode"}, "capital": ["Nu"], "capitalInfo": {"latlng": [11, 12]}},
]

RUN1_WEATHER = {
    "AAA": {"daily": {"time": ["2024-01-28", "2024-01-29", "2024-01-30"],
                      "temperature_2m_max": [10, 12, None], "temperature_2m_min": [2, 4, None],
                      "precipitation_sum": [1.5, 0, None], "wind_speed_10m_max": [20, 25.5, None],
                      "sunshine_duration": [3600, 9630, None]}},
    "BBB": {"daily": {"time": ["2024-01-28", "2024-01-29", "2024-01-30"],
                      "temperature_2m_max": [-1, -3, 5], "temperature_2m_min": [-5, -9, 1],
                      "precipitation_sum": [4.25, 2], "wind_speed_10m_max": [30, 41, 10],
                      "sunshine_duration": [450, 54, 0]}},
    "GGG": {"daily": {"time": ["2024-01-28"], "temperature_2m_max": [1], "temperature_2m_min": [0],
                      "precipitation_sum": [0], "wind_speed_10m_max": [5]}},
    "HHH": {"daily": {}},
    "TUNDMATU": {"daily": {"time": ["2024-01-28"], "temperature_2m_max": [30], "temperature_2m_min": [20],
                           "precipitation_sum": [99], "wind_speed_10m_max": [5], "sunshine_duration": [7200]}},
}

RUN2_CATALOGUE = [
    {"cca3": "AAA", "name": {"common": "Alba"}, "capital": ["Newalpha"], "capitalInfo": {"latlng": [59.5, 24.75]}},
]

RUN2_WEATHER = {
    "AAA": {"daily": {"time": ["2024-01-30", "2024-01-31"], "temperature_2m_max": [14, 8],
                      "temperature_2m_min": [6, 1], "precipitation_sum": [9, 0.25],
                      "wind_speed_10m_max": [50, 12], "sunshine_duration": [7200, 18]}},
}


def tables(spark):
    """The scenario as the five input tables (fact and dimension start empty)."""
    from meteolake.schemas import (CATALOGUE_SNAPSHOTS, COUNTRY_DIMENSION, DAILY_WEATHER, FETCH_RUNS,
                                   WEATHER_RESPONSES)
    t1 = dt.datetime(2024, 2, 2, 2, 0, 0)
    t2 = dt.datetime(2024, 2, 3, 2, 0, 0)
    runs = [(1, "europe", dt.date(2024, 2, 2), t1, t1 + dt.timedelta(hours=1), "publish"),
            (2, "europe", dt.date(2024, 2, 3), t2, t2 + dt.timedelta(hours=1), "publish")]
    snaps = [(1, 1, "europe", t1, 200, json.dumps(RUN1_CATALOGUE)),
             (2, 2, "europe", t2, 200, json.dumps(RUN2_CATALOGUE))]
    responses = []
    rid = 0
    for run_id, start, weather, window in ((1, t1, RUN1_WEATHER, (dt.date(2023, 12, 31), dt.date(2024, 1, 30))),
                                           (2, t2, RUN2_WEATHER, (dt.date(2024, 1, 1), dt.date(2024, 1, 31)))):
        for code, body in weather.items():
            rid += 1
            at = start + dt.timedelta(minutes=rid)
            responses.append((rid, run_id, code, 1.0, 2.0, *window, at, at + dt.timedelta(seconds=2), 200, 1,
                              None, json.dumps(body)))
        if run_id == 1:
            rid += 1
            at = start + dt.timedelta(minutes=rid)
            responses.append((rid, 1, "FFF", 5.0, 6.0, *window, at, None, 503, 4, "http 503", None))
    return {
        "fetch_runs": spark.createDataFrame(runs, FETCH_RUNS),
        "catalogue_snapshots": spark.createDataFrame(snaps, CATALOGUE_SNAPSHOTS),
        "weather_responses": spark.createDataFrame(responses, WEATHER_RESPONSES),
        "country_dimension": spark.createDataFrame([], COUNTRY_DIMENSION),
        "daily_weather": spark.createDataFrame([], DAILY_WEATHER),
    }


def write_tables(spark, base: str) -> None:
    for name, df in tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
