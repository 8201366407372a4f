"""The weather archive as a Spark data source: daily weather that is fetched when it is read.

    register_archive(spark)
    days = (spark.read.format("weather_archive")
            .option("places", json.dumps([["EST", 59.43, 24.75], ["LVA", 56.95, 24.1]])).load())
    days.where("country_code = 'EST' and obs_date between '2024-01-01' and '2024-01-31'")

Filters on the date become the requested date range, and filters on the place choose which
places are asked for, so the read above sends one request.  Spark applies all filters again
to what comes back.  A read without a first and a last date is refused, and one fails when
a request still fails after its retries, so no result silently lacks days.

Options: ``places`` (at most ``MAX_PLACES``; for more, use :func:`meteolake.sources.http.fetch_json`),
``url``, ``partitions`` (parallel requests, 8) and ``days_per_request`` (366).
Measures the archive doesn't know stay null.  Each action on the result fetches again.
"""

from __future__ import annotations

import datetime as dt
import json
import operator
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import datasource as D

from meteolake.schemas import DAILY_MEASURES
from meteolake.sources import http
from meteolake.sources.remote import ARCHIVE_URL

MAX_PLACES = 10_000
PLACE_COLUMNS = ("country_code", "latitude", "longitude")
SCHEMA = ("country_code string, latitude double, longitude double, obs_date date, max_temp_c double, min_temp_c double, "
          "precipitation_mm double, max_wind_kmh double, sunshine_hours double")
COMPARISONS = {D.EqualTo: operator.eq, D.GreaterThan: operator.gt, D.GreaterThanOrEqual: operator.ge,
               D.LessThan: operator.lt, D.LessThanOrEqual: operator.le, D.In: lambda value, allowed: value in allowed}
ONE_DAY = dt.timedelta(days=1)


@dataclass
class Requests(D.InputPartition):
    """Requests that one task sends: place, first day, last day."""
    items: list[tuple[list, dt.date, dt.date]]


def date_range(filters: Iterable[D.Filter]) -> tuple[dt.date | None, dt.date | None]:
    """First and last day that can pass all filters on the date; None where they leave it open."""
    first, last = [], []
    for f in filters:
        if isinstance(f, D.In):
            first.append(min(f.value))
            last.append(max(f.value))
        if isinstance(f, (D.EqualTo, D.GreaterThanOrEqual)):
            first.append(f.value)
        if isinstance(f, (D.EqualTo, D.LessThanOrEqual)):
            last.append(f.value)
        if isinstance(f, D.GreaterThan):
            first.append(f.value + ONE_DAY)
        if isinstance(f, D.LessThan):
            last.append(f.value - ONE_DAY)
    return max(first, default=None), min(last, default=None)


def daily_rows(place: list, payload: str) -> Iterator[tuple]:
    """The days of one answer, up to its shortest array."""
    daily = json.loads(payload)["daily"]
    for day, high, low, rain, wind, sun in zip(daily["time"], *(daily[m] for m in DAILY_MEASURES)):
        hours = None if sun is None else round(sun / 3600, 2)
        yield (*place, dt.date.fromisoformat(day), *(None if v is None else float(v) for v in (high, low, rain, wind, hours)))


class ArchiveReader(D.DataSourceReader):
    def __init__(self, options: dict, fetch: Callable[[dict], dict]):
        self.places = [[code, float(lat), float(lon)] for code, lat, lon in json.loads(options["places"])]
        if len(self.places) > MAX_PLACES:
            raise ValueError(f"{len(self.places)} places; a read takes at most {MAX_PLACES}")
        self.url = options.get("url", ARCHIVE_URL)
        self.tasks = int(options.get("partitions", 8))
        self.span = dt.timedelta(days=int(options.get("days_per_request", 366)) - 1)
        self.fetch = fetch
        self.first = self.last = None

    def pushFilters(self, filters: list[D.Filter]) -> Iterable[D.Filter]:
        usable = [f for f in filters if type(f) in COMPARISONS]
        self.first, self.last = date_range(f for f in usable if f.attribute == ("obs_date",))
        for i, column in enumerate(PLACE_COLUMNS):
            for f in usable:
                if f.attribute == (column,):
                    self.places = [p for p in self.places if p[i] is not None and COMPARISONS[type(f)](p[i], f.value)]
        return filters

    def partitions(self) -> list[Requests]:
        if self.first is None or self.last is None:
            raise ValueError("filter obs_date by a first and a last date")
        starts = []
        day = self.first
        while day <= self.last:
            starts.append(day)
            day += self.span + ONE_DAY
        items = [(place, start, min(start + self.span, self.last)) for start in starts for place in self.places]
        return [Requests(items[i::self.tasks]) for i in range(max(1, min(self.tasks, len(items))))]

    def read(self, partition: Requests) -> Iterator[tuple]:
        for place, first, last in partition.items:
            params = {"latitude": [str(place[1])], "longitude": [str(place[2])], "start_date": [str(first)], "end_date": [str(last)],
                      "daily": list(DAILY_MEASURES), "timezone": ["auto"]}
            answer = self.fetch({"url": self.url, "params": params})
            if answer["error"] is not None:
                raise RuntimeError(f"no weather for {place[0]} from {first} to {last}: {answer['error']}")
            # A day outside its request belongs to another one.
            yield from (row for row in daily_rows(place, answer["payload"]) if first <= row[3] <= last)


def register_archive(spark: SparkSession, transport: Callable | None = None, retry: http.RetryPolicy = http.RetryPolicy(),
                     timeout: float = http.DEFAULT_TIMEOUT_S, sleep: Callable[[float], None] = time.sleep) -> None:
    """Make the format ``weather_archive`` known to the session, and let Spark hand filters to Python sources."""
    send = transport or http.UrllibTransport()

    class WeatherArchive(D.DataSource):
        @classmethod
        def name(cls) -> str:
            return "weather_archive"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> ArchiveReader:
            return ArchiveReader(self.options, lambda request: http.fetch_one(request, send, retry, timeout, sleep))

    # Ship the code with the tasks so executors need no install of it.
    for module in (sys.modules[__name__], http):
        cloudpickle.register_pickle_by_value(module)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WeatherArchive)
