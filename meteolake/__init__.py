"""meteolake: daily weather by location as Spark DataFrame jobs.

The package loads saved country-catalogue and weather-archive responses into a
star schema (a country dimension and a daily fact table), keeps the loads
rerunnable, and reports on the result.  Every job is a function over
DataFrames; Spark plans, partitions and shuffles the work.

Sub-packages:

* ``sources``    - readers for the input tables, the table store and the HTTP fetcher
* ``functions``  - column expressions (JSON payload fields, rounding, dates, distance)
* ``operators``  - reusable DataFrame operators (keyed dedup, upsert, anti-join, runs)
* ``plans``      - the jobs and reports themselves
* ``streaming``  - Structured Streaming versions of the fact load and monitors
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
