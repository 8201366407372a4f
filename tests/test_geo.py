"""Great-circle distances worked out by hand."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from meteolake.functions.geo import HAVERSINE_KM_SQL, haversine_km


@pytest.mark.parametrize("points,km", [((0.0, 0.0, 0.0, 90.0), 10007.543), ((10.0, 20.0, 10.0, 20.0), 0.0), ((0.0, 0.0, 0.0, 180.0), 20015.087),
                                       ((None, 0.0, 1.0, 1.0), None), ((0.0, None, 1.0, 1.0), None), ((0.0, 0.0, 1.0, None), None)])
def test_distance(spark, points, km):
    df = spark.createDataFrame([points], "a double, b double, c double, d double")
    got = df.select(haversine_km(*(F.col(c) for c in "abcd"))).first()[0]
    value = ["NULL" if p is None else str(p) for p in points]
    by_sql = duckdb.sql("SELECT " + HAVERSINE_KM_SQL.format(lat1=value[0], lon1=value[1], lat2=value[2], lon2=value[3])).fetchall()[0][0]
    assert (got, by_sql) == ((None, None) if km is None else (pytest.approx(km, abs=0.01), pytest.approx(km, abs=0.01)))
