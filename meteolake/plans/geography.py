"""Spatial lookups on the country dimension, and point-in-time joins.

Nearest capital without all pairs
---------------------------------
Capitals are placed on the unit sphere as 3-D vectors.  Great-circle distance
grows with the straight-line (chord) distance, so the nearest capital by
haversine is the nearest by chord.  Space is cut into cubes of side ``h``;
every capital within chord ``h`` of a point lies in the 27 cubes around the
point's own.  A point therefore looks only at those cubes, and when the best
candidate found lies within ``h`` it is certainly the nearest.  Points left
uncertified (isolated ones) go to the next level with cubes four times as
large.  Each level is one equi-join on the cube key; dense areas are settled
at fine levels, so no level pairs up a crowd.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.geo import EARTH_RADIUS_KM, HAVERSINE_KM_SQL, haversine_km
from meteolake.operators.keys import latest_per_key
from meteolake.plans.catalogue import DIMENSION_HISTORY_SQL, dimension_versions
from meteolake.plans.payloads import usable_flag
from meteolake.schemas import FACT_COLUMNS

CODE = "country_code"
_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
# Chord cube sides, finest first; the last one (> 2) holds the whole sphere in a
# neighbourhood, so every point is settled by then.
_LAST_LEVEL = 2.048


def _levels(n_points: int) -> list[float]:
    """Cube sides from about the mean spacing of ``n_points`` on the sphere up to the whole sphere."""
    spacing = math.sqrt(4 * math.pi / max(n_points, 1))
    levels, h = [], spacing
    while h < _LAST_LEVEL:
        levels.append(h)
        h *= 4
    return levels + [_LAST_LEVEL]


def _unit_vectors(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.select("*", (F.cos(lat) * F.cos(lon)).alias("__x"), (F.cos(lat) * F.sin(lon)).alias("__y"),
                     F.sin(lat).alias("__z"))


def _cell(h: float, prefix: str = "") -> list:
    return [F.floor(F.col(f"{prefix}__{a}") / F.lit(h)).alias(f"__c{a}") for a in "xyz"]


def nearest_capital_df(dimension: DataFrame) -> DataFrame:
    pts = _unit_vectors(dimension.where(F.col(CODE).isNotNull() & F.col("latitude").isNotNull()
                                        & F.col("longitude").isNotNull())
                        .select(CODE, "latitude", "longitude"))
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz"))
                        for i, j, k in _OFFSETS])
    from meteolake.session import checkpoint_dir
    checkpoint_dir(dimension.sparkSession)
    pts = pts.checkpoint()
    pending = pts
    found = None
    for h in _levels(pts.count()):
        cand = pts.select(F.col(CODE).alias("nearest_code"), F.col("latitude").alias("__lat2"),
                          F.col("longitude").alias("__lon2"), *_cell(h))
        q = pending.select(CODE, "latitude", "longitude", *_cell(h))
        # Each query point probes its own cube and the 26 around it.
        probes = q.select(CODE, "latitude", "longitude", "__cx", "__cy", "__cz",
                          F.explode(offsets).alias("__o")).select(
            CODE, "latitude", "longitude",
            (F.col("__cx") + F.col("__o.dx")).alias("__cx"), (F.col("__cy") + F.col("__o.dy")).alias("__cy"),
            (F.col("__cz") + F.col("__o.dz")).alias("__cz"))
        pairs = (probes.join(cand, ["__cx", "__cy", "__cz"])
                 .where(F.col(CODE) != F.col("nearest_code"))
                 .select(CODE, "nearest_code",
                         haversine_km(F.col("latitude"), F.col("longitude"), F.col("__lat2"), F.col("__lon2"))
                         .alias("distance_km")))
        best = (pairs.groupBy(CODE)
                .agg(F.min_by(F.struct("nearest_code", "distance_km"),
                              F.struct("distance_km", "nearest_code")).alias("__b"))
                .select(CODE, "__b.nearest_code", "__b.distance_km"))
        chord = F.lit(2.0) * F.sin(F.col("distance_km") / F.lit(2 * EARTH_RADIUS_KM))
        best = best.withColumn("__settled", (chord <= F.lit(h)) | F.lit(h >= _LAST_LEVEL)).checkpoint()
        settled = best.where("__settled").drop("__settled")
        found = settled if found is None else found.unionByName(settled)
        pending = pending.join(settled.select(CODE), CODE, "left_anti").checkpoint()
        if pending.isEmpty():
            break
    return found


def neighbour_temperature_difference_df(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    pairs = nearest_capital_df(dimension)
    f = facts.where(F.col(CODE).isNotNull()).select(CODE, "obs_date", ((F.col("max_temp_c") + F.col("min_temp_c")) / 2).alias("m"))
    g = f.select(F.col(CODE).alias("nearest_code"), "obs_date", F.col("m").alias("__mn"))
    common = pairs.join(f, CODE).join(g, ["nearest_code", "obs_date"])
    diff = F.col("m") - F.col("__mn")
    return (common.groupBy(CODE, "nearest_code", "distance_km")
            .agg(F.count(F.lit(1)).alias("common_days"), F.avg(diff).alias("mean_diff_c"),
                 F.avg(F.abs(diff)).alias("mean_abs_diff_c")))


def coordinate_mismatch_df(dimension: DataFrame, responses: DataFrame, threshold_km: float = 25.0) -> DataFrame:
    usable = responses.where(usable_flag()).select("location_code", "response_id", "loaded_at", "latitude", "longitude")
    newest = latest_per_key(usable, ["location_code"], ["loaded_at", "response_id"])
    dim = dimension.where(F.col(CODE).isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    j = dim.select(CODE, F.col("latitude").alias("dim_latitude"), F.col("longitude").alias("dim_longitude")).join(
        newest.select(F.col("location_code").alias(CODE), "response_id",
                      F.col("latitude").alias("request_latitude"), F.col("longitude").alias("request_longitude")),
        CODE)
    d = haversine_km(F.col("dim_latitude"), F.col("dim_longitude"), F.col("request_latitude"), F.col("request_longitude"))
    return (j.select(CODE, "dim_latitude", "dim_longitude", "request_latitude", "request_longitude",
                     d.alias("distance_km"), "response_id")
            .where(F.col("distance_km") > F.lit(threshold_km)))


def facts_with_dimension_as_of_df(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each fact with the name and capital valid at the start of its date.

    Versions of one code never overlap, so the range condition matches at
    most one version and the left join neither drops nor repeats facts.  The
    join is an equi-join on the code with a range filter; a code has few
    versions, so the per-code match stays small.
    """
    v = dimension_versions(snapshots).select(
        F.col(CODE).alias("__vc"), F.col("valid_from").alias("version_from"), "valid_to",
        "country_name", "capital")
    f = facts.select(*FACT_COLUMNS)
    start = F.col("obs_date").cast("timestamp_ntz")
    cond = ((f[CODE] == v["__vc"]) & (v["version_from"] <= start)
            & (v["valid_to"].isNull() | (v["valid_to"] > start)))
    return f.join(v, cond, "left").select(*FACT_COLUMNS, "country_name", "capital", "version_from")


def country_name_collisions_df(dimension: DataFrame) -> DataFrame:
    key = F.lower(F.regexp_replace(F.col("country_name"), r"(?U)^\s+|\s+$", ""))
    return (dimension.where(F.col("country_name").isNotNull() & F.col(CODE).isNotNull())
            .select(key.alias("name_key"), CODE)
            .groupBy("name_key")
            .agg(F.array_sort(F.collect_set(CODE)).alias("codes"))
            .withColumn("code_count", F.size("codes").cast("int"))
            .where(F.col("code_count") >= 2))


# Reference SQL (DuckDB) over the input tables, used by the tests.  The
# nearest capital is found by comparing every pair of candidates.
NEAREST_CAPITAL_SQL = f"""
WITH c AS (SELECT country_code, latitude, longitude FROM country_dimension
           WHERE country_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT a.country_code, b.country_code AS nearest_code,
             {HAVERSINE_KM_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude")}
                 AS distance_km
      FROM c a JOIN c b ON a.country_code <> b.country_code)
SELECT country_code, nearest_code, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY distance_km, nearest_code) AS rn FROM p)
WHERE rn = 1
"""

NEIGHBOUR_TEMPERATURE_DIFFERENCE_SQL = f"""
WITH p AS ({NEAREST_CAPITAL_SQL}),
f AS (SELECT country_code, obs_date, (max_temp_c + min_temp_c) / 2 AS m FROM daily_weather)
SELECT p.country_code, p.nearest_code, p.distance_km, COUNT(*) AS common_days,
       AVG(a.m - b.m) AS mean_diff_c, AVG(abs(a.m - b.m)) AS mean_abs_diff_c
FROM p JOIN f a ON a.country_code = p.country_code
JOIN f b ON b.country_code = p.nearest_code AND b.obs_date = a.obs_date
GROUP BY p.country_code, p.nearest_code, p.distance_km
"""

COORDINATE_MISMATCH_SQL = f"""
WITH n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_code ORDER BY loaded_at DESC, response_id DESC) AS rn
                 FROM weather_responses WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload))
  WHERE rn = 1),
j AS (
  SELECT d.country_code, d.latitude AS dim_latitude, d.longitude AS dim_longitude,
         n.latitude AS request_latitude, n.longitude AS request_longitude,
         {HAVERSINE_KM_SQL.format(lat1="d.latitude", lon1="d.longitude", lat2="n.latitude", lon2="n.longitude")}
             AS distance_km,
         n.response_id
  FROM country_dimension d JOIN n ON n.location_code = d.country_code
  WHERE d.country_code IS NOT NULL AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL)
SELECT * FROM j WHERE distance_km > 25
"""

# Surrounding white space is the Unicode White_Space set: ASCII white space,
# U+000B, U+0085 and the separator categories.
COUNTRY_NAME_COLLISIONS_SQL = r"""
SELECT name_key, list_sort(list(DISTINCT country_code)) AS codes, CAST(count(DISTINCT country_code) AS INTEGER) AS code_count
FROM (SELECT lower(regexp_replace(country_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS name_key,
             country_code
      FROM country_dimension WHERE country_name IS NOT NULL AND country_code IS NOT NULL)
GROUP BY name_key HAVING count(DISTINCT country_code) >= 2
"""

FACTS_WITH_DIMENSION_AS_OF_SQL = f"""
SELECT f.country_code, f.obs_date, f.max_temp_c, f.min_temp_c, f.precipitation_mm, f.max_wind_kmh, f.sunshine_hours,
       v.country_name, v.capital, v.valid_from AS version_from
FROM daily_weather f LEFT JOIN ({DIMENSION_HISTORY_SQL}) v
  ON v.country_code = f.country_code AND v.valid_from <= CAST(f.obs_date AS TIMESTAMP)
 AND (v.valid_to IS NULL OR v.valid_to > CAST(f.obs_date AS TIMESTAMP))
"""
