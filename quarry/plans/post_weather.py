"""The weather where posts were written: each geotagged post with the day's temperature at the
nearest station that reported.

Posts are first reduced to distinct places per day. The places of a day are split into blocks
of bounded size, and each block meets all stations that reported that day, so a busy day
spreads over many tasks. A day's stations are at most those of the catalog. Readings of days
without posts are left out first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import sentiment
from quarry.plans.posts import PARSED_POSTS_SQL, creation_time, load_posts
from quarry.plans.weather import PARSED_READINGS_SQL, calendar_day, dated_readings, load_stations
from quarry.sources.tables import read_table, ship_package, stored

EARTH_RADIUS_KM = 6371.0
PLACES_PER_BLOCK = 20_000
# Distances from places to stations that are held in memory at once.
DISTANCES_AT_ONCE = 30_000
# More than the rounding error of a distance, which is largest between opposite points.
ROUNDING_KM = 0.01


def post_places(posts: DataFrame) -> DataFrame:
    """member, line_no, day (UTC), lon and lat of posts with a creation time and a bounding
    box; the point lies in the middle of the box."""
    rings = F.try_variant_get("doc", "$.place.bounding_box.coordinates", "array<array<array<double>>>")
    boxed = posts.select(
        "member", "line_no",
        F.date_from_unix_date(F.floor(F.unix_seconds(creation_time()) / 86400).cast("int")).alias("day"),
        F.flatten(rings).alias("corners"))

    def middle(axis: int):
        values = F.transform("corners", lambda corner: F.get(corner, axis))
        return (F.array_min(values) + F.array_max(values)) / 2

    return boxed.select("member", "line_no", "day", middle(0).alias("lon"), middle(1).alias("lat")).dropna()


def day_blocks(places: DataFrame) -> DataFrame:
    """day, its date as summary lines write it, and the number of blocks for the day's places."""
    counted = places.groupBy("day").agg(
        F.ceil(F.count(F.lit(1)) / PLACES_PER_BLOCK).cast("int").alias("blocks"))
    return (counted.select(F.date_format("day", "yyyyMMdd").alias("date"), "blocks")
            .select(calendar_day(F.col("date")).alias("day"), "date", "blocks").where(F.col("day").isNotNull()))


def station_days(lines: DataFrame, stations: DataFrame, days: DataFrame) -> DataFrame:
    """day, usaf, position and mean temperature of every located station that reported on one of
    ``days``, which holds each ``day`` once, with its ``date`` as summary lines write it.

    Readings meet the days before they are grouped, so those of other days are never shuffled.
    """
    daily = (dated_readings(lines).join(days.select("day", "date"), "date").groupBy("usaf", "day")
             .agg((F.sum("temp").cast("double") / F.count("temp")).alias("temp")))
    located = stations.where("lat is not null and lon is not null and not (lat = 0 and lon = 0)").select(
        "usaf", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon")).distinct()
    return daily.join(located, "usaf")


def distances_km(lon: np.ndarray, lat: np.ndarray, to_lon: np.ndarray, to_lat: np.ndarray) -> np.ndarray:
    """Great-circle distances between points given in degrees, by the haversine formula."""
    lon, lat, to_lon, to_lat = map(np.radians, (lon, lat, to_lon, to_lat))
    h = (np.sin((to_lat - lat) / 2) ** 2
         + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def nearest_points(places: np.ndarray, stations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and distance of the station nearest to each place, the first of equally near ones.

    Both are arrays of (lon, lat). Places are halved along their wider side until few distances
    are left. If the middle of a half is ``d`` km from its nearest station and ``r`` km from its
    farthest place, each of its places has its nearest station within ``d + 2 r`` km of that
    middle, so the half goes on with those stations only.
    """
    best, km = np.empty(len(places), dtype=np.int64), np.empty(len(places))
    groups = [(np.arange(len(places)), np.arange(len(stations)))]
    while groups:
        group, near = groups.pop()
        points = places[group]
        if len(group) == 1 or len(group) * len(near) <= DISTANCES_AT_ONCE:
            far = distances_km(points[:, :1], points[:, 1:], *stations[near].T)
            best[group], km[group] = near[far.argmin(axis=1)], far.min(axis=1)
            continue
        wider = np.ptp(points, axis=0).argmax()
        for half in np.array_split(group[points[:, wider].argsort()], 2):
            points = places[half]
            middle = (points.min(axis=0) + points.max(axis=0)) / 2
            far = distances_km(*middle, *stations[near].T)
            limit = far.min() + 2 * distances_km(*middle, *points.T).max() + ROUNDING_KM
            # Where a distance is not a number, no station is left out.
            groups.append((half, near[~(far > limit)]))
    return best, km


def nearest_stations(places: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
    """Each place with its nearest station; equal distances go to the smallest usaf."""
    if places.empty or stations.empty:
        return pd.DataFrame(columns=["day", "lon", "lat", "usaf", "distance_km", "temp"])
    stations = stations.sort_values("usaf", ignore_index=True)
    best, km = nearest_points(places[["lon", "lat"]].to_numpy(),
                              stations[["station_lon", "station_lat"]].to_numpy())
    found = stations.iloc[best]
    return pd.DataFrame({"day": places["day"].to_numpy(), "lon": places["lon"].to_numpy(),
                         "lat": places["lat"].to_numpy(), "usaf": found["usaf"].to_numpy(),
                         "distance_km": km, "temp": found["temp"].to_numpy()})


def post_weather(posts: DataFrame, lines: DataFrame, stations: DataFrame) -> DataFrame:
    """member, line_no, usaf, distance_km and temp for each post that has a place, a day and a
    station that reported then."""
    spark = posts.sparkSession
    ship_package(spark)
    located = stored(post_places(posts), "post_places")
    places = located.select("day", "lon", "lat").distinct()
    blocks = stored(day_blocks(places), "place_blocks")
    spread = places.join(blocks, "day").select(
        "day", "lon", "lat", F.pmod(F.xxhash64("lon", "lat"), "blocks").cast("int").alias("block"))
    reporting = station_days(lines, stations, blocks).join(blocks, "day").select(
        "day", "usaf", "station_lon", "station_lat", "temp",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    nearest = (spread.groupBy("day", "block").cogroup(reporting.groupBy("day", "block"))
               .applyInPandas(nearest_stations, "day date, lon double, lat double, usaf string, "
                                                "distance_km double, temp double"))
    return located.join(nearest, ["day", "lon", "lat"]).select(
        "member", "line_no", "usaf", "distance_km", "temp")


def run_post_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_weather(load_posts(spark, tables_dir), read_table(spark, tables_dir, "reading_lines"),
                        load_stations(spark, tables_dir))


def posts_by_weather(weather: DataFrame, scores: DataFrame, degrees: int = 10) -> DataFrame:
    """Number and mean sentiment score of posts per band of ``degrees`` of temperature.

    ``weather`` holds rows of ``post_weather`` and ``scores`` the scored posts of the same lines.
    """
    band = (F.floor(F.col("temp") / degrees) * degrees).cast("int")
    return (weather.join(scores, ["member", "line_no"]).groupBy(band.alias("band_from"))
            .agg(F.count("*").alias("n_posts"), F.avg("p1").alias("mean_score")))


def run_posts_by_weather(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the archive with the model in ``model_dir``, or with a new one, by temperature."""
    model = sentiment.saved_or_new_model(spark, tables_dir, model_dir)
    return posts_by_weather(run_post_weather(spark, tables_dir),
                            sentiment.score_posts(model, load_posts(spark, tables_dir)))


# The same by comparing every post with every station of its day, as DuckDB SQL.
POST_WEATHER_SQL = f"""
WITH boxes AS (
  SELECT p.member, p.line_no,
         CAST(timezone('UTC', try_strptime(p.created_at, '%a %b %d %H:%M:%S %z %Y')) AS DATE) AS day,
         CAST(json_extract(l.value, '$.place.bounding_box.coordinates') AS DOUBLE[][][]) AS rings
  FROM ({PARSED_POSTS_SQL}) p JOIN post_lines l ON l.member = p.member AND l.line_no = p.line_no),
places AS (
  SELECT member, line_no, day,
         (list_min(list_transform(flatten(rings), lambda c: c[1]))
          + list_max(list_transform(flatten(rings), lambda c: c[1]))) / 2 AS lon,
         (list_min(list_transform(flatten(rings), lambda c: c[2]))
          + list_max(list_transform(flatten(rings), lambda c: c[2]))) / 2 AS lat
  FROM boxes),
dates AS (
  SELECT source, line_no,
         CAST(try_strptime(string_split(regexp_replace(value, ' +', ' ', 'g'), ' ')[3], '%Y%m%d') AS DATE) AS day
  FROM reading_lines),
daily AS (
  SELECT r.usaf, d.day, AVG(r.temp) AS temp
  FROM ({PARSED_READINGS_SQL}) r JOIN dates d ON d.source = r.source AND d.line_no = r.line_no
  GROUP BY r.usaf, d.day),
pairs AS (
  SELECT p.member, p.line_no, s.usaf, d.temp,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS km
  FROM places p JOIN daily d ON d.day = p.day
  JOIN (SELECT DISTINCT usaf, lat, lon FROM stations
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) s ON s.usaf = d.usaf
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL)
SELECT member, line_no, usaf, km AS distance_km, temp FROM pairs
QUALIFY ROW_NUMBER() OVER (PARTITION BY member, line_no ORDER BY round(km, 9), usaf) = 1
"""
