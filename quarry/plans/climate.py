"""Climate figures that are asked for again and again, over any period or level of detail.

Readings are read once. What stays is a table that can be combined: quantile sketches per
state and day, which merge into those of any period, and sums per state and month, which add
up to states, months and the whole country.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.weather import (
    PARSED_READINGS_SQL, calendar_day, dated_readings, load_readings, load_stations, state_month_totals,
    us_stations)
from quarry.sources.tables import fresh_path, read_table

#: Size of a sketch; ranks are off by less than one percent of the readings.
SKETCH_SIZE = 400


def publish_daily_sketches(lines: DataFrame, stations: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with one sketch of the temperatures per US state and day.

    A reading counts once in each state that lists its station. Each task sketches what it
    reads, so only sketches are exchanged. Rows are in order of day, so that a period reads
    only its own part of the table.
    """
    states = us_stations(stations).select(F.col("state").alias("STATE"), "usaf").distinct()
    readings = dated_readings(lines).select("usaf", calendar_day(F.col("date")).alias("day"),
                                            F.col("temp").cast("double").alias("temp"))
    (readings.where("day is not null and temp is not null").join(states, "usaf").groupBy("STATE", "day")
     .agg(F.kll_sketch_agg_double("temp", SKETCH_SIZE).alias("sketch"))
     .repartitionByRange("day", "STATE").sortWithinPartitions("day", "STATE").write.mode("overwrite").parquet(path))


def temperature_quantiles(sketches: DataFrame, first_day: dt.date, last_day: dt.date,
                          shares: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Per state: the number of readings of a period, both days included, and the temperatures
    below which about the given ``shares`` of them lie."""
    merged = (sketches.where(F.col("day").between(first_day, last_day)).groupBy("STATE")
              .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("STATE", F.kll_sketch_get_n_double("sketch").alias("n_readings"), *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(share))).alias(f"temp_{round(100 * share)}")
        for share in shares))


def weather_subtotals(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings and their mean temperature and precipitation per state and month, per state, per
    month and overall; STATE or MONTH is null where a row covers all of them.

    The levels are added up from the sums per state and month, not from the readings.
    """
    totals = state_month_totals(readings, stations).where("MONTH is not null")
    return totals.cube("STATE", "MONTH").agg(
        F.sum("n").alias("n_readings"), F.sum("temp_sum").alias("temp_sum"), F.sum("prcp_sum").alias("prcp_sum")
    ).where("n_readings > 0").select(
        "STATE", "MONTH", "n_readings", (F.col("temp_sum").cast("double") / F.col("n_readings")).alias("avg_temp"),
        (F.col("prcp_sum").cast("double") / F.col("n_readings")).alias("avg_prcp"))


def run_temperature_quantiles(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2023, 6, 1),
                              last_day: dt.date = dt.date(2023, 8, 31)) -> DataFrame:
    """Publish the daily sketches and read a period's quantiles, by default those of a summer."""
    path = fresh_path(spark, "weather", "daily_sketches")
    publish_daily_sketches(read_table(spark, tables_dir, "reading_lines"), load_stations(spark, tables_dir), path)
    return temperature_quantiles(spark.read.parquet(path), first_day, last_day)


def run_weather_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_subtotals(load_readings(spark, tables_dir), load_stations(spark, tables_dir))


WEATHER_SUBTOTALS_SQL = f"""
SELECT s.state AS STATE, r.month AS MONTH, COUNT(*) AS n_readings, CAST(SUM(r.temp) AS DOUBLE) / COUNT(*) AS avg_temp,
       CAST(SUM(CAST(r.prcp AS DECIMAL(28,10))) AS DOUBLE) / COUNT(*) AS avg_prcp
FROM ({PARSED_READINGS_SQL}) r JOIN stations s ON r.usaf = s.usaf
WHERE s.ctry = 'US' AND s.state IS NOT NULL
GROUP BY CUBE (s.state, r.month) HAVING COUNT(*) > 0
"""
