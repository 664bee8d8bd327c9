"""Quantiles from merged daily sketches against the readings themselves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import DATA_DIR
from quarry.plans import climate
from quarry.plans.weather import calendar_day, dated_readings, us_stations


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_quantiles_have_the_right_ranks(spark, folder):
    first, last = dt.date(2023, 6, 1), dt.date(2023, 8, 31)
    lines, stations = (spark.read.parquet(f"{DATA_DIR}/{folder}/{t}.parquet") for t in ("reading_lines", "stations"))
    temps = defaultdict(list)
    states = us_stations(stations).select("state", "usaf").distinct()
    for r in (dated_readings(lines).withColumn("day", calendar_day(F.col("date"))).where(F.col("day").between(first, last))
              .join(states, "usaf").select("state", F.col("temp").cast("double")).collect()):
        temps[r[0]].append(r[1])
    got = {r.STATE: r for r in climate.run_temperature_quantiles(spark, f"{DATA_DIR}/{folder}").collect()}
    assert {s: r.n_readings for s, r in got.items()} == {s: len(t) for s, t in temps.items()}
    for state, known in temps.items():
        for share, value in zip((0.1, 0.5, 0.9), got[state][2:]):
            slack = 0.02 + 1 / len(known)
            assert sum(t < value for t in known) / len(known) <= share + slack
            assert sum(t <= value for t in known) / len(known) >= share - slack


def test_a_period_without_readings_has_no_rows(spark, tables_small):
    day = dt.date(1990, 1, 1)
    assert climate.run_temperature_quantiles(spark, tables_small, day, day).count() == 0
