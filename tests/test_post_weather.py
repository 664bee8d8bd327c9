"""The nearest station of each place, against the distances to all stations."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import post_weather
from quarry.sources.tables import stored


def globe(rng: np.random.Generator, n: int) -> np.ndarray:
    return np.column_stack([rng.uniform(-180, 180, n), np.degrees(np.arcsin(rng.uniform(-1, 1, n)))])


def town(rng: np.random.Generator, n: int) -> np.ndarray:
    return np.concatenate([globe(rng, n // 5), rng.normal((179.99, 60), 0.02, (n - n // 5, 2))])


def whole_degrees(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.integers(-9, 9, (n, 2)).astype(float)


def odd(rng: np.random.Generator, n: int) -> np.ndarray:
    points = globe(rng, n) * 3
    points[n // 2] = np.inf, 1
    return points


@pytest.mark.parametrize("points", [globe, town, whole_degrees, odd])
@pytest.mark.filterwarnings("ignore:invalid value")
def test_nearest_points_equal_those_of_all_distances(points):
    rng = np.random.default_rng(4)
    places, stations = points(rng, 2_000), points(rng, 700)
    far = post_weather.distances_km(places[:, :1], places[:, 1:], *stations.T)
    best, km = post_weather.nearest_points(places, stations)
    assert (best == far.argmin(axis=1)).all()
    np.testing.assert_array_equal(km, far.min(axis=1))


def test_distances_grow_with_the_points_not_with_their_pairs(monkeypatch):
    measured = []
    whole = post_weather.distances_km

    def counted(*points):
        km = whole(*points)
        measured.append(km.size)
        return km

    monkeypatch.setattr(post_weather, "distances_km", counted)
    rng = np.random.default_rng(5)
    counts = []
    for n in (2_000, 16_000):
        measured.clear()
        post_weather.nearest_points(globe(rng, n), globe(rng, n))
        counts.append(sum(measured))
    # Eight times the places and stations have 64 times the pairs.
    assert counts[1] < 16 * counts[0]


# Summary lines and days made up for the test.
def summary(usaf: str, date: str, temp: str) -> str:
    return " ".join([usaf, "99999", date, temp, *["0"] * 15, "0.10A"])


def test_only_readings_of_the_given_days_are_grouped(spark):
    values = [summary("000001", "20230704", "50.0"), summary("000001", "20230704", "53.0"),
              summary("000001", "20230705", "90.0"), summary("000002", "20230704", "40.0"),
              summary("000002", "2023074", "1.0"), summary("000002", "20230799", "1.0"),
              summary("000003", "20230704", "60.0"), summary("000004", "00000102", "30.0"), None]
    lines = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)],
                                  "source string, line_no long, value string")
    stations = spark.createDataFrame(
        [("000001", 1.0, 2.0), ("000001", 1.0, 2.0), ("000002", 3.0, 4.0), ("000003", None, 4.0),
         ("000004", 5.0, 6.0)], "usaf string, lat double, lon double")
    places = spark.sql("SELECT explode(array(DATE'2023-07-04', DATE'2023-07-04', make_date(0, 1, 2), "
                       "make_date(-5, 1, 2), make_date(12000, 1, 2), NULL)) AS day")
    days = stored(post_weather.day_blocks(places), "days")
    assert days.count() == 2
    found = post_weather.station_days(lines, stations, days)
    got = found.selectExpr("string(day)", "usaf", "station_lat", "station_lon", "temp").collect()
    assert sorted(map(tuple, got)) == [("0000-01-02", "000004", 5.0, 6.0, 30.0),
                                       ("2023-07-04", "000001", 1.0, 2.0, 51.5),
                                       ("2023-07-04", "000002", 3.0, 4.0, 40.0)]
    # Plans print from the root down: readings meet the days below the first grouping, and their
    # dates are compared as text.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 <= plan.rfind("partial_sum(UnscaledValue(temp") < plan.rfind("Join [date")
    assert "as date)" not in plan
