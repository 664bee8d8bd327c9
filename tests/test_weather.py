"""Weather parsing and stability rules on small hand-made lines."""

from __future__ import annotations

import pytest

from quarry.functions.scalar import month_label
from quarry.plans import weather

HEADER = "STN--- WBAN   YEARMODA    TEMP"


def line(usaf: str, date: str, temp: str, prcp: str, pad: str = "  ") -> str:
    """A 22-token summary line with uneven spacing, made up for the test."""
    fill = ["21", "57.7", "24", "1029.0", "24", "9999.9", "24", "6.9", "24", "3.5", "24",
            "16.1", "999.9", "75.0", "62.4*"]
    toks = [usaf, "99999", date, temp] + fill + [prcp, "999.9", "110000"]
    return pad.join(toks)


def lines_df(spark, values):
    rows = [("f.op", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source string, line_no bigint, value string")


def parsed(spark, values):
    return weather.parse_readings(lines_df(spark, values)).orderBy("line_no").collect()


def test_precipitation_flags_scale_the_amount(spark):
    flags = ["0.30A", "0.30B", "0.30C", "0.30E", "0.30G", "0.30"]
    rows = parsed(spark, [line("000123", "20230105", "50.0", p) for p in flags])
    got = [r.prcp for r in rows]
    assert got == pytest.approx([1.2, 0.6, 0.4, 0.6, 0.3, 0.3])
    assert rows[0].usaf == "000123" and rows[0].month == 1


def test_missing_precipitation_is_tested_after_scaling(spark):
    rows = parsed(spark, [line("1", "20230105", "50.0", p) for p in ["99.99", "99.99G", "99.99A"]])
    assert [r.prcp for r in rows] == pytest.approx([399.96])


def test_headers_broken_lines_and_bad_months_are_dropped(spark):
    values = [HEADER, "131552 99999  2023010", line("1", "2023XX05", "50.0", "0.10"),
              line("1", "20230305", "abc", "0.10"), line("1", "20230305", "50.0", "0.10"),
              line("1", "20230305", "50.0", "0.10")]
    rows = parsed(spark, values)
    assert [r.line_no for r in rows] == [5, 6]
    assert all(r.month == 3 for r in rows)


def test_runs_of_spaces_collapse(spark):
    a = parsed(spark, [line("7", "20231201", "-3.5", "0.02", pad="     ")])[0]
    assert (a.usaf, a.month, float(a.temp), a.prcp) == ("7", 12, -3.5, pytest.approx(0.02))


def stations_df(spark, rows):
    return spark.createDataFrame(
        rows, "usaf string, wban string, station_name string, ctry string, state string, "
              "lat double, lon double, elev_m double, begin_date int, end_date int")


def station(usaf, state, ctry="US", wban="99999"):
    return (usaf, wban, "X", ctry, state, 0.0, 0.0, 0.0, None, None)


def test_station_listed_twice_counts_twice(spark):
    st = stations_df(spark, [station("A", "CO", wban="1"), station("A", "CO", wban="2"),
                             station("B", "CO")])
    rd = weather.parse_readings(lines_df(spark, [line("A", "20230105", "10.0", "0.00"),
                                                 line("B", "20230105", "40.0", "0.00"),
                                                 line("Z", "20230105", "99.0", "0.00")]))
    means = weather.state_monthly_means(rd, st).collect()
    assert [(r.STATE, r.MONTH, r.AVG_TEMP) for r in means] == [("CO", 1, 20.0)]


def stability_for(spark, monthly):
    """Stability rows for one station whose monthly readings are given as {month: temp}."""
    st = stations_df(spark, [station("A", "CO"), station("N", None), station("C", "ON", "CA")])
    values = [line("A", f"2023{m:02d}05", t, "0.00") for m, t in monthly]
    rd = weather.parse_readings(lines_df(spark, values))
    return weather.temperature_stability(rd, st).collect()


def test_ties_give_one_row_per_month_pair(spark):
    rows = stability_for(spark, [(1, "10.0"), (2, "10.0"), (3, "30.0"), (4, "30.0")])
    pairs = sorted((r.MAX_MONTH, r.MIN_MONTH, r.DIFFERENCE) for r in rows)
    assert pairs == [("APR", "FEB", 20.0), ("APR", "JAN", 20.0), ("MAR", "FEB", 20.0),
                     ("MAR", "JAN", 20.0)]


def test_equal_means_from_different_sums_tie(spark):
    rows = stability_for(spark, [(1, "45.1"), (1, "45.1"), (1, "45.1"), (2, "45.1"),
                                 (3, "10.0")])
    assert sorted(r.MAX_MONTH for r in rows) == ["FEB", "JAN"]


def test_zero_extreme_drops_state_but_zero_difference_stays(spark):
    assert stability_for(spark, [(1, "0.0"), (2, "5.0"), (3, "30.0")]) == []
    rows = stability_for(spark, [(6, "12.0")])
    assert [(r.MAX_MONTH, r.MIN_MONTH, r.DIFFERENCE) for r in rows] == [("JUN", "JUN", 0.0)]


def test_month_labels(spark):
    df = spark.createDataFrame([(9,), (13,), (None,)], "m int")
    assert [r[0] for r in df.select(month_label("m")).collect()] == ["SEPT", None, None]


def test_stability_rank_shares_ranks(spark):
    df = spark.createDataFrame([("A", "JAN", "FEB", 1.0), ("B", "JAN", "FEB", 1.0),
                                ("C", "JAN", "FEB", 3.0)],
                               "STATE string, MAX_MONTH string, MIN_MONTH string, DIFFERENCE double")
    ranks = sorted(tuple(r) for r in weather.stability_rank(df).select("STATE", "RANK").collect())
    assert ranks == [("A", 1), ("B", 1), ("C", 3)]


def test_median_is_a_value_near_the_middle(spark):
    st = stations_df(spark, [station("A", "CO")])
    temps = [f"{t}.0" for t in range(1, 52)]
    rd = weather.parse_readings(lines_df(spark, [line("A", "20230105", t, "0.00") for t in temps]))
    row = weather.state_month_median_temp(rd, st).collect()[0]
    assert row.n_readings == 51 and abs(row.MEDIAN_TEMP - 26.0) <= 1.0


def test_parse_reads_only_the_value_column(spark, tables_small):
    plan = weather.run_state_monthly_means(spark, tables_small)._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "struct<value:string>" in text


def test_outages_between_reports(spark):
    # Made-up summary lines; only station and date matter.
    lines = ["STN--- WBAN YEARMODA", "007018 1 20240105 x", "007018 1 20240101", "007018 1 20240101",
             "007018 1 20240102", "007018 1 20240230", "007018 1 2024010", "9 1 20231231", "9 1 20240102"]
    rows = weather.station_outages(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert sorted((r.usaf, str(r.first_day), str(r.last_day), r.n_days) for r in rows) == [
        ("007018", "2024-01-03", "2024-01-04", 2), ("9", "2024-01-01", "2024-01-01", 1)]


def test_weather_functions_in_sql(spark):
    weather.register_weather_functions(spark)
    row = spark.sql("""SELECT month_label(9), month_label(13), precipitation_inches('0.10A'),
        precipitation_inches('0.10'), precipitation_inches('0.30C'), precipitation_inches('0.10G'),
        precipitation_inches('x')""").first()
    assert tuple(row) == ("SEPT", None, 0.4, 0.1, pytest.approx(0.4), 0.1, None)
