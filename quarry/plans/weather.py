"""Weather jobs: parse raw daily summary lines, join them to the station catalog and
rank US states by how stable their monthly mean temperature is.

Plan shape, chosen for very large reading tables:

* Parsing is a narrow projection and filter over the text lines; no shuffle.
* Readings are aggregated per (station, month) *before* the join. The partial
  aggregate runs map-side, so a station holding a large share of all lines (one
  busy station does) collapses to a few rows per task before any exchange, and the
  join then sees at most stations x months rows on its left side.
* The station side is filtered to US rows with a state at the scan. Catalyst and
  adaptive execution pick a broadcast only when the measured size is under the
  session's threshold, and a shuffle join otherwise.
* Means are carried as exact decimal sums and counts. Extremes and ties are found
  on an exact decimal quotient, so equal means tie even when their sums differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import (
    MONTH_LABELS, PRECIPITATION_FACTORS, month_label, month_of_compact_date, scale_by_suffix, token, tokens)
from quarry.operators.relational import sql_over_views
from quarry.sources.files import read_delimited, with_number_types
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import fresh_path, read_table

# Lines that start with this text are file headers.
HEADER_PREFIX = "STN--"
# Precipitation value that marks a missing measurement (checked after scaling).
MISSING_PRECIPITATION = 99.99

# Precipitation is summed as a fixed-point decimal, so its mean does not depend on
# the order in which partitions are added up (doubles would).
PRCP_SUM_TYPE = "decimal(28,10)"

READINGS_COLUMNS = ["source", "line_no", "usaf", "wban", "month", "temp", "prcp"]


def dated_readings(lines: DataFrame) -> DataFrame:
    """Typed readings with the ``date`` text of their line, from raw summary lines ``(source, line_no, value)``.

    Header lines are skipped. Runs of spaces collapse to one and the line splits
    into tokens: 0 station (usaf), 1 wban, 2 date ``yyyyMMdd``, 3 mean temperature,
    19 precipitation with an optional flag letter. Lines whose temperature, month or
    precipitation is missing or unparsable are dropped, as are lines whose scaled
    precipitation is the missing-value marker. Repeated lines stay repeated.

    Each line becomes an array of zero or one parsed readings that is then
    exploded. Written as a plain projection and filter, Catalyst would copy the
    split into every predicate and field; inside the array functions the split and
    each field are computed once per line.
    """
    def fields(t: Column) -> Column:
        return F.struct(
            token(t, 0).alias("usaf"),
            token(t, 1).alias("wban"),
            token(t, 2).alias("date"),
            month_of_compact_date(token(t, 2)).alias("month"),
            token(t, 3).try_cast("decimal(6,1)").alias("temp"),
            scale_by_suffix(token(t, 19)).alias("prcp"),
        )

    def complete(r: Column) -> Column:
        return (r["temp"].isNotNull() & r["month"].isNotNull() & r["prcp"].isNotNull()
                & (r["prcp"] != F.lit(MISSING_PRECIPITATION)))

    parsed = F.filter(F.transform(F.array(tokens("value")), fields), complete)
    return (lines.where(~F.col("value").startswith(HEADER_PREFIX))
            .select("source", "line_no", F.explode(parsed).alias("r"))
            .select("source", "line_no", "r.*"))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed readings from raw summary lines; see ``dated_readings``."""
    return dated_readings(lines).select(*READINGS_COLUMNS)


def calendar_day(compact: Column) -> Column:
    """Date written as exactly eight digits yyyyMMdd, null if there is no such day."""
    dashed = F.regexp_replace(compact, r"^(\d{4})(\d{2})(\d{2})\z", "$1-$2-$3")
    return F.when(compact.rlike(r"^\d{8}\z"), dashed.try_cast("date"))


def reported_days(lines: DataFrame) -> DataFrame:
    """(usaf, day) for every day on which a station sent a summary line, whatever it says."""
    day = F.transform(F.array(tokens("value")),
                      lambda t: F.struct(token(t, 0).alias("usaf"), calendar_day(token(t, 2)).alias("day")))
    return (lines.where(~F.col("value").startswith(HEADER_PREFIX)).select(F.inline(day))
            .where(F.col("day").isNotNull()).distinct())


def state_month_coverage(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Days that the stations of each US state should have reported in each month, and did not.

    A station should report on every day from its first to its last report. Days are counted
    per station and month before they meet the catalog, so a station that two states list
    counts in both, and one that a state lists twice counts once there.
    """
    monthly = reported_days(lines).groupBy("usaf", F.trunc("day", "month").alias("begin")).agg(
        F.count("*").alias("n_reported"), F.min("day").alias("first"), F.max("day").alias("last"))
    spans = monthly.groupBy("usaf").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    begins = F.sequence(F.trunc("first", "month"), F.col("last"), F.expr("interval 1 month"))
    months = spans.select("usaf", "first", "last", F.explode(begins).alias("begin")).select(
        "usaf", "begin", (F.datediff(F.least("last", F.last_day("begin")), F.greatest("first", "begin")) + 1)
        .alias("n_days"))
    counted = (months.join(monthly.select("usaf", "begin", "n_reported"), ["usaf", "begin"], "left")
               .groupBy("usaf", F.month("begin").alias("MONTH"))
               .agg(F.sum("n_days").alias("n_days"), F.sum("n_reported").alias("n_reported")))
    states = us_stations(stations).select(F.col("state").alias("STATE"), "usaf").distinct()
    totals = counted.join(states, "usaf").groupBy("STATE", "MONTH").agg(
        F.sum("n_days").alias("n_days"), F.sum("n_reported").alias("n_reported"))
    totals = totals.fillna(0, "n_reported")
    return totals.select("STATE", "MONTH", "n_days", (F.col("n_days") - F.col("n_reported")).alias("n_missing"),
                         (F.col("n_reported") / F.col("n_days")).alias("coverage"))


def station_outages(lines: DataFrame) -> DataFrame:
    """Every run of days without a summary line between two days of a station that have one.

    A line counts by its station and date alone. Lines are reduced to one row per station and
    day before the days of a station are compared in order.
    """
    days = reported_days(lines)
    before = F.lag("day").over(Window.partitionBy("usaf").orderBy("day"))
    return (days.withColumn("before", before).where(F.datediff("day", "before") > 1)
            .select("usaf", F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
                    (F.datediff("day", "before") - 1).alias("n_days")))


# How often it rains: readings are counted per station and month before they meet the catalog.
RAINY_SHARE_QUERY = """
WITH counted AS (
  SELECT usaf, month, count(*) AS n, count_if(prcp > 0) AS wet
  FROM recordings_vw WHERE month BETWEEN 1 AND 12 GROUP BY usaf, month)
SELECT l.state AS STATE, month_label(c.month) AS MONTH, sum(c.n) AS n_readings, sum(c.wet) AS n_wet,
       sum(c.wet) / sum(c.n) AS wet_share
FROM counted c JOIN locations_vw l ON l.usaf = c.usaf
GROUP BY l.state, c.month
"""


def register_weather_functions(spark: SparkSession) -> None:
    """Make ``month_label(month)`` and ``precipitation_inches(text)`` callable from SQL.

    Both are SQL functions, so queries that call them run without Python.
    """
    labels = ", ".join(f"'{label}'" for label in MONTH_LABELS)
    factors = " ".join(f"WHEN '{flag}' THEN {factor!r}D" for flag, factor in PRECIPITATION_FACTORS.items())
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION month_label(month INT) RETURNS STRING
        RETURN CASE WHEN month BETWEEN 1 AND 12 THEN element_at(array({labels}), month) END""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION precipitation_inches(amount STRING) RETURNS DOUBLE
        RETURN CASE WHEN right(amount, 1) BETWEEN '0' AND '9' THEN try_cast(amount AS DOUBLE)
          ELSE try_cast(left(amount, length(amount) - 1) AS DOUBLE)
               * CASE right(amount, 1) {factors} ELSE 1D END END""")


def weather_sql(spark: SparkSession, readings: DataFrame, stations: DataFrame,
                query: str = RAINY_SHARE_QUERY) -> DataFrame:
    """The answer to ``query`` over the views recordings_vw (parsed readings) and locations_vw
    (US stations); by default, how often it rains per state and month."""
    register_weather_functions(spark)
    return sql_over_views(spark, query, recordings_vw=readings, locations_vw=us_stations(stations))


def us_stations(stations: DataFrame) -> DataFrame:
    """Catalog rows whose country is exactly 'US' and that name a state."""
    return stations.where((F.col("ctry") == "US") & F.col("state").isNotNull())


def _station_month_totals(readings: DataFrame) -> DataFrame:
    """Per (usaf, month): exact temperature sum, precipitation sum and reading count."""
    return readings.groupBy("usaf", "month").agg(
        F.sum("temp").cast("decimal(18,1)").alias("temp_sum"),
        F.sum(F.col("prcp").try_cast(PRCP_SUM_TYPE)).alias("prcp_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def state_month_totals(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (STATE, MONTH): exact temperature sum, precipitation sum and joined row count.

    Readings join the US catalog on ``usaf`` alone, so a station listed k times
    contributes its readings k times and readings of unlisted stations vanish.
    """
    catalog = us_stations(stations).select("usaf", F.col("state").alias("STATE"))
    joined = _station_month_totals(readings).join(catalog, "usaf")
    return joined.groupBy("STATE", F.col("month").alias("MONTH")).agg(
        F.sum("temp_sum").cast("decimal(18,1)").alias("temp_sum"),
        F.sum("prcp_sum").cast("decimal(38,10)").alias("prcp_sum"),
        F.sum("n").alias("n"),
    )


def _with_means(totals: DataFrame) -> DataFrame:
    """Adds AVG_TEMP, AVG_PRCP (doubles) and MEAN_KEY, the exact decimal mean used for ties."""
    return totals.select(
        "STATE", "MONTH",
        (F.col("prcp_sum").cast("double") / F.col("n")).alias("AVG_PRCP"),
        (F.col("temp_sum").cast("double") / F.col("n")).alias("AVG_TEMP"),
        (F.col("temp_sum") / F.col("n").cast("decimal(19,0)")).alias("MEAN_KEY"),
    )


def state_monthly_means_from_totals(totals: DataFrame) -> DataFrame:
    """STATE, MONTH, AVG_PRCP, AVG_TEMP from per (STATE, MONTH) totals."""
    return _with_means(totals).select("STATE", "MONTH", "AVG_PRCP", "AVG_TEMP")


def state_monthly_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean temperature and precipitation per US state and calendar month."""
    return state_monthly_means_from_totals(state_month_totals(readings, stations))


def _extreme_months(means: DataFrame, hottest: bool) -> DataFrame:
    """Every month of each state whose exact mean equals the state's maximum (or minimum).

    The reported temperature is taken from the tied months themselves, so all rows of
    a state carry the same value.
    """
    order = F.desc("MEAN_KEY") if hottest else F.asc("MEAN_KEY")
    ranked = means.withColumn("_r", F.rank().over(Window.partitionBy("STATE").orderBy(order)))
    top = ranked.where(F.col("_r") == 1)
    value = F.max("AVG_TEMP") if hottest else F.min("AVG_TEMP")
    return top.withColumn("_t", value.over(Window.partitionBy("STATE"))).drop("_r")


def hottest_months(means: DataFrame) -> DataFrame:
    """STATE, MAX_MONTH, MAX_TEMP for each state's hottest month or months."""
    return _extreme_months(means, True).select(
        "STATE", F.col("MONTH").alias("MAX_MONTH"), F.col("_t").alias("MAX_TEMP"))


def coldest_months(means: DataFrame) -> DataFrame:
    """STATE, MIN_MONTH, MIN_TEMP for each state's coldest month or months."""
    return _extreme_months(means, False).select(
        "STATE", F.col("MONTH").alias("MIN_MONTH"), F.col("_t").alias("MIN_TEMP"))


def stability_from_totals(totals: DataFrame) -> DataFrame:
    """Temperature stability ranking from per (STATE, MONTH) totals.

    One row per (hottest month, coldest month) pair of each state; states whose
    hottest or coldest monthly mean is exactly zero are dropped. Rows are not
    sorted; ``temperature_stability`` returns them in ascending DIFFERENCE.

    A state has at most one row per month, so its monthly means are gathered into
    one short array; hottest and coldest months are picked from that array in a
    single pass, without a self-join or a second scan of the readings.
    """
    months = (_with_means(totals)
              .groupBy("STATE")
              .agg(F.collect_list(F.struct("MONTH", "MEAN_KEY", "AVG_TEMP")).alias("m"),
                   F.max("MEAN_KEY").alias("hi"), F.min("MEAN_KEY").alias("lo"))
              .where((F.col("hi") != 0) & (F.col("lo") != 0)))
    hot = F.filter("m", lambda x: x["MEAN_KEY"] == F.col("hi"))
    cold = F.filter("m", lambda x: x["MEAN_KEY"] == F.col("lo"))
    per_state = months.select(
        "STATE",
        F.array_max(F.transform(hot, lambda x: x["AVG_TEMP"])).alias("MAX_TEMP"),
        F.array_min(F.transform(cold, lambda x: x["AVG_TEMP"])).alias("MIN_TEMP"),
        F.explode(F.transform(hot, lambda x: x["MONTH"])).alias("MAX_MONTH"),
        cold.alias("cold"))
    pairs = per_state.select(
        "STATE", "MAX_TEMP", "MAX_MONTH", "MIN_TEMP",
        F.explode(F.transform("cold", lambda x: x["MONTH"])).alias("MIN_MONTH"))
    return pairs.select(
        "STATE", "MAX_TEMP", month_label("MAX_MONTH").alias("MAX_MONTH"),
        "MIN_TEMP", month_label("MIN_MONTH").alias("MIN_MONTH"),
        (F.col("MAX_TEMP") - F.col("MIN_TEMP")).alias("DIFFERENCE"))


STABILITY_ORDER = ["DIFFERENCE", "STATE", "MAX_MONTH", "MIN_MONTH"]


def temperature_stability(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank US states by the spread between their hottest and coldest monthly means,
    in ascending DIFFERENCE."""
    return stability_from_totals(state_month_totals(readings, stations)).orderBy(
        *STABILITY_ORDER)


def stability_rank(stability: DataFrame) -> DataFrame:
    """RANK = 1 + number of rows with a strictly smaller DIFFERENCE (shared ranks skip).

    The stability table holds a few rows per state, so one ordered window is cheap.
    """
    return stability.select(
        F.rank().over(Window.orderBy("DIFFERENCE")).cast("int").alias("RANK"),
        "STATE", "MAX_MONTH", "MIN_MONTH", "DIFFERENCE")


def station_reading_counts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings per station id, distinct months, and whether the id is catalogued.

    Counting runs in two stages, (usaf, month) then usaf, so a busy station is
    reduced map-side before any exchange.
    """
    per_month = readings.groupBy("usaf", "month").agg(F.count(F.lit(1)).alias("n"))
    per_station = per_month.groupBy("usaf").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).cast("int").alias("months"))
    catalog = stations.select("usaf").distinct().withColumn("in_catalog", F.lit(True))
    return (per_station.join(catalog, "usaf", "left")
            .select("usaf", "n_readings", "months",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def state_month_median_temp(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Median temperature per US state and month (a value of the group at the middle
    rank), with exact row counts.

    Temperatures have one decimal, so each group's distinct values are few. Readings
    are first counted per (station, month, temperature), which collapses even the
    busiest station map-side; the counts join the catalog (a station listed twice
    weighs twice) and add up per (state, month, temperature). A running sum over
    that small histogram finds the first temperature whose cumulative count
    reaches half the group: the exact lower median, in memory bounded by the number
    of distinct temperatures rather than by the number of readings.
    """
    catalog = us_stations(stations).select("usaf", F.col("state").alias("STATE"))
    per_station = readings.groupBy("usaf", "month", "temp").agg(F.count(F.lit(1)).alias("w"))
    hist = (per_station.join(catalog, "usaf")
            .groupBy("STATE", F.col("month").alias("MONTH"), "temp")
            .agg(F.sum("w").alias("w")))
    group = Window.partitionBy("STATE", "MONTH")
    ordered = group.orderBy("temp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("STATE", "MONTH", "temp",
                      F.sum("w").over(ordered).alias("cum"), F.sum("w").over(group).alias("n"))
    return cum.groupBy("STATE", "MONTH").agg(
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("temp"))).cast("double")
        .alias("MEDIAN_TEMP"),
        F.max("n").alias("n_readings"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

STABILITY_SCHEMA = ("STATE string, MAX_TEMP double, MAX_MONTH string, MIN_TEMP double, "
                    "MIN_MONTH string, DIFFERENCE double")


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_readings(read_table(spark, tables_dir, "reading_lines"))


def load_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def run_parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_readings(spark, tables_dir)


def run_us_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return us_stations(load_stations(spark, tables_dir))


def run_state_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_monthly_means(load_readings(spark, tables_dir), load_stations(spark, tables_dir))


def _means(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = state_month_totals(load_readings(spark, tables_dir), load_stations(spark, tables_dir))
    return _with_means(totals)


def run_hottest_month_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hottest_months(_means(spark, tables_dir))


def run_coldest_month_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coldest_months(_means(spark, tables_dir))


def run_temperature_stability(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Compute the ranking, publish it as one ordered CSV file with a header, and
    return the published rows."""
    out_dir = out_dir or fresh_path(spark, "weather", "temperature_stability")
    totals = state_month_totals(load_readings(spark, tables_dir), load_stations(spark, tables_dir))
    result = stability_from_totals(totals)
    write_delimited(result, out_dir, sep=",", order_by=STABILITY_ORDER, single_file=True)
    return spark.read.schema(STABILITY_SCHEMA).csv(out_dir, header=True, sep=",")


def run_stability_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = state_month_totals(load_readings(spark, tables_dir), load_stations(spark, tables_dir))
    return stability_rank(stability_from_totals(totals))


def run_station_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_reading_counts(load_readings(spark, tables_dir),
                                  load_stations(spark, tables_dir))


def run_station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_outages(read_table(spark, tables_dir, "reading_lines"))


def run_state_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_month_coverage(read_table(spark, tables_dir, "reading_lines"), load_stations(spark, tables_dir))


# Headings of the delivered catalog and the columns they become.
CATALOG_COLUMNS = {"USAF": "usaf", "WBAN": "wban", "STATION NAME": "station_name", "CTRY": "ctry", "STATE": "state",
                   "LAT": "lat", "LON": "lon", "ELEV(M)": "elev_m", "BEGIN": "begin_date", "END": "end_date"}
CATALOG_NUMBERS = {"lat": "double", "lon": "double", "elev_m": "double", "begin_date": "int", "end_date": "int"}


def import_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station catalog from CSV files with a header line.

    Number columns are found by their values. Ids are never taken for numbers, so they keep
    leading zeros. A column that the table declares as numbers has at least that type, so the
    result does not change with what a delivery happens to hold.
    """
    rows = read_delimited(spark, path, multiline=True).withColumnsRenamed(CATALOG_COLUMNS)
    text = [c for c in rows.columns if c not in CATALOG_NUMBERS]
    return with_number_types(rows, text, CATALOG_NUMBERS)


def run_weather_sql(spark: SparkSession, tables_dir: str, query: str = RAINY_SHARE_QUERY) -> DataFrame:
    """Answer any SQL text over readings and stations; see ``weather_sql``."""
    return weather_sql(spark, load_readings(spark, tables_dir), load_stations(spark, tables_dir), query)


def run_state_month_median_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_month_median_temp(load_readings(spark, tables_dir),
                                   load_stations(spark, tables_dir))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over tables registered as views, used by the
# tests. The extremes use the join-back formulation and an exact integer key,
# so the window plan above is checked against an independent formulation.
# ---------------------------------------------------------------------------

_MONTH_CASE = "CASE {col} " + " ".join(
    f"WHEN {n} THEN '{label}'" for n, label in enumerate(MONTH_LABELS, start=1)) + " END"

PARSED_READINGS_SQL = """
SELECT source, line_no, usaf, wban, month, temp, prcp FROM (
  SELECT source, line_no, t[1] AS usaf, t[2] AS wban,
         CASE WHEN regexp_full_match(substr(t[3], 5, 2), '[0-9]{2}')
              THEN CAST(substr(t[3], 5, 2) AS INTEGER) END AS month,
         TRY_CAST(t[4] AS DECIMAL(6,1)) AS temp,
         CASE WHEN regexp_full_match(right(t[20], 1), '[0-9]') THEN TRY_CAST(t[20] AS DOUBLE)
              ELSE TRY_CAST(left(t[20], length(t[20]) - 1) AS DOUBLE)
                   * CASE right(t[20], 1) WHEN 'A' THEN CAST(4 AS DOUBLE)
                                          WHEN 'B' THEN CAST(2 AS DOUBLE)
                                          WHEN 'E' THEN CAST(2 AS DOUBLE)
                                          WHEN 'C' THEN CAST(4 AS DOUBLE) / 3
                                          ELSE CAST(1 AS DOUBLE) END
         END AS prcp
  FROM (SELECT source, line_no, string_split(regexp_replace(value, ' +', ' ', 'g'), ' ') AS t
        FROM reading_lines WHERE NOT starts_with(value, 'STN--'))
) WHERE temp IS NOT NULL AND month IS NOT NULL AND prcp IS NOT NULL AND prcp <> 99.99
"""

US_STATIONS_SQL = "SELECT * FROM stations WHERE ctry = 'US' AND state IS NOT NULL"

_MEANS_CTE = f"""
readings AS ({PARSED_READINGS_SQL}),
joined AS (
  SELECT s.state AS STATE, r.month AS MONTH, r.temp, r.prcp
  FROM readings r JOIN stations s ON r.usaf = s.usaf
  WHERE s.ctry = 'US' AND s.state IS NOT NULL),
means AS (
  SELECT STATE, MONTH,
         CAST(SUM(CAST(prcp AS DECIMAL(20,10))) AS DOUBLE) / COUNT(*) AS AVG_PRCP,
         CAST(SUM(temp) AS DOUBLE) / COUNT(*) AS AVG_TEMP,
         (CAST(SUM(temp) * 10 AS HUGEINT) * CAST('1000000000000000000000' AS HUGEINT))
           // COUNT(*) AS k
  FROM joined GROUP BY STATE, MONTH)
"""

STATE_MONTHLY_MEANS_SQL = f"WITH {_MEANS_CTE} SELECT STATE, MONTH, AVG_PRCP, AVG_TEMP FROM means"

HOTTEST_MONTH_PER_STATE_SQL = f"""
WITH {_MEANS_CTE},
top AS (SELECT * FROM means m WHERE k = (SELECT MAX(k) FROM means x WHERE x.STATE = m.STATE))
SELECT STATE, MONTH AS MAX_MONTH,
       (SELECT MAX(AVG_TEMP) FROM top y WHERE y.STATE = top.STATE) AS MAX_TEMP
FROM top
"""

COLDEST_MONTH_PER_STATE_SQL = f"""
WITH {_MEANS_CTE},
top AS (SELECT * FROM means m WHERE k = (SELECT MIN(k) FROM means x WHERE x.STATE = m.STATE))
SELECT STATE, MONTH AS MIN_MONTH,
       (SELECT MIN(AVG_TEMP) FROM top y WHERE y.STATE = top.STATE) AS MIN_TEMP
FROM top
"""

TEMPERATURE_STABILITY_SQL = f"""
WITH {_MEANS_CTE},
hot AS (
  SELECT STATE, MONTH AS MAX_MONTH, k AS max_k FROM means m
  WHERE k = (SELECT MAX(k) FROM means x WHERE x.STATE = m.STATE)),
cold AS (
  SELECT STATE, MONTH AS MIN_MONTH, k AS min_k FROM means m
  WHERE k = (SELECT MIN(k) FROM means x WHERE x.STATE = m.STATE)),
hot_t AS (SELECT h.STATE, MAX(m.AVG_TEMP) AS MAX_TEMP FROM hot h
          JOIN means m ON m.STATE = h.STATE AND m.MONTH = h.MAX_MONTH GROUP BY h.STATE),
cold_t AS (SELECT c.STATE, MIN(m.AVG_TEMP) AS MIN_TEMP FROM cold c
           JOIN means m ON m.STATE = c.STATE AND m.MONTH = c.MIN_MONTH GROUP BY c.STATE)
SELECT h.STATE, ht.MAX_TEMP, {_MONTH_CASE.format(col='h.MAX_MONTH')} AS MAX_MONTH,
       ct.MIN_TEMP, {_MONTH_CASE.format(col='c.MIN_MONTH')} AS MIN_MONTH,
       ht.MAX_TEMP - ct.MIN_TEMP AS DIFFERENCE
FROM hot h JOIN cold c ON h.STATE = c.STATE
JOIN hot_t ht ON ht.STATE = h.STATE JOIN cold_t ct ON ct.STATE = h.STATE
WHERE h.max_k <> 0 AND c.min_k <> 0
ORDER BY DIFFERENCE
"""

STABILITY_RANK_SQL = f"""
WITH s AS ({TEMPERATURE_STABILITY_SQL})
SELECT CAST(RANK() OVER (ORDER BY DIFFERENCE) AS INTEGER) AS RANK,
       STATE, MAX_MONTH, MIN_MONTH, DIFFERENCE FROM s
"""

STATION_READING_COUNTS_SQL = f"""
WITH readings AS ({PARSED_READINGS_SQL})
SELECT usaf, COUNT(*) AS n_readings, CAST(COUNT(DISTINCT month) AS INTEGER) AS months,
       usaf IN (SELECT usaf FROM stations) AS in_catalog
FROM readings GROUP BY usaf
"""

STATE_MONTH_MEDIAN_TEMP_SQL = f"""
WITH {_MEANS_CTE}
SELECT STATE, MONTH, CAST(quantile_disc(temp, 0.5) AS DOUBLE) AS MEDIAN_TEMP,
       COUNT(*) AS n_readings
FROM joined GROUP BY STATE, MONTH
"""

STATION_OUTAGES_SQL = """
WITH days AS (
  SELECT DISTINCT t[1] AS usaf, CAST(try_strptime(t[3], '%Y%m%d') AS DATE) AS day
  FROM (SELECT string_split(regexp_replace(value, ' +', ' ', 'g'), ' ') AS t
        FROM reading_lines WHERE NOT starts_with(value, 'STN--'))
  WHERE regexp_full_match(t[3], '[0-9]{8}') AND try_strptime(t[3], '%Y%m%d') IS NOT NULL),
steps AS (SELECT usaf, day, lead(day) OVER (PARTITION BY usaf ORDER BY day) AS next FROM days)
SELECT usaf, day + 1 AS first_day, next - 1 AS last_day, CAST(next - day - 1 AS INTEGER) AS n_days
FROM steps WHERE next - day > 1
"""

RAINY_SHARE_SQL = f"""
SELECT s.state AS STATE, {_MONTH_CASE.format(col="r.month")} AS MONTH, COUNT(*) AS n_readings,
       COUNT(*) FILTER (WHERE r.prcp > 0) AS n_wet,
       COUNT(*) FILTER (WHERE r.prcp > 0) / COUNT(*) AS wet_share
FROM ({PARSED_READINGS_SQL}) r JOIN ({US_STATIONS_SQL}) s ON s.usaf = r.usaf
WHERE r.month BETWEEN 1 AND 12 GROUP BY s.state, r.month
"""

# Every day of every station's span, listed one by one.
STATE_MONTH_COVERAGE_SQL = f"""
WITH fields AS (
  SELECT string_split(regexp_replace(value, ' +', ' ', 'g'), ' ') AS t FROM reading_lines
  WHERE NOT starts_with(value, '{HEADER_PREFIX}')),
days AS (
  SELECT DISTINCT t[1] AS usaf, CAST(try_strptime(t[3], '%Y%m%d') AS DATE) AS day FROM fields
  WHERE regexp_full_match(t[3], '[0-9]{{8}}') AND try_strptime(t[3], '%Y%m%d') IS NOT NULL),
spans AS (
  SELECT usaf, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM days GROUP BY usaf)
SELECT state AS STATE, CAST(month(s.day) AS INTEGER) AS MONTH, COUNT(*) AS n_days,
       COUNT(*) - COUNT(d.day) AS n_missing, COUNT(d.day) / COUNT(*) AS coverage
FROM (SELECT DISTINCT state, usaf FROM ({US_STATIONS_SQL})) u JOIN spans s ON s.usaf = u.usaf
LEFT JOIN days d ON d.usaf = s.usaf AND d.day = s.day GROUP BY ALL
"""
