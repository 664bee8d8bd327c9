"""Streaming weather jobs: batch files of summary lines arrive in a landing folder.

Each landing file holds rows ``(source, line_no, value)`` of one batch file. The
jobs use the same parsing and aggregation code as the batch jobs, so their results
after all files have arrived equal the batch results over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.weather import (
    PRCP_SUM_TYPE, parse_readings, stability_from_totals, state_monthly_means_from_totals,
    us_stations)
from quarry.streaming.snapshots import (
    arriving_files, latest_snapshot, result_writer, snapshot_writer)

LINE_SCHEMA = "source string, line_no bigint, value string"
TOTALS_SCHEMA = ("STATE string, MONTH int, temp_sum decimal(18,1), prcp_sum decimal(38,10), "
                 "n bigint")


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Summary lines of files arriving in ``landing_dir``; see ``arriving_files``."""
    return arriving_files(spark, LINE_SCHEMA, landing_dir, files_per_batch)


def _trigger(writer, until_caught_up: bool, interval: str):
    return writer.trigger(availableNow=True) if until_caught_up else writer.trigger(
        processingTime=interval)


def ingest_readings(spark: SparkSession, landing_dir: str, table_dir: str,
                    checkpoint_dir: str, until_caught_up: bool = True,
                    interval: str = "1 minute",
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Append parsed readings of each arriving file to the readings table.

    The file sink records committed files in its own log, and the checkpoint
    records consumed input files, so after a restart no row is lost or written twice.
    """
    writer = (parse_readings(line_stream(spark, landing_dir, files_per_batch)).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, until_caught_up, interval).start(table_dir)


def streaming_state_totals(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Running per (STATE, MONTH) sums and counts over a stream of summary lines.

    The static catalog is filtered to US rows with a state; each reading joins it
    on usaf (a station listed twice counts twice). There is no watermark: a late
    line still lands in its own month, and the state holds one row per state and
    month.
    """
    catalog = us_stations(stations).select("usaf", F.col("state").alias("STATE"))
    joined = parse_readings(lines).join(catalog, "usaf")
    return joined.groupBy("STATE", F.col("month").alias("MONTH")).agg(
        F.sum("temp").cast("decimal(18,1)").alias("temp_sum"),
        F.sum(F.col("prcp").try_cast(PRCP_SUM_TYPE)).cast("decimal(38,10)").alias("prcp_sum"),
        F.count(F.lit(1)).alias("n"))


def maintain_state_totals(spark: SparkSession, landing_dir: str, stations: DataFrame,
                          totals_dir: str, checkpoint_dir: str,
                          stability_dir: str | None = None, until_caught_up: bool = True,
                          interval: str = "1 minute",
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Keep per-state monthly totals current; optionally also the stability ranking.

    Each micro-batch writes a snapshot of the totals. With ``stability_dir``, the
    ranking is recomputed from that snapshot (one row per state and month) and
    written as the batch's ranking.
    """
    updates = streaming_state_totals(line_stream(spark, landing_dir, files_per_batch), stations)

    def rank(session: SparkSession, snapshot: str, batch_id: int) -> None:
        totals = session.read.schema(TOTALS_SCHEMA).parquet(snapshot)
        result_writer(stability_dir)(stability_from_totals(totals), batch_id)

    write = snapshot_writer(totals_dir, ["STATE", "MONTH"], rank if stability_dir else None)
    writer = (updates.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, until_caught_up, interval).start()


def current_state_means(spark: SparkSession, totals_dir: str) -> DataFrame:
    return state_monthly_means_from_totals(latest_snapshot(spark, totals_dir, TOTALS_SCHEMA))


def current_stability(spark: SparkSession, stability_dir: str) -> DataFrame:
    return latest_snapshot(spark, stability_dir)
