"""Streaming post jobs: hourly archive members arrive in a landing folder.

Each landing file holds rows ``(member, line_no, value)`` of one member. Parsing is
shared with the batch jobs. Counts and the top record are Spark streaming
aggregations whose state lives in the checkpoint; each micro-batch writes a
replay-safe snapshot of the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.posts import (
    counted_countries, creation_time, parsed_posts, quarantined_lines)
from quarry.streaming.snapshots import arriving_files, latest_snapshot, snapshot_writer

LINE_SCHEMA = "member string, line_no bigint, value string"


def member_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                  ) -> DataFrame:
    """Lines of archive members arriving in ``landing_dir``; see ``arriving_files``."""
    return arriving_files(spark, LINE_SCHEMA, landing_dir, files_per_batch)


def _start(frame: DataFrame, keys: list[str], checkpoint_dir: str, sink_dir: str,
           until_caught_up: bool, interval: str) -> StreamingQuery:
    writer = (frame.writeStream.outputMode("update")
              .foreachBatch(snapshot_writer(sink_dir, keys))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(
        processingTime=interval)
    return writer.start()


def quarantine_stream(spark: SparkSession, landing_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, until_caught_up: bool = True,
                      interval: str = "1 minute",
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Append lines that are not one complete JSON object to the quarantine table."""
    writer = (quarantined_lines(member_stream(spark, landing_dir, files_per_batch)).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(
        processingTime=interval)
    return writer.start(quarantine_dir)


def country_counts_stream(spark: SparkSession, landing_dir: str, sink_dir: str,
                          checkpoint_dir: str, until_caught_up: bool = True,
                          interval: str = "1 minute",
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Running post count per non-empty country code."""
    posts = parsed_posts(member_stream(spark, landing_dir, files_per_batch))
    counts = counted_countries(posts).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_posts"))
    return _start(counts, ["country_code"], checkpoint_dir, sink_dir, until_caught_up,
                  interval)


def hourly_counts_stream(spark: SparkSession, landing_dir: str, sink_dir: str,
                         checkpoint_dir: str, lateness: str = "1 hour",
                         until_caught_up: bool = True, interval: str = "1 minute",
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Posts per hour of creation. A post may arrive up to ``lateness`` after the
    newest creation time seen and still count in its own hour; an hour's state is
    dropped once the watermark passes its end."""
    posts = parsed_posts(member_stream(spark, landing_dir, files_per_batch)).select(
        creation_time().alias("ts"))
    counts = (posts.where(F.col("ts").isNotNull()).withWatermark("ts", lateness)
              .groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("n_posts"))
              .select(F.col("window.start").alias("hour_start"), "n_posts"))
    return _start(counts, ["hour_start"], checkpoint_dir, sink_dir, until_caught_up, interval)


def top_favourites_stream(spark: SparkSession, landing_dir: str, sink_dir: str,
                          checkpoint_dir: str, until_caught_up: bool = True,
                          interval: str = "1 minute",
                          files_per_batch: int | None = None) -> StreamingQuery:
    """The post with the largest author favourites count so far.

    The state is a single minimum over (-favourites_count, member, line_no, ...):
    the largest count wins and, among equal counts, the earliest archive position,
    so a later equal value never replaces the current one.
    """
    posts = parsed_posts(member_stream(spark, landing_dir, files_per_batch)).where(
        F.col("favourites_count").isNotNull())
    best = posts.agg(F.min(F.struct(
        (-F.col("favourites_count")).alias("neg"), "member", "line_no", "id",
        "favourites_count", "value")).alias("best"))
    keyed = best.select(F.lit(0).alias("k"), "best.member", "best.line_no", "best.id",
                        "best.favourites_count", "best.value")
    return _start(keyed, ["k"], checkpoint_dir, sink_dir, until_caught_up, interval)


def current_country_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_snapshot(spark, sink_dir, "country_code string, n_posts bigint")


def current_hourly_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_snapshot(spark, sink_dir, "hour_start timestamp, n_posts bigint")


def current_top_favourites(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_snapshot(
        spark, sink_dir,
        "k int, member string, line_no bigint, id bigint, favourites_count bigint, value string",
    ).drop("k")
