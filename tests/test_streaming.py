"""Streaming jobs over small landing folders built here, with restarts."""

from __future__ import annotations

import json
import tempfile

from quarry.streaming import posts as post_streams
from quarry.streaming import readings as reading_streams
from quarry.streaming.snapshots import latest_snapshot, snapshot_writer

LINE_SCHEMA = "member string, line_no bigint, value string"


def post(i, created, fav=1, code="US"):
    # A made-up archived post.
    return json.dumps({"id": i, "created_at": created, "text": "x",
                       "user": {"id": i, "favourites_count": fav},
                       "place": {"country_code": code}})


def arrive(spark, landing, member, values):
    rows = [(member, i + 1, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_snapshots_merge_updates_and_replays_overwrite(spark):
    path = tempfile.mkdtemp(prefix="quarry-test-") + "/log"
    write = snapshot_writer(path, ["k"])
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    write(spark.createDataFrame([("c", 5)], "k string, n long"), 2)
    got = sorted(tuple(r) for r in latest_snapshot(spark, path, "k string, n long").collect())
    assert got == [("a", 2), ("b", 1), ("c", 5)]


def test_hourly_counts_keep_posts_up_to_an_hour_late(spark):
    root = tempfile.mkdtemp(prefix="quarry-test-")
    landing, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    arrive(spark, landing, "h13", [post(1, "Tue Jul 04 13:10:00 +0000 2023"),
                                   post(2, "Tue Jul 04 13:50:00 +0000 2023"), ""])
    run(post_streams.hourly_counts_stream(spark, landing, sink, ckpt))
    # The last line of this member is deliberately broken (made up for the test).
    arrive(spark, landing, "h14", [post(3, "Tue Jul 04 14:05:00 +0000 2023"),
                                   post(4, "Tue Jul 04 13:59:00 +0000 2023"), "{bad"])
    arrive(spark, landing, "h15", [post(5, "Tue Jul 04 15:30:00 +0000 2023")])
    run(post_streams.hourly_counts_stream(spark, landing, sink, ckpt))
    got = sorted((r.hour_start.hour, r.n_posts)
                 for r in post_streams.current_hourly_counts(spark, sink).collect())
    assert got == [(13, 3), (14, 1), (15, 1)]


def test_top_record_stream_keeps_the_earliest_equal_value(spark):
    root = tempfile.mkdtemp(prefix="quarry-test-")
    landing, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    arrive(spark, landing, "h00", [post(1, "t", fav=5), post(2, "t", fav=9)])
    arrive(spark, landing, "h01", [post(3, "t", fav=9), post(4, "t", fav=None)])
    run(post_streams.top_favourites_stream(spark, landing, sink, ckpt))
    best = post_streams.current_top_favourites(spark, sink).collect()
    assert [(r.member, r.line_no, r.favourites_count) for r in best] == [("h00", 2, 9)]


def test_reading_ingest_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="quarry-test-")
    landing, table, ckpt = f"{root}/in", f"{root}/table", f"{root}/ckpt"
    toks = lambda usaf, day: "  ".join(
        [usaf, "99999", f"202301{day:02d}", "50.0"] + ["1"] * 15 + ["0.10", "999.9", "0"])
    schema = "source string, line_no bigint, value string"
    first = [("a.op", 1, "STN--- header"), ("a.op", 2, toks("000001", 1))]
    second = [("b.op", 1, "STN--- header"), ("b.op", 2, toks("000002", 2)),
              ("b.op", 3, "000002 99999  2023")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    run(reading_streams.ingest_readings(spark, landing, table, ckpt))
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    run(reading_streams.ingest_readings(spark, landing, table, ckpt))
    run(reading_streams.ingest_readings(spark, landing, table, ckpt))
    rows = sorted((r.source, r.line_no, r.usaf) for r in spark.read.parquet(table).collect())
    assert rows == [("a.op", 2, "000001"), ("b.op", 2, "000002")]
