"""Command line: run a named job over a folder of tables.

    spark-submit --py-files quarry.zip -m quarry run temperature_stability /data/tables
    python -m quarry run top_countries /data/tables --show 10
    python -m quarry run student_gpa /data/tables --out /data/out/gpa --format parquet
    python -m quarry run student_search /data/tables --option lname=Smith --option limit=50
    python -m quarry list
    python -m quarry stream post_country_counts --landing /in --out /out --checkpoint /ckpt
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from quarry.jobs import JOBS
from quarry.sources.tables import read_table
from quarry.streaming import posts as post_streams
from quarry.streaming import readings as reading_streams

STREAMS = ["readings_ingest", "state_means", "temperature_stability", "post_country_counts",
           "post_hourly_counts", "post_top_favourites", "post_quarantine"]


def start_stream(spark: SparkSession, name: str, args: argparse.Namespace):
    common = dict(until_caught_up=args.once, interval=args.interval,
                  files_per_batch=args.files_per_batch)
    if name == "readings_ingest":
        return reading_streams.ingest_readings(spark, args.landing, args.out, args.checkpoint,
                                               **common)
    if name in ("state_means", "temperature_stability"):
        stations = read_table(spark, args.tables_dir, "stations")
        ranking = args.out + "_ranking" if name == "temperature_stability" else None
        return reading_streams.maintain_state_totals(spark, args.landing, stations, args.out,
                                                     args.checkpoint, ranking, **common)
    starters = {"post_country_counts": post_streams.country_counts_stream,
                "post_hourly_counts": post_streams.hourly_counts_stream,
                "post_top_favourites": post_streams.top_favourites_stream,
                "post_quarantine": post_streams.quarantine_stream}
    return starters[name](spark, args.landing, args.out, args.checkpoint, **common)


def parse_option(text: str) -> tuple[str, object]:
    """Name and value; a value that is JSON (a number, true, null) is read as such."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                     help="argument of the job, e.g. --option sex=f --option min_gpa=3.5")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    stream = sub.add_parser("stream", help="run one streaming job")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True, help="folder where input files arrive")
    stream.add_argument("--out", required=True, help="result folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder")
    stream.add_argument("--tables-dir", dest="tables_dir",
                        help="folder holding stations.parquet (state means and stability)")
    stream.add_argument("--once", action="store_true", help="process what is there and stop")
    stream.add_argument("--interval", default="1 minute", help="polling interval")
    stream.add_argument("--files-per-batch", type=int,
                        help="most files taken by one micro-batch (default: all that wait)")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.command == "stream":
        spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
        start_stream(spark, args.job, args).awaitTermination()
        return 0
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **dict(map(parse_option, args.option)))
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
