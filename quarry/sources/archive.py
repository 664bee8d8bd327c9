"""Lines of the members of ZIP archives, read without extracting them.

Spark has no ZIP reader, and reading an archive as one binary value would hold it
whole in one row. This Python data source makes one input partition per
(archive, member), so members are read in parallel. Each task streams its member
line by line and hands rows to Spark in Arrow batches.

Archives must sit on a file system mounted at the same path on every worker.
"""

from __future__ import annotations

import fnmatch
import glob
import io
import itertools
import os
import zipfile
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quarry.sources.tables import ship_package

SCHEMA = "member string, line_no bigint, value string"
BATCH_LINES = 8192


class MemberPartition(InputPartition):
    def __init__(self, archive: str, member: str):
        super().__init__((archive, member))
        self.archive = archive
        self.member = member


class ZipLinesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.member_glob = options.get("member_glob", "*")
        self.encoding = options.get("encoding", "utf-8")

    def partitions(self) -> list[MemberPartition]:
        """One partition per matching member; only the archives' directories are read."""
        archives = sorted(glob.glob(os.path.join(self.path, "*.zip"))) if os.path.isdir(
            self.path) else sorted(glob.glob(self.path))
        parts = []
        for archive in archives:
            with zipfile.ZipFile(archive) as z:
                for info in z.infolist():
                    if not info.is_dir() and fnmatch.fnmatchcase(info.filename, self.member_glob):
                        parts.append(MemberPartition(archive, info.filename))
        return parts

    def read(self, partition: MemberPartition) -> Iterator[pa.RecordBatch]:
        """``(member, line_no, value)`` for every line, numbered from 1."""
        with zipfile.ZipFile(partition.archive) as z, z.open(partition.member) as raw:
            for numbers, values in numbered_lines(raw, self.encoding):
                yield _batch(partition.member, numbers, values)


def numbered_lines(raw: IO[bytes], encoding: str = "utf-8") -> Iterator[tuple[list[int], list[str]]]:
    """Batches of line numbers, from 1, and lines. A line ends at a line feed; a carriage
    return before it is dropped. Bytes that are not text become replacement characters."""
    numbered = enumerate(io.TextIOWrapper(raw, encoding=encoding, errors="replace", newline="\n"), start=1)
    while batch := list(itertools.islice(numbered, BATCH_LINES)):
        yield [n for n, _ in batch], [line.removesuffix("\n").removesuffix("\r") for _, line in batch]


def _batch(member: str, numbers: list[int], values: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([member] * len(values), pa.string()), pa.array(numbers, pa.int64()),
         pa.array(values, pa.string())], names=["member", "line_no", "value"])


class ZipLinesDataSource(DataSource):
    """``spark.read.format("zip_lines").option("path", ...)``; option ``member_glob``."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ZipLinesReader:
        return ZipLinesReader(self.options)


def read_zip_lines(spark: SparkSession, path: str, member_glob: str = "*") -> DataFrame:
    """Lines of the members matching ``member_glob`` in the ZIP archive(s) at ``path``
    (one archive, a glob, or a folder of ``*.zip``)."""
    ship_package(spark)
    spark.dataSource.register(ZipLinesDataSource)
    return (spark.read.format("zip_lines").option("path", path)
            .option("member_glob", member_glob).load())


def zip_member_lines(archives: DataFrame) -> DataFrame:
    """archive_id, member, line_no and value of every line in the ZIP files that ``archives``
    holds as ``(archive_id, content)``; null contents give nothing.

    Members are read inside the tasks, a batch of lines at a time, and never unpacked whole.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"]):
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as z:
                    for info in z.infolist():
                        if info.is_dir():
                            continue
                        with z.open(info) as raw:
                            for numbers, values in numbered_lines(raw):
                                lines = _batch(info.filename, numbers, values)
                                ids = pa.array([archive_id.as_py()] * len(lines), pa.int64())
                                yield pa.RecordBatch.from_arrays(
                                    [ids, *lines.columns], names=["archive_id", *lines.schema.names])

    ship_package(archives.sparkSession)
    held = archives.where(F.col("content").isNotNull()).select(F.col("archive_id").cast("bigint"), "content")
    return held.mapInArrow(read, f"archive_id bigint, {SCHEMA}")
