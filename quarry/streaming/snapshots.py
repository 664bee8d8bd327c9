"""The file source of the streams, a replay-safe sink for their aggregates, and readers of
its current state.

Each micro-batch writes the whole current result to its own folder
``batch_id=<n>``: the snapshot of batch n-1 with the keys updated in batch n
replaced by their new rows. Work per batch is bounded by the size of the result,
not by the number of batches so far. Spark's checkpoint decides which batch ids
are committed, and batch ids are consecutive; a batch replayed after a failure
rebuilds its folder from the same predecessor and overwrites it, so nothing is
counted twice. Readers take the newest batch
that is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def arriving_files(spark: SparkSession, schema: str, landing_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving in ``landing_dir``.

    Each micro-batch takes all files that wait, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def snapshot_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def snapshot_writer(path: str, keys: Sequence[str],
                    after: Callable[[SparkSession, str, int], None] | None = None,
                    ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for an update-mode aggregate keyed by ``keys``.

    ``after(spark, snapshot_folder, batch_id)`` runs once the snapshot is written,
    for results derived from the whole current state.
    """
    def write(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        # The batch is used twice below; keep it so the stateful step runs once.
        updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            current = updates
            if batch_id > 0:
                previous = spark.read.schema(updates.schema).parquet(
                    snapshot_path(path, batch_id - 1))
                current = (previous.join(updates.select(*keys), list(keys), "left_anti")
                           .unionByName(updates))
            current.write.mode("overwrite").parquet(snapshot_path(path, batch_id))
        finally:
            updates.unpersist()
        if after is not None:
            after(spark, snapshot_path(path, batch_id), batch_id)
    return write


def result_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Writes a whole derived result as the batch's folder under ``path``."""
    def write(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(snapshot_path(path, batch_id))
    return write


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches whose folder under ``path`` was written to the end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return [int(mark.getPath().getParent().getName().partition("=")[2]) for mark in found]


def latest_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of the newest complete batch under ``path``, even if it has none."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(snapshot_path(path, max(committed_batches(spark, path))))
