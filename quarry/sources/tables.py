"""Parquet table access and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, published tables and job outputs.

    The folder is ``spark.checkpoint.dir``; on a cluster it must be storage every
    executor can reach. Only a local session that leaves it unset gets a fresh
    temporary folder, which is then recorded as its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """Path below the work folder, e.g. ``job_path(spark, 'weather', 'report')``."""
    return "/".join([work_dir(spark), "quarry", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """Path below the work folder that no other run uses."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as Parquet in the work folder and read them back.

    Cuts the plan like a checkpoint, but packs values tightly, reads only the columns that
    are used, and lets Spark plan with the true size.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Steps that run Python on executors (user functions, Arrow batch operators, the
    ZIP reader) call this. The package is zipped into a temporary folder of the driver,
    from where ``addPyFile`` hands it to every executor, so no shared storage is needed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="quarry-")), "quarry.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
