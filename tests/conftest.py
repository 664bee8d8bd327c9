"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path[:0] = [os.path.dirname(HERE), HERE]

from helpers import DATA_DIR


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("quarry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return os.path.join(DATA_DIR, "odd")
