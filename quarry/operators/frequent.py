"""Frequent items: exact top-k by count and approximate heavy hitters in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_frequent(df: DataFrame, col: str, k: int, count_name: str = "n",
                   ascending_value: bool = False) -> DataFrame:
    """The ``k`` commonest non-null values of ``col`` with their counts and 1-based rank.

    Ties on the count are broken by the value, descending by default. Counting is a
    grouped aggregate with map-side combining, so a value holding a large share of
    rows is reduced before the exchange; the final ordering keeps only k rows per
    task (TakeOrderedAndProject).
    """
    tie = F.asc(col) if ascending_value else F.desc(col)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), tie).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(count_name), tie)).cast("int").alias("rank"),
        col, count_name)


def heavy_hitters(df: DataFrame, col: str, k: int, eps: float = 0.001,
                  count_name: str = "n_est") -> DataFrame:
    """Approximate counts of the ``k`` commonest non-null values of ``col`` in bounded memory.

    Spark's frequent-items sketch tracks a fixed number of values and is off by at most
    3.5 / tracked of all rows. Tracking 3.5 / eps and 3.5 k (k + 1) values keeps every
    estimate within ``eps`` and finds every value that holds more than 1 / k of the rows.
    """
    tracked = min(1_000_000, math.ceil(3.5 * max(1 / eps, k * (k + 1))))
    values = df.where(F.col(col).isNotNull())
    top = values.agg(F.expr(f"approx_top_k({col}, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(col), F.col("t.count").cast("double").alias(count_name))
