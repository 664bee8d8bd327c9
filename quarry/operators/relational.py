"""Relational helpers that are more than one built-in call: arg-max with ties, optional
filter sets, recoding, named SQL steps and ordered tails."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def group_extreme_rows(df: DataFrame, keys: Sequence[str], value: str,
                       largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the largest (or smallest) of their group; ties all kept.

    Equivalent to joining back to a grouped MAX, but planned as one window: rows are
    exchanged once on the keys, and a partial rank limit drops most rows before it.
    Rows with a null key or value are left out.
    """
    order = F.desc(value) if largest else F.asc(value)
    present = df.where(F.col(value).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    ranked = present.withColumn("_r", F.rank().over(Window.partitionBy(*keys).orderBy(order)))
    return ranked.where(F.col("_r") == 1).drop("_r")


def all_of(criteria: Iterable[Column | None]) -> Column:
    """AND of the criteria given; none (or only Nones) keeps every row."""
    out = F.lit(True)
    for c in criteria:
        if c is not None:
            out = out & c
    return out


def recode(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Simple CASE: each key maps to its value, anything else to ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.lit(default)
    for k, v in reversed(list(mapping.items())):
        out = F.when(col == F.lit(k), F.lit(v)).otherwise(out)
    return out


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Runs ``sql`` with each keyword DataFrame visible as a temporary view of that name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def last_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The last ``n`` rows in ``order`` (kept in that order); each task keeps n rows."""
    reverse = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    return df.orderBy(*reverse).limit(n).orderBy(*order)


def numbered(df: DataFrame, order: Sequence[str | Column], name: str = "no") -> DataFrame:
    """Adds 1-based ``name`` in ``order``. Meant for limited results: the window has
    no partition key, so all rows meet in one task."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
