"""Positions of rows on a space-filling curve, to lay out tables for searches by ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _number(df: DataFrame, name: str) -> Column:
    """Values of a number, date or timestamp column as doubles in the same order."""
    kind = dict(df.dtypes)[name]
    if kind == "date":
        return F.unix_date(name).cast("double")
    return F.col(name).cast("double")


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = 6) -> Column:
    """Position of a row on a curve through the space of ``columns``; close positions are mostly
    close in every column.

    Each column is cut into 2^bits intervals that hold about equally many rows, by one pass of
    approximate percentiles, so skewed values spread too. The bits of the interval numbers are
    then interleaved. Null counts as the least value.
    """
    cells = 2 ** bits
    shares = F.array(*(F.lit(i / cells) for i in range(1, cells)))
    cuts = df.agg(*(F.percentile_approx(_number(df, c), shares, 100 * cells).alias(c) for c in columns)).first()
    position = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        bounds = F.array(*map(F.lit, sorted(set(cuts[c] or [])))).cast("array<double>")
        value = _number(df, c)
        cell = F.coalesce(F.size(F.filter(bounds, lambda bound: bound <= value)), F.lit(0))
        for bit in range(bits):
            position += F.shiftright(cell, bit).bitwiseAND(1).cast("long") * 2 ** (bit * len(columns) + i)
    return position
