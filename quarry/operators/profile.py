"""Column profiles computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Text that reads as the floating-point NaN: "nan" in any letter case, with
# surrounding white space allowed.
NAN_TEXT = r"^\s*[nN][aA][nN]\s*$"


def reads_as_nan(df: DataFrame, name: str) -> Column:
    """True where the value of column ``name`` is NaN when read as a number."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c.rlike(NAN_TEXT)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.isnan(c)
    return F.lit(False)


def nan_profile(df: DataFrame, include_null: bool = False) -> DataFrame:
    """One row with, per column, the number of values that read as NaN (plus nulls
    when ``include_null``)."""
    aggs = []
    for name in df.columns:
        hit = reads_as_nan(df, name)
        if include_null:
            hit = hit | F.col(name).isNull()
        aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).alias(name))
    return df.agg(*aggs)
