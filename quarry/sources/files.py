"""Readers for delimited text, text lines and JSON files, with declared schemas.

Declared schemas keep ids with leading zeros as text and avoid the extra pass that
schema inference makes over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Stands for a value left out of a delimited file, so that "" can be read as empty text.
LEFT_OUT = "\x00left out\x00"


def read_delimited(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
                   header: bool = True, multiline: bool = False) -> DataFrame:
    """Delimited text whose lines end at line feeds. Without a schema every column is text.

    Quotes inside a quoted value are doubled. White space is kept, a value left out is null,
    and ``""`` is an empty text. ``multiline`` allows quoted values that span lines.
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("multiLine", multiline)
              .option("escape", '"').option("lineSep", "\n").option("nullValue", LEFT_OUT)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_delimited_inferred(spark: SparkSession, path: str, sep: str = ",",
                            header: bool = True) -> DataFrame:
    """Delimited text with column types inferred from the data (one extra pass).
    Headerless files get columns ``_c0``, ``_c1``, ..."""
    return (spark.read.option("header", header).option("sep", sep)
            .option("inferSchema", True).csv(path))


NUMBER_TYPES = ["int", "bigint", "double"]


def with_number_types(rows: DataFrame, keep_text: Sequence[str] = (),
                      at_least: Mapping[str, str] | None = None) -> DataFrame:
    """Text columns of ``rows`` as numbers, where every value is one, by one pass over the data.

    Columns in ``keep_text`` stay as they are, ids with leading zeros for example. A column
    gets the narrowest of int, bigint and double that holds all its values, and never a
    narrower one than ``at_least`` names for it. A column without values stays text unless
    ``at_least`` names it.
    """
    at_least = at_least or {}
    columns = [c for c in rows.columns if c not in keep_text]
    if not columns:
        return rows

    def fits(c: str, type_: str) -> Column:
        value = F.col(f"`{c}`")
        return F.bool_and(value.isNull() | (value.rlike(r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?\z")
                                            & value.try_cast(type_).isNotNull()))

    seen = rows.agg(*(F.count(f"`{c}`") for c in columns),
                    *(fits(c, t) for c in columns for t in NUMBER_TYPES)).first()
    types = {}
    for i, c in enumerate(columns):
        first = NUMBER_TYPES.index(at_least.get(c, "int"))
        fit = seen[len(columns) + i * len(NUMBER_TYPES):][:len(NUMBER_TYPES)]
        if seen[i] == 0:
            types[c] = at_least.get(c)
        else:
            types[c] = next((t for t, ok in zip(NUMBER_TYPES[first:], fit[first:]) if ok), None)
    return rows.select(*(F.col(f"`{c}`").cast(types[c]).alias(c) if types.get(c) else F.col(f"`{c}`")
                         for c in rows.columns))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One JSON document per line, parsed into the declared (possibly narrow) schema;
    empty lines are skipped."""
    return spark.read.schema(schema).json(path)


def read_json_array(spark: SparkSession, path: str, element_type: str = "string") -> DataFrame:
    """A file holding one JSON list becomes one row per element (column ``value``)."""
    whole = spark.read.option("wholetext", True).text(path)
    return whole.select(F.explode(F.from_json("value", f"array<{element_type}>")).alias("value"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``)."""
    return spark.read.text(path)
