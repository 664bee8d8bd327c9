"""Writers: delimited files, text lines and keyed tables laid out for lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.curve import curve_position
from quarry.sources.tables import work_dir

CURVE = "_curve_position"


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    order_by: Sequence[str | Column] | None = None,
                    single_file: bool = False, header: bool = True) -> None:
    """Replace ``path`` with ``df`` as delimited text with a header row.

    ``single_file`` gathers the rows into one file; it is meant for small results or
    for consumers that need exactly one file, because one task writes it. Without
    ``single_file`` an ``order_by`` gives range-partitioned files whose
    concatenation in name order is sorted.
    """
    if single_file:
        out = gathered(df, order_by)
    else:
        out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite").option("header", header).option("sep", sep)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def gathered(df: DataFrame, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``df`` in one partition, in the given order.

    Many tasks sort the rows and checkpoint them in ranges. The last one reads range after
    range, so it holds few rows at a time however many there are.
    """
    if not order_by:
        return df.repartition(1)
    work_dir(df.sparkSession)
    return df.orderBy(*order_by).checkpoint().coalesce(1)


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Replace ``path`` with one text line per row of ``column``."""
    lines.select(F.col(column).cast("string")).write.mode("overwrite").text(path)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that are null or held by two or more different rows (exact copies allowed).

    One grouped aggregate: a key is violated when the smallest and largest whole
    row under it differ. Minimum and maximum combine map-side, so a key with very
    many rows is reduced before the exchange.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    spans = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (spans.where(F.col(key).isNull() | ~F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, "_lo", "_hi"))


def publish_table(df: DataFrame, path: str, key: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = (), bloom_filter_columns: Sequence[str] = (),
                  near_by: Sequence[str] = (), files: int | None = None) -> None:
    """Replace the table at ``path`` with ``df`` after checking that ``key`` is a key.

    The write fails before anything is replaced when a key is null or is shared by
    two different rows; exact repeated rows are kept once. The table is partitioned
    by ``partition_by`` (directory pruning), sorted within files by ``sort_by`` so
    Parquet min/max statistics skip row groups, and carries Parquet bloom filters
    for equality lookups on ``bloom_filter_columns``.

    Sorting serves ranges of the first column only. ``near_by`` instead keeps rows together
    that are close in all of its columns, so a range of any of them touches few of the
    ``files`` (as many as shuffle partitions if not given).
    """
    rows = df.dropDuplicates()
    bad = key_violations(rows, key).limit(1).collect()
    if bad:
        raise ValueError(f"{key} is not a key: {bad[0].asDict()}")
    layout = [*partition_by, *sort_by, key]
    if near_by:
        rows = rows.withColumn(CURVE, curve_position(rows, near_by))
        layout = [*partition_by, CURVE, *near_by, *sort_by, key]
    # Range partitioning on the layout columns and the key spreads even a two-valued
    # partition column (such as sex) over many writer tasks, each holding a sorted
    # key range; the unique key lets a long run of equal sort values be split.
    writer = rows.repartitionByRange(*([files] if files else []), *layout).sortWithinPartitions(*layout)
    w = writer.drop(CURVE).write.mode("overwrite")
    for c in bloom_filter_columns:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
