"""Pack token sequences into bins of a fixed size with little waste.

Bins depend only on how many pieces have each length, and lengths end at the bin size.
So the driver plans on that short histogram, whatever the corpus holds, and every piece
finds its place from its rank among the pieces of its length.

The plan matches large pieces first: of those above a third of a bin at most two fit
together, so each is joined with the largest other one that fits. Smaller pieces then go,
longest first, into the smallest gap that takes them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import library_encoder, tokenizer_file
from quarry.sources.tables import read_table, ship_package, work_dir

CAPACITY = 2048


class Bins(NamedTuple):
    """``count`` bins with the same contents: (length, times) from the start of the bin."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(pieces: dict[int, int], capacity: int) -> list[Bins]:
    """Bins that hold ``pieces`` (count by length, each 1 to capacity)."""
    by_gap: dict[int, list[Bins]] = defaultdict(list)
    large = {n: c for n, c in sorted(pieces.items(), reverse=True) if 3 * n > capacity and c}
    for length in list(large):
        while left := large[length]:
            mate = next((m for m in large if m <= capacity - length and large[m] > (m == length)),
                        None)
            if mate is None:
                count, contents = left, ((length, 1),)
            elif mate == length:
                count, contents = left // 2, ((length, 2),)
            else:
                count, contents = min(left, large[mate]), ((length, 1), (mate, 1))
            for n, times in contents:
                large[n] -= count * times
            by_gap[capacity - sum(n * t for n, t in contents)].append(Bins(count, contents))
    for length in sorted((n for n in pieces if 3 * n <= capacity), reverse=True):
        left = pieces[length]
        while left:
            gap = next((g for g in range(length, capacity) if by_gap.get(g)), capacity)
            fit = gap // length
            room = by_gap[gap].pop() if gap < capacity else Bins(-(-left // fit), ())
            full = min(room.count, left // fit)
            some = left - full * fit if full < room.count else 0
            for count, times in ((full, fit), (int(some > 0), some), (room.count - full - (some > 0), 0)):
                if count:
                    contents = (*room.contents, (length, times)) if times else room.contents
                    by_gap[gap - length * times].append(Bins(count, contents))
            left -= full * fit + some
    return [bins for group in by_gap.values() for bins in group]


class Places:
    """Sequence and offset of the piece with a given length and rank among its length."""

    def __init__(self, plan: list[Bins]):
        seen: dict[int, int] = defaultdict(int)
        rows, sequence = [], 0
        for count, contents in plan:
            offset = 0
            for length, times in contents:
                rows.append((length << 44 | seen[length], sequence, times, offset))
                seen[length] += count * times
                offset += length * times
            sequence += count
        self.first, self.sequence, self.times, self.offset = np.array(
            sorted(rows), np.int64).reshape(-1, 4).T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length << 44 | rank
        at = np.searchsorted(self.first, key, "right") - 1
        nth = key - self.first[at]
        return (self.sequence[at] + nth // self.times[at],
                self.offset[at] + nth % self.times[at] * length)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every row is placed, repeated rows each on their own; offsets in a sequence have no gap.
    Columns of those two names are replaced, all others kept. An empty table stays empty.
    Rows are stored once in the work folder, so that ranks hold if executors are lost.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    work_dir(spark)
    held = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.col("length").cast("long").alias("size"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("nth")).checkpoint()
    counts = held.groupBy("size", "part").count()
    histogram = {r["size"]: r["n"] for r in
                 counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    places = Places(plan_bins(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Ranks count on from part to part, so no task ever holds all pieces of one length.
    before = counts.select("size", "part", (F.sum("count").over(
        Window.partitionBy("size").orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("size", "part").orderBy("nth")) - 1
    return (held.withColumn("rank", within).join(before, ["size", "part"])
            .withColumn("place", place("size", F.col("before") + F.col("rank")))
            .select("piece.*", "place.*"))


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int,
                 capacity: int = CAPACITY) -> DataFrame:
    """Encode each row's text, add ``end_id``, and cut what is longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids (binary, 32-bit little-endian
    unsigned). Only the last piece of a row can be shorter. A null text is only its end id.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        for batch in batches:
            for first, (ids, bounds) in encoder.texts(batch["text"]):
                n = len(bounds) - 1
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(n + 1)
                pieces = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                cut = np.append(bounds[row] + start, len(ids))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first:first + n].take(pa.array(row)),
                    pa.array(piece.astype(np.int32)), pa.array(start), pa.array(np.diff(cut)),
                    pa.Array.from_buffers(pa.large_binary(), len(row), [
                        None, pa.py_buffer(cut * 4), pa.py_buffer(ids)]),
                ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2,048, with their checksums."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=0)
    return pack(pieces.select("doc_id", "piece", "start", "length",
                              F.crc32("ids").alias("ids_crc32")))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
