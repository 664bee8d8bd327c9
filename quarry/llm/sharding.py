"""Shuffle a table uniformly into shards of exact size.

How many rows go from each partition to each place is drawn first, as a uniform shuffle
would have it: multivariate hypergeometric counts with fixed row and column sums. Then
every partition permutes its rows and deals them out by those counts, and every place
permutes what it got. A place is a block of one shard, small enough for one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, ship_package, work_dir

#: Largest population that numpy draws from.
NUMPY_POPULATION = 10**9 - 1


def draw_good(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from good + bad without return, are good."""
    if good + bad <= NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, drawn))
    return count_at(rng.random(), good, bad, drawn)


def count_at(chance: float, good: int, bad: int, drawn: int) -> int:
    """The least count of good rows whose cumulated probability exceeds ``chance``.

    Probabilities follow from the ratios of neighbouring ones. Counts more than 12 standard
    deviations off the commonest one are left out: all of them together are less likely than
    the smallest step between two random numbers.
    """
    total = good + bad
    spread = 12 * (1 + math.sqrt(drawn * (good / total) * (bad / total) * ((total - drawn) / max(1, total - 1))))
    mode = (drawn + 1) * (good + 1) // (total + 2)
    low, high = max(0, drawn - bad, int(mode - spread)), min(good, drawn, int(mode + spread))
    count = np.arange(low, high, dtype=np.float64)
    ratios = np.log((good - count) / (count + 1)) + np.log((drawn - count) / (bad - drawn + count + 1))
    weights = np.cumsum(np.append(0.0, ratios))
    upto = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(upto, chance * upto[-1], "right"))


class Matrix:
    """Rows that each partition sends to each place, one partition at a time.

    The partitions are halved again and again; each half's share of every place is drawn
    from a seed that belongs to the half. Any task can so work out the counts of its own
    partition, and all tasks agree, without a matrix that someone must hold.
    """

    def __init__(self, sent: list[int], places: np.ndarray, seed: int):
        self.upto = np.concatenate([[0], np.cumsum(sent)]).astype(np.int64)
        self.places, self.seed = places, seed
        self.last: tuple[int, np.ndarray] | None = None

    def bounds(self, part: int) -> np.ndarray:
        """Position after the last row that the partition sends to each place."""
        if self.last is None or self.last[0] != part:
            self.last = part, np.cumsum(self.row(part))
        return self.last[1]

    def row(self, part: int) -> np.ndarray:
        low, high, share = 0, len(self.upto) - 1, self.places
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            drawn, rest = int(self.upto[middle] - self.upto[low]), int(share.sum())
            first = np.zeros_like(share)
            for i, size in enumerate(share.tolist()):
                rest -= size
                first[i] = draw_good(rng, size, rest, drawn)
                drawn -= int(first[i])
            if part < middle:
                high, share = middle, first
            else:
                low, share = middle, share - first
        return share


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0,
                        block_rows: int = 500_000) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, no gap) to every row.

    Shard sizes differ by one row at most, the first shards being larger. Every order of
    the rows is equally likely, whatever they hold: nulls and repeated rows get places of
    their own. Columns of the two names are replaced, all others kept. An empty table stays
    empty. Rows and their random numbers are stored once in the work folder, so a lost
    executor cannot change where a row goes. ``block_rows`` bounds what one task permutes.
    """
    spark = rows.sparkSession
    ship_package(spark)
    work_dir(spark)
    held = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("part"),
        F.rand(seed).alias("first_draw"), F.rand(seed + 1).alias("second_draw")).checkpoint()
    counts = sorted(held.groupBy("part").count().collect())
    index = {part: i for i, (part, _) in enumerate(counts)}
    total = sum(n for _, n in counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    place = np.array([(s, at, min(block_rows, size - at)) for s, size in enumerate(sizes)
                      for at in range(0, size, block_rows)], np.int64).reshape(-1, 3)
    matrix = Matrix([n for _, n in counts], place[:, 2], seed)

    @F.pandas_udf("block long, shard int, start long")
    def deal(part: pd.Series, position: pd.Series) -> pd.DataFrame:
        block = np.zeros(len(part), np.int64)
        for p in part.unique():
            mine = (part == p).to_numpy()
            block[mine] = np.searchsorted(matrix.bounds(index[p]), position[mine], "right")
        return pd.DataFrame({"block": block, "shard": place[block, 0].astype(np.int32),
                             "start": place[block, 1]})

    position = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    dealt = (held.sortWithinPartitions("first_draw").withColumn("position", position)
             .withColumn("to", deal("part", "position")))
    nth = F.row_number().over(Window.partitionBy("to.block").orderBy("second_draw", "first_draw"))
    return dealt.select("row", "to", nth.alias("nth")).select(
        "row.*", F.col("to.shard").alias("shard"),
        (F.col("to.start") + F.col("nth") - 1).alias("slot"))


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
