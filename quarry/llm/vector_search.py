"""Exact nearest vectors by inner product, tile by tile.

Every query meets every candidate in one cell of a grid, and each cell is one task. A task holds
its queries and compares them with its candidates in tiles of a bounded size, each pair of
tiles by one matrix product. The best scores that a query has in each task are then ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, ship_package, work_dir

TILE = 2048
#: Queries that a task holds at most, give or take their uneven dealing.
HELD_QUERIES = 32_768
#: Whole numbers up to here are exact in floating point.
EXACT_FLOAT = 2.0**53

Best = tuple[np.ndarray, np.ndarray, np.ndarray]


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> Best:
    """Each query's k highest scores, ties to the smaller vector id, in that order."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    begins = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else query
    rank = np.arange(len(query)) - np.repeat(begins, np.diff(np.append(begins, len(query))))
    keep = rank < k
    return query[keep], vec[keep], score[keep]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if bound < EXACT_FLOAT:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def tile_best(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> Best:
    """Best scores of one query tile in one candidate tile; a vector never finds itself."""
    score = products(q, c)
    own = q_ids[:, None] == c_ids[None, :]
    score[own] = np.iinfo(np.int64).min
    if score.shape[1] > k:
        # Scores equal to the k-th stay in, so that ties are decided by id.
        cut = np.partition(score, -k, axis=1)[:, -k]
        row, column = np.nonzero((score >= cut[:, None]) & ~own)
    else:
        row, column = np.nonzero(~own)
    return best(q_ids[row], c_ids[column], score[row, column], k)


def tiles(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Whether they ask, ids and values of up to ``size`` vectors of one width at a time; those
    of a batch that ask come first."""
    for batch in batches:
        length, asks = batch["vector"].value_lengths().to_numpy(False), batch["asks"].to_numpy(False)
        for asking, width in sorted({*zip(asks.tolist(), length.tolist())}, reverse=True):
            mine = batch.filter(pa.array((asks == asking) & (length == width)))
            ids = mine["vec_id"].to_numpy()
            values = mine["vector"].flatten().to_numpy().reshape(len(ids), width)
            for at in range(0, len(ids), size):
                yield asking, ids[at:at + size], values[at:at + size]


def finite(vector: str) -> Column:
    """Whether the array is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def dealt(vectors: DataFrame, rows: int, columns: int) -> DataFrame:
    """vec_id, vector and asks of queries and candidates, in a grid of partitions.

    A vector that ``asks`` visits every partition of one row as a query, and every vector visits
    those of one column as a candidate, so each query meets each candidate in one partition.
    Vectors are dealt out one by one, so partitions are alike however often a value repeats.
    """
    number = F.xxhash64("vec_id", "vector")
    row, column = F.pmod(number, F.lit(rows)), F.pmod(number, F.lit(columns))

    def visits(count: int, part: Callable[[Column], Column], asks: bool) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.struct(
            part(i).cast("int").alias("part"), F.lit(asks).alias("asks")))

    asked = visits(columns, lambda i: row * columns + i, True)
    found = visits(rows, lambda i: i * columns + column, False)
    return (vectors.select("vec_id", "vector", F.inline(
                F.when(F.col("asks"), F.concat(asked, found)).otherwise(found)))
            .repartitionById(rows * columns, "part").select("vec_id", "vector", "asks"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tile: int = TILE) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` nearest vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as doubles, and
    ``is_query`` picks the queries among them. The score is the exact inner product; ties go
    to the smaller id. A query is not compared with rows of its own id, and only with
    vectors as long as its own. Rows whose id or vector is null, or whose vector holds a null
    or is not finite, take no part. A query without candidates has no rows. Repeated rows
    count as one if they are wholly equal.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)
    usable = (vectors.where(F.col("vec_id").isNotNull() & finite("vector"))
              .select("vec_id", "vector", is_query.alias("asks")).distinct().checkpoint())
    columns = max(1, round(int(spark.conf.get("spark.sql.shuffle.partitions")) ** 0.5))
    rows = max(columns, -(-usable.where("asks").count() // HELD_QUERIES))
    cells = dealt(usable, rows, columns).sortWithinPartitions(F.desc("asks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: list[tuple[np.ndarray, np.ndarray]] = []
        found: dict[int, Best] = {}
        for asks, ids, values in tiles(batches, tile):
            if asks:
                asked.append((ids, values))
                continue
            for i, (q_ids, q) in enumerate(asked):
                if q.shape[1] == values.shape[1]:
                    new = tile_best(q_ids, q, ids, values, k)
                    found[i] = best(*map(np.concatenate, zip(found[i], new)), k) if i in found else new
        for i, (query, vec, score) in found.items():
            width = np.full(len(query), asked[i][1].shape[1])
            yield pa.RecordBatch.from_pydict({"query_id": query, "width": width, "vec_id": vec, "score": score})

    order = Window.partitionBy("query_id", "width").orderBy(F.desc("score"), "vec_id")
    # Tasks return short lists already, so these are sorted only once they are together.
    return (cells.mapInArrow(compare, "query_id long, width long, vec_id long, score long")
            .repartition("query_id", "width").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, in steps of 1/64 per component.

    Embeddings with a component that is null or not finite take no part.
    """
    # Rounding down gives whole numbers, which would hide what was not finite.
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.when(finite("embedding"), steps).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
