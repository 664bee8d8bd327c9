"""Exact join of documents whose sets of word n-grams overlap enough.

All n-grams are put in one order, by hash, and the order is cut into fragments. Each fragment
sees only its own slice of every set, counts what the slices have in common, and the counts
are summed. This is done twice:

* per document: how many of its n-grams any other set holds. Most documents share too few to
  be linked with anything, and are done.
* per pair of the documents that are left: how many n-grams the two share.

Which pairs to count follows from a bound: linked sets share one of their rarest n-grams, the
rarer the closer their sizes are. Groups of copies can be large, so each document is first
compared with the most typical one that it meets. Only documents that end up in different
groups although they meet are then compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.flat_text import mix, slices
from quarry.llm.near_duplicates import shingle_sets
from quarry.sources.tables import read_table, ship_package, stored

#: N-grams that one task counts, and the slices of a set that pairs are compared by.
FRAGMENT_GRAMS, SLICES = 4_000_000, 8
#: Sizes within one level differ by at most this factor.
LEVEL = 1.05


def set_hash(grams: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """A hash of each set of n-grams; 0 for an empty one."""
    total = np.zeros(len(counts), np.uint64)
    full = counts > 0
    if full.any():
        total[full] = np.add.reduceat(mix(grams + np.uint64(seed)), (np.cumsum(counts) - counts)[full])
    return total.view(np.int64)


def set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and two hashes of each document's set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                grams, counts = shingle_sets(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part.first:part.first + len(counts)], pa.array(counts),
                     *(pa.array(set_hash(grams, counts, seed)) for seed in (0, 1))],
                    ["doc_id", "n_shingles", "set_1", "set_2"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, set_1 long, set_2 long")


def shared_grams(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """(set_1, shared): how many n-grams of each set another set holds too.

    N-grams that several sets of one batch hold are counted there and sent on once, so a very
    common one stays small. Counts go back to their batch as lists. Within a fragment, 32 bits tell n-grams apart; two that are mixed
    up count as shared, which keeps a document longer but never loses one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same rows get the same numbers if a lost task runs again.
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch["text"]):
                number += 1
                grams, counts = shingle_sets(part, size)
                owner = set_hash(grams, counts, 0)
                first = np.zeros(len(counts), bool)
                first[np.unique(owner, return_index=True)[1]] = True
                kept = np.repeat(first & (counts > 0), counts)
                grams, owner = grams[kept], np.repeat(owner, counts)[kept]
                if len(grams) == 0:
                    continue
                order = np.argsort(grams, kind="stable")
                repeats = np.diff(grams[order], prepend=grams[order[0]] + np.uint64(1)) == 0
                common = np.empty(len(grams), bool)
                common[order] = repeats | np.append(repeats[1:], False)
                once = np.zeros(len(grams), bool)
                once[order] = ~repeats
                fragment = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                fragment, owner, common, once = (x[order] for x in (fragment, owner, common, once))
                grams = grams[order].astype(np.uint32).view(np.int32)
                rows = np.flatnonzero(np.diff(fragment, prepend=-1))
                runs = np.flatnonzero(np.diff(fragment, prepend=-1) | (owner != np.roll(owner, 1)))
                alone = ~common

                def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))

                def upto(chosen: np.ndarray) -> np.ndarray:
                    return np.append(0, np.cumsum(np.add.reduceat(chosen.astype(np.int64), rows)))

                starts = np.append(np.searchsorted(runs, rows), len(runs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), number)), pa.array(fragment[rows].astype(np.int32)),
                     lists(owner[runs], starts),
                     *(lists(np.add.reduceat(x, runs, dtype=np.int32), starts) for x in (alone, common)),
                     lists(grams[alone], upto(alone)), lists(grams[common & once], upto(common & once))],
                    ["batch", "fragment", "sets", "n_alone", "n_common", "alone", "common"])

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets, n_alone, n_common, alone, common = (
            np.concatenate([x.flatten().to_numpy() for x in rows[c].chunks] or [np.empty(0, np.int64)])
            for c in ("sets", "n_alone", "n_common", "alone", "common"))
        owner = np.repeat(np.arange(len(sets)), n_alone)
        order = np.argsort(alone, kind="stable")
        alone, holder = alone[order], sets[owner[order]]
        runs = np.flatnonzero(np.diff(alone, prepend=alone[0] - 1 if len(alone) else 0))
        total = n_common.astype(np.int64)
        if len(runs):
            shared = np.minimum.reduceat(holder, runs) != np.maximum.reduceat(holder, runs)
            shared |= np.isin(alone[runs], common)
            held = np.repeat(shared, np.diff(runs, append=len(alone)))
            total += np.bincount(owner[order][held], minlength=len(sets))
        upto = np.append(0, np.cumsum(total > 0))[np.append(0, np.cumsum(pc.list_value_length(rows["sets"])))]
        return pa.table([rows["batch"], *(pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(x[total > 0]))
                                          for x in (sets, total))], ["batch", "sets", "shared"])

    def add_up(rows: pa.Table) -> pa.Table:
        sets, shared = (np.concatenate([x.flatten().to_numpy() for x in rows[c].chunks]) for c in ("sets", "shared"))
        sets, where = np.unique(sets, return_inverse=True)
        return pa.table([pa.array(sets), pa.array(np.bincount(where, shared, len(sets)).astype(np.int64))],
                        ["set_1", "shared"])

    parts = docs.select("text").mapInArrow(
        cut, "batch long, fragment int, sets array<long>, n_alone array<int>, n_common array<int>, "
             "alone array<int>, common array<int>")
    # Copies of a set in several batches all get the same count.
    return (parts.groupBy("fragment").applyInArrow(count, "batch long, sets array<long>, shared array<long>")
            .groupBy("batch").applyInArrow(add_up, "set_1 long, shared long")
            .groupBy("set_1").agg(F.max("shared").alias("shared")))


def set_slices(docs: DataFrame, size: int) -> DataFrame:
    """(member, set_1, n, slice, grams): each set's n-grams, cut by the order of all n-grams."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                grams, counts = shingle_sets(part, size)
                ids = batch["doc_id"][part.first:part.first + len(counts)].to_numpy(False)
                key = np.repeat(np.arange(len(counts)), counts) * SLICES + (
                    grams >> np.uint64(32)).astype(np.int64) * SLICES // 2**32
                begin = np.flatnonzero(np.diff(key, prepend=-1))
                text = key[begin] // SLICES
                owner = set_hash(grams, counts, 0)[text]
                upto = pa.array(np.append(begin, len(key)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(owner), pa.array(counts[text]),
                     pa.array((key[begin] % SLICES).astype(np.int32)),
                     pa.ListArray.from_arrays(upto, pa.array(grams.view(np.int64)))],
                    ["member", "set_1", "n", "slice", "grams"])

    return docs.mapInArrow(cut, "member long, set_1 long, n long, slice int, grams array<long>")


def linked_pairs(pairs: DataFrame, sliced: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose common n-grams, summed over slices, make up ``percent`` of
    their union."""
    left, right = (sliced.select(F.col("member").alias(x), "slice", F.col("n").alias(f"n_{x}"),
                                 F.col("grams").alias(f"grams_{x}")) for x in "ab")
    common = F.sum(F.size(F.array_intersect("grams_a", "grams_b")))
    return (pairs.join(left, "a").join(right, ["b", "slice"]).groupBy("a", "b", "n_a", "n_b")
            .agg(common.alias("common"))
            .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
            .select("a", "b"))


def level(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / float(np.log(LEVEL))).cast("int")


def meetings(sliced: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Hosts and guests (shingle, level, member, n, reach, typical) so that of any two linked
    sets the larger is guest where the smaller is host.

    ``reach`` is the greatest size that a set can have which shares this n-gram and none that
    is rarer: n-grams before it are missing there. Hosts look for larger sets, guests for
    smaller ones, level by level.
    """
    grams = sliced.select("member", "n", F.explode("grams").alias("shingle"))
    uses = grams.groupBy("shingle").agg(F.count("*").alias("uses"))
    own = Window.partitionBy("member")
    place = F.row_number().over(own.orderBy("uses", "shingle"))
    reach = F.floor((F.col("n") - F.col("place") + 1) * (100 + percent) / percent) - F.col("n")
    rare = stored(grams.join(uses, "shingle").withColumns({"place": place, "typical": F.avg("uses").over(own)})
                  .withColumn("reach", reach)
                  .where((F.col("uses") > 1) & (100 * F.col("reach") >= percent * F.col("n")))
                  .select("shingle", "member", "n", "reach", "typical"), "set_join")
    smallest = F.greatest(F.ceil(percent * F.col("n") / 100), F.lit(1))
    levels = F.sequence(level(smallest), level(F.least("n", "reach")))
    hosts = rare.where("reach >= n").withColumn("level", level(F.col("n")))
    return hosts, rare.withColumn("level", F.explode(levels))


def across_parts(hosts: DataFrame, guests: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that meet but are in different parts.

    Where one part is much larger than the others, its members don't meet each other.
    """
    key = ["shingle", "level"]
    member_part = F.coalesce("component", "member")
    guests = guests.join(parts, F.col("member") == F.col("node"), "left").withColumn("part", member_part)
    sizes = guests.groupBy(*key, "part").agg(F.count("*").alias("members"))
    mixed = (sizes.groupBy(*key).agg(F.count("*").alias("parts"), F.max(F.struct("members", "part")).alias("most"))
             .where("parts > 1").select(*key, F.col("most.part").alias("largest")))
    guests = stored(guests.join(mixed, key).select(*key, "largest", "member", "n", "reach", "part"), "set_join")
    hosts = hosts.join(parts, F.col("member") == F.col("node"), "left").select(
        *key, F.col("member").alias("host"), F.col("n").alias("host_n"), F.col("reach").alias("host_reach"),
        member_part.alias("host_part"))
    fits = ((F.col("host_n") <= F.col("n")) & (F.col("host_reach") >= F.col("n"))
            & (F.col("reach") >= F.col("host_n")) & (F.col("part") != F.col("host_part"))
            & (100 * F.col("host_n") >= percent * F.col("n")))
    outside = guests.where("part <> largest").join(hosts, key)
    inside = guests.where("part = largest").join(
        hosts.join(mixed, key).where("host_part <> largest").drop("largest"), key)
    return outside.unionByName(inside).where(fits).select(
        F.least("member", "host").alias("a"), F.greatest("member", "host").alias("b")).distinct()


def join_similar_sets(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs``.

    Two documents are linked if their sets of ``size``-word n-grams share at least ``percent``
    of their union, without regard to the case of A-Z. A text of fewer words has its whole
    word sequence as one n-gram. ``component_id`` is the smallest id that links reach, the
    document's own if none do. No link is lost, but links inside a group are not listed.
    Documents without words, null texts included, are linked with nothing. A row without an id
    has no component. If rows share an id, one of their texts is compared with other texts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = stored(set_sizes(docs, size), "set_join")
    same = ["n_shingles", "set_1", "set_2"]
    classes = stored(sizes.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min("doc_id").alias("member")), "set_join")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    shared = shared_grams(docs, size, 1 + total // FRAGMENT_GRAMS)
    close = (classes.join(shared, "set_1").where(100 * F.col("shared") >= percent * F.col("n_shingles"))
             .groupBy("member").agg(F.min("set_1").alias("set_1")))
    sliced = stored(set_slices(docs.join(close, F.col("doc_id") == F.col("member"), "left_semi"), size)
                    .join(close, ["member", "set_1"], "left_semi").drop("set_1"), "set_join")

    hosts, guests = meetings(sliced, percent)
    centres = hosts.groupBy("shingle", "level").agg(F.max(F.struct("typical", "member")).alias("centre"))
    first = stored(guests.join(centres, ["shingle", "level"]).groupBy("member")
                   .agg(F.max("centre")["member"].alias("centre")).where("member <> centre")
                   .select(F.least("member", "centre").alias("a"), F.greatest("member", "centre").alias("b"))
                   .distinct(), "set_join")
    links = stored(linked_pairs(first, sliced, percent), "set_join")
    parts = connected_components(links)
    rest = across_parts(hosts, guests, parts, percent).join(first, ["a", "b"], "left_anti")
    found = connected_components(links.union(linked_pairs(rest, sliced, percent)))
    reached = classes.join(found, F.col("member") == F.col("node"), "left").select(
        *same, F.coalesce("component", "member").alias("component"))
    return sizes.join(reached, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def run_set_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word n-grams."""
    return join_similar_sets(read_table(spark, tables_dir, "documents"))
