"""Tree of the openings that conversations share.

Conversations that start with the same turns share a path from the root, so their common
tokens need to be processed once. Conversations are dealt into shards of bounded size. A
shard indexes (position, turn) to the set of conversations that have it, as bits of an
integer. Going down the tree, a node's members and the postings of one of their next turns
are intersected; that gives a child, its size and the conversations that end there.

Nodes of different shards are the same if their turns are. Counts per node are summed over
the shards. What belongs to a subtree is summed without walking up the tree: every node lends
its value to its smallest conversation, whose shard adds it to all nodes above.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import ship_package, stored

ROOT = bytes(16)
LOCAL = ("shard long, at int, up int, last int, node binary, parent binary, depth long, "
         "first long, members long, words long, ends array<long>")


class Conversation(NamedTuple):
    conv_id: int
    turns: list[bytes]
    words: list[int]


def bits(members: int) -> Iterator[int]:
    """Positions of the bits that are set, lowest first."""
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def shard_tree(convs: list[Conversation]) -> pa.RecordBatch:
    """The nodes of one shard in depth-first order; ``convs`` ascend by id."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, conv in enumerate(convs):
        ending[len(conv.turns)] |= 1 << i
        for depth, turn in enumerate(conv.turns):
            postings[depth, turn] |= 1 << i
    rows = []
    todo = [((1 << len(convs)) - 1, 0, ROOT, None, -1)]
    while todo:
        members, depth, node, parent, up = todo.pop()
        first = convs[next(bits(members))]
        ended = members & ending[depth]
        at = len(rows)
        rows.append((convs[0].conv_id, at, up, at, node, parent, depth, first.conv_id,
                     members.bit_count(), first.words[depth - 1] if depth else 0,
                     [convs[i].conv_id for i in bits(ended)]))
        left = members ^ ended
        while left:
            turn = convs[next(bits(left))].turns[depth]
            child = members & postings[depth, turn]
            left &= ~child
            todo.append((child, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(),
                         node, at))
    columns = list(map(list, zip(*rows)))
    up, last = columns[2], columns[3]
    for at in range(len(rows) - 1, 0, -1):
        last[up[at]] = max(last[up[at]], last[at])
    types = [pa.int64(), *[pa.int32()] * 3, *[pa.binary()] * 2, *[pa.int64()] * 4, pa.list_(pa.int64())]
    names = [field.split()[0] for field in LOCAL.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def shard_trees(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut turns, in order of conversation and turn, into shards and yield each one's nodes."""
    convs: list[Conversation] = []
    size = 0
    for batch in batches:
        for conv_id, turn, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "key", "words"))):
            if not convs or convs[-1].conv_id != conv_id:
                if size >= shard_turns:
                    yield shard_tree(convs)
                    convs, size = [], 0
                convs.append(Conversation(conv_id, [], []))
                size += 1
            if turn is not None:
                convs[-1].turns.append(turn)
                convs[-1].words.append(words)
                size += 1
    if convs:
        yield shard_tree(convs)


def subtree_sums(nodes: pa.Table) -> pa.Table:
    """For the nodes of one shard: the smallest conversation of the parent, and this shard's
    part of the leaves and of the saved tokens below."""
    nodes = nodes.sort_by("at")
    last, up = (nodes[c].to_numpy() for c in ("last", "up"))
    conv_id, n_convs = (nodes[c].to_numpy() for c in ("conv_id", "n_convs"))
    lent = nodes["first"].to_numpy() == conv_id
    sums = [np.concatenate([[0], np.cumsum(lent * value)]) for value in
            (nodes["n_children"].to_numpy() == 0, (n_convs - 1) * nodes["words"].to_numpy())]
    parents = pa.array(conv_id[up], mask=up < 0)
    below = [pa.array((s[last + 1] - s[:-1]).astype(np.int64)) for s in sums]
    return pa.table([nodes["node"], parents, *below],
                    ["node", "parent_conv_id", "n_leaves", "saved_tokens"])


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas, from rows in order of node and id."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv_id)
            else:
                digest.update(b",%d" % conv_id)
        yield ended_nodes(done)
    if node is not None:
        yield ended_nodes([(node, digest.hexdigest())])


def ended_nodes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()),
                                       pa.array([x[1] for x in done], pa.string())],
                                      ["node", "ends_sha256"])


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None,
                      shard_turns: int = 16_384) -> DataFrame:
    """One row per node of the tree over all conversations of ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of ``turn``, null first;
    equal numbers are ordered by a hash of role and text, and repeated rows are turns of their
    own. A null role or text counts as empty; rows without a conv_id are left out. ``conv_ids``
    can name conversations without any turn. Without conversations there is no node. A shard
    is closed at the end of a conversation once it holds ``shard_turns`` turns.

    A node is named by its smallest conversation and its depth; ``parent_conv_id`` names its
    parent (null for the root). ``n_convs`` conversations start with its turns, ``n_children``
    and ``n_leaves`` count the nodes right below it and the childless ones of its subtree.
    ``saved_tokens`` adds up, over its subtree, the words of each node's last turn for every
    conversation but one. ``ends_sha256`` hashes the ascending ids of the conversations that
    end at the node, joined by commas. One conversation and the ids that end at one node are
    each read by one task, the latter as a stream.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("key"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.where("conv_id is not null").select(
            F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    local = stored(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "key")
                   .mapInArrow(partial(shard_trees, shard_turns=shard_turns), LOCAL), "conversation_tree")
    nodes = local.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"))
    children = (local.where("parent is not null").select("parent", "node").distinct()
                .groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")))
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children")
    placed = stored(local.drop("ends").join(nodes, "node"), "conversation_tree")
    below = placed.groupBy("shard").applyInArrow(
        subtree_sums, "node binary, parent_conv_id long, n_leaves long, saved_tokens long")
    ends = (local.select("node", F.explode("ends").alias("conv_id")).repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInArrow(hash_ends, "node binary, ends_sha256 string"))
    # Every shard that has a node carries the node's totals, so the greatest is the value.
    totals = placed.groupBy("node").agg(*(F.max(c).alias(c) for c in
                                          ("conv_id", "depth", "n_convs", "n_children")))
    sums = below.groupBy("node").agg(F.max("parent_conv_id").alias("parent_conv_id"),
                                     F.sum("n_leaves").alias("n_leaves"),
                                     F.sum("saved_tokens").alias("saved_tokens"))
    return totals.join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
