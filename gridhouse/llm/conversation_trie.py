"""A trie of conversation prefixes: how many conversations share each beginning.

A node is a distinct sequence of first turns. A prefix's digest is the XOR of hashes of its
turns with their places, so it can be carried on from one task to the next, and a
conversation of any length is spread over as many tasks as its turns need.

Turns are dealt into chunks of bounded size, in order. A chunk's distinct prefix digests get
the slots of a minimal perfect hash, which index flat arrays; a slot also holds its digest,
so that a parent's slot can be checked. Each conversation is counted at its deepest node in
the chunk, and counts are added up through the parents' slots, deepest nodes first. Nodes of
several chunks are then added up by digest: what Spark shuffles is one row per chunk and
node, however many conversations share it.

Subtrees are never gathered. A conversation owns the nodes in which it has the smallest id.
The turns before the first one it owns are those it shares with smaller ids, and a node's
savings are the sum of these stretches over its conversations, counted from the node on.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm import perfect_hash
from gridhouse.llm.tables import stored
from gridhouse.llm.text import mix

#: Turns in a chunk, about 10 MB.
CHUNK = 100_000
#: Conversation ids are written down in blocks of 2**9 possible ids.
BLOCK_BITS = 9

_COUNTED = "conv_id long, digest binary, length long, chunk int, place long"
_NODES = ("a long, b long, parent_a long, parent_b long, depth long, above long, n long, conv_id long, "
          "shared long, leaves long, own_shared long")


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, length`` of turns: a hash of role and text, and the text's code points.

    A NULL role or text counts as empty. Turns without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("digest"), F.length(text).cast("long").alias("length"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation within a sorted task."""
    chunk, last, before = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.r_[starts, len(ids)])) + 1
        if ids[0] == last:
            place[: starts[1] if len(starts) > 1 else len(ids)] += before
        last, before = ids[-1], int(place[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ids), chunk, np.int32)), pa.array(place)],
                                         ["conv_id", "digest", "length", "chunk", "place"])


def numbered(digests: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1 by ``turn``, NULL first, ties by digest.

    Returns ``conv_id, digest, length, chunk, place``. Turns are sorted over tasks of even
    size, so a conversation may span several of them.
    """
    rows = digests.select("conv_id", "turn", "digest", "length").withColumn("row", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "digest", "row"]
    tasks = max(int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(digests.count() / CHUNK))
    ranged = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    counted = stored(ranged.select("conv_id", "digest", "length").mapInArrow(_count, _COUNTED), "numbered-turns")
    # One row per task: where a task goes on with the conversation that ended the one before.
    edges = counted.groupBy("chunk").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place")).alias("last"))
    going_on, last, before = [], None, 0
    for edge in edges.orderBy("chunk").collect():
        before = before if edge["first"] == last else 0
        if before:
            going_on.append((edge["chunk"], edge["first"], before))
        last, before = edge["last"]["conv_id"], edge["last"]["place"] + (before if edge["last"]["conv_id"] == edge["first"] else 0)
    if not going_on:
        return counted
    more = F.broadcast(digests.sparkSession.createDataFrame(going_on, "chunk int, conv_id long, before long"))
    return counted.join(more, ["chunk", "conv_id"], "left").select(
        "conv_id", "digest", "length", "chunk", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"))


def _carried(turns: DataFrame) -> dict[int, tuple[int, int, int]]:
    """For each chunk that begins within a conversation: digest and length of what came before."""
    begins = turns.groupBy("chunk").agg(F.min_by(F.struct("conv_id", "place"), F.struct("conv_id", "place")).alias("begin"))
    inside = stored(begins.where("begin.place > 1").select(F.col("begin.conv_id").alias("conv_id")).distinct(), "spanning-conversations")
    totals = turns.join(inside, "conv_id", "left_semi").groupBy("conv_id", "chunk").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("length").alias("length"))
    found, last, state = {}, None, (0, 0, 0)
    # At most two rows per chunk.
    for r in totals.orderBy("conv_id", "chunk").collect():
        if r["conv_id"] == last:
            found[r["chunk"]] = state
        else:
            last, state = r["conv_id"], (0, 0, 0)
        state = (state[0] ^ r["a"], state[1] ^ r["b"], state[2] + r["length"])
    return found


def slot_keys(a: np.ndarray, b: np.ndarray, salt: int) -> np.ndarray:
    return mix(a.view(np.uint64) + np.uint64(salt)) ^ b.view(np.uint64)


def node_table(a: np.ndarray, b: np.ndarray) -> tuple[list[np.ndarray], int, np.ndarray, np.ndarray]:
    """Levels of a perfect hash, its salt, each row's slot, and a row for each slot.

    Different digests with one key would share a slot; another salt keeps them apart.
    """
    for salt in range(64):
        keys, first, of = np.unique(slot_keys(a, b, salt), return_index=True, return_inverse=True)
        if (a[first][of] == a).all() and (b[first][of] == b).all():
            break
    levels = perfect_hash.build(keys)
    slots = perfect_hash.slots(levels, keys)
    row = np.empty(len(keys), np.int64)
    row[slots] = first
    return levels, salt, slots[of], row


def _chunk_nodes(carried: dict[int, tuple[int, int, int]]):
    """The nodes of a chunk's turns, with what its conversations add up to in them."""
    def build(key: tuple, turns: pa.Table) -> pa.Table:
        turns = turns.sort_by([("conv_id", "ascending"), ("place", "ascending")])
        ids, place, length, shared, leaf = (turns[c].to_numpy() for c in ("conv_id", "place", "length", "shared", "leaf"))
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        sizes = np.diff(np.r_[starts, len(ids)])
        before = carried.get(key[0].as_py(), (0, 0, 0))

        def up_to(values: np.ndarray, add: np.ufunc, undo: np.ufunc, start: int) -> np.ndarray:
            """Totals over each conversation's turns so far."""
            total = add.accumulate(values)
            own = undo(total, np.repeat(np.r_[0, total[starts[1:] - 1]], sizes))
            own[: sizes[0]] = add(own[: sizes[0]], start)
            return own

        a, b = (up_to(turns[c].to_numpy(), np.bitwise_xor, np.bitwise_xor, before[i]) for i, c in enumerate("ab"))
        above = up_to(length, np.add, np.subtract, before[2]) - length
        parent_a, parent_b = a ^ turns["a"].to_numpy(), b ^ turns["b"].to_numpy()

        levels, salt, slots, row = node_table(a, b)
        depth = place[row] - 1
        found = perfect_hash.slots(levels, slot_keys(parent_a, parent_b, salt))
        held = (found >= 0) & (a[row[found]] == parent_a) & (b[row[found]] == parent_b) & (place > 1)
        parents = np.where(held, found, -1)

        # Count at the deepest turn; take back above the first one, which another chunk counts.
        ends, tops = slots[starts + sizes - 1], parents[starts]
        sums = np.zeros((len(row), 3), np.int64)
        values = np.stack([np.ones(len(starts), np.int64), shared[starts], leaf[starts]], axis=1)
        np.add.at(sums, ends, values)
        np.subtract.at(sums, tops[tops >= 0], values[tops >= 0])
        smallest = np.full(len(row), len(starts))
        np.minimum.at(smallest, ends, np.arange(len(starts)))
        up = parents[row]
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            level = level[up[level] >= 0]
            np.add.at(sums, up[level], sums[level])
            np.minimum.at(smallest, up[level], smallest[level])
        first = starts[smallest]
        return pa.table({
            "a": a[row], "b": b[row], "parent_a": parent_a[row], "parent_b": parent_b[row], "depth": depth, "above": above[row],
            "n": sums[:, 0], "conv_id": ids[first], "shared": sums[:, 1], "leaves": sums[:, 2], "own_shared": shared[first]})
    return build


def _whole_nodes(turns: DataFrame, carried: dict, *totals: Column) -> DataFrame:
    parts = turns.groupBy("chunk").applyInArrow(_chunk_nodes(carried), _NODES)
    return parts.groupBy("a", "b").agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), *totals)


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id lists, which arrive in order."""
    node, running = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
            if key == node:
                running.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["a", "b", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, running.hexdigest())], ["a", "b", "ends_sha256"])


def _ends(conversations: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end in each node."""
    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = conversations.groupBy("a", "b", block).agg(ids.alias("ids"))
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks, "a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids").mapInArrow(
        _hash_blocks, "a long, b long, ends_sha256 string")


def prefix_nodes(digests: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, from :func:`turn_digests`.

    ``conversations`` may name further ``conv_id`` that have no turns. Turns are ordered by
    ``turn``, NULL first; those that repeat a number follow each other by digest, and repeated
    rows count as further turns. No conversations at all give no rows.

    Returns a row per node: ``conv_id`` (the smallest of the conversations that begin so),
    ``depth``, ``parent_conv_id`` (NULL at the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (code points that need no second copy in the node's
    subtree) and ``ends_sha256`` (of the sorted ids of the conversations that end there).
    """
    own = digests.select("conv_id")
    ids = (own if conversations is None else own.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))).distinct()
    # The root is everyone's first turn. It sorts before all others, whose numbers are wrapped.
    root = ids.select("conv_id", F.lit(None).cast(f"struct<turn:{dict(digests.dtypes)['turn']}>").alias("turn"),
                      F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("length"))
    every = root.unionByName(digests.select("conv_id", F.struct("turn").alias("turn"), "digest", "length"))
    hashed = lambda *c: F.when(F.col("digest").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(*c))
    turns = numbered(every).select("conv_id", "chunk", "place", "length", hashed("place", "digest").alias("a"), hashed("digest", "place").alias("b"))
    carried = _carried(turns)
    zero = F.lit(0).cast("long")
    same = lambda c: F.any_value(c).alias(c)
    nodes = stored(_whole_nodes(turns.withColumns({"shared": zero, "leaf": zero}), carried,
                                *map(same, ("depth", "parent_a", "parent_b", "above"))), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "trie-nodes")

    owned = nodes.groupBy("conv_id").agg(F.min("above").alias("above"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    whole = turns.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("length").alias("length"))
    known = stored(whole.join(owned, "conv_id", "left").select(
        "conv_id", "a", "b", F.coalesce("above", "length").alias("shared"), F.coalesce("leaf", zero).alias("leaf")), "trie-conversations")
    below = _whole_nodes(turns.join(known.select("conv_id", "shared", "leaf"), "conv_id"), carried, F.sum("shared").alias("shared"),
                         F.sum("leaves").alias("n_leaves"), F.min_by("own_shared", "conv_id").alias("own_shared")).drop("n_convs", "conv_id")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"))
    found = nodes.join(below, ["a", "b"]).join(_ends(known), ["a", "b"], "left")
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("above")
    return found.join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
