"""Find texts that share a hash key, and cluster those that a check confirms.

Similarity search turns each text into many keys such that similar texts share at least one.
Most keys occur once, so rows of (key, text) would be shuffled for nothing. Here each task
packs its keys into arrays per key range. A key that several of its texts share is settled
on the spot, and only one of them is sent on to meet the other tasks' keys. A key range
therefore gets at most one entry per task for a key, however many texts share it.

Clustering never lists all pairs of a key's texts. A text is first compared with the most
central text it meets, the one whose keys most others share. Those that stay apart are
compared with the most central text of each of their keys, and at last, under the keys whose
texts still lie in different clusters, with all texts of other clusters that a small sketch
does not rule out. No link between texts that share a key is lost, and texts that are
already in one cluster are not compared again.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.tables import discard, dropping_shuffles, stored
from gridhouse.operators.graph import edge_components

#: Keys that one task sorts together.
RANGE_KEYS = 1_000_000
PACKED = "range int, settled boolean, keys binary, places binary, owners binary"


def key_ranges(total_keys: int) -> int:
    return max(1, math.ceil(total_keys / RANGE_KEYS))


def pack_keys(keys: np.ndarray, owners: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Pack a task's keys (``uint64``) and their texts' ids (``int64``), a row per key range."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(first) - 1
    mixed = np.zeros(int(group[-1]) + 1 if len(group) else 0, bool)
    mixed[group[owners != owners[first][group]]] = True
    shared = mixed[group]
    rows: dict[str, list] = {"range": [], "settled": [], "keys": [], "places": [], "owners": []}

    def add(number: int, settled: bool, k: np.ndarray, o: np.ndarray) -> None:
        ids, places = np.unique(o, return_inverse=True)
        for name, value in zip(rows, (number, settled, k.tobytes(), places.astype(np.uint32).tobytes() if len(ids) > 65_536
                                      else places.astype(np.uint16).tobytes(), ids.tobytes())):
            rows[name].append(value)

    alone_keys, alone_owners = keys[first], owners[first]
    numbers = ((alone_keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(numbers)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(numbers)]):
        if stop > start:
            add(int(numbers[start]), False, alone_keys[start:stop], alone_owners[start:stop])
    settled_keys, settled_owners = keys[shared], owners[shared]
    for start in range(0, len(settled_keys), 65_536):
        # Settled keys need no meeting, so they go to any range.
        spot = slice(start, start + 65_536)
        add(int(settled_keys[start] % np.uint64(ranges)), True, settled_keys[spot], settled_owners[spot])
    return pa.RecordBatch.from_pydict(rows, schema=pa.schema([
        ("range", pa.int32()), ("settled", pa.bool_()), ("keys", pa.binary()), ("places", pa.binary()), ("owners", pa.binary())]))


def _meet(rows: pa.Table) -> pa.Table:
    """The keys of a range that several texts share, with those texts."""
    keys: dict[bool, list] = {True: [], False: []}
    owners: dict[bool, list] = {True: [], False: []}
    for row in rows.select(["settled", "keys", "places", "owners"]).to_pylist():
        k, ids = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["owners"], np.int64)
        keys[row["settled"]].append(k)
        owners[row["settled"]].append(ids[np.frombuffer(row["places"], np.uint32 if len(ids) > 65_536 else np.uint16)])
    found_keys, found_owners = keys[True], owners[True]
    if keys[False]:
        k, o = np.concatenate(keys[False]), np.concatenate(owners[False])
        order = np.argsort(k, kind="stable")
        k, o = k[order], o[order]
        again = np.zeros(len(k), bool)
        again[1:] = k[1:] == k[:-1]
        again[:-1] |= again[1:]
        found_keys, found_owners = [*found_keys, k[again]], [*found_owners, o[again]]
    return pa.table({"key": np.concatenate(found_keys).view(np.int64), "owner": np.concatenate(found_owners)})


def shared_keys(packed: DataFrame) -> DataFrame:
    """``key, owner`` for every key that at least two different texts have, each once."""
    return stored(packed.groupBy("range").applyInArrow(_meet, "key long, owner long").distinct(), "shared-keys")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by links from each text to the smallest one that they reach."""
    for batch in batches:
        ids, ends = np.unique(np.concatenate([np.asarray(batch["a"]), np.asarray(batch["b"])]), return_inverse=True)
        one, other = ends[: batch.num_rows], ends[batch.num_rows :]
        lowest = np.arange(len(ids))
        while (lowest[one] != lowest[other]).any():
            low = np.minimum(lowest[one], lowest[other])
            for end in (lowest[one], lowest[other], one, other):
                np.minimum.at(lowest, end, low)
            lowest = lowest[lowest]
        yield pa.RecordBatch.from_arrays([pa.array(ids[lowest]), pa.array(ids)], ["a", "b"])


def _components(links: DataFrame) -> DataFrame:
    """``id, component`` of links ``a, b``, shortened in every task before the tasks' links meet."""
    return edge_components(links.select("a", "b").mapInArrow(_stars, "a long, b long"), "a", "b")


def _joined_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component`` once ``links`` (``a, b``) are added to the links that gave ``components``.

    Only the components themselves are linked anew, which takes far fewer steps than all texts.
    """
    named = lambda end: components.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
    ends = links.join(named("a"), "a", "left").join(named("b"), "b", "left").select(
        "a", "b", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b"))
    ends = stored(ends, "joined-components")
    merged = _components(ends.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))).select(F.col("id").alias("component"), F.col("component").alias("lowest"))
    texts = components.unionByName(ends.select(F.col("a").alias("id"), F.col("of_a").alias("component"))).unionByName(
        ends.select(F.col("b").alias("id"), F.col("of_b").alias("component"))).distinct()
    out = stored(texts.join(merged, "component", "left").select("id", F.coalesce("lowest", "component").alias("component")), "components")
    discard(ends)
    return out


def _telling_keys(members: DataFrame) -> DataFrame:
    """``key, owner, weight``: one key of all that the same texts share.

    Similar texts share many keys, most of which say the same. ``weight`` is the number of
    texts under all the keys that the row stands for.
    """
    h = F.xxhash64("owner")
    # Sums of halves cannot overflow.
    texts = {"n": F.count(F.lit(1)), "low": F.min("owner"), "high": F.max("owner"),
             "left": F.sum(F.shiftright(h, 32)), "right": F.sum(h.bitwiseAND(F.lit(2**32 - 1)))}
    sets = members.groupBy("key").agg(*[x.alias(name) for name, x in texts.items()])
    telling = sets.groupBy(*texts).agg(F.min("key").alias("key"), (F.col("n") * F.count(F.lit(1))).alias("weight"))
    return stored(members.join(telling.select("key", "weight"), "key"), "telling-keys")


def _key_heads(members: DataFrame) -> DataFrame:
    """``key, owner, head``: the texts of every telling key with the most central of them.

    That is the text whose keys most others share, the likeliest original of a group of
    copies. Each step is stored, so that only one step's shuffle files exist at a time.
    """
    telling = _telling_keys(members)
    weights = stored(telling.groupBy("owner").agg((-F.sum("weight")).alias("weight")), "text-weights")
    telling_owners = telling.select("key", "owner")
    heads = stored(telling_owners.join(weights, "owner").groupBy("key").agg(F.min(F.struct("weight", "owner")).alias("head")), "heads")
    met = stored(telling_owners.join(heads, "key").select("key", "owner", "head"), "key-heads")
    discard(telling, weights, heads)
    return met


def cluster(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], sketches: DataFrame | None = None,
            may_link: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Components of the texts under shared keys, as ``id, component``.

    ``members`` holds ``key, owner``. ``confirm`` takes distinct pairs ``a, b`` and returns
    those that are truly linked. Texts without a link do not appear. ``sketches`` holds
    ``owner, sketch``; ``may_link`` names two sketch columns and is false only for pairs that
    cannot be linked, which are then never listed. The result is stored and can be discarded.
    """
    # Finding components takes many small jobs, whose shuffles would add up.
    with dropping_shuffles(members.sparkSession):
        return _cluster(members, confirm, sketches, may_link)


def _cluster(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], sketches: DataFrame | None,
             may_link: Callable[[str, str], Column] | None) -> DataFrame:
    met = _key_heads(members)
    ordered = lambda df: df.select(F.least("owner", "other").alias("a"), F.greatest("owner", "other").alias("b")).distinct()
    first = met.groupBy("owner").agg(F.min("head").alias("head")).select("owner", F.col("head.owner").alias("other"))
    tried = [stored(ordered(first.where("owner <> other")), "pairs")]
    links = stored(confirm(tried[0]), "links")
    clusters = stored(_components(links), "components")
    discard(links)
    for last in (False, True):
        label = met.join(clusters, met["owner"] == clusters["id"], "left").select(
            "key", "owner", F.col("head.owner").alias("head"), F.coalesce("component", "owner").alias("own"))
        split = label.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low <> high")
        label = stored(label.join(split.select("key"), "key"), "open-keys")
        head_labels = label.where("owner = head").select("key", F.col("own").alias("head_own"))
        apart = label.join(head_labels, "key").where("own <> head_own")
        if last:
            others = label
            if sketches is not None:
                apart = apart.join(sketches, "owner")
                others = others.join(sketches.withColumnRenamed("sketch", "other_sketch"), "owner")
            others = others.select("key", F.col("owner").alias("other"), F.col("own").alias("other_own"),
                                   *(["other_sketch"] if sketches is not None else []))
            open_pair = F.expr("own <> other_own and (owner < other or other_own = head_own)")
            if may_link is not None:
                open_pair &= may_link("sketch", "other_sketch")
            left, right = apart.alias("l"), others.alias("r")
            pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & open_pair).select("owner", "other")
        else:
            pairs = apart.select("owner", F.col("head").alias("other"))
        fresh = stored(ordered(pairs).join(functools.reduce(DataFrame.unionByName, tried), ["a", "b"], "left_anti"), "pairs")
        tried.append(fresh)
        links = stored(confirm(fresh), "links")
        if not links.isEmpty():
            before, clusters = clusters, _joined_components(clusters, links)
            discard(before)
        discard(label, links)
    discard(met, *tried)
    return clusters
