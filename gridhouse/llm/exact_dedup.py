"""Exact deduplication against an index of everything seen before.

The history's distinct SHA-256 digests are spread over shards. Each shard gets a minimal
perfect hash whose slots hold the full digest, the locator of the text that stays (its
largest document id) and the number of copies. A new batch is grouped by digest first, so a
text with any number of copies costs one probe, and a probe counts only when the slot's 32
bytes equal its own. Digests that the index does not hold form groups of their own.

Only digests and ids are shuffled, never texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm import perfect_hash
from gridhouse.llm.text import text_bytes
from gridhouse.session import new_scratch_dir

#: Digests in an index shard, about 5 MB of slots.
SHARD_DIGESTS = 100_000

_GROUPS = "shard long, digest binary, keep_id long, group_size long"
_INDEX = "shard long, levels array<binary>, digests binary, keep_ids binary, sizes binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each whole text; a NULL text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(text_bytes(), 256)).alias("digest"))


def _groups(digests: DataFrame, shards: int) -> DataFrame:
    """One row per distinct digest, combined before the shuffle."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), "digest", "keep_id", "group_size")


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _keys(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :8]).view(np.uint64).ravel()


def _index_shard(rows: pa.Table) -> pa.Table:
    digests = _digest_array(rows["digest"])
    levels = perfect_hash.build(_keys(digests))
    order = np.argsort(perfect_hash.slots(levels, _keys(digests)))
    return pa.table({
        "shard": pa.array([rows["shard"][0].as_py()], pa.int64()),
        "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary())),
        "digests": [digests[order].tobytes()],
        "keep_ids": [rows["keep_id"].to_numpy()[order].astype(np.int64).tobytes()],
        "sizes": [rows["group_size"].to_numpy()[order].astype(np.int64).tobytes()],
    })


def build_index(digests: DataFrame, shards: int) -> DataFrame:
    """The index of ``doc_id, digest`` rows: one row per non-empty shard."""
    known = _groups(digests.where(F.col("doc_id").isNotNull()), shards)
    return known.groupBy("shard").applyInArrow(_index_shard, _INDEX)


def _merge_shard(new: pa.Table, index: pa.Table) -> pa.Table:
    """The shard's groups after the new ones have probed the slots."""
    fresh = _digest_array(new["digest"])
    fresh_ids = new["keep_id"].to_numpy().astype(np.int64)
    fresh_sizes = new["group_size"].to_numpy().astype(np.int64)
    shard = (new if new.num_rows else index)["shard"][0].as_py()
    if index.num_rows:
        row = index.to_pylist()[0]
        digests = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
        ids, sizes = (np.frombuffer(row[x], np.int64).copy() for x in ("keep_ids", "sizes"))
        found = perfect_hash.slots([np.frombuffer(x, np.uint8) for x in row["levels"]], _keys(fresh))
        same = (found >= 0) & (digests[found] == fresh).all(axis=1)
        ids[found[same]] = np.maximum(ids[found[same]], fresh_ids[same])
        sizes[found[same]] += fresh_sizes[same]
        digests = np.concatenate([digests, fresh[~same]])
        ids, sizes = np.concatenate([ids, fresh_ids[~same]]), np.concatenate([sizes, fresh_sizes[~same]])
    else:
        digests, ids, sizes = fresh, fresh_ids, fresh_sizes
    return pa.table({"shard": np.full(len(ids), shard), "digest": pa.array([x.tobytes() for x in digests], pa.binary()),
                     "keep_id": ids, "group_size": sizes})


def merge_batch(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``digest, keep_id, group_size`` of every text in the index or in the new batch."""
    new = _groups(digests.where(F.col("doc_id").isNotNull()), shards).groupBy("shard")
    return new.cogroup(index.groupBy("shard")).applyInArrow(_merge_shard, _GROUPS).drop("shard")


def deduplicate(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Deduplicate a batch of documents together with the history it arrives on.

    Both hold ``doc_id`` and ``text``; other columns are ignored. Returns a row for every
    document of either: ``doc_id``, ``keep_id`` (the largest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat an id with its text are
    kept or dropped together. A row without an id takes no part: its ``keep_id`` is NULL,
    its group size 1, and it is kept. An empty table gives no rows.
    """
    spark = batch.sparkSession
    path = new_scratch_dir(spark, "text-digests")
    text_digests(history).withColumn("old", F.lit(True)).unionByName(
        text_digests(batch).withColumn("old", F.lit(False))).write.parquet(path)
    seen = spark.read.parquet(path)
    shards = max(1, math.ceil(seen.count() / SHARD_DIGESTS))
    index = build_index(seen.where("old"), shards)
    groups = merge_batch(seen.where("not old"), index, shards)
    repeated = groups.where("group_size > 1")
    joined = seen.join(repeated, "digest", "left")
    keep = F.when(F.col("doc_id").isNotNull(), F.coalesce("keep_id", "doc_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"),
        F.when(F.col("doc_id").isNull(), F.lit(1)).otherwise(F.coalesce("group_size", F.lit(1))).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def documents_in_two_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate ``documents``: the lower half of the id range is the history, the rest a new batch."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    return deduplicate(docs.where(old), docs.where(~old))


#: The same result from plain grouping, for tests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
