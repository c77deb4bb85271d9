"""Drop lines that many documents repeat.

Every distinct long line is hashed to 128 bits. Lines found in enough documents enter a
sharded index: a minimal perfect hash over their first 64 bits, and arrays that hold each
line's other 64 bits as a fingerprint, its document count and the last document with it.

Lines are not joined with documents. Documents are dealt into chunks, each chunk asks once
for each distinct line it has, and the answers return to the chunk, where the texts are cut.
A line that every document repeats thus costs one probe per chunk, not one per document.
Chunks are sized by their text, so a task's memory does not depend on how long documents are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridhouse.llm import perfect_hash
from gridhouse.llm.text import slices, text_bytes
from gridhouse.session import new_scratch_dir

SPACE = b" \t\n\x0b\x0c\r"
#: Most documents and bytes of text in a chunk, on average, and lines in an index shard.
CHUNK_DOCUMENTS = 2_000
CHUNK_BYTES = 4_000_000
SHARD_LINES = 40_000


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The 16-byte hash of a line's key, or None for a key under ``min_chars`` code points."""
    if len(line) < min_chars:
        return None
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxh3_128_digest(key)


def _long_lines(min_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, found = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                here = {h for line in text.split(b"\n") if (h := line_hash(line, min_chars))}
                ids += [doc] * len(here)
                found += here
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                ["doc_id", "hash", "print"])
    return emit


def _index_shard(rows: pa.Table) -> pa.Table:
    keys = rows["hash"].to_numpy().view(np.uint64)
    levels = perfect_hash.build(keys)
    order = np.argsort(perfect_hash.slots(levels, keys))
    packed = {name: [rows[name].to_numpy()[order].tobytes()] for name in ("print", "n_docs", "last_id")}
    return pa.table({"shard": pa.array([rows["shard"][0].as_py()], pa.int64()),
                     "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary()))} | packed)


def build_index(lines: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """Index the lines that at least ``min_docs`` documents hold, from ``doc_id, hash, print`` rows."""
    common = (lines.groupBy("hash", "print")
              .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_id"))
              .where(F.col("n_docs") >= min_docs)
              .withColumn("shard", F.pmod("hash", F.lit(shards))))
    return common.groupBy("shard").applyInArrow(
        _index_shard, "shard long, levels array<binary>, print binary, n_docs binary, last_id binary")


def _probe(asked: pa.Table, index: pa.Table) -> pa.Table:
    """The asked lines that the index holds."""
    if not (asked.num_rows and index.num_rows):
        return pa.table({"chunk": pa.array([], pa.int64()), "hash": pa.array([], pa.int64()),
                         "print": pa.array([], pa.int64()), "last_id": pa.array([], pa.int64())})
    row = index.to_pylist()[0]
    prints, last = (np.frombuffer(row[x], np.int64) for x in ("print", "last_id"))
    slot = perfect_hash.slots([np.frombuffer(x, np.uint8) for x in row["levels"]],
                              asked["hash"].to_numpy().view(np.uint64))
    hit = (slot >= 0) & (prints[slot] == asked["print"].to_numpy())
    return asked.select(["chunk", "hash", "print"]).filter(pa.array(hit)).append_column("last_id", pa.array(last[slot[hit]]))


def _cut(min_chars: int, columns: list[str]):
    def clean(docs: pa.Table, hits: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the chunk before has left
        halves = np.column_stack([hits["hash"].to_numpy(), hits["print"].to_numpy()]).astype(np.int64)
        last = dict(zip((x.tobytes() for x in halves), hits["last_id"].to_pylist()))
        texts, total, dropped = [], [], []
        for doc, text in zip(docs["__id"].to_pylist(), docs["__text"].to_pylist()):
            lines = text.split(b"\n")
            kept = [x for x in lines if not last or last.get(line_hash(x, min_chars), doc) == doc]
            texts.append(b"\n".join(kept))
            total.append(len(lines))
            dropped.append(len(lines) - len(kept))
        return pa.table({**{c: docs[c] for c in columns}, "__kept": pa.array(texts, pa.binary()),
                         "__lines": pa.array(total, pa.int64()), "__dropped": pa.array(dropped, pa.int64())})
    return clean


def chunk_count(docs: DataFrame) -> int:
    """Chunks that keep both their documents and their text small."""
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_bytes())), F.lit(0))).first()
    return max(1, math.ceil(rows / CHUNK_DOCUMENTS), math.ceil(size / CHUNK_BYTES))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove each line found in ``min_docs`` documents from all but the largest ``doc_id`` with it.

    A line's key is the line without white space at its ends, A-Z lower-cased; keys under
    ``min_chars`` code points stay. Texts are split at ``\\n``; a NULL text is one empty
    line. Returns the table's columns with the new ``text``, plus ``n_lines`` before the
    cut and ``n_dropped`` (which replace columns of those names). Rows that repeat an id
    each count as a document. Rows without an id keep their text.
    """
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    path = new_scratch_dir(spark, "long-lines")
    source.where("doc_id is not null").mapInArrow(_long_lines(min_chars), "doc_id long, hash long, print long").write.parquet(path)
    lines = spark.read.parquet(path)
    shards = max(1, math.ceil(lines.count() / min_docs / SHARD_LINES))
    chunks = chunk_count(docs)
    chunk = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(chunks))
    asked = lines.select(chunk.alias("chunk"), "hash", "print").distinct().withColumn("shard", F.pmod("hash", F.lit(shards)))
    hits = asked.groupBy("shard").cogroup(build_index(lines, min_docs, shards).groupBy("shard")).applyInArrow(
        _probe, "chunk long, hash long, print long, last_id long")
    packed = docs.select(chunk.alias("__chunk"), F.col("doc_id").cast("long").alias("__id"), text_bytes().alias("__text"),
                         F.struct(*[F.col(f"`{c}`") for c in rest]).alias("__rest"))
    out = packed.select("__rest").schema.simpleString()[len("struct<"):-1] + ",__kept:binary,__lines:bigint,__dropped:bigint"
    cut = packed.groupBy("__chunk").cogroup(hits.groupBy("chunk")).applyInArrow(_cut(min_chars, ["__rest"]), out)
    text = F.col("__kept").cast("string").alias("text")
    names = [F.col(f"__rest.`{c}`").alias(c) if c != "text" else text for c in docs.columns if c in rest or c == "text"]
    return cut.select(*names, F.col("__lines").alias("n_lines"), F.col("__dropped").alias("n_dropped"))


def document_line_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document's text."""
    kept = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


#: The same result from a plain join of lines, for tests.
LINE_DIGESTS_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS n FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), common AS (
  SELECT key, max(doc_id) AS last_id FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, c.key IS NOT NULL AND c.last_id <> k.doc_id AS gone FROM keyed k LEFT JOIN common c USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
