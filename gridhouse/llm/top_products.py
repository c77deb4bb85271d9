"""Exact search for the largest inner products.

Queries and rows are dealt into tiles of bounded size. Each pair of tiles is one matrix
product, from which every query keeps its best ``k`` rows. The lists of a query's tiles are
then merged like a tree, ``FAN`` lists at a time, so no task sees more than a few lists of
any query, however many tiles the table has.

Components are whole numbers, and so are the scores. A product runs in single or double
precision only where every partial sum is exact in it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.llm.vectors import grid_vectors

#: Rows and queries of a tile: at 64 components, about 60 MB of each.
TILE = 131_072
#: Scores that a task holds at a time.
SCORES = 4_000_000
#: Lists of a query that are merged at a time.
FAN = 16

_LISTS = "query_id long, r int, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten()).reshape(-1, width).astype(kind)


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k`` largest columns in no order; of equal ones, the first."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    best = np.argpartition(scores, -k, axis=1)[:, -k:]
    taken = np.take_along_axis(scores, best, axis=1)
    edge = taken.min(axis=1, keepdims=True)
    # The partition picks any of the columns that tie at the edge.
    for row in np.flatnonzero((scores == edge).sum(axis=1) > (taken == edge).sum(axis=1)):
        open_ = np.flatnonzero(scores[row] >= edge[row])
        best[row] = open_[np.argsort(-scores[row][open_], kind="stable")[:k]]
    return best


def _tile(width: int, largest: int, k: int):
    bound = width * largest**2
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64

    def search(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            ids = rows["row_id"].to_numpy()
            order = np.argsort(ids)
            ids, matrix = ids[order], _matrix(rows["row"], width, kind)[order].T
            asked, asking = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width, kind)
            step = max(1, SCORES // len(ids))
            for start in range(0, len(asked), step):
                own = asked[start : start + step]
                scores = asking[start : start + step] @ matrix
                at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                itself = np.flatnonzero(ids[at] == own)
                scores[itself, at[itself]] = -np.inf if kind is not np.int64 else np.iinfo(np.int64).min
                best = best_columns(scores, k)
                other = ids[best] != own[:, None]
                out["query_id"].append(np.repeat(own, best.shape[1])[other.ravel()])
                out["vec_id"].append(ids[best][other])
                out["score"].append(np.take_along_axis(scores, best, axis=1)[other].astype(np.int64))
        found = {c: np.concatenate(v) if v else np.empty(0, np.int64) for c, v in out.items()}
        # The row tile's number decides which lists are merged together.
        return pa.table(found | {"r": np.full(len(found["score"]), key[1].as_py(), np.int32)}).select(["query_id", "r", "vec_id", "score"])
    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` other vectors with the largest inner product with each query.

    ``vectors`` holds ``vec_id`` and ``embedding``, whose components ``x`` count as
    ``floor(scale * x)``; ``is_query`` is a condition on the table's columns. Returns
    ``query_id, rank, vec_id, score``, largest first, ties to the smaller id; all others if
    there are fewer than ``k``.

    Rows without an id take no part, nor do vectors that are NULL, hold a NULL or non-finite
    component, or differ in length from most. Rows that repeat an id count once; if their
    vectors differ, the smallest one counts. An empty table gives no rows. Scores that could
    leave 64 bits are an error.
    """
    spark = vectors.sparkSession
    marked = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    good, width, largest = grid_vectors(marked.where("vec_id IS NOT NULL"), scale, "vec_id", "asks")
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if width * largest**2 >= 2**63:
        raise ValueError(f"components of up to {largest} give scores beyond 64 bits")
    if largest < 2**31:
        good = good.withColumn("vector", F.col("vector").cast("array<int>"))
    rows = good.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    sizes = good.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    row_tiles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(sizes["rows"] / TILE))
    query_tiles = max(1, math.ceil(sizes["queries"] / TILE))
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select(tile(query_tiles).alias("q"), every(row_tiles).alias("r"), "vec_id", "vector")
    # Renamed, since Spark can't tell the two sides' columns apart otherwise.
    held = rows.select(every(query_tiles).alias("q"), tile(row_tiles).alias("r"), F.col("vec_id").alias("row_id"), F.col("vector").alias("row"))
    lists = asked.groupBy("q", "r").cogroup(held.groupBy("q", "r")).applyInArrow(_tile(width, largest, k), _LISTS)
    return merge_lists(lists, row_tiles, k)


def merge_lists(lists: DataFrame, tiles: int, k: int) -> DataFrame:
    """Merge the lists of ``tiles`` tiles (numbered ``r`` from 0) into one for each query."""
    while True:
        tiles = math.ceil(tiles / FAN)
        order = Window.partitionBy("query_id", "r").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("r", F.floor(F.col("r") / FAN).cast("int")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if tiles == 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def every_fiftieth_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest products of the vectors whose id is divisible by 50, in steps of 1/256."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
