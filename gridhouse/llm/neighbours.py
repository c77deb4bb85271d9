"""Approximate nearest neighbours over learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours. The neighbour graph is
cut into partitions of equal size so that few links cross, and a small neural classifier
learns from it which partitions hold a vector's neighbours. The classifier then files every
vector of the table under its most probable partition and sends each query to as many
partitions as it takes to cover ``MASS`` of the probability. There the query meets all
vectors, with exact cosines in double precision.

The sample and the classifier are the only things that pass through the driver. Partitions
are searched in blocks of bounded size, so a partition that holds a third of all vectors
spans many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.session import new_scratch_dir

#: Vectors that the graph and the classifier are fitted on.
SAMPLE = 8_192
#: Partitions, neighbours in the graph, and units of the classifier's hidden layer.
PARTITIONS = 32
LINKS = 10
HIDDEN = 128
#: Probability that a query's partitions must cover.
MASS = 0.97
#: Vectors and queries that one task compares at a time.
BLOCK = 8_192


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """Each unit vector's ``links`` nearest others, by row number."""
    found = []
    for start in range(0, len(vectors), 256):
        near = vectors[start : start + 256] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        # A copy, as a view would keep the whole row of candidates in memory.
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links].copy())
    return np.concatenate(found)


def balanced_partition(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into ``parts`` of at most 1.1 times the mean size with few crossing links.

    Starts from an even split by nearest seed and moves vectors to the partition that most
    of their neighbours are in, those with most to gain first, while there is room.
    """
    size = len(vectors)
    room = int(np.ceil(size / parts * 1.1))
    seeds = vectors[np.linspace(0, size - 1, parts).astype(int)]
    own = np.full(size, -1)
    load = np.zeros(parts, int)

    def settle(wish: np.ndarray, gain: np.ndarray) -> None:
        for i in np.argsort(-gain, kind="stable"):
            for part in wish[i]:
                if part == own[i]:
                    break
                if load[part] < room:
                    if own[i] >= 0:
                        load[own[i]] -= 1
                    own[i] = part
                    load[part] += 1
                    break

    near = vectors @ seeds.T
    settle(np.argsort(-near, axis=1), near.max(axis=1))
    for _ in range(rounds):
        votes = np.zeros((size, parts))
        np.add.at(votes, (np.repeat(np.arange(size), graph.shape[1]), own[graph].ravel()), 1)
        gain = votes.max(axis=1) - votes[np.arange(size), own]
        if not (gain > 0).any():
            break
        settle(votes.argmax(axis=1)[:, None], gain)
    return own


class Router:
    """A one-layer network from a unit vector to the partitions of its neighbours."""

    def __init__(self, vectors: np.ndarray, targets: np.ndarray, rounds: int = 40, seed: int = 5):
        rng = np.random.default_rng(seed)
        sizes = [(vectors.shape[1], HIDDEN), (HIDDEN, targets.shape[1])]
        self.weights = [rng.normal(0, (2 / a) ** 0.5, (a, b)) for a, b in sizes] + [np.zeros(b) for _, b in sizes]
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
                x, step = vectors[rows], step + 1
                hidden = np.maximum(x @ self.weights[0] + self.weights[2], 0)
                wrong = (self._softmax(hidden @ self.weights[1] + self.weights[3]) - targets[rows]) / len(rows)
                back = wrong @ self.weights[1].T * (hidden > 0)
                for i, slope in enumerate((x.T @ back, hidden.T @ wrong, back.sum(axis=0), wrong.sum(axis=0))):
                    first[i] += 0.1 * (slope - first[i])
                    second[i] += 0.001 * (slope**2 - second[i])
                    rate = 2e-3 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[i] -= rate * first[i] / (second[i] ** 0.5 + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(vectors @ self.weights[0] + self.weights[2], 0)
        return self._softmax(hidden @ self.weights[1] + self.weights[3])


def fit_router(vectors: np.ndarray) -> Router:
    """Fit the classifier on a sample of vectors (none zero, at least one)."""
    unit = unit_rows(vectors.astype(np.float64))
    parts = max(1, min(PARTITIONS, len(unit) // 64))
    links = min(LINKS, len(unit) - 1)
    targets = np.zeros((len(unit), parts))
    if parts == 1 or links < 1:
        targets[:, 0] = 1
        return Router(unit, targets, rounds=1)
    graph = neighbour_graph(unit, links)
    own = balanced_partition(unit, graph, parts)
    np.add.at(targets, (np.repeat(np.arange(len(unit)), links), own[graph].ravel()), 0.5 / links)
    targets[np.arange(len(unit)), own] += 0.5
    return Router(unit, targets)


def _file(router: Router, width: int):
    """Pack vectors with their partition and, for queries, the partitions to search."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.asarray(batch["vector"].flatten(), np.float64).reshape(-1, width)
            chances = router.chances(unit_rows(vectors))
            order = np.argsort(-chances, axis=1)
            passed = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
            needed = 1 + (passed < MASS).sum(axis=1)
            asks = np.asarray(batch["asks"])
            routes = [order[i, : needed[i]].tolist() if asks[i] else [] for i in range(len(order))]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(order[:, 0], pa.int32()), pa.array(routes, pa.list_(pa.int32()))],
                ["vec_id", "vector", "part", "routes"])
    return emit


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(-1, width)


def _search(width: int, k: int):
    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            ids = rows["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, unit = ids[order], unit_rows(_matrix(rows["vector"], width)[order])
            asked, asking = queries["vec_id"].to_numpy(), unit_rows(_matrix(queries["vector"], width))
            for start in range(0, len(asked), 512):
                near = asking[start : start + 512] @ unit.T
                near[asked[start : start + 512, None] == ids] = -2
                top = np.argsort(-near, axis=1, kind="stable")[:, :k]
                score = np.take_along_axis(near, top, axis=1)
                found = score > -2
                out["query_id"].append(np.repeat(asked[start : start + 512], top.shape[1])[found.ravel()])
                out["vec_id"].append(ids[top][found])
                out["score"].append(score[found])
        return pa.table({c: np.concatenate(v) if v else pa.array([], pa.float64() if c == "score" else pa.int64()) for c, v in out.items()})
    return best


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by cosine.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition on its
    columns. Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller
    id. Vectors that are NULL, zero, hold a NULL or non-finite component, or differ in
    length from most take no part. With fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    floats = F.col("embedding").cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), floats.alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))
    width = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = width["width"]
    good = good.where(F.size("vector") == width)
    hashed = good.select("vector", F.xxhash64("vec_id").alias("h"))
    last = hashed.select("h").orderBy("h").limit(SAMPLE).agg(F.max("h")).first()[0]
    sample = hashed.where(F.col("h") <= F.lit(last)).limit(SAMPLE).select("vector").toArrow()
    router = fit_router(_matrix(sample["vector"], width))
    path = new_scratch_dir(spark, "filed-vectors")
    good.mapInArrow(_file(router, width), "vec_id long, vector array<double>, part int, routes array<int>").write.parquet(path)
    filed = spark.read.parquet(path)
    asked = filed.select("vec_id", "vector", F.explode("routes").alias("part"))
    # Blocks of rows and of queries in each partition; the counts are a row per partition.
    blocks = lambda rows, name: rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    grid = F.broadcast(blocks(filed, "row_blocks").join(blocks(asked, "query_blocks"), "part"))
    piece = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name))
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    queries = asked.join(grid, "part").select("part", each("row_blocks").alias("r"), piece("query_blocks").alias("q"), "vec_id", "vector")
    rows = spark.read.parquet(path).join(grid, "part").select("part", piece("row_blocks").alias("r"), each("query_blocks").alias("q"), "vec_id", "vector")
    found = queries.groupBy("part", "r", "q").cogroup(rows.groupBy("part", "r", "q")).applyInArrow(
        _search(width, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def every_fiftieth_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of the vectors whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
