"""Product quantisation: short codes for vectors, from codebooks learned on the whole table.

Vectors are cut into parts, and each part position has a codebook of ``ENTRIES`` entries.
A part's nearest entry is found by way of a grid: the part falls into a cell, and an entry
whose smallest distance to the cell exceeds another entry's largest can't be the nearest of
anything in it. The entries that are left are remembered by cell, and only they are compared
with the part, exactly. Crowded cells and repeated vectors so cost one elimination.

Components are whole numbers, so codebooks and codes are the same on every run. Each task
adds up its own parts by entry; what is shuffled is one row per task and entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.tables import stored
from gridhouse.llm.vectors import grid_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Side of a grid cell. In 16 dimensions with a spread of 128, a side of 64 leaves 95 of 256
#: entries for a cell, and 32 leaves 15.
SIDE = 32
#: Vectors handled together, and cells remembered for a part position, in a task.
SLICE = 4_096
CELLS = 50_000


class Codebook:
    """The entries of one part position, and what is known about grid cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _open_entries(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, the entries that can be nearest to something in it."""
        nearest = np.zeros((len(cells), len(self.entries)), np.int64)
        farthest = np.zeros_like(nearest)
        for own, at in zip(cells.T, self.entries.T):
            # Few intervals occur on an axis, so distances along it are looked up.
            steps, interval = np.unique(own, return_inverse=True)
            below = steps[:, None] * SIDE - at
            above = 1 - SIDE - below
            nearest += (np.maximum(np.maximum(below, above), 0) ** 2)[interval]
            farthest += (np.maximum(np.abs(below), np.abs(above)) ** 2)[interval]
        keep = nearest <= farthest.min(axis=1, keepdims=True)
        return np.split(np.nonzero(keep)[1], np.cumsum(keep.sum(axis=1))[:-1])

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        if len(self.cells) > CELLS:
            self.cells.clear()
        keys = [x.tobytes() for x in cells]
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        if new:
            self.cells.update(zip([keys[i] for i in new], self._open_entries(cells[new])))
        return [self.cells[key] for key in keys]

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (of several, the first) and squared distance."""
        cells, of = np.unique(parts // SIDE, axis=0, return_inverse=True)
        found = self._candidates(cells)
        of = of.ravel()
        sizes = np.array([len(x) for x in found])[of]
        starts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(parts)), sizes)
        entry = np.concatenate([found[i] for i in of])
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least


def _cuts(width: int, parts: int) -> list[slice]:
    return [slice(i * width // parts, (i + 1) * width // parts) for i in range(parts)]


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            rows = batch.slice(start, SLICE)
            yield rows, np.asarray(rows["vector"].flatten(), np.int64).reshape(-1, width)


def _sums(books: list[np.ndarray], width: int):
    """Each entry's parts, counted and added up over a task."""
    cuts = _cuts(width, len(books))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(x) for x in books]
        totals, counts = [np.zeros_like(x) for x in books], [np.zeros(len(x), np.int64) for x in books]
        for _, vectors in _slices(batches, width):
            for i, cut in enumerate(cuts):
                entry, _ = known[i].assign(vectors[:, cut])
                np.add.at(totals[i], entry, vectors[:, cut])
                counts[i] += np.bincount(entry, minlength=len(counts[i]))
        for i, total in enumerate(totals):
            used = np.flatnonzero(counts[i])
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(used), i, np.int32), "entry": used.astype(np.int32), "n": counts[i][used],
                "total": pa.array(list(total[used]), pa.list_(pa.int64()))})
    return add


def learn_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """The codebooks of whole-number vectors (``vec_id, vector``), one array per part position.

    They start as the parts of the vectors with the smallest ids. In each round every entry
    becomes the mean, rounded down, of the parts nearest to it; one without parts stays.
    """
    first = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(entries).collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    books = [start[:, cut].copy() for cut in _cuts(width, parts)]
    if not len(start):
        return books
    for _ in range(rounds):
        longest = max(x.shape[1] for x in books)
        sums = vectors.select("vector").mapInArrow(_sums(books, width), "part int, entry int, n long, total array<long>")
        means = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(longest)])
        # One row per entry: the codebooks' own size.
        for r in means.collect():
            book = books[r["part"]]
            book[r["entry"]] = [r[f"t{i}"] // r["n"] for i in range(book.shape[1])]
    return books


def _codes(books: list[np.ndarray], width: int):
    cuts = _cuts(width, len(books))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(x) for x in books]
        for rows, vectors in _slices(batches, width):
            found = [known[i].assign(vectors[:, cut]) for i, cut in enumerate(cuts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], rows["label"], pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(sum(d for _, d in found))],
                ["vec_id", "label", "code", "error"])
    return encode


def compress(vectors: DataFrame, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Code every vector of a table with ``vec_id``, ``embedding`` and ``label``.

    Components ``x`` count as ``floor(scale * x)``. Returns ``vec_id, label, code, error``
    (a byte per part position; the squared distance to what the code stands for) and the
    codebooks. Other columns are ignored.

    Vectors that are NULL, hold a NULL or non-finite component, or differ in length from most
    get no code. Repeated rows are coded each; rows without an id are coded as well, but no
    codebook starts from them. A table in which no row has an id, or an empty one, gives no
    rows. Distances that could leave 64 bits are an error.
    """
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label"]
    whole, width, largest = grid_vectors(vectors.select(*columns), scale, "vec_id", "label")
    if width * (2 * (largest + SIDE)) ** 2 >= 2**63:
        raise ValueError(f"components of up to {largest} give distances beyond 64 bits")
    books = learn_codebooks(whole, width) if width else []
    kinds = f"vec_id long, label {dict(whole.dtypes)['label']}, code binary, error long"
    if not books or not len(books[0]):
        return spark.createDataFrame([], kinds), books
    return whole.mapInArrow(_codes(books, width), kinds), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all vectors in hexadecimal, with the error summed over each label."""
    codes, books = compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    # Stored, so that the planner knows how small the table of labels is, or can split a common label.
    codes = stored(codes, "vector-codes")
    labels = stored(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
