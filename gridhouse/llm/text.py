"""Word, line and hash helpers that run inside tasks.

Text travels to Python as bytes. ``bytes.lower`` changes only A-Z and ``bytes.split`` cuts
only at ASCII white space (``\\x20`` and ``\\x09`` to ``\\x0D``), which is exactly the word rule
of the text operators. Invalid UTF-8 passes through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Odd multiplier of the rolling word-sequence hash.
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Text handled together, which bounds a task's memory whatever the batch holds.
SLICE_BYTES = 2_000_000


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    LIMIT = 50_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The hashes of a text's words, in order."""
        found = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, one for each start."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total = total * STEP + hashes[i : len(hashes) - width + 1 + i]
    return mix(total)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of ``width``-word runs, sorted; a shorter text is one run, no words none."""
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, width)) if len(hashes) >= width else runs(hashes, len(hashes)) ^ np.uint64(len(hashes))


def pack_ints(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of ``uint64`` values, one after the other."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_ints(packed: bytes, width: int) -> np.ndarray:
    """The values that ``pack_ints`` packed."""
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def text_bytes(name: str = "text") -> Column:
    """A text column as bytes, NULL as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds up to ``size`` bytes of a binary column, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # Idle Python processes keep what Arrow's pool holds.
    pa.default_memory_pool().release_unused()


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows over the session's shuffle partitions by a key."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.col(key))
