"""A stored table with one row per key, kept current by batches of changes.

Keys are hashed into buckets. A batch rewrites only the buckets that its keys fall into, each
in a new folder, and then records these folders in a commit log in one append. Readers take
every bucket's last recorded folder, so a batch shows whole or not at all, and one that was
stopped before it was recorded is simply written again.

One writer at a time changes a table. Folders that newer ones have replaced are kept, since a
reader may still be in them; :meth:`KeyedTable.superseded` lists them for the storage's own
retention rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridhouse.operators.columns import col
from gridhouse.sinks.parquet import read_if_written, write_parquet

COMMITS = "_commits"
BUCKET = "bucket"


class KeyedTable:
    """The table stored at ``root``.

    ``resolve`` reduces rows to one per key whatever their order; a batch that is merged twice
    then changes nothing. ``buckets`` holds for a new table (default: the session's shuffle
    partitions) and should let a bucket fit into a few hundred MB; an existing table keeps its own
    number.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 resolve: Callable[[DataFrame], DataFrame], buckets: int | None = None):
        self.spark, self.root, self.schema = spark, root, schema
        self.keys, self.resolve = list(keys), resolve
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _current(self) -> dict[int, int]:
        """The version of each bucket that has rows: one entry per bucket."""
        commits = read_if_written(self.spark, f"{self.root}/{COMMITS}")
        if commits is None:
            return {}
        rows = commits.groupBy(BUCKET).agg(F.max("version").alias("version"), F.max("buckets").alias("buckets")).collect()
        self.buckets = rows[0]["buckets"]
        return {r[BUCKET]: r["version"] for r in rows}

    def _read(self, folders: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/version={version}/{BUCKET}={bucket}" for bucket, version in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The rows as of the last recorded batch."""
        return self._read(self._current())

    def upsert(self, changes: DataFrame) -> list[int]:
        """Merge a batch of rows with complete keys; returns the buckets that were rewritten."""
        current = self._current()
        rows = changes.select(*self.schema.names)
        bucket = F.pmod(F.xxhash64(*[col(k) for k in self.keys]), F.lit(self.buckets)).cast("int").alias(BUCKET)
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        if touched:
            stored = self._read({b: v for b, v in current.items() if b in touched})
            version = max(current.values(), default=-1) + 1
            write_parquet(self.resolve(rows.unionByName(stored)).select("*", bucket), f"{self.root}/version={version}", "overwrite", [BUCKET])
            log = self.spark.createDataFrame([(b, version, self.buckets) for b in touched], f"{BUCKET} int, version long, buckets int")
            write_parquet(log.coalesce(1), f"{self.root}/{COMMITS}", "append", rebalance=False)
        return sorted(touched)

    def superseded(self) -> list[str]:
        """Folders that hold only replaced versions of a bucket."""
        current = self._current()
        commits = read_if_written(self.spark, f"{self.root}/{COMMITS}")
        old = [] if commits is None else commits.select("version", BUCKET).collect()
        return sorted(f"{self.root}/version={r['version']}/{BUCKET}={r[BUCKET]}" for r in old if current[r[BUCKET]] != r["version"])
