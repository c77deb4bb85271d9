"""An idempotent sink for the updates a stateful streaming aggregation emits.

Each micro-batch's updated rows are written to the partition ``batch_id=<n>`` of a
change-log table with a dynamic partition overwrite, so a micro-batch replayed after a
failure rewrites its own partition instead of adding to it. Each batch is rebalanced first,
so it lands in a few well-sized files however many state partitions produced it. The
current value of a key is its row in the highest batch; :func:`read_latest` resolves it
with a grouped ``max_by``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's updates under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).hint("rebalance")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "gzip").partitionBy(BATCH_COLUMN).parquet(path))

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Latest logged values per key (the row of the highest batch)."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN)).alias("__v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
