"""Tables that an operator writes for its own later steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridhouse.session import new_scratch_dir

#: Makes Spark drop a job's shuffle files when the job ends instead of when memory is collected.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Size up to which adaptive execution hashes a join's partitions, if all of one side's are that small.
HASH_JOINS = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dropping_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let every job inside drop its shuffle files as soon as it ends."""
    return _setting(spark, DROP_SHUFFLES, "true")


def hashing_joins(spark: SparkSession, largest: str) -> AbstractContextManager[None]:
    """Let joins inside hash partitions of up to ``largest`` shuffled bytes instead of sorting both sides."""
    return _setting(spark, HASH_JOINS, largest)


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared scratch folder and return it as read from there.

    Once it is written nothing needs the shuffles that led to it, so their files go at once.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    with dropping_shuffles(spark):
        df.write.option("compression", compression).parquet(path)
    written = spark.read.parquet(path)
    written.written_to = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has written, once nothing will read them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.written_to)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
