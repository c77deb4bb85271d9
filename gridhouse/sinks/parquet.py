"""Gzip Parquet datasets registered in the catalog.

Write modes:

* ``append`` adds files;
* ``overwrite`` replaces the whole dataset;
* ``overwrite_partitions`` replaces only the partitions present in the written rows (dynamic
  partition overwrite, set on the writer so it does not depend on the session); a dataset
  without partition columns is replaced whole.

Writes go by path and the catalog entry is maintained beside it: ``insertInto`` would obey
only the session's overwrite mode and is positional. Column names are written verbatim.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridhouse.operators.columns import col, quote

#: The folder name of a NULL partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
WRITE_MODES = ("append", "overwrite", "overwrite_partitions")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    compression: str = "gzip",
    rebalance: bool = True,
) -> None:
    """Write ``df`` as a Parquet dataset without any index column.

    The rows are first rebalanced (on the partition columns when there are any): adaptive
    execution then sizes the write tasks, splitting a hot partition value and merging small
    pieces, so the output has a few well-sized files whatever the partitioning of ``df``,
    including a persisted result whose cached partitioning cannot be coalesced. Turn
    ``rebalance`` off for tiny single-row writes.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    by = list(partition_by or [])
    if rebalance:
        df = df.hint("rebalance", *by)
    writer = df.write.option("compression", compression)
    if mode == "overwrite_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def read_if_written(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None if nothing was ever written there."""
    try:
        return spark.read.format(format).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def counted(df: DataFrame, count: Observation | None) -> DataFrame:
    """Let ``count`` take the number of rows, as ``row_count``, while they are written."""
    return df if count is None else df.observe(count, F.count(F.lit(1)).alias("row_count"))


def _taken(seen: Observation, name: str, nothing: object) -> object:
    try:
        return seen.get[name]
    except Py4JJavaError as error:
        # Where Spark knows a result to be empty, it skips the observation as well.
        if "toPyRow" in str(error):
            return nothing
        raise


def rows_written(count: Observation) -> int:
    """The number of rows that ``count`` took."""
    return _taken(count, "row_count", 0)


def with_partitions(df: DataFrame, partition_by: Sequence[str], seen: Observation) -> DataFrame:
    """Let ``seen`` take the rows' distinct partition values while they are written."""
    values = F.struct(*[col(c).cast("string").alias(str(i)) for i, c in enumerate(partition_by)])
    return df.observe(seen, F.to_json(F.collect_set(values)).alias("partitions"))


def seen_partitions(seen: Observation, partition_by: Sequence[str]) -> set[tuple]:
    return {tuple(p.get(str(i)) for i in range(len(partition_by))) for p in json.loads(_taken(seen, "partitions", "[]"))}


def table_name(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if needed, at ``location`` when given."""
    if spark.catalog.databaseExists(database):
        return
    ddl = f"CREATE DATABASE IF NOT EXISTS {quote(database)}"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _create_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                  partition_by: Sequence[str]) -> None:
    by = list(partition_by)
    data_fields = [f for f in schema.fields if f.name not in by]
    part_fields = [schema[c] for c in by]
    ddl = (
        f"CREATE TABLE {name} ({_columns_ddl(T.StructType(data_fields + part_fields))}) "
        f"USING parquet"
    )
    if by:
        ddl += f" PARTITIONED BY ({', '.join(quote(c) for c in by)})"
    ddl += f" LOCATION '{path}'"
    spark.sql(ddl)


def _normal_path(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
            break
    while "//" in path:
        path = path.replace("//", "/")
    return path.rstrip("/")


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """The storage location recorded for ``database.table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(database, table)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def evolve_schema(spark: SparkSession, df: DataFrame, database: str, table: str) -> list[str]:
    """Let a write add columns to an existing table; a changed column type is an error.

    Returns the names of the columns added to the catalog entry. Existing rows read NULL
    in an added column.
    """
    name = table_name(database, table)
    current = {f.name: f.dataType for f in spark.table(name).schema.fields}
    added = []
    for field in df.schema.fields:
        if field.name not in current:
            added.append(field)
        elif current[field.name] != field.dataType:
            raise TypeError(
                f"column {field.name!r} of {database}.{table} is "
                f"{current[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(T.StructType(added))})")
    return [f.name for f in added]


def publish_table(
    df: DataFrame,
    path: str,
    database: str,
    table: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    database_location: str | None = None,
    count: Observation | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` and keep ``database.table`` pointing at it.

    A new table is created as an external Parquet table. For an existing one, appends and
    partition overwrites may add columns (:func:`evolve_schema`); a whole overwrite, or a
    write to another location, re-declares the table. The partitions written are registered
    and cached file listings refreshed, so readers of the table see the write. ``count`` takes
    the number of rows on the way.
    """
    spark = df.sparkSession
    by = list(partition_by or [])
    ensure_database(spark, database, database_location)
    name = table_name(database, table)
    exists = spark.catalog.tableExists(f"{database}.{table}")
    moved = exists and _moved(spark, database, table, path)
    if exists and mode != "overwrite" and not moved:
        evolve_schema(spark, df, database, table)
    rows, seen = counted(df, count), Observation()
    write_parquet(with_partitions(rows, by, seen) if by else rows, path, mode, by)
    if exists and (mode == "overwrite" or moved):
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if not exists:
        _create_table(spark, name, df.schema, path, by)
        if by:
            spark.catalog.recoverPartitions(name)
    elif by and (written := seen_partitions(seen, by)):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {_partitions_sql(by, written, ' ')}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _moved(spark: SparkSession, database: str, table: str, path: str) -> bool:
    return _normal_path(table_location(spark, database, table) or "") != _normal_path(path)


def _partition_spec(values: Mapping[str, object]) -> str:
    return ", ".join(f"{quote(c)} = " + ("NULL" if v is None else f"'{v}'") for c, v in values.items())


def _partitions_sql(partition_by: Sequence[str], partitions: set[tuple], between: str) -> str:
    return between.join(f"PARTITION ({_partition_spec(dict(zip(partition_by, p)))})" for p in sorted(partitions, key=repr))


def sync_partitions(spark: SparkSession, name: str, partition_by: Sequence[str], written: set[tuple], firsts: set) -> None:
    """Make the catalog list exactly ``written`` under the given first partition values.

    Only these values are looked at, so a load costs the same however many others there are.
    """
    known = set()
    for first in firsts:
        for row in spark.sql(f"SHOW PARTITIONS {name} PARTITION ({_partition_spec({partition_by[0]: first})})").collect():
            values = [unquote(folder.partition("=")[2]) for folder in row[0].split("/")]
            known.add(tuple(None if v in (NULL_FOLDER, "null") else v for v in values))
    if known - written:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {_partitions_sql(partition_by, known - written, ', ')}")
    if written - known:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {_partitions_sql(partition_by, written - known, ' ')}")


def load_partitions(
    df: DataFrame,
    path: str,
    database: str,
    table: str,
    partition_by: Sequence[str],
    only: str | int | None = None,
    count: Observation | None = None,
) -> set[tuple]:
    """Write rows into a partitioned table in one pass and register what was written.

    The rows are all that the table then holds under each value of the first partition column
    that they have. If that is a single one, name it in ``only``: Spark then overwrites its
    folder whole, so deeper partitions that the rows no longer have disappear there as well.
    Other values stay untouched. ``count`` takes the number of rows on the way. Returns the
    partitions written, as text.
    """
    spark = df.sparkSession
    name = table_name(database, table)
    ensure_database(spark, database)
    exists = spark.catalog.tableExists(f"{database}.{table}")
    if exists and _moved(spark, database, table, path):
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if exists:
        evolve_schema(spark, df, database, table)
    seen = Observation()
    rows = with_partitions(counted(df, count), partition_by, seen)
    if only is None:
        write_parquet(rows, path, "overwrite_partitions", partition_by)
    else:
        first, *rest = partition_by
        writer = rows.drop(first).hint("rebalance", *rest).write.mode("overwrite").option("compression", "gzip")
        writer = writer.option("partitionOverwriteMode", "static")
        (writer.partitionBy(*rest) if rest else writer).parquet(f"{path}/{first}={only}")
    written = seen_partitions(seen, partition_by)
    if exists:
        named = set() if only is None else {None if only == NULL_FOLDER else str(only)}
        sync_partitions(spark, name, partition_by, written, named | {values[0] for values in written})
    else:
        _create_table(spark, name, df.schema, path, partition_by)
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return written


def write_bucketed(
    df: DataFrame,
    path: str,
    database: str,
    table: str,
    buckets: int,
    by: Sequence[str],
    compression: str = "gzip",
) -> DataFrame:
    """Store ``df`` as a catalogued table hashed into ``buckets`` files by ``by``, each sorted.

    Later joins and aggregations on ``by`` read the buckets as already partitioned, so the
    bucketed side is not shuffled again. The rows are hash-partitioned into ``buckets``
    tasks first, so each bucket is written as one file. The table is replaced whole.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = table_name(database, table)
    (df.repartition(buckets, *[col(c) for c in by]).write.mode("overwrite").option("compression", compression).option("path", path)
     .bucketBy(buckets, *by).sortBy(*by).saveAsTable(name))
    return spark.table(name)


@dataclass(frozen=True)
class ZoneTarget:
    """One copy of a published table: its path, database and table name."""

    path: str
    database: str
    table: str


VERSIONS = "_versions"


def switch_zones(spark: SparkSession, targets: Sequence[ZoneTarget]) -> None:
    """Point every zone's catalog entry at the last complete version, if it isn't yet.

    A switch that was stopped half-way is finished by the next call.
    """
    log = read_if_written(spark, f"{targets[0].path}/{VERSIONS}")
    if log is None:
        return
    version = log.agg(F.max("version")).first()[0]
    for t in targets:
        location = f"{t.path}/version={version}"
        name = table_name(t.database, t.table)
        exists = spark.catalog.tableExists(f"{t.database}.{t.table}")
        if exists and not _moved(spark, t.database, t.table, location):
            continue
        schema = spark.read.parquet(location).schema
        if exists and spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            ensure_database(spark, t.database)
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            _create_table(spark, name, schema, location, [])
        spark.catalog.refreshTable(name)


def publish_zones(df: DataFrame, targets: Sequence[ZoneTarget]) -> list[DataFrame]:
    """Replace a table in several zones (analytics, then staging) with one result.

    Each copy goes into a new folder ``version=<n>`` of its zone. Only when all copies are
    complete is the version recorded, beside the first zone's folders, and the catalog entries
    switched to it. A job that stops between the copies leaves every zone on its old version.
    The result is persisted, so it is computed once for all copies; replaced versions are kept
    for readers that are still in them.
    """
    spark = df.sparkSession
    switch_zones(spark, targets)
    log = read_if_written(spark, f"{targets[0].path}/{VERSIONS}")
    version = 0 if log is None else log.agg(F.max("version")).first()[0] + 1
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for t in targets:
            write_parquet(df, f"{t.path}/version={version}")
    finally:
        df.unpersist()
    write_parquet(spark.createDataFrame([(version,)], "version long"), f"{targets[0].path}/{VERSIONS}", "append", rebalance=False)
    switch_zones(spark, targets)
    return [spark.table(table_name(t.database, t.table)) for t in targets]
