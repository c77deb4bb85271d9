"""Parquet sources: whole tables, one forecast vintage, and a root of named extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.sources.schemas import declared_schema


class VintageNotFound(RuntimeError):
    """Raised when the requested forecast vintage was never stored."""


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema=None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read every Parquet file under ``path``.

    Column selection and filters applied later reach the scan (column pruning, pushed
    filters, row-group skipping). ``merge_schema`` reconciles files written by successive
    schema versions; a declared ``schema`` skips inference altogether.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def scan_vintage(
    df: DataFrame,
    vintage: int,
    column: str = "year",
    keep_column: bool = False,
    check: bool = True,
) -> DataFrame:
    """Rows of one stored vintage, without the storage column.

    The filter is an equality on the storage column, so it prunes ``year=<v>`` directories
    of a partitioned layout and skips row groups of a flat one. With ``check`` the job
    fails when no row has the vintage instead of silently returning nothing; the check
    stops at the first matching row.
    """
    rows = df.where(F.col(column) == F.lit(vintage))
    if check and rows.isEmpty():
        raise VintageNotFound(f"no rows stored for vintage {vintage}")
    return rows if keep_column else rows.drop(column)


def scan_prior_year(spark: SparkSession, root: str, run_date, column: str = "year",
                    schema=None) -> DataFrame:
    """Rows of the vintage before ``run_date``'s year from the dataset at ``root``.

    On a ``year=<v>`` layout this prunes to one folder; the storage column is dropped, and a
    vintage that was never stored is an error rather than an empty result.
    """
    return scan_vintage(scan_parquet(spark, root, schema=schema), prior_vintage(run_date), column)


def require_vintage(tables: dict[str, DataFrame], vintage: int, column: str = "year") -> None:
    """Fail unless every table stores rows of ``vintage``, checking all tables in one job.

    Each table contributes at most one row (its first match), so the check stops early.
    """
    probes = [df.where(F.col(column) == F.lit(vintage)).select(F.lit(name).alias("t")).limit(1)
              for name, df in tables.items()]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    found = {r["t"] for r in union.collect()}
    missing = [name for name in tables if name not in found]
    if missing:
        raise VintageNotFound(f"no rows stored for vintage {vintage} in {missing}")


def prior_vintage(run_date) -> int:
    """The vintage a run on ``run_date`` loads: the calendar year before it."""
    return run_date.year - 1


class SourceRoot:
    """A folder of named extracts, one Parquet dataset per table.

    ``layout`` maps a table name to its location; the default is ``<root>/<name>.parquet``,
    which may be a single file or a folder of files. Tables with a declared schema are read
    with it (no inference pass over file footers); ``declared=False`` infers instead. Each
    table is opened once per root, so a job that uses it in several branches scans one
    relation and identical subplans can share their exchanges.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = "{root}/{name}.parquet",
        declared: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.declared = declared
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = None
            if self.declared:
                try:
                    schema = declared_schema(name)
                except KeyError:
                    schema = None
            self._opened[name] = scan_parquet(self.spark, self.path(name), schema=schema)
        return self._opened[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)
