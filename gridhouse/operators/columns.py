"""Projections, renames, constant columns and simple filters.

Column names in the warehouse contain dots, commas, brackets, accents and double spaces,
so every name goes through :func:`quote` before it reaches a Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and other punctuation stay literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by exact name, whatever characters the name holds."""
    return F.col(quote(name))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep and order the named columns; a missing name is an analysis error."""
    return df.select([col(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously and case-sensitively; unknown keys are ignored.

    ``{a: b, b: c}`` applied to ``a, b`` gives ``b, c``: every new name is computed from
    the original names before any rename happens.
    """
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def filter_equals(df: DataFrame, name: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly; NULL never matches."""
    return df.where(col(name) == F.lit(value))


def filter_in(df: DataFrame, name: str, values: Iterable) -> DataFrame:
    """Rows whose column is one of ``values`` (a pushed-down IN / InSet filter)."""
    return df.where(col(name).isin(list(values)))


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Stamp every row with constant columns (scenario, vintage, load year...)."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def derive_partition_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Copy ``source`` into the partition column ``target`` unchanged."""
    return df.withColumn(target, col(source))


def exclude_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """All columns except the named ones."""
    return df.drop(*list(names))
