"""Lookups and multi-hop joins on single keys.

The join algorithm is left to the planner: a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and adaptive execution re-plans with
measured sizes (broadcast conversion, skew-join splitting).

Keys match with ``=`` by default (NULL matches nothing). ``null_safe=True`` makes NULL
match NULL; many NULL keys on both sides then multiply rows, so it is opt-in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from gridhouse.operators.columns import col, rename_columns

def _key_condition(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                   null_safe: bool) -> Column:
    lhs, rhs = left[left_on], right[right_on]
    return lhs.eqNullSafe(rhs) if null_safe else lhs == rhs


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join on one key, keeping the left key and dropping the right one.

    With ``null_safe`` NULL keys match each other (``<=>``); without, they match nothing.
    """
    if left_on == right_on:
        right = right.withColumnRenamed(right_on, right_on + "__r")
        right_on = right_on + "__r"
    joined = left.join(right, _key_condition(left, right, left_on, right_on, null_safe), how)
    return joined.drop(right[right_on])


def left_lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add the columns of ``dim`` matched on one key; unmatched rows get NULLs.

    Repeated keys in ``dim`` repeat the left row, as a relational left join does.
    """
    return null_safe_join(df, dim, left_on, right_on, "left", null_safe)


def inner_lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add the columns of ``dim`` matched on one key and drop unmatched rows."""
    return null_safe_join(df, dim, left_on, right_on, "inner", null_safe)


def role_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, Mapping[str, str]],
    null_safe: bool = False,
) -> DataFrame:
    """Look one dimension up once per role.

    ``roles`` maps the left column holding the role's key to a rename of the dimension's
    columns, e.g. ``{"id_propietario": {"empresanombre": "propietario"}}``. Each role is
    an aliased left join; the dimension key is dropped from the result.
    """
    out = df
    for left_on, renames in roles.items():
        side = rename_columns(dim.select([col(key)] + [col(c) for c in renames]), dict(renames))
        out = left_lookup(out, side, left_on, key, null_safe)
    return out


def join_chain(
    df: DataFrame,
    hops: Sequence[tuple[DataFrame, str, str]],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Follow successive single-key joins ``(table, left_on, right_on)`` in the given order.

    Order the hops so the most selective ones come first; cost-based reordering is off by
    default in Spark.
    """
    out = df
    for table, left_on, right_on in hops:
        out = null_safe_join(out, table, left_on, right_on, how, null_safe)
    return out


def expand_children(
    parent: DataFrame,
    child: DataFrame,
    left_on: str,
    right_on: str,
) -> DataFrame:
    """One-to-many left join: a parent with no child keeps one row with NULL child columns."""
    return null_safe_join(parent, child, left_on, right_on, "left", null_safe=False)


def attach_by_key(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner-join a per-key summary back onto the rows and keep the row's column order.

    Rows whose key is NULL or missing from the summary are dropped.
    """
    joined = df.join(summary, on=key, how="inner")
    ordered = list(df.columns) + [c for c in summary.columns if c != key]
    return joined.select([col(c) for c in ordered])
