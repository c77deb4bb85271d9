"""Reusable DataFrame operators; none of them knows the energy schema."""

from gridhouse.operators.columns import (
    add_constants,
    col,
    derive_partition_column,
    exclude_columns,
    filter_equals,
    filter_in,
    quote,
    rename_columns,
    select_columns,
)
from gridhouse.operators.joins import (
    attach_by_key,
    expand_children,
    inner_lookup,
    join_chain,
    left_lookup,
    null_safe_join,
    role_lookup,
)
from gridhouse.operators.reshape import (
    count_by,
    distinct_rows,
    keep_first,
    next_in_order,
    ordering,
    pivot_attributes,
    union_by_name,
)

__all__ = [
    "add_constants",
    "attach_by_key",
    "col",
    "count_by",
    "derive_partition_column",
    "distinct_rows",
    "exclude_columns",
    "expand_children",
    "filter_equals",
    "filter_in",
    "inner_lookup",
    "join_chain",
    "keep_first",
    "left_lookup",
    "next_in_order",
    "null_safe_join",
    "ordering",
    "pivot_attributes",
    "quote",
    "rename_columns",
    "role_lookup",
    "select_columns",
    "union_by_name",
]
