"""Aggregation, deduplication, pivoting and stacking.

"First row per key" is an aggregate, not a window: ``min_by`` over an explicit ordering
struct is combined map-side before the shuffle, so a key holding a third of all rows
never lands whole in one task, and the survivor does not depend on file or join order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridhouse.operators.columns import col, quote
from gridhouse.session import scratch_root


def count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Rows per non-NULL key value; the NULL key forms no group."""
    return df.where(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias(alias))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows repeated in every column; NULLs compare equal."""
    return df.distinct()


def ordering(*parts: Column | str, nulls_last: Sequence[str] = ()) -> Column:
    """An ordering struct for ``min_by``/``max_by``.

    Struct comparison puts NULL fields first, so each column named in ``nulls_last`` is
    preceded by its ``IS NULL`` flag to sort its NULLs after every value.
    """
    fields = []
    for i, part in enumerate(parts):
        c = col(part) if isinstance(part, str) else part
        name = part if isinstance(part, str) else f"k{i}"
        if isinstance(part, str) and part in nulls_last:
            fields.append(c.isNull().alias(f"{name}__isnull"))
        fields.append(c.alias(name))
    return F.struct(*fields)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row per key under ``order_by`` (see :func:`ordering`).

    NULL keys form one group. The survivor's other columns are returned as stored, NULL
    values included (``min_by`` keeps a NULL value whose ordering is smallest).
    """
    carried = [c for c in (columns or df.columns) if c not in keys]
    winner = F.min_by(F.struct(*[col(c) for c in carried]), order_by).alias("__first")
    return df.groupBy(*[col(k) for k in keys]).agg(winner).select(
        *[col(k) for k in keys], *[F.col("__first." + quote(c)).alias(c) for c in carried]
    )


def pivot_attributes(
    df: DataFrame,
    key: str,
    label: str,
    value: str,
    labels: Sequence[str],
    order_by: Column,
) -> DataFrame:
    """One column per label holding the first value of that label for each key.

    Dedup and pivot are fused into a single grouped aggregation. The label list is always
    given, which fixes the output schema and avoids a job to discover the labels; a label
    that never occurs yields an all-NULL column (check with
    :func:`gridhouse.operators.quality.missing_attributes` before publishing).
    """
    return df.groupBy(col(key)).pivot(label, list(labels)).agg(F.min_by(col(value), order_by))


def _check_union_types(dfs: Sequence[DataFrame]) -> None:
    seen: dict[str, T.DataType] = {}
    for df in dfs:
        for field in df.schema.fields:
            prior = seen.get(field.name)
            if prior is None:
                seen[field.name] = field.dataType
                continue
            text = (isinstance(prior, T.StringType), isinstance(field.dataType, T.StringType))
            if text[0] != text[1]:
                raise TypeError(
                    f"column {field.name!r} is text in one input and "
                    f"{(prior if not text[0] else field.dataType).simpleString()} in another"
                )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats; absent columns become NULL.

    Numbers widen to a common type. Text stacked against a non-text type is rejected up
    front rather than failing on the first value that does not convert.
    """
    dfs = list(dfs)
    _check_union_types(dfs)
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def next_in_order(df: DataFrame, keys: Sequence[str], order: str, out: str,
                  chunks: int | None = None) -> DataFrame:
    """Add ``out``: the next ``order`` value among rows with the same keys (NULL for the last).

    ``order`` must be distinct within a key. The rows are range-partitioned on
    (keys, order), so one key's rows may span several chunks and no key has to fit in one
    task; the next value is taken within each chunk, and a chunk's last row takes the first
    value of the key's next chunk from a small per-chunk summary. Range boundaries come from
    a sample, so the chunked rows are checkpointed (to the shared checkpoint folder) before
    both uses, which then see the same chunks.
    """
    scratch_root(df.sparkSession)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[col(k) for k in keys], col(order)).withColumn(
        "__chunk", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("__chunk", *[col(k) for k in keys]).orderBy(col(order))
    local = ranged.withColumn(out, F.lead(col(order)).over(within))
    bounds = ranged.groupBy(*[col(k) for k in keys], "__chunk").agg(
        F.min(col(order)).alias("__first"), F.max(col(order)).alias("__last"))
    following = Window.partitionBy(*[col(k) for k in keys]).orderBy("__chunk")
    bounds = bounds.withColumn("__next_first", F.lead("__first").over(following)).drop("__first")
    joined = local.join(bounds, list(keys) + ["__chunk"], "left")
    fixed = F.when(col(out).isNull() & (col(order) == F.col("__last")), F.col("__next_first")).otherwise(col(out))
    return joined.withColumn(out, fixed).select(*df.columns, out)
