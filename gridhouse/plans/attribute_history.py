"""Current values and change history of the data-sheet fields, and profile change logs.

Sheet values are revised by appending rows; the modification time, not the file order,
decides which value is current. Current values are kept in a stored table that each batch
or stream of changes is merged into, the full history as validity intervals (type-2 slowly changing
dimension), and a change log lists which profile cells differ between two builds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.operators.columns import col
from gridhouse.operators.joins import attach_by_key
from gridhouse.operators.reshape import next_in_order
from gridhouse.plans.plant_profile import attributes_from, first_value_order, plant_profile_sql, plants_from
from gridhouse.plans.profile_spec import PROFILE_LABELS, profile_columns
from gridhouse.session import new_scratch_dir
from gridhouse.sinks.keyed import KeyedTable
from gridhouse.plans.sql_text import quoted_name, text_literal
from gridhouse.sources.parquet import SourceRoot
from gridhouse.sources.schemas import declared_schema

KEYS = ["id_ftaplicada", "id_fte_dato"]
VALUE = "fta_datovalortexto"
MODIFIED = "fta_fechamodificacion"
CURRENT_COLUMNS = KEYS + [VALUE, MODIFIED]


# ---------------------------------------------------------------------------------------
# Current values
# ---------------------------------------------------------------------------------------

def latest_first() -> Column:
    """Ordering under which the current value of a field sorts first.

    Latest modification time first, a NULL time counting as earliest; among equal times,
    the smallest value in binary order, NULL last. The order is total, so merging batches
    in any order gives the same winner.
    """
    ts = F.col(MODIFIED)
    return F.struct(ts.isNull().alias("t_null"), (-F.unix_micros(ts)).alias("t_desc"),
                    F.col(VALUE).isNull().alias("v_null"), F.col(VALUE).alias("v"))


def current_values(changes: DataFrame) -> DataFrame:
    """One row per (sheet, field) with a non-NULL field: its current value and time.

    A grouped ``min_by``, combined map-side, so heavily revised fields cost no more than
    one partial row per task.
    """
    rows = changes.where(F.col("id_fte_dato").isNotNull()).select(*CURRENT_COLUMNS)
    pick = F.min_by(F.struct(F.col(VALUE), F.col(MODIFIED)), latest_first()).alias("__c")
    return rows.groupBy(*KEYS).agg(pick).select(
        *KEYS, F.col(f"__c.{VALUE}").alias(VALUE), F.col(f"__c.{MODIFIED}").alias(MODIFIED))


def merge_current_values(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into the current values (idempotent; order-free)."""
    batch = changes.select(*CURRENT_COLUMNS)
    return current_values(batch if current is None else current.select(*CURRENT_COLUMNS).unionByName(batch))


def current_values_table(spark: SparkSession, table_root: str) -> KeyedTable:
    """The stored current values; batch jobs and the value stream change the same table."""
    return KeyedTable(spark, table_root, declared_schema("ft_aplicada_datos"), KEYS, current_values)


def upsert_current_values(spark: SparkSession, changes: DataFrame, table_root: str) -> DataFrame:
    """Merge ``changes`` into the current-values table at ``table_root`` and return it.

    Only the buckets of the changed fields are rewritten.
    """
    table = current_values_table(spark, table_root)
    table.upsert(changes.where(F.col("id_fte_dato").isNotNull()))
    return table.read()


# ---------------------------------------------------------------------------------------
# History
# ---------------------------------------------------------------------------------------

HISTORY_COLUMNS = KEYS + [VALUE, "valid_from", "valid_to", "is_current"]


def versions(changes: DataFrame) -> DataFrame:
    """One version per (sheet, field, modification time): the smallest value, NULL last."""
    rows = changes.where(F.col("id_fte_dato").isNotNull() & F.col(MODIFIED).isNotNull())
    return rows.groupBy(*KEYS, F.col(MODIFIED).alias("valid_from")).agg(F.min(VALUE).alias(VALUE))


def close_versions(v: DataFrame) -> DataFrame:
    """Give each version the start of the next one as its end; the last stays open.

    The next start is found by :func:`next_in_order`, so a field with very many versions
    is spread over several tasks.
    """
    closed = next_in_order(v.select(*KEYS, VALUE, "valid_from"), KEYS, "valid_from", "valid_to")
    return closed.select(*KEYS, VALUE, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def attribute_value_history(changes: DataFrame) -> DataFrame:
    """The full validity-interval history of every sheet field."""
    return close_versions(versions(changes))


def merge_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to an existing history.

    Fields the batch does not touch keep their rows; for touched fields the stored versions
    and the new ones are re-sequenced, which closes the previously open version when a newer
    one arrives (and slots a late one into place).
    """
    new = versions(changes)
    touched = new.select(*KEYS).distinct()
    untouched = history.join(touched, KEYS, "left_anti").select(*HISTORY_COLUMNS)
    stored = history.join(touched, KEYS, "left_semi").select(*KEYS, VALUE, "valid_from")
    combined = stored.unionByName(new.select(*KEYS, VALUE, "valid_from"))
    resolved = combined.groupBy(*KEYS, "valid_from").agg(F.min(VALUE).alias(VALUE))
    return untouched.unionByName(close_versions(resolved))


# ---------------------------------------------------------------------------------------
# Profile change log
# ---------------------------------------------------------------------------------------

# Modification time separating the earlier profile build from the later one.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def profile_changes(old: DataFrame, new: DataFrame, key: str = "id_central") -> DataFrame:
    """Cells that differ between two builds of a table with a unique key.

    The builds are matched with one full outer join on the key; each row then yields one
    entry per column, kept when the plant is only in one build ('added' or 'removed') or
    when the two values differ, NULL-safe ('updated'). Values are shown as text.
    """
    columns = [c for c in new.columns if c != key]
    o = old.select(col(key).alias("__k"), F.lit(True).alias("__in_old"),
                   *[col(c).cast("string").alias(f"o{i}") for i, c in enumerate(columns)])
    n = new.select(col(key).alias("__k"), F.lit(True).alias("__in_new"),
                   *[col(c).cast("string").alias(f"n{i}") for i, c in enumerate(columns)])
    both = o.join(n, "__k", "full")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o{i}").alias("old_value"),
                 F.col(f"n{i}").alias("new_value"))
        for i, c in enumerate(columns)
    ])).alias("__cell")
    change = (F.when(F.col("__in_old").isNull(), F.lit("added"))
              .when(F.col("__in_new").isNull(), F.lit("removed"))
              .when(~F.col("__cell.old_value").eqNullSafe(F.col("__cell.new_value")), F.lit("updated")))
    exploded = both.select(F.col("__k").alias(key), "__in_old", "__in_new", cells)
    return exploded.select(key, "__cell.column_name", "__cell.old_value", "__cell.new_value",
                           change.alias("change")).where(F.col("change").isNotNull())


def attribute_builds(attributes: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each plant name's published attributes now and as known before ``cutoff``.

    ``attributes`` holds the modification time; values without one were always known. Returns
    ``centralnombre``, ``known`` (there was any attribute before) and ``values``, a map from
    label to its first value in either build. Both builds come from one aggregation.
    """
    before = F.col(MODIFIED).isNull() | (F.col(MODIFIED) < F.lit(cutoff))
    order = first_value_order()
    per_label = attributes.groupBy("centralnombre", "conceptonombre").agg(
        F.min_by(VALUE, order).alias("new"), F.min_by(VALUE, F.when(before, order)).alias("old"), F.bool_or(before).alias("known"))
    entry = F.when(F.col("conceptonombre").isin(PROFILE_LABELS), F.struct("conceptonombre", F.struct("old", "new")))
    values = F.map_from_entries(F.collect_list(entry))
    return per_label.groupBy("centralnombre").agg(F.bool_or("known").alias("known"), values.alias("values"))


def plant_profile_change_log(sources: SourceRoot, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Profile cells changed between the build from values known before ``cutoff`` and now.

    Only the attributes depend on the cutoff, so every source is read once. Values are never
    withdrawn: a plant can enter the profile, but not leave it.
    """
    master, counts = plants_from(sources)
    builds = attribute_builds(attributes_from(sources, more=[MODIFIED]), cutoff)
    plants = attach_by_key(attach_by_key(master, counts, "centralnombre"), builds, "centralnombre")
    cells = []
    for name in profile_columns():
        if name in PROFILE_LABELS:
            value = F.try_element_at("values", F.lit(name))
            cells.append(F.struct(F.lit(name).alias("column_name"), value["old"].alias("old_value"), value["new"].alias("new_value")))
        elif name != "id_central":
            now = col(name).cast("string")
            cells.append(F.struct(F.lit(name).alias("column_name"), F.when(F.col("known"), now).alias("old_value"), now.alias("new_value")))
    change = F.when(~F.col("known"), "added").when(~F.col("old_value").eqNullSafe(F.col("new_value")), "updated")
    return plants.select("id_central", "known", F.inline(F.array(*cells))).select(
        "id_central", "column_name", "old_value", "new_value", change.alias("change")).where("change IS NOT NULL")


# ---------------------------------------------------------------------------------------
# Runners
# ---------------------------------------------------------------------------------------

def run_latest_attribute_values(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    table_root = table_root or new_scratch_dir(spark, "current-values")
    return upsert_current_values(spark, SourceRoot(spark, root)["ft_aplicada_datos"], table_root)


def run_attribute_value_history(spark: SparkSession, root: str) -> DataFrame:
    return attribute_value_history(SourceRoot(spark, root)["ft_aplicada_datos"])


def run_plant_profile_change_log(spark: SparkSession, root: str) -> DataFrame:
    return plant_profile_change_log(SourceRoot(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

LATEST_ATTRIBUTE_VALUES_SQL = """
SELECT id_ftaplicada, id_fte_dato, fta_datovalortexto, fta_fechamodificacion FROM (
  SELECT *, row_number() OVER (PARTITION BY id_ftaplicada, id_fte_dato
    ORDER BY fta_fechamodificacion DESC NULLS LAST, fta_datovalortexto ASC NULLS LAST) AS rn
  FROM ft_aplicada_datos WHERE id_fte_dato IS NOT NULL) WHERE rn = 1
"""

ATTRIBUTE_VALUE_HISTORY_SQL = """
WITH v AS (SELECT id_ftaplicada, id_fte_dato, fta_fechamodificacion AS valid_from,
                  min(fta_datovalortexto) AS fta_datovalortexto
           FROM ft_aplicada_datos
           WHERE id_fte_dato IS NOT NULL AND fta_fechamodificacion IS NOT NULL GROUP BY ALL)
SELECT id_ftaplicada, id_fte_dato, fta_datovalortexto, valid_from,
       lead(valid_from) OVER (PARTITION BY id_ftaplicada, id_fte_dato ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id_ftaplicada, id_fte_dato ORDER BY valid_from) IS NULL AS is_current
FROM v
"""


def _change_log_sql(cutoff: dt.datetime = DEFAULT_CUTOFF) -> str:
    cut = cutoff.strftime("%Y-%m-%d %H:%M:%S")
    old_values = (f"(SELECT * FROM ft_aplicada_datos WHERE fta_fechamodificacion IS NULL "
                  f"OR fta_fechamodificacion < TIMESTAMPTZ '{cut}+00')")
    columns = [c for c in profile_columns() if c != "id_central"]

    parts = "\nUNION ALL ".join(
        f"SELECT coalesce(o.id_central, n.id_central) AS id_central, {text_literal(c)} AS column_name, "
        f"CAST(o.{quoted_name(c)} AS VARCHAR) AS old_value, CAST(n.{quoted_name(c)} AS VARCHAR) AS new_value, "
        f"CASE WHEN o.id_central IS NULL THEN 'added' WHEN n.id_central IS NULL THEN 'removed' "
        f"WHEN CAST(o.{quoted_name(c)} AS VARCHAR) IS DISTINCT FROM CAST(n.{quoted_name(c)} AS VARCHAR) THEN 'updated' END AS change "
        f"FROM o FULL JOIN n ON o.id_central = n.id_central"
        for c in columns)
    return (f"WITH o AS ({plant_profile_sql(old_values)}),\nn AS ({plant_profile_sql()})\n"
            f"SELECT * FROM ({parts}) WHERE change IS NOT NULL")


PLANT_PROFILE_CHANGE_LOG_SQL = _change_log_sql()
