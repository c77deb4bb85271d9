"""Checks and small reports over the plant registry extracts.

They run before the plant profile and the dimensions are built: whether the sources have
their declared schema, how many rows repeat, which foreign keys dangle, which names collide
once normalised, how completely data sheets are filled in, and simple counts per owner,
municipality and plant type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.functions.text import name_key
from gridhouse.operators.joins import inner_lookup, left_lookup
from gridhouse.operators.sketches import distinct_estimate, distinct_sketch
from gridhouse.plans.profile_spec import PROFILE_CONCEPT_IDS
from gridhouse.sources.parquet import SourceRoot
from gridhouse.sources.schemas import DECLARED_COLUMNS, RAW_TABLES, SOURCE_TABLES


# ---------------------------------------------------------------------------------------
# Schemas, duplicates, references
# ---------------------------------------------------------------------------------------


class SourceSchemaError(RuntimeError):
    """Raised when an input lacks a declared column, has another type, or an extra column."""


# Foreign keys of the registry: (child table, child column, parent table, parent column).
REGISTRY_REFERENCES = [
    ("instalaciones", "id_central", "centrales", "id_central"),
    ("ft_aplicadas", "id_instalacion", "instalaciones", "id_instalacion"),
    ("ft_aplicada_datos", "id_ftaplicada", "ft_aplicadas", "id_ftaplicada"),
    ("ft_aplicada_datos", "id_fte_dato", "ft_estandar_datos", "id_fte_dato"),
    ("ft_estandar_datos", "id_datotecnico", "datos_tecnicos", "id_datotecnico"),
    ("datos_tecnicos", "id_concepto", "conceptos", "id_concepto"),
    ("centrales", "id_propietario", "empresas", "id_empresa"),
    ("centrales", "id_centrocontrol", "empresas", "id_empresa"),
    ("centrales", "id_coordinado", "empresas", "id_grupo"),
    ("centrales", "id_comuna", "comunas", "id_comuna"),
    ("centrales", "id_centraltipo", "centrales_tipos", "id_centraltipo"),
]


# ---------------------------------------------------------------------------------------
# Name collisions
# ---------------------------------------------------------------------------------------

def _collisions(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Per normalised name: holders, distinct raw spellings, largest holders of one spelling."""
    keyed = df.where(F.col(name_col).isNotNull()).select(
        F.col(id_col), F.col(name_col), name_key(F.col(name_col)).alias("name_key"))
    per_spelling = keyed.groupBy("name_key", name_col).agg(
        F.count(F.lit(1)).alias("n"), F.min(id_col).alias("min_id"))
    return per_spelling.groupBy("name_key").agg(
        F.sum("n").cast("bigint").alias("holders"),
        F.count(F.lit(1)).alias("spellings"),
        F.max("n").alias("max_per_spelling"),
        F.min("min_id").alias("min_id"),
    ).where(F.col("holders") >= 2)


def namesake_plants(centrales: DataFrame) -> DataFrame:
    """Plant names shared by several plants, exactly or after normalisation."""
    c = _collisions(centrales, "id_central", "centralnombre")
    return c.select("name_key", F.col("holders").alias("plants"), "spellings",
                    (F.col("max_per_spelling") >= 2).alias("exact_shared"),
                    F.col("min_id").alias("min_id_central"))


def company_name_variants(empresas: DataFrame) -> DataFrame:
    """Company names registered under several ids, exactly or after normalisation."""
    c = _collisions(empresas, "id_empresa", "empresanombre")
    return c.select("name_key", F.col("holders").alias("companies"), "spellings",
                    F.col("min_id").alias("min_id_empresa"))


def concept_label_collisions(conceptos: DataFrame,
                             allowed_ids: Sequence[int] = PROFILE_CONCEPT_IDS) -> DataFrame:
    """Concept names shared by several concept ids, and how many of them are published."""
    keyed = conceptos.where(F.col("conceptonombre").isNotNull()).select(
        "id_concepto", "conceptonombre", name_key(F.col("conceptonombre")).alias("name_key"))
    per_spelling = keyed.groupBy("name_key", "conceptonombre").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("id_concepto").isin(list(allowed_ids)), F.lit(1))).alias("a"))
    return per_spelling.groupBy("name_key").agg(
        F.sum("n").cast("bigint").alias("concepts"),
        F.sum("a").cast("bigint").alias("allowed"),
        F.count(F.lit(1)).alias("spellings"),
    ).where(F.col("concepts") >= 2)


# ---------------------------------------------------------------------------------------
# Sheets and fields
# ---------------------------------------------------------------------------------------

def is_filled(c):
    """Non-NULL and not empty once surrounding white space is removed."""
    return c.isNotNull() & (F.regexp_replace(c, r"(?U)^\s+|\s+$", "") != "")


def standard_field_concepts(ft_estandar_datos: DataFrame, datos_tecnicos: DataFrame,
                            conceptos: DataFrame,
                            allowed_ids: Sequence[int] = PROFILE_CONCEPT_IDS) -> DataFrame:
    """Each standard field with its technical item and concept, flagged when published."""
    fields = ft_estandar_datos.select("id_fte_dato", "id_ftestandar", "id_datotecnico")
    out = inner_lookup(fields, datos_tecnicos.select("id_datotecnico", "id_concepto"),
                       "id_datotecnico", "id_datotecnico")
    out = inner_lookup(out, conceptos.select("id_concepto", "conceptonombre"), "id_concepto", "id_concepto")
    return out.select("id_fte_dato", "id_ftestandar", "id_datotecnico", "id_concepto",
                      "conceptonombre", F.col("id_concepto").isin(list(allowed_ids)).alias("allowed"))


def sheet_completeness(ft_aplicadas: DataFrame, ft_aplicada_datos: DataFrame,
                       ft_estandar_datos: DataFrame) -> DataFrame:
    """Share of its standard's fields each applied sheet has filled in."""
    fields = ft_estandar_datos.select("id_fte_dato", F.col("id_ftestandar").alias("field_std"))
    per_std = fields.where(F.col("field_std").isNotNull()).groupBy("field_std").agg(
        F.count(F.lit(1)).alias("standard_fields"))
    filled = (ft_aplicada_datos.where(is_filled(F.col("fta_datovalortexto")))
              .select("id_ftaplicada", "id_fte_dato").distinct())
    sheets = ft_aplicadas.select("id_ftaplicada", "id_ftestandar")
    matched = inner_lookup(inner_lookup(filled, fields, "id_fte_dato", "id_fte_dato"),
                           sheets.withColumnRenamed("id_ftaplicada", "sheet"), "id_ftaplicada", "sheet")
    per_sheet = (matched.where(F.col("field_std") == F.col("id_ftestandar"))
                 .groupBy("id_ftaplicada").agg(F.count(F.lit(1)).alias("filled_fields")))
    out = left_lookup(sheets, per_std, "id_ftestandar", "field_std")
    out = left_lookup(out, per_sheet, "id_ftaplicada", "id_ftaplicada")
    std = F.coalesce(F.col("standard_fields"), F.lit(0)).cast("bigint")
    filled_n = F.coalesce(F.col("filled_fields"), F.lit(0)).cast("bigint")
    return out.select("id_ftaplicada", "id_ftestandar", std.alias("standard_fields"),
                      filled_n.alias("filled_fields"),
                      F.when(std > 0, filled_n / std).alias("completeness"))


def sheet_value_conflicts(ft_aplicada_datos: DataFrame) -> DataFrame:
    """Sheet fields holding two or more distinct values (NULL counts as one value)."""
    keys = ["id_ftaplicada", "id_fte_dato"]
    per_value = (ft_aplicada_datos.where(F.col("id_fte_dato").isNotNull())
                 .groupBy(*keys, "fta_datovalortexto").agg(F.count(F.lit(1)).alias("n")))
    g = per_value.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("value_rows"),
                                     F.count(F.lit(1)).alias("distinct_values"))
    return g.where(F.col("distinct_values") >= 2)


def approx_field_value_cardinality(ft_aplicada_datos: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct values and exact row count per standard field (theta sketches)."""
    g = ft_aplicada_datos.where(F.col("id_fte_dato").isNotNull()).groupBy("id_fte_dato").agg(
        distinct_sketch(F.col("fta_datovalortexto"), lg_nom_entries).alias("__s"),
        F.count(F.lit(1)).alias("value_rows"))
    return g.select("id_fte_dato",
                    distinct_estimate(F.col("__s")).alias("distinct_values"),
                    "value_rows")


# ---------------------------------------------------------------------------------------
# Counts
# ---------------------------------------------------------------------------------------

# Installation types reported in their own column; the rest are counted together.
INSTALLATION_TYPES = [1, 2, 3, 4, 5, 7, 8]


def installations_by_type(centrales: DataFrame, instalaciones: DataFrame) -> DataFrame:
    """Per plant, its installations counted by type in one wide row (zeros included)."""
    t = F.col("id_instalaciontipo")
    aggs = [F.count(F.when(t == k, F.lit(1))).alias(f"tipo_{k}") for k in INSTALLATION_TYPES]
    aggs.append(F.count(F.when(t.isNull() | ~t.isin(INSTALLATION_TYPES), F.lit(1))).alias("otros"))
    per_plant = instalaciones.where(F.col("id_central").isNotNull()).groupBy("id_central").agg(*aggs)
    out = left_lookup(centrales.select("id_central"), per_plant, "id_central", "id_central")
    cols = [f"tipo_{k}" for k in INSTALLATION_TYPES] + ["otros"]
    return out.select("id_central", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def plants_per_owner(centrales: DataFrame, empresas: DataFrame) -> DataFrame:
    """Plants per owner company id (NULL its own row), with the owner's name."""
    counts = centrales.groupBy("id_propietario").agg(F.count(F.lit(1)).alias("plants"))
    names = empresas.select("id_empresa", F.col("empresanombre").alias("propietario"))
    return left_lookup(counts, names, "id_propietario", "id_empresa").select(
        "id_propietario", "propietario", "plants")


def plants_per_commune_type(centrales: DataFrame, comunas: DataFrame,
                            centrales_tipos: DataFrame) -> DataFrame:
    """Plants per (municipality, plant type), with both names."""
    counts = centrales.groupBy("id_comuna", "id_centraltipo").agg(F.count(F.lit(1)).alias("plants"))
    out = left_lookup(counts, comunas.select("id_comuna", "comunanombre"), "id_comuna", "id_comuna")
    out = left_lookup(out, centrales_tipos.select("id_centraltipo", "centraltiponombre"),
                      "id_centraltipo", "id_centraltipo")
    return out.select("id_comuna", "comunanombre", "id_centraltipo", "centraltiponombre", "plants")


# ---------------------------------------------------------------------------------------
# Runners
# ---------------------------------------------------------------------------------------


def run_namesake_plants(spark: SparkSession, root: str) -> DataFrame:
    return namesake_plants(SourceRoot(spark, root)["centrales"])


def run_company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return company_name_variants(SourceRoot(spark, root)["empresas"])


def run_concept_label_collisions(spark: SparkSession, root: str) -> DataFrame:
    return concept_label_collisions(SourceRoot(spark, root)["conceptos"])


def run_standard_field_concepts(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return standard_field_concepts(s["ft_estandar_datos"], s["datos_tecnicos"], s["conceptos"])


def run_sheet_completeness(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return sheet_completeness(s["ft_aplicadas"], s["ft_aplicada_datos"], s["ft_estandar_datos"])


def run_sheet_value_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return sheet_value_conflicts(SourceRoot(spark, root)["ft_aplicada_datos"])


def run_approx_field_value_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return approx_field_value_cardinality(SourceRoot(spark, root)["ft_aplicada_datos"])


def run_installations_by_type(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return installations_by_type(s["centrales"], s["instalaciones"])


def run_plants_per_owner(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return plants_per_owner(s["centrales"], s["empresas"])


def run_plants_per_commune_type(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return plants_per_commune_type(s["centrales"], s["comunas"], s["centrales_tipos"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
               "timestamp": "TIMESTAMP WITH TIME ZONE", "date": "DATE"}

_DECLARED_VALUES_SQL = ",\n  ".join(
    f"('{t}', '{c}', '{_DUCK_TYPES[ty]}')" for t in SOURCE_TABLES for c, ty in DECLARED_COLUMNS[t])

_STORED_SQL = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, column_type FROM (DESCRIBE {t})" for t in SOURCE_TABLES)

_COUNTS_SQL = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)

SOURCE_SCHEMA_CHECK_SQL = f"""
WITH d AS (SELECT * FROM (VALUES
  {_DECLARED_VALUES_SQL}) AS v(table_name, column_name, column_type)),
s AS ({_STORED_SQL}),
c AS ({_COUNTS_SQL})
SELECT coalesce(d.table_name, s.table_name) AS table_name,
       coalesce(d.column_name, s.column_name) AS column_name,
       d.column_name IS NOT NULL AS declared,
       s.column_name IS NOT NULL AS present,
       coalesce(d.column_name IS NOT NULL AND s.column_name IS NOT NULL
                AND d.column_type = s.column_type, false) AS type_ok,
       c.row_count
FROM d FULL JOIN s ON d.table_name = s.table_name AND d.column_name = s.column_name
LEFT JOIN c ON c.table_name = coalesce(d.table_name, s.table_name)
"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in RAW_TABLES)

ORPHAN_REFERENCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS rows, "
    f"count(*) FILTER (WHERE {cc} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN "
    f"(SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)) AS orphan_rows FROM {ct}"
    for ct, cc, pt, pc in REGISTRY_REFERENCES)

_KEY_SQL = "lower(regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

NAMESAKE_PLANTS_SQL = f"""
WITH k AS (SELECT id_central, centralnombre, {_KEY_SQL.format(c='centralnombre')} AS name_key
           FROM centrales WHERE centralnombre IS NOT NULL),
s AS (SELECT name_key, centralnombre, count(*) AS n FROM k GROUP BY ALL)
SELECT k.name_key, count(*) AS plants, count(DISTINCT k.centralnombre) AS spellings,
       (SELECT max(n) FROM s WHERE s.name_key = k.name_key) >= 2 AS exact_shared,
       min(k.id_central) AS min_id_central
FROM k GROUP BY k.name_key HAVING count(*) >= 2
"""

COMPANY_NAME_VARIANTS_SQL = f"""
WITH k AS (SELECT id_empresa, empresanombre, {_KEY_SQL.format(c='empresanombre')} AS name_key
           FROM empresas WHERE empresanombre IS NOT NULL)
SELECT name_key, count(*) AS companies, count(DISTINCT empresanombre) AS spellings,
       min(id_empresa) AS min_id_empresa
FROM k GROUP BY name_key HAVING count(*) >= 2
"""

_ALLOWED_SQL = ", ".join(str(i) for i in PROFILE_CONCEPT_IDS)

CONCEPT_LABEL_COLLISIONS_SQL = f"""
WITH k AS (SELECT id_concepto, conceptonombre, {_KEY_SQL.format(c='conceptonombre')} AS name_key
           FROM conceptos WHERE conceptonombre IS NOT NULL)
SELECT name_key, count(*) AS concepts,
       count(*) FILTER (WHERE id_concepto IN ({_ALLOWED_SQL})) AS allowed,
       count(DISTINCT conceptonombre) AS spellings
FROM k GROUP BY name_key HAVING count(*) >= 2
"""

STANDARD_FIELD_CONCEPTS_SQL = f"""
SELECT e.id_fte_dato, e.id_ftestandar, e.id_datotecnico, t.id_concepto, k.conceptonombre,
       t.id_concepto IN ({_ALLOWED_SQL}) AS allowed
FROM ft_estandar_datos e JOIN datos_tecnicos t ON e.id_datotecnico = t.id_datotecnico
JOIN conceptos k ON t.id_concepto = k.id_concepto
"""

SHEET_COMPLETENESS_SQL = """
WITH sf AS (SELECT id_ftestandar, count(*) AS n FROM ft_estandar_datos
            WHERE id_ftestandar IS NOT NULL GROUP BY ALL),
f AS (SELECT a.id_ftaplicada, count(DISTINCT d.id_fte_dato) AS filled
      FROM ft_aplicadas a JOIN ft_aplicada_datos d ON d.id_ftaplicada = a.id_ftaplicada
      JOIN ft_estandar_datos e ON e.id_fte_dato = d.id_fte_dato AND e.id_ftestandar = a.id_ftestandar
      WHERE d.fta_datovalortexto IS NOT NULL AND trim(d.fta_datovalortexto) <> ''
      GROUP BY a.id_ftaplicada)
SELECT a.id_ftaplicada, a.id_ftestandar, coalesce(sf.n, 0) AS standard_fields,
       coalesce(f.filled, 0) AS filled_fields,
       CASE WHEN coalesce(sf.n, 0) > 0 THEN coalesce(f.filled, 0) / sf.n END AS completeness
FROM ft_aplicadas a LEFT JOIN sf ON sf.id_ftestandar = a.id_ftestandar
LEFT JOIN f ON f.id_ftaplicada = a.id_ftaplicada
"""

SHEET_VALUE_CONFLICTS_SQL = """
SELECT id_ftaplicada, id_fte_dato, count(*) AS value_rows,
       count(DISTINCT fta_datovalortexto) + max(CASE WHEN fta_datovalortexto IS NULL THEN 1 ELSE 0 END)
         AS distinct_values
FROM ft_aplicada_datos WHERE id_fte_dato IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT fta_datovalortexto) + max(CASE WHEN fta_datovalortexto IS NULL THEN 1 ELSE 0 END) >= 2
"""

APPROX_FIELD_VALUE_CARDINALITY_SQL = """
SELECT id_fte_dato, count(DISTINCT fta_datovalortexto) AS distinct_values, count(*) AS value_rows
FROM ft_aplicada_datos WHERE id_fte_dato IS NOT NULL GROUP BY ALL
"""

INSTALLATIONS_BY_TYPE_SQL = """
SELECT c.id_central,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo = 1) AS tipo_1,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo = 2) AS tipo_2,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo = 3) AS tipo_3,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo = 4) AS tipo_4,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo = 5) AS tipo_5,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo = 7) AS tipo_7,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo = 8) AS tipo_8,
  count(i.id_instalacion) FILTER (WHERE i.id_instalaciontipo IS NULL
                                  OR i.id_instalaciontipo NOT IN (1, 2, 3, 4, 5, 7, 8)) AS otros
FROM centrales c LEFT JOIN instalaciones i ON i.id_central = c.id_central
GROUP BY c.id_central
"""

PLANTS_PER_OWNER_SQL = """
SELECT c.id_propietario, e.empresanombre AS propietario, count(*) AS plants
FROM centrales c LEFT JOIN empresas e ON e.id_empresa = c.id_propietario
GROUP BY c.id_propietario, e.empresanombre
"""

PLANTS_PER_COMMUNE_TYPE_SQL = """
SELECT c.id_comuna, m.comunanombre, c.id_centraltipo, t.centraltiponombre, count(*) AS plants
FROM centrales c LEFT JOIN comunas m ON m.id_comuna = c.id_comuna
LEFT JOIN centrales_tipos t ON t.id_centraltipo = c.id_centraltipo
GROUP BY ALL
"""
