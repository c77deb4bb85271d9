"""The plant profile job: one wide row per power plant.

Three branches are built from the registry extracts and joined by plant **name**:

* the master: each plant with its control-centre company, owner, group, municipality and
  plant-type names looked up;
* the unit counts: generating units per plant name, where a plant without units counts 1;
* the attributes: text values reached through the chain plant -> type-3 installation ->
  data sheet -> sheet value -> standard field -> technical item -> concept, limited to the
  29 published concepts, reduced to the first value per plant name and label and pivoted
  into one column per label.

Plants sharing a name share one count and one set of attributes; plants with a NULL name or
no published attribute are not in the profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridhouse.operators.columns import filter_equals, filter_in, select_columns
from gridhouse.operators.joins import (
    attach_by_key,
    expand_children,
    inner_lookup,
    join_chain,
    left_lookup,
    role_lookup,
)
from gridhouse.operators.quality import missing_attributes
from gridhouse.operators.reshape import count_by, keep_first, ordering, pivot_attributes
from gridhouse.plans.profile_spec import (
    MASTER_COLUMNS,
    PROFILE_CONCEPT_IDS,
    PROFILE_LABELS,
    UNIT_COUNT_COLUMN,
    profile_columns,
)
from gridhouse.plans.registry_checks import require_declared_sources
from gridhouse.plans.sql_text import quoted_name, text_literal
from gridhouse.session import new_scratch_dir
from gridhouse.sinks.parquet import publish_table
from gridhouse.sources.parquet import SourceRoot
from gridhouse.sources.schemas import REGISTRY_TABLES

ATTRIBUTE_TYPE = 3
UNIT_TYPE = 4

ATTRIBUTE_COLUMNS = [
    "id_central",
    "id_instalacion",
    "id_ftaplicada",
    "id_fte_dato",
    "centralnombre",
    "id_concepto",
    "conceptonombre",
    "fta_datovalortexto",
]


# ---------------------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------------------

def company_groups(empresas: DataFrame) -> DataFrame:
    """The company-group lookup derived from the companies table.

    One row per non-NULL ``id_grupo``: the smallest non-NULL spelling of its name in binary
    order, the number of distinct spellings (drift) and the number of companies.
    """
    return (
        empresas.where(F.col("id_grupo").isNotNull())
        .groupBy("id_grupo")
        .agg(
            F.min("gruponombre").alias("gruponombre"),
            F.count_distinct("gruponombre").alias("spellings"),
            F.count(F.lit(1)).alias("companies"),
        )
    )


def plant_master(
    centrales: DataFrame,
    empresas: DataFrame,
    groups: DataFrame,
    comunas: DataFrame,
    centrales_tipos: DataFrame,
) -> DataFrame:
    """Every plant with its looked-up names; a NULL or unmatched key gives NULL."""
    plants = centrales.select(
        "id_central", "centralnombre", "centralnemotecnico", "centraldescripcion",
        "id_propietario", "id_centrocontrol", "id_coordinado", "id_comuna", "id_centraltipo",
    )
    companies = empresas.select("id_empresa", "empresanombre")
    out = role_lookup(
        plants,
        companies,
        "id_empresa",
        {
            "id_centrocontrol": {"empresanombre": "empresanombre"},
            "id_propietario": {"empresanombre": "propietario"},
        },
    )
    out = left_lookup(out, groups.select("id_grupo", "gruponombre"), "id_coordinado", "id_grupo")
    out = left_lookup(out, comunas.select("id_comuna", "comunanombre"), "id_comuna", "id_comuna")
    out = left_lookup(
        out,
        centrales_tipos.select("id_centraltipo", "centraltiponombre"),
        "id_centraltipo",
        "id_centraltipo",
    )
    return select_columns(out, MASTER_COLUMNS)


# ---------------------------------------------------------------------------------------
# Attributes
# ---------------------------------------------------------------------------------------

def plant_sheets(
    centrales: DataFrame,
    instalaciones: DataFrame,
    ft_aplicadas: DataFrame,
    installation_type: int = ATTRIBUTE_TYPE,
) -> DataFrame:
    """Data sheets of each plant's installations of one type, with the plant's name."""
    plants = centrales.select("id_central", "centralnombre")
    installations = instalaciones.where(F.col("id_instalaciontipo") == installation_type).select(
        "id_central", "id_instalacion"
    )
    sheets = ft_aplicadas.select("id_ftaplicada", "id_instalacion")
    out = inner_lookup(plants, installations, "id_central", "id_central")
    return inner_lookup(out, sheets, "id_instalacion", "id_instalacion")


def plant_attributes(
    centrales: DataFrame,
    instalaciones: DataFrame,
    ft_aplicadas: DataFrame,
    ft_aplicada_datos: DataFrame,
    ft_estandar_datos: DataFrame,
    datos_tecnicos: DataFrame,
    conceptos: DataFrame,
    concept_ids: Sequence[int] = PROFILE_CONCEPT_IDS,
    more: Sequence[str] = (),
) -> DataFrame:
    """Long attribute rows: one per match of the six-hop chain, allow-listed concepts only.

    The sheet values meet the fields, items and concepts in turn, each small enough for the
    planner to broadcast, then the values meet the plants' sheets on the sheet id, so the largest table is
    shuffled at most once, and not at all when it is bucketed on the sheet id. Repeated value rows stay
    repeated; NULL keys match nothing; values are copied as stored. ``more`` names further columns
    of the sheet values to keep.
    """
    values = ft_aplicada_datos.select("id_ftaplicada", "id_fte_dato", "fta_datovalortexto", *more)
    fields = ft_estandar_datos.select("id_fte_dato", "id_datotecnico")
    items = filter_in(datos_tecnicos, "id_concepto", concept_ids).select("id_datotecnico", "id_concepto")
    concepts = filter_in(conceptos, "id_concepto", concept_ids).select("id_concepto", "conceptonombre")
    sheets = plant_sheets(centrales, instalaciones, ft_aplicadas)
    hops = [(fields, "id_fte_dato"), (items, "id_datotecnico"), (concepts, "id_concepto"), (sheets, "id_ftaplicada")]
    out = join_chain(values, [(table, key, key) for table, key in hops])
    return select_columns(out, [*ATTRIBUTE_COLUMNS, *more])


def first_value_order():
    """The fixed order deciding which duplicate attribute value survives."""
    return ordering(
        "id_central", "id_instalacion", "id_ftaplicada", "id_fte_dato", "fta_datovalortexto",
        nulls_last=["fta_datovalortexto"],
    )


def first_attributes(attributes: DataFrame) -> DataFrame:
    """One value per (plant name, concept name): the first in the fixed order, even if NULL."""
    return keep_first(
        attributes,
        ["centralnombre", "conceptonombre"],
        first_value_order(),
        columns=["centralnombre", "conceptonombre", "id_concepto", "fta_datovalortexto"],
    )


# ---------------------------------------------------------------------------------------
# Units
# ---------------------------------------------------------------------------------------

def _units_per_plant(instalaciones: DataFrame) -> DataFrame:
    """Generating units per plant id; units without a plant form no group."""
    return count_by(filter_equals(instalaciones, "id_instalaciontipo", UNIT_TYPE), "id_central", "units")


def plant_unit_counts(centrales: DataFrame, instalaciones: DataFrame) -> DataFrame:
    """Generating units per plant name as the profile reports them.

    Each plant contributes its number of type-4 installations, or 1 when it has none, and
    namesakes are added together; plants with a NULL name are left out. Units are counted
    per plant before the join, so no plant-by-unit rows are materialised.
    """
    plants = centrales.where(F.col("centralnombre").isNotNull()).select("id_central", "centralnombre")
    per_plant = left_lookup(plants, _units_per_plant(instalaciones), "id_central", "id_central")
    return per_plant.groupBy("centralnombre").agg(
        F.sum(F.coalesce(F.col("units"), F.lit(1))).cast("bigint").alias(UNIT_COUNT_COLUMN)
    )


def plant_unit_counts_exact(centrales: DataFrame, instalaciones: DataFrame) -> DataFrame:
    """Real generating units per plant id, 0 for plants without any."""
    plants = centrales.select("id_central", "centralnombre")
    out = left_lookup(plants, _units_per_plant(instalaciones), "id_central", "id_central")
    return out.select(
        "id_central", "centralnombre",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias(UNIT_COUNT_COLUMN),
    )


def plant_units_expanded(centrales: DataFrame, instalaciones: DataFrame) -> DataFrame:
    """Each plant with each of its generating units; a plant without units keeps one row."""
    plants = centrales.select("id_central", "centralnombre")
    units = filter_equals(instalaciones, "id_instalaciontipo", UNIT_TYPE).select(
        "id_central", "id_instalacion", "instalacionnombre"
    )
    return expand_children(plants, units, "id_central", "id_central").select(
        "id_central", "centralnombre", "id_instalacion", "instalacionnombre"
    )


# ---------------------------------------------------------------------------------------
# Profile
# ---------------------------------------------------------------------------------------

def missing_attribute_labels(attributes: DataFrame, labels: Sequence[str] = PROFILE_LABELS) -> DataFrame:
    """Per required label, how many allowed attribute rows carry it (exact text)."""
    return missing_attributes(attributes, "conceptonombre", labels)


def attribute_pivot(attributes: DataFrame, labels: Sequence[str] = PROFILE_LABELS) -> DataFrame:
    """One row per plant name with one column per label: the first value of that label.

    Dedup and pivot run as one grouped aggregation on the plant name.
    """
    return pivot_attributes(
        attributes, "centralnombre", "conceptonombre", "fta_datovalortexto", labels,
        first_value_order(),
    )


def assemble_profile(
    master: DataFrame,
    unit_counts: DataFrame,
    pivot: DataFrame,
    labels: Sequence[str] = PROFILE_LABELS,
) -> DataFrame:
    """Attach the counts and the pivot to the master by plant name, in profile column order."""
    out = attach_by_key(master, unit_counts, "centralnombre")
    out = attach_by_key(out, pivot, "centralnombre")
    return select_columns(out, profile_columns(list(labels)))


def plant_profile_from(sources: SourceRoot, labels: Sequence[str] = PROFILE_LABELS,
                       concept_ids: Sequence[int] = PROFILE_CONCEPT_IDS) -> DataFrame:
    """Build the 39-column plant profile from a root of registry extracts."""
    master, counts = plants_from(sources)
    return assemble_profile(master, counts, attribute_pivot(attributes_from(sources, concept_ids), labels), labels)


def plants_from(sources: SourceRoot) -> tuple[DataFrame, DataFrame]:
    """The plants with their looked-up names, and the unit counts by plant name."""
    s = sources
    master = plant_master(s["centrales"], s["empresas"], company_groups(s["empresas"]),
                          s["comunas"], s["centrales_tipos"])
    return master, plant_unit_counts(s["centrales"], s["instalaciones"])


def attributes_from(sources: SourceRoot, concept_ids: Sequence[int] = PROFILE_CONCEPT_IDS,
                    more: Sequence[str] = ()) -> DataFrame:
    s = sources
    return plant_attributes(s["centrales"], s["instalaciones"], s["ft_aplicadas"],
                            s["ft_aplicada_datos"], s["ft_estandar_datos"], s["datos_tecnicos"],
                            s["conceptos"], concept_ids, more)


class MissingLabels(RuntimeError):
    """Raised when a required profile label occurs in no allowed attribute row."""


def check_labels(attributes: DataFrame, labels: Sequence[str] = PROFILE_LABELS) -> None:
    """Fail, naming the labels, when any required label is absent from the attributes."""
    absent = [r["label"] for r in missing_attribute_labels(attributes, labels)
              .where(~F.col("present")).select("label").collect()]
    if absent:
        raise MissingLabels(f"required attribute labels absent: {absent}")


def publish_plant_profile(
    sources: SourceRoot,
    path: str,
    database: str,
    table: str = "plant_profile",
    mode: str = "overwrite",
    groups: DataFrame | None = None,
    count: Observation | None = None,
) -> DataFrame:
    """Check the sources, build the profile, block on missing labels, and publish it.

    Column names are written verbatim; an append or partition overwrite may add columns to
    the stored table, never change a type. The attribute rows are persisted because the
    label check and the profile both read them. ``groups`` is a table of company groups
    (``id_grupo, gruponombre``); without it the names come from the companies. ``count`` takes
    the number of plants written, as ``row_count``.
    """
    require_declared_sources(sources, REGISTRY_TABLES)
    attrs = attributes_from(sources).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_labels(attrs)
        s = sources
        named_groups = company_groups(s["empresas"]) if groups is None else groups
        master = plant_master(s["centrales"], s["empresas"], named_groups,
                              s["comunas"], s["centrales_tipos"])
        counts = plant_unit_counts(s["centrales"], s["instalaciones"])
        profile = assemble_profile(master, counts, attribute_pivot(attrs))
        published = publish_table(profile, path, database, table, mode, count=count)
    finally:
        attrs.unpersist()
    return select_columns(published, profile_columns())


# ---------------------------------------------------------------------------------------
# Runners over a root of extracts
# ---------------------------------------------------------------------------------------

def run_company_groups(spark: SparkSession, root: str) -> DataFrame:
    return company_groups(SourceRoot(spark, root)["empresas"])


def run_plant_master(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return plant_master(s["centrales"], s["empresas"], company_groups(s["empresas"]),
                        s["comunas"], s["centrales_tipos"])


def run_plant_attributes(spark: SparkSession, root: str) -> DataFrame:
    return attributes_from(SourceRoot(spark, root))


def run_plant_attributes_first(spark: SparkSession, root: str) -> DataFrame:
    return first_attributes(attributes_from(SourceRoot(spark, root)))


def run_plant_unit_counts(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return plant_unit_counts(s["centrales"], s["instalaciones"])


def run_plant_unit_counts_exact(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return plant_unit_counts_exact(s["centrales"], s["instalaciones"])


def run_plant_units_expanded(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return plant_units_expanded(s["centrales"], s["instalaciones"])


def run_missing_attribute_labels(spark: SparkSession, root: str) -> DataFrame:
    return missing_attribute_labels(attributes_from(SourceRoot(spark, root)))


def run_plant_profile(spark: SparkSession, root: str) -> DataFrame:
    return plant_profile_from(SourceRoot(spark, root))


def run_plant_profile_publish(spark: SparkSession, root: str, out_dir: str | None = None,
                              database: str | None = None) -> DataFrame:
    """Publish the profile under the shared scratch folder and return the stored table."""
    out_dir = out_dir or new_scratch_dir(spark, "plant-profile")
    database = database or f"energia_{out_dir.rsplit('-', 1)[-1]}_analytics"
    return publish_plant_profile(SourceRoot(spark, root), f"{out_dir}/plant_profile", database)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names)
# ---------------------------------------------------------------------------------------

_IDS_SQL = ", ".join(str(i) for i in PROFILE_CONCEPT_IDS)

COMPANY_GROUPS_SQL = """
SELECT id_grupo, min(gruponombre) AS gruponombre,
       count(DISTINCT gruponombre) AS spellings, count(*) AS companies
FROM empresas WHERE id_grupo IS NOT NULL GROUP BY id_grupo
"""

PLANT_MASTER_SQL = f"""
WITH g AS ({COMPANY_GROUPS_SQL})
SELECT c.id_central, c.centralnombre, cc.empresanombre, o.empresanombre AS propietario,
       g.gruponombre, m.comunanombre, t.centraltiponombre, c.centralnemotecnico,
       c.centraldescripcion
FROM centrales c
LEFT JOIN empresas cc ON c.id_centrocontrol = cc.id_empresa
LEFT JOIN empresas o ON c.id_propietario = o.id_empresa
LEFT JOIN g ON c.id_coordinado = g.id_grupo
LEFT JOIN comunas m ON c.id_comuna = m.id_comuna
LEFT JOIN centrales_tipos t ON c.id_centraltipo = t.id_centraltipo
"""

PLANT_ATTRIBUTES_SQL = f"""
SELECT c.id_central, i.id_instalacion, a.id_ftaplicada, d.id_fte_dato, c.centralnombre,
       t.id_concepto, k.conceptonombre, d.fta_datovalortexto
FROM centrales c
JOIN instalaciones i ON c.id_central = i.id_central AND i.id_instalaciontipo = 3
JOIN ft_aplicadas a ON i.id_instalacion = a.id_instalacion
JOIN ft_aplicada_datos d ON a.id_ftaplicada = d.id_ftaplicada
JOIN ft_estandar_datos e ON d.id_fte_dato = e.id_fte_dato
JOIN datos_tecnicos t ON e.id_datotecnico = t.id_datotecnico
JOIN conceptos k ON t.id_concepto = k.id_concepto
WHERE t.id_concepto IN ({_IDS_SQL})
"""

PLANT_ATTRIBUTES_FIRST_SQL = f"""
WITH a AS ({PLANT_ATTRIBUTES_SQL}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY centralnombre, conceptonombre
        ORDER BY id_central, id_instalacion, id_ftaplicada, id_fte_dato,
                 fta_datovalortexto ASC NULLS LAST) AS rn
      FROM a)
SELECT centralnombre, conceptonombre, id_concepto, fta_datovalortexto FROM r WHERE rn = 1
"""

PLANT_UNIT_COUNTS_SQL = """
WITH u AS (SELECT id_central, count(*) AS n FROM instalaciones
           WHERE id_instalaciontipo = 4 AND id_central IS NOT NULL GROUP BY id_central)
SELECT c.centralnombre, CAST(sum(coalesce(u.n, 1)) AS BIGINT) AS cantidad_unidades
FROM centrales c LEFT JOIN u ON c.id_central = u.id_central
WHERE c.centralnombre IS NOT NULL GROUP BY c.centralnombre
"""

PLANT_UNIT_COUNTS_EXACT_SQL = """
SELECT c.id_central, c.centralnombre,
       CAST((SELECT count(*) FROM instalaciones i
             WHERE i.id_central = c.id_central AND i.id_instalaciontipo = 4) AS BIGINT)
         AS cantidad_unidades
FROM centrales c
"""

PLANT_UNITS_EXPANDED_SQL = """
SELECT c.id_central, c.centralnombre, i.id_instalacion, i.instalacionnombre
FROM centrales c
LEFT JOIN instalaciones i ON i.id_central = c.id_central AND i.id_instalaciontipo = 4
"""

_LABELS_VALUES_SQL = ", ".join(f"({text_literal(label)})" for label in PROFILE_LABELS)

MISSING_ATTRIBUTE_LABELS_SQL = f"""
WITH a AS ({PLANT_ATTRIBUTES_SQL}),
l AS (SELECT * FROM (VALUES {_LABELS_VALUES_SQL}) AS v(label))
SELECT l.label, CAST(count(a.conceptonombre) AS BIGINT) AS attribute_rows,
       count(a.conceptonombre) > 0 AS present
FROM l LEFT JOIN a ON a.conceptonombre = l.label
GROUP BY l.label
"""

_PIVOT_COLUMNS_SQL = ",\n       ".join(
    f"max(CASE WHEN conceptonombre = {text_literal(label)} THEN fta_datovalortexto END) "
    f"AS {quoted_name(label)}"
    for label in PROFILE_LABELS
)

_PROFILE_SELECT_SQL = ", ".join(
    (f"m.{c}" if c in MASTER_COLUMNS else "u.cantidad_unidades" if c == UNIT_COUNT_COLUMN
     else f"p.{quoted_name(c)}")
    for c in profile_columns()
)


def plant_profile_sql(sheet_values: str = "ft_aplicada_datos") -> str:
    """Reference SQL of the profile; ``sheet_values`` names the sheet-value relation."""
    attributes = PLANT_ATTRIBUTES_SQL.replace("JOIN ft_aplicada_datos d", f"JOIN {sheet_values} d")
    return f"""
WITH m AS ({PLANT_MASTER_SQL}),
u AS ({PLANT_UNIT_COUNTS_SQL}),
a AS ({attributes}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY centralnombre, conceptonombre
        ORDER BY id_central, id_instalacion, id_ftaplicada, id_fte_dato,
                 fta_datovalortexto ASC NULLS LAST) AS rn
      FROM a),
p AS (SELECT centralnombre,
       {_PIVOT_COLUMNS_SQL}
      FROM r WHERE rn = 1 GROUP BY centralnombre)
SELECT {_PROFILE_SELECT_SQL}
FROM m JOIN u ON m.centralnombre = u.centralnombre JOIN p ON m.centralnombre = p.centralnombre
"""


PLANT_PROFILE_SQL = plant_profile_sql()
