"""Typed readings of the plant profile's free-text attributes.

The profile publishes every attribute as text, as typed into the registry. These jobs read
that text as numbers, dates, coordinates, zones, counts and municipality references, and
measure how often each attribute is filled in at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.functions.parsing import (
    blank_to_null,
    parse_connection_point,
    parse_date,
    parse_decimal,
    parse_int,
    parse_utm_zone,
    parse_yes_no,
)
from gridhouse.functions.text import name_key
from gridhouse.operators.columns import col
from gridhouse.operators.joins import left_lookup
from gridhouse.plans.plant_profile import PLANT_PROFILE_SQL, plant_profile_from
from gridhouse.plans.profile_spec import (
    CAPACITY_LABEL,
    COMMISSION_DATE_LABEL,
    PROFILE_LABELS,
)
from gridhouse.plans.registry_checks import is_filled
from gridhouse.plans.sql_text import quoted_name, text_literal
from gridhouse.sources.parquet import SourceRoot


def plant_capacity(profile: DataFrame) -> DataFrame:
    """Net effective capacity of each profile row, as text and in megawatts."""
    text = col(CAPACITY_LABEL)
    return profile.select("id_central", text.alias("capacidad_texto"),
                          parse_decimal(text, unit="MW").alias("capacidad_mw"))


def plant_commission_date(profile: DataFrame) -> DataFrame:
    """Commissioning date of each profile row, as text and as a date."""
    text = col(COMMISSION_DATE_LABEL)
    return profile.select("id_central", text.alias("fecha_texto"), parse_date(text).alias("fecha_operacion"))


def attribute_fill_rate(profile: DataFrame, labels: Sequence[str] = PROFILE_LABELS) -> DataFrame:
    """Per attribute column: profile rows, rows with a non-blank value, and their ratio.

    All columns are counted in one aggregation, then turned into one row per label.
    """
    aggs = [F.count(F.lit(1)).alias("__plants")]
    aggs += [F.count(F.when(is_filled(col(label)), F.lit(1))).alias(f"__f{i}")
             for i, label in enumerate(labels)]
    counts = profile.agg(*aggs)
    per_label = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"__f{i}").alias("filled"))
        for i, label in enumerate(labels)
    ])
    rows = counts.select(F.col("__plants").alias("plants"), F.explode(per_label).alias("__l"))
    return rows.select(
        F.col("__l.label").alias("label"), "plants", F.col("__l.filled").alias("filled"),
        F.when(F.col("plants") > 0, F.col("__l.filled") / F.col("plants")).alias("fill_ratio"),
    )


# Profile labels read as municipality references, with the typed column they feed.
COMMUNE_ATTRIBUTES = {
    "11.1.8 Comuna": "comuna",
    "11.1.38 Sala de máquinas: comuna": "sala_maquinas_comuna",
    "11.1.38 Bocatoma: comuna": "bocatoma_comuna",
    "11.1.38 Represa: comuna": "represa_comuna",
    "11.1.38 Embalse comuna 1": "embalse_comuna_1",
    "11.1.38 Embalse comuna 2": "embalse_comuna_2",
    "11.1.38 Embalse comuna 3": "embalse_comuna_3",
}

# Labels read as categories (trimmed text) and as yes/no flags where they hold one.
CATEGORY_ATTRIBUTES = {
    "Estado (operativa/en pruebas/en construcción)": "estado",
    "Distribuidora": "distribuidora",
    "10.1.35 Tipo de conversión de energía": "tipo_conversion",
    "10.1.35 Convencional / ERNC": "convencional_ernc",
    "11.1.35 Combustible (solo para termoeléctricas)": "combustible",
    "10.1.35 Medio de generación según DS 125-2019 y DS 88-2020": "medio_generacion",
    "11.1.38 Tipo de tecnología de la central": "tipo_tecnologia",
    "11.1.38 Región": "region",
    "11.1.8 Provincia": "provincia",
}

# Labels read as megawatts or percentages.
NUMBER_ATTRIBUTES = {
    "11.1.4 Potencia máxima bruta, para cada tipo de combustible que pueda operar": ("potencia_maxima_bruta_mw", "MW"),
    "11.1.5 Consumos propios como % de la potencia máxima bruta": ("consumos_propios_pct", "%"),
    "11.1.6 Capacidad máxima, potencia neta efectiva": ("capacidad_mw", "MW"),
    "11.1.7 Potencia mínima técnica, para cada combustible que pueda operar": ("potencia_minima_tecnica_mw", "MW"),
    "11.1.39 Coordenada este": ("coordenada_este", None),
    "11.1.39 Coordenada norte": ("coordenada_norte", None),
}

# Labels kept as free text documents.
TEXT_ATTRIBUTES = {
    "Diagrama PQ equivalente de la central": "diagrama_pq",
    "11.1.40 Parámetros de partida y detención": "parametros_partida_detencion",
    "1 Diagrama unilineal, señalando capacidad nominal de equipos primarios  (*.dwg y *.pdf)": "diagrama_unilineal",
}

# Operating states the status attribute may name, by their text without case and accents.
OPERATING_STATES = {"operativa": "operativa", "en pruebas": "en pruebas",
                    "en construccion": "en construcción", "retirada": "retirada"}


def commune_lookup(comunas: DataFrame) -> DataFrame:
    """Municipality ids by normalised name; a name that several municipalities share has no id."""
    return comunas.where(F.col("comunanombre").isNotNull()).groupBy(
        name_key(F.col("comunanombre")).alias("__key")).agg(
        F.when(F.min("id_comuna") == F.max("id_comuna"), F.min("id_comuna")).alias("id_comuna"),
        F.count(F.lit(1)).alias("matches"))


def plant_attribute_types(profile: DataFrame, comunas: DataFrame) -> DataFrame:
    """One row per profile plant with its 29 attributes read as typed values.

    Numbers accept comma or dot decimals and an optional unit; dates the three registry
    forms; zones any of the usual spellings. A municipality name gives its id and the number
    of matches; a name used in several regions gives no id, because the text can't tell which.
    """
    out = profile.select("id_central", *[col(label) for label in PROFILE_LABELS])
    typed = [F.col("id_central")]
    for label, (name, unit) in NUMBER_ATTRIBUTES.items():
        typed.append(parse_decimal(col(label), unit=unit).alias(name))
    typed.append(parse_date(col(COMMISSION_DATE_LABEL)).alias("fecha_entrada_operacion"))
    typed.append(parse_int(col("11.1.38 Número de comunas de emplazamiento")).alias("numero_comunas"))
    typed.append(parse_utm_zone(col("11.1.39 Zona o huso [ej: 18H, 19J]")).alias("zona_huso"))
    substation, kv = parse_connection_point(
        col("11.1.2 Puntos de conexión al SI a través de los cuales inyecta energía."))
    typed += [substation.alias("punto_conexion_subestacion"), kv.alias("punto_conexion_kv")]
    for label, name in CATEGORY_ATTRIBUTES.items():
        typed.append(blank_to_null(col(label)).alias(name))
        typed.append(parse_yes_no(col(label)).alias(f"{name}_si"))
    state = F.translate(name_key(col("Estado (operativa/en pruebas/en construcción)")), "áéíóú", "aeiou")
    state_typed = F.lit(None).cast("string")
    for key, value in OPERATING_STATES.items():
        state_typed = F.when(state == key, F.lit(value)).otherwise(state_typed)
    typed.append(state_typed.alias("estado_operacion"))
    for label, name in TEXT_ATTRIBUTES.items():
        typed.append(blank_to_null(col(label)).alias(name))
    for label, name in COMMUNE_ATTRIBUTES.items():
        typed.append(blank_to_null(col(label)).alias(name))
        typed.append(name_key(blank_to_null(col(label))).alias(f"__k_{name}"))
    result = out.select(*typed)
    lookup = commune_lookup(comunas)
    for name in COMMUNE_ATTRIBUTES.values():
        side = lookup.select(F.col("__key").alias(f"__k2_{name}"),
                             F.col("id_comuna").alias(f"{name}_id"),
                             F.col("matches").alias(f"{name}_matches"))
        result = left_lookup(result, side, f"__k_{name}", f"__k2_{name}").drop(f"__k_{name}")
    return result


def run_plant_capacity_parsed(spark: SparkSession, root: str) -> DataFrame:
    return plant_capacity(plant_profile_from(SourceRoot(spark, root)))


def run_plant_commission_date(spark: SparkSession, root: str) -> DataFrame:
    return plant_commission_date(plant_profile_from(SourceRoot(spark, root)))


def run_attribute_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    return attribute_fill_rate(plant_profile_from(SourceRoot(spark, root)))


def run_plant_attribute_text_typing(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return plant_attribute_types(plant_profile_from(s), s["comunas"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_PROFILE_CTE = "WITH p AS ({profile})"

_CAPACITY_SQL_BODY = f"""
, t AS (SELECT id_central, {quoted_name(CAPACITY_LABEL)} AS capacidad_texto,
               trim(regexp_replace(trim({quoted_name(CAPACITY_LABEL)}), '(?i)mw$', '')) AS v FROM p)
SELECT id_central, capacidad_texto,
       CASE WHEN regexp_full_match(v, '-?[0-9]+([.,][0-9]+)?')
            THEN CAST(replace(v, ',', '.') AS DOUBLE) END AS capacidad_mw
FROM t
"""

_DATE_SQL_BODY = f"""
, t AS (SELECT id_central, {quoted_name(COMMISSION_DATE_LABEL)} AS fecha_texto,
               trim({quoted_name(COMMISSION_DATE_LABEL)}) AS v FROM p)
SELECT id_central, fecha_texto,
  CASE WHEN regexp_full_match(v, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime(v, '%d-%m-%Y') AS DATE)
       WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(v, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(v, '%d/%m/%Y') AS DATE)
  END AS fecha_operacion
FROM t
"""

_FILL_SQL_BODY = ("\nSELECT label, plants, filled, CASE WHEN plants > 0 THEN filled / plants END AS fill_ratio FROM (\n"
                  + "\nUNION ALL ".join(
                      f"SELECT {text_literal(label)} AS label, count(*) AS plants, count(*) FILTER "
                      f"(WHERE {quoted_name(label)} IS NOT NULL AND trim({quoted_name(label)}) <> '') AS filled FROM p"
                      for label in PROFILE_LABELS)
                  + ")")


def _with_profile(body: str) -> str:
    return _PROFILE_CTE.format(profile=PLANT_PROFILE_SQL) + body


PLANT_CAPACITY_PARSED_SQL = _with_profile(_CAPACITY_SQL_BODY)
PLANT_COMMISSION_DATE_SQL = _with_profile(_DATE_SQL_BODY)
ATTRIBUTE_FILL_RATE_SQL = _with_profile(_FILL_SQL_BODY)
