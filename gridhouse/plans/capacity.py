"""Registered generating capacity: by company group, against regional demand and over the years.

A plant's capacity is the net effective capacity typed into its own data sheets. It is read
by plant id, so plants that share a name keep their own figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.functions.parsing import parse_date, parse_decimal
from gridhouse.functions.text import month_key
from gridhouse.operators.joins import left_lookup
from gridhouse.operators.reshape import keep_first, ordering
from gridhouse.plans.demand_analytics import MONTH_SQL, ROWS_SQL, scenario_rows
from gridhouse.plans.plant_profile import PLANT_ATTRIBUTES_SQL, attributes_from
from gridhouse.plans.profile_spec import CAPACITY_LABEL, COMMISSION_DATE_LABEL
from gridhouse.plans.sql_text import text_literal
from gridhouse.sources.parquet import SourceRoot


def own_values(attributes: DataFrame, label: str) -> DataFrame:
    """``id_central`` and ``text``: each plant's first value under a label, by plant id."""
    order = ordering("id_instalacion", "id_ftaplicada", "id_fte_dato", "fta_datovalortexto",
                     nulls_last=["fta_datovalortexto"])
    own = attributes.where(F.col("conceptonombre") == label)
    return keep_first(own, ["id_central"], order, columns=["fta_datovalortexto"]).withColumnRenamed("fta_datovalortexto", "text")


def plant_capacities(attributes: DataFrame) -> DataFrame:
    """Megawatts per plant id from its first capacity value; NULL when it cannot be read."""
    return own_values(attributes, CAPACITY_LABEL).select("id_central", parse_decimal(F.col("text"), unit="MW").alias("capacity_mw"))


def commissioned_capacity_by_year(centrales: DataFrame, attributes: DataFrame, centrales_tipos: DataFrame) -> DataFrame:
    """Plants and capacity put into operation per plant type and year, and up to that year.

    Every type has a row for each year from its first one to the latest of all types. Plants
    without a readable capacity or date are left out.
    """
    dates = own_values(attributes, COMMISSION_DATE_LABEL).select("id_central", F.year(parse_date(F.col("text"))).alias("ano"))
    dated = (centrales.select("id_central", "id_centraltipo").join(plant_capacities(attributes), "id_central").join(dates, "id_central")
             .where("capacity_mw IS NOT NULL AND ano IS NOT NULL"))
    new = dated.groupBy("id_centraltipo", "ano").agg(F.count(F.lit(1)).alias("new_plants"), F.sum("capacity_mw").alias("new_mw"))
    # From here on there is a row per type and year.
    first = new.groupBy("id_centraltipo").agg(F.min("ano").alias("first"))
    years = first.select("id_centraltipo", F.explode(F.sequence("first", new.agg(F.max("ano")).scalar())).alias("ano"))
    filled = years.alias("y").join(new.alias("n"), F.expr("y.id_centraltipo <=> n.id_centraltipo AND y.ano = n.ano"), "left").select(
        "y.id_centraltipo", "y.ano", F.coalesce("new_plants", F.lit(0)).cast("long").alias("new_plants"), F.coalesce("new_mw", F.lit(0.0)).alias("new_mw"))
    so_far = Window.partitionBy("id_centraltipo").orderBy("ano")
    summed = filled.withColumns({"plants": F.sum("new_plants").over(so_far), "capacity_mw": F.sum("new_mw").over(so_far)})
    named = left_lookup(summed, centrales_tipos.select("id_centraltipo", "centraltiponombre"), "id_centraltipo", "id_centraltipo")
    return named.select("id_centraltipo", "centraltiponombre", "ano", "new_plants", "new_mw", "plants", "capacity_mw")


def capacity_by_company_group(centrales: DataFrame, capacities: DataFrame, groups: DataFrame) -> DataFrame:
    """Plants, known capacities and their sum per company group, with its share of the system.

    Plants whose coordinating group is NULL or not registered share one row without a group.
    """
    plants = left_lookup(centrales.select("id_central", "id_coordinado"), capacities, "id_central", "id_central")
    named = left_lookup(plants, groups.select("id_grupo", "gruponombre").withColumn("known_group", F.col("id_grupo")),
                        "id_coordinado", "id_grupo")
    totals = named.groupBy(F.col("known_group").alias("id_grupo"), "gruponombre").agg(
        F.count(F.lit(1)).alias("plants"),
        F.count("capacity_mw").alias("known"),
        F.sum("capacity_mw").alias("capacity_mw"),
    )
    system = totals.agg(F.sum("capacity_mw")).scalar()
    return totals.withColumn("share", F.when(system != 0, F.col("capacity_mw") / system))


def regional_peaks(rows: DataFrame) -> DataFrame:
    """Largest monthly demand per scenario, vintage, forecast year and region.

    A projection point counts once a month, with the average of its rows, so repeated rows
    do not add up.
    """
    keys = ["escenario", "year", "ano", "reg_num"]
    usable = rows.where(F.col("ano").isNotNull() & F.col("reg_num").isNotNull() & F.col("tag_mes").isNotNull())
    points = usable.groupBy(*keys, month_key(F.col("tag_mes")).alias("mes"), "barra_proyeccion").agg(
        F.avg("MedidaHoraria2").alias("mw"))
    months = points.groupBy(*keys, "mes").agg(F.sum("mw").alias("mw"))
    return months.groupBy(*keys).agg(F.max("mw").alias("peak_mw"))


def region_supply_margin(rows: DataFrame, centrales: DataFrame, capacities: DataFrame,
                         comunas: DataFrame) -> DataFrame:
    """Known plant capacity of each region less its projected peak demand."""
    located = (centrales.select("id_central", "id_comuna").join(comunas.select("id_comuna", "id_region"), "id_comuna")
               .join(capacities, "id_central"))
    supply = located.groupBy(F.col("id_region").alias("reg_num")).agg(F.sum("capacity_mw").alias("known_mw"))
    supplied = regional_peaks(rows).join(supply, "reg_num", "left").withColumn(
        "capacity_mw", F.coalesce("known_mw", F.lit(0.0)))
    return supplied.select("escenario", "year", "ano", "reg_num", "peak_mw", "capacity_mw",
                           (F.col("capacity_mw") - F.col("peak_mw")).alias("margin_mw"))


def run_capacity_by_company_group(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return capacity_by_company_group(s["centrales"], plant_capacities(attributes_from(s)), s["grupos"])


def run_region_supply_margin(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return region_supply_margin(scenario_rows(s["demanda_medio"], s["demanda_alto"]), s["centrales"],
                                plant_capacities(attributes_from(s)), s["comunas"])


def run_commissioned_capacity_by_year(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return commissioned_capacity_by_year(s["centrales"], attributes_from(s), s["centrales_tipos"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_CAPACITIES_SQL = f"""
a AS ({PLANT_ATTRIBUTES_SQL}),
f AS (SELECT id_central, trim(regexp_replace(trim(fta_datovalortexto), '(?i)mw$', '')) AS v FROM a
      WHERE conceptonombre = {text_literal(CAPACITY_LABEL)}
      QUALIFY row_number() OVER (PARTITION BY id_central ORDER BY id_instalacion, id_ftaplicada, id_fte_dato,
                                 fta_datovalortexto ASC NULLS LAST) = 1),
mw AS (SELECT id_central, CASE WHEN regexp_full_match(v, '-?[0-9]+([.,][0-9]+)?')
                               THEN CAST(replace(v, ',', '.') AS DOUBLE) END AS mw FROM f)
"""

CAPACITY_BY_COMPANY_GROUP_SQL = f"""
WITH {_CAPACITIES_SQL},
g AS (SELECT g.id_grupo, g.gruponombre, count(*) AS plants, count(mw.mw) AS known, sum(mw.mw) AS capacity_mw
      FROM centrales c LEFT JOIN mw USING (id_central) LEFT JOIN grupos g ON c.id_coordinado = g.id_grupo
      GROUP BY ALL)
SELECT *, capacity_mw / nullif((SELECT sum(capacity_mw) FROM g), 0) AS share FROM g
"""

REGION_SUPPLY_MARGIN_SQL = f"""
WITH {_CAPACITIES_SQL},
p AS (SELECT escenario, year, ano, reg_num, {MONTH_SQL} AS mes, barra_proyeccion, avg(MedidaHoraria2) AS mw
      FROM {ROWS_SQL} WHERE ano IS NOT NULL AND reg_num IS NOT NULL AND tag_mes IS NOT NULL GROUP BY ALL),
m AS (SELECT escenario, year, ano, reg_num, mes, sum(mw) AS mw FROM p GROUP BY ALL),
k AS (SELECT escenario, year, ano, reg_num, max(mw) AS peak_mw FROM m GROUP BY ALL),
s AS (SELECT id_region, sum(mw.mw) AS mw FROM centrales JOIN comunas USING (id_comuna) JOIN mw USING (id_central)
      GROUP BY ALL)
SELECT escenario, year, ano, reg_num, peak_mw, coalesce(s.mw, 0) AS capacity_mw,
       coalesce(s.mw, 0) - peak_mw AS margin_mw
FROM k LEFT JOIN s ON k.reg_num = s.id_region
"""

COMMISSIONED_CAPACITY_BY_YEAR_SQL = f"""
WITH {_CAPACITIES_SQL},
t AS (SELECT id_central, trim(fta_datovalortexto) AS v FROM a
      WHERE conceptonombre = {text_literal(COMMISSION_DATE_LABEL)}
      QUALIFY row_number() OVER (PARTITION BY id_central ORDER BY id_instalacion, id_ftaplicada, id_fte_dato,
                                 fta_datovalortexto ASC NULLS LAST) = 1),
d AS (SELECT id_central, year(coalesce(
        CASE WHEN regexp_full_match(v, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(v, '%d-%m-%Y') END,
        CASE WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(v, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(v, '%d/%m/%Y') END)) AS ano FROM t),
n AS (SELECT id_centraltipo, ano, count(*) AS k, sum(mw.mw) AS mw FROM centrales JOIN mw USING (id_central) JOIN d USING (id_central)
      WHERE mw.mw IS NOT NULL AND ano IS NOT NULL GROUP BY ALL),
y AS (SELECT id_centraltipo, unnest(range(min(ano), (SELECT max(ano) FROM n) + 1)) AS ano FROM n GROUP BY id_centraltipo)
SELECT y.id_centraltipo, c.centraltiponombre, CAST(y.ano AS INTEGER) AS ano, coalesce(n.k, 0) AS new_plants, coalesce(n.mw, 0) AS new_mw,
       CAST(sum(coalesce(n.k, 0)) OVER w AS BIGINT) AS plants, sum(coalesce(n.mw, 0)) OVER w AS capacity_mw
FROM y LEFT JOIN n ON y.id_centraltipo IS NOT DISTINCT FROM n.id_centraltipo AND y.ano = n.ano
LEFT JOIN centrales_tipos c ON c.id_centraltipo = y.id_centraltipo
WINDOW w AS (PARTITION BY y.id_centraltipo ORDER BY y.ano)
"""
