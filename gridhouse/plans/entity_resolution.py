"""Clusters of plant records that describe the same plant.

Two plants are linked when their names are equal once normalised (Unicode NFC, trimmed,
inner white space collapsed, lower-cased), or when they share the exact mnemonic within
the same municipality. Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.functions.text import name_key
from gridhouse.operators.graph import component_sizes, connected_components
from gridhouse.session import new_scratch_dir
from gridhouse.sinks.parquet import write_parquet
from gridhouse.sources.parquet import SourceRoot


def plant_links(centrales: DataFrame) -> DataFrame:
    """(plant, key) memberships: one per normalised name, one per (mnemonic, municipality)."""
    by_name = centrales.where(F.col("centralnombre").isNotNull()).select(
        F.col("id_central").alias("id"),
        F.struct(F.lit("name").alias("kind"), name_key(F.col("centralnombre")).alias("value"),
                 F.lit(None).cast("bigint").alias("comuna")).alias("key"))
    by_code = centrales.where(F.col("centralnemotecnico").isNotNull() & F.col("id_comuna").isNotNull()).select(
        F.col("id_central").alias("id"),
        F.struct(F.lit("code").alias("kind"), F.col("centralnemotecnico").alias("value"),
                 F.col("id_comuna").alias("comuna")).alias("key"))
    return by_name.unionByName(by_code)


def plant_entity_resolution(centrales: DataFrame) -> DataFrame:
    """Every plant with its cluster (smallest plant id in it) and the cluster's size."""
    plants = centrales.select(F.col("id_central").alias("id"))
    components = connected_components(plants, plant_links(centrales))
    return component_sizes(components).select(
        F.col("id").alias("id_central"), F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"))


def surviving_ids(rows: DataFrame, column: str, survivors: DataFrame) -> DataFrame:
    """The rows with the plant id in ``column`` replaced by its surviving id; others stay."""
    mapped = rows.join(survivors.select(F.col("id_central").alias("__plant"), "cluster_id"), F.col(column) == F.col("__plant"), "left")
    return mapped.withColumn(column, F.coalesce("cluster_id", column)).select(*rows.columns)


def merge_plant_registry(centrales: DataFrame, instalaciones: DataFrame, declarations: DataFrame, out_dir: str) -> DataFrame:
    """One record per cluster of plants, with installations and fuel stocks pointed to it.

    A record takes each column from the smallest plant id that has a value there. Written
    under ``out_dir``: ``surviving_plants`` (plant id to surviving id), ``instalaciones`` and
    ``declarations_stocks``. Returns the records with the number of plants each replaces and
    of installations and declarations it has.
    """
    spark = centrales.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    survivors = written(plant_entity_resolution(centrales).select("id_central", "cluster_id"), "surviving_plants")
    installed = written(surviving_ids(instalaciones, "id_central", survivors), "instalaciones")
    declared = written(surviving_ids(declarations, "power_station_id", survivors), "declarations_stocks")
    filled = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id_central"))).alias(c) for c in centrales.columns if c != "id_central"]
    merged = centrales.join(survivors, "id_central").groupBy("cluster_id").agg(*filled, (F.count(F.lit(1)) - 1).alias("merged"))
    counts = lambda df, column, name: df.groupBy(F.col(column).alias("cluster_id")).agg(F.count(F.lit(1)).alias(name))
    out = merged.join(counts(installed, "id_central", "installations"), "cluster_id", "left").join(
        counts(declared, "power_station_id", "declarations"), "cluster_id", "left").fillna(0, ["installations", "declarations"])
    return out.withColumnRenamed("cluster_id", "id_central").select(*centrales.columns, "merged", "installations", "declarations")


def run_plant_registry_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    s = SourceRoot(spark, root)
    return merge_plant_registry(s["centrales"], s["instalaciones"], s["declarations_stocks"], out_dir or new_scratch_dir(spark, "plant-merge"))


def run_plant_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return plant_entity_resolution(SourceRoot(spark, root)["centrales"])


_KEY_SQL = ("lower(regexp_replace(regexp_replace(nfc_normalize(centralnombre), '^\\s+|\\s+$', '', 'g'), "
            "'\\s+', ' ', 'g'))")

PLANT_ENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE k AS (
  SELECT id_central, 'n:' || {_KEY_SQL} AS key FROM centrales WHERE centralnombre IS NOT NULL
  UNION ALL
  SELECT id_central, 'c:' || centralnemotecnico || chr(0) || CAST(id_comuna AS VARCHAR)
  FROM centrales WHERE centralnemotecnico IS NOT NULL AND id_comuna IS NOT NULL),
e AS (SELECT a.id_central AS a, b.id_central AS b FROM k a JOIN k b ON a.key = b.key),
reach(a, b) AS (
  SELECT id_central, id_central FROM centrales
  UNION
  SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
c AS (SELECT a AS id_central, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT id_central, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""

_PLANT_COLUMNS = ["centralnombre", "centralnemotecnico", "centraldescripcion", "id_propietario", "id_centrocontrol",
                  "id_coordinado", "id_comuna", "id_centraltipo"]

PLANT_REGISTRY_MERGE_SQL = f"""
WITH m AS ({PLANT_ENTITY_RESOLUTION_SQL})
SELECT cluster_id AS id_central, {", ".join(f"arg_min({c}, id_central) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _PLANT_COLUMNS)},
       count(*) - 1 AS merged,
       (SELECT count(*) FROM instalaciones i JOIN m o ON i.id_central = o.id_central WHERE o.cluster_id = m.cluster_id) AS installations,
       (SELECT count(*) FROM declarations_stocks d JOIN m o ON d.power_station_id = o.id_central WHERE o.cluster_id = m.cluster_id) AS declarations
FROM m JOIN centrales USING (id_central) GROUP BY cluster_id
"""
