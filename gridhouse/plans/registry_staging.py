"""Bucketed staging of the registry's large tables, for shuffle-free joins.

The plant jobs join the growing registry tables on the same few keys again and again: sheet
values with their sheets on ``id_ftaplicada``, plants with their installations on
``id_central``. Staging those tables once as bucketed catalog tables lets every later job
read them already hash-partitioned on those keys, so the large side of each such join (the
sheet values above all) is not shuffled again. Small fixed tables are staged as they are;
the planner broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridhouse.sinks.parquet import table_name, write_bucketed, write_parquet
from gridhouse.sources.parquet import SourceRoot
from gridhouse.sources.schemas import REGISTRY_TABLES

# Large registry tables and the key each is bucketed by.
BUCKET_KEYS = {
    "centrales": "id_central",
    "instalaciones": "id_central",
    "ft_aplicadas": "id_ftaplicada",
    "ft_aplicada_datos": "id_ftaplicada",
}


class CatalogSource:
    """Registry tables read from a catalog database, by table name."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def table(self, name: str) -> DataFrame:
        return self.spark.table(table_name(self.database, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def stage_registry(sources: SourceRoot, database: str, root: str, buckets: int) -> CatalogSource:
    """Copy the registry tables into ``database`` under ``root``, the large ones bucketed.

    Choose ``buckets`` so a bucket of the sheet-value table holds a few hundred MB.
    """
    spark = sources.spark
    for name in REGISTRY_TABLES:
        df = sources[name]
        if name in BUCKET_KEYS:
            write_bucketed(df, f"{root}/{name}", database, name, buckets, [BUCKET_KEYS[name]])
        else:
            write_parquet(df, f"{root}/{name}", "overwrite")
            spark.sql(f"DROP TABLE IF EXISTS {table_name(database, name)}")
            spark.catalog.createTable(f"{database}.{name}", path=f"{root}/{name}", source="parquet")
    return CatalogSource(spark, database)
