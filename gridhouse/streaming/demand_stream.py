"""Streaming load of the demand forecast fact table.

Forecast files of both scenarios are read as they arrive, conformed exactly like the batch
load (each row keeps its stored vintage), and appended to the fact table by the file sink,
partitioned by vintage and forecast year. The sink's commit log and the query checkpoint
make the load exactly-once: a restart from the checkpoint neither loses nor repeats a file,
and readers of the output folder see only committed files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridhouse.operators.columns import col, rename_columns
from gridhouse.operators.reshape import union_by_name
from gridhouse.plans.demand_forecast import (
    DEFAULT_RUN_DATE,
    FACT_COLUMNS,
    FORECAST_RENAMES,
    PARTITION_COLUMNS,
    SCENARIO_HIGH,
    SCENARIO_MEDIUM,
    STORAGE_COLUMN,
)
from gridhouse.session import new_scratch_dir
from gridhouse.streaming.sources import stream_table, table_path

#: Folders of a whole backlog: eight vintages of some 25 forecast years.
FOLDERS = 200
FACT_SCHEMA = (
    "nombre_barra_proyeccion string, nombre_barra string, year int, nombre_mes string, "
    "medida_horaria double, registro_romano string, registro_numerico int, escenario string, "
    "anio string, yearParticion string, fecha_carga bigint"
)


def conform_stream(rows: DataFrame, scenario: str, load_year: int) -> DataFrame:
    """Conform one scenario's arriving rows to the fact columns (stored vintage kept)."""
    tagged = rows.withColumn("yearParticion", F.col(STORAGE_COLUMN).cast("string")).drop(STORAGE_COLUMN)
    renamed = rename_columns(tagged, FORECAST_RENAMES)
    return renamed.withColumns({
        "escenario": F.lit(scenario),
        "anio": F.col("year").cast("string"),
        "fecha_carga": F.lit(load_year).cast("bigint"),
    }).select(*[col(c) for c in FACT_COLUMNS])


def start_forecast_stream(
    medium: DataFrame,
    high: DataFrame,
    out_path: str,
    checkpoint: str,
    load_year: int,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_partition: int | None = None,
) -> StreamingQuery:
    """Start appending both scenario streams to the partitioned fact folder.

    Each micro-batch is hash-partitioned on the partition columns plus a salt of
    ``files_per_partition`` values. Opening a file costs more than writing a few MB to it, so
    unless given, the salt only makes a backlog of ``FOLDERS`` folders fill the session's
    shuffle partitions.
    """
    tasks = int(medium.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files_per_partition = files_per_partition or math.ceil(tasks / FOLDERS)
    rows = union_by_name([conform_stream(medium, SCENARIO_MEDIUM, load_year),
                          conform_stream(high, SCENARIO_HIGH, load_year)])
    salt = F.pmod(F.xxhash64(*[col(c) for c in FACT_COLUMNS]), F.lit(files_per_partition))
    rows = rows.repartition(*[col(c) for c in PARTITION_COLUMNS], salt)
    writer = (rows.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).option("compression", "gzip")
              .partitionBy(*PARTITION_COLUMNS).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_fact_folder(spark: SparkSession, out_path: str) -> DataFrame:
    """The committed rows of a streamed fact folder, partition columns typed as declared."""
    return spark.read.schema(FACT_SCHEMA).parquet(out_path).select(*[col(c) for c in FACT_COLUMNS])


def stream_forecast_into(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    load_year: int,
    medium_glob: str | None = None,
    high_glob: str | None = None,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Run the stream until every file now in ``folder`` is loaded, then return the table."""
    medium = stream_table(spark, folder, "demanda_medio", medium_glob, max_files_per_trigger)
    high = stream_table(spark, folder, "demanda_alto", high_glob, max_files_per_trigger)
    start_forecast_stream(medium, high, out_path, checkpoint, load_year).awaitTermination()
    return read_fact_folder(spark, out_path)


def run_demand_forecast_stream_load(spark: SparkSession, root: str) -> DataFrame:
    base = new_scratch_dir(spark, "demand-stream")
    medium, high = (stream_table(spark, table_path(root, table), table, max_files_per_trigger=1_000)
                    for table in ("demanda_medio", "demanda_alto"))
    start_forecast_stream(medium, high, f"{base}/fact", f"{base}/_checkpoint", DEFAULT_RUN_DATE.year).awaitTermination()
    return read_fact_folder(spark, f"{base}/fact")
