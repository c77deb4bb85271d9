"""Streaming readers of arriving extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridhouse.sources.schemas import declared_schema


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with ``table``'s declared schema.

    ``file_glob`` keeps only matching file names, for folders that hold several tables.
    Files are taken oldest first, so a source is consumed in arrival order.
    """
    reader = spark.readStream.schema(declared_schema(table)).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_path(root: str, table: str) -> str:
    """Where the rows of a table under ``root`` are, whether it is one file or a folder of files.

    A stream takes a plain path for a folder, and so refuses a file; a pattern matches both.
    """
    return f"{root}/{{{table}}}.parquet"
