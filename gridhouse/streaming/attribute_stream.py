"""Streaming maintenance of sheet-field values.

Two streams over arriving sheet-value rows:

* current values: each micro-batch is merged into the table that the batch job maintains,
  under the same total order (latest time, then smallest value), so late rows never replace
  newer ones and repeats change nothing;
* changes per month: a streaming count keyed by (month of modification, sheet), with no
  watermark so late rows still count in their own month; the per-month totals are summed
  from the latest per-key counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridhouse.plans.attribute_history import MODIFIED, current_values_table, upsert_current_values
from gridhouse.session import new_scratch_dir
from gridhouse.streaming.changelog import changelog_writer, read_latest
from gridhouse.streaming.sources import stream_table, table_path


def _run(rows: DataFrame, write: Callable[[DataFrame, int], None], mode: str, checkpoint: str,
         available_now: bool = True) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------------------
# Current values
# ---------------------------------------------------------------------------------------

def start_current_values_stream(changes: DataFrame, table_root: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Merge arriving changes into the stored current values.

    A micro-batch that is replayed after a stop changes nothing, so the checkpoint and the
    table need no common transaction.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current_values(batch.sparkSession, batch, table_root)

    return _run(changes, merge, "append", checkpoint, available_now)


def stream_current_values(spark: SparkSession, folder: str, table_root: str, checkpoint: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``folder`` and return the current values."""
    changes = stream_table(spark, folder, "ft_aplicada_datos", file_glob, max_files_per_trigger)
    start_current_values_stream(changes, table_root, checkpoint).awaitTermination()
    return current_values_table(spark, table_root).read()


# ---------------------------------------------------------------------------------------
# Changes per month
# ---------------------------------------------------------------------------------------

def utc_month_start(ts: Column) -> Column:
    """Midnight UTC on the first day of the timestamp's UTC calendar month."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.make_timestamp(F.year(utc), F.month(utc), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def monthly_sheet_counts(changes: DataFrame) -> DataFrame:
    """Streaming count of changes per (month of modification, sheet)."""
    rows = changes.where(F.col(MODIFIED).isNotNull())
    return rows.groupBy(utc_month_start(F.col(MODIFIED)).alias("month_start"), "id_ftaplicada").agg(
        F.count(F.lit(1)).alias("changes"))


def read_changes_per_month(spark: SparkSession, log_path: str) -> DataFrame:
    """Changes and distinct sheets per month from the latest per-(month, sheet) counts."""
    latest = read_latest(spark, log_path, ["month_start", "id_ftaplicada"], ["changes"])
    return latest.groupBy("month_start").agg(F.sum("changes").cast("bigint").alias("changes"),
                                             F.count(F.lit(1)).alias("sheets"))


def stream_changes_per_month(spark: SparkSession, folder: str, log_path: str, checkpoint: str,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    changes = stream_table(spark, folder, "ft_aplicada_datos", file_glob, max_files_per_trigger)
    _run(monthly_sheet_counts(changes), changelog_writer(log_path), "update", checkpoint).awaitTermination()
    return read_changes_per_month(spark, log_path)


# ---------------------------------------------------------------------------------------
# Runners
# ---------------------------------------------------------------------------------------

def run_attribute_values_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    base = new_scratch_dir(spark, "values-stream")
    return stream_current_values(spark, table_path(root, "ft_aplicada_datos"), f"{base}/current", f"{base}/_checkpoint")


def run_value_changes_per_month_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_scratch_dir(spark, "month-stream")
    return stream_changes_per_month(spark, table_path(root, "ft_aplicada_datos"), f"{base}/month_log", f"{base}/_checkpoint")


VALUE_CHANGES_PER_MONTH_STREAM_SQL = """
SELECT CAST(date_trunc('month', fta_fechamodificacion AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC'
         AS month_start,
       count(*) AS changes, count(DISTINCT id_ftaplicada) AS sheets
FROM ft_aplicada_datos WHERE fta_fechamodificacion IS NOT NULL GROUP BY 1
"""
