"""Declared fuel stocks: the fact table beside the fuel dimensions, and stocks at month ends.

Companies declare how much of a fuel a station holds on a day, and correct earlier
declarations by sending new ones. The load checks every reference, sets unusable
declarations apart with a reason and lets the latest usable correction stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.operators.reshape import keep_first
from gridhouse.plans.fuel_dimensions import ACTIVE_STATUS
from gridhouse.session import new_scratch_dir
from gridhouse.sinks.parquet import write_parquet
from gridhouse.sources.parquet import SourceRoot

SERIES = ["id_empresa", "id_central", "id_tipo_combustible", "id_declarations_stocks_types"]


def _flagged(rows: DataFrame, ids: Column, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true where the row's ``key`` is one of the parent's ids, else NULL."""
    known = parent.select(ids.alias(key)).distinct().withColumn(flag, F.lit(True))
    return rows.join(known, key, "left")


def checked_declarations(declarations: DataFrame, empresas: DataFrame, centrales: DataFrame,
                         fuels_types: DataFrame, stock_types: DataFrame) -> DataFrame:
    """Every declaration with ``reason``: the first check it fails, NULL when it is usable."""
    active = empresas.where(F.col("estado") == ACTIVE_STATUS)
    described = stock_types.where(F.col("declarations_group_name").isNotNull()
                                  & F.col("titles_stocks_report_name").isNotNull())
    rows = _flagged(declarations, F.col("id_empresa"), active, "coordinated_id", "has_company")
    rows = _flagged(rows, F.col("id_central"), centrales, "power_station_id", "has_station")
    rows = _flagged(rows, F.col("id"), fuels_types, "fuels_type_id", "has_fuel")
    rows = _flagged(rows, F.col("id"), described, "declarations_stocks_type_id", "has_type")
    reason = (F.when(F.col("stock_date").isNull(), "no date")
              .when(F.col("stock_amount").isNull(), "no amount")
              .when(F.col("has_company").isNull(), "company unknown or not active")
              .when(F.col("has_station").isNull(), "station unknown")
              .when(F.col("has_fuel").isNull(), "fuel type unknown")
              .when(F.col("has_type").isNull(), "stock type unknown or not described"))
    return rows.select(*declarations.columns, reason.alias("reason"))


def standing_declarations(usable: DataFrame) -> DataFrame:
    """The latest declaration of each station, fuel, stock type, company and day.

    A NULL declaration time counts as earliest, and the largest id wins among equal times.
    """
    rows = usable.select(
        F.col("coordinated_id").alias("id_empresa"), F.col("power_station_id").alias("id_central"),
        F.col("fuels_type_id").alias("id_tipo_combustible"),
        F.col("declarations_stocks_type_id").alias("id_declarations_stocks_types"),
        F.col("stock_date").alias("fecha_stock"), F.col("id").alias("id_declaracion"),
        F.col("stock_amount").alias("stock"), "declared_at")
    latest_first = F.struct(F.col("declared_at").isNull(), -F.unix_micros("declared_at"), -F.col("id_declaracion"))
    kept = keep_first(rows, [*SERIES, "fecha_stock"], latest_first, columns=["id_declaracion", "stock"])
    return kept.select("id_declaracion", *SERIES, "fecha_stock", "stock")


def load_fuel_stocks(checked: DataFrame, fact_path: str, quarantine_path: str) -> DataFrame:
    """Replace the fact table and its quarantine from all declarations; return the fact table."""
    write_parquet(checked.where(F.col("reason").isNotNull()), quarantine_path, "overwrite")
    write_parquet(standing_declarations(checked.where(F.col("reason").isNull())), fact_path, "overwrite")
    return checked.sparkSession.read.parquet(fact_path)


def fuel_stock_month_end(facts: DataFrame) -> DataFrame:
    """Each series' last declared stock at every month's end, up to the table's last month.

    A series is reduced to one row a month before its months are put in order, so its window
    is as short as the calendar.
    """
    month = F.trunc("fecha_stock", "month").cast("date")
    declared = facts.groupBy(*SERIES, month.alias("month")).agg(
        F.max_by(F.struct("fecha_stock", "stock"), "fecha_stock").alias("last"))
    final_month = facts.agg(F.max(month)).scalar()
    following = F.lead("month").over(Window.partitionBy(*SERIES).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), final_month)
    carried = declared.withColumn("until", until).withColumn(
        "mes", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return carried.select(*SERIES, "mes", "last.fecha_stock", "last.stock",
                          F.date_diff(F.last_day("mes"), F.col("last.fecha_stock")).alias("days_old"))


def run_fuel_stock_fact_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    s = SourceRoot(spark, root)
    out_dir = out_dir or new_scratch_dir(spark, "fuel-stocks")
    checked = checked_declarations(s["declarations_stocks"], s["empresas"], s["centrales"], s["fuels_types"],
                                   s["declarations_stocks_types"])
    return load_fuel_stocks(checked, f"{out_dir}/fact_stock_combustible", f"{out_dir}/quarantine")


def run_fuel_stock_month_end(spark: SparkSession, root: str) -> DataFrame:
    return fuel_stock_month_end(run_fuel_stock_fact_load(spark, root))


FUEL_STOCK_FACT_LOAD_SQL = """
SELECT d.id AS id_declaracion, coordinated_id AS id_empresa, power_station_id AS id_central,
       fuels_type_id AS id_tipo_combustible, declarations_stocks_type_id AS id_declarations_stocks_types,
       stock_date AS fecha_stock, stock_amount AS stock
FROM declarations_stocks d
WHERE stock_date IS NOT NULL AND stock_amount IS NOT NULL
  AND coordinated_id IN (SELECT id_empresa FROM empresas WHERE estado = 'A')
  AND power_station_id IN (SELECT id_central FROM centrales)
  AND fuels_type_id IN (SELECT id FROM fuels_types)
  AND declarations_stocks_type_id IN (SELECT id FROM declarations_stocks_types
      WHERE declarations_group_name IS NOT NULL AND titles_stocks_report_name IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY coordinated_id, power_station_id, fuels_type_id, declarations_stocks_type_id, stock_date
  ORDER BY declared_at DESC NULLS LAST, d.id DESC) = 1
"""

FUEL_STOCK_MONTH_END_SQL = f"""
WITH f AS ({FUEL_STOCK_FACT_LOAD_SQL}),
s AS (SELECT id_empresa, id_central, id_tipo_combustible, id_declarations_stocks_types,
             date_trunc('month', min(fecha_stock)) AS first_month FROM f GROUP BY ALL),
m AS (SELECT * EXCLUDE first_month, CAST(unnest(generate_series(first_month,
        (SELECT date_trunc('month', max(fecha_stock)) FROM f), INTERVAL 1 MONTH)) AS DATE) AS mes FROM s)
SELECT m.id_empresa, m.id_central, m.id_tipo_combustible, m.id_declarations_stocks_types, mes, fecha_stock, stock,
       CAST(last_day(mes) - fecha_stock AS INTEGER) AS days_old
FROM m JOIN f USING (id_empresa, id_central, id_tipo_combustible, id_declarations_stocks_types)
WHERE fecha_stock <= last_day(mes)
QUALIFY row_number() OVER (PARTITION BY m.id_empresa, m.id_central, m.id_tipo_combustible,
                           m.id_declarations_stocks_types, mes ORDER BY fecha_stock DESC) = 1
"""
