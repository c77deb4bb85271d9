"""How far past demand forecasts were from the history that later vintages recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.functions.text import month_key
from gridhouse.plans.demand_analytics import MONTH_SQL, ROWS_SQL, scenario_rows
from gridhouse.sources.parquet import SourceRoot


def demand_figures(rows: DataFrame) -> DataFrame:
    """One figure ``mw`` per scenario, vintage, point, forecast year and month: the rows' average."""
    usable = rows.where(F.col("ano").isNotNull() & F.col("tag_mes").isNotNull() & F.col("MedidaHoraria2").isNotNull())
    return usable.groupBy(F.col("year"), "escenario", "barra_proyeccion", "ano",
                          month_key(F.col("tag_mes")).alias("mes")).agg(F.avg("MedidaHoraria2").alias("mw"))


def forecast_pairs(figures: DataFrame) -> DataFrame:
    """The forecasts ``mw`` of months whose ``history`` is known, with their ``horizon`` in years.

    The vintage after a year holds that year's history; vintages up to the year forecast it. A
    point's window holds at most one row per vintage.
    """
    recorded = F.max(F.when(F.col("year") == F.col("ano") + 1, F.col("mw"))).over(
        Window.partitionBy("escenario", "barra_proyeccion", "ano", "mes"))
    return figures.withColumns({"history": recorded, "horizon": F.col("ano") - F.col("year")}).where(
        (F.col("horizon") >= 0) & F.col("history").isNotNull())


def demand_forecast_backtest(rows: DataFrame) -> DataFrame:
    """Bias and absolute errors per scenario and horizon, in years from vintage to forecast year."""
    error = F.col("mw") - F.col("history")
    return forecast_pairs(demand_figures(rows)).groupBy("escenario", "horizon").agg(
        F.count(F.lit(1)).alias("compared"),
        F.avg(error).alias("bias_mw"),
        F.avg(F.abs(error)).alias("mae_mw"),
        F.avg(F.when(F.col("history") != 0, F.abs(error) / F.abs("history"))).alias("mape"),
    )


#: Tenths of the ratios below the low, middle and high end of a band.
BANDS = {"low": 1, "mid": 5, "high": 9}


def ranked_values(values: DataFrame, keys: list[str], value: str, tenths: dict[str, int], accuracy: int = 10_000) -> DataFrame:
    """Per key, the exact value at rank ``ceil(n * t / 10)`` in ascending order, for each ``t``.

    An approximate quantile is at most ``n / accuracy`` ranks off. So only the values between
    two of them around a rank are sorted, whatever the size of a key's group.
    """
    edge = lambda t, side: F.percentile_approx(value, F.lit(min(1.0, max(0.0, t / 10 + side * 2 / accuracy))), F.lit(accuracy))
    sizes = values.groupBy(*keys).agg(F.count(value).alias("n"), *[edge(t, side).alias(f"{name}_{side}") for name, t in tenths.items() for side in (-1, 1)])
    around = values.join(sizes, keys)
    x = F.col(value)
    below = sizes.select(*keys).join(around.groupBy(*keys).agg(*[F.count(F.when(x < F.col(f"{name}_-1"), 1)).alias(f"{name}_below") for name in tenths]), keys)
    asked = F.array(*[F.struct(F.lit(name).alias("band"), F.ceil(F.col("n") * t / 10).alias("rank"),
                               x.between(F.col(f"{name}_-1"), F.col(f"{name}_1")).alias("near")) for name, t in tenths.items()])
    near = around.select(*keys, value, F.inline(asked)).where("near").groupBy(*keys, "band", value).agg(
        F.count(F.lit(1)).alias("same"), F.first("rank").alias("rank"))
    listed = below.select(*keys, F.inline(F.array(*[F.struct(F.lit(name).alias("band"), F.col(f"{name}_below").alias("below")) for name in tenths])))
    passed = F.col("below") + F.sum("same").over(Window.partitionBy(*keys, "band").orderBy(value))
    reached = near.join(listed, [*keys, "band"]).withColumn("passed", passed).where("passed >= rank")
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("band") == name, x)).alias(name) for name in tenths])


def demand_forecast_bands(rows: DataFrame) -> DataFrame:
    """The latest vintage's figures, each with the range that earlier forecasts suggest.

    The range comes from how recorded history compared with forecasts of the same scenario
    that looked equally far ahead.
    """
    figures = demand_figures(rows)
    ratios = forecast_pairs(figures).where("mw > 0").select("escenario", "horizon", (F.col("history") / F.col("mw")).alias("ratio"))
    bands = ranked_values(ratios, ["escenario", "horizon"], "ratio", BANDS)
    latest = rows.groupBy("escenario").agg(F.max("year").alias("year"))
    now = figures.join(latest, ["escenario", "year"]).where("ano >= year").withColumn("horizon", F.col("ano") - F.col("year"))
    band = lambda name: F.when(F.col("mw") > 0, F.col("mw") * F.col(name)).alias(f"{name}_mw")
    return now.join(bands, ["escenario", "horizon"], "left").select(
        "escenario", "year", "barra_proyeccion", "ano", "mes", F.col("mw").alias("medida_mw"), *map(band, BANDS))


def run_demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return demand_forecast_backtest(scenario_rows(s["demanda_medio"], s["demanda_alto"]))


def run_demand_forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return demand_forecast_bands(scenario_rows(s["demanda_medio"], s["demanda_alto"]))


DEMAND_FORECAST_BACKTEST_SQL = f"""
WITH f AS (SELECT escenario, year, barra_proyeccion, ano, {MONTH_SQL} AS mes, avg(MedidaHoraria2) AS mw
           FROM {ROWS_SQL} WHERE ano IS NOT NULL AND tag_mes IS NOT NULL GROUP BY ALL)
SELECT p.escenario, p.ano - p.year AS horizon, count(*) AS compared, avg(p.mw - h.mw) AS bias_mw,
       avg(abs(p.mw - h.mw)) AS mae_mw,
       avg(CASE WHEN h.mw <> 0 THEN abs(p.mw - h.mw) / abs(h.mw) END) AS mape
FROM f p JOIN f h ON p.escenario = h.escenario AND p.barra_proyeccion = h.barra_proyeccion AND p.ano = h.ano
                 AND p.mes = h.mes AND h.year = h.ano + 1
WHERE p.year <= p.ano AND p.mw IS NOT NULL AND h.mw IS NOT NULL GROUP BY ALL
"""

DEMAND_FORECAST_BANDS_SQL = f"""
WITH f AS (SELECT escenario, year, barra_proyeccion, ano, {MONTH_SQL} AS mes, avg(MedidaHoraria2) AS mw
           FROM {ROWS_SQL} WHERE ano IS NOT NULL AND tag_mes IS NOT NULL AND MedidaHoraria2 IS NOT NULL GROUP BY ALL),
r AS (SELECT p.escenario, p.ano - p.year AS horizon, h.mw / p.mw AS ratio,
             row_number() OVER (PARTITION BY p.escenario, p.ano - p.year ORDER BY h.mw / p.mw) AS i,
             count(*) OVER (PARTITION BY p.escenario, p.ano - p.year) AS n
      FROM f p JOIN f h ON p.escenario = h.escenario AND p.barra_proyeccion = h.barra_proyeccion AND p.ano = h.ano
                       AND p.mes = h.mes AND h.year = h.ano + 1 WHERE p.year <= p.ano AND p.mw > 0),
b AS (SELECT escenario, horizon, max(ratio) FILTER (WHERE i = (n + 9) // 10) AS low, max(ratio) FILTER (WHERE i = (n + 1) // 2) AS mid,
             max(ratio) FILTER (WHERE i = (9 * n + 9) // 10) AS high FROM r GROUP BY ALL)
SELECT f.escenario, f.year, barra_proyeccion, ano, mes, mw AS medida_mw, CASE WHEN mw > 0 THEN mw * low END AS low_mw,
       CASE WHEN mw > 0 THEN mw * mid END AS mid_mw, CASE WHEN mw > 0 THEN mw * high END AS high_mw
FROM f JOIN (SELECT escenario, max(year) AS year FROM {ROWS_SQL} GROUP BY ALL) l ON f.escenario = l.escenario AND f.year = l.year
LEFT JOIN b ON b.escenario = f.escenario AND b.horizon = f.ano - f.year WHERE f.ano >= f.year
"""
