"""Reports over the two demand forecast scenarios.

All reports read the raw scenario extracts tagged ``escenario`` 'medio' or 'alto'; ``year``
is the stored vintage and ``ano`` the forecast year. They are written as grouped
aggregations whose partial (map-side) step runs before any shuffle, because one grid bus
holds about a tenth of all rows and exact repeats may be numerous:

* comparisons across vintages, scenarios or forecast years are done by emitting each row
  under every key it takes part in and grouping once, instead of self-joins;
* the twelve monthly sums of a year are conditional sums in the same aggregation;
* distinct counts go through a two-level grouping (value, then key);
* medians are exact ``percentile`` aggregates, combined map-side as value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.functions.text import MONTHS, month_code, region_numeral, roman_of
from gridhouse.operators.reshape import union_by_name
from gridhouse.operators.sketches import approx_quantiles, distinct_estimate, distinct_sketch
from gridhouse.session import new_scratch_dir
from gridhouse.sinks.parquet import write_parquet
from gridhouse.sources.parquet import SourceRoot

MEDIUM = "medio"
HIGH = "alto"


def scenario_rows(medium: DataFrame, high: DataFrame) -> DataFrame:
    """Both scenarios stacked, each row tagged with its scenario as ``escenario``."""
    return union_by_name([
        medium.select(F.lit(MEDIUM).alias("escenario"), "*"),
        high.select(F.lit(HIGH).alias("escenario"), "*"),
    ])


# ---------------------------------------------------------------------------------------
# Totals
# ---------------------------------------------------------------------------------------

def demand_annual_by_bus(rows: DataFrame) -> DataFrame:
    """Total demand and row count per scenario, vintage, bus and forecast year."""
    return rows.groupBy("escenario", "year", "nombre_barra", "ano").agg(
        F.sum("MedidaHoraria2").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )


def demand_by_region(rows: DataFrame) -> DataFrame:
    """Total demand and row count per scenario, vintage, forecast year and region number."""
    return rows.groupBy("escenario", "year", "ano", "reg_num").agg(
        F.sum("MedidaHoraria2").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )


def demand_top_buses(rows: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` buses by total demand per scenario and vintage, ranked without gaps.

    The ranking filter is recognised by the optimizer as a per-group limit, so each task
    keeps only its local top rows before the shuffle.
    """
    totals = (
        rows.where(F.col("nombre_barra").isNotNull())
        .groupBy("escenario", "year", "nombre_barra")
        .agg(F.sum("MedidaHoraria2").alias("total"))
        .where(F.col("total").isNotNull())
    )
    w = Window.partitionBy("escenario", "year").orderBy(F.col("total").desc(), F.col("nombre_barra").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "escenario", "year", F.col("rank").cast("int").alias("rank"), "nombre_barra", "total"
    )


# ---------------------------------------------------------------------------------------
# Months
# ---------------------------------------------------------------------------------------

def _monthly_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: for each month its row count and sum of non-NULL demand (one aggregation)."""
    m = month_code(F.col("tag_mes"))
    valid = rows.where(F.col("ano").isNotNull() & F.col("nombre_barra").isNotNull()).withColumn("__mes", m)
    valid = valid.where(F.col("__mes").isNotNull())
    aggs = []
    for code in MONTHS:
        hit = F.col("__mes") == code
        aggs.append(F.sum(F.when(hit, F.col("MedidaHoraria2"))).alias(f"s_{code}"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"n_{code}"))
    return valid.groupBy(*keys).agg(*aggs)


_YEAR_KEYS = ["escenario", "year", "nombre_barra", "ano"]


def demand_month_share(rows: DataFrame) -> DataFrame:
    """Each month's share of the annual demand per scenario, vintage, bus and forecast year."""
    sums = _monthly_sums(rows, _YEAR_KEYS)
    annual = F.aggregate(
        F.array(*[F.col(f"s_{c}") for c in MONTHS]),
        F.lit(None).cast("double"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x),
    )
    months = F.array(*[
        F.struct(F.lit(c).alias("mes"), F.col(f"s_{c}").alias("demanda"), F.col(f"n_{c}").alias("n"))
        for c in MONTHS
    ])
    exploded = sums.select(*_YEAR_KEYS, annual.alias("__annual"), F.explode(months).alias("__m"))
    present = exploded.where(F.col("__m.n") > 0)
    share = F.when(F.col("__annual").isNull() | (F.col("__annual") == 0), F.lit(None)).otherwise(
        F.col("__m.demanda") / F.col("__annual"))
    return present.select(*_YEAR_KEYS, F.col("__m.mes").alias("mes"),
                          F.col("__m.demanda").alias("demanda"), share.cast("double").alias("share"))


def demand_peak_month(rows: DataFrame) -> DataFrame:
    """The month with the largest summed demand, ties to the earliest month."""
    sums = _monthly_sums(rows, _YEAR_KEYS)
    candidates = F.array(*[
        F.struct(F.col(f"s_{c}").alias("demanda"), F.lit(-i).alias("neg_month"), F.lit(c).alias("mes"))
        for i, c in enumerate(MONTHS, start=1)
    ])
    peak = F.array_max(F.filter(candidates, lambda s: s["demanda"].isNotNull()))
    out = sums.select(*_YEAR_KEYS, peak.alias("__peak")).where(F.col("__peak").isNotNull())
    return out.select(*_YEAR_KEYS, F.col("__peak.mes").alias("mes"), F.col("__peak.demanda").alias("demanda"))


# ---------------------------------------------------------------------------------------
# Comparisons across forecast years, vintages and scenarios
# ---------------------------------------------------------------------------------------

def demand_growth_rate(rows: DataFrame) -> DataFrame:
    """Year-over-year growth of annual demand per scenario, vintage and bus.

    Each row counts toward its own forecast year and, as the previous year, toward the
    next one; a single grouping then yields both totals.
    """
    base = rows.where(F.col("ano").isNotNull() & F.col("nombre_barra").isNotNull())
    roles = F.explode(F.array(
        F.struct(F.col("ano").alias("k"), F.lit(True).alias("cur")),
        F.struct((F.col("ano") + 1).alias("k"), F.lit(False).alias("cur")),
    ))
    emitted = base.select("escenario", "year", "nombre_barra", "MedidaHoraria2", roles.alias("r"))
    g = emitted.groupBy("escenario", "year", "nombre_barra", F.col("r.k").alias("ano")).agg(
        F.sum(F.when(F.col("r.cur"), F.col("MedidaHoraria2"))).alias("total"),
        F.sum(F.when(~F.col("r.cur"), F.col("MedidaHoraria2"))).alias("__prev"),
        F.count(F.when(F.col("r.cur"), F.lit(1))).alias("__n"),
    )
    growth = F.when((F.col("__prev") == 0) | F.col("__prev").isNull() | F.col("total").isNull(),
                    F.lit(None)).otherwise(F.col("total") / F.col("__prev") - 1)
    return g.where(F.col("__n") > 0).select(
        "escenario", "year", "nombre_barra", F.col("ano").cast("int").alias("ano"), "total",
        growth.cast("double").alias("growth"),
    )


def demand_vintage_revision(medium: DataFrame) -> DataFrame:
    """How each vintage revised the previous vintage's figure for a point, year and month.

    The figures are averaged first, so that only one row per key is lined up by vintage. Each
    line is sorted, which spills to disk where memory is short.
    """
    base = medium.where(F.col("ano").isNotNull() & F.col("tag_mes").isNotNull())
    figures = base.groupBy("year", "barra_proyeccion", "ano", "tag_mes").agg(F.avg("MedidaHoraria2").alias("current"))
    line = Window.partitionBy("barra_proyeccion", "ano", "tag_mes").orderBy("year")
    before = F.lag(F.struct("year", "current")).over(line)
    # Rows without a vintage are their own predecessor.
    pairs = figures.withColumn("before", F.when(F.col("year").isNull(), F.struct("year", "current")).otherwise(before)).where(
        F.col("before").isNotNull() & F.col("before.year").eqNullSafe(F.col("year") - 1))
    return pairs.select(
        F.col("year").cast("int").alias("year"), "barra_proyeccion", "ano", "tag_mes",
        F.col("before.current").alias("previous"), "current", (F.col("current") - F.col("before.current")).alias("revision"),
    )


def demand_scenario_gap(rows: DataFrame) -> DataFrame:
    """High minus medium average per (vintage, point, forecast year, month), NULL-safe keys.

    A single grouping over both scenarios replaces the full outer join.
    """
    is_med = F.col("escenario") == MEDIUM
    g = rows.groupBy("year", "barra_proyeccion", "ano", "tag_mes").agg(
        F.avg(F.when(is_med, F.col("MedidaHoraria2"))).alias("medio"),
        F.avg(F.when(~is_med, F.col("MedidaHoraria2"))).alias("alto"),
    )
    return g.withColumn("gap", F.col("alto") - F.col("medio"))


def demand_scenario_coverage(rows: DataFrame) -> DataFrame:
    """Projection points present in only one scenario of a vintage."""
    g = rows.groupBy("year", "barra_proyeccion").agg(
        F.max((F.col("escenario") == MEDIUM).cast("int")).alias("__m"),
        F.max((F.col("escenario") == HIGH).cast("int")).alias("__a"),
    )
    return g.where(F.col("__m") + F.col("__a") == 1).select(
        "year", "barra_proyeccion",
        F.when(F.col("__m") == 1, F.lit(MEDIUM)).otherwise(F.lit(HIGH)).alias("present_in"),
    )


def demand_latest_vintage(rows: DataFrame) -> DataFrame:
    """Per scenario, point, forecast year and month: the latest vintage's average figure."""
    base = rows.where(F.col("ano").isNotNull() & F.col("tag_mes").isNotNull())
    keys = ["escenario", "barra_proyeccion", "ano", "tag_mes"]
    per_vintage = base.groupBy(*keys, "year").agg(F.avg("MedidaHoraria2").alias("medida"))
    return per_vintage.groupBy(*keys).agg(
        F.max("year").alias("year"),
        F.max_by("medida", "year").alias("medida"),
        F.count(F.lit(1)).alias("vintages"),
    )


def demand_key_conflicts(rows: DataFrame) -> DataFrame:
    """Keys stored more than once, with the number of distinct measures (NULL counts as one)."""
    keys = ["escenario", "year", "barra_proyeccion", "ano", "tag_mes"]
    per_value = rows.groupBy(*keys, "MedidaHoraria2").agg(F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_measures"),
    )
    return g.where(F.col("rows") >= 2)


def demand_region_mismatch(rows: DataFrame) -> DataFrame:
    """Buses with rows whose Roman-numeral region disagrees with the region number."""
    numeral = region_numeral(F.col("reg_rom_"))
    bad = (F.col("reg_rom_").isNotNull() & F.col("reg_num").isNotNull()
           & ~numeral.eqNullSafe(roman_of(F.col("reg_num"))))
    g = rows.groupBy("escenario", "year", "nombre_barra").agg(
        F.count(F.when(bad, F.lit(1))).alias("mismatched"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where(F.col("mismatched") > 0)


# ---------------------------------------------------------------------------------------
# Validation and statistics
# ---------------------------------------------------------------------------------------

# Month spellings a demand row may carry (September appears as SEP and SET).
VALID_MONTH_TAGS = ["ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "SET", "OCT",
                    "NOV", "DIC"]
VALIDATION_COLUMNS = ["escenario", "barra_proyeccion", "nombre_barra", "ano", "tag_mes",
                      "MedidaHoraria2", "reg_rom_", "reg_num", "year"]


def rejection_reason(rows: DataFrame) -> Column:
    """The first validation rule a demand row breaks, NULL for a loadable row."""
    m = F.col("MedidaHoraria2")
    tag = F.upper(F.trim(F.col("tag_mes")))
    return (
        F.when(m.isNull(), F.lit("null measure"))
        .when(m < 0, F.lit("negative measure"))
        .when(F.col("ano").isNull(), F.lit("null year"))
        .when(F.col("tag_mes").isNull() | ~tag.isin(VALID_MONTH_TAGS), F.lit("bad month"))
        .when(F.col("ano") < F.col("year"), F.lit("late year"))
    )


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reason, remaining rows unchanged)."""
    tagged = rows.select(*VALIDATION_COLUMNS, rejection_reason(rows).alias("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def quarantine_demand_rows(rows: DataFrame, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows breaking a rule to the quarantine table; return (quarantine, loadable rows)."""
    bad, good = split_valid(rows)
    write_parquet(bad, quarantine_path, "overwrite")
    return rows.sparkSession.read.parquet(quarantine_path), good


def demand_outlier_flags(rows: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows far from their point's median demand: |x - median| > threshold * MAD.

    Median and MAD are exact per (scenario, vintage, point) over non-NULL values, repeats
    included. Both come from one window, hence one scan and one shuffle; a group is a single
    point's months in one vintage, so it stays small.
    """
    keys = ["escenario", "year", "barra_proyeccion"]
    vals = rows.where(F.col("MedidaHoraria2").isNotNull()).select(
        *keys, "ano", "tag_mes", "MedidaHoraria2")
    point = Window.partitionBy(*keys)
    dev = vals.withColumn("__dev", F.abs(F.col("MedidaHoraria2") - F.median("MedidaHoraria2").over(point)))
    flagged = dev.withColumn("__mad", F.median("__dev").over(point)).where(
        (F.col("__mad") > 0) & (F.col("__dev") > F.lit(threshold) * F.col("__mad")))
    return flagged.select(*keys, "ano", "tag_mes", "MedidaHoraria2",
                          (F.col("__dev") / F.col("__mad")).alias("score"))


def demand_trend_fit(rows: DataFrame) -> DataFrame:
    """Least-squares line of annual demand against forecast year per point and vintage."""
    keys = ["escenario", "year", "barra_proyeccion"]
    annual = (rows.where(F.col("ano").isNotNull())
              .groupBy(*keys, "ano").agg(F.sum("MedidaHoraria2").alias("total"))
              .where(F.col("total").isNotNull()))
    x = F.col("ano").cast("double")
    g = annual.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(F.col("total"), x).alias("slope"),
        F.regr_intercept(F.col("total"), x).alias("intercept"),
        F.regr_r2(F.col("total"), x).alias("__r2"),
        (F.min("total") == F.max("total")).alias("__flat"),
    )
    fitted = F.col("years") >= 2
    return g.select(
        *keys, "years",
        F.when(fitted, F.col("slope")).alias("slope"),
        F.when(fitted, F.col("intercept")).alias("intercept"),
        F.when(fitted & ~F.col("__flat"), F.col("__r2")).alias("r2"),
    )


def approx_points_per_bus(rows: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct projection points per scenario, vintage and bus, from theta sketches.

    A sketch is exact until it holds 2**lg_nom_entries values and has a relative standard
    error of about 2**(-lg_nom_entries/2) beyond; sketches merge map-side, so a hot bus
    costs one small sketch per task.
    """
    g = rows.groupBy("escenario", "year", "nombre_barra").agg(
        distinct_sketch(F.col("barra_proyeccion"), lg_nom_entries).alias("__s"))
    return g.select("escenario", "year", "nombre_barra", distinct_estimate(F.col("__s")).alias("points"))


def approx_demand_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of monthly demand per scenario, vintage and bus.

    The returned values are input values whose rank is within n/accuracy of the exact one.
    """
    q = approx_quantiles(F.col("MedidaHoraria2"), [0.5, 0.95], accuracy)
    g = (rows.where(F.col("MedidaHoraria2").isNotNull())
         .groupBy("escenario", "year", "nombre_barra").agg(q.alias("__q")))
    return g.select("escenario", "year", "nombre_barra",
                    F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


# ---------------------------------------------------------------------------------------
# Runners
# ---------------------------------------------------------------------------------------

def _rows(spark: SparkSession, root: str) -> DataFrame:
    s = SourceRoot(spark, root)
    return scenario_rows(s["demanda_medio"], s["demanda_alto"])


def run_demand_annual_by_bus(spark: SparkSession, root: str) -> DataFrame:
    return demand_annual_by_bus(_rows(spark, root))


def run_demand_by_region(spark: SparkSession, root: str) -> DataFrame:
    return demand_by_region(_rows(spark, root))


def run_demand_top_buses(spark: SparkSession, root: str) -> DataFrame:
    return demand_top_buses(_rows(spark, root))


def run_demand_month_share(spark: SparkSession, root: str) -> DataFrame:
    return demand_month_share(_rows(spark, root))


def run_demand_peak_month(spark: SparkSession, root: str) -> DataFrame:
    return demand_peak_month(_rows(spark, root))


def run_demand_growth_rate(spark: SparkSession, root: str) -> DataFrame:
    return demand_growth_rate(_rows(spark, root))


def run_demand_vintage_revision(spark: SparkSession, root: str) -> DataFrame:
    return demand_vintage_revision(SourceRoot(spark, root)["demanda_medio"])


def run_demand_scenario_gap(spark: SparkSession, root: str) -> DataFrame:
    return demand_scenario_gap(_rows(spark, root))


def run_demand_scenario_coverage(spark: SparkSession, root: str) -> DataFrame:
    return demand_scenario_coverage(_rows(spark, root))


def run_demand_latest_vintage(spark: SparkSession, root: str) -> DataFrame:
    return demand_latest_vintage(_rows(spark, root))


def run_demand_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return demand_key_conflicts(_rows(spark, root))


def run_demand_region_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return demand_region_mismatch(_rows(spark, root))


def run_demand_row_validation(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Split the stored rows: broken ones into the quarantine, the rest into ``<path>-valid``."""
    path = quarantine_path or new_scratch_dir(spark, "demand-quarantine")
    quarantined, valid = quarantine_demand_rows(_rows(spark, root), path)
    write_parquet(valid, f"{path}-valid", "overwrite")
    return quarantined


def run_demand_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return demand_outlier_flags(_rows(spark, root))


def run_demand_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return demand_trend_fit(_rows(spark, root))


def run_approx_points_per_bus(spark: SparkSession, root: str) -> DataFrame:
    return approx_points_per_bus(_rows(spark, root))


def run_approx_demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_demand_quantiles(_rows(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB); approximate reports are stated by their exact values
# ---------------------------------------------------------------------------------------

ROWS_SQL = """(SELECT 'medio' AS escenario, * FROM demanda_medio
  UNION ALL SELECT 'alto' AS escenario, * FROM demanda_alto)"""

MONTH_SQL = """CASE WHEN upper(trim(tag_mes)) = 'SET' THEN 'SEP' ELSE upper(trim(tag_mes)) END"""
_MONTH_LIST_SQL = ", ".join(f"'{m}'" for m in MONTHS)

DEMAND_ANNUAL_BY_BUS_SQL = f"""
SELECT escenario, year, nombre_barra, ano, sum(MedidaHoraria2) AS total, count(*) AS rows
FROM {ROWS_SQL} GROUP BY escenario, year, nombre_barra, ano
"""

DEMAND_BY_REGION_SQL = f"""
SELECT escenario, year, ano, reg_num, sum(MedidaHoraria2) AS total, count(*) AS rows
FROM {ROWS_SQL} GROUP BY escenario, year, ano, reg_num
"""

DEMAND_TOP_BUSES_SQL = f"""
WITH t AS (SELECT escenario, year, nombre_barra, sum(MedidaHoraria2) AS total
           FROM {ROWS_SQL} WHERE nombre_barra IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY escenario, year
                                   ORDER BY total DESC, nombre_barra ASC) AS rank
      FROM t WHERE total IS NOT NULL)
SELECT escenario, year, CAST(rank AS INTEGER) AS rank, nombre_barra, total FROM r WHERE rank <= 10
"""

_MONTHLY_SQL = f"""
(SELECT escenario, year, nombre_barra, ano, {MONTH_SQL} AS mes,
        sum(MedidaHoraria2) AS demanda
 FROM {ROWS_SQL}
 WHERE ano IS NOT NULL AND nombre_barra IS NOT NULL AND {MONTH_SQL} IN ({_MONTH_LIST_SQL})
 GROUP BY ALL)"""

DEMAND_MONTH_SHARE_SQL = f"""
WITH m AS {_MONTHLY_SQL},
a AS (SELECT *, sum(demanda) OVER (PARTITION BY escenario, year, nombre_barra, ano) AS annual FROM m)
SELECT escenario, year, nombre_barra, ano, mes, demanda,
       CASE WHEN annual IS NULL OR annual = 0 THEN NULL ELSE demanda / annual END AS share
FROM a
"""

_MONTH_ORDER_SQL = "CASE mes " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTHS, start=1)) + " END"

DEMAND_PEAK_MONTH_SQL = f"""
WITH m AS {_MONTHLY_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY escenario, year, nombre_barra, ano
                                   ORDER BY demanda DESC, {_MONTH_ORDER_SQL} ASC) AS rn
      FROM m WHERE demanda IS NOT NULL)
SELECT escenario, year, nombre_barra, ano, mes, demanda FROM r WHERE rn = 1
"""

DEMAND_GROWTH_RATE_SQL = f"""
WITH t AS (SELECT escenario, year, nombre_barra, ano, sum(MedidaHoraria2) AS total
           FROM {ROWS_SQL} WHERE ano IS NOT NULL AND nombre_barra IS NOT NULL GROUP BY ALL)
SELECT c.escenario, c.year, c.nombre_barra, c.ano, c.total,
       CASE WHEN p.total IS NULL OR p.total = 0 OR c.total IS NULL THEN NULL
            ELSE c.total / p.total - 1 END AS growth
FROM t c LEFT JOIN t p ON c.escenario = p.escenario AND c.year = p.year
  AND c.nombre_barra = p.nombre_barra AND p.ano = c.ano - 1
"""

DEMAND_VINTAGE_REVISION_SQL = """
WITH a AS (SELECT year, barra_proyeccion, ano, tag_mes, avg(MedidaHoraria2) AS m
           FROM demanda_medio WHERE ano IS NOT NULL AND tag_mes IS NOT NULL GROUP BY ALL)
SELECT c.year, c.barra_proyeccion, c.ano, c.tag_mes, p.m AS previous, c.m AS current,
       c.m - p.m AS revision
FROM a c JOIN a p ON p.year = c.year - 1 AND c.barra_proyeccion = p.barra_proyeccion
  AND c.ano = p.ano AND c.tag_mes = p.tag_mes
"""

DEMAND_SCENARIO_GAP_SQL = f"""
SELECT year, barra_proyeccion, ano, tag_mes,
       avg(CASE WHEN escenario = 'medio' THEN MedidaHoraria2 END) AS medio,
       avg(CASE WHEN escenario = 'alto' THEN MedidaHoraria2 END) AS alto,
       avg(CASE WHEN escenario = 'alto' THEN MedidaHoraria2 END)
         - avg(CASE WHEN escenario = 'medio' THEN MedidaHoraria2 END) AS gap
FROM {ROWS_SQL} GROUP BY year, barra_proyeccion, ano, tag_mes
"""

DEMAND_SCENARIO_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT year, barra_proyeccion FROM demanda_medio),
a AS (SELECT DISTINCT year, barra_proyeccion FROM demanda_alto)
SELECT year, barra_proyeccion, 'medio' AS present_in FROM (SELECT * FROM m EXCEPT SELECT * FROM a)
UNION ALL
SELECT year, barra_proyeccion, 'alto' FROM (SELECT * FROM a EXCEPT SELECT * FROM m)
"""

DEMAND_LATEST_VINTAGE_SQL = f"""
WITH v AS (SELECT escenario, barra_proyeccion, ano, tag_mes, year, avg(MedidaHoraria2) AS medida
           FROM {ROWS_SQL} WHERE ano IS NOT NULL AND tag_mes IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY escenario, barra_proyeccion, ano, tag_mes
                                   ORDER BY year DESC) AS rn,
             count(*) OVER (PARTITION BY escenario, barra_proyeccion, ano, tag_mes) AS vintages
      FROM v)
SELECT escenario, barra_proyeccion, ano, tag_mes, year, medida, vintages FROM r WHERE rn = 1
"""

DEMAND_KEY_CONFLICTS_SQL = f"""
SELECT escenario, year, barra_proyeccion, ano, tag_mes, count(*) AS rows,
       count(DISTINCT MedidaHoraria2) + max(CASE WHEN MedidaHoraria2 IS NULL THEN 1 ELSE 0 END)
         AS distinct_measures
FROM {ROWS_SQL} GROUP BY escenario, year, barra_proyeccion, ano, tag_mes HAVING count(*) >= 2
"""

_ROMAN_SQL = "[" + ", ".join(f"'{r}'" for r in
                             ["I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX", "X", "XI",
                              "XII", "XIII", "XIV", "XV", "XVI"]) + "]"

DEMAND_REGION_MISMATCH_SQL = f"""
WITH r AS (SELECT escenario, year, nombre_barra,
  CASE WHEN reg_rom_ IS NOT NULL AND reg_num IS NOT NULL AND
    (CASE WHEN upper(trim(reg_rom_)) = 'RM' THEN 'XIII' ELSE upper(trim(reg_rom_)) END)
      IS DISTINCT FROM (CASE WHEN reg_num BETWEEN 1 AND 16 THEN {_ROMAN_SQL}[reg_num] END)
  THEN 1 ELSE 0 END AS bad
  FROM {ROWS_SQL})
SELECT escenario, year, nombre_barra, CAST(sum(bad) AS BIGINT) AS mismatched, count(*) AS rows
FROM r GROUP BY ALL HAVING sum(bad) > 0
"""

_VALID_TAGS_SQL = ", ".join(f"'{m}'" for m in VALID_MONTH_TAGS)

REJECTION_REASON_SQL = f"""
       CASE WHEN MedidaHoraria2 IS NULL THEN 'null measure'
            WHEN MedidaHoraria2 < 0 THEN 'negative measure'
            WHEN ano IS NULL THEN 'null year'
            WHEN tag_mes IS NULL OR upper(trim(tag_mes)) NOT IN ({_VALID_TAGS_SQL}) THEN 'bad month'
            WHEN ano < year THEN 'late year' END"""

DEMAND_ROW_VALIDATION_SQL = f"""
SELECT * FROM (
SELECT escenario, barra_proyeccion, nombre_barra, ano, tag_mes, MedidaHoraria2, reg_rom_, reg_num,
       year, {REJECTION_REASON_SQL} AS reason
FROM {ROWS_SQL}) WHERE reason IS NOT NULL
"""

DEMAND_OUTLIER_FLAGS_SQL = f"""
WITH v AS (SELECT escenario, year, barra_proyeccion, ano, tag_mes, MedidaHoraria2
           FROM {ROWS_SQL} WHERE MedidaHoraria2 IS NOT NULL),
m AS (SELECT escenario, year, barra_proyeccion, median(MedidaHoraria2) AS med FROM v GROUP BY ALL),
d AS (SELECT v.*, abs(v.MedidaHoraria2 - m.med) AS dev FROM v JOIN m USING (escenario, year, barra_proyeccion)),
s AS (SELECT escenario, year, barra_proyeccion, median(dev) AS mad FROM d GROUP BY ALL)
SELECT d.escenario, d.year, d.barra_proyeccion, d.ano, d.tag_mes, d.MedidaHoraria2, d.dev / s.mad AS score
FROM d JOIN s USING (escenario, year, barra_proyeccion) WHERE s.mad > 0 AND d.dev > 5 * s.mad
"""

DEMAND_TREND_FIT_SQL = f"""
WITH t AS (SELECT escenario, year, barra_proyeccion, ano, sum(MedidaHoraria2) AS total
           FROM {ROWS_SQL} WHERE ano IS NOT NULL GROUP BY ALL HAVING sum(MedidaHoraria2) IS NOT NULL)
SELECT escenario, year, barra_proyeccion, count(*) AS years,
       CASE WHEN count(*) >= 2 THEN regr_slope(total, ano) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(total, ano) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(total) <> max(total) THEN regr_r2(total, ano) END AS r2
FROM t GROUP BY ALL
"""

APPROX_POINTS_PER_BUS_SQL = f"""
SELECT escenario, year, nombre_barra, count(DISTINCT barra_proyeccion) AS points
FROM {ROWS_SQL} GROUP BY ALL
"""

APPROX_DEMAND_QUANTILES_SQL = f"""
WITH v AS (SELECT escenario, year, nombre_barra, MedidaHoraria2 AS m,
                  row_number() OVER (PARTITION BY escenario, year, nombre_barra ORDER BY MedidaHoraria2) AS rn,
                  count(*) OVER (PARTITION BY escenario, year, nombre_barra) AS n
           FROM {ROWS_SQL} WHERE MedidaHoraria2 IS NOT NULL)
SELECT escenario, year, nombre_barra,
       max(CASE WHEN rn = (n + 1) // 2 THEN m END) AS p50,
       max(CASE WHEN rn = (95 * n + 99) // 100 THEN m END) AS p95
FROM v GROUP BY ALL
"""
