"""Approximate reports stay within their error bounds on the largest table set."""

import duckdb

from gridhouse.plans import demand_analytics, registry_checks
from tests.helpers import sf_dir

ROWS_SQL = """(SELECT 'medio' AS escenario, * FROM read_parquet('{d}/demanda_medio.parquet')
  UNION ALL SELECT 'alto' AS escenario, * FROM read_parquet('{d}/demanda_alto.parquet'))"""


def test_quantiles_are_values_within_one_percent_of_the_exact_rank(spark):
    folder = sf_dir("sf0.1")
    got = demand_analytics.run_approx_demand_quantiles(spark, folder).toPandas()
    con = duckdb.connect()
    con.register("got", got)
    bad = con.execute(f"""
        WITH v AS (SELECT escenario, year, nombre_barra, MedidaHoraria2 AS m FROM {ROWS_SQL.format(d=folder)}
                   WHERE MedidaHoraria2 IS NOT NULL),
        r AS (SELECT g.escenario, g.year, g.nombre_barra, q.p, q.x,
                     count(*) AS n,
                     count(*) FILTER (WHERE v.m < q.x) + 1 AS lo,
                     count(*) FILTER (WHERE v.m <= q.x) AS hi,
                     count(*) FILTER (WHERE v.m = q.x) AS hits
              FROM got g, LATERAL (VALUES (0.5, g.p50), (0.95, g.p95)) AS q(p, x)
              JOIN v ON v.escenario = g.escenario AND v.year = g.year
                    AND v.nombre_barra IS NOT DISTINCT FROM g.nombre_barra
              GROUP BY ALL)
        SELECT * FROM r
        WHERE hits = 0
           OR hi < ceil(p * n) - greatest(1, 0.01 * n)
           OR lo > ceil(p * n) + greatest(1, 0.01 * n)
    """).fetchall()
    assert bad == []
    assert len(got) > 0


def test_distinct_estimates_are_within_five_percent_and_exact_when_small(spark):
    folder = sf_dir("sf0.1")
    got = registry_checks.run_approx_field_value_cardinality(spark, folder).toPandas()
    con = duckdb.connect()
    con.register("got", got)
    bad = con.execute(f"""
        WITH e AS (SELECT id_fte_dato, count(DISTINCT fta_datovalortexto) AS exact, count(*) AS n
                   FROM read_parquet('{folder}/ft_aplicada_datos.parquet')
                   WHERE id_fte_dato IS NOT NULL GROUP BY ALL)
        SELECT * FROM e FULL JOIN got g USING (id_fte_dato)
        WHERE g.id_fte_dato IS NULL OR e.id_fte_dato IS NULL OR g.value_rows <> e.n
           OR (e.exact < 100 AND g.distinct_values <> e.exact)
           OR abs(g.distinct_values - e.exact) > 0.05 * e.exact
    """).fetchall()
    assert bad == []
