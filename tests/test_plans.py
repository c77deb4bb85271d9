"""Plan shape and properties: pushdown, no Cartesian products or row-at-a-time Python,
partition pruning, and results that do not depend on how the input is partitioned."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridhouse.operators.reshape import keep_first, ordering, pivot_attributes
from gridhouse.plans import attribute_history, demand_analytics, plant_profile, registry_checks
from gridhouse.sources.parquet import SourceRoot
from tests.helpers import sf_dir


def formatted_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


QUERIES_WITHOUT_PYTHON = [
    plant_profile.run_plant_profile, plant_profile.run_plant_attributes_first,
    demand_analytics.run_demand_scenario_gap, demand_analytics.run_demand_growth_rate,
    demand_analytics.run_demand_outlier_flags, demand_analytics.run_demand_month_share,
    registry_checks.run_sheet_completeness,
    attribute_history.run_attribute_value_history, attribute_history.run_plant_profile_change_log,
]


@pytest.mark.parametrize("run", QUERIES_WITHOUT_PYTHON, ids=lambda f: f.__name__)
def test_no_cartesian_product_or_python_in_plan(spark, run):
    plan = formatted_plan(run(spark, sf_dir("sf0.001")))
    for operator in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert operator not in plan, operator


def test_name_normalisation_is_the_only_python_and_is_vectorised(spark):
    plan = formatted_plan(registry_checks.run_namesake_plants(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" in plan


def test_attribute_filters_reach_the_scans(spark):
    plan = formatted_plan(plant_profile.run_plant_attributes(spark, sf_dir("sf0.001")))
    assert "EqualTo(id_instalaciontipo,3)" in plan
    assert "In(id_concepto, [" in plan
    assert "ReadSchema: struct<id_ftaplicada:bigint,id_fte_dato:bigint,fta_datovalortexto:string>" in plan


def test_top_buses_limit_each_group_before_the_shuffle(spark):
    plan = formatted_plan(demand_analytics.run_demand_top_buses(spark, sf_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_profile_does_not_depend_on_input_partitioning(spark):
    sources = SourceRoot(spark, sf_dir("sf0.001"))
    base = {tuple(r) for r in plant_profile.plant_profile_from(sources).collect()}
    shuffled = SourceRoot(spark, sf_dir("sf0.001"))
    for name in ["centrales", "instalaciones", "ft_aplicadas", "ft_aplicada_datos"]:
        shuffled._opened[name] = shuffled[name].repartition(7, F.rand(3))
    assert {tuple(r) for r in plant_profile.plant_profile_from(shuffled).collect()} == base


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["p", "q", None]), st.sampled_from(["A", "B", "C"]),
              st.integers(0, 3), st.sampled_from(["x", "y", "", None])),
    min_size=0, max_size=12)


@settings(max_examples=12, deadline=None)
@given(rows_strategy)
def test_fused_pivot_equals_first_then_pivot(spark, rows):
    df = spark.createDataFrame(rows, "k string, label string, o int, v string")
    order = ordering("o", "v", nulls_last=["v"])
    fused = {tuple(r) for r in pivot_attributes(df, "k", "label", "v", ["A", "B"], order).collect()}
    first = keep_first(df, ["k", "label"], order)
    plain = first.groupBy("k").pivot("label", ["A", "B"]).agg(F.first("v"))
    assert fused == {tuple(r) for r in plain.collect()}
    expected = {}
    for k, label, o, v in sorted(rows, key=lambda r: (r[2], r[3] is None, r[3] or "")):
        expected.setdefault((k, label), v)
    got = {(r["k"], r["label"]): r["v"] for r in first.collect()}
    assert got == expected


def test_bucketed_staging_keeps_the_sheet_values_unshuffled(spark, tmp_dir):
    from gridhouse.plans.registry_staging import stage_registry

    raw = SourceRoot(spark, sf_dir("sf0.001"))
    staged = stage_registry(raw, "registry_stage_test", tmp_dir, 4)
    got = plant_profile.attributes_from(staged)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plant_profile.attributes_from(raw).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = formatted_plan(plant_profile.attributes_from(staged))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    import re

    scan = re.search(r"\n\(\d+\) Scan parquet spark_catalog\.registry_stage_test\.ft_aplicada_datos\n(.*?)\n\n",
                     plan, re.S).group(1)
    assert "Bucketed: true" in scan
    assert plan.count("Exchange hashpartitioning(id_ftaplicada") <= 1


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 3) | st.none(), st.sampled_from(["x", "y", None])),
                         max_size=6), min_size=1, max_size=3))
def test_union_count_is_the_sum_of_its_inputs(spark, tables):
    from gridhouse.operators.reshape import union_by_name

    frames = [spark.createDataFrame(rows, "a int, b string") for rows in tables]
    assert union_by_name(frames).count() == sum(len(rows) for rows in tables)


def test_vintage_revision_groups_each_row_once(spark):
    # Made-up forecasts: P1 misses the 2022 vintage, and one row names no vintage.
    rows = [("P1", 2021, 1.0), ("P1", 2023, 2.0), ("P1", 2024, 5.0), ("P1", 2024, 7.0), ("P2", None, 3.0)]
    medium = spark.createDataFrame([(point, 2030, "ENE", value, year) for point, year, value in rows],
                                   "barra_proyeccion string, ano int, tag_mes string, MedidaHoraria2 double, year int")
    out = demand_analytics.demand_vintage_revision(medium)
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()
    assert {(r.year, r.barra_proyeccion, r.previous, r.current, r.revision) for r in out.collect()} == {
        (2024, "P1", 2.0, 6.0, 4.0), (None, "P2", 3.0, 3.0, 0.0)}
