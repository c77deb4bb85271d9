"""Streaming loads stopped and restarted from their checkpoints."""

import datetime as dt
import glob
import os
import shutil

from gridhouse.plans import attribute_history as ah
from gridhouse.sources.schemas import declared_schema
from gridhouse.streaming import attribute_stream as ast
from gridhouse.streaming import demand_stream as dst

T = dt.datetime


def drop_file(spark, rows, table, folder, name):
    """Deliver one Parquet file of rows into the watched folder."""
    df = spark.createDataFrame(rows, declared_schema(table)).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/staging/{name}")
    part = glob.glob(f"{folder}/staging/{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/in/{name}.parquet")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def demand_row(point, ano, value, vintage):
    return (point, "B1", ano, "ENE", value, "XIII", 13, vintage)


def test_current_values_stream_handles_late_and_repeated_rows(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    table, ck = f"{tmp_dir}/table", f"{tmp_dir}/ck"
    # Made-up sheet values arriving in three files.
    files = [
        [(1, 10, "a", T(2021, 1, 1)), (1, 11, "x", T(2020, 1, 1))],
        [(1, 10, "older", T(2019, 1, 1)), (1, 10, "a", T(2021, 1, 1))],
        [(1, 11, "w", T(2020, 1, 1)), (2, 10, None, None), (2, None, "no field", None)],
    ]
    seen = []
    for i, rows in enumerate(files):
        drop_file(spark, rows, "ft_aplicada_datos", tmp_dir, f"values_{i}")
        seen += rows
        out = ast.stream_current_values(spark, f"{tmp_dir}/in", table, ck, "values_*")
        batch = ah.current_values(spark.createDataFrame(seen, declared_schema("ft_aplicada_datos")))
        assert bag(out) == bag(batch)
    assert bag(out) == [(1, 10, "a", T(2021, 1, 1)), (1, 11, "w", T(2020, 1, 1)), (2, 10, None, None)]
    # A batch job goes on with the stream's table.
    later = spark.createDataFrame([(1, 10, "z", T(2024, 1, 1)), (1, 11, "old", None)], declared_schema("ft_aplicada_datos"))
    assert bag(ah.upsert_current_values(spark, later, table)) == [(1, 10, "z", T(2024, 1, 1)), (1, 11, "w", T(2020, 1, 1)), (2, 10, None, None)]


def test_monthly_change_counts_include_late_rows(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    log, ck = f"{tmp_dir}/log", f"{tmp_dir}/ck"
    drop_file(spark, [(1, 10, "a", T(2021, 3, 5)), (2, 10, "a", T(2021, 3, 31, 23, 59))],
              "ft_aplicada_datos", tmp_dir, "v_0")
    ast.stream_changes_per_month(spark, f"{tmp_dir}/in", log, ck, "v_*")
    # A late row for March and a repeat, delivered after April data.
    drop_file(spark, [(1, 11, "b", T(2021, 4, 1)), (3, 10, "c", T(2021, 3, 1)), (1, 10, "a", T(2021, 3, 5)),
                      (4, 10, "d", None)], "ft_aplicada_datos", tmp_dir, "v_1")
    out = ast.stream_changes_per_month(spark, f"{tmp_dir}/in", log, ck, "v_*")
    assert bag(out) == [(T(2021, 3, 1), 4, 3), (T(2021, 4, 1), 1, 1)]


def test_packaged_streams_read_tables_of_one_file_or_many(spark, tmp_dir):
    # Made-up sheet values and forecasts.
    values = spark.createDataFrame([(1, 10, "a", T(2021, 3, 5)), (2, 10, "b", T(2021, 4, 1))], declared_schema("ft_aplicada_datos"))
    forecasts = {name: spark.createDataFrame([demand_row("P1", 2030, 1.0, 2024), demand_row("P2", 2031, 2.0, 2024)], declared_schema(name))
                 for name in ("demanda_medio", "demanda_alto")}
    for name, table in {"ft_aplicada_datos": values, **forecasts}.items():
        table.repartition(2).write.parquet(f"{tmp_dir}/many/{name}.parquet")
        table.coalesce(1).write.parquet(f"{tmp_dir}/staging/{name}")
        os.makedirs(f"{tmp_dir}/one", exist_ok=True)
        shutil.copy(glob.glob(f"{tmp_dir}/staging/{name}/part-*.parquet")[0], f"{tmp_dir}/one/{name}.parquet")
    for root in (f"{tmp_dir}/one", f"{tmp_dir}/many"):
        assert bag(ast.run_value_changes_per_month_stream(spark, root)) == [(T(2021, 3, 1), 1, 1), (T(2021, 4, 1), 1, 1)]
        assert bag(ast.run_attribute_values_stream_latest(spark, root)) == bag(values)
        assert dst.run_demand_forecast_stream_load(spark, root).count() == 4
