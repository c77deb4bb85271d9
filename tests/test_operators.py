"""Edge cases of the single operators, on small rows built by each test."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation, SparkSession
from gridhouse.operators.columns import rename_columns, select_columns
from gridhouse.operators.joins import left_lookup, null_safe_join
from gridhouse.operators.reshape import keep_first, ordering, pivot_attributes, union_by_name
from gridhouse.sinks import parquet
from gridhouse.sinks.parquet import ZoneTarget, evolve_schema, load_partitions, publish_table, publish_zones, rows_written, switch_zones, write_parquet
from gridhouse.sources.parquet import VintageNotFound, scan_vintage


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rename_is_simultaneous_and_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "c", "zz": "q"}).columns == ["b", "c"]


def test_select_keeps_awkward_names_and_fails_on_missing(spark):
    df = spark.createDataFrame([(1, 2)], "`x.y, [z]` int, b int")
    assert select_columns(df, ["b", "x.y, [z]"]).columns == ["b", "x.y, [z]"]
    with pytest.raises(AnalysisException):
        select_columns(df, ["missing"]).collect()


def test_left_lookup_repeats_rows_for_repeated_keys(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    out = rows(left_lookup(left, right, "k", "k"))
    assert out == [(1, "x"), (1, "y"), (2, None)]


def test_null_safe_join_matches_null_keys_only_when_asked(spark):
    left = spark.createDataFrame([(1, "l1"), (None, "ln")], "k int, a string")
    right = spark.createDataFrame([(1, "r1"), (None, "rn")], "k int, b string")
    assert len(rows(null_safe_join(left, right, "k", "k", "inner", null_safe=True))) == 2
    assert rows(null_safe_join(left, right, "k", "k", "inner", null_safe=False)) == [(1, "l1", "r1")]


def test_union_by_name_fills_gaps_and_rejects_text_against_numbers(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2)], "c string, a int")
    out = union_by_name([a, b])
    assert out.columns == ["a", "b", "c"]
    assert rows(out) == [(1, "x", None), (2, None, "y")]
    with pytest.raises(TypeError):
        union_by_name([a, spark.createDataFrame([("z",)], "a string")])


def test_keep_first_keeps_a_null_first_value(spark):
    df = spark.createDataFrame(
        [("A", 1, None), ("A", 2, "x"), ("B", 1, "z"), ("B", 1, "y"), (None, 5, "n")],
        "k string, o int, v string")
    out = keep_first(df, ["k"], ordering("o", "v", nulls_last=["v"]))
    assert rows(out) == [("A", 1, None), ("B", 1, "y"), (None, 5, "n")]


def test_pivot_matches_dedup_then_pivot(spark):
    df = spark.createDataFrame(
        [("p", "A", 2, "late"), ("p", "A", 1, None), ("p", "B", 1, "b"), ("q", "Z", 1, "z")],
        "k string, label string, o int, v string")
    out = pivot_attributes(df, "k", "label", "v", ["A", "B"], ordering("o", "v", nulls_last=["v"]))
    assert out.columns == ["k", "A", "B"]
    assert rows(out) == [("p", None, "b"), ("q", None, None)]


def test_scan_vintage_reads_one_vintage_and_fails_without_it(spark, tmp_dir):
    df = spark.createDataFrame([(1, 2023), (2, 2024), (3, 2024)], "v int, year int")
    write_parquet(df, tmp_dir + "/t", "overwrite", ["year"])
    stored = spark.read.parquet(tmp_dir + "/t")
    got = scan_vintage(stored, 2024)
    assert got.columns == ["v"] and sorted(r[0] for r in got.collect()) == [2, 3]
    with pytest.raises(VintageNotFound):
        scan_vintage(stored, 2029)


def test_partition_overwrite_keeps_untouched_partitions(spark, tmp_dir):
    path = tmp_dir + "/fact"
    first = spark.createDataFrame([("a", "2020", 2030), ("b", "2020", 2031)], "v string, vp string, y int")
    publish_table(first, path, "k3_db_analytics", "fact", "overwrite_partitions", ["vp", "y"])
    second = spark.createDataFrame([("c", "2020", 2031)], "v string, vp string, y int")
    out = publish_table(second, path, "k3_db_analytics", "fact", "overwrite_partitions", ["vp", "y"])
    assert rows(out.select("v", "vp", "y")) == [("a", "2020", 2030), ("c", "2020", 2031)]
    again = publish_table(second, path, "k3_db_analytics", "fact", "overwrite_partitions", ["vp", "y"])
    assert again.count() == 2


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, tmp_dir):
    path = tmp_dir + "/evolve"
    publish_table(spark.createDataFrame([(1,)], "a int"), path, "k5_db_analytics", "t", "append")
    out = publish_table(spark.createDataFrame([(2, "x")], "a int, b string"), path, "k5_db_analytics", "t", "append")
    assert rows(out.select("a", "b")) == [(1, None), (2, "x")]
    with pytest.raises(TypeError):
        evolve_schema(spark, spark.createDataFrame([("z",)], "a string"), "k5_db_analytics", "t")


def test_zones_switch_together(spark, tmp_dir, monkeypatch):
    """A job stopped anywhere leaves both zones on one version, or the next call gets them there."""
    targets = [ZoneTarget(f"{tmp_dir}/{zone}", f"switch_{zone}", "t") for zone in ("analytics", "staging")]
    shown = lambda: [rows(spark.table(f"{t.database}.t")) for t in targets]
    table = lambda value: spark.createDataFrame([(value,)], "a int")
    publish_zones(table(1), targets)
    write, create = parquet.write_parquet, SparkSession.sql

    def no_second_copy(df, path, *args, **more):
        if path.startswith(targets[1].path):
            raise KeyboardInterrupt
        write(df, path, *args, **more)

    monkeypatch.setattr(parquet, "write_parquet", no_second_copy)
    with pytest.raises(KeyboardInterrupt):
        publish_zones(table(2), targets)
    assert shown() == [[(1,)], [(1,)]]
    monkeypatch.undo()

    def no_second_switch(session, query, *args, **more):
        if "SET LOCATION" in query and targets[1].path in query:
            raise KeyboardInterrupt
        return create(session, query, *args, **more)

    monkeypatch.setattr(type(spark), "sql", no_second_switch)
    with pytest.raises(KeyboardInterrupt):
        publish_zones(table(3), targets)
    monkeypatch.undo()
    assert shown() == [[(3,)], [(1,)]]
    switch_zones(spark, targets)
    assert shown() == [[(3,)], [(3,)]]
    publish_zones(spark.createDataFrame([("x", 4)], "b string, a int"), targets)
    assert shown() == [[("x", 4)], [("x", 4)]]


def test_a_load_registers_only_what_it_writes(spark, tmp_dir):
    path, by = f"{tmp_dir}/fact", ["v", "y"]
    load = lambda rows, **more: load_partitions(spark.createDataFrame(rows, "a int, v string, y int"), path, "partition_sync", "t", by, **more)
    listed = lambda: sorted(r[0] for r in spark.sql("SHOW PARTITIONS partition_sync.t").collect())
    assert load([(1, "p q", 1), (2, "p q", None), (3, "r", 1)]) == {("p q", "1"), ("p q", None), ("r", "1")}
    assert len(listed()) == 3
    # Another job's folder is none of this load's business.
    spark.createDataFrame([(9,)], "a int").write.parquet(f"{path}/v=other/y=1")
    load([(4, "r", 2), (5, None, 1)])
    assert len(listed()) == 4
    load([(6, "p q", 3)], only="p q")
    load([(7, "r", None)], only="r")
    assert rows(spark.table("partition_sync.t")) == [(5, None, 1), (6, "p q", 3), (7, "r", None)]


def test_rows_are_counted_while_they_are_written(spark, tmp_dir):
    for i, table in enumerate([spark.range(7), spark.range(7).where("id > 9"), spark.createDataFrame([], "id long")]):
        count = Observation()
        stored = publish_table(table, f"{tmp_dir}/{i}", "counted_analytics", f"t{i}", count=count)
        assert rows_written(count) == stored.count() == (7, 0, 0)[i]
