"""Current values and history of sheet fields: batch merges agree with one full build."""

import datetime as dt
import glob
import itertools
import os

import pytest
from pyspark.sql import functions as F

from gridhouse.plans import attribute_history as ah
from gridhouse.plans.plant_profile import plant_profile_from
from gridhouse.sinks import keyed
from gridhouse.sources.parquet import SourceRoot
from gridhouse.sources.schemas import declared_schema
from tests.helpers import sf_dir

T = dt.datetime


def changes(spark, rows):
    return spark.createDataFrame(rows, declared_schema("ft_aplicada_datos"))


# Made-up sheet values: revisions, a late row with an older time, exact repeats, ties on
# the time, NULL values, NULL times and a NULL field.
ROWS = [
    (1, 10, "a", T(2020, 1, 1)),
    (1, 10, "b", T(2021, 1, 1)),
    (1, 10, "old", T(2019, 1, 1)),
    (1, 10, "b", T(2021, 1, 1)),
    (1, 11, "z", T(2022, 5, 1)),
    (1, 11, "y", T(2022, 5, 1)),
    (1, 11, None, T(2022, 5, 1)),
    (2, 10, None, T(2023, 1, 1)),
    (2, 10, "n", None),
    (2, 12, "only-null-time", None),
    (3, None, "no field", T(2020, 1, 1)),
]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def brute_force_current(rows):
    best = {}
    for sheet, field, value, ts in rows:
        if field is None:
            continue
        key = (ts is None, -(ts.timestamp() if ts else 0), value is None, value or "")
        if (sheet, field) not in best or key < best[(sheet, field)][0]:
            best[(sheet, field)] = (key, (sheet, field, value, ts))
    return {v for _, v in best.values()}


def test_current_values_match_brute_force(spark):
    assert as_set(ah.current_values(changes(spark, ROWS))) == brute_force_current(ROWS)


def test_merging_batches_in_any_order_gives_the_same_table(spark):
    batches = [ROWS[:4], ROWS[4:8], ROWS[8:]]
    expected = brute_force_current(ROWS)
    for order in itertools.permutations(batches):
        current = None
        for batch in order:
            current = ah.merge_current_values(current, changes(spark, batch))
        assert as_set(current) == expected


def test_upsert_into_stored_table(spark, tmp_dir):
    root = tmp_dir + "/current"
    ah.upsert_current_values(spark, changes(spark, ROWS[:5]), root)
    out = ah.upsert_current_values(spark, changes(spark, ROWS[5:]), root)
    assert as_set(out) == brute_force_current(ROWS)


def data_files(root):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/version=*/bucket=*/*.parquet")}


def test_a_small_batch_rewrites_only_its_bucket(spark, tmp_dir):
    table = ah.current_values_table(spark, f"{tmp_dir}/current")
    many = [(sheet, 10, "a", T(2020, 1, 1)) for sheet in range(300)]
    assert len(table.upsert(changes(spark, many))) == table.buckets > 5 and table.superseded() == []
    before = data_files(table.root)
    touched = table.upsert(changes(spark, [(7, 10, "b", T(2021, 1, 1))]))
    after = data_files(table.root)
    assert len(touched) == 1 and before.items() <= after.items() and len(after) == len(before) + 1
    assert table.superseded() == [f"{table.root}/version=0/bucket={touched[0]}"]
    assert as_set(table.read()) == {(s, f, "b" if s == 7 else v, T(2021, 1, 1) if s == 7 else t) for s, f, v, t in many}


def test_a_batch_stopped_before_it_was_recorded_does_not_show(spark, tmp_dir, monkeypatch):
    table = ah.current_values_table(spark, f"{tmp_dir}/current")
    assert table.read().count() == 0 and table.upsert(changes(spark, [])) == []
    table.upsert(changes(spark, ROWS[:2]))
    write = keyed.write_parquet

    def stop(df, path, *args, **more):
        if path.endswith(keyed.COMMITS):
            raise KeyboardInterrupt
        write(df, path, *args, **more)

    monkeypatch.setattr(keyed, "write_parquet", stop)
    for batch in (ROWS[2:4], ROWS[4:8]):
        with pytest.raises(KeyboardInterrupt):
            table.upsert(changes(spark, batch))
        assert as_set(table.read()) == brute_force_current(ROWS[:2])
    monkeypatch.undo()
    rest = changes(spark, ROWS[2:])
    assert as_set(ah.upsert_current_values(spark, rest, table.root)) == brute_force_current(ROWS)


def test_history_closes_versions_and_merges_incrementally(spark):
    full = ah.attribute_value_history(changes(spark, ROWS))
    got = {(r[0], r[1], r[3]): (r[2], r[4], r[5]) for r in full.collect()}
    assert got[(1, 10, T(2019, 1, 1))] == ("old", T(2020, 1, 1), False)
    assert got[(1, 10, T(2021, 1, 1))] == ("b", None, True)
    assert got[(1, 11, T(2022, 5, 1))] == ("y", None, True)
    assert (2, 12, None) not in got
    first = ah.attribute_value_history(changes(spark, ROWS[:2]))
    merged = ah.merge_history(first, changes(spark, ROWS[2:]))
    assert as_set(merged) == as_set(full)


def test_profile_changes_report_added_removed_and_updated_cells(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, "b", None)], "id_central bigint, x string, n bigint")
    new = spark.createDataFrame([(1, "a", 2), (3, None, 5)], "id_central bigint, x string, n bigint")
    got = sorted(tuple(r) for r in ah.profile_changes(old, new).collect())
    assert got == [
        (1, "n", "1", "2", "updated"),
        (2, "n", None, None, "removed"),
        (2, "x", "b", None, "removed"),
        (3, "n", None, "5", "added"),
        (3, "x", None, None, "added"),
    ]


def test_next_in_order_splits_a_hot_key_across_chunks(spark):
    from gridhouse.operators.reshape import next_in_order

    hot = [(1, 1, t) for t in range(0, 400, 2)]
    cold = [(2, k, t) for k in range(5) for t in (5, 1, 3)]
    df = spark.createDataFrame(hot + cold, "a int, b int, t int")
    out = next_in_order(df, ["a", "b"], "t", "nxt", chunks=8)
    assert out.columns == ["a", "b", "t", "nxt"] and out.count() == len(hot) + len(cold)
    expected = {}
    for key in {(a, b) for a, b, _ in hot + cold}:
        ts = sorted(t for a, b, t in hot + cold if (a, b) == key)
        expected.update({(key[0], key[1], t): n for t, n in zip(ts, ts[1:] + [None])})
    assert {(r.a, r.b, r.t): r.nxt for r in out.collect()} == expected
    chunks = (df.repartitionByRange(8, "a", "b", "t").where("a = 1")
              .selectExpr("spark_partition_id() AS p").distinct().count())
    assert chunks > 1


def test_change_log_reads_the_sheet_values_once_and_agrees_with_two_builds(spark):
    sources = SourceRoot(spark, sf_dir("sf0.001"))
    cutoff = T(2022, 6, 1)
    log = ah.plant_profile_change_log(sources, cutoff)
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("fta_datovalortexto#") and plan.count("Relation [id_ftaplicada#") == 2  # the sheets and their values
    before = SourceRoot(spark, sf_dir("sf0.001"))
    values = before["ft_aplicada_datos"]
    before._opened["ft_aplicada_datos"] = values.where(F.col(ah.MODIFIED).isNull() | (F.col(ah.MODIFIED) < F.lit(cutoff)))
    assert as_set(log) == as_set(ah.profile_changes(plant_profile_from(before), plant_profile_from(sources)))
    assert log.where("change = 'added'").count() and log.where("change = 'updated'").count()
