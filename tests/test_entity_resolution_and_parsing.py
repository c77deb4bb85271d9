"""Plant clusters against a brute-force union-find, and the attribute text parsers."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from gridhouse.functions import parsing
from gridhouse.functions.text import name_key
from gridhouse.plans.entity_resolution import plant_entity_resolution
from gridhouse.sources.schemas import declared_schema


def plants(spark, rows):
    full = [(i, n, m, None, None, None, None, c, None) for i, n, m, c in rows]
    return spark.createDataFrame(full, declared_schema("centrales"))


def brute_force_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def key(name):
        return " ".join(unicodedata.normalize("NFC", name).split()).lower()

    for a in rows:
        for b in rows:
            linked = (a[1] is not None and b[1] is not None and key(a[1]) == key(b[1])) or (
                a[2] is not None and b[2] is not None and a[3] is not None and a[2] == b[2] and a[3] == b[3])
            if linked:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    clusters = {i: find(i) for i in parent}
    sizes = {}
    for c in clusters.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {(i, c, sizes[c]) for i, c in clusters.items()}


def test_clusters_match_brute_force(spark):
    # Made-up plants: a chain linked alternately by name and by mnemonic, decomposed
    # accents, padded names, NULL names and mnemonics without a municipality.
    rows = [
        (1, "Central Uno", "M1", 5),
        (2, "  central   UNO ", "M2", 5),
        (3, "Otra", "M2", 5),
        (4, "Otra", None, None),
        (5, "Ca\u00f1ete", "M9", 1),
        (6, "Can\u0303ete", "M8", 2),
        (7, None, "M8", 2),
        (8, None, "M8", None),
        (9, "Sola", "M1", 6),
        (10, None, None, None),
    ]
    got = {tuple(r) for r in plant_entity_resolution(plants(spark, rows)).collect()}
    assert got == brute_force_clusters(rows)


def test_name_key_normalises_form_space_and_case(spark):
    df = spark.createDataFrame([("  Can\u0303ete\t Alto ",), ("CA\u00d1ETE ALTO",), (None,)], "n string")
    keys = [r[0] for r in df.select(name_key(F.col("n"))).collect()]
    assert keys[0] == keys[1] == "ca\u00f1ete alto" and keys[2] is None


@pytest.mark.parametrize("text,expected", [
    ("216,18 MW", 216.18), ("7.86 mw", 7.86), (" 12 ", 12.0), ("-3,5", -3.5), ("1.234,5", None),
    ("MW", None), ("", None), (None, None), ("abc", None), ("12 MW MW", None),
])
def test_parse_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.parse_decimal(F.col("t"), unit="MW")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("26/10/1972", dt.date(1972, 10, 26)), ("1/5/1958", dt.date(1958, 5, 1)),
    ("11-08-1958", dt.date(1958, 8, 11)), ("1964-03-28", dt.date(1964, 3, 28)),
    ("31-02-2020", None), ("2020/01/01", None), ("1-2-2020", None), (" 2020-11-16 ", dt.date(2020, 11, 16)),
    ("", None), (None, None),
])
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.parse_date(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("18H", "18H"), ("H19", "19H"), ("19h", "19H"), ("19 H", "19H"), ("zz", None), (None, None),
])
def test_parse_utm_zone(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.parse_utm_zone(F.col("t"))).first()[0] == expected
