"""Jobs checked on small rows built here: attribute typing, quarantine, audit appends."""

import datetime as dt

from gridhouse.plans import attribute_typing as at
from gridhouse.plans import demand_analytics
from gridhouse.plans.profile_spec import PROFILE_LABELS, profile_columns
from gridhouse.sources.schemas import declared_schema


def profile_rows(spark, rows):
    """A plant profile with every column NULL except the labels given per plant."""
    columns = profile_columns()
    data = []
    for plant_id, values in rows:
        row = {c: None for c in columns}
        row.update({"id_central": plant_id, "centralnombre": f"P{plant_id}", "cantidad_unidades": 1})
        row.update(values)
        data.append(tuple(row[c] for c in columns))
    schema = ", ".join(
        f"`{c}` {'bigint' if c in ('id_central', 'cantidad_unidades') else 'string'}" for c in columns)
    return spark.createDataFrame(data, schema)


def test_attribute_types_read_each_kind_of_text(spark):
    comunas = spark.createDataFrame(
        [(1, "Lide", 5), (2, "Cañete", 8), (3, "Cañete", 9)], declared_schema("comunas"))
    profile = profile_rows(spark, [
        (10, {
            "11.1.6 Capacidad máxima, potencia neta efectiva": "216,18 MW",
            "11.1.5 Consumos propios como % de la potencia máxima bruta": "3,83 %",
            "11.1.11 Fecha de entrada en operación": "19/6/2005",
            "11.1.39 Zona o huso [ej: 18H, 19J]": "H19",
            "11.1.2 Puntos de conexión al SI a través de los cuales inyecta energía.": "S/E Tami 23 kV",
            "Estado (operativa/en pruebas/en construcción)": "OPERATIVA ",
            "11.1.38 Número de comunas de emplazamiento": "3",
            "11.1.39 Coordenada este": "6270396,5",
            "11.1.8 Comuna": " lide ",
            "11.1.38 Embalse comuna 1": "CAÑETE",
            "Distribuidora": "Sí",
        }),
        (11, {
            "11.1.6 Capacidad máxima, potencia neta efectiva": "abc",
            "11.1.11 Fecha de entrada en operación": "31-02-2020",
            "11.1.39 Zona o huso [ej: 18H, 19J]": "  ",
            "11.1.8 Comuna": "Nowhere",
        }),
    ])
    out = {r["id_central"]: r for r in at.plant_attribute_types(profile, comunas).collect()}
    a, b = out[10], out[11]
    assert a["capacidad_mw"] == 216.18 and a["consumos_propios_pct"] == 3.83
    assert a["fecha_entrada_operacion"] == dt.date(2005, 6, 19)
    assert a["zona_huso"] == "19H" and a["numero_comunas"] == 3 and a["coordenada_este"] == 6270396.5
    assert (a["punto_conexion_subestacion"], a["punto_conexion_kv"]) == ("Tami", 23.0)
    assert a["estado"] == "OPERATIVA" and a["estado_operacion"] == "operativa"
    assert (a["comuna"], a["comuna_id"], a["comuna_matches"]) == ("lide", 1, 1)
    assert (a["embalse_comuna_1_id"], a["embalse_comuna_1_matches"]) == (None, 2)
    assert a["distribuidora_si"] is True
    assert b["capacidad_mw"] is None and b["fecha_entrada_operacion"] is None and b["zona_huso"] is None
    assert b["comuna"] == "Nowhere" and b["comuna_id"] is None
    assert len(out) == 2


def test_operating_states_ignore_case_and_accents(spark):
    label = "Estado (operativa/en pruebas/en construcción)"
    written = ["Retirada", "En construccion", "En construccio\u0301n", " EN  PRUEBAS", "otra", None]
    profile = profile_rows(spark, [(i, {label: text}) for i, text in enumerate(written)])
    found = at.plant_attribute_types(profile, spark.createDataFrame([], declared_schema("comunas"))).collect()
    assert [r["estado_operacion"] for r in sorted(found, key=lambda r: r["id_central"])] == [
        "retirada", "en construcción", "en construcción", "en pruebas", None, None]


def test_fill_rate_counts_blank_as_empty(spark):
    label = PROFILE_LABELS[0]
    profile = profile_rows(spark, [(1, {label: "x"}), (2, {label: "  "}), (3, {})])
    rates = {r["label"]: (r["plants"], r["filled"], r["fill_ratio"]) for r in
             at.attribute_fill_rate(profile).collect()}
    assert len(rates) == 29
    assert rates[label] == (3, 1, 1 / 3)
    assert rates[PROFILE_LABELS[1]] == (3, 0, 0.0)


def test_quarantine_takes_the_first_broken_rule_and_passes_the_rest(spark, tmp_dir):
    # Made-up forecast rows, one per rule plus valid ones (a zero measure is valid).
    rows = [
        ("P1", "B", 2030, "ENE", None, "I", 1, 2025),
        ("P2", "B", None, "xx", -1.0, "I", 1, 2025),
        ("P3", "B", None, "ENE", 1.0, "I", 1, 2025),
        ("P4", "B", 2030, " set ", 1.0, "I", 1, 2025),
        ("P5", "B", 2030, "MES", 1.0, "I", 1, 2025),
        ("P6", "B", 2024, "DIC", 1.0, "I", 1, 2025),
        ("P7", "B", 2030, "dic ", 0.0, "I", 1, 2025),
    ]
    medium = spark.createDataFrame(rows, declared_schema("demanda_medio"))
    high = spark.createDataFrame(rows[:1], declared_schema("demanda_alto"))
    bad, good = demand_analytics.quarantine_demand_rows(
        demand_analytics.scenario_rows(medium, high), tmp_dir + "/quarantine")
    reasons = sorted((r["escenario"], r["barra_proyeccion"], r["reason"]) for r in bad.collect())
    assert reasons == [
        ("alto", "P1", "null measure"), ("medio", "P1", "null measure"),
        ("medio", "P2", "negative measure"), ("medio", "P3", "null year"),
        ("medio", "P5", "bad month"), ("medio", "P6", "late year"),
    ]
    assert sorted(r["barra_proyeccion"] for r in good.collect()) == ["P4", "P7"]
    assert spark.read.parquet(tmp_dir + "/quarantine").count() == 6
