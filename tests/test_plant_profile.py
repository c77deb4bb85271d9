"""The plant profile on a hand-made registry: first values, namesakes and unit counts."""

from gridhouse.plans import plant_profile as pp
from gridhouse.sources.schemas import DECLARED_COLUMNS, declared_schema


def table(spark, name, rows):
    """A registry table from partial rows: unlisted declared columns are NULL."""
    names = [c for c, _ in DECLARED_COLUMNS[name]]
    full = [tuple(r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(full, declared_schema(name))


def registry(spark):
    plants = [(1, "Alfa"), (2, "Beta"), (3, "Gama"), (4, "Gama"), (5, None), (6, "Delta")]
    installations = [(10, 1, 3), (11, 1, 4), (12, 1, 4), (20, 2, 3), (30, 3, 3), (31, 3, 4),
                     (50, 5, 3), (61, 6, 4)]
    values = [(10, 1, "100"), (10, 2, "200"), (10, 3, "x"), (20, 1, None), (20, 2, "7"),
              (30, 3, "y"), (30, 4, "z"), (50, 1, "9")]
    field_concept = {1: 311, 2: 311, 3: 312, 4: 999}
    return {
        "centrales": table(spark, "centrales", [{"id_central": i, "centralnombre": n} for i, n in plants]),
        "empresas": table(spark, "empresas", []),
        "comunas": table(spark, "comunas", []),
        "centrales_tipos": table(spark, "centrales_tipos", []),
        "instalaciones": table(spark, "instalaciones", [
            {"id_instalacion": i, "id_central": p, "id_instalaciontipo": t} for i, p, t in installations]),
        "ft_aplicadas": table(spark, "ft_aplicadas", [
            {"id_ftaplicada": i + 1000, "id_instalacion": i} for i, _, _ in installations]),
        "ft_aplicada_datos": table(spark, "ft_aplicada_datos", [
            {"id_ftaplicada": i + 1000, "id_fte_dato": f, "fta_datovalortexto": v} for i, f, v in values]),
        "ft_estandar_datos": table(spark, "ft_estandar_datos", [
            {"id_fte_dato": f, "id_datotecnico": 100 + f} for f in field_concept]),
        "datos_tecnicos": table(spark, "datos_tecnicos", [
            {"id_datotecnico": 100 + f, "id_concepto": c} for f, c in field_concept.items()]),
        "conceptos": table(spark, "conceptos", [
            {"id_concepto": 311, "conceptonombre": "A"}, {"id_concepto": 312, "conceptonombre": "B"},
            {"id_concepto": 999, "conceptonombre": "Z"}]),
    }


def test_profile_of_hand_made_registry(spark):
    profile = pp.plant_profile_from(registry(spark), labels=["A", "B"], concept_ids=[311, 312])
    assert profile.columns == pp.profile_columns(["A", "B"])
    got = sorted(tuple(r[c] for c in ["id_central", "centralnombre", "cantidad_unidades", "A", "B"])
                 for r in profile.collect())
    assert got == [
        (1, "Alfa", 2, "100", "x"),
        (2, "Beta", 1, None, None),
        (3, "Gama", 2, None, "y"),
        (4, "Gama", 2, None, "y"),
    ]


def test_missing_label_blocks_publication(spark):
    attrs = pp.plant_attributes(*[registry(spark)[t] for t in [
        "centrales", "instalaciones", "ft_aplicadas", "ft_aplicada_datos", "ft_estandar_datos",
        "datos_tecnicos", "conceptos"]], concept_ids=[311])
    try:
        pp.check_labels(attrs, ["A", "B"])
    except pp.MissingLabels as exc:
        assert "B" in str(exc) and "'A'" not in str(exc)
    else:
        raise AssertionError("a missing label must block the profile")


def test_unit_counts_follow_the_profile_rule(spark):
    r = registry(spark)
    by_name = dict(tuple(x) for x in pp.plant_unit_counts(r["centrales"], r["instalaciones"]).collect())
    assert by_name == {"Alfa": 2, "Beta": 1, "Gama": 2, "Delta": 1}
    exact = {x[0]: x[2] for x in pp.plant_unit_counts_exact(r["centrales"], r["instalaciones"]).collect()}
    assert exact == {1: 2, 2: 0, 3: 1, 4: 0, 5: 0, 6: 1}
