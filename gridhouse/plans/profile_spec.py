"""Fixed definitions of the published plant profile: which concepts it carries and how its
columns are named and ordered."""

from __future__ import annotations

# Concept ids whose attribute values the plant profile publishes (29 ids).
PROFILE_CONCEPT_IDS = [
    311, 312, 313, 314, 744, 783, 803, 844, 845, 846, 847, 848, 849, 850, 851, 1418, 1460,
    1580, 1629, 1630, 1631, 1632, 1633, 1635, 1790, 1791, 1804, 1805, 2897,
]

# The 29 attribute labels the profile requires, verbatim and in output column order.
# The last label has two spaces before the parenthesis.
PROFILE_LABELS = [
    "Estado (operativa/en pruebas/en construcción)",
    "11.1.2 Puntos de conexión al SI a través de los cuales inyecta energía.",
    "11.1.4 Potencia máxima bruta, para cada tipo de combustible que pueda operar",
    "11.1.5 Consumos propios como % de la potencia máxima bruta",
    "11.1.6 Capacidad máxima, potencia neta efectiva",
    "11.1.7 Potencia mínima técnica, para cada combustible que pueda operar",
    "11.1.11 Fecha de entrada en operación",
    "Distribuidora",
    "Diagrama PQ equivalente de la central",
    "10.1.35 Tipo de conversión de energía",
    "10.1.35 Convencional / ERNC",
    "11.1.35 Combustible (solo para termoeléctricas)",
    "10.1.35 Medio de generación según DS 125-2019 y DS 88-2020",
    "11.1.38 Tipo de tecnología de la central",
    "11.1.38 Región",
    "11.1.8 Provincia",
    "11.1.8 Comuna",
    "11.1.38 Número de comunas de emplazamiento",
    "11.1.38 Sala de máquinas: comuna",
    "11.1.38 Bocatoma: comuna",
    "11.1.38 Represa: comuna",
    "11.1.38 Embalse comuna 1",
    "11.1.38 Embalse comuna 2",
    "11.1.38 Embalse comuna 3",
    "11.1.39 Coordenada este",
    "11.1.39 Coordenada norte",
    "11.1.39 Zona o huso [ej: 18H, 19J]",
    "11.1.40 Parámetros de partida y detención",
    "1 Diagrama unilineal, señalando capacidad nominal de equipos primarios  (*.dwg y *.pdf)",
]

# Columns of the plant master, in output order.
MASTER_COLUMNS = [
    "id_central",
    "centralnombre",
    "empresanombre",
    "propietario",
    "gruponombre",
    "comunanombre",
    "centraltiponombre",
    "centralnemotecnico",
    "centraldescripcion",
]

UNIT_COUNT_COLUMN = "cantidad_unidades"


def profile_columns(labels: list[str] | None = None) -> list[str]:
    """The profile's columns: the master, the first label, the unit count, the other labels."""
    labels = list(labels or PROFILE_LABELS)
    return MASTER_COLUMNS + labels[:1] + [UNIT_COUNT_COLUMN] + labels[1:]


# Labels of the columns the typed readers parse.
CAPACITY_LABEL = "11.1.6 Capacidad máxima, potencia neta efectiva"
COMMISSION_DATE_LABEL = "11.1.11 Fecha de entrada en operación"
