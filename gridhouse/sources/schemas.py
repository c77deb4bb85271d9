"""Declared schemas of the raw extracts the warehouse jobs receive.

Each source is declared as an ordered list of (column, Spark SQL type). Reading with the
declared schema skips inference and lets a job check its inputs before it runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Spark SQL type names used in the declarations.
SQL_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "date": DateType(),
}

# Registry extracts (plant profile sources), the two demand forecast scenarios, company groups and fuel stocks.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "centrales": [
        ("id_central", "bigint"),
        ("centralnombre", "string"),
        ("centralnemotecnico", "string"),
        ("centraldescripcion", "string"),
        ("id_propietario", "bigint"),
        ("id_centrocontrol", "bigint"),
        ("id_coordinado", "bigint"),
        ("id_comuna", "bigint"),
        ("id_centraltipo", "bigint"),
    ],
    "empresas": [
        ("id_empresa", "bigint"),
        ("empresanombre", "string"),
        ("empresasigla", "string"),
        ("id_grupo", "bigint"),
        ("gruponombre", "string"),
        ("estado", "string"),
        ("fecha_registro", "timestamp"),
    ],
    "comunas": [
        ("id_comuna", "bigint"),
        ("comunanombre", "string"),
        ("id_region", "int"),
    ],
    "centrales_tipos": [
        ("id_centraltipo", "bigint"),
        ("centraltiponombre", "string"),
        ("centraltiposigla", "string"),
    ],
    "instalaciones": [
        ("id_instalacion", "bigint"),
        ("id_central", "bigint"),
        ("id_instalaciontipo", "int"),
        ("instalacionnombre", "string"),
    ],
    "ft_aplicadas": [
        ("id_ftaplicada", "bigint"),
        ("id_instalacion", "bigint"),
        ("id_ftestandar", "bigint"),
        ("fta_version", "int"),
        ("fta_fechacreacion", "timestamp"),
    ],
    "ft_aplicada_datos": [
        ("id_ftaplicada", "bigint"),
        ("id_fte_dato", "bigint"),
        ("fta_datovalortexto", "string"),
        ("fta_fechamodificacion", "timestamp"),
    ],
    "ft_estandar_datos": [
        ("id_fte_dato", "bigint"),
        ("id_ftestandar", "bigint"),
        ("id_datotecnico", "bigint"),
        ("fte_orden", "int"),
    ],
    "datos_tecnicos": [
        ("id_datotecnico", "bigint"),
        ("id_concepto", "bigint"),
        ("dt_unidad", "string"),
    ],
    "conceptos": [
        ("id_concepto", "bigint"),
        ("conceptonombre", "string"),
    ],
    "demanda_medio": [
        ("barra_proyeccion", "string"),
        ("nombre_barra", "string"),
        ("ano", "int"),
        ("tag_mes", "string"),
        ("MedidaHoraria2", "double"),
        ("reg_rom_", "string"),
        ("reg_num", "int"),
        ("year", "int"),
    ],
    "demanda_alto": [
        ("barra_proyeccion", "string"),
        ("nombre_barra", "string"),
        ("ano", "int"),
        ("tag_mes", "string"),
        ("MedidaHoraria2", "double"),
        ("reg_rom_", "string"),
        ("reg_num", "int"),
        ("year", "int"),
    ],
    "grupos": [
        ("id_grupo", "bigint"),
        ("gruponombre", "string"),
    ],
    "fuels_types": [
        ("id", "bigint"),
        ("name", "string"),
    ],
    "declarations_stocks_types": [
        ("id", "bigint"),
        ("declarations_groups_type_id", "bigint"),
        ("titles_stocks_report_id", "bigint"),
        ("declarations_group_name", "string"),
        ("titles_stocks_report_name", "string"),
    ],
    "declarations_stocks": [
        ("id", "bigint"),
        ("coordinated_id", "bigint"),
        ("power_station_id", "bigint"),
        ("fuels_type_id", "bigint"),
        ("declarations_stocks_type_id", "bigint"),
        ("stock_date", "date"),
        ("stock_amount", "double"),
        ("declared_at", "timestamp"),
    ],
}

REGISTRY_TABLES = [
    "centrales",
    "empresas",
    "comunas",
    "centrales_tipos",
    "instalaciones",
    "ft_aplicadas",
    "ft_aplicada_datos",
    "ft_estandar_datos",
    "datos_tecnicos",
    "conceptos",
]
DEMAND_TABLES = ["demanda_medio", "demanda_alto"]
RAW_TABLES = REGISTRY_TABLES + DEMAND_TABLES
FUEL_TABLES = ["grupos", "fuels_types", "declarations_stocks_types", "declarations_stocks"]
SOURCE_TABLES = RAW_TABLES + FUEL_TABLES


def declared_schema(table: str) -> StructType:
    """The declared schema of ``table`` as a nullable StructType."""
    return StructType(
        [
            StructField(name, SQL_TYPES[type_name], True)
            for name, type_name in DECLARED_COLUMNS[table]
        ]
    )
