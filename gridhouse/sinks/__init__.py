"""Writers: gzip Parquet datasets, partition overwrites and catalog registration."""

from gridhouse.sinks.keyed import KeyedTable
from gridhouse.sinks.parquet import (
    WRITE_MODES,
    ZoneTarget,
    ensure_database,
    evolve_schema,
    load_partitions,
    publish_table,
    publish_zones,
    switch_zones,
    table_name,
    write_bucketed,
    write_parquet,
)

__all__ = [
    "KeyedTable",
    "WRITE_MODES",
    "ZoneTarget",
    "ensure_database",
    "evolve_schema",
    "load_partitions",
    "publish_table",
    "publish_zones",
    "switch_zones",
    "table_name",
    "write_bucketed",
    "write_parquet",
]
