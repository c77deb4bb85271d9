"""Readers for the raw extracts."""

from gridhouse.sources.parquet import (
    SourceRoot,
    VintageNotFound,
    prior_vintage,
    require_vintage,
    scan_parquet,
    scan_prior_year,
    scan_vintage,
)
from gridhouse.sources.schemas import (
    DECLARED_COLUMNS,
    DEMAND_TABLES,
    RAW_TABLES,
    REGISTRY_TABLES,
    declared_schema,
)

__all__ = [
    "DECLARED_COLUMNS",
    "DEMAND_TABLES",
    "RAW_TABLES",
    "REGISTRY_TABLES",
    "SourceRoot",
    "VintageNotFound",
    "declared_schema",
    "prior_vintage",
    "require_vintage",
    "scan_parquet",
    "scan_prior_year",
    "scan_vintage",
]
