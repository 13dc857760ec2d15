"""Readers for landing files, partitioned datasets and layer tables."""

from strata.sources.files import (
    query_files,
    scan_csv_inferred,
    scan_csv_raw,
    scan_json_lines,
    scan_json_multiline,
    scan_parquet,
    scan_partitioned,
    scan_source,
)
from strata.sources.catalog import lookup_from_groups, register_views, scan_table

__all__ = [
    "lookup_from_groups",
    "query_files",
    "register_views",
    "scan_csv_inferred",
    "scan_csv_raw",
    "scan_json_lines",
    "scan_json_multiline",
    "scan_parquet",
    "scan_partitioned",
    "scan_source",
    "scan_table",
]
