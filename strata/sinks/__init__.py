"""Writers for datasets and layer tables."""

from strata.sinks.files import publish_dataset, write_grouped, write_parquet, write_partitioned, write_period, write_periods
from strata.sinks.tables import append_table, create_table_as, ensure_schema, export_tables, replace_table

__all__ = [
    "append_table",
    "create_table_as",
    "ensure_schema",
    "export_tables",
    "publish_dataset",
    "replace_table",
    "write_grouped",
    "write_parquet",
    "write_partitioned",
    "write_period",
    "write_periods",
]
