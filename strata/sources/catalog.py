"""Layer tables in the session catalog, lookups built from groups, and views over served files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a possibly qualified identifier (``schema.table``) part by part."""
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A named layer table such as ``silver.circuits``."""
    return spark.table(quote(name))


def lookup_from_groups(groups: DataFrame, key: str, label: str) -> DataFrame:
    """Turn one list of keys per label into a lookup with one row per distinct pair of key and label.

    ``groups`` has two columns, the label and its list. A key listed under two labels gives two rows.
    """
    name, members = groups.columns
    return groups.select(F.explode(members).alias(key), F.col(name).alias(label)).distinct()


def register_views(spark: SparkSession, datasets: Mapping[str, str], schema: str, fmt: str = "parquet") -> list[str]:
    """Expose each served dataset as ``<schema>.v_<name>``, a view reading its files directly."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}")
    names = []
    for name, path in datasets.items():
        view = f"{schema}.v_{name}"
        quoted = path.replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} AS SELECT * FROM {fmt}.`{quoted}`")
        names.append(view)
    return names
