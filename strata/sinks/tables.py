"""Layer tables in the session catalog, stored as Parquet under a lakehouse root.

A replacement writes a fresh version folder and re-points the table only after the write succeeds, so a failed
write leaves the old table readable. Readers that opened the old version keep reading it. While the columns stay the
same, the table is moved to the new folder in one step and readers always find it; a table whose columns change is
dropped and created anew. Old version folders stay until their owner clears them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.catalog import quote


def ensure_schema(spark: SparkSession, schema: str, root: str) -> None:
    """Create a layer schema (``bronze``, ``silver``, ``gold``, ``meta``) stored under ``root`` if absent."""
    location = os.path.join(root, f"{schema}.db").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)} LOCATION '{location}'")


def _split(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"table name must be qualified as schema.table: {name!r}")
    schema, table = name.split(".", 1)
    return schema, table


def _layout(spark: SparkSession, name: str) -> tuple[str, tuple[str, int] | None]:
    """Columns of a catalog table, and its key and number of buckets if it has any."""
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()}
    buckets = details.get("Num Buckets")
    bucketed = (details["Bucket Columns"].strip("[]`"), int(buckets)) if buckets else None
    return spark.table(quote(name)).schema.simpleString(), bucketed


def _register(
    spark: SparkSession, name: str, location: str, schema: StructType, bucketed: tuple[str, int] | None = None
) -> None:
    """Point the catalog's table at a new version folder, which holds ``schema``."""
    loc = location.replace("'", "\\'")
    if spark.catalog.tableExists(name) and _layout(spark, name) == (schema.simpleString(), bucketed):
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{loc}'")
        spark.catalog.refreshTable(name)
        return
    columns = clause = ""
    if bucketed:
        key, buckets = bucketed
        columns = f"({', '.join(f'{quote(f.name)} {f.dataType.simpleString()}' for f in schema)})"
        clause = f"CLUSTERED BY ({quote(key)}) SORTED BY ({quote(key)}) INTO {buckets} BUCKETS"
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)} {columns} USING parquet {clause} LOCATION '{loc}'")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table, or None for a view."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _plain_path(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _is_under(location: str | None, root: str) -> bool:
    return bool(location) and _plain_path(location).startswith(_plain_path(root) + "/")


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Replace a table's rows and schema. Writes a new version folder first; only then re-points the table."""
    spark = df.sparkSession
    schema, table = _split(name)
    ensure_schema(spark, schema, root)
    location = os.path.join(root, schema, table, f"v-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(location)
    _register(spark, name, location, df.schema)
    return location


def replace_bucketed_table(df: DataFrame, name: str, root: str, key: str, buckets: int) -> str:
    """Replace a table by one whose files are dealt out and sorted by ``key``. Tables with equally many buckets join on
    their keys without a shuffle.

    Every task writes one file for each bucket it has rows of, so the rows should come grouped by ``key`` already.
    """
    spark = df.sparkSession
    schema, table = _split(name)
    ensure_schema(spark, schema, root)
    location = os.path.join(root, schema, table, f"v-{uuid.uuid4().hex}")
    written = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", location).saveAsTable(written)
    spark.sql(f"DROP TABLE {quote(written)}")  # only its entry: the files lie in a named folder
    _register(spark, name, location, df.schema, (key, buckets))
    return location


def append_table(df: DataFrame, name: str, root: str) -> None:
    """Append rows to a table, creating it on first use; an existing table keeps its schema (columns are matched
    by name, missing ones are NULL). A table of that name stored under another root belongs to another lakehouse
    and is re-pointed here, not appended to."""
    spark = df.sparkSession
    schema, table = _split(name)
    ensure_schema(spark, schema, root)
    if spark.catalog.tableExists(name) and _is_under(table_location(spark, name), root):
        target = spark.table(quote(name)).schema
        aligned = df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
        aligned.write.insertInto(quote(name))
        spark.catalog.refreshTable(name)
        return
    location = os.path.join(root, schema, table, "data")
    df.write.mode("append").parquet(location)
    _register(spark, name, location, df.schema)


def create_table_as(spark: SparkSession, name: str, sql: str, root: str) -> DataFrame:
    """Materialise a query (CTEs allowed) as table ``name``, replacing it; returns the new table."""
    replace_table(spark.sql(sql), name, root)
    return spark.table(quote(name))


def export_tables(tables: Mapping[str, DataFrame], schema: str, root: str) -> dict[str, str]:
    """Write every table of a bundle as ``<schema>.<name>``, replacing earlier versions."""
    return {name: replace_table(df, f"{schema}.{name}", root) for name, df in tables.items()}
