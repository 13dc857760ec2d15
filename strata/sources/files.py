"""File scans. Spark reads every format in parallel, straight from the storage URI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def scan_parquet(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """A Parquet file or folder with its own (footer) schema, or a declared one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """A ``key=value`` partitioned Parquet dataset; partition columns come from the folder names."""
    return spark.read.parquet(root)


def scan_csv_raw(
    spark: SparkSession,
    path: str,
    header: bool | None = True,
    delimiter: str | None = None,
    null_value: str | None = None,
    mode: str = "PERMISSIVE",
    schema: str | StructType | None = None,
    multiline: bool | None = False,
) -> DataFrame:
    """CSV with every column read as text, or with a declared ``schema``. A NULL ``header`` means no header; an empty delimiter or null token
    keeps Spark's default. Whitespace is kept exactly as landed. Quoted text may hold line breaks only with ``multiline``,
    which reads each file in one task."""
    reader = (
        spark.read.option("header", bool(header))
        .option("multiLine", bool(multiline))
        .option("inferSchema", False)
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
    )
    if delimiter:
        reader = reader.option("sep", delimiter)
    if null_value:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_inferred(
    spark: SparkSession, uri: str, sep: str = ",", null_value: str | None = None, text: Sequence[str] = ()
) -> DataFrame:
    """A headed CSV with inferred column types (one pass to infer, one to read).

    Columns named in ``text`` stay text exactly as delivered, also where all their values look like numbers or dates.
    Quotes inside quoted text are doubled, and quoted text may hold separators and line breaks. So a file can't be split
    between tasks: large deliveries should come as many files. Empty fields are NULL.
    """
    options = {"header": True, "sep": sep, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"'}
    if null_value:
        options["nullValue"] = null_value
    inferred = spark.read.options(**options, inferSchema=True).csv(uri).schema
    fields = [StructField(f.name, StringType() if f.name in text else f.dataType) for f in inferred]
    return spark.read.options(**options).schema(StructType(fields)).csv(uri)


def _json_reader(spark: SparkSession, mode: str, schema: str | StructType | None):
    reader = spark.read.option("mode", mode).option("recursiveFileLookup", True)
    return reader.schema(schema) if schema is not None else reader


def scan_json_lines(
    spark: SparkSession, path: str, mode: str = "PERMISSIVE", schema: str | StructType | None = None
) -> DataFrame:
    """One JSON object per line; nested objects stay structs. Without a declared ``schema`` it is inferred,
    which reads the files once more."""
    return _json_reader(spark, mode, schema).json(path)


def scan_json_multiline(
    spark: SparkSession, path: str, mode: str = "PERMISSIVE", schema: str | StructType | None = None
) -> DataFrame:
    """JSON documents (an object or an array of objects per file) that span lines."""
    return _json_reader(spark, mode, schema).option("multiLine", True).json(path)


SUPPORTED_FORMATS = ("csv", "json", "parquet")


def scan_source(
    spark: SparkSession,
    path: str,
    file_format: str,
    header: bool | None = None,
    delimiter: str | None = None,
    multiline: bool | None = None,
    null_value: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read a landing file or folder by its configured format (case ignored): CSV as text, JSON (lines or
    multi-line), or Parquet with its own schema; a DDL ``schema`` replaces text columns or inference. Other
    formats raise ``ValueError``."""
    fmt = (file_format or "").strip().lower()
    declared = schema.strip() if schema and schema.strip() else None
    if fmt == "parquet":
        return scan_parquet(spark, path, declared)
    if fmt == "csv":
        return scan_csv_raw(spark, path, header=header, delimiter=delimiter, null_value=null_value, schema=declared,
                            multiline=multiline)
    if fmt == "json":
        scan = scan_json_multiline if multiline else scan_json_lines
        return scan(spark, path, schema=declared)
    raise ValueError(f"unsupported source format {file_format!r}; expected one of {SUPPORTED_FORMATS}")


def query_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query files in place with SQL, without registering a table (``SELECT * FROM parquet.`path```)."""
    quoted = path.replace("`", "``")
    return spark.sql(f"SELECT * FROM {fmt}.`{quoted}`")
