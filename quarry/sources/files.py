"""File and catalog scans.

Every scan is lazy: Catalyst prunes the columns a plan does not use and pushes filters into the Parquet
reader, so a report that needs two columns of a wide trip table reads two columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


CSV_NULL = r"\N"  # how written CSV files mark null, so that empty text stays empty


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder laid out as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parquet, nested columns included; a missing path is an error."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def scan_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.parquet`` file of a folder, stacked by column name (missing columns become null)."""
    return (
        spark.read.option("pathGlobFilter", "*.parquet")
        .option("mergeSchema", "true")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def scan_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Headed CSV, plain or gzip, with column types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def scan_csv_strings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Headed CSV with every column read as text."""
    return spark.read.csv(path, header=True)


def scan_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Headed CSV under a declared schema, bound by position; timestamps keep microseconds, and an empty field is null."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", CSV_NULL)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def scan_csv_periods(
    spark: SparkSession,
    template: str,
    services: Iterable[str],
    years: Iterable[int],
    months: Iterable[int],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Expand a path template per service, year and month and read all files in one scan.

    ``template`` uses ``{service}``, ``{year}`` and ``{month:02d}``. The files are read as one dataset, so
    each file is a task; gzip files are not splittable and parallelism comes from their number.
    """
    paths = [
        template.format(service=s, year=y, month=m) for s in services for y in years for m in months
    ]
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(paths).withColumn("source_file", F.input_file_name())


def external_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Register a catalog table over existing files without copying them (CSV globs or Parquet)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("inferSchema", "true")
    spark.catalog.createTable(name, path=path, source=fmt, **opts)
    return spark.table(name)


def external_partitioned_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """An external table over a partitioned folder; partitions are discovered so the table is not empty."""
    table = external_table(spark, name, path, fmt)
    if spark.table(name).columns and _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return table


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def seed_table(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """A lookup CSV with chosen columns cast to declared types (the rest inferred)."""
    df = scan_csv_inferred(spark, path)
    for col, typ in (column_types or {}).items():
        df = df.withColumn(col, F.col(col).cast(typ))
    return df
