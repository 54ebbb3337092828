"""File, table and database sinks.

Writers never collect data: each task writes its own files. Layout choices (day partitions, clustering,
fixed file counts) are made with ``repartition``/``sortWithinPartitions`` so they hold at any size.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import CSV_NULL

log = logging.getLogger(__name__)

# CSV keeps full microsecond precision; Spark's default writes milliseconds only.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def sink_parquet(df: DataFrame, path: str, compression: str = "snappy", partition_by: Sequence[str] = ()) -> None:
    """Overwrite Parquet at ``path`` with the chosen codec (``gzip``, ``snappy``, ...)."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_csv_gzip(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Headed gzip CSV that reads back unchanged: microseconds, outer spaces, and null apart from empty text."""
    writer = (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("compression", "gzip")
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def sink_repartitioned(df: DataFrame, path: str, n: int, compression: str = "snappy") -> None:
    """Spread rows evenly over exactly ``n`` Parquet files (round-robin repartition), replacing the folder."""
    df.repartition(n).write.mode("overwrite").option("compression", compression).parquet(path)


def sink_jdbc_replace(df: DataFrame, url: str, table: str, batch_size: int = 100_000, properties: dict | None = None) -> int:
    """Replace a database table in batches of ``batch_size`` rows; returns the row count written."""
    counted, rows = count_while_writing(df, "jdbc_rows")
    (
        counted.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )
    n = rows()
    log.info("replaced %s with %d rows", table, n)
    return n


def append_table(df: DataFrame, table: str, path: str | None = None) -> int:
    """Append to a catalog table (created on first use); nothing is de-duplicated. Returns rows appended."""
    counted, rows = count_while_writing(df, "appended_rows")
    writer = counted.write.mode("append").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    n = rows()
    log.info("appended %d rows to %s", n, table)
    return n


def materialize_table(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a Parquet catalog table stored at ``path`` and return it."""
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer.saveAsTable(name)
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so SQL can use it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def with_day(df: DataFrame, ts: str, day_col: str) -> DataFrame:
    """Add the calendar day of ``ts`` as a stored column, the partition key of day-partitioned tables."""
    return df.withColumn(day_col, F.to_date(F.col(ts)))


def sink_day_partitioned(
    df: DataFrame, name: str, path: str, ts: str, day_col: str = "pickup_day", cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise a table with one partition per day of ``ts``; rows sorted by ``cluster_by`` in each file.

    Without ``cluster_by``, rows are shuffled by day (``rebalance`` hint), so each day's rows land in a few large files
    and a hot day is split by adaptive execution rather than written by one task. With it they are dealt by range of day
    and cluster key, so that the files of a day have key ranges of their own and a filter on the key skips most of them.
    """
    return materialize_table(spread_by_day(with_day(df, ts, day_col), day_col, cluster_by, ts), name, path,
                             partition_by=[day_col], sort_by=cluster_by)


def spread_by_day(df: DataFrame, day_col: str, cluster_by: Sequence[str] = (), ts: str | None = None) -> DataFrame:
    """Shuffle rows for a write by day and cluster key; ``ts`` splits a key that holds most of a day."""
    if cluster_by:
        return df.repartitionByRange(day_col, *cluster_by, *filter(None, [ts]))
    return df.hint("rebalance", day_col)


def arrange_by_day(df: DataFrame, ts: str, day_col: str, cluster_by: Sequence[str]) -> DataFrame:
    """Add the day of ``ts`` and put rows in the places and order of a table by day that is clustered by ``cluster_by``."""
    return spread_by_day(with_day(df, ts, day_col), day_col, cluster_by, ts).sortWithinPartitions(day_col, *cluster_by)


def scan_day_range(spark: SparkSession, name: str, day_col: str, lo: str, hi: str) -> DataFrame:
    """Rows of a day-partitioned table in an inclusive day range; only those partitions are listed and read."""
    return spark.table(name).where(F.col(day_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def count_while_writing(df: DataFrame, name: str):
    """Attach a row-count observation to ``df``; the returned callable reads it after the write action."""
    from pyspark.sql import Observation

    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def rows() -> int:
        return int(obs.get["rows"])

    return observed, rows


def lit_date(value: str) -> Column:
    return F.lit(value).cast("date")
