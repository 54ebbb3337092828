"""Intermediate results kept as tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back, with its lineage cut."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``rows`` rows; a longer one is left to a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
