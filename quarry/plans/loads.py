"""Trip loads: normalise raw monthly files and land them in a lake, a warehouse table or a database.

Each load is one Spark job per service. Month selection is a range filter on the pickup timestamp, which
the Parquet reader turns into row-group skipping; writes are partitioned by year and month so a re-landed
month replaces only its own folder (dynamic partition overwrite).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import flag_to_boolean
from quarry.operators.relational import fill_count_columns, lowercase_columns, parse_datetime_columns
from quarry.sources.sinks import append_table, count_while_writing, sink_jdbc_replace

log = logging.getLogger(__name__)

# Services whose raw files carry the store-and-forward flag.
FLAGGED_SERVICES = ("yellow", "green")


def normalise_trip_file(raw: DataFrame, flag_step: bool = True) -> DataFrame:
    """Lower-case names, parse ``_datetime`` columns and turn the flag into a boolean when present."""
    df = parse_datetime_columns(lowercase_columns(raw), "_datetime")
    if flag_step and "store_and_fwd_flag" in df.columns:
        df = df.withColumn("store_and_fwd_flag", flag_to_boolean("store_and_fwd_flag"))
    return df


def pickup_column(df: DataFrame) -> str:
    """The pickup timestamp column of a normalised trip file, whatever the service."""
    for c in df.columns:
        if c.endswith("pickup_datetime"):
            return c
    raise ValueError(f"no pickup column among {df.columns}")


def with_period(df: DataFrame) -> DataFrame:
    pickup = F.col(pickup_column(df))
    return df.withColumn("year", F.year(pickup)).withColumn("month", F.month(pickup))


def land_monthly_trips(frames: Mapping[str, DataFrame], root: str, compression: str = "gzip") -> dict[str, str]:
    """Land each service under ``root/<service>/year=Y/month=M`` as Parquet; re-landing replaces only that month.

    Rows are rebalanced by month before writing: each month goes to a few tasks (adaptive execution
    splits a large month into several), so files are few and large instead of one sliver per task.
    """
    out = {}
    for service, raw in frames.items():
        df = with_period(normalise_trip_file(raw, flag_step=service in FLAGGED_SERVICES))
        path = f"{root}/{service}"
        (
            df.hint("rebalance", "year", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", compression)
            .partitionBy("year", "month")
            .parquet(path)
        )
        out[service] = path
    return out


def landed_month_counts(spark: SparkSession, landed: Mapping[str, str]) -> DataFrame:
    """Rows per landed (service, year, month), read back from the lake."""
    out = None
    for service, path in landed.items():
        one = (
            spark.read.parquet(path)
            .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(service).alias("service"), "year", "month", "rows")
        )
        out = one if out is None else out.unionByName(one)
    return out


def period_filter(df: DataFrame, years: Sequence[int], months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Rows whose pickup falls in the given months of the given years (a pushed-down timestamp range)."""
    pickup = F.col(pickup_column(df))
    lo, hi = min(years), max(years)
    in_years = (pickup >= F.make_timestamp(F.lit(lo), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))) & (
        pickup < F.make_timestamp(F.lit(hi + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    )
    cond = in_years & F.year(pickup).isin(list(years))
    if sorted(set(months)) != list(range(1, 13)):
        cond = cond & F.month(pickup).isin(list(months))
    return df.where(cond)


def backfill_trips_csv(
    frames: Mapping[str, DataFrame], plan: Mapping[str, Sequence[int]], root: str
) -> DataFrame:
    """Write each service's chosen years as headed gzip CSV per year and month, with count columns filled.

    ``plan`` maps a service to the years it back-fills. Returns, per written (service, year, month), the
    row count and the number of count-column nulls replaced by 0. The statistics come from a second,
    column-pruned pass over the source that reads only the pickup and count columns.
    """
    from quarry.sources.sinks import sink_csv_gzip

    stats = None
    for service, years in plan.items():
        df = period_filter(parse_datetime_columns(lowercase_columns(frames[service]), "_datetime"), years)
        count_cols = [c for c in df.columns if "count" in c]
        filled = fill_count_columns(df, count_cols)
        sink_csv_gzip(with_period(filled).hint("rebalance", "year", "month"), f"{root}/{service}", ["year", "month"])
        nulls = sum((F.col(c).isNull().cast("bigint") for c in count_cols), F.lit(0).cast("bigint"))
        one = (
            with_period(df)
            .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).cast("bigint").alias("filled_nulls"))
            .select(F.lit(service).alias("service"), "year", "month", "rows", "filled_nulls")
        )
        stats = one if stats is None else stats.unionByName(one)
    return stats


def load_months_to_warehouse(
    landed: DataFrame, table: str, years: Sequence[int], months: Sequence[int], path: str | None = None
) -> int:
    """Append the chosen months, unchanged, to a warehouse table; nothing is de-duplicated."""
    chosen = period_filter(landed, years, months)
    n = append_table(chosen, table, path)
    log.info("appended %d rows to %s", n, table)
    return n


def ingest_trips_to_database(raw: DataFrame, url: str, table: str, batch_size: int = 100_000,
                             properties: dict | None = None) -> int:
    """Normalise one raw trip file and replace a database table with it, in batches; returns rows written."""
    return sink_jdbc_replace(normalise_trip_file(raw), url, table, batch_size, properties)


__all__ = [
    "backfill_trips_csv",
    "count_while_writing",
    "ingest_trips_to_database",
    "land_monthly_trips",
    "landed_month_counts",
    "load_months_to_warehouse",
    "normalise_trip_file",
    "period_filter",
]
