"""Jobs that fetch from the web, over a data folder with the replies of the sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import fetching
from quarry.plans import listings as L
from quarry.session import run_folder
from quarry.sources.files import external_partitioned_table, external_table, read_table


def fetch_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the listing pages of every crawl, one folder for each load and rubric."""
    rubrics = L.crawl_rubric_ids(read_table(spark, data_dir, "rubric_catalog"))
    pages = fetching.fetch_listing_pages(read_table(spark, data_dir, "page_replies"), rubrics)
    path = run_folder(spark, "listing-pages")
    pages.hint("rebalance", "load", "rubric_id").write.partitionBy("load", "rubric_id").parquet(path)
    return spark.read.parquet(path).select(pages.columns)


def raw_masterdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land validated rubrics, cities and districts, and what was rejected; returns each record's fate.

    Columns: ``entity``, ``endpoint`` and ``record`` (as JSON; both null for valid records), ``id`` (null for rejected ones),
    ``name`` and ``reason`` (null for valid ones).
    """
    documents = fetching.newest_catalog_run(read_table(spark, data_dir, "catalog_replies"))
    valid, rejected = L.masterdata(fetching.catalog_records(documents))
    root = run_folder(spark, "masterdata")
    rejected.write.parquet(f"{root}/rejected")
    out = spark.read.parquet(f"{root}/rejected").select(
        "entity", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("name"), "endpoint", "record", "reason")
    for entity, records in valid.items():
        records.write.parquet(f"{root}/{entity}")
        out = out.unionByName(spark.read.parquet(f"{root}/{entity}").select(F.lit(entity).alias("entity"), "id", "name"),
                              allowMissingColumns=True)
    return out


def _fetched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = fetching.fetch_monthly_trip_files(read_table(spark, data_dir, "file_replies"), fetching.monthly_paths())
    path = run_folder(spark, "trip-files")
    # Files are compressed already, and each is read by one task.
    files.repartition("site_id", "path").write.option("compression", "uncompressed").parquet(path)
    return spark.read.parquet(path)


def fetch_monthly_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly trip files of every site as they are, with their size and checksum."""
    return _fetched_files(spark, data_dir).select(
        "site_id", "path", "attempt", "reply_id", F.octet_length("body").alias("n_bytes"), F.sha2("body", 256).alias("sha256"), "body")


def trip_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed table over the records of all monthly trip files."""
    records = fetching.trip_records(_fetched_files(spark, data_dir))
    path = run_folder(spark, "trip-records")
    records.write.parquet(path)
    return external_table(spark, "trip_records", path)


def landed_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips land month by month in two goes; one table over the folder, defined after the first, shows both.

    Returns trips and distinct affiliated bases for each month that the table shows after each landing.
    """
    month = F.to_date(F.date_trunc("month", "pickup_datetime"))
    trips = read_table(spark, data_dir, "fhv_trips").withColumn("month_start", month)
    folder, seen = run_folder(spark, "landed-trips"), run_folder(spark, "landed-months")
    later = F.col("pickup_datetime") >= "2020-01-01"
    for landing, rows in enumerate((trips.where(~later), trips.where(later)), start=1):
        rows.hint("rebalance", "month_start").write.mode("append").partitionBy("month_start").parquet(folder)
        if landing == 1:
            table = external_partitioned_table(spark, "landed_trips", folder)
        else:
            spark.catalog.recoverPartitions("landed_trips")
            table = spark.table("landed_trips")
        months = table.groupBy("month_start").agg(F.count(F.lit(1)).alias("trips"),
                                                  F.count_distinct("Affiliated_base_number").alias("distinct_bases"))
        months.withColumn("landing", F.lit(landing)).write.mode("append").parquet(seen)
    return spark.read.parquet(seen).select("landing", F.col("month_start").cast("date").alias("month_start"), "trips", "distinct_bases")


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

LANDED_TRIPS_TABLE_SQL = """
SELECT landing, date_trunc('month', pickup_datetime)::date AS month_start, count(*) AS trips,
       count(DISTINCT Affiliated_base_number) AS distinct_bases
FROM fhv_trips, (VALUES (1), (2)) l(landing)
WHERE landing = 2 OR pickup_datetime < TIMESTAMP '2020-01-01'
GROUP BY ALL
"""
