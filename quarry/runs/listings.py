"""Listing jobs over a data folder holding the crawled pages and the catalogues."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import listings as L
from quarry.session import run_folder
from quarry.sources.files import read_table
from quarry.sources.sinks import materialize_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _pages(spark, d):
    return _t(spark, d, "listing_pages")


def _catalog(spark, d):
    return _t(spark, d, "rubric_catalog")


def _valid(spark: SparkSession, d: str, load: str | None = None) -> DataFrame:
    """Validated ads of both loads, or of one; pages of the other are not parsed."""
    pages = _pages(spark, d)
    return L.valid_ads(L.checked_ads(pages if load is None else pages.where(F.col("load") == load), _catalog(spark, d)))


def _valid_landed(spark: SparkSession, d: str, *fields: str) -> DataFrame:
    """Validated ads written once to the shared folder and read back, for jobs that use them several times.

    The overlay and the mart read the ads in several branches; landing them once keeps the parse and the
    contract check to a single pass and cuts the lineage a lost executor would otherwise replay. With ``fields``
    only those are landed.
    """
    path = run_folder(spark, "valid_ads")
    ads = _valid(spark, d)
    (ads.select("load", *fields) if fields else ads).write.mode("overwrite").partitionBy("load").parquet(path)
    return spark.read.parquet(path)


def _written_per_load(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = run_folder(spark, job)
    df.write.mode("overwrite").partitionBy("load").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


# ---------------------------------------------------------------- master data

def stg_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.stg_rubrics(_catalog(spark, data_dir))


def stg_rubric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.stg_rubric_features(_catalog(spark, data_dir))


def stg_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.stg_cities(_t(spark, data_dir, "city_catalog"))


def stg_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.stg_districts(_t(spark, data_dir, "district_catalog"))


# ---------------------------------------------------------------- pages and validation

def land_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest successful reply of each page as raw text, one folder per load and rubric."""
    path = run_folder(spark, "land_listing_pages")
    landed = L.land_listing_pages(_pages(spark, data_dir))
    landed.hint("rebalance", "load", "rubric_id").write.mode("overwrite").partitionBy("load", "rubric_id").parquet(path)
    return spark.read.parquet(path).select("load", "rubric_id", "page", "fetched_at", "body")


def raw_advertisements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ads written per load and rubric, with the rejects beside them, from one contract check.

    Each run writes a folder of its own, so a rubric that has emptied leaves no stale files.
    """
    path = run_folder(spark, "raw_advertisements")
    outcomes = L.ad_outcomes(L.checked_ads(_pages(spark, data_dir), _catalog(spark, data_dir)))
    outcomes.write.partitionBy(*L.OUTCOME_FOLDERS).parquet(path)
    return L.stored_ads(spark.read.schema(outcomes.schema).parquet(path)).select("load", *L.RAW_AD_COLUMNS)


def rejected_ad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected ads and unparsable pages, written as a rejects table."""
    rejects = L.rejected_ad_records(_pages(spark, data_dir), _catalog(spark, data_dir))
    return materialize_table(rejects, "rejected_ad_records", run_folder(spark, "rejected_ad_records"))


def latest_ad_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_ad_per_id(_pages(spark, data_dir), _catalog(spark, data_dir))


# ---------------------------------------------------------------- extracts, per load

def listing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_per_load(spark, L.listing_users(_valid(spark, data_dir)), "listing_users")


def listing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_per_load(spark, L.listing_images(_valid(spark, data_dir)), "listing_images")


def listing_image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_per_load(spark, L.listing_image_links(_valid(spark, data_dir)), "listing_image_links")


def clean_advertisements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_per_load(spark, L.clean_advertisements(_valid(spark, data_dir)), "clean_advertisements")


# ---------------------------------------------------------------- core tables

def _table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return materialize_table(df, name, run_folder(spark, name))


def core_advertisement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, L.core_advertisement(L.clean_advertisements(_valid_landed(spark, data_dir))), "core_advertisement")


def core_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, L.core_user(L.listing_users(_valid_landed(spark, data_dir, "user"))), "core_user")


def core_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, L.core_image(L.listing_images(_valid_landed(spark, data_dir, "images"))), "core_image")


def core_image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, L.core_image_links(L.listing_image_links(_valid(spark, data_dir))), "core_image_links")


# ---------------------------------------------------------------- attributes

def decoded_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    features = L.stg_rubric_features(_catalog(spark, data_dir))
    return L.decoded_attributes_long(_valid(spark, data_dir, L.FULL), features)


def advertisement_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide attribute table for each rubric, whose files have only the attributes seen in it; returns all of them.

    Decoded attributes are stored by rubric first. Each rubric's table then reads its own part, so every attribute is
    read once; there are as many writes as the catalogue has crawled rubrics.
    """
    features = L.stg_rubric_features(_catalog(spark, data_dir))
    path, stored = (run_folder(spark, name) for name in ("advertisement_attributes", "decoded_attributes"))
    decoded = L.decoded_attributes_long(_valid(spark, data_dir, L.FULL), features, keep_bare=True)
    decoded.withColumn("rubric_part", F.col("rubric_id")).write.partitionBy("rubric_part").parquet(stored)
    decoded = spark.read.schema("advertisement_id long, rubric_id long, attribute string, value string, rubric_part long"
                                ).parquet(stored)
    seen = decoded.groupBy("rubric_part").agg(F.collect_set("attribute").alias("names")).collect()  # a few names a rubric
    columns = L.attribute_columns({n for r in seen for n in r["names"]})
    for r in seen:
        own = {n: c for n, c in columns.items() if n in r["names"]}
        L.advertisement_attributes(decoded.where(F.col("rubric_part") == r["rubric_part"]), own).write.parquet(
            f"{path}/rubric_part={r['rubric_part']}")
    schema = ", ".join(["advertisement_id long", "rubric_id long",
                        *(f"`{c.replace('`', '``')}` string" for c in columns.values())])
    if not seen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, rubric_part long").parquet(path).drop("rubric_part")


# ---------------------------------------------------------------- mart

def _mart_plan(spark: SparkSession, data_dir: str, arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    valid = _valid_landed(spark, data_dir, *L.MART_FIELDS)
    core_ads = L.core_advertisement(L.clean_advertisements(valid))
    users = L.core_user(L.listing_users(valid))
    if arrange is not None:  # which reads the users several times
        path = run_folder(spark, "mart_users")
        users.write.parquet(path)
        users = spark.read.schema(users.schema).parquet(path)
    catalog = _catalog(spark, data_dir)
    return L.analytic_advertisement(
        core_ads, L.stg_cities(_t(spark, data_dir, "city_catalog")), L.stg_rubrics(catalog), users,
        L.stg_districts(_t(spark, data_dir, "district_catalog")), arrange,
    )


def analytic_advertisement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings mart, partitioned by creation day and clustered by city and rubric name."""
    table = materialize_table(_mart_plan(spark, data_dir, L.by_creation_day), "analytic_advertisement",
                              run_folder(spark, "analytic_advertisement"), partition_by=["created_day"])
    return table.select(*L.MART_COLUMNS)


def price_and_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.price_and_popularity(_mart_plan(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads that became dearer or cheaper since the full crawl, with both prices."""
    return L.listing_price_changes(_valid_landed(spark, data_dir, *L.PRICE_FIELDS))


def price_per_square_metre(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a square metre costs in each city and rubric, by the median of the current ads."""
    ads = _valid(spark, data_dir).select("load", *L.AREA_FIELDS)
    return L.price_per_square_metre(ads, _t(spark, data_dir, "city_catalog"), _catalog(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

STG_RUBRICS_SQL = """
SELECT DISTINCT id AS rubric_id, name, slug, path AS url FROM rubric_catalog WHERE parent_id IN (19, 3527)
"""

STG_CITIES_SQL = """
SELECT id AS city_id, name, slug, coordinates FROM city_catalog
"""

STG_DISTRICTS_SQL = """
SELECT id AS district_id, name, slug, city.id AS city_id, post_codes, coordinates FROM district_catalog
"""

LAND_LISTING_PAGES_SQL = """
SELECT load, rubric_id, page, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY load, rubric_id, page ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM listing_pages WHERE status = 200
) WHERE rn = 1
"""


# ---------------------------------------------------------------- refresh and staging

def refresh_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three refresh modes in order (master data, full crawl, increment); rows per table written."""
    from quarry.plans import refresh

    root = run_folder(spark, "listings")
    args = (_pages(spark, data_dir), _catalog(spark, data_dir), _t(spark, data_dir, "city_catalog"),
            _t(spark, data_dir, "district_catalog"))
    out = None
    for mode in refresh.MODES:
        counts = refresh.refresh_listings(spark, root, mode, *args).withColumn("mode", F.lit(mode))
        rows = counts.collect()  # one row per table written
        one = spark.createDataFrame(rows, counts.schema)
        out = one if out is None else out.unionByName(one)
    return out.select("mode", "layer", "table", "rows")


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight staging tables (full and incremental ads, users, images, image links)."""
    valid = _valid_landed(spark, data_dir)
    builders = {
        "advertisement": lambda v: L.clean_advertisements(v).drop("attrs"),
        "user": L.listing_users,
        "image": L.listing_images,
        "image_to_advertisement_mapping": L.listing_image_links,
    }
    out = None
    for load in (L.FULL, L.INCREMENTAL):
        for entity, build in builders.items():
            name = f"stg_{entity}_{load}"
            df = build(valid).where(F.col("load") == load).drop("load")
            table = materialize_table(df, name, run_folder(spark, name))
            one = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            out = one if out is None else out.unionByName(one)
    return out


def listing_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each crawl: fetches, pages, ads, valid and rejected ads per load and rubric."""
    return L.listing_load_report(_pages(spark, data_dir), _catalog(spark, data_dir))
