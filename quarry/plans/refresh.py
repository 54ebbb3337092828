"""The listings refresh as one Spark application: the data effect of each refresh mode.

``masterdata`` rebuilds the dimensions; ``full`` replaces the snapshot; ``incremental`` replaces the
increment. Both ad modes then rebuild the core tables (increment over snapshot) and the mart:

    masterdata/{rubrics,rubric_features,cities,districts}
    raw/{load}                               checked ads: valid ones and rejects, by rubric
    stg/{load}/{advertisement,user,image,image_link}
    core/{advertisement,user,image,image_link}
    analytic/advertisement                   by creation day, clustered by city and rubric name

A refresh never touches what readers read. It writes its tables into a folder of its own under ``root/runs`` and, when
all are whole, adds one file to ``root/versions`` that says where the newest of each table lies. That file appears at
once, so readers (:func:`read_table`) see all of a refresh or nothing, and one that fails changes nothing. Run one
refresh of a root at a time. Folders of older versions stay until their owner clears them.

Checked ads are landed once per load and every later table is read from them, so parsing and contract
checks run once per crawl, not once per output.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.plans import listings as L

MODES = ("masterdata", "full", "incremental")
STAGED = ("advertisement", "user", "image", "image_link")
VERSIONS = "version long, table string, path string, columns string"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, asked of the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Layers:
    """The tables of a listings folder: the newest published ones, and those that this refresh has written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run = spark, root, f"runs/{uuid.uuid4().hex}"
        self.written: dict[str, tuple[str, str]] = {}
        self.published, self.version = {}, 0
        if _exists(spark, f"{root}/versions"):
            newest = spark.read.schema(VERSIONS).json(f"{root}/versions").groupBy("table").agg(
                F.max_by(F.struct("path", "columns"), "version").alias("at"), F.max("version").alias("version"))
            for r in newest.collect():  # one row per table
                self.published[r["table"]] = tuple(r["at"])
                self.version = max(self.version, r["version"])

    def write(self, df: DataFrame, table: str, *partition_by: str) -> None:
        path = f"{self.run}/{table}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{path}")
        self.written[table] = path, df.schema.json()

    def has(self, table: str) -> bool:
        return table in self.written or table in self.published

    def read(self, table: str) -> DataFrame:
        if not self.has(table):
            raise FileNotFoundError(f"no {table} under {self.root}; refresh it first")
        path, columns = self.written.get(table) or self.published[table]
        return self.spark.read.schema(StructType.fromJson(json.loads(columns))).parquet(f"{self.root}/{path}")

    def publish(self) -> None:
        """Switch readers to the tables written, all at once: the new rows are one file."""
        rows = [(self.version + 1, table, *at) for table, at in self.written.items()]
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").json(f"{self.root}/versions")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest published version of a table, such as ``analytic/advertisement``."""
    return Layers(spark, root).read(table)


def refresh_masterdata(layers: Layers, catalog: DataFrame, cities: DataFrame, districts: DataFrame) -> None:
    layers.write(L.stg_rubrics(catalog), "masterdata/rubrics")
    layers.write(L.stg_rubric_features(catalog), "masterdata/rubric_features")
    layers.write(L.stg_cities(cities), "masterdata/cities")
    layers.write(L.stg_districts(districts), "masterdata/districts")


def refresh_load(layers: Layers, load: str, pages: DataFrame, catalog: DataFrame) -> None:
    """Check one crawl and replace its raw and staging layers."""
    outcomes = L.ad_outcomes(L.checked_ads(pages.where(F.col("load") == load), catalog))
    layers.write(outcomes, f"raw/{load}", *L.OUTCOME_FOLDERS)
    ads = L.stored_ads(layers.read(f"raw/{load}"))
    layers.write(L.clean_advertisements(ads).drop("load", "attrs"), f"stg/{load}/advertisement")
    layers.write(L.listing_users(ads).drop("load"), f"stg/{load}/user")
    layers.write(L.listing_images(ads).drop("load"), f"stg/{load}/image")
    layers.write(L.listing_image_links(ads).drop("load"), f"stg/{load}/image_link")


def _staged(layers: Layers, entity: str) -> DataFrame:
    """Both loads of one staged entity, tagged with their load; a load never refreshed counts as empty."""
    staged = [layers.read(f"stg/{load}/{entity}").withColumn("load", F.lit(load))
              for load in (L.FULL, L.INCREMENTAL) if layers.has(f"stg/{load}/{entity}")]
    return reduce(DataFrame.unionByName, staged)


def rebuild_core_and_mart(layers: Layers) -> None:
    ads = _staged(layers, "advertisement").withColumn("attrs", F.lit(None))
    layers.write(L.core_advertisement(ads), "core/advertisement")
    layers.write(L.core_user(_staged(layers, "user")), "core/user")
    layers.write(L.core_image(_staged(layers, "image")), "core/image")
    layers.write(L.core_image_links(_staged(layers, "image_link")), "core/image_link")
    mart = L.analytic_advertisement(
        *(layers.read(t) for t in ("core/advertisement", "masterdata/cities", "masterdata/rubrics", "core/user",
                                   "masterdata/districts")), arrange=L.by_creation_day)
    layers.write(mart, "analytic/advertisement", "created_day")


def refresh_listings(spark: SparkSession, root: str, mode: str, pages: DataFrame, catalog: DataFrame,
                     cities: DataFrame, districts: DataFrame) -> DataFrame:
    """Run one refresh mode, publish its tables and return the rows of each: ``(layer, table, rows)``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    layers = Layers(spark, root)
    if mode == "masterdata":
        refresh_masterdata(layers, catalog, cities, districts)
    else:
        refresh_load(layers, mode, pages, catalog)
        rebuild_core_and_mart(layers)
    layers.publish()
    return table_counts(layers)


def table_counts(layers: Layers) -> DataFrame:
    """Rows of each table that a refresh wrote; valid and rejected ads are counted apart."""
    tables = {}
    for name in layers.written:
        df = layers.read(name)
        if name.startswith("raw/"):
            tables |= {f"{name}/ads": L.stored_ads(df), f"{name}/rejects": L.stored_rejects(df)}
        else:
            tables[name] = df
    counts = []
    for name, df in tables.items():
        layer, _, table = name.partition("/")
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, counts)
