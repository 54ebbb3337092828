"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that the one before it left, with the columns of ``documents``, and its result is written
before the next one reads it. The last stage adds how many words to take from each document and when.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, line_dedup, mixing, near_dedup, quality
from quarry.llm.tables import broadcast_up_to, stored

IDS_BROADCAST = 2_000_000  # document ids, 16 MB


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``."""
    return docs.join(broadcast_up_to(stored(ids.select("doc_id"), "stage-ids"), IDS_BROADCAST), "doc_id", "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Labelled good ones are the trusted text."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return _only(docs, quality.judge_quality(docs, trusted).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that occurred earlier. A document that has nothing left goes."""
    left = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 OR text <> ''").select("doc_id", "text")
    return docs.drop("text").join(left, "doc_id").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id."""
    return _only(docs, near_dedup.near_duplicates(docs).where("kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _only(docs, decontamination.contamination(docs, benchmark).where("NOT contaminated"))


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time the mix reads a document, in order of training time, with the words to take.

    Columns ``taken`` and ``position`` that the documents have already are replaced.
    """
    mix = mixing.mix_sources(docs).select("doc_id", F.inline("passes")).select("doc_id", "taken", "position")
    return docs.drop("taken", "position").join(mix, "doc_id").orderBy("position", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs.orderBy("position", "doc_id")
