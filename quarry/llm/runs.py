"""The corpus jobs over a folder of tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontamination, language, licenses, line_dedup, mixing, near_dedup, quality,
                        substring_dedup, token_counts, toxicity, warc)

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document. A fifth of the documents, by checksum of the id, is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = toxicity.score_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each page; labelled documents teach what each language looks like."""
    found = language.identify_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))
    return found.withColumnRenamed("page_id", "doc_id")


def derived_web_records(spark: SparkSession, data_dir: str, converted_at: datetime | None = None) -> DataFrame:
    """Metadata and plain-text records for every captured page, dated ``converted_at`` or else now."""
    responses = warc.responses_of_pages(_table(spark, data_dir, "pages"))
    return warc.derive_records(responses, converted_at or datetime.now(timezone.utc))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies to which each document belongs, and whether it stays."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, with a digest of the items met."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document for the mix, in order of training time."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position", F.col("passes.position").alias("positions"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of each document; documents labelled good are the trusted text."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.judge_quality(_table(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                    limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than ``limit`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), f.read())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of each document once passages that occurred earlier are removed, with a digest of them."""
    left = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, and where its license phrases stand."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    listed = lambda labels: F.array_join(labels, ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
                        listed(F.array_sort(F.array_distinct("phrases.label"))).alias("base_labels"),
                        listed("labels").alias("labels"), "score")
