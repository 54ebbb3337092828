"""The language of web pages, from several kinds of evidence weighed by Bayes' rule.

The text's likelihood comes from byte trigrams counted over labelled documents. The page's declared language and the
ending of its address add likelihoods of their own. The prior is what a host usually publishes, smoothed towards hosts
of the same domain and those towards all pages, so a host with few pages leans on the levels above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.html_text import html_to_text
from quarry.llm.tables import stored
from quarry.llm.words import LOWER, blocks, byte_values, sequence_hash, split_words

BUCKETS = 1 << 16
DECLARED = 0.9  # how often a declared language is right
SUFFIX = 0.7  # how often the language of a country ending is right
SMOOTHING = 5.0  # pages that each higher level counts for
TEMPER = 0.1  # trigrams overlap and repeat, so each counts for less than independent evidence
# Country endings whose pages mostly use one language.
COUNTRIES = {"at": "de", "de": "de", "es": "es", "fr": "fr", "mx": "es", "uk": "en", "us": "en"}


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every byte trigram inside words."""
    words = split_words(texts, LOWER)
    lengths = np.maximum(words.end - words.start - 2, 0)
    text = np.repeat(np.repeat(np.arange(len(words.counts)), words.counts), lengths)
    at = np.repeat(words.start - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum()) \
        if len(lengths) else np.zeros(0, np.int64)
    return text, (sequence_hash(byte_values(words.data, LOWER), at, at + 3) % np.uint64(BUCKETS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            text, bucket = _trigrams(part["text"])
            langs = part["lang"].dictionary_encode()
            names, codes = langs.dictionary, np.asarray(langs.indices.fill_null(0))
            keys, n = np.unique(codes[text] * BUCKETS + bucket, return_counts=True)
            yield pa.record_batch([names.take(pa.array(keys // BUCKETS)), pa.array((keys % BUCKETS).astype(np.int32)),
                                   pa.array(n)], ["lang", "bucket", "n"])


def _likelihoods(table: np.ndarray):
    """Mean log-likelihood of each page's text per language, times what its length is worth."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "html"):
                text, bucket = _trigrams(pa.array([html_to_text(h) for h in part["html"].to_pylist()], pa.string()))
                sums = [np.bincount(text, row[bucket], part.num_rows) * TEMPER for row in table]
                values = pa.array(np.stack(sums, axis=1).ravel())
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * len(table))
                yield pa.record_batch([part["page_id"], pa.ListArray.from_arrays(ends, values)], ["page_id", "text_log"])
    return rows


def identify_languages(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """``page_id, host, language, probability`` for every page.

    ``pages`` needs ``page_id`` (unique), ``url`` and ``html``; ``examples`` needs ``text`` and ``lang``. Other columns
    are ignored. Missing evidence (no text, no declaration, an unknown ending, no address) leaves the decision to the
    rest. Ties go to the language first in order. Without labelled examples language and probability are null.
    """
    known = examples.where("lang IS NOT NULL").select("text", "lang")
    counts = (known.mapInArrow(_counts, "lang string, bucket int, n long").groupBy("lang", "bucket")
              .agg(F.sum("n").alias("n")))
    packed = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("c")).orderBy("lang").collect()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]*)", 1))
    if not packed:
        return pages.select("page_id", host.alias("host"), F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"))
    langs, table = [r["lang"] for r in packed], np.ones((len(packed), BUCKETS))
    for row, r in zip(table, packed):
        for bucket, n in r["c"]:
            row[bucket] += n
    table = np.log(table / table.sum(axis=1, keepdims=True))

    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1))
    ending = F.element_at(F.create_map(*(F.lit(x) for pair in COUNTRIES.items() for x in pair)),
                          F.regexp_extract(host, r"\.([a-z]+)$", 1))
    shown = pages.select("page_id", host.alias("host"), declared.alias("declared"), ending.alias("ending"))
    text = pages.select("page_id", "html").mapInArrow(_likelihoods(table), "page_id long, text_log array<double>")
    names = F.array(*map(F.lit, langs))

    def evidence(said: Column, trust: float) -> Column:
        other = (1 - trust) / max(1, len(langs) - 1)
        return F.transform(names, lambda n: F.when(F.array_contains(names, said), F.log(
            F.when(n == said, F.lit(trust)).otherwise(F.lit(other)))).otherwise(0.0))

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    seen = stored(shown.join(text, "page_id").select("page_id", "host", add(
        F.col("text_log"), add(evidence(F.col("declared"), DECLARED), evidence(F.col("ending"), SUFFIX))).alias("log"),
        F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain")), "language-evidence")

    weights = F.transform("log", lambda x: F.exp(x - F.array_max("log")))
    share = F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))
    by_host = (seen.select("host", "domain", F.posexplode(share).alias("l", "p")).groupBy("host", "domain", "l")
               .agg(F.sum("p").alias("n")))
    level = lambda *keys: F.sum("n").over(Window.partitionBy(*keys))
    top = by_host.groupBy("l").agg(F.sum("n").alias("all")).select("l", (F.col("all") + 1).alias("all"))
    top = top.select("l", (F.col("all") / F.sum("all").over(Window.partitionBy())).alias("p_all"))
    smoothed = (by_host.join(F.broadcast(top), "l")
                .withColumn("p_domain", (level("domain", "l") + SMOOTHING * F.col("p_all")) / (level("domain") + SMOOTHING))
                .withColumn("p", (F.col("n") + SMOOTHING * F.col("p_domain")) / (level("host") + SMOOTHING)))
    priors = smoothed.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("l", F.log("p").alias("p")))).alias("prior"))
    fused = seen.join(priors, "host").select("page_id", "host", add(F.col("log"), F.col("prior.p")).alias("log"))
    best = F.array_position("log", F.array_max("log")).cast("int")
    return fused.select("page_id", "host", F.element_at(names, best).alias("language"),
                        F.array_max(share).alias("probability"))
