"""Find benchmark passages in documents by a prefix-filtered join.

A document holds a window of item words only if it holds the window's rarest word. So each window is keyed by that
word alone, document words are joined to the keys, and a hit says where the window would have to start. Bounds on
length and position come next; then the words themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import fold_case
from quarry.llm.tables import broadcast_up_to, stored

VOCABULARY = 5_000_000  # word hashes, 40 MB
WINDOWS_AT_ONCE = 200_000  # windows broadcast together; more are joined in several blocks


def _padded_words(text: Column) -> Column:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters, between two empty strings."""
    padded = F.concat(F.lit(" "), fold_case(F.coalesce(text, F.lit(""))), F.lit(" "))
    return F.split(padded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: Column) -> Column:
    return F.filter(_padded_words(text), lambda w: w != "")


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id, window``: every run of ``width`` item words, or all words of a shorter item."""
    last = F.greatest(F.lit(1), F.size("words") - width + 1)
    return (benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(F.sequence(F.lit(1), last),
                                                     lambda i: F.slice("words", i, width))).alias("window"))
            .distinct())


def _occurrences(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``doc_id, start, length, window``: every place where a document repeats a window of a benchmark item.

    Each document also has the row of an empty window after its last word, so its length comes from the same pass.
    """
    windows = _item_windows(benchmark, width).select("window").distinct()
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    texts = docs.select("doc_id", _padded_words(F.col("text")).alias("words"))
    known = vocabulary.select(F.xxhash64("word").alias("hash")).distinct()
    common = (texts.select(F.explode_outer("words").alias("word")).select(F.xxhash64("word").alias("hash"))
              .join(broadcast_up_to(known, VOCABULARY), "hash").groupBy("hash").agg(F.count(F.lit(1)).alias("n")))
    rarest = (windows.select("window", F.posexplode("window").alias("offset", "word"))
              .join(common, F.xxhash64("word") == common.hash, "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("k"))
              .where("k.n > 0").select("window", F.xxhash64("k.word").alias("hash"), "k.offset",
                                       F.size("window").alias("length")))
    end = docs.sparkSession.range(1).select(F.array().cast("array<string>").alias("window"), F.xxhash64(F.lit(""))
                                            .alias("hash"), F.lit(0).alias("offset"), F.lit(0).alias("length"))
    keys = stored(rarest.union(end), "benchmark-windows")
    n_blocks = -(-keys.count() // WINDOWS_AT_ONCE) or 1
    found = None
    for block in range(n_blocks):
        some = keys.where(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == block)
        start = F.col("at") - F.col("offset")
        hits = (texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
                .select("doc_id", "words", "at", F.xxhash64("word").alias("hash"))
                .join(F.broadcast(some), "hash")
                .where((start >= 1) & (start + F.col("length") < F.size("words") + (F.col("length") == 0).cast("int")))
                .where(F.slice("words", start + 1, F.col("length")) == F.col("window"))
                .select("doc_id", (start - 1).alias("start"), "length", "window"))
        found = hits if found is None else found.union(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document consists of benchmark passages.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids of the items met,
    in order of their text) and ``contaminated``: at least ``percent`` % of the words are hit. A document without
    words is clean.
    """
    everything = stored(_occurrences(docs, benchmark, width), "benchmark-hits")
    found = everything.where("length > 0")
    spans = found.select("doc_id", F.struct("start", (F.col("start") + F.col("length")).alias("end")).alias("span"))
    merged = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["end"]))).alias("hit")),
        lambda acc: acc["hit"])
    hit = spans.distinct().groupBy("doc_id").agg(F.collect_list("span").alias("spans")).select(
        "doc_id", merged.alias("n_hit"))
    items = (found.select("doc_id", "window").distinct().join(_item_windows(benchmark, width), "window")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    counts = everything.where("length = 0").select("doc_id", F.col("start").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (counts.join(hit, "doc_id", "left").join(items, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")))
