"""Quality rules: plain text statistics, and how a document's n-grams compare with trusted text.

Every n-gram is hashed to a bucket. Two multinomials over the buckets are counted, one from trusted documents and
one from the whole corpus. A document's score is its mean log-likelihood ratio between them. In a larger corpus more n-grams
share a bucket and all scores come closer to 0, so the threshold moves with them: it is the score that nearly all trusted
documents reach that the counts haven't seen. The verdict depends on the document and the two tables alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import SPACES, bound, words
from quarry.llm.tables import broadcast_up_to, stored

BUCKETS = 1 << 20  # of n-grams; their ratios are broadcast, 8 MB
NEIGHBOURS = 8  # buckets that are counted in one row
BLOCK = 1 << 12  # neighbouring buckets whose ratios are one row when broadcast
TRUSTED_BROADCAST = 2_000_000  # ids, 16 MB
REPEAT = 3  # words in a repeated run
FEW = 32  # repeated runs of a text that are looked up one by one


def _repeated_words(w: Column) -> Column:
    """Words inside a three-word run that the text has at least twice.

    Sorted, the hashes of repeated runs are neighbours. With few of them, their places are looked up; with many,
    hashes are sorted together with their places. In order of place, each run adds the words that the one before
    did not cover.
    """
    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - REPEAT),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(REPEAT))))

    def neighbours(h: Column) -> Column:
        return bound(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, k: x == F.get(s, k - 1))))

    def looked_up(h: Column, twice: Column) -> Column:
        at = F.transform(h, lambda x, i: F.when(F.array_contains(twice, x), i))
        return F.filter(at, lambda i: i.isNotNull())

    def sorted_places(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda s, e, k: F.coalesce(F.get(s, k)["h"] == e["h"], F.lit(False))
        return bound(placed, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda e, k: same(s, e, k - 1) | same(s, e, k + 1)), lambda e: e["i"])))

    def places(h: Column) -> Column:
        return bound(neighbours(h), lambda twice: F.when(F.size(twice) == 0, F.array().cast("array<int>"))
                     .when(F.size(twice) <= FEW, looked_up(h, twice)).otherwise(sorted_places(h)))

    def covered(p: Column) -> Column:
        return F.aggregate(p, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda acc, i: F.struct(
            (acc["n"] + i + REPEAT - F.greatest(i, acc["end"])).alias("n"), (i + REPEAT).alias("end")),
            lambda acc: acc["n"])

    return F.when(F.size(w) > REPEAT, bound(runs(w), lambda h: covered(places(h)))).otherwise(F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of whole texts; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return docs.select("doc_id", bound(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", F.col("w.n_words").cast("long").alias("n_words"),
             F.col("w.word_chars").cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
             F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"))


def _ngrams(docs: DataFrame, order: int, *keep: str) -> DataFrame:
    """One row for each n-gram of up to ``order`` words, with its bucket."""
    w = F.col("w")
    shifted = F.arrays_zip(w, *(F.slice(w, k + 1, F.greatest(F.size(w), F.lit(1))) for k in range(1, order)))
    first = docs.select(*keep, words(F.col("text")).alias("w"))
    if order == 1:
        hashed = first.select(*keep, F.explode_outer("w").alias("g")).select(*keep, F.xxhash64("g").alias("h"), "g")
        return hashed.where("g IS NOT NULL").select(*keep, F.pmod("h", F.lit(BUCKETS)).alias("bucket"))
    gram = first.select(*keep, F.explode_outer(shifted).alias("g"))
    parts = [F.col("g").getField(name) for name in gram.schema["g"].dataType.names]
    hashes = [F.when(parts[n].isNotNull(), F.pmod(F.xxhash64(*parts[:n + 1]), F.lit(BUCKETS))) for n in range(order)]
    return gram.select(*keep, F.explode_outer(F.array(*hashes)).alias("bucket")).where("bucket IS NOT NULL")


def _bucket_counts(grams: DataFrame) -> DataFrame:
    """``first, counts``: n-grams ``n``, and trusted ones ``t``, in each of the ``NEIGHBOURS`` buckets from ``first`` on.

    Every task of a large corpus meets nearly all buckets, so that the shuffle has a row of each task for each key. With
    neighbours in one row, there are fewer keys to send, sort and keep in memory.
    """
    place = F.col("bucket") % NEIGHBOURS
    return grams.groupBy((F.col("bucket") - place).alias("first")).agg(F.array(*(
        F.struct(F.count_if(place == i).alias("n"), F.count(F.when(place == i, F.col("trusted"))).alias("t"))
        for i in range(NEIGHBOURS))).alias("counts"))


def _with_ratio(grams: DataFrame, ratios: DataFrame) -> DataFrame:
    """``doc_id, r`` for each n-gram; ``ratios`` has those of the buckets from ``first`` on."""
    none = F.array_repeat(F.lit(None).cast("double"), NEIGHBOURS)
    every = ratios.sparkSession.range(0, BUCKETS, NEIGHBOURS).toDF("first").join(ratios, "first", "left")
    blocks = every.groupBy(F.floor(F.col("first") / BLOCK).alias("block")).agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("first", F.coalesce("r", none).alias("r")))), lambda x: x["r"])).alias("ratios"))
    return grams.join(F.broadcast(blocks), F.floor(F.col("bucket") / BLOCK) == F.col("block")).select(
        "doc_id", F.get("ratios", (F.col("bucket") % BLOCK).cast("int")).alias("r"))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, order: int = 2, prior: float = 0.05) -> DataFrame:
    """``doc_id, score``: mean log-likelihood ratio of a document's n-grams, trusted text against the corpus.

    ``trusted`` holds the ``doc_id`` of trusted documents. The trusted counts are smoothed with the
    corpus distribution, which weighs ``prior`` of them. Documents without words have no row.
    """
    marked = docs.join(broadcast_up_to(trusted.select("doc_id", F.lit(1).alias("trusted")).distinct(),
                                       TRUSTED_BROADCAST), "doc_id", "left")
    counts = stored(_bucket_counts(_ngrams(marked, order, "trusted")), "ngram-counts")
    total = counts.select(F.inline("counts")).agg(F.sum("n").alias("n"), F.sum("t").alias("t")).first()
    n, t = total["n"] or 1, total["t"] or 0
    mass = prior * t + 1
    ratios = counts.select("first", F.transform("counts", lambda c: F.when(
        c["n"] > 0, F.log((c["t"] * (n / (t + mass))) / c["n"] + mass / (t + mass)))).alias("r"))
    return (_with_ratio(_ngrams(docs, order, "doc_id"), ratios)
            .groupBy("doc_id").agg(F.avg("r").alias("score")))


def _reached_by(scores: DataFrame, share: float) -> float:
    """The greatest score, to a thousandth, that at least ``share`` of the rows reach; minus infinity without rows."""
    steps = scores.where("score IS NOT NULL").groupBy(F.floor(F.col("score") * 1000).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    counts = sorted((r["step"], r["n"]) for r in steps.collect())  # some thousand steps at most, as ratios are logarithms
    below, total = 0, sum(n for _, n in counts)
    for step, n in counts:
        below += n
        if below > round((1 - share) * total, 6):
            return step / 1000
    return float("-inf")


def judge_quality(docs: DataFrame, trusted: DataFrame, share: float = 0.999, order: int = 2,
                  min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Text statistics and a verdict for every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``trusted`` needs ``doc_id``; other columns are ignored.
    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` % of them in repeated runs.
    ``kept``: the base rules hold and the ``score`` reaches the ``threshold``. N-grams are learned from one half of the trusted
    documents, chosen by a hash of the id; the threshold is what a ``share`` of the other half reaches, of those that pass the
    base rules. Without such documents the base rules decide. Null and blank texts have no score and fail.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    learned = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    scored = stored(text_statistics(docs).join(likelihood_ratios(docs, trusted.where(learned), order), "doc_id", "left")
                    .withColumn("base_failed", failed), "quality-scores")
    good = scored.where("NOT base_failed").join(trusted.where(~learned).select("doc_id").distinct(), "doc_id", "left_semi")
    threshold = F.lit(_reached_by(good, share))
    return scored.select("*", threshold.alias("threshold"), (
        ~F.col("base_failed") & (F.coalesce("score", F.lit(float("-inf"))) >= threshold)).alias("kept"))
