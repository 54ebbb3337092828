"""Group spelling variants: words one edit apart, each rare one under its most frequent neighbour.

Words are found through an index of grams of two to four letters. The gram dictionary keeps a longer gram only where the
shorter one is frequent, so every entry is telling. At each of its letters a word has the longest gram of the dictionary
that starts there. One edit can change only the grams around it; their greatest number is worked out for each word. Words one
edit apart therefore share a gram among that many, plus one, of the rarest of each. Only those lists are merged, by gram,
length and place from the start or the end, and every pair found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import fold_case
from quarry.llm.tables import stored

SHORTEST, LONGEST = 2, 4  # letters of a gram
FREQUENT = 10_000  # a gram may grow if more than one in so many of all grams starts with it


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: runs of Latin letters (A to Z, a to z, U+00C0 to U+00FF) in whole texts, with A to Z lower-cased.

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences are left out. Null texts have none.
    """
    found = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    # Outer, as a plain explode makes Spark search each text twice, first to see whether it has any word.
    runs = docs.select(F.explode_outer(found).alias("run")).where(F.length("run") >= min_length)
    return (runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).groupBy(fold_case(F.col("run")).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def gram_dictionary(words: DataFrame) -> DataFrame:
    """``gram, n``: all grams of two letters, and longer ones that extend a frequent gram, with how often words have them.

    At most ``FREQUENT`` grams of a length are frequent, so the dictionary has a fixed bound: that number, times the letters
    of the alphabet, times the lengths.
    """
    start = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word") - SHORTEST + 1)).alias("at"))
    grams = start.select(F.explode(F.array(*(
        F.when(F.col("at") + n - 1 <= F.length("word"), F.substr("word", "at", F.lit(n))) for n in range(SHORTEST, LONGEST + 1)
    ))).alias("gram")).where("gram IS NOT NULL")
    counted = stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "spelling-grams")
    total = counted.where(F.length("gram") == SHORTEST).agg(F.sum("n")).first()[0] or 0
    frequent = counted.where(F.col("n") * FREQUENT > total).select(F.col("gram").alias("stem"))
    stem = F.substr("gram", F.lit(1), F.length("gram") - 1)
    return counted.where(F.length("gram") == SHORTEST).union(
        counted.where(F.length("gram") > SHORTEST).join(frequent, stem == F.col("stem"), "left_semi"))


def _rarest_grams(word: str, dictionary: dict[str, int]) -> list[tuple[str, int]]:
    """``(gram, start)`` of the grams of a word by which each word one edit away can be found."""
    size = len(word)
    grams, changed = [], [0] * (size + 1)  # changed: how many grams an edit at a place can change
    for start in range(size - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(size, start + LONGEST) and word[start:end + 1] in dictionary:
            end += 1
        gram = word[start:end]
        grams.append((dictionary[gram], gram, start))
        for place in range(start, end + (end - start < LONGEST)):  # the next letter decides that the gram ends here
            changed[place] += 1
    grams.sort()
    last = grams[min(max(changed), len(grams) - 1)]
    return [(gram, start) for n, gram, start in grams if (n, gram) <= last[:2]]


def _indexer(dictionary):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_rarest_grams(word, dictionary.value) for word in batch["word"].to_pylist()]
            ends = pa.array([0, *map(len, found)]).cast(pa.int32())
            ends = pa.array(ends.to_numpy().cumsum(), pa.int32())
            yield pa.record_batch([
                batch["word"], batch["n"],
                pa.ListArray.from_arrays(ends, pa.array([g for f in found for g, _ in f], pa.string())),
                pa.ListArray.from_arrays(ends, pa.array([s for f in found for _, s in f], pa.int32())),
            ], ["word", "n", "gram", "start"])
    return index


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: each two words that differ by one inserted, deleted or replaced letter, both ways round.

    ``words`` needs ``word`` (unique, six letters or more) and ``n``.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(
        {r["gram"]: r["n"] for r in gram_dictionary(words).collect()})  # of bounded size
    lists = words.select("word", "n").mapInArrow(_indexer(dictionary), "word string, n long, gram array<string>, start array<int>")
    lists = stored(lists.select("word", "n", F.explode(F.arrays_zip("gram", "start")).alias("g")).select("word", "n", "g.*"),
                   "spelling-index")
    size, start = F.length("word"), F.col("start")
    # A gram before the edit keeps its place from the start, one behind it that from the end.
    place = lambda kind, at, longer: F.xxhash64(F.lit(kind), "gram", at, longer)
    listed = lambda longer: F.explode(F.array(
        place(0, start, size), place(1, start, longer), place(2, size - start, longer))).alias("place")
    longer = lists.select("word", "n", listed(size))
    shorter = lists.select(F.col("word").alias("other"), F.col("n").alias("other_n"), listed(size + 1))
    ordered = (F.length("word") > F.length("other")) | ((F.length("word") == F.length("other")) & (F.col("word") < F.col("other")))
    pairs = stored(longer.join(shorter.hint("merge"), "place").where(ordered & (F.levenshtein("word", "other", 1) == 1))
                   .select("word", "n", "other", "other_n").distinct(), "spelling-pairs")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The form under which each word belongs.

    ``words`` needs ``word`` (unique, six letters or more) and ``n`` (occurrences), as ``count_words`` gives them. Returns
    ``word``, ``form`` (the most frequent word one edit away, the first in code-point order among equals, if it occurs at least
    ``times`` as often; else null), ``root`` (the last form reached by going from form to form; the word itself if it has
    none), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    known = words.join(best, "word", "left").withColumn(
        "form", F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best.other")))
    formed = stored(known.select("word", "form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(F.col("form").isNotNull(), -F.col("best.rank")).alias("form_n")), "spelling-forms")
    # Occurrences grow by ``times`` with every step, which bounds the way to the root; each round doubles the steps taken.
    ends = formed.where("form IS NOT NULL").agg(F.max("form_n").alias("most"), F.min("n").alias("least")).first()
    steps = log(ends["most"] / ends["least"], times) if ends["most"] else 1
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       "spelling-roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
