"""Remove runs of lines that the corpus repeats.

Each text is cut into chunks at borders that its own lines choose: a rolling hash over the hashes of the last few lines
marks one place in ``CHUNK``. An inserted line moves only the borders next to it, so a repeated passage has the same
chunks wherever it stands. Chunks that occurred earlier go whole. A repeated run seldom begins and ends at a border, so
each two neighbouring lines of the chunks that are left are compared too, which extends every match to the ends of its
run and finds runs shorter than a chunk. Hashes only find candidates; what goes is compared by its bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import SPACES, bound
from quarry.llm.tables import broadcast_up_to, stored

CHUNK = 8  # lines between two borders, on average
REACH = 3  # lines that decide on a border
HASHES_BROADCAST = 1_000_000  # hashes of repeated chunks or pairs, 8 MB


def _rolled(hashes: Column, at: Column) -> Column:
    """Cyclic rolling hash of the ``REACH`` line hashes that end at ``at``."""
    turned = [F.coalesce(F.get(hashes, at - k), F.lit(0).cast("long")) for k in range(REACH)]
    out = turned[0]
    for k, h in enumerate(turned[1:], 1):
        out = out.bitwiseXOR(F.shiftleft(h, k).bitwiseOR(F.shiftrightunsigned(h, 64 - k)))
    return out


def borders(lines: Column) -> Column:
    """Places of the lines that begin a chunk, and the last line's. ``lines`` has two lines or more."""
    return bound(F.transform(lines, lambda x: F.xxhash64(x)), lambda hashes: F.filter(
        F.sequence(F.lit(0), F.size(hashes) - 1),
        lambda i: (i == 0) | (i == F.size(hashes) - 1) | (F.pmod(F.xxhash64(_rolled(hashes, i)), F.lit(CHUNK)) == 0)))


def _chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, at, chunk, h``: the chunks of each text, the place of their first line, and their hash.

    A chunk ends with the line that begins the next one, so that each two neighbouring lines are in one chunk.
    """
    cut = bound(F.split("text", "\n"), lambda x: bound(borders(x), lambda b: F.transform(
        F.slice(b, 1, F.size(b) - 1), lambda start, k: F.struct(
            start.alias("at"), F.array_join(F.slice(x, start + 1, F.get(b, k + 1) - start + 1), "\n").alias("chunk")))))
    return (docs.where("doc_id IS NOT NULL AND instr(text, '\n') > 0").select("doc_id", F.inline(cut))
            .withColumn("h", F.xxhash64("chunk")))


def _pairs(chunks: DataFrame) -> DataFrame:
    """``doc_id, at, pair, h``: each two neighbouring lines that aren't both blank, and the place of the first."""
    pairs = bound(F.split("chunk", "\n"), lambda x: F.transform(
        F.slice(x, 1, F.size(x) - 1), lambda line, i: F.concat(line, F.lit("\n"), F.get(x, i + 1))))
    return (chunks.select("doc_id", "at", F.posexplode(pairs).alias("i", "pair"))
            .where(F.btrim("pair", F.lit(SPACES)) != "")
            .select("doc_id", (F.col("at") + F.col("i")).alias("at"), "pair", F.xxhash64("pair").alias("h")))


def _busy(hashed: DataFrame, name: str) -> DataFrame:
    """Values of ``h`` that occur more than once."""
    counted = hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h")
    return broadcast_up_to(stored(counted, name), HASHES_BROADCAST)


def _first(found: DataFrame, value: str) -> DataFrame:
    """``value, doc_id, at``: where each distinct value stands first."""
    return found.groupBy(value).agg(F.min(F.struct("doc_id", "at")).alias("p")).select(value, "p.*")


def _later(found: DataFrame, first: DataFrame, lines: Column) -> DataFrame:
    """``doc_id, gone``: the places ``lines`` of all occurrences but the first ones."""
    places = found.select("doc_id", "at", lines.alias("gone")).join(first.select("doc_id", "at"), ["doc_id", "at"], "left_anti")
    return places.select("doc_id", "gone")


def _chunk_lines() -> Column:
    """Places of a chunk's lines, but for blank ones between blank ones."""
    return bound(F.transform(F.split("chunk", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) == ""), lambda blank: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(blank) - 1), lambda i: ~(
            F.get(blank, i) & F.coalesce(F.get(blank, i - 1), F.lit(True)) & F.coalesce(F.get(blank, i + 1), F.lit(True)))),
        lambda i: i + F.col("at")))


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` but for those at the places ``gone``: what lies between each two of them, in one pass."""
    ends = F.concat(F.array(F.lit(-1)), F.array_sort(gone), F.array(F.size(lines)))
    return bound(lines, lambda x: bound(ends, lambda e: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(e) - 1),
        lambda k: F.slice(x, F.get(e, k - 1) + 2, F.get(e, k) - F.get(e, k - 1) - 1)))))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop runs of two or more lines that occurred earlier in the corpus; the first occurrence of a line stays.

    ``docs`` needs ``doc_id`` (unique, its order is the corpus order) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` without the repeated lines. A line that repeats without a
    neighbour stays, and so does a blank one between blank ones. A null text stays null; a text that loses all its lines
    becomes empty. Rows without an id are not compared and keep their text.
    """
    docs = docs.select("doc_id", "text")
    busy = _busy(_chunks(docs), "chunk-hashes")
    again = stored(_chunks(docs).join(busy, "h", "left_semi").drop("h"), "line-chunks")
    first = stored(_first(again, "chunk"), "first-chunks")
    # A chunk's first occurrence has the first occurrence of each of its lines that later copies could repeat.
    pairs = _pairs(_chunks(docs).join(busy, "h", "left_anti").select("doc_id", "at", "chunk")
                   .unionByName(first))
    pairs_again = stored(pairs.join(_busy(pairs, "line-hashes"), "h", "left_semi").drop("h"), "line-pairs")
    repeats = (_later(again, first, _chunk_lines())
               .union(_later(pairs_again, _first(pairs_again, "pair"), F.array(F.col("at"), F.col("at") + 1)))
               .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")))
    lines = F.split("text", "\n")
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    left = F.when(F.size(gone) == 0, F.col("text")).otherwise(F.array_join(_without(lines, gone), "\n"))
    return docs.join(repeats, "doc_id", "left").select(
        "doc_id", F.when(F.col("text").isNotNull(), F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"), left.alias("text"))
