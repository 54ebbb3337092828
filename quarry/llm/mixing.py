"""Mix sources to target weights along a curriculum whose weights change during training.

Targets come from water filling: sources share the mix by weight, none gets more than ``most`` times its size, and
what a full source leaves is shared again. A source's demand over training time ``t`` in [0, 1] follows its weight
schedule ``1 + ramp * (2t - 1)``. The integral of that is its cumulative demand; its inverse gives each document
the time at which its words are due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.expressions import words

WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (-0.5, 0.0, 0.5)  # heavy sources early, light ones late
BUCKETS = 4096  # parts of a source in which running totals are taken


def _cycle(values: tuple[float, ...], index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(index, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target, rank`` from ``source, source_size`` (one row per source).

    Weights repeat over the sources in code-point order, null last. With sources ordered by how soon they
    fill up, the water level is the highest that leaves its source unfilled: one pass of running totals over this
    summary of one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", "rank")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = most * F.col("source_size")
    level = (share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
              .withColumn("weight", _cycle(weights, F.col("rank")))
              .withColumn("full_at", cap / F.col("weight")))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", "rank",
                    F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target")))


def _due(done: Column, ramp: Column) -> Column:
    """The time by which a share ``done`` of the demand has come: inverse of (1 - r) t + r t^2."""
    root = F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * done)
    return F.when(ramp == 0, done).otherwise((root - (1 - ramp)) / (2 * ramp))


def mix_sources(docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[float, ...] = WEIGHTS,
                ramps: tuple[float, ...] = RAMPS, buckets: int = BUCKETS) -> DataFrame:
    """Words to take from every document, and when, so that each source meets its target.

    ``docs`` needs ``doc_id`` (unique), ``source`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words taken, repeats counted),
    ``position`` (training time of the first word taken, in [0, 1]; null if none is) and ``passes`` (``position`` and
    ``taken`` of each time the document is read), range-sorted by position, documents that aren't taken last. A source is read in a fixed shuffled order, again from the start if its
    target exceeds its size, and stops within the document that reaches the target. Null and empty texts have
    size 0. A null source is a source. The result depends on the rows alone, not on their order or partitions.
    """
    order = F.xxhash64("doc_id")
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).select(
        "*", F.pmod(F.shiftright(order, 32), F.lit(buckets)).alias("bucket"), order.alias("order"))
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), share, most, weights)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(targets, parts.source.eqNullSafe(targets.source)).drop(targets.source).drop("words")
               .withColumnsRenamed({"source": "of_source", "bucket": "of_bucket"}))
    inside = (Window.partitionBy("source", "bucket").orderBy("order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("run", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
              .withColumn("start", F.col("offset") + F.col("run")))
    demand = F.floor(F.col("target") + 1e-6)
    starts = [F.col("start") + k * F.col("source_size") for k in range(most)]
    passes = F.array(*(F.struct(
        _due(F.least(F.lit(1.0), start / F.col("target")), _cycle(ramps, F.col("rank"))).alias("position"),
        F.greatest(F.lit(0), F.least(F.col("size"), demand - start)).cast("long").alias("taken")) for start in starts))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["taken"])
    return (placed.withColumn("passes", F.filter(passes, lambda p: p["taken"] > 0))
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
                    F.get("passes", F.lit(0))["position"].alias("position"), "passes")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
