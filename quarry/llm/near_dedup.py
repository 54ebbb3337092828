"""Near-duplicate documents by one-permutation MinHash.

A document's shingles are hashed once. The hash's top bits choose one of 128 bins and each bin keeps its
smallest value; an empty bin borrows from a full one that a fixed pseudo-random sequence names (optimal
densification). Bands of four bins are bucket keys. Each document is compared with one hub of its buckets, not with their
other members, so candidate pairs stay linear in the size of a group. That unites most groups. What is left are documents that
still share a bucket with another group. They are joined on their rarest shingles, which finds every link between groups.
Every candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import stored
from quarry.llm.words import LOWER, blocks, mix, split_words

BINS, BAND = 128, 4
ROUNDS = 2  # in which each document is compared with one hub
BROADCAST_IDS = 2_000_000  # 16 MB of ids


def _probes(tries: int = 512) -> np.ndarray:
    """For each bin, the sequence of bins from which it borrows when empty."""
    seed = np.arange(tries * BINS, dtype=np.uint64).reshape(tries, BINS)
    return (mix(seed + np.uint64(0x51ED270B)) % np.uint64(BINS)).astype(np.int64)


_PROBES = _probes()


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles; a shorter text is one shingle."""
    words = split_words(texts, fold=LOWER)
    bounds, h = words.bounds, words.hash
    rolled = h.copy()
    for k in range(1, width):
        rolled = mix(rolled[:-1] * np.uint64(3)) + h[k:] if len(rolled) > 1 else rolled[:0]
    rolled = mix(rolled)
    for first, last in zip(bounds[:-1], bounds[1:]):
        n = last - first
        if n >= width:
            yield np.unique(rolled[first:last - width + 1])
        elif n:
            whole = h[first:first + 1]
            for k in range(1, n):
                whole = mix(whole * np.uint64(3)) + h[first + k:first + k + 1]
            yield mix(whole + np.uint64(n))
        else:
            yield h[:0]


def _bands(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of one sorted shingle set."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # sorted, so each bin starts with its smallest value
    signature = np.zeros(BINS, dtype=np.uint64)
    full = np.zeros(BINS, dtype=bool)
    signature[bins[first]] = shingles[first]
    full[bins[first]] = True
    empty = np.flatnonzero(~full)
    if len(empty):
        hits = full[_PROBES[:, empty]]
        lender = _PROBES[hits.argmax(axis=0), empty]
        signature[empty] = signature[np.where(full[lender], lender, bins[0])]
    rows = signature.reshape(-1, BAND)
    key = np.arange(len(rows), dtype=np.uint64)
    for c in range(BAND):
        key = mix(key * np.uint64(3) + rows[:, c])
    return key


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sizes, a, b, bands = [], [], [], []
                for s in _shingle_sets(part["text"], width):
                    sizes.append(len(s))
                    a.append(mix(s).sum(dtype=np.uint64))
                    b.append(mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
                    bands.append(_bands(s).view(np.int64) if len(s) else np.zeros(0, np.int64))
                ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
                yield pa.record_batch([
                    part["doc_id"], pa.array(sizes, pa.int64()),
                    pa.array(np.array(a, np.uint64).view(np.int64)), pa.array(np.array(b, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(bands))),
                ], ["doc_id", "n_shingles", "key_a", "key_b", "bands"])
    return sketch


def _set_reader(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sets = [s.view(np.int64) for s in _shingle_sets(part["text"], width)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.record_batch([part["doc_id"], pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))],
                                      ["doc_id", "shingles"])
    return read


def _shingles(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles``: the full shingle sets of some documents."""
    small = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return stored(docs.join(small, "doc_id", "left_semi").mapInArrow(
        _set_reader(width), "doc_id long, shingles array<long>"), "near-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _grouped(shared: DataFrame, components: DataFrame) -> DataFrame:
    """``shared`` with the ``group`` of each document and the ``size`` of that group."""
    sized = components.join(components.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")
    return shared.join(sized, shared.doc_id == sized.node, "left").select(
        "doc_id", "n_shingles", "bands", F.coalesce("component", "doc_id").alias("group"), F.coalesce("size", F.lit(1)).alias("size"))


def _hub_pairs(grouped: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of a document and the hub with which it shares most buckets.

    A bucket has one hub, another one each ``turn``. Only the smaller group's members look for a hub in the larger, and set sizes that differ too much to
    be similar are left out.
    """
    placed = grouped.select("doc_id", "n_shingles", "group", "size", F.explode("bands").alias("band"))
    hub = F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("rank"), F.col("doc_id").alias("hub"), "n_shingles", "group", "size")
    chosen = (placed.groupBy("band").agg(F.min(hub).alias("h"), F.min("group").alias("low"), F.max("group").alias("high"))
              .where("low < high").select("band", "h"))
    similar_size = 100 * F.least("n_shingles", "h.n_shingles") >= percent * F.greatest("n_shingles", "h.n_shingles")
    return (placed.join(chosen, "band").where((F.col("h.group") != F.col("group")) & (F.col("size") <= F.col("h.size")) & similar_size)
            .groupBy(F.col("doc_id").alias("a"), F.col("h.hub").alias("b")).agg(F.count(F.lit(1)).alias("buckets"))
            .groupBy("a").agg(F.max_by("b", F.struct("buckets", "b")).alias("b")))


def _rarest_shingles(docs: DataFrame, grouped: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, n, at, shingle``: the rarest shingles of the documents that share a bucket with another group; and their sets.

    ``at`` counts the rarer shingles of the same document. If two sets are similar enough, the first shingle they share has few
    others before it in either, so only the first ones are listed.
    """
    buckets = grouped.select("doc_id", "group", F.explode("bands").alias("band"))
    mixed = buckets.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    ids = stored(buckets.join(mixed, "band", "left_semi").select("doc_id").distinct(), "near-undecided")
    sets = _shingles(docs, ids, width)
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    ordered = (each.join(common, "shingle").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("s"))
               .select("doc_id", "n", (F.col("n") - F.size("s")).alias("alone"), "s"))  # shingles of one document come first
    first = F.slice("s", 1, F.greatest(F.lit(0), F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1 - F.col("alone")))
    listed = ordered.select("doc_id", "n", "alone", F.posexplode(first).alias("at", "s")).select(
        "doc_id", "n", (F.col("alone") + F.col("at")).alias("at"), "s.shingle")
    return stored(listed, "near-rarest"), sets


def _pairs_between_groups(listed: DataFrame, components: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs ``a, b`` of different groups that share a rare shingle, as far as its place in both lets them be similar.

    The group that has most documents at a shingle is compared with the others only, never within itself. Without ``every``,
    only one of its documents is, that with the fewest rarer shingles: so most documents join it at the cost of one pair for
    each shingle, and few are left to be compared with all.
    """
    grouped = listed.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        *listed.columns, F.coalesce("component", "doc_id").alias("group"))
    one = F.min(F.struct("at", F.xxhash64("doc_id", "shingle").alias("order"), "doc_id", "n")).alias("one")
    largest = (grouped.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("docs"), one).groupBy("shingle")
               .agg(F.max(F.struct("docs", "group", "one")).alias("m"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
               .select("shingle", "m.group", "m.one"))
    others = grouped.join(largest.select("shingle", F.col("group").alias("largest")), "shingle").where("group <> largest")
    right = grouped if every else largest.select("shingle", "group", "one.doc_id", "one.n", "one.at")
    right = right.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "group", "n", "at")))
    most = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))  # that both sets can have
    return (others.join(right.hint("merge"), "shingle")
            .where((F.col("group") != F.col("other_group")) & ((100 + percent) * most >= percent * (F.col("n") + F.col("other_n"))))
            .select(F.greatest("doc_id", "other_doc_id").alias("a"), F.least("doc_id", "other_doc_id").alias("b")).distinct())


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return stored(connected_components(known.union(links)), "near-components")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by sets of ``width``-word shingles whose Jaccard similarity is at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest document id of the group) and ``kept`` (true for that
    document). A text that is null or has no words has no shingles and is a group of its own, as is any
    document without a near copy. Equal sets form one class first; only one document of a class is compared.

    Documents similar enough are linked if they share a bucket. Of those exactly at the threshold, fewer than one in a million
    pairs share none.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketcher(width), "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"), "near-sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("key_a", "key_b")
                     .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("r"))
                     .select("key_a", "key_b", "r.*"), "near-classes")
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    busy = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    shared = stored(members.join(busy, "band").groupBy("doc_id", "n_shingles")
                    .agg(F.collect_list("band").alias("bands")), "near-buckets")

    components = shared.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)
    for turn in range(ROUNDS):
        pairs = stored(_hub_pairs(_grouped(shared, components), turn, percent), "near-pairs")
        sets = _shingles(docs, pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"), width)
        components = _joined(components, _confirmed(pairs, sets, percent))
    listed, sets = _rarest_shingles(docs, _grouped(shared, components), width, percent)
    for every in (False, True):
        pairs = stored(_pairs_between_groups(listed, components, percent, every), "near-pairs")
        components = _joined(components, _confirmed(pairs, sets, percent))

    by_class = (classes.join(components, classes.doc_id == components.node, "left")
                .select("key_a", "key_b", F.coalesce("component", "doc_id").alias("component_id")))
    grown = sketches.drop("bands").join(by_class, ["key_a", "key_b"], "left")
    component = F.coalesce("component_id", "doc_id")
    return grown.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))
