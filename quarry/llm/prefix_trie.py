"""Prefix trie of conversations: which openings are shared, by how many, and how many words sharing them saves.

A conversation is the sequence of its turns, each known by a 128-bit digest. Distinct sequences are range-partitioned in
order of their turns. Every shard encodes its turns by a dictionary of its own and inserts its sequences into a ternary
search tree, the middle one of each range first, which keeps the tree shallow. One pass from the last node to the first
accumulates the figures of every node. Neighbouring shards share only the openings common to the last sequence of one and
the first of the next. Those nodes are told apart beforehand, so their figures add up when they are merged.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.expressions import words
from quarry.llm.tables import broadcast_up_to, stored

DIGEST = 16  # bytes of a turn in a path
SHARD_TURNS = 200_000  # turns in a shard, about; a longer sequence is a shard of its own
SHARED_BROADCAST = 500_000  # openings shared between shards, 24 bytes each
NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_words long, end_conv_id long")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the turns of each conversation as one binary, and the words of each turn.

    ``turns`` needs ``conv_id``, ``turn`` (its order, null first), ``role`` and ``text``; other columns are ignored. A null
    role or text counts as empty. Turns of the same number are all kept, in a fixed order. Rows without a ``conv_id`` are
    left out. ``conversations`` may name more ``conv_id``, for conversations without turns. One row holds a whole
    conversation, 24 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    told = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.size(words(text)).alias("n")).alias("t"))
    if conversations is not None:
        told = told.union(conversations.select("conv_id", F.lit(None).cast(told.schema["t"].dataType)))
    return (told.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.n").alias("words")))


def _common_turns(a: Column, b: Column) -> Column:
    """How many first turns two paths share; -1 if one of them is null."""
    shorter = (F.least(F.length(a), F.length(b)) / DIGEST).cast("int")
    block = lambda path, i: F.substr(path, (i * DIGEST + 1).cast("int"), F.lit(DIGEST))
    differ = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (block(a, i) != block(b, i)))
    return F.when(a.isNull() | b.isNull(), F.lit(-1)).otherwise(F.get(differ, F.lit(0)))


def _middles(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before its halves."""
    ranges = deque([(0, n)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += (low, middle), (middle + 1, high)


class _Tree:
    """Ternary search tree in parallel lists. Node 0 is the root of the trie, and parents precede their children."""

    def __init__(self) -> None:
        self.turn, self.words, self.parent, self.depth = [-1], [0], [-1], [0]
        self.less, self.more, self.first_child = [-1], [-1], [-1]

    def _add(self, turn: int, n_words: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.words, n_words), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.less, -1), (self.more, -1), (self.first_child, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], n_words: list[int]) -> list[int]:
        """The nodes along a sequence, from the root; missing ones are added."""
        node, trail = 0, [0]
        for turn, n in zip(turns, n_words):
            at, link, owner = self.first_child[node], self.first_child, node
            while at >= 0 and self.turn[at] != turn:
                link, owner = (self.less if turn < self.turn[at] else self.more), at
                at = link[owner]
            if at < 0:
                at = link[owner] = self._add(turn, n, node)
            node = at
            trail.append(node)
        return trail


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard of distinct sequences. Only openings that other shards have too carry a ``key``."""
    shard = shard.sort_by("path")
    paths, n_words, least, copies = (shard[c].to_pylist() for c in ("path", "words", "conv_id", "copies"))
    before, after = shard["before"][0].as_py(), shard["after"][0].as_py()
    _, codes = np.unique(np.frombuffer(b"".join(paths), dtype=f"S{DIGEST}"), return_inverse=True)
    ends = np.cumsum([len(p) // DIGEST for p in paths])
    turns = lambda i: codes[ends[i] - len(paths[i]) // DIGEST:ends[i]].tolist()

    tree, ended = _Tree(), {}
    for i in _middles(len(paths)):
        ended[tree.insert(turns(i), n_words[i])[-1]] = i
    size = len(tree.turn)
    keys: list[bytes | None] = [None] * size
    first, last = tree.insert(turns(0), n_words[0]), tree.insert(turns(-1), n_words[-1])
    for trail, path, shared in ((first, paths[0], before), (last, paths[-1], after)):
        key = b""
        for depth, node in enumerate(trail[:shared + 1]):
            key = md5(key + path[DIGEST * (depth - 1):DIGEST * depth]).digest() if depth else md5(b"").digest()
            keys[node] = key
    counted = set(first[:before + 1])  # nodes that an earlier shard counts
    goes_on = last[-1] if after >= len(last) - 1 else -1  # a later shard has its children

    convs, low, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if node in ended:
            convs[node] += copies[ended[node]]
            low[node] = _least(low[node], least[ended[node]])
        leaves[node] += tree.first_child[node] < 0 and node != goes_on
        saved[node] += tree.words[node] * (convs[node] - (node not in counted))
        up = tree.parent[node]
        if up >= 0:
            convs[up] += convs[node]
            low[up] = _least(low[up], low[node])
            children[up] += node not in counted
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    parents = [None if up < 0 else up for up in tree.parent]
    return pa.table([
        pa.array(keys, pa.binary()), pa.array([None if up is None else keys[up] for up in parents], pa.binary()),
        pa.array(low, pa.int64()), pa.array(tree.depth, pa.int64()),
        pa.array([None if up is None or keys[up] else low[up] for up in parents], pa.int64()),
        *(pa.array(c, pa.int64()) for c in (convs, children, leaves, saved)),
        pa.array([least[ended[node]] if node in ended else None for node in range(size)], pa.int64()),
    ], [field.split()[0] for field in NODE.split(", ")])


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct opening of conversations, the empty one included.

    ``paths`` comes from ``conversation_paths``. A node's members are the conversations that start with it. Returns
    ``conv_id`` (its smallest member, which with ``depth`` names the node), ``depth`` (turns), ``parent_conv_id`` (null at the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_words`` (over its subtree: words of a node's last turn for each member but one) and ``end_conv_id`` (the smallest
    member that has no further turn; null if all go on). Without conversations there are no nodes.
    """
    total = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    ranged = (paths.groupBy("path", "words").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
              .repartitionByRange(total // shard_turns + 1, "path"))
    sequences = stored(ranged.withColumn("shard", F.spark_partition_id()), "trie-sequences")
    in_order = Window.orderBy("shard")  # one row for each shard
    common = (sequences.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
              .select("shard", _common_turns(F.col("first"), F.lag("last").over(in_order)).alias("before"),
                      _common_turns(F.col("last"), F.lead("first").over(in_order)).alias("after")))
    local = stored(sequences.join(F.broadcast(common), "shard").groupBy("shard").applyInArrow(_shard_nodes, NODE), "trie-nodes")
    shared = stored(local.where("key IS NOT NULL").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_words")),
        F.min("end_conv_id").alias("end_conv_id")), "trie-shared")
    parents = broadcast_up_to(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")),
                              SHARED_BROADCAST)
    own = local.where("key IS NULL").drop("key")
    nodes = own.unionByName(shared.drop("key"), allowMissingColumns=True).join(parents, "parent_key", "left")
    return nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
                        "n_convs", "n_children", "n_leaves", "saved_words", "end_conv_id")


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal ``same``, fed batch by batch, so a run of any length needs no memory."""
    current = first = running = None

    def finished() -> pa.RecordBatch:
        return pa.record_batch([pa.array([first], pa.int64()), pa.array([running.hexdigest()])], ["end_conv_id", "ends_sha256"])

    for batch in batches:
        same = batch["same"].to_numpy(zero_copy_only=False)
        ids = batch["conv_id"].to_pylist()
        starts = [0, *(np.flatnonzero(same[1:] != same[:-1]) + 1).tolist(), len(ids)] if len(ids) else [0]
        for start, end in zip(starts, starts[1:]):
            if same[start] != current:
                if running is not None:
                    yield finished()
                current, first, running = same[start], ids[start], sha256()
                running.update(str(first).encode())
                start += 1
            running.update("".join(f",{i}" for i in ids[start:end]).encode())
    if running is not None:
        yield finished()


def ending_digests(paths: DataFrame) -> DataFrame:
    """``end_conv_id, ends_sha256``: for conversations of the same turns, the smallest id and a digest of all ids.

    The digest is the SHA-256 of their decimal ids in ascending order, joined by commas.
    """
    same = paths.select(F.md5("path").alias("same"), "conv_id")
    return (same.repartition("same").sortWithinPartitions("same", "conv_id")
            .mapInArrow(_hash_members, "end_conv_id long, ends_sha256 string"))
