"""Remove passages that occurred earlier in the corpus, found with suffix automata of reference shards.

The reference is the corpus itself, so it is dealt into shards by content. Every window of ``window`` words is
represented by its anchor, the lowest-hashed short word run inside it; equal windows have equal anchors. A stretch
of windows with one anchor is a passage, and passages meet in the shard of their anchor. Anchors that occur only
once can't belong to a repeat and drop out before any text is moved. In a shard, passages stream in corpus order
through a suffix automaton of those before them; where the matching statistic reaches the window length,
the window is a repeat. Comparison is on whole words, so hashes only route.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.words import Words, blocks, sequence_hash, split_words

ANCHOR = 8  # words in an anchor
CROWDED = 4096  # occurrences from which each window of an anchor is routed by its own content


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with the length of the longest match at each word."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list) -> None:
        last = 0
        for w in words:
            last = self._extend(last, w)

    def _extend(self, last: int, w) -> int:
        known = self.next[last].get(w)
        if known is not None:  # the sequence so far is in the automaton already
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, w)
        state = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and w not in self.next[at]:
            self.next[at][w] = state
            at = self.link[at]
        if at >= 0:
            to = self.next[at][w]
            self.link[state] = to if self.length[to] == self.length[at] + 1 else self._split(at, to, w)
        return state

    def _state(self, edges: dict, length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, to: int, w) -> int:
        clone = self._state(dict(self.next[to]), self.length[at] + 1, self.link[to])
        self.link[to] = clone
        while at >= 0 and self.next[at].get(w) == to:
            self.next[at][w] = clone
            at = self.link[at]
        return clone

    def matches(self, words: list) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the added sequences contain."""
        state = length = 0
        for w in words:
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state = self.next[state][w]
                length += 1
            yield length


def _passages(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Text index, anchor, first window and number of windows of every passage in a block of texts."""
    counts = words.counts
    long = counts >= window
    none = np.zeros(0, np.int64)
    if not long.any():
        return none, none, none, none
    width = min(ANCHOR, window)
    n = len(words.hash)
    first = np.arange(n - width + 1)
    runs = sequence_hash(words.hash, first, first + width)
    span = window - width + 1  # runs inside a window
    low, done = first, 1
    while done < span:  # position of the lowest run among the next ``done``, doubling
        step = min(done, span - done)
        left, right = low[:-step], low[step:]
        low = np.where(runs[right] < runs[left], right, left)
        done += step
    text = np.repeat(np.arange(len(counts)), np.where(long, counts - window + 1, 0))
    offset = np.arange(len(text)) - np.repeat(np.cumsum(np.where(long, counts - window + 1, 0))[long]
                                              - (counts[long] - window + 1), (counts[long] - window + 1))
    anchor_at = low[words.bounds[text] + offset]
    opens = np.flatnonzero((np.diff(anchor_at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    size = np.diff(np.append(opens, len(text)))
    return text[opens], runs[anchor_at[opens]].view(np.int64), offset[opens], size


def _anchor_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                text, anchor, start, size = _passages(split_words(part["text"]), window)
                yield pa.record_batch([part["doc_id"].take(pa.array(text)), pa.array(anchor),
                                       pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))],
                                      ["doc_id", "anchor", "start", "size"])
    return rows


def _passage_texts(window: int):
    """Each repeated passage with its words; passages of crowded anchors window by window."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                words = split_words(part["text"])
                data = words.data.tobytes()
                first = np.arange(max(0, len(words.hash) - window + 1))
                content = sequence_hash(words.hash, first, first + window).view(np.int64)
                at, to = words.start.tolist(), words.end.tolist()
                docs, shards, starts, texts = [], [], [], []
                found = part["passages"].to_pylist()
                for t, (doc_id, passages) in enumerate(zip(part["doc_id"].to_pylist(), found)):
                    base = int(words.bounds[t])
                    for p in passages:
                        pieces = [(p["start"], p["size"], p["anchor"])]
                        if p["crowded"]:
                            keys = content[base + p["start"]:base + p["start"] + p["size"]].tolist()
                            pieces = [(p["start"] + k, 1, key) for k, key in enumerate(keys)]
                        for start, size, shard in pieces:
                            i, j = base + start, base + start + size + window - 2
                            docs.append(doc_id)
                            shards.append(shard)
                            starts.append(start)
                            texts.append(b" ".join(data[at[i]:to[j]].split()))
                yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(shards, pa.int64()),
                                       pa.array(starts, pa.int32()), pa.array(texts, pa.binary())],
                                      ["doc_id", "shard", "start", "words"])
    return rows


def _first_windows(window: int):
    """Stream each shard's distinct passages, in corpus order, through the automaton of those before."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, automaton = None, None, None
        for batch in batches:
            docs, starts = [], []
            for key, doc_id, start, text in zip(*(batch[c].to_pylist() for c in ("shard", "doc_id", "start", "words"))):
                words = text.split(b" ")
                new = range(len(words) - window + 1)
                if key != shard:
                    shard, held, automaton = key, words, None  # most shards hold one passage and need no automaton
                else:
                    if automaton is None:
                        automaton = SuffixAutomaton()
                        automaton.add(held)
                    lengths = list(automaton.matches(words))
                    new = [i for i in new if lengths[i + window - 1] < window]
                    if new:
                        automaton.add(words)
                docs.extend([doc_id] * len(new))
                starts.extend(start + i for i in new)
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(starts, pa.int32())], ["doc_id", "start"])
    return rows


def _kept_words(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                words = split_words(part["text"])
                data = words.data.tobytes()
                kept, removed, spans = [], [], []
                found, firsts = part["passages"].to_pylist(), part["firsts"].to_pylist()
                for t, n in enumerate(words.counts):
                    base = words.bounds[t]
                    text = data[words.start[base]:words.end[base + n - 1]].split() if n else []
                    repeat = np.zeros(n + 1, dtype=np.int32)
                    if found[t]:
                        starts = np.zeros(n, dtype=bool)
                        for p in found[t]:
                            starts[p["start"]:p["start"] + p["size"]] = True
                        starts[firsts[t] or []] = False
                        at = np.flatnonzero(starts)
                        repeat[at] += 1
                        np.subtract.at(repeat, at + window, 1)
                    gone = np.cumsum(repeat[:-1]) > 0
                    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
                    removed.append(int(gone.sum()))
                    spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    kept.append(b" ".join(w for w, g in zip(text, gone.tolist()) if not g) if edges else b" ".join(text))
                yield pa.record_batch([part["doc_id"], pa.array(words.counts.astype(np.int64)),
                                       pa.array(removed, pa.int64()),
                                       pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                       pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["doc_id", "n_words", "n_removed", "removed", "kept_text"])
    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word that lies in a ``window``-word run which also starts earlier in the corpus.

    ``docs`` needs ``doc_id`` (unique, its order is the corpus order) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal spans of word positions, end exclusive)
    and ``kept_text`` (the words left, joined by one space). Words are runs of anything but ASCII white space.
    A null or empty text has no words; texts shorter than the window are kept whole. Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")  # so that both joins share one shuffle of texts
    passages = docs.mapInArrow(_anchor_rows(window), "doc_id long, anchor long, start int, size int")
    repeated = (passages.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("anchor", (F.col("n") > CROWDED).alias("crowded")))
    found = stored(passages.join(repeated, "anchor").groupBy("doc_id")
                   .agg(F.collect_list(F.struct("start", "size", "anchor", "crowded")).alias("passages")),
                   "repeat-candidates")
    texts = docs.join(found, "doc_id").mapInArrow(
        _passage_texts(window), "doc_id long, shard long, start int, words binary")
    firsts = (texts.groupBy("shard", "words").agg(F.min(F.struct("doc_id", "start")).alias("at"))
              .select("shard", "at.doc_id", "at.start", "words")
              .repartition("shard").sortWithinPartitions("shard", "doc_id", "start")
              .mapInArrow(_first_windows(window), "doc_id long, start int")
              .groupBy("doc_id").agg(F.collect_list("start").alias("firsts")))
    return (docs.join(found.join(firsts, "doc_id", "left"), "doc_id", "left")
            .mapInArrow(_kept_words(window), "doc_id long, n_words long, n_removed long, "
                        "removed array<struct<start: int, end: int>>, kept_text string"))
