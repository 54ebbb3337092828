"""Count tokens without encoding documents: each distinct pre-token is encoded once for the whole corpus.

Documents are split into pre-tokens and their frequencies. Distinct pre-tokens form a vocabulary table with the number
of pieces of each. Every task looks up the frequent ones where the document is; only the rest is joined by shuffle. A
document's count is the sum of frequency times pieces.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.tables import stored
from quarry.llm.words import blocks

FREQUENT, SHORT = 200_000, 32  # pre-tokens that every task holds, at most, and their greatest length in bytes
# How byte-level BPE splits a text: contractions, letters, digits, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _load(tokenizer: str) -> Tokenizer:
    loaded = Tokenizer.from_str(tokenizer)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _pretokens(tokenizer: str, special: list[str]):
    """Pre-token frequencies of each text. A text that holds a special token's string is encoded as it is."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, whole = regex.compile(SPLIT).findall, None
        for batch in batches:
            for part in blocks(batch):
                found, encoded = [], []
                for text in part["text"].to_pylist():
                    if text and any(s in text for s in special):
                        whole = whole or _load(tokenizer)
                        found.append({})
                        encoded.append(len(whole.encode(text, add_special_tokens=False).ids))
                    else:
                        found.append(Counter(find(text or "")))
                        encoded.append(0)
                ends = [0]
                for f in found:
                    ends.append(ends[-1] + len(f))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values) for values in (
                    pa.array(list(chain.from_iterable(found)), pa.string()),
                    pa.array(list(chain.from_iterable(f.values() for f in found)), pa.int32()))]
                size = pc.binary_length(part["text"]).fill_null(0).cast(pa.int64())
                yield pa.record_batch([part["doc_id"], size, pa.array(encoded, pa.int64()), *lists],
                                      ["doc_id", "n_bytes", "encoded", "pretokens", "times"])
    return split


def _piece_counter(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _load(tokenizer).encode
        for batch in batches:
            sizes = [len(encode(p, add_special_tokens=False).ids) for p in batch["pretoken"].to_pylist()]
            yield pa.record_batch([batch["pretoken"], batch["n"], pa.array(sizes, pa.int32())],
                                  ["pretoken", "n", "pieces"])
    return count


def _summed(frequent: pa.Table):
    """Pieces of each document's frequent pre-tokens, and the pre-tokens that are left to join."""
    pretokens = frequent["pretoken"].combine_chunks()
    pieces = np.append(frequent["pieces"].to_numpy(), 0).astype(np.int64)  # the last one is for those not found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = batch["pretokens"].flatten(), batch["times"].flatten()
            ends = np.append(0, np.cumsum(pc.list_value_length(batch["pretokens"]).to_numpy()))
            at = pc.index_in(found, value_set=pretokens)
            rest = at.is_null()
            sums = np.append(0, np.cumsum(pieces[at.fill_null(-1).to_numpy()] * times.to_numpy()))
            left = np.append(0, np.cumsum(rest.to_numpy(zero_copy_only=False)))[ends].astype(np.int32)
            lists = [pa.ListArray.from_arrays(left, values.filter(rest)) for values in (found, times)]
            tokens = batch["encoded"].to_numpy() + np.diff(sums[ends])
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(tokens.astype(np.int64)), *lists],
                                  ["doc_id", "n_bytes", "summed", "pretokens", "times"])
    return rows


def _exploded(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*keep, F.explode(F.arrays_zip("pretokens", "times")).alias("p")).select(
        *keep, F.col("p.pretokens").alias("pretoken"), F.col("p.times").alias("times"))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for whole texts, as the tokenizer itself would count them.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. ``tokenizer`` is the JSON text of a
    byte-level BPE tokenizer. No begin, end or other special tokens are added. A null text counts as empty: 0 tokens.
    """
    settings = json.loads(tokenizer)
    split = settings["pre_tokenizer"] or {}
    if (split.get("type"), split.get("add_prefix_space"), settings["normalizer"]) != ("ByteLevel", False, None):
        raise ValueError("pre-tokens are only known for byte-level BPE without a normalizer or a prefix space")
    special = [t["content"] for t in settings["added_tokens"]]
    lists = "pretokens array<string>, times array<int>"
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _pretokens(tokenizer, special), f"doc_id long, n_bytes long, encoded long, {lists}"), "pretokens")
    vocabulary = stored(_exploded(found).groupBy("pretoken").agg(F.sum("times").alias("n")).mapInArrow(
        _piece_counter(tokenizer), "pretoken string, n long, pieces int"), "pretoken-pieces")
    frequent = (vocabulary.where(F.octet_length("pretoken") <= SHORT).orderBy(F.desc("n"), "pretoken").limit(FREQUENT)
                .select("pretoken", "pieces").toArrow())
    summed = stored(found.mapInArrow(_summed(frequent), f"doc_id long, n_bytes long, summed long, {lists}"), "token-sums")
    rare = (_exploded(summed, "doc_id").join(vocabulary.select("pretoken", "pieces"), "pretoken")
            .groupBy("doc_id").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare")))
    return summed.select("doc_id", "n_bytes", "summed").join(rare, "doc_id", "left").select(
        "doc_id", "n_bytes", (F.col("summed") + F.coalesce("rare", F.lit(0))).alias("n_tokens"))
