"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

Insults are recognised by how they begin, so inflected forms count too. The lexicon holds word beginnings that
labelled toxic texts share and clean ones don't, beside a short list of common insults. Beginnings, trees and
calibration are each learned from documents of their own. All features are rates over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import broadcast_up_to, stored
from quarry.llm.words import LOWER, blocks, byte_map, byte_values, sequence_hash, split_words

# Insults in common use.
INSULTS = ("asshole", "bastard", "bitch", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "worthless")
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dein", "tu", "toi", "vous", "usted")
BEGINNINGS = (4, 5, 6, 8)  # bytes
NEAR = 3  # words between an insult and the person addressed
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in "@$")
LEET = byte_map(bytes(range(ord("A"), ord("Z") + 1)) + b"013457@$", bytes(range(ord("a"), ord("z") + 1)) + b"oieastas")
FEATURES = ("insults", "any_insult", "addressed", "obfuscated", "capitals", "exclamations", "punctuation", "length")
MAX_LABELLED = 20_000  # labelled documents from which each part of the model learns, at most
MAX_BEGINNINGS = 20_000
LABELS_BROADCAST = 2_000_000


def _beginnings(words, fold: np.ndarray) -> np.ndarray:
    """Hashes of each word's beginnings, one row per length; a word shorter than that gives its own hash."""
    values = byte_values(words.data, fold)
    return np.stack([sequence_hash(values, words.start, np.minimum(words.start + k, words.end)) for k in BEGINNINGS])


def _seed_lexicon() -> np.ndarray:
    words = split_words(pa.array(INSULTS), LOWER)
    return words.hash


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word beginning occurs, per block of texts."""
    for batch in batches:
        for part in blocks(batch):
            words = split_words(part["text"], LOWER, SEPARATORS)
            if not len(words.start):
                continue
            text = np.repeat(np.arange(len(words.counts)), words.counts)
            hashes = _beginnings(words, LOWER)
            long = [(words.end - words.start) >= k for k in BEGINNINGS]
            seen = np.unique(np.stack([np.concatenate([h[i] for h, i in zip(hashes, long)]),
                                       np.concatenate([text[i] for i in long]).astype(np.uint64)]), axis=1)
            toxic = np.asarray(part["toxic"])[seen[1].astype(np.int64)]
            keys, at = np.unique(seen[0], return_inverse=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)),
                                   pa.array(np.bincount(at, toxic, len(keys)).astype(np.int64)),
                                   pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64))],
                                  ["beginning", "toxic", "n"])


def _feature_rows(lexicon: np.ndarray):
    """``FEATURES`` of each text. ``lexicon``: hashed word beginnings."""
    insults, persons = _seed_lexicon(), split_words(pa.array(SECOND_PERSON), LOWER).hash
    marks = np.zeros((3, 256), dtype=bool)
    for row, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b"!?.,;:#*$%&|<>-_")):
        marks[row, list(chars)] = True

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                words = split_words(part["text"], LOWER, SEPARATORS)
                bytes_of = np.asarray(pc.binary_length(part["text"]).fill_null(0)).astype(np.int64)
                cuts = np.concatenate([[0], np.cumsum(bytes_of)])

                def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

                plain = np.isin(_beginnings(words, LOWER), lexicon).any(axis=0) | np.isin(words.hash, insults)
                leet = split_words(part["text"], LEET, SEPARATORS).hash
                hidden = ~plain & np.isin(leet, insults)
                hit = plain | hidden
                person = np.concatenate([[0], np.cumsum(np.isin(words.hash, persons))])
                text = np.repeat(np.arange(len(words.counts)), words.counts)
                at = np.arange(len(hit))
                low = np.maximum(at - NEAR, words.bounds[text])
                high = np.minimum(at + NEAR + 1, words.bounds[text + 1])
                addressed = hit & (person[high] > person[low])
                n, size = np.maximum(words.counts, 1), np.maximum(bytes_of, 1)
                hits = per_text(hit, words.bounds)
                columns = [hits / n, np.log1p(hits), per_text(addressed, words.bounds) / n,
                           per_text(hidden, words.bounds) / n, *(per_text(m[words.data], cuts) / size for m in marks),
                           np.log1p(words.counts)]
                yield pa.record_batch([part["doc_id"], *(pa.array(c.astype(np.float64)) for c in columns)],
                                      ["doc_id", *FEATURES])
    return rates


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score``: the calibrated probability that a document is toxic.

    ``docs`` needs ``doc_id`` (unique) and ``text``; ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1) and is all
    that the model learns from, with at most ``max_labelled`` documents (those of lowest hash) for each of its three
    parts. Other columns are ignored. Null and empty texts are scored like texts without any mark of toxicity. Without
    labels of both kinds every score is the share of toxic labels, or 0.
    """
    docs = docs.select("doc_id", "text")
    rank = F.xxhash64("doc_id")
    labelled = stored(labels.where("toxic IS NOT NULL").join(docs.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"),
        F.pmod(rank, F.lit(3)).alias("part"), rank.alias("rank")), "toxic-labels")
    parts = [labelled.where(F.col("part") == p).orderBy("rank").limit(max_labelled).select("doc_id", "toxic")
             for p in range(3)]
    share = {r["part"]: r["share"] for r in labelled.groupBy("part").agg(F.avg("toxic").alias("share")).collect()}
    if not all(0 < share.get(p, 0) < 1 for p in range(3)):
        overall = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select("doc_id", F.lit(float(overall)).alias("score"))

    texts = docs.join(F.broadcast(parts[0]), "doc_id")
    common = (texts.select("text", "toxic").mapInArrow(_candidates, "beginning long, toxic long, n long")
              .groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
              .where("toxic >= 3 AND toxic >= 0.97 * n").orderBy(F.desc("toxic"), "beginning").limit(MAX_BEGINNINGS))
    lexicon = np.array([r["beginning"] for r in common.select("beginning").collect()], dtype=np.int64).view(np.uint64)

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)
    features = stored(docs.mapInArrow(_feature_rows(lexicon), schema), "toxic-features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    learn, adjust = (vectors.join(broadcast_up_to(p, LABELS_BROADCAST), "doc_id") for p in parts[1:])
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.3, seed=1).fit(stored(
        learn.select("features", "toxic"), "toxic-training"))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw(adjust).select(
        "raw", F.col("toxic").cast("double").alias("toxic")))
    scored = curve.setPredictionCol("score").transform(raw(vectors))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
