"""A quality classifier on learned subword vectors.

Every word, pair of neighbouring words and run of three or four bytes of a text
is hashed to a bucket with a learned vector. The mean of a text's vectors goes
through a softmax layer. Vectors and layer are trained together by stochastic
gradient descent in NumPy, on a bounded sample of labelled documents; scoring
runs on all documents, batch by batch, in the tasks.

A word that follows itself shares one bucket with all such pairs, so that
stuttering text is recognised whatever the word. Null and empty texts have no
features and get the share of good documents that the layer's bias has learned.
Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plainstats.llm.hashing import SubstringHashes, mixed, word_bounds

BUCKET_BITS = 17
DIMENSIONS = 16
#: Gradient steps, one document each; fewer documents are seen more often.
STEPS = 20_000
LEARNING_RATE = 2.0

#: Labelled documents that training sees, about; chosen by a hash of their id.
SAMPLE_ROWS = 4000

#: Scores from here on count as good.
THRESHOLD = 0.3

_REPEAT_BUCKET = 0
_SHIFT = np.uint64(64 - BUCKET_BITS)


def features(text: str, hashes: SubstringHashes) -> np.ndarray:
    """The buckets of a text's words, word pairs and byte runs, with repeats."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.int64)
    hashes.read(data)
    words = hashes.of(starts, ends)
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:]) >> _SHIFT
    pairs[words[:-1] == words[1:]] = _REPEAT_BUCKET
    wide = np.pad(data, (0, 3), constant_values=32).astype(np.uint64)
    three = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16)
    four = three | wide[3:] << np.uint64(24) | np.uint64(1 << 40)
    runs = np.concatenate([three, four]) * np.uint64(0x9E3779B97F4A7C15) >> _SHIFT
    return np.concatenate([words >> _SHIFT, pairs, runs]).astype(np.int64)


def train(texts: list[str], labels: list[int], seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn from texts with labels 0 and 1.

    Returns the log-odds of label 1 that each bucket contributes (its vector
    times the softmax layer), and those of the bias.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    hashes = SubstringHashes()
    examples = []
    for text, label in zip(texts, labels):
        buckets, counts = np.unique(features(text, hashes), return_counts=True)
        examples.append((buckets, (counts / max(1, counts.sum())).astype(np.float32), label))
    passes = -(-STEPS // len(examples))
    steps, done = passes * len(examples), 0
    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            buckets, weights, label = examples[k]
            rate = np.float32(LEARNING_RATE * (1 - done / steps))
            mean = weights @ vectors[buckets]
            scores = mean @ layer + bias
            odds = np.exp(scores - scores.max())
            error = odds / odds.sum()
            error[label] -= 1
            vectors[buckets] -= rate * weights[:, None] * (layer @ error)
            layer -= np.float32(0.1) * rate * np.outer(mean, error)
            bias -= np.float32(0.02) * rate * error
            done += 1
    direction = layer[:, 1] - layer[:, 0]
    return vectors @ direction, float(bias[1] - bias[0])


def probability(text: str, odds: np.ndarray, bias: float, hashes: SubstringHashes) -> float:
    """The softmax output for label 1: the mean vector times the layer is the mean of the products."""
    buckets = features(text, hashes)
    total = bias + (float(odds[buckets].mean()) if len(buckets) else 0.0)
    return float(1 / (1 + np.exp(-total)))


def sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(doc_id, text, quality)`` of about ``rows`` labelled documents, or of all if there are fewer.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are
    ignored.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().where("quality IN (0, 1)")
    parts = 1_000_000
    share = min(parts, parts * rows // max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def learned(examples: DataFrame) -> tuple[np.ndarray, float]:
    """The model of a bounded sample, trained in one task; without examples, one that always says 0.5."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=["doc_id", "text", "quality"])])
        if len(rows):
            rows = rows.sort_values("doc_id")
            odds, bias = train([text or "" for text in rows["text"]], rows["quality"].tolist())
            yield pd.DataFrame({"odds": [odds.astype(np.float32).tobytes()], "bias": [bias]})

    model = examples.repartition(1).mapInPandas(fit, "odds binary, bias double").collect()
    if not model:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return np.frombuffer(model[0]["odds"], np.float32), model[0]["bias"]


def quality_score(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Column:
    """The trained model as an expression on the column ``text``."""
    odds, bias = learned(sample(docs, labels, rows))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = SubstringHashes()
        for batch in batches:
            yield pd.Series([probability(text or "", odds, bias, hashes) for text in batch], dtype=float)

    return F.pandas_udf(score, "double")("text")


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by checksum, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scored(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``(doc_id, held_out, score, predicted)``."""
    score = quality_score(docs, labels.where(~held_out(F.col("doc_id"))), rows)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)
    )


def good_documents(
    docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None, rows: int = SAMPLE_ROWS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject.

    It learns from ``labelled_docs``, by default ``docs`` itself.
    """
    train_on = docs if labelled_docs is None else labelled_docs
    return docs.where(quality_score(train_on, labels.where(~held_out(F.col("doc_id"))), rows) >= threshold)
