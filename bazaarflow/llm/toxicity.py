"""Toxicity of documents: averaged subword embeddings under a linear softmax.

Every word is the bag of its byte n-grams, word ends included, so a misspelt insult shares most
of its vectors with the insult. Vectors and softmax are trained jointly. As both are linear, the
trained model folds into one number a bucket, and scoring is a table lookup over the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.labelled import held_out, training_sample
from bazaarflow.llm.texts import slices

GRAMS = (4, 7)
BUCKET_BITS = 18
DIMENSIONS = 4
EPOCHS = 6
LEAST_STEPS = 1500
BATCH = 16
RATE = 3.0
THRESHOLD = 0.3
_BREAK = 32

#: Letters, digits and bytes above 127 make words; A-Z count as a-z.
_PLAIN = np.full(256, _BREAK, dtype=np.uint8)
_PLAIN[48:58], _PLAIN[97:123], _PLAIN[65:91] = np.arange(48, 58), np.arange(97, 123), np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the buckets of the n-grams inside words, and the rows' offsets in them.

    The bytes around a word count as its ends. Every row stands between two breaks.
    """
    rows = len(offsets) - 1
    padded = np.full(len(data) + rows + 1, _BREAK, dtype=np.uint8)
    shift = np.repeat(np.arange(1, rows + 1), np.diff(offsets))
    padded[np.arange(len(data)) + shift] = _PLAIN[data]
    starts = offsets[:-1] + np.arange(rows)
    gaps = np.concatenate(([0], np.cumsum(padded == _BREAK, dtype=np.int32)))
    for n in GRAMS:
        last = len(padded) - n + 1
        if last <= 0:
            yield np.zeros(0, np.int64), np.zeros(rows + 1, np.int64)
            continue
        whole = gaps[n - 1 : n - 1 + last] - gaps[1 : last + 1] == 0  # no break but at the ends
        at = np.flatnonzero(whole)
        code = np.full(len(at), n, dtype=np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) ^ padded[at + k]
        code = code * np.uint32(0x9E3779B1)
        yield code >> np.uint32(32 - BUCKET_BITS), np.searchsorted(at, np.append(starts, len(padded)))


def train(texts: list[str], labels: list[int], share: float, seed: int = 7) -> np.ndarray:
    """One number a bucket, then the bias: the log-odds of label 1 per unit of a text's mean bag.

    ``share`` is the rate of label 1 outside the sample; the bias is corrected to it.
    """
    docs = []
    for _, data, offsets in slices(pa.array(texts, pa.large_string())):
        sizes = list(buckets(data, offsets))
        for i in range(len(offsets) - 1):
            bag = np.concatenate([found[at[i] : at[i + 1]] for found, at in sizes])
            ids, counts = np.unique(bag, return_counts=True)
            docs.append((ids, (counts / max(1, len(bag))).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    seen = np.full(1 << BUCKET_BITS, 1e-6, dtype=np.float32)
    bias, truth = np.zeros(2, np.float32), np.eye(2, dtype=np.float32)[labels] if labels else np.zeros((0, 2), np.float32)
    epochs = max(EPOCHS, -(-LEAST_STEPS * BATCH // max(1, len(docs)))) if len(set(labels)) == 2 else 0
    for _ in range(epochs):
        order = random.permutation(len(docs))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            hidden = np.stack([docs[i][1] @ vectors[docs[i][0]] for i in batch])
            logits = hidden @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True) - truth[batch]
            back = error @ softmax.T
            softmax -= 0.5 * hidden.T @ error / len(batch)
            bias -= 0.05 * error.mean(axis=0)
            for i, step in zip(batch, back):
                ids, weight = docs[i]
                seen[ids] += weight**2 * float(step @ step)
                vectors[ids] -= RATE * (weight / np.sqrt(seen[ids]))[:, None] * step
    folded = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    ones = sum(labels) / max(1, len(labels))
    shift = np.log(max(share, 1e-6) / max(1 - share, 1e-6)) - (np.log(ones / (1 - ones)) if 0 < ones < 1 else 0)
    return np.append(folded, np.float32(bias[1] - bias[0] + shift))


def scores(model: np.ndarray, column: pa.Array) -> np.ndarray:
    """The probability of label 1 for every text; an empty one gets what the bias alone says."""
    out = []
    for _, data, offsets in slices(column):
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for found, at in buckets(data, offsets):
            sums = np.concatenate(([0.0], np.cumsum(model[found], dtype=np.float64)))
            total += sums[at[1:]] - sums[at[:-1]]
            count += np.diff(at)
        out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + model[-1]))))
    return np.concatenate(out) if out else np.zeros(0)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    return train(*training_sample(docs, labels, "toxic"))


def with_toxicity(docs: DataFrame, model: np.ndarray, name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of the whole text as column ``name``; a null text counts as empty.

    A column of that name is replaced; all others pass through, whatever their names and values.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(scores(shared.value, batch.column("text")), pa.float64())
            yield pa.record_batch([*batch.columns, found], [*batch.schema.names, name])

    schema = docs.withColumn(name, F.lit(0.0)).schema
    return docs.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision at 0.3; learned from three quarters of the labels."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    scored = with_toxicity(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), toxicity_model(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
