"""Quality of documents: a small byte-level convolutional network in numpy.

Bytes (and whether the text repeats itself there) are embedded; learned filters run over the whole
text. Their activations are averaged in overlapping chunks of 256 bytes, the highest chunk of each
filter is kept, and a logistic layer joins these maxima into one probability.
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

HOP = 128
STRIDE = 4
WIDTH = 8
FILTERS = 16
EMBEDDING = 6
LAGS = range(2, 33)
LEAST_STEPS = 600
EPOCHS = 4
BATCH = 32
RATE = 0.01
SAMPLE = 1500
THRESHOLD = 0.7
_STEPS = HOP // STRIDE
_PAD = 512


def codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, first hop of each row, filled filter places of each hop).

    A row takes whole hops, two at least. A symbol is the byte, plus 256 where the next eight
    bytes also stand 2 to 32 bytes before; 512 fills up.
    """
    sizes = np.diff(offsets)
    hops = np.maximum(-(-sizes // HOP), 1) + 1
    first = np.concatenate(([0], np.cumsum(hops)))
    out = np.full(first[-1] * HOP + WIDTH, _PAD, dtype=np.int16)
    out[np.arange(len(data)) + np.repeat(first[:-1] * HOP - offsets[:-1], sizes)] = data
    low = out.astype(np.uint8)
    low[out == _PAD] = 0
    runs = np.lib.stride_tricks.sliding_window_view(low, 8)
    eight = np.ascontiguousarray(runs[:, 0]).astype(np.uint64)
    for k in range(1, 8):
        eight |= runs[:, k].astype(np.uint64) << np.uint64(8 * k)
    again = np.zeros(len(eight), dtype=bool)
    for lag in LAGS:
        again[lag:] |= eight[lag:] == eight[:-lag]
    out[: len(again)][again & (out[: len(again)] != _PAD)] += 256
    left = np.repeat(sizes, hops) - (np.arange(first[-1]) - np.repeat(first[:-1], hops)) * HOP
    return out, first, np.clip(-(-left // STRIDE), 0, _STEPS)


def forward(model: dict[str, np.ndarray], symbols: np.ndarray, first: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest chunk mean of every filter, and the chunk it came from, row by row."""
    means = np.empty((len(filled), FILTERS), dtype=np.float32)
    for start in range(0, len(filled), 512):
        end = min(start + 512, len(filled))
        embedded = model["embedding"][symbols[start * HOP : end * HOP + WIDTH]]
        windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH, axis=0)[: (end - start) * HOP : STRIDE]
        active = np.maximum(windows.reshape(len(windows), -1) @ model["filters"] + model["offset"], 0)
        active *= (np.arange(_STEPS) < filled[start:end, None]).reshape(-1, 1)
        means[start:end] = active.reshape(end - start, _STEPS, FILTERS).sum(axis=1)
    counts = np.maximum(filled[:-1] + filled[1:], 1)[:, None]
    chunks = (means[:-1] + means[1:]) / counts
    best = np.empty((len(first) - 1, FILTERS), dtype=np.int64)
    for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
        best[row] = a + chunks[a : b - 1].argmax(axis=0)
    return chunks[best, np.arange(FILTERS)], best


def _backward(model, symbols, filled, best, back) -> dict[str, np.ndarray]:
    """Gradients through the chosen chunks only; ``back`` is the loss's slope at each maximum."""
    places = (best[..., None] * HOP + np.arange(2 * _STEPS) * STRIDE).transpose(1, 0, 2).reshape(FILTERS, -1)
    both = np.stack((filled[best], filled[best + 1]), axis=-1)
    used = (np.arange(_STEPS) < both[..., None]).reshape(*best.shape, -1)
    slope = (used * (back / np.maximum(both.sum(axis=-1), 1))[..., None]).transpose(1, 0, 2).reshape(FILTERS, -1)
    out = {"filters": np.zeros_like(model["filters"]), "offset": np.zeros_like(model["offset"]), "embedding": np.zeros_like(model["embedding"])}
    for f in range(FILTERS):
        seen = symbols[places[f][:, None] + np.arange(WIDTH)]
        inputs = model["embedding"][seen].transpose(0, 2, 1).reshape(len(seen), -1)
        step = (slope[f] * (inputs @ model["filters"][:, f] + model["offset"][f] > 0)).astype(np.float32)
        out["filters"][:, f] = step @ inputs
        out["offset"][f] = step.sum()
        weights = model["filters"][:, f].reshape(EMBEDDING, WIDTH)
        for k in range(WIDTH):
            out["embedding"] += np.bincount(seen[:, k], step, _PAD + 1)[:, None] * weights[:, k]
    return out


def train(texts: list[str], labels: list[int], share: float, seed: int = 11) -> dict[str, np.ndarray]:
    """Fit the network with Adam; the bias is corrected to ``share``, the rate of label 1 outside the sample."""
    random = np.random.default_rng(seed)
    model = {
        "embedding": random.normal(0, 0.5, (_PAD + 1, EMBEDDING)).astype(np.float32),
        "filters": random.normal(0, 0.2, (EMBEDDING * WIDTH, FILTERS)).astype(np.float32),
        "offset": np.zeros(FILTERS, np.float32),
        "weights": random.normal(0, 0.3, FILTERS).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    speed, spread, step = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}, 0
    truth = np.array(labels, dtype=np.float32)
    epochs = max(EPOCHS, -(-LEAST_STEPS * BATCH // max(1, len(texts)))) if len(set(labels)) == 2 else 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            raw = [texts[i].encode() for i in batch]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in raw])))
            symbols, first, filled = codes(np.frombuffer(b"".join(raw), np.uint8), offsets)
            highest, best = forward(model, symbols, first, filled)
            error = (1 / (1 + np.exp(-(highest @ model["weights"] + model["bias"]))) - truth[batch]) / len(batch)
            slopes = _backward(model, symbols, filled, best, error[:, None] * model["weights"])
            slopes |= {"weights": highest.T @ error, "bias": error.sum(keepdims=True)}
            step += 1
            for k, slope in slopes.items():
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                model[k] -= RATE * (speed[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
    ones = truth.mean() if len(truth) else 0
    if 0 < ones < 1:
        model["bias"] += np.float32(np.log(max(share, 1e-6) / max(1 - share, 1e-6)) - np.log(ones / (1 - ones)))
    return model


def scores(model: dict[str, np.ndarray], column: pa.Array) -> np.ndarray:
    """The probability of label 1 for every whole text."""
    out = []
    for _, data, offsets in slices(column):
        highest, _ = forward(model, *codes(data, offsets))
        out.append(1 / (1 + np.exp(-(highest @ model["weights"] + model["bias"]).astype(np.float64))))
    return np.concatenate(out) if out else np.zeros(0)


def with_quality(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``quality``, the score of the whole text; a null text counts as empty.

    A column of that name is replaced; all others pass through, whatever their names and values.
    """
    docs = docs.drop("quality")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(scores(shared.value, batch.column("text")), pa.float64())
            yield pa.record_batch([*batch.columns, found], [*batch.schema.names, "quality"])

    return docs.mapInArrow(score, docs.withColumn("quality", F.lit(0.0)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and the decision at 0.7; learned from three quarters of the labels."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    model = train(*training_sample(docs, labels, "quality", SAMPLE))
    scored = with_quality(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
