"""Connected components of links between ids.

Few links are united in one task. More are contracted by Spark, in rounds of alternating stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task takes.
LINKS_PER_TASK = 1 << 20


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) for all links (a, b) of a task: nodes take the least label they meet, and
    then the label of that."""
    parts = [[batch.column(c).to_numpy() for c in ("a", "b")] for batch in batches]
    if not parts:
        return
    nodes, places = np.unique(np.concatenate([*(a for a, _ in parts), *(b for _, b in parts)]), return_inverse=True)
    a, b = places.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    inner = label != np.arange(len(nodes))
    yield pa.record_batch([pa.array(nodes[inner]), pa.array(nodes[label[inner]])], ["node", "component"])


def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b) but the smallest of each component.

    component is the smallest node reachable. Up to ``links_per_task`` different links go to one
    task. Beyond that, each round links all larger neighbours of a node to
    its smallest one, then all smaller ones; nodes with many links are aggregated before the
    shuffle and joined, never gathered. Rounds end when the links no longer change.
    """
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if pairs.count() <= links_per_task:
        return pairs.coalesce(1).mapInArrow(_united, "node bigint, component bigint").checkpoint()
    seen = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == seen or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, tasks = now, 1 + now[0] // links_per_task
        both = pairs.union(pairs.select("b", "a")).coalesce(tasks)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        both = smaller.union(least.select("a", F.col("least").alias("b")))
        pairs = both.coalesce(tasks).distinct().checkpoint()
