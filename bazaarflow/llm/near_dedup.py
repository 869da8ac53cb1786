"""Groups of near-duplicate documents, from banded HyperMinHash sketches and exact confirmation.

A document's set holds its distinct runs of five words. One hash a shingle chooses one of 160
buckets and a value; a bucket stores its least value as a count of leading zeros and ten mantissa
bits. Buckets that stay empty borrow from a filled one, chosen by hash. Four registers make a band:
two sets with 75% in common share one of the 40 bands but for about one pair in four million.

Documents with equal sets are handled once. A band value that many sets share is not expanded into
pairs: its members are first compared with single leaders, and only members that these comparisons
leave in different groups are then compared with each other, if they share one of their rarest
shingles.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaarflow.llm.components import components
from bazaarflow.llm.texts import mix, shingle_sets

REGISTERS = 160
BAND = 4
MANTISSA = 10
PERCENT = 75
#: Standard errors below the threshold at which an estimate rules a pair out.
MARGIN = 6
SKETCH = "doc_id bigint, n_shingles bigint, low bigint, high bigint, bands array<bigint>"


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit registers for every sorted, non-empty set of 64-bit hashes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    bucket = ((values >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    place = rows * REGISTERS + bucket
    first = np.flatnonzero(np.diff(place, prepend=-1))  # hashes are sorted: a bucket's first has its least upper bits
    rest = (values[first] >> np.uint64(32)) * np.uint64(REGISTERS) & np.uint64(0xFFFFFFFF)
    fraction, exponent = np.frexp((rest << np.uint64(20) | mix(values[first]) >> np.uint64(44)).astype(np.float64) + 1)
    code = (53 - exponent).clip(0, 63).astype(np.int64) << MANTISSA | ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64)
    out = np.full(len(sets) * REGISTERS, -1, dtype=np.int64)
    out[place[first]] = code
    empty, attempt = np.flatnonzero(out < 0), 0
    filled = out.copy()
    while len(empty):
        attempt += 1
        draw = mix((empty % REGISTERS).astype(np.uint64) << np.uint64(32) | np.uint64(attempt)) % np.uint64(REGISTERS)
        out[empty] = filled[empty // REGISTERS * REGISTERS + draw.astype(np.int64)]
        empty = empty[out[empty] < 0]
    return out.reshape(len(sets), REGISTERS).astype(np.uint16)


def similarity_estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two rows of registers, corrected for registers equal by chance.

    The least values of two unrelated sets agree in a register with probability
    ln(2) / 2**10 * n_a * n_b / (n_a + n_b)**2.
    """
    chance = np.log(2) / (1 << MANTISSA) * n_a * n_b / (n_a + n_b).astype(np.float64) ** 2
    return np.maximum(((a == b).mean(axis=1) - chance) / (1 - chance), 0)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, low, high, bands) of every row; low and high identify the set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            full = [s for s in sets if len(s)]
            bands = iter(registers(full).view(np.int64))
            columns = [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array([next(bands) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, [c.split()[0] for c in SKETCH.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(sketch, SKETCH)


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimated similarity doesn't rule them out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        a, b = (np.stack(batch.column(c).to_numpy(zero_copy_only=False)).astype(np.int64).view(np.uint16) for c in ("bands_a", "bands_b"))
        spread = np.sqrt(0.25 / np.minimum(np.minimum(n_a, n_b), REGISTERS))
        keep = similarity_estimate(a, b, n_a, n_b) + MARGIN * spread >= PERCENT / 100
        yield batch.filter(pa.array(keep)).select(["a", "b"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets have at least 75% in common."""
    for batch in batches:
        keep = []
        for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared) > 0)
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each document, cut to 32 bits."""
    for batch in batches:
        for node, found in zip(batch.column("node").to_pylist(), shingle_sets(batch.column("text"))):
            short = np.unique((found >> np.uint64(32)).astype(np.uint32)).view(np.int32)
            yield pa.record_batch([pa.array(np.full(len(short), node)), pa.array(short)], ["node", "shingle"])


def _within_reach(a: str, b: str) -> Column:
    """Whether two sets can have 75% in common, given how many shingles each may share at all."""
    most = F.least(f"may_share_{a}", f"may_share_{b}")
    return 100 * most >= PERCENT * (F.col(f"n_{a}") + F.col(f"n_{b}") - most)


def _rare_in_common(words: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, n, group) in different groups that may have 75% in common.

    Each node's shingles are put in order, the rarest first. Two sets with 75% in common share one
    of the first quarter of each (and one more), and after the first that they share, enough must
    follow in both. ``words``: (node, shingle) of the nodes.
    """
    counts = words.groupBy("shingle").agg(F.count("*").alias("rows"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("rows", "shingle"))
    rare = words.join(counts, "shingle").withColumn("place", place).filter("rows > 1").join(nodes, "node")
    rare = rare.filter(100 * (F.col("place") - 1) <= (100 - PERCENT) * F.col("n")).withColumn("after", F.col("n") - F.col("place") + 1).checkpoint()
    split = rare.groupBy("shingle").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g < h").select("shingle")
    rare = rare.join(split, "shingle", "left_semi")
    a, b = (rare.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "group", "after")]) for side in "ab")
    enough = (100 + PERCENT) * F.least("after_a", "after_b") >= PERCENT * (F.col("n_a") + F.col("n_b"))
    met = a.join(b, "shingle").filter((F.col("node_a") > F.col("node_b")) & (F.col("group_a") != F.col("group_b")) & enough)
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets have at least 75% in common; component_id is the
    smallest doc_id reachable over links, and a document is kept if that is its own. Documents
    without words are linked with nothing. Rows without doc_id are linked with nothing, have no
    component and are kept. Rows that share a doc_id are one document.
    """
    sketched = sketches(docs).checkpoint()
    linked = sketched.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    sets = linked.groupBy("low", "high").agg(F.min("doc_id").alias("first_id"))
    slim = linked.select("doc_id", "low", "high").join(sets, ["low", "high"]).select("doc_id", "first_id").distinct().checkpoint()
    again = slim.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    same_id = slim.join(again.select("doc_id", "a"), "doc_id").select("a", F.col("first_id").alias("b"))

    nodes = linked.join(slim.filter("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    entries = nodes.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "value"))
    entries = entries.select("node", F.xxhash64("band", "value").alias("key"))
    crowded = entries.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    crowded = entries.join(crowded.select("key", F.col("least").alias("leader")), "key").distinct().checkpoint()
    texts = (
        docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
        .join(crowded.select("node").distinct(), "node", "left_semi")
        .persist(StorageLevel.DISK_ONLY)
    )
    side = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "bands")

    def links(pairs: DataFrame) -> DataFrame:
        """Those of the distinct pairs (a, b) that are similar."""
        both = pairs.join(side.toDF("a", "n_a", "bands_a"), "a").join(side.toDF("b", "n_b", "bands_b"), "b")
        near = both.filter(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")).mapInArrow(_possible, "a bigint, b bigint")
        read = near.distinct().join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return read.mapInArrow(_similar, "a bigint, b bigint").distinct()

    def grouped(known: DataFrame, rows: DataFrame) -> DataFrame:
        """``rows`` with the group that their node is in so far."""
        return rows.join(known, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")

    ordered = [F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")]
    first = crowded.groupBy("node").agg(F.min("leader").alias("leader")).filter("node != leader").select(*ordered)
    known = components(same_id.union(links(first)))

    def parted(rows: DataFrame) -> DataFrame:
        """Band values whose members are in different groups, with the member as leader that shares
        the largest part of its shingles with others."""
        leader = F.max(F.struct(*[c for c in ("share", "node", "n", "may_share", "group") if c in rows.columns])).alias("leader")
        return rows.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h"), leader).filter("g < h").select("key", "leader")

    def result() -> DataFrame:
        of_set = sets.withColumnRenamed("first_id", "node").join(known, "node", "left")
        of_set = of_set.select("low", "high", F.coalesce("component", "node").alias("component_id"))
        joined = sketched.select("doc_id", "n_shingles", "low", "high").join(of_set, ["low", "high"], "left")
        alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
        component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
        return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

    rows = grouped(known, crowded.select("key", "node"))
    left = rows.join(parted(rows).select("key"), "key", "left_semi").select("node").distinct().checkpoint()
    if left.isEmpty():
        texts.unpersist()
        return result()
    words = texts.join(left, "node", "left_semi").mapInArrow(_exploded, "node bigint, shingle int")
    shared = words.groupBy("shingle").agg(F.count("*").alias("rows")).filter("rows > 1").select("shingle")
    reach = words.join(shared, "shingle").groupBy("node").agg(F.count("*").alias("may_share"))
    # 32-bit cuts of different shingles of one document may fall together: at most n is lost, so add it back
    lost = words.groupBy("node").agg(F.count("*").alias("cut"))
    reach = reach.join(lost, "node").join(side.select("node", "n"), "node")
    reach = reach.select("node", "n", (F.col("may_share") + F.col("n") - F.col("cut")).alias("may_share"))
    reach = reach.filter(100 * F.col("may_share") >= PERCENT * F.col("n")).withColumn("share", F.col("may_share") / F.col("n"))
    crowded = crowded.select("key", "node").join(reach, "node").checkpoint()
    rows = grouped(known, crowded)
    columns = ("share", "node", "n", "may_share", "group")
    here, other = (df.select("key", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for df, side in ((rows, "a"), (parted(rows).select("key", "leader.*"), "b")))
    met = here.join(other, "key").filter((F.col("group_a") != F.col("group_b")) & _within_reach("a", "b"))
    met = met.groupBy("node_a").agg(F.max(F.struct("share_b", "node_b"))["node_b"].alias("node_b"))
    found = links(met.select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")).distinct()).checkpoint()
    if not found.isEmpty():
        known = components(known.toDF("a", "b").union(found))

    rows = grouped(known, crowded)
    left = rows.join(parted(rows).select("key"), "key", "left_semi").select("node", "n", "group").distinct().checkpoint()
    if left.isEmpty():
        texts.unpersist()
        return result()
    words = texts.join(left, "node", "left_semi").mapInArrow(_exploded, "node bigint, shingle int")
    found = links(_rare_in_common(words, left)).checkpoint()
    if not found.isEmpty():
        known = components(known.toDF("a", "b").union(found))
    texts.unpersist()
    return result()


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they are.

    Which one stays is chosen by a hash of doc_id and text, so rows that share a doc_id, or have none,
    are judged by their texts alone. Of rows with equal doc_id and text one stays.
    """
    code = F.xxhash64("doc_id", F.col("text").cast("string"))
    name = "_code_" + "_".join(docs.columns)  # longer than any column's name
    found = near_duplicates(docs.select(code.alias("doc_id"), "text"))
    counts = found.groupBy(F.col("doc_id").alias(name)).agg(F.count("*").alias("rows"), F.first("kept").alias("kept")).filter("rows > 1 or not kept")
    counts = counts.checkpoint()
    coded = docs.withColumn(name, code)
    left = coded.join(counts.select(name), name, "left_anti")
    repeated = counts.filter("kept").select(name)
    if not repeated.isEmpty():
        left = left.unionByName(coded.join(repeated, name, "left_semi").dropDuplicates([name]))
    return left.select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
