"""MinHash fingerprints of documents, their likeness, and near pairs through signature bands.

A document's shingles are runs of five words. For each of 128 universal hash functions
``a * x + b`` the fingerprint keeps the least value over all shingles; the share of equal places
of two fingerprints estimates the Jaccard similarity of the shingle sets. Places keep 16 bits.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.ordering import range_bounds, range_number, shuffle_partitions
from bazaarflow.llm.texts import mix, shingle_sets, shingles, slices

PLACES = 128
BAND_PLACES = 4
MIN_SIMILARITY = 0.75
_CHUNK = 1 << 15
_A = mix(np.arange(1001, 1001 + PLACES, dtype=np.uint64)) | np.uint64(1)
_B = mix(np.arange(5001, 5001 + PLACES, dtype=np.uint64))
_NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOWEST = -(1 << 63)


def signatures(column: pa.Array) -> np.ndarray:
    """The fingerprints of a text column as a matrix of 16-bit places; no words give all ones."""
    out = np.full((len(column), PLACES), 0xFFFF, dtype=np.uint16)
    for row, data, offsets in slices(column):
        values, at = shingles(data, offsets)
        least = np.full((len(at) - 1, PLACES), _NOTHING)
        for start in range(0, len(values), _CHUNK):
            part = values[start : start + _CHUNK]
            first = int(np.searchsorted(at, start, "right")) - 1
            last = int(np.searchsorted(at, start + len(part), "left"))
            rows = np.arange(first, last)
            rows = rows[at[rows + 1] > at[rows]]
            cuts = np.maximum(at[rows] - start, 0)
            for k in range(PLACES):
                found = np.minimum.reduceat(part * _A[k] + _B[k], cuts)
                least[rows, k] = np.minimum(least[rows, k], found)
        # the more shingles, the smaller their least values: only mixed bits tell long texts apart
        out[row : row + len(least)] = np.where(least == _NOTHING, _NOTHING, mix(least)) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal places, row by row."""
    return (a == b).mean(axis=1)


def _as_text(signature: np.ndarray) -> list[str]:
    return [base64.b64encode(row.tobytes()).decode() for row in signature.astype("<u2")]


def fingerprint(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as binary) of every row of ``docs``; a null text counts as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for row in signatures(batch.column("text")).astype("<u2")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        of, "doc_id bigint, fingerprint binary"
    )


def near_pairs(queries: DataFrame, docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(query_id, doc_id, similarity): each query document's near documents in ``docs``.

    Bands of four places are joined, with one document for each fingerprint, so that copies don't
    multiply in every band; a pair that shares a band is confirmed by the exact Jaccard similarity
    of both full shingle sets. A row never pairs with its own doc_id. Rows without
    words or without doc_id are near nothing.
    """
    empty = b"\xff" * (2 * PLACES)

    keys = F.array(*[F.substring("fingerprint", 1 + i, 2 * BAND_PLACES) for i in range(0, 2 * PLACES, 2 * BAND_PLACES)])

    def bands(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The bands of one document for each fingerprint, and which documents it stands for."""
        found = fingerprint(df).filter((F.col("fingerprint") != F.lit(empty)) & F.col("doc_id").isNotNull())
        first = found.groupBy("fingerprint").agg(F.min("doc_id").alias(f"first_{name}"))
        members = found.join(first, "fingerprint").select(F.col("doc_id").alias(name), f"first_{name}").distinct()
        return first.select(f"first_{name}", F.posexplode(keys).alias("band", "value")), members

    (query_bands, query_members), (doc_bands, doc_members) = bands(queries, "query_id"), bands(docs, "doc_id")
    met = query_bands.join(doc_bands, ["band", "value"]).select("first_query_id", "first_doc_id").distinct()
    pairs = met.join(query_members, "first_query_id").join(doc_members, "first_doc_id")
    pairs = pairs.filter("query_id != doc_id").select("query_id", "doc_id").distinct()
    left = queries.select(F.col("doc_id").alias("query_id"), F.col("text").alias("query_text"))
    both = pairs.join(left, "query_id").join(docs.select("doc_id", "text"), "doc_id")

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(shingle_sets(batch.column("query_text")), shingle_sets(batch.column("text"))):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                found.append(shared / max(1, len(a) + len(b) - shared))
            yield pa.record_batch(
                [batch.column("query_id"), batch.column("doc_id"), pa.array(found, pa.float64())],
                ["query_id", "doc_id", "similarity"],
            )

    checked = both.select("query_id", "doc_id", "query_text", "text").mapInArrow(
        confirmed, "query_id bigint, doc_id bigint, similarity double"
    )
    return checked.filter(F.col("similarity") >= min_similarity)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How far a fingerprint survives an edit: each document against its text with the second
    half replaced, and against the next document.

    Documents follow each other by descending doc_id (the first follows the last; rows without
    doc_id come last, rows with one doc_id in the order of a hash of their text). The last
    floor(n_chars / 2) code points are replaced by as many from the start of the next document.
    Each task takes one range of the order; the first document of a range also goes to the range
    before it, so that every document meets its successor without a global sort in one task.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LOWEST))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), key.alias("key")
    )
    bounds = range_bounds(rows, "key", shuffle_partitions(docs))
    tops = {r["part"]: r["top"] for r in rows.groupBy(range_number(F.col("key"), bounds).alias("part")).agg(F.max("key").alias("top")).collect()}
    if not tops:
        return docs.sparkSession.createDataFrame([], _EDITED)
    order = sorted(tops, reverse=True)
    before = {tops[part]: order[i - 1] for i, part in enumerate(order)}

    @F.pandas_udf("int")
    def also_in(keys):
        return keys.map(before).fillna(-1).astype("int32")

    places = F.when(F.col("also") >= 0, F.array(F.struct("part", F.lit(0).alias("guest")), F.struct(F.col("also").alias("part"), F.lit(1).alias("guest"))))
    dealt = (
        rows.withColumn("part", range_number(F.col("key"), bounds))
        .withColumn("also", also_in("key"))
        .select("doc_id", "text", "key", F.explode(places.otherwise(F.array(F.struct("part", F.lit(0).alias("guest"))))).alias("place"))
        .select("doc_id", "text", "key", "place.part", "place.guest")
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("part", "guest", F.desc("key"), F.xxhash64("text"), "text")
    )
    return dealt.select("doc_id", "text", "guest").mapInArrow(_compare, _EDITED)


_EDITED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a range in order, then its guest: the successor of the last row."""
    held: list[tuple[int | None, str]] = []
    size = 0
    for batch in batches:
        for doc_id, text, guest in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if guest and not held:
                continue  # more rows with the guest's doc_id
            held.append((doc_id, text))
            size += len(text)
            if guest or size > (8 << 20) and len(held) > 1:
                yield _compared(held)
                held = [] if guest else held[-1:]
                size = sum(len(text) for _, text in held)


def _compared(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    ids, texts = zip(*rows)
    halves = [len(text) // 2 for text in texts]
    edited = [text[: len(text) - half] + after[:half] for text, half, after in zip(texts, halves, texts[1:])]
    own, new = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
    count = len(edited)
    columns = [
        pa.array(ids[:count], pa.int64()),
        pa.array([len(text) for text in texts[:count]], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
        pa.array(_as_text(own[:count])),
        pa.array(_as_text(new)),
        pa.array(likeness(own[:count], new)),
        pa.array(likeness(own[:count], own[1:])),
    ]
    return pa.record_batch(columns, [part.split()[0] for part in _EDITED.split(", ")])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return edited_fingerprints(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
