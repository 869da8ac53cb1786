"""Token ids in compact binary blocks, written and read by Spark.

A file is Parquet with one row a block of documents. Inside a block, ids are replaced by their rank
by falling frequency there (``ranks`` lists the ids in that order), so most need one byte. Ranks are
stored in one to four bytes each (``data``); two bits a rank say how many (``control``, four ranks
a byte, lowest bits first). A reader looks the control bytes up in a table of sizes and gathers all
ranks of a block at once.

Other columns: part and place order the blocks; before: ids in the part's earlier blocks; doc_ids
and sizes: the documents in order and their numbers of ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.ordering import range_bounds, range_number, shuffle_partitions
from bazaarflow.llm.tokens import encoder, text_runs
from bazaarflow.session import scratch_path

END_ID = 2
BLOCK_SCHEMA = (
    "part int, place int, before bigint, doc_ids array<bigint>, sizes array<bigint>, ranks binary, control binary, data binary"
)
_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("place", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("ranks", pa.binary()),
        ("control", pa.binary()),
        ("data", pa.binary()),
    ]
)
#: Of each control byte, the sizes in bytes of its four ranks.
SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, control, data) of unsigned 32-bit ids."""
    if not len(ids):
        return b"", b"", b""
    counts = np.bincount(ids) if ids.max() < 1 << 24 else None
    if counts is not None:
        known = np.flatnonzero(counts)
        order = known[np.argsort(-counts[known], kind="stable")]
        rank_of = np.zeros(len(counts), dtype=np.uint32)
        rank_of[order] = np.arange(len(order))
        ranks = rank_of[ids]
    else:
        known, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")
        order, rank_of = known[by_count], np.empty(len(known), dtype=np.uint32)
        rank_of[by_count] = np.arange(len(known))
        ranks = rank_of[inverse]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    fours[: len(more)] = more
    control = (fours.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    quads = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return order.astype("<u4").tobytes(), control.tobytes(), quads[np.arange(4) <= more[:, None]].tobytes()


def unpack(ranks: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``pack`` was given; ``count``: how many."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(sizes, dtype=np.int64)
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    at = ends - sizes
    found = raw[at].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=1))):
        found |= raw[at + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranks, "<u4")[found & _MASKS[sizes]]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending doc_id order.

    A null text counts as empty; rows without doc_id come first, rows with one doc_id in the order
    of a hash of their text. Each task writes one range of the order.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("key"),
    )
    bounds = range_bounds(rows, "key", shuffle_partitions(docs))
    dealt = (
        rows.withColumn("part", range_number(F.col("key"), bounds))
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("key", F.xxhash64("text"), "text")
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        place = before = 0
        for batch in batches:
            part, doc_ids, texts = (batch.column(i).to_pylist() for i in range(3))
            row = 0
            for run in text_runs(texts):
                ids, sizes = encode.encode(run, end_id)
                values = [part[0], place, before, doc_ids[row : row + len(run)], sizes, *pack(ids)]
                yield pa.record_batch([pa.array([v], kind) for v, kind in zip(values, _ARROW.types)], schema=_ARROW)
                place, before, row = place + 1, before + len(ids), row + len(run)

    dealt.select("part", "doc_id", "text").mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files; start: the ids of all documents before it."""
    return _documents(spark, path, "ids array<bigint>", lambda ids, at: pa.array([ids[a:b] for a, b in zip(at[:-1], at[1:])], pa.list_(pa.int64())))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files; the checksum is of its
    ids as little-endian unsigned 32-bit integers."""

    def digest(ids: np.ndarray, at: np.ndarray) -> pa.Array:
        sums = pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:])], pa.int64())
        return pa.StructArray.from_arrays([pa.array(np.diff(at)), sums], ["n_tokens", "ids_crc32"])

    found = _documents(spark, path, "found struct<n_tokens: bigint, ids_crc32: bigint>", digest)
    return found.select("doc_id", "start", "found.n_tokens", "found.ids_crc32")


def _documents(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    totals = {r["part"]: r["n"] for r in sizes.groupBy("part").agg(F.sum("n").alias("n")).collect()}  # one row a part
    first, start = {}, 0
    for part in sorted(totals):
        first[part], start = start, start + totals[part]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, doc_ids, sizes, *packed = (c[i].as_py() for c in batch.columns)
                at = np.concatenate(([0], np.cumsum(np.array(sizes, dtype=np.int64))))
                ids = unpack(*packed, int(at[-1]))
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(at[:-1] + first[part] + before), make(ids, at)],
                    ["doc_id", "start", column.split()[0]],
                )

    return blocks.drop("place").mapInArrow(read, f"doc_id bigint, start bigint, {column}")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files below the shared checkpoint folder and read them back as
    digests; the vocabulary is found in TOKENIZER_DIR by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "token-files")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    write_token_files(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    return token_digests(spark, path)
