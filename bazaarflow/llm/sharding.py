"""Stable assignment of rows to shards by jump consistent hashing.

The key and the number of shards alone decide a row's shard; no table of the ring is kept. When
shards are appended, a row either stays or moves into a new shard. All work is column expressions,
so it runs in generated JVM code.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 24
RUNS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a key.

    From shard b a key jumps to floor((b + 1) / u), where u in (0, 1] is drawn from the hash of
    (key, b); its shard is the last place before the jump that leaves the range. At most
    ``shards`` jumps stay inside. Null is a key like any other.
    """

    def jump(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        return F.floor((at + 1) / draw).cast("bigint")

    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))

    def step(seen: Column, _: Column) -> Column:
        moved = F.struct(seen["next"].alias("at"), jump(seen["next"]).alias("next"))
        return F.when(seen["next"] < shards, moved).otherwise(seen)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), state, step, lambda seen: seen["at"].cast("int"))


def shard_rows(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, apart: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Slots follow runs of rows: the hash of the key and of the columns in ``apart`` (which tell
    rows with one key apart) puts each row into one of 1024 runs of its shard. Counts of the runs
    give their first slots, so no task numbers a whole shard. Rows equal in all these columns
    share a run and take its slots in any order. Columns named shard or slot are replaced.
    """
    order = [key, *apart]
    kept = rows.drop("shard", "slot")
    run, count, first = (f"_{part}_" + "_".join(kept.columns) for part in ("run", "rows", "first"))  # longer than any column's name
    dealt = kept.withColumn("shard", jump_shard(F.col(key), shards)).withColumn(
        run, F.pmod(F.xxhash64(*order, F.lit("run")), F.lit(RUNS)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy("shard", run).agg(F.count("*").alias(count))
    runs = runs.select("shard", run, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(first))
    inside = Window.partitionBy("shard", run).orderBy(*order)
    numbered = dealt.join(runs, ["shard", run]).withColumn("slot", F.col(first) + F.row_number().over(inside) - 1)
    return numbered.select(*kept.columns, "shard", "slot")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have a shard as Parquet, one folder a shard; large shards get several files."""
    rows.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 24, its slot there, and its shard if there were one more.

    The size is the text's UTF-8 bytes plus 8; a null text has none and the checksum of nothing.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shard_rows(slim, apart=("text_crc32", "size"))
    grown = jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown)
