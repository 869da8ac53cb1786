"""Mixing sources to target weights, measured in words.

Each row gets a hash-random key. Within a source, rows are ordered by that key; running sums of
their word counts show where the source's budget ends. That place is stored as one cut per source,
so the rows themselves need no shuffle: a row before the cut is in, the row at the cut is in up to
the exact budget. A budget beyond the source's size repeats the whole source first.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
RUN_BITS = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def random_key(seed: int = 0) -> Column:
    """The hash-random key of a document; only rows equal in doc_id and text share one."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def cycling_weights(sources: DataFrame) -> DataFrame:
    """``sources`` with the weights 1, 2, 3, 1, ... by code point order of the names, null last.

    One row a source is ordered, not the documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (F.pmod(place - 1, F.lit(3)) + 1).cast("double"))


def with_targets(sources: DataFrame) -> DataFrame:
    """(source, source_size, weight) with ``target``: all words shared out by weight.

    No target exceeds three times its source's size; what is left over is shared out again by
    weight among the others, until none is above. Only the current share goes through the driver.
    """
    limit = F.col("source_size") * MAX_EPOCHS
    share = 0.0
    while True:
        full = F.col("weight") * share > limit
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, limit).otherwise(0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        raised = (row["all"] - row["fixed"]) / row["weights"] if row["weights"] else share
        if raised <= share:
            break
        share = raised
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share))


def mixing_cuts(sized: DataFrame, weights=cycling_weights) -> DataFrame:
    """One row a source: source_size, weight, target, epochs, cut (a random key) and cut_words.

    ``sized`` has source, size and key for every document. A source's keys fall into 1024 runs of
    the key range; sums over runs find the run in which the budget ends, and running sums inside
    that run alone find the cut. Rows that share the cut's key share the words left there.
    """
    runs = sized.groupBy("source", F.shiftright("key", 64 - RUN_BITS).alias("run")).agg(F.sum("size").alias("size")).checkpoint()
    sources = weights(runs.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    targets = with_targets(sources).withColumn("epochs", whole)
    targets = targets.withColumn("left", budget - F.col("epochs") * F.col("source_size")).checkpoint()

    def holding(rows: DataFrame, order: str) -> DataFrame:
        """Of each source, the row during which the words left run out; ``left``: what remains for it."""
        before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("left", F.col("left") - F.coalesce(F.sum("size").over(before), F.lit(0)))
        return rows.filter((F.col("left") > 0) & (F.col("left") <= F.col("size")))

    def of_source(rows: DataFrame, known: DataFrame) -> DataFrame:
        known = known.withColumnRenamed("source", "_source")
        return rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    run = holding(of_source(runs, targets.select("source", "left")), "run").select("source", F.col("run").alias("cut_run"), "left")
    inside = of_source(sized, run).filter(F.shiftright("key", 64 - RUN_BITS) == F.col("cut_run"))
    keys = inside.groupBy("source", "key").agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.first("left").alias("left"))
    cut = holding(keys, "key").select(F.col("source").alias("_source"), F.col("key").alias("cut"), F.floor(F.col("left") / F.col("rows")).alias("cut_words"))
    found = targets.drop("left").join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return found.checkpoint()


def words_taken(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` (source, size, key and any more) with the columns of their source's cut and ``taken``.

    taken counts repeats: size times the whole epochs, plus what the last, partial epoch takes.
    """
    known = cuts.withColumnRenamed("source", "_source")
    last = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.least("size", "cut_words")).otherwise(0)
    joined = rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("last", last.cast("bigint")).withColumn("taken", F.col("size") * F.col("epochs") + F.col("last"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its given number of words, white space between them as it is."""
    pieces = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with every document as often as the mix takes it.

    The document at a source's cut comes last with its first words only. Documents without words
    carry no weight and stay once. A null source is a source of its own; an empty table stays
    empty. Other columns, whatever their names, stay as they are.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"), random_key(seed).alias("key"))
    cuts = mixing_cuts(sized).select("source", "epochs", "cut", "cut_words")
    nested = docs.select(
        F.struct(*docs.columns).alias("doc"), "source", "text", word_count(F.col("text")).alias("size"), random_key(seed).alias("key")
    )
    taken = words_taken(nested, cuts)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("epochs") + F.when(F.col("last") > 0, 1).otherwise(0)).cast("int")
    partial = (F.col("copy") > F.col("epochs")) & (F.col("last") < F.col("size"))
    text = F.when(partial, first_words(F.col("text"), F.col("last"))).otherwise(F.col("text"))
    every = taken.filter(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    return every.withColumn("text", text).select(
        *[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    sized = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "source", word_count(F.col("text")).alias("size"), random_key().alias("key")
    ).checkpoint()
    taken = words_taken(sized, mixing_cuts(sized.drop("doc_id")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "weight", "epochs")
