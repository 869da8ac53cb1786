"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaarflow.llm.tokens import encoder, text_runs

SPAN = 1024


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(n_tokens) of every row of ``docs``; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            for texts in text_runs(batch.column(0).fill_null("").to_pylist()):
                yield pa.record_batch([pa.array(encode.lengths(texts).astype(np.int64))], ["n_tokens"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, with sums over all documents at least that long.

    n_tokens, documents, tokens (of documents of that length); documents_from, tokens_from (of
    this length or longer); share_below (of documents that are shorter: a quantile's length is the
    largest one whose share_below is no more than it); truncated_tokens: what is left of the corpus
    if every document is cut at this length. For a limit L between two lengths, take the next
    longer length's row: total - tokens_from + L * documents_from. Sums run inside spans of 1024
    lengths and over the spans, so no task holds the whole histogram.
    """
    counted = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    counted = counted.withColumns({"tokens": F.col("n_tokens") * F.col("documents"), "span": F.floor(F.col("n_tokens") / SPAN)}).checkpoint()
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = counted.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    spans = spans.select("span", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_after") for c in "dt"])
    totals = counted.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens")).first()
    inside = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    found = counted.join(spans, "span").select(
        "n_tokens",
        "documents",
        "tokens",
        (F.col("d_after") + F.sum("documents").over(inside)).alias("documents_from"),
        (F.col("t_after") + F.sum("tokens").over(inside)).alias("tokens_from"),
    )
    return found.withColumns(
        {
            "share_below": 1 - F.col("documents_from") / F.lit(totals["all_documents"] or 1),
            "truncated_tokens": F.lit(totals["all_tokens"] or 0) - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from"),
        }
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token length histogram of all documents; the vocabulary is found in TOKENIZER_DIR by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return length_histogram(token_lengths(docs, os.path.join(folder, "byte_bpe_50k.json")))
