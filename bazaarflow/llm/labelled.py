"""Bounded training samples from labelled documents, and the split that holds rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A model learns from at most so many rows of each class, and from no text above so many bytes.
SAMPLE_PER_CLASS = 2500
SAMPLE_TEXT_BYTES = 1 << 16


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    digits = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.pmod(F.crc32(digits.cast("binary")), F.lit(4)) == 2


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS
) -> tuple[list[str], list[int], float]:
    """(texts, labels, share of label 1 among all rows that may be learned from).

    Of each class, the rows with the lowest hash of their doc_id are taken, so the sample is the
    same in every run. The ids, at most ``2 * per_class``, are broadcast to fetch the texts.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"))).distinct()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = (
        texts.filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
        .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
        .select("doc_id", "text", "label")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["label"]))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return [r["text"] for r in rows], [r["label"] for r in rows], share
