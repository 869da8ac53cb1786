"""Products that share sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.session import materialize

#: Products of a session that one task pairs with as many others.
BLOCK = 1000


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(first, second, together): in how many sessions two products meet, for ``first`` < ``second``.

    ``baskets`` holds distinct (session_id, product_id). A session's products are dealt into blocks by
    hash and blocks are joined two by two, so a session with very many products is spread over many
    tasks; a usual session is one block. Pairs are counted before they are shuffled.
    """
    sizes = baskets.groupBy("session_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = baskets.join(sizes, "session_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = dealt.select("session_id", F.col("product_id").alias("first"), F.col("own").alias("row"), others.alias("column"))
    columns = dealt.select("session_id", F.col("product_id").alias("second"), others.alias("row"), F.col("own").alias("column"))
    met = rows.join(columns, ["session_id", "row", "column"]).filter("first < second")
    return met.groupBy("first", "second").agg(F.count("*").alias("together"))


def companions(normal: DataFrame, top: int = 10, min_sessions: int = 2) -> DataFrame:
    """Each product's ``top`` others by the share of sessions with both among sessions with either.

    Products that meet in fewer than ``min_sessions`` sessions are left out as chance.
    """
    baskets = materialize(normal.select("session_id", "product_id").dropna().distinct(), "baskets")  # read five times
    pairs = product_pairs(baskets).filter(F.col("together") >= min_sessions)
    sessions = baskets.groupBy("product_id").agg(F.count("*").alias("sessions"))
    known = pairs.join(sessions.toDF("first", "of_first"), "first").join(sessions.toDF("second", "of_second"), "second")
    known = known.withColumn("similarity", F.col("together") / (F.col("of_first") + F.col("of_second") - F.col("together")))
    sides = F.explode(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id")) for a, b in (("first", "second"), ("second", "first"))]))
    both = known.select(sides.alias("side"), F.col("together").alias("sessions_together"), "similarity").select("side.*", "sessions_together", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("sessions_together"), "companion_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("product_id", "companion_id", "rank", "sessions_together", "similarity")
