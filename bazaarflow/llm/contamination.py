"""Benchmark items found in documents, up to a budget of edits.

An item with at most k edits, cut into k + 1 pieces, keeps one piece unharmed. So all pieces of all
items are searched at once with an Aho-Corasick automaton, and where one hits, the item is compared
with the text around it by Myers' bit-parallel edit distance. Case and runs of white space don't
count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Edits allowed, as a share of the item's characters.
ERROR_RATE = 0.06
#: Items are searched in blocks of so many characters, one pass over the documents each.
BLOCK_CHARACTERS = 1 << 23
FOUND = "doc_id bigint, item_id bigint, distance int, item_chars int, end_char bigint"


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into ``budget + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def budget_of(item: str) -> int:
    return int(len(item) * ERROR_RATE)


def distance(item: str, masks: dict[str, int], text: str, most: int) -> tuple[int, int]:
    """(least edit distance of the item to any part of ``text``, where that part ends); ``most + 1`` if above."""
    size = len(item)
    high, full = 1 << (size - 1), (1 << size) - 1
    plus, minus, score = full, 0, size
    best, end = most + 1, 0
    for at, letter in enumerate(text, 1):
        same = masks.get(letter, 0)
        down = same | minus
        same |= ((same & plus) + plus) ^ plus
        right, left = minus | ~(same | plus) & full, plus & same
        if right & high:
            score += 1
        elif left & high:
            score -= 1
        right, left = right << 1 & full, left << 1 & full  # a match may begin anywhere
        plus, minus = left | ~(down | right) & full, right & down
        if score < best:
            best, end = score, at
    return best, end


class Searcher:
    """The automaton and the letter masks of one block of items."""

    def __init__(self, items: tuple[tuple[int, str], ...]) -> None:
        import ahocorasick

        self.items = items
        self.masks: dict[int, dict[str, int]] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for place, piece in pieces(item, budget_of(item)):
                places.setdefault(piece, []).append((number, place))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in places.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int]]:
        """Of each item in the text within its budget: the least distance and where that match ends."""
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (length, owners) in self.automaton.iter(text):
            for number, place in owners:
                if number in found and found[number][0] == 0:
                    continue
                item = self.items[number][1]
                most = budget_of(item)
                begin = last + 1 - length - place
                if text.startswith(item, max(begin, 0)) and begin >= 0:
                    found[number] = (0, begin + len(item))
                    continue
                spot = begin // (most + 1)
                if (number, spot) in tried:
                    continue
                tried.add((number, spot))
                start = max(0, spot * (most + 1) - most)
                if number not in self.masks:
                    masks: dict[str, int] = {}
                    for i, letter in enumerate(item):
                        masks[letter] = masks.get(letter, 0) | 1 << i
                    self.masks[number] = masks
                best, end = distance(item, self.masks[number], text[start : spot * (most + 1) + 2 * most + 1 + len(item)], most)
                if best <= most and best < found.get(number, (most + 1, 0))[0]:
                    found[number] = (best, start + end)
        return found


@lru_cache(maxsize=2)
def searcher(items: tuple[tuple[int, str], ...]) -> Searcher:
    return Searcher(items)


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The distinct items in blocks of bounded size; items without text or item_id match nothing."""
    rows = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna().distinct().orderBy("item_id", "text")
    block, size = [], 0
    for row in rows.toLocalIterator():
        item = normal(row["text"])
        if item:
            block.append((row["item_id"], item))
            size += len(item)
        if size >= BLOCK_CHARACTERS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def _search(docs: DataFrame, items: tuple[tuple[int, str], ...], schema, emit) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = searcher(shared.value)
        for batch in batches:
            yield emit(batch, [(i, find.items, find.matches(normal(text.as_py() or ""))) for i, text in enumerate(batch.column("text"))])

    return docs.mapInArrow(search, schema)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, item_chars, end_char) of every item in every document.

    distance: edits between item and text; end_char: where the match ends in the text with case and
    white space evened out. The whole of every document is searched; a null text holds nothing.
    """

    def rows(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        ids = batch.column("doc_id")
        least: dict[tuple[int, int], tuple] = {}  # an item_id may stand for several texts
        for i, items, matches in found:
            for number, (edits, end) in matches.items():
                item_id, item = items[number]
                row = (edits, len(item), end)
                least[i, item_id] = min(row, least.get((i, item_id), row))
        columns = [[ids[i].as_py(), item_id, edits, size, end] for (i, item_id), (edits, size, end) in least.items()]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
        return pa.record_batch([pa.array([c[k] for c in columns], kind) for k, kind in enumerate(kinds)], [c.split()[0] for c in FOUND.split(", ")])

    out = docs.sparkSession.createDataFrame([], FOUND)
    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    for items in item_blocks(benchmark):
        out = out.unionAll(_search(slim, items, FOUND, rows))
    return out


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns and other rows stay."""
    for items in item_blocks(benchmark):
        docs = _search(
            docs, items, docs.schema, lambda batch, found: batch.filter(pa.array([not matches for _, _, matches in found], pa.bool_()))
        )
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document, exactly or with a few edits."""
    return find_items(
        spark.read.parquet(os.path.join(data_dir, "documents.parquet")), spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    )
