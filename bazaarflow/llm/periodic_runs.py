"""Periodic runs of words in documents: stretches that repeat with a smallest period.

Every run holds a Lyndon word one period long that is the longest Lyndon word at its place, under
the order of words or under its reverse. Grouping suffixes the way a suffix sorter's first phase
does gives these longest Lyndon words for all places. Each is then extended to both sides as far as
words one period apart stay equal, which takes logarithmic time a place on prefix hashes.

A run of at least n words repeats a window of n // 2 words wherever it goes. So only words that such
repeated windows cover are grouped at all; no run can leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.texts import mix, slices, word_hashes

MIN_LENGTH = 12
RUNS_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_PRIMES = ((2147483647, 1103515245), (2147483629, 1566083941))  # each with a base for prefix hashes


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at every place of a sequence of integers.

    Places are grouped by the word known to start there, groups are taken from the greatest word
    to the least. A place taken is final; its word is appended to that of the nearest place to its
    left that is not taken yet. Places that append the same number of copies move on together,
    into a new group just above their old one.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    cuts = np.flatnonzero(np.diff(codes[order])) + 1
    members = [None, *(part.tolist() for part in np.split(order + 1, cuts))]  # group 0 and place 0 stand for nothing
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    group = np.zeros(n + 2, dtype=np.int64)
    group[order + 1] = np.repeat(np.arange(1, len(members)), np.diff([0, *cuts, n]))
    group = group.tolist()
    left, right, length = list(range(-1, n + 1)), list(range(1, n + 3)), [1] * (n + 2)
    now = len(members) - 1 if n else 0
    above[now] = 0
    while now:
        moves: dict[int, dict[int, list[int]]] = {}
        parent = copies = size = 0
        for place in members[now] + [0]:
            if place:
                if group[place] != now:
                    continue
                size = length[place]
                a, b = left[place], right[place]
                right[a], left[b] = b, a
                if a == parent:
                    copies += 1
                    continue
            if parent:
                length[parent] += copies * size
                moves.setdefault(group[parent], {}).setdefault(copies, []).append(parent)
            parent, copies = (a, 1) if place else (0, 0)
        members[now] = None
        for base, by_copies in moves.items():
            for copies in sorted(by_copies):
                new, over = len(members), above[base]
                members.append(by_copies[copies])
                below.append(base)
                above.append(over)
                above[base] = new
                if over:
                    below[over] = new
                for place in by_copies[copies]:
                    group[place] = new
                base = new
        now = below[now]
    return np.array(length[1 : n + 1], dtype=np.int64)


class _Equal:
    """Compares stretches of a sequence by prefix hashes to two primes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.n, self.parts = len(codes), []
        for prime, base in _PRIMES:
            powers = np.ones(1, dtype=np.int64)
            while len(powers) <= self.n:
                powers = np.concatenate((powers, powers * (int(powers[-1]) * base % prime) % prime))
            sums = np.concatenate(([0], np.cumsum((codes + 1) % prime * powers[: self.n] % prime) % prime))
            self.parts.append((prime, powers, sums))

    def ahead(self, places: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """How many items from each place on equal those ``gaps`` further."""
        return self._reach(places, gaps, 1, self.n - places - gaps)

    def behind(self, places: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """How many items before each place equal those ``gaps`` further."""
        return self._reach(places, gaps, -1, places)

    def _reach(self, places: np.ndarray, gaps: np.ndarray, side: int, most: np.ndarray) -> np.ndarray:
        found = np.zeros(len(places), dtype=np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            rows = np.flatnonzero(found + step <= most)
            a = places[rows] + side * found[rows]
            a, b = (a, a + step) if side > 0 else (a - step, a)
            same, gap = np.ones(len(rows), dtype=bool), gaps[rows]
            for prime, powers, sums in self.parts:
                same &= (sums[b] - sums[a]) % prime * powers[gap] % prime == (sums[b + gap] - sums[a + gap]) % prime
            found[rows[same]] += step
            step >>= 1
        return found


def runs(codes: np.ndarray, min_length: int = 2) -> np.ndarray:
    """(start, length, period) of all runs of at least ``min_length`` items and two periods, in order."""
    equal, found = _Equal(codes), []
    for ranks in (codes, -codes):
        periods = lyndon_lengths(ranks)
        # a run goes on by at least one item to one side of its Lyndon word
        padded = np.concatenate((codes, [-1, -2]))
        places = np.arange(len(codes))
        after = padded[places + periods]
        before = padded[places - 1] == padded[places + periods - 1]
        places = np.flatnonzero((after == codes) | before & (places > 0))
        periods = periods[places]
        starts = places - equal.behind(places, periods)
        lengths = places + periods + equal.ahead(places, periods) - starts
        keep = lengths >= np.maximum(min_length, 2 * periods)
        found.append(np.stack((starts, lengths, periods), axis=1)[keep])
    every = np.concatenate(found)
    return np.unique(every[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repeated_windows(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the stretches of words that windows of ``size`` words cover which occur
    again in the same row; ``at``: the offsets of the rows in the words."""
    count = max(len(words) - size + 1, 0)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    codes = mix(row[:count].astype(np.uint64))
    for k in range(size):
        codes = mix(codes + words[k : k + count])
    codes = codes[row[:count] == row[size - 1 :]] if count else codes
    places = np.flatnonzero(row[:count] == row[size - 1 :]) if count else np.zeros(0, np.int64)
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    again = places[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(order) else places
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + size, -1)
    inside = np.cumsum(covered)[:-1] > 0
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = edge[::2], edge[1::2]
    cuts = at[1:-1][inside[np.minimum(at[1:-1], len(inside) - 1)] & (at[1:-1] < len(inside))] if len(inside) else at[:0]
    return np.union1d(starts, cuts), np.union1d(ends, np.setdiff1d(cuts, starts))


def text_runs_of_words(column: pa.Array, min_length: int) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """(number of words, runs, text without repeats) of every row of a text column."""
    for _, data, offsets in slices(column):
        hashes, at = word_hashes(data, offsets)
        starts, ends = _repeated_windows(hashes, at, min_length // 2)
        rows = np.searchsorted(at, starts, "right") - 1
        raw = data.tobytes()
        texts = [raw[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        numbers: dict[bytes | int, int] = {}
        codes = []
        for start, end, row in zip((starts - at[rows]).tolist(), (ends - at[rows]).tolist(), rows.tolist()):
            codes += [numbers.setdefault(word, len(numbers)) for word in texts[row][start:end]]
            codes.append(numbers.setdefault(len(codes), len(numbers)))  # occurs once, so no run crosses it
        begins = np.cumsum(ends - starts + 1) - (ends - starts + 1)
        found = runs(np.array(codes, dtype=np.int64), min_length)
        stretch = np.searchsorted(begins, found[:, 0], "right") - 1
        found[:, 0] += (starts - at[rows] - begins)[stretch]
        first = np.searchsorted(rows[stretch], np.arange(len(texts) + 1))
        for i, words in enumerate(texts):
            own = found[first[i] : first[i + 1]]
            if len(own):
                dropped = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(dropped, own[:, 0] + own[:, 2], 1)
                np.add.at(dropped, own[:, 0] + own[:, 1], -1)
                kept = [words[k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
            yield len(words), own, b" ".join(kept if len(own) else words)


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``docs`` (doc_id, text; others are left out).

    Words are separated by spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
    ``runs``: all (start, length, period) with at least ``min_length`` words and two periods, by
    start, then period; start counts words from 0. ``collapsed``: the words but those that repeat
    what stands one period before them in a run, joined by single spaces. A null or empty text has
    no words and no runs.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for count, own, text in text_runs_of_words(batch.column("text"), min_length):
                counts.append(count)
                found.append(own)
                texts.append(text)
            ends = np.concatenate(([0], np.cumsum([len(own) for own in found])))
            table = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
            parts = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(3)], ["start", "length", "period"])
            columns = [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, RUNS_SCHEMA)


def run_digests(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row a document: how many runs it has, its longest one, and digests of all runs and of the
    text without repeats."""
    order = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (
        periodic_runs(docs, min_length)
        .withColumn("longest", order)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            (-F.col("longest.s")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.p")).alias("period"),
            F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
