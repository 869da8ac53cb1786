"""Runs against a search of every period, on sequences and texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from bazaarflow.llm.periodic_runs import lyndon_lengths, periodic_runs, run_digests, runs


def plain_runs(items, min_length):
    found = []
    for period in range(1, len(items) // 2 + 1):
        start = 0
        while start + period < len(items):
            end = start
            while end + period < len(items) and items[end] == items[end + period]:
                end += 1
            length = end - start + period
            stretch = items[start : start + length]
            smaller = any(stretch[k:] == stretch[: length - k] for k in range(1, period))
            if length >= max(min_length, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_and_runs_equal_plain_search():
    draw = random.Random(3)
    for _ in range(1500):
        items = [draw.randint(0, draw.randint(1, 3)) for _ in range(draw.randint(0, 22))]
        longest = [
            max(j - i for j in range(i + 1, len(items) + 1) if all(items[i:j] < items[k:j] for k in range(i + 1, j)))
            for i in range(len(items))
        ]
        codes = np.array(items, dtype=np.int64)
        assert lyndon_lengths(codes).tolist() == longest
        assert list(map(tuple, runs(codes).tolist())) == plain_runs(items, 2)


@pytest.fixture(scope="module")
def rows():
    draw, out = random.Random(5), []
    for i in range(300):
        words = []
        while draw.random() < 0.8:
            part = [draw.choice("ash Ash elm fir yew".split()) for _ in range(draw.randint(1, 8))]
            words += (part * draw.randint(1, 6))[: draw.randint(0, 40)]
        out.append((i, draw.choice([" ", " \n", "\x0b\t"]).join(words), "en"))
    long = (9000, "oak " * 60000 + "elm", "en")
    return out + [(3, "one two", None), (3, None, None), (None, "a b " * 9, "en"), (400, "", "en"), (401, " \n", "en"), (402, "a b " * 12, "en"), long]


@pytest.mark.parametrize("min_length", [12, 5, 2])
def test_runs_of_documents(spark, rows, min_length):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(4)
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs, min_length).collect()]
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        found = plain_runs(words, min_length) if len(words) < 10000 else [(0, 60000, 1)]
        dropped = {k for start, length, period in found for k in range(start + period, start + length)}
        expected.append((doc_id, len(words), found, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 7 + "c " * 12), (2, "plain"), (3, None)], "doc_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in run_digests(docs).collect()}

    def code(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1] == (2, 1, 14, 2, 7000, code("1,14,2\n15,12,1\n"), code("x a b c"))
    assert got[2] == (0, None, None, None, None, code(""), code("plain"))
    assert got[3] == (0, None, None, None, None, code(""), code(""))


def test_empty_table_and_short_limit(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert run_digests(docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, 1)
