"""Tokens, token files, pages and sketches against plain statements of their rules, without Spark."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bazaarflow.llm import contamination, near_dedup, texts, tokens
from bazaarflow.llm.fingerprints import signatures
from bazaarflow.llm.html_text import main_text
from bazaarflow.llm.token_files import pack, unpack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_sets_have_the_sizes_and_overlaps_of_plain_sets(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK", 64)
    draw = random.Random(3)
    rows = ["", " \n", "one", "ONE", "a b\tc\x0bd", "é É e", "x" * 200 + " y", None]
    rows += [" ".join(draw.choice(["a", "B", "cc", "É"]) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    found = [set(s.tolist()) for s in texts.shingle_sets(pa.array(rows))]
    plain = [plain_set(row or "") for row in rows]
    for i in range(len(rows)):
        for j in range(len(rows)):
            assert len(found[i] & found[j]) == len(plain[i] & plain[j])


def test_pieces_give_the_ids_of_whole_texts():
    rows = ["", " ", "  ", "a ", " a", "a  b", "a\nb", "\na", "a\n", "a\n\n b", "a \n b", "it's  'll", "é\u00a0 x", "<|endoftext|> a\nb", "\0a \0b"]
    plain = Tokenizer.from_file(VOCABULARY)
    ids, sizes = tokens.Encoder(open(VOCABULARY).read()).encode(rows, 2)
    expected = [plain.encode(row, add_special_tokens=False).ids + [2] for row in rows]
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("top", [3, 300, 70_000, 1 << 32])
@pytest.mark.parametrize("count", [0, 1, 5, 3000])
def test_packed_ids_come_back(top, count):
    ids = np.random.default_rng(1).integers(0, top, count, dtype=np.uint32)
    assert (unpack(*pack(ids), count) == ids).all()


def test_edit_distance_matches_the_table_of_distances():
    draw = random.Random(5)
    for _ in range(400):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randint(1, n))) for n in (12, 20))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        masks = {a: sum(1 << i for i, b in enumerate(item) if a == b) for a in item}
        assert contamination.distance(item, masks, text, 99)[0] == min(row)


def test_similarity_estimates_are_close():
    draw = np.random.default_rng(2)
    for size, shared in ((40, 30), (400, 300), (3000, 1500)):
        pool = draw.integers(0, 1 << 63, (200, 2 * size), dtype=np.uint64)
        a = near_dedup.registers([np.sort(row[:size]) for row in pool])
        b = near_dedup.registers([np.sort(row[size - shared : 2 * size - shared]) for row in pool])
        sizes = np.full(len(pool), size)
        assert abs(near_dedup.similarity_estimate(a, b, sizes, sizes).mean() - shared / (2 * size - shared)) < 0.03


def test_article_without_page_furniture():
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies, and more cookies, on all of these pages.</div>
    <div id=c><h2>Title</h2><p>Short.</p><p>A long  text,\n with <b>bo</b>ld words &amp; more of it, line after line.<br>End</p></div>
    <section class="comments"><p>What a long, long, long comment, written by a reader, it is.</p></section>
    <script>var a = "</p>";</script><form>Mail</form><footer>&copy; site</footer></body></html>"""
    assert main_text(page) == "Title Short. A long text, with bold words & more of it, line after line. End"
    assert main_text("") == main_text("<p> </p>") == ""
    assert main_text("plain <b") == "plain"


@pytest.mark.parametrize(
    "wrapper",
    ["form id=aspnetForm", "div class=content-sidebar-wrap", "div class='page no-sidebar'", "div style='overflow: hidden'", "div data-x='class=menu'", "div class=no-comments"],
)
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_around_the_article_are_no_furniture(wrapper, inner):
    page = f"""<body><{wrapper}><{inner}><h1>Title</h1><p>A long text, with many words, and more of it, line after line.</p></{inner}>
    <div class=sidebar><p>Other pages.</p></div><form>Mail</form></{wrapper.split()[0]}></body>"""
    assert main_text(page) == "Title A long text, with many words, and more of it, line after line."


def test_long_comments_and_hidden_parts_stay_out():
    comments = "<p>What a long, long, long comment, written by a reader, it is.</p>" * 4
    page = f"<body><div><p>A text, and more of it, line after line.</p></div><div id=comments>{comments}</div><div hidden>{comments}</div></body>"
    assert main_text(page) == "A text, and more of it, line after line."


def test_articles_are_whole_over_several_elements():
    long = "<p>A long text, with many words, and more of it, line after line, for a while, until it ends.</p>" * 6
    text = " ".join(re.sub("<.*?>", " ", long).split())
    links = "<ul><li><a href=x>Other page</a></li><li><a href=y>And another</a></li></ul>"
    page = f"<body><div>{links}</div><div><h1>Title</h1><p>A lead.</p><div>{long}</div>{links}<p>The end.</p></div></body>"
    assert main_text(page) == f"Title A lead. {text} The end."
    assert main_text(f"<h1>Title</h1><div>{long}</div>{links}") == f"Title {text}"
    assert main_text(f"<body><article>{long}</article><div>{links}</div><article>{long[: len(long) // 2]}</article></body>") == f"{text} {text[: len(text) // 2]}"
    assert main_text(f"<body><div><div>{long}</div><section><blockquote>{long[: len(long) // 6]}</blockquote></section></div></body>").count("A long") == 7


def test_stray_quotes_and_topic_words_keep_the_article():
    long = "<p>A text, with many words, and more of it, line after line.</p>" * 3
    page = f"<article><h1>Title</h1><p data-x=don't>One, two.</p>{long}<p>It isn't over.</p></article>"
    assert main_text(page).startswith("Title One, two. A text") and main_text(page).endswith("It isn't over.")
    kept, dropped = '<div class="social-science"><p>People.</p></div>', '<div class="social-share"><a>Send</a></div>'
    assert main_text(f"<article>{long}{kept}{dropped}</article>").endswith("line. People.")


def test_thousands_of_unclosed_tags_lose_nothing():
    page = "".join(f"<div>Word {i}, and more. " for i in range(10000))
    assert main_text(page).split() == " ".join(f"Word {i}, and more." for i in range(10000)).split()


def test_unrelated_long_texts_have_unlike_fingerprints():
    first, second = (" ".join(f"{word}{i}" for i in range(200_000)) for word in "ab")
    a, b, empty = signatures(pa.array([first, second, None]))
    assert (a == b).mean() < 0.05 and (empty == 0xFFFF).all()


def test_memory_follows_the_texts_not_the_batch():
    """Sixteen megabytes of short made-up texts are scored with less extra memory than twice their size."""
    import tracemalloc

    from bazaarflow.llm import toxicity

    column = pa.array(["some words that say little " * 40] * 16000)
    model = np.zeros((1 << toxicity.BUCKET_BITS) + 1, dtype=np.float32)
    tracemalloc.start()
    try:
        assert len(toxicity.scores(model, column)) == 16000
        assert tracemalloc.get_traced_memory()[1] < 2 * column.nbytes
        tracemalloc.reset_peak()
        assert sum(len(found) for found in texts.shingle_sets(column)) == 16000 * 5
        assert tracemalloc.get_traced_memory()[1] < 2 * column.nbytes
    finally:
        tracemalloc.stop()
