"""Groups among filled-in templates, and the quality network on held-out texts; all texts are made up here."""

import random

import pyarrow as pa

from bazaarflow.llm import near_dedup, quality
from tests.llm.test_texts import VOCABULARY, plain_set


def test_filled_in_templates_are_grouped_as_by_all_pairs(spark):
    draw = random.Random(5)
    templates = [[draw.choice(VOCABULARY) + str(draw.randrange(50)) for _ in range(60)] for _ in range(3)]
    texts = {}
    for i in range(240):
        words = list(draw.choice(templates))
        for at in draw.sample(range(60), draw.randrange(1, 5)):
            words[at] = f"own{draw.randrange(12)}"
        texts[i] = " ".join(words)
    sets = {i: plain_set(text) for i, text in texts.items()}
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    found = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: top(i) for i in texts}
    assert 3 < len({r.component_id for r in found}) < 240


def test_quality_network_tells_sentences_from_repeated_noise(spark):
    draw = random.Random(3)

    def text(good):
        words = [draw.choice(VOCABULARY) for _ in range(60)]
        return " ".join(words) + "." if good else " ".join(["".join(draw.choices("#$%&*", k=6)) for _ in range(5)] * 10)

    labels = [i % 2 for i in range(160)]
    model = quality.train([text(y) for y in labels], labels, 0.5)
    held = [text(y) for y in labels]
    found = quality.scores(model, pa.array(held))
    assert sum((score >= 0.5) == y for score, y in zip(found, labels)) >= 0.95 * len(labels)
    odd = spark.createDataFrame([(1, None, "x"), (1, "", None), (None, held[1] * 500, "y")], "doc_id long, text string, quality string")
    rows = quality.with_quality(odd, model).collect()
    assert len(rows) == 3 and all(0 <= r.quality <= 1 for r in rows)
