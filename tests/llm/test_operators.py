"""Corpus operators on small tables made up for the tests: nulls, repeats, ties, empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from bazaarflow.llm import contamination, fingerprints, mixing, near_dedup, sharding, token_counts, token_files, toxicity
from tests.llm.test_texts import VOCABULARY, plain_set

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    base = [[draw.choice("red green blue ash oak elm fir yew bay fig".split()) for _ in range(draw.randint(1, 80))] for _ in range(40)]
    out = []
    for i in range(160):
        words = list(base[draw.randrange(40)])
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = f"new{i}"
        out.append((i, " ".join(words), "en", f"s{i % 5}", 1))
    return out + [(3, "another text of document three", None, None, None), (7, None, None, "s1", 0), (None, "no id", "en", None, 5), (None, None, None, None, None), out[5], out[5], (200, "", "en", "s1", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_groups_are_those_of_all_pairs(docs, rows):
    sets = [(i, plain_set(text or "")) for i, text, *_ in rows if i is not None]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == (None if r.doc_id is None else group[r.doc_id]) for r in found if r.n_shingles)


def test_one_document_of_each_group_stays(docs, rows):
    """Rows are judged by their texts: a shared doc_id links nothing, and equal rows are one."""
    texts = sorted({(i, text) for i, text, *_ in rows}, key=str)
    sets = [plain_set(text or "") for _, text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    clashing = docs.withColumn("_dropped", docs.n_chars).withColumn("rows", docs.lang)
    kept = near_dedup.without_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    found = [group[texts.index((r.doc_id, r.text))] for r in kept.collect()]
    assert sorted(found) == sorted(set(group))


def test_columns_of_any_name_keep_their_values(spark):
    docs = spark.createDataFrame([(i, f"text {i}", i, i, i, 2.0 * i) for i in range(50)], "doc_id long, text string, _first long, _run long, _rows long, toxicity double")
    sharded = sharding.shard_rows(docs)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert all(r["_first"] == r["_run"] == r["_rows"] == r.doc_id for r in sharded.collect())
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.toxicity_model(docs, labels), "score")
    assert all(r.toxicity == 2.0 * r.doc_id and 0 <= r.score <= 1 for r in scored.collect())


def test_each_document_meets_its_successor(docs, rows):
    found = fingerprints.edited_fingerprints(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    import hashlib

    texts = {i: text or "" for i, text, *_ in rows}
    for r in found:
        if r.doc_id is not None and 10 < r.doc_id < 159:
            own, after = texts[r.doc_id], texts[r.doc_id - 1]
            half = len(own) // 2
            assert r.edited_sha256 == hashlib.sha256((own[: len(own) - half] + after[:half]).encode()).hexdigest()


def test_near_pairs_are_confirmed(docs):
    found = fingerprints.near_pairs(docs.filter("doc_id < 20"), docs).collect()
    assert found and all(r.similarity >= 0.75 and r.query_id != r.doc_id for r in found)


def test_near_pairs_are_those_of_all_pairs(docs, rows):
    sets = [(i, plain_set(text or "")) for i, text, *_ in rows if i is not None]
    near = {(i, j) for i, a in sets if i < 20 for j, b in sets if i != j and a and b and len(a & b) >= 0.75 * len(a | b)}
    found = fingerprints.near_pairs(docs.filter("doc_id < 20"), docs)
    assert {(r.query_id, r.doc_id) for r in found.collect()} == near


def test_copies_meet_once_in_near_pairs(spark, capsys):
    copies = spark.createDataFrame([(i, "one text of a few words for all", "en", "s", 0) for i in range(30)], SCHEMA)
    found = fingerprints.near_pairs(copies, copies)
    assert found.count() == 30 * 29
    found.explain()
    plan = capsys.readouterr().out
    assert "min(doc_id" in plan and plan.index("Generate posexplode") < plan.index("min(doc_id")


def test_shards_are_gapless_and_grow_into_the_new_one(docs, rows):
    found = sharding.shard_rows(docs, shards=6, apart=("text",)).withColumn("grown", sharding.jump_shard(docs.doc_id, 7)).collect()
    assert len(found) == len(rows) and all(r.grown in (r.shard, 6) for r in found)
    for shard in range(6):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_every_budget(docs, rows):
    sized = docs.select("source", mixing.word_count(docs.text).alias("size"), mixing.random_key().alias("key"))
    targets = {r.source: r.target for r in mixing.mixing_cuts(sized).collect()}
    taken = Counter()
    for r in mixing.mix_documents(docs).collect():
        taken[r.source] += len((r.text or "").split())
    size = sum(len((text or "").split()) for _, text, *_ in rows)
    assert sum(targets.values()) == pytest.approx(size)
    assert all(abs(taken[s] - t) <= 3 for s, t in targets.items())


def test_token_files_come_back_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    token_files.write_token_files(docs, str(tmp_path / "ids"), VOCABULARY)
    plain = Tokenizer.from_file(VOCABULARY)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    start = 0
    for r in found:
        assert r.start == start
        start += len(r.ids)
    texts = sorted(tuple(plain.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect())
    assert sorted(tuple(r.ids) for r in found) == texts
    counts = token_counts.length_histogram(token_counts.token_lengths(docs, VOCABULARY)).collect()
    lengths = [len(t) - 1 for t in texts]
    for r in counts:
        assert r.documents_from == sum(n >= r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)


def test_items_are_found_with_a_few_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven grey owls look on from the barn"
    texts = ["x " * 50 + item.upper() + " y", item.replace("quick", "quack").replace("  ", " "), item.replace("fox", "wolf") + " end", "clean text", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "")], "item_id bigint, text string")
    assert {r.doc_id: r.distance for r in contamination.find_items(docs, benchmark).collect()} == {0: 0, 1: 1, 2: 3}
    assert [r.doc_id for r in contamination.without_items(docs, benchmark).orderBy("doc_id").collect()] == [3, 4]


def test_toxicity_is_learned_from_words():
    draw = random.Random(4)
    plain, bad = "tree river stone cloud meadow forest lake hill".split(), "grumblefoo snarkwump".split()  # invented insults
    texts = [" ".join(draw.choice(plain) for _ in range(30)) for _ in range(300)]
    labels = [i % 3 == 0 for i in range(300)]
    texts = [t + " " + draw.choice(bad) if bad_one else t for t, bad_one in zip(texts, labels)]
    import pyarrow as pa

    model = toxicity.train(texts[:200], [int(x) for x in labels[:200]], 1 / 3)
    found = toxicity.scores(model, pa.array([*texts[200:], None, "tree grumblefo river lake"]))
    assert [s >= 0.3 for s in found[:100]] == labels[200:] and found[101] > 0.3


def test_stages_keep_the_columns_and_empty_tables(spark, docs, empty, tmp_path):
    spark.createDataFrame([(i, 1, i % 2) for i in range(9)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "an item that no document holds at all")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs.withColumn("key", docs.doc_id), empty):
            found = stage(spark, table, str(tmp_path))
            assert found.columns[: len(table.columns)] == table.columns, name
            found.collect()
    for operator in (near_dedup.near_duplicates, fingerprints.edited_fingerprints):
        assert operator(empty).count() == 0


def test_wordless_texts_are_linked_with_nothing(spark):
    docs = spark.createDataFrame([(1, None, "en", "s", 0), (2, "", "en", "s", 0), (3, " \n", "en", "s", 2)], SCHEMA).coalesce(1)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == {(i, 0, i, True) for i in (1, 2, 3)}
    assert near_dedup.without_near_duplicates(docs).count() == 3
