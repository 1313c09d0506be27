"""Mixing, sharding, benchmark leaks and replica audits on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm.benchmark_leaks import find_benchmark_leaks
from tidemark.llm.fixity import RANGE_BYTES, audit_replicas, merkle_tree
from tidemark.llm.mixing import mix_documents, rake, target_gaps
from tidemark.llm.shards import assign_shards
from tests.llm.test_duplicates_and_lines import documents


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, "word " * (1 + i % 50), ("en", "de", None)[i // 3 % 3], "hot" if i % 3 else f"s{i % 5}", i) for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, probability long")


def test_mixture_meets_its_targets(spark, corpus):
    targets = {"source": spark.createDataFrame([("hot", 0.5), *((f"s{i}", 0.1) for i in range(5))], "source string, share double"),
               "lang": spark.createDataFrame([("en", 0.4), ("de", 0.3), (None, 0.3)], "lang string, share double")}
    rows = mix_documents(corpus, targets, budget=0.3).collect()
    assert len(rows) == corpus.count()
    total = sum(r.n_tokens for r in rows)
    expected = sum(r.n_tokens * r.probability for r in rows)
    hot = sum(r.n_tokens * r.probability for r in rows if r.document.source == "hot")
    german = sum(r.n_tokens * r.probability for r in rows if r.document.lang == "de")
    assert expected / total == pytest.approx(0.3, rel=0.01)
    assert (hot / expected, german / expected) == pytest.approx((0.5, 0.3), abs=0.01)
    assert sum(r.n_tokens for r in rows if r.drawn) / expected == pytest.approx(1, abs=0.08)


def test_topics_can_come_from_a_column(spark, corpus):
    subject = F.when(F.col("doc_id") % 4 == 0, "law").when(F.col("doc_id") % 4 == 1, "art")
    shares = spark.createDataFrame([("law", 0.6), ("art", 0.2), (None, 0.2)], "topic string, share double")
    rows = mix_documents(corpus, {"topic": shares}, budget=0.2, topics=subject).collect()
    expected = {name: sum(r.n_tokens * r.probability for r in rows if r.topic == name) for name in ("law", "art", None)}
    assert [x / sum(expected.values()) for x in expected.values()] == pytest.approx([0.6, 0.2, 0.2], abs=0.01)


def test_targets_beyond_the_supply_are_reported(spark):
    cells = spark.createDataFrame([("a", 10.0), ("b", 90.0)], "source string, n_tokens double")
    wanted = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double")}
    gaps = target_gaps(rake(cells, wanted, budget=0.5), wanted).collect()
    assert [tuple(r) for r in gaps] == [("source", "a", 25.0, 10.0)]
    assert target_gaps(rake(cells, wanted, budget=0.1), wanted).count() == 0


def test_tokens_are_words_between_any_white_space(spark):
    found = mix_documents(documents(spark, ["\na b\n", " \t", None, "one"])).collect()
    assert sorted((r.document.doc_id, r.n_tokens) for r in found) == [(0, 2), (1, 1), (2, 1), (3, 1)]


def test_shards_are_even_gapless_and_move_little(corpus):
    def placed(n):
        return {r.document.doc_id: r for r in assign_shards(corpus, n).collect()}

    eight, nine = placed(8), placed(9)
    loads = [sum(r["size"] for r in eight.values() if r.shard == s) for s in range(8)]
    assert len(eight) == 4000 and max(loads) <= 1.01 * min(loads)
    for shard in range(8):
        slots = sorted(r.slot for r in eight.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sum(eight[i].shard != nine[i].shard for i in eight) < 0.5 * len(eight)


def test_odd_and_empty_tables(spark):
    odd = documents(spark, [None, "", "x" * 200_000]).union(documents(spark, ["", None])).union(
        documents(spark, ["z"]).selectExpr("CAST(NULL AS LONG) AS doc_id", "text", "lang", "source", "component_id", "shard"))
    assert assign_shards(odd, 4).count() == mix_documents(odd).count() == 6
    empty = documents(spark, [])
    assert assign_shards(empty, 4).count() == mix_documents(empty).count() == 0
    items = spark.createDataFrame([(1, None), (2, ""), (None, "too short")], "item_id long, text string")
    assert find_benchmark_leaks(odd, items).count() == find_benchmark_leaks(empty, items).count() == 0


def test_leaks_are_found_with_new_parameters_but_consistent_slots(spark):
    item = "A train leaves Paris at 30 km and drives 30 km to reach Lyon before the second train from Paris arrives there."
    benchmark = spark.createDataFrame([(7, item), (8, item.replace("train", "boat"))], "item_id long, text string")
    texts = [
        f"Intro words here. {item} More text.",
        item.upper().replace(" ", "!! "),
        item.replace("30", "45").replace("Paris", "Rome"),
        item.replace("30 km", "45 km", 1),
        "Clean words about a train that leaves a town and never arrives anywhere near the second town from there.",
        None,
    ]
    found = {(r.doc_id, r.item_id): r.changed_slots for r in find_benchmark_leaks(documents(spark, texts), benchmark).collect() if r.item_id == 7}
    assert {doc for doc, _ in found} == {0, 1, 2}
    assert (found[0, 7], found[2, 7]) == (False, True)


def _found(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed_slots for r in find_benchmark_leaks(documents(spark, texts), benchmark).collect()}


def test_short_items_are_found_at_every_offset(spark):
    items = ["What is the capital of France?", "Who wrote Hamlet?", "12 + 35 + 48 = ?", "Which old river flows through the green valley?",
             "Which small bird sings loudest in the early morning?"]
    texts = [f"{'Filler ' * offset}words. {item} More text." for item in items for offset in range(4)]
    assert _found(spark, items, texts) == {(i, i // 4): False for i in range(len(texts))}
    texts = ["Tell me: What is the capital of Spain?", "Who wrote Faust?", "12 + 35 + 49 = ?", "An old river flows through the valley.", "", None,
             "We ask What Is The Capital Of France"]
    assert _found(spark, items, texts) == {(0, 0): True, (6, 0): False}


def test_leaks_are_found_with_names_of_other_lengths_and_inserted_words(spark):
    item = "A train leaves Paris at 30 km and drives 30 km to reach Lyon before the second train from Paris arrives there."
    longer = item.replace("Paris", "New York")
    texts = [longer, f"{item} {'Other words follow. ' * 9}{longer}", longer.replace("New York", "Los Angeles", 1)]
    assert _found(spark, [item], texts) == {(0, 0): True, (1, 0): False}
    assert _found(spark, [longer], [item, longer.lower()]) == {(0, 0): True, (1, 0): False}
    item = item.replace("there.", "there with its passengers.")
    inserted = item.replace("Paris", "Rome").replace("drives", "always drives").replace("second", "very second")
    assert _found(spark, [item], [inserted, inserted.replace("Rome", "Oslo", 1)]) == {(0, 0): True}


def test_audit_finds_every_damaged_record(spark):
    rows = [(f"f{f}", i * 5000, f"record {f} {i}") for f in range(3) for i in range(400)]
    assert rows[399][1] > RANGE_BYTES
    damaged = [r for r in rows if r != rows[5]] + [("f2", 77, "new"), (None, 1, "ignored")]
    damaged[700] = (*damaged[700][:2], None)
    tree = lambda x: merkle_tree(spark.createDataFrame(x, "file string, offset long, record string"))
    original = tree(rows)
    assert audit_replicas(original, tree(rows)).count() == 0
    assert {tuple(r) for r in audit_replicas(original, tree(damaged)).collect()} == {
        ("f0", 25_000, "missing"), ("f2", 77, "extra"), (*rows[701][:2], "corrupt")}
    assert audit_replicas(tree([]), tree([])).count() == 0
