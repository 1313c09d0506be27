"""Duplicate and line operators against plain Python, on small made-up tables with odd rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import common_lines, components, subwords
from tidemark.llm import near_duplicates as near_duplicates_module
from tidemark.llm import shingles as shingles_module
from tidemark.llm.common_lines import CuckooFilter, common_line_filters, drop_common_lines, line_keys, line_references, update_references
from tidemark.llm.components import connected_components
from tidemark.llm.exact_duplicates import CHUNK_BYTES, combine, exact_duplicates, fingerprints
from tidemark.llm.near_duplicates import joining_links, may_be_similar, merge_sketches, near_duplicates, sketch_registers
from tidemark.llm.shingles import shingle_sets
from tidemark.llm.subwords import ngram_counts
from tidemark.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, component_id long, shard int"
WHITE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts):
    """Rows with null columns and columns whose names clash with results."""
    return spark.createDataFrame([(i, text, None, None, -1, -1) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, short, blank, null and very long ones."""
    draw = random.Random(5)
    word = lambda: draw.choice("alpha Beta gamma délta eps zeta Eta theta iota kappa".split()) + str(draw.randrange(40))
    base = [[word() for _ in range(draw.randrange(30, 90))] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "One", "one two", "two one", "word " * 30_000, "Word\n" * 30_000]
    for words in base:
        for _ in range(6):
            edited = list(words)
            for _ in range(draw.randrange(4)):
                edited[draw.randrange(len(edited))] = word()
            texts.append(draw.choice(" \n").join(edited))
    return texts


def shingles(text):
    words = (text or "").translate(LOWER).split() if text else []
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    got = sorted(tuple(r) for r in near_duplicates(documents(spark, texts)).collect())
    assert got == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_sketches_merge_and_keep_similar_pairs():
    a, b = (np.unique(np.random.default_rng(i).integers(0, 1 << 63, 900, np.uint64)) for i in (1, 2))
    whole = sketch_registers([np.union1d(a, b)])
    assert (merge_sketches(*(sketch_registers([x]) for x in (a, b))) == whole).all()
    near = np.concatenate([a[:800], b[:100]])
    size = lambda *sets: np.array([float(len(s)) for s in sets])
    left, right = sketch_registers([a, a]), sketch_registers([near, b])
    assert may_be_similar(left, right, size(a, a), size(near, b)).tolist() == [True, False]


def test_joining_links_connect_components_without_all_pairs():
    sets = [np.arange(100, dtype=np.uint64)] * 6 + [np.arange(500, 600, dtype=np.uint64)]
    links = joining_links(np.arange(7), np.array([0, 0, 0, 3, 4, 4, 6]), sets)
    assert len(links) == 2 and not any(6 in link for link in links)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_exact_duplicates_equal_brute_force(spark, texts):
    texts = [*texts, *texts[::3], "x" * (2 * CHUNK_BYTES), "x" * (2 * CHUNK_BYTES) + "y"]
    groups = Counter(t or "" for t in texts)
    last = {t or "": i for i, t in enumerate(texts)}
    got = sorted(tuple(r) for r in exact_duplicates(documents(spark, texts)).collect())
    assert got == [(i, last[t or ""], groups[t or ""], last[t or ""] == i, hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t in enumerate(texts)]


def test_fingerprints_compose():
    left, right = "né" * 50_000, "tail" * 30_000
    first, second, whole = map(int, fingerprints(pa.array([left, right, left + right])))
    assert combine(first, len(left.encode()), second) == whole


def _lines_by_hand(texts, least):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    found = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    kept = [[x for x in (t or "").split("\n") if not key(x) or found[key(x)] < least] for t in texts]
    return [(i, "\n".join(k), len((t or "").split("\n")), len((t or "").split("\n")) - len(k)) for i, (t, k) in enumerate(zip(texts, kept, strict=True))]


def test_common_lines_equal_brute_force_and_are_reversible(spark):
    texts = [None, "", "\n\n", *(f"Shared line\n own {i}\n\tSHARED LINE \nÉté" for i in range(12)), "own 3", "a\n" * 2000]
    docs = documents(spark, texts)
    before = stored(line_references(docs), "test")
    filters = stored(common_line_filters(before), "test")
    got = sorted(tuple(r) for r in drop_common_lines(docs, before, filters).collect())
    assert got == _lines_by_hand(texts, 10)

    more = documents(spark, ["own 3\nown 4"] * 9)
    grown = stored(update_references(before, added=more), "test")
    grown_filters = stored(common_line_filters(grown, before, filters), "test")
    got = [r.text for r in drop_common_lines(docs, grown, grown_filters).orderBy("doc_id").collect()]
    assert got == [r[1] for r in _lines_by_hand(texts + ["own 3\nown 4"] * 9, 10)][: len(texts)]

    restored = stored(update_references(grown, removed=more), "test")
    assert {tuple(r) for r in restored.collect()} == {tuple(r) for r in before.collect()}
    restored_filters = common_line_filters(restored, grown, grown_filters)
    assert sorted(tuple(r) for r in drop_common_lines(docs, restored, restored_filters).collect()) == _lines_by_hand(texts, 10)


def test_large_filters_meet_the_lines_in_their_shards(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "MAX_FILTER_BYTES", 0)
    monkeypatch.setattr(common_lines, "KEYS_PER_SHARD", 5)
    monkeypatch.setattr(common_lines, "LINES_PER_GROUP", 20)
    texts = [None, "", *("\n".join(f"line {j}" for j in range(i, i + 12)) + f"\nown {i}\nevery" for i in range(40))]
    docs = documents(spark, texts)
    references = stored(line_references(docs), "test")
    filters = stored(common_line_filters(references), "test")
    assert filters.count() > 3
    assert sorted(tuple(r) for r in drop_common_lines(docs, references, filters).collect()) == _lines_by_hand(texts, 10)

    # Many more common lines, or a filter that ran full, bring new filters in more shards.
    more = documents(spark, ["\n".join(f"new {j}" for j in range(150))] * 10)
    grown = stored(update_references(references, added=more), "test")
    assert common_line_filters(grown, references, filters).first().shards > 2 * filters.first().shards
    full = filters.withColumn("filter", F.lit(b""))
    assert common_line_filters(references, references, full).agg(F.min(F.octet_length("filter"))).first()[0] > 0


def test_cuckoo_filter_deletes_and_survives_running_full():
    keys = [k for i in range(3000) for k in line_keys(f"line {i}")]
    held = CuckooFilter.sized(2000)
    held.insert(keys[:2000])
    assert held.contains(keys[:2000]).all() and held.contains(keys[2000:]).mean() < 0.01
    held.delete(keys[:1000])
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).mean() < 0.01
    small = CuckooFilter.sized(4)
    small.insert(keys)
    assert CuckooFilter.from_bytes(small.to_bytes()).contains(keys).all()


def test_empty_tables(spark):
    empty = documents(spark, [])
    references = line_references(empty)
    assert near_duplicates(empty).count() == exact_duplicates(empty).count() == 0
    assert drop_common_lines(empty, references, common_line_filters(references)).count() == 0


def test_long_texts_read_in_pieces_give_the_same_words_and_ngrams(monkeypatch):
    """Made-up texts with words and n-grams across the borders of pieces."""
    draw = random.Random(3)
    texts = pa.array(["", None, "x" * 900, " ".join(draw.choice(["a", "Bc", "déf"]) for _ in range(500)), " \n", "end"])
    whole = [s.tolist() for s in shingle_sets(texts)], np.concatenate(list(ngram_counts(texts, 64, (1, 3, 4))))
    shingles_module.powers.cache_clear()
    monkeypatch.setattr(shingles_module, "BLOCK_BYTES", 7)
    monkeypatch.setattr(subwords, "_BLOCK_BYTES", 11)
    assert [s.tolist() for s in shingle_sets(texts)] == whole[0]
    assert (np.concatenate(list(ngram_counts(texts, 64, (1, 3, 4)))) == whole[1]).all()


def test_near_duplicates_stay_the_same_when_buckets_fill_many_blocks(spark, texts, monkeypatch):
    expected = sorted(near_duplicates(documents(spark, texts)).collect())
    monkeypatch.setattr(near_duplicates_module, "COMPARED_BYTES", 1 << 10)
    assert sorted(near_duplicates(documents(spark, texts)).collect()) == expected


def test_every_text_outside_the_largest_component_meets_all_others(spark):
    size = 60
    members = spark.range(size).selectExpr(
        "id", "IF(id < 40, 0, id) AS component", f"{size * 1000}L AS bucket_size",
        "named_struct('size', 40000L, 'component', 0L) AS largest")
    with_blocks = members.select("id", "component", F.inline(near_duplicates_module._meetings(4000 * 8)))
    rows = with_blocks.collect()
    groups = {}
    for row in rows:
        groups.setdefault((row.home, row.guest), []).append(row.id)
    met = {(a, b) for ids in groups.values() for a in ids for b in ids}
    assert all((a, b) in met for a in range(40, size) for b in range(size))
    assert len(rows) == len({tuple(r) for r in rows})
    # A text of the largest component is copied once per guest block, not once per home.
    assert max(sum(r.id == i for r in rows) for i in range(40)) == 5


def test_links_of_a_very_common_text_are_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        links = spark.range(1, 200_000).selectExpr("IF(id % 3 = 0, id, 0) AS a", "id + 1 AS b").repartition(8)
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        joined = components._join_on_a(links, smallest)
        assert len(joined.collect()) == 199_999
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
