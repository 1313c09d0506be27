"""The n-gram join against a comparison of all pairs, on small made-up texts with odd rows."""

import random

import numpy as np
import pytest

from tidemark.llm import ngram_join
from tidemark.llm.ngram_join import PrefixTree, joining_links, ngram_components, set_marks

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def linked(a, b):
    return 100 * len(a & b) >= 90 * len(a | b)


def random_sets(seed, groups=30, copies=6):
    """Made-up hash sets: copies of a few sets of very different sizes with up to 14 % of values exchanged."""
    draw = np.random.default_rng(seed)
    for _ in range(groups):
        base = np.unique(draw.integers(0, 1 << 64, draw.choice([1, 5, 11, 12, 20, 40, 300, 900]), np.uint64))
        yield base
        for _ in range(copies):
            changed = draw.random(len(base)) < draw.uniform(0, 0.07)
            yield np.unique(np.concatenate([base[~changed], draw.integers(0, 1 << 64, changed.sum(), np.uint64)]))


def test_linked_sets_share_a_mark_and_are_found_in_the_tree():
    sets = list(random_sets(3))
    plain = [set(s.tolist()) for s in sets]
    marks = [set(set_marks(s).tolist()) for s in sets]
    tree = PrefixTree(sets)
    links = 0
    for i, s in enumerate(sets):
        expected = {j for j, other in enumerate(plain) if linked(plain[i], other)}
        assert set(tree.linked(s).tolist()) == expected
        assert all(plain[i] == plain[j] or marks[i] & marks[j] for j in expected)
        links += len(expected) - 1
    assert links > 200


def test_sets_in_few_ranges_share_a_mark():
    """Small sets often leave ranges empty; all pairs that differ in one value must still share a mark."""
    draw = np.random.default_rng(11)
    for _ in range(3000):
        base = np.unique(draw.integers(0, 1 << 64, draw.integers(10, 13), np.uint64))
        assert set(set_marks(base).tolist()) & set(set_marks(np.delete(base, draw.integers(len(base)))).tolist())


def test_links_join_components_but_not_all_pairs():
    sets = [np.arange(100, dtype=np.uint64)] * 6 + [np.arange(500, 600, dtype=np.uint64)]
    links = joining_links(np.arange(7), np.array([0, 0, 0, 3, 4, 4, 6]), sets)
    assert len(links) == 2 and not any(6 in link for link in links)


def shingles(text):
    words = (text or "").translate(LOWER).split(" ")
    words = [w for part in words for w in part.split("\n") if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and linked(a, b):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("tree_bytes", [8 << 20, 2000])
def test_components_equal_brute_force(spark, monkeypatch, tree_bytes):
    """Also when groups are split over many small trees."""
    monkeypatch.setattr(ngram_join, "TREE_BYTES", tree_bytes)
    draw = random.Random(5)
    word = lambda: draw.choice("alpha Beta gamma délta eps zeta Eta theta iota kappa".split()) + str(draw.randrange(40))
    texts = [None, "", " \n", "one", "One", "one two", "two one", "word " * 30_000, "Word\n" * 30_000]
    for _ in range(12):
        words = [word() for _ in range(draw.randrange(12, 200))]
        for _ in range(9):
            edited = list(words)
            for _ in range(draw.randrange(len(words) // 40 + 2)):
                edited[draw.randrange(len(edited))] = word()
            texts.append(draw.choice(" \n").join(edited))
    rows = [(i, text, None, -1) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, component_id long")
    assert sorted(tuple(r) for r in ngram_components(documents).collect()) == components(texts)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (4, "a b c d"), (3, "a b c d"), (3, "a b c d")]
    got = ngram_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (3, 3), (3, 3), (4, 3)]
