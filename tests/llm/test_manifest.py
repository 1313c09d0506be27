"""The dataset manifest against trees built by hand, on made-up documents with odd rows."""

import hashlib

import numpy as np
import pytest

from tidemark.llm import manifest
from tidemark.llm.manifest import addresses, build_manifest, read_block, tree_size, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root and, per leaf, the siblings on its path."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for i in under[node]:
                    paths[i].append(("".join(nodes[j] for j in run if j < node), "".join(nodes[j] for j in run if j > node)))
        under = [[i for node in run for i in under[node]] for run in runs]
        nodes = [digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], paths


def expected(rows, received):
    sources = sorted({r[1] for r in rows}, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        trees[source] = own, *tree([leaf(r) for r in own])
    root, above = tree([trees[s][1] for s in sources])
    for source, tail in zip(sources, above, strict=True):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths, strict=True):
            node = leaf(received[row[0]])
            for before, after in path + tail:
                node = digest(before, node, after)
            yield row[0], leaf(row), subroot, root, digest(*(b + a for b, a in path + tail)), node, node == root


def test_proofs_equal_trees_built_by_hand(spark):
    counts = {None: 5, "a": 1, "": 4, "é": 28, "web": 800}
    rows = [(i, source, None if i % 7 else "en", i % 5 or None, [None, "", "x\ny", "é\n" * 9000, "plain"][i % 5], "clash", 1)
            for i, source in enumerate(s for s, n in counts.items() for _ in range(n))]
    tampered = [(*r[:4], r[4] and r[4].replace("\n", ""), *r[5:]) if r[0] % 2 else r for r in rows]
    made = build_manifest(spark.createDataFrame(rows, SCHEMA))
    got = verify_documents(made, spark.createDataFrame(tampered, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, {r[0]: r for r in tampered}))


@pytest.mark.parametrize(("height", "leaves"), [(1, 30), (2, 90), (2, 82), (3, 1), (3, 28)])
def test_paths_through_several_layers_of_blocks(monkeypatch, height, leaves):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)
    digests = [digest(str(i)) for i in range(leaves)]
    root, paths = tree(digests)
    layers, level = [], digests
    while len(level) > 1 or not layers:
        size, tall = len(level), manifest.block_height(len(level))
        blocks = [read_block(manifest.build_block(level[i : i + 3**height], tall)) for i in range(0, size, 3**height)]
        layers.append((blocks, tall))
        level = [block[0] for block in blocks]
    assert level == [root]
    for place, path in enumerate(paths):
        found = []
        for blocks, tall in layers:
            found.append(manifest.sibling_path(blocks[place // 3**height], tall, place % 3**height))
            place //= 3**height
        assert ";".join(filter(None, found)) == ";".join(",".join(step) for step in path)


def test_addresses_split_trees_at_half_height():
    assert [level.tolist() for level in addresses(2)] == [[0], [1, 2, 3]]
    assert [level.tolist() for level in addresses(3)] == [[0], [1, 5, 9], [2, 3, 4, 6, 7, 8, 10, 11, 12]]
    for levels in range(1, 8):
        assert sorted(np.concatenate(addresses(levels)).tolist()) == list(range(tree_size(levels)))


def test_missing_unknown_and_repeated_documents(spark):
    rows = [(1, "a", "en", 1, "x", None, 0), (2, "a", "en", 1, "y", None, 0), (2, "a", "en", 1, "y", None, 0), (None, None, None, None, None, None, 0)]
    made = build_manifest(spark.createDataFrame(rows, SCHEMA))
    same = verify_documents(made, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(same) == 4 and all(r.verified for r in same)
    other = verify_documents(made, spark.createDataFrame([*rows[1:], (9, "a", "en", 1, "z", None, 0)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.verified, r.leaf is None) for r in other) == [
        (0, True, False), (1, False, False), (2, True, False), (2, True, False), (9, False, True)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert verify_documents(build_manifest(empty), empty).count() == 0
