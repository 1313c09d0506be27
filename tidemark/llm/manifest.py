"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

A document's digest covers its fields. The documents of a source, by id, are the leaves of
a tree in which every node covers up to three others; the roots of all sources, by name,
are the leaves of one more tree, whose root stands for the dataset.

Trees are stored in blocks of a fixed height. Within a block the digests lie in van Emde
Boas order: the upper half of the tree first, then each tree below it, and every one of
these again by halves. So nodes on a path lie close together at any scale, and their
addresses follow from arithmetic alone. The roots of blocks are the leaves of further blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
BLOCK_HEIGHT = 6
BLOCK_NODES = ARITY**BLOCK_HEIGHT
#: Characters of a digest in hexadecimal form.
DIGEST = 64


class Manifest(NamedTuple):
    """`leaves` has a row per document, `blocks` one per lowest block with all that proofs need."""

    leaves: DataFrame
    blocks: DataFrame


def tree_size(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Place of every node in van Emde Boas order, one array per level from the root down."""
    if levels == 1:
        return [np.zeros(1, int)]
    upper, lower = levels // 2, levels - levels // 2
    starts = tree_size(upper) + np.arange(ARITY**upper) * tree_size(lower)
    return addresses(upper) + [(starts[:, None] + level).ravel() for level in addresses(lower)]


def block_height(n_nodes: int) -> int:
    """Height of the blocks of a tree with so many leaves; a tree that fits in one block may need less."""
    height = 0
    while height < BLOCK_HEIGHT and ARITY**height < n_nodes:
        height += 1
    return height


def build_block(digests: list[str], height: int) -> bytes:
    """Digests of a block's leaves and of all nodes above them, each at its address."""
    block = np.zeros(tree_size(height + 1), f"S{DIGEST}")
    nodes = digests
    for level in reversed(addresses(height + 1)):
        block[level[: len(nodes)]] = nodes
        nodes = [sha256("".join(nodes[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)]
    return block.tobytes()


def read_block(block: bytes) -> list[str]:
    """Digests by address, empty where the block has no node."""
    return np.frombuffer(block, f"S{DIGEST}").astype(str).tolist()


def sibling_path(digests: list[str], height: int, position: int) -> str:
    """Siblings of a leaf and of each node above it: `before,after` per level, joined by `;`."""
    steps = []
    for level in addresses(height + 1)[:0:-1]:
        first = position - position % ARITY
        run = [digests[address] for address in level[first : first + ARITY].tolist()]
        steps.append("".join(run[: position - first]) + "," + "".join(run[position - first + 1 :]))
        position //= ARITY
    return ";".join(steps)


def fold(digest: str, path: str) -> str:
    """Root that follows from a leaf's digest and its path of siblings."""
    for step in path.split(";") if path else ():
        before, after = step.split(",")
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


def _joined(lower: str, upper: str) -> str:
    return ";".join(path for path in (lower, upper) if path)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("number")
    n_nodes = int(rows["n_nodes"].iloc[0])
    height = block_height(n_nodes)
    digests = build_block(rows["digest"].tolist(), height)
    return pd.DataFrame({
        "tree": rows["tree"].iloc[:1], "block": rows["number"].iloc[:1] // BLOCK_NODES, "n_nodes": n_nodes,
        "root": digests[:DIGEST].decode(), "digests": digests,
    })


def _paths_below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            digests, height = read_block(row.digests), block_height(row.n_nodes)
            filled = min(row.n_nodes - row.block * BLOCK_NODES, BLOCK_NODES)
            paths = [_joined(sibling_path(digests, height, i), row.path) for i in range(filled)]
            yield pd.DataFrame({"tree": row.tree, "block": np.arange(filled) + row.block * BLOCK_NODES, "path": paths})


def _prove(leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    block = blocks.iloc[0]
    digests, height = read_block(block["digests"]), block_height(block["n_nodes"])
    paths = [_joined(sibling_path(digests, height, number % BLOCK_NODES), block["path"]) for number in leaves["number"]]
    folded = [fold(digest, path) if digest else None for digest, path in zip(leaves["received"], paths, strict=True)]
    return pd.DataFrame({
        "doc_id": leaves["doc_id"].astype("Int64"), "leaf": leaves["digest"], "subroot": block["subroot"], "root": block["dataset_root"],
        "proof_sha256": [sha256(path.replace(",", "").replace(";", "").encode()).hexdigest() for path in paths],
        "folded_root": folded, "verified": [root == block["dataset_root"] for root in folded],
    })


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of every `tree` from 0 in the given order, and count them as `n_nodes`.

    Rows are sorted in ranges, and each range continues where the one before it ends, so
    a tree may spread over any number of tasks.
    """
    columns = ["tree", *order]
    ranges = stored(
        nodes.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("place", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("place", 33)),
        "sorted_nodes",
    )
    counts = ranges.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    counts = counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("n_nodes"))
    return ranges.join(counts, ["tree", "range"]).withColumn("number", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _block() -> Column:
    return F.floor(F.col("number") / BLOCK_NODES).alias("block")


def _build_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all trees, one table per layer from the leaves up, and the root of every tree."""
    layers, roots = [], None
    columns = "tree string, block long, n_nodes long, root string, digests binary"
    while True:
        nodes = nodes.select("tree", "number", "n_nodes", "digest")
        layers.append(stored(nodes.groupBy("tree", _block()).applyInPandas(_build, columns), "manifest_blocks"))
        done = F.col("n_nodes") <= BLOCK_NODES
        finished = layers[-1].where(done).select("tree", F.col("root").alias("digest"))
        roots = roots.union(finished) if roots else finished
        above = layers[-1].where(~done)
        if above.isEmpty():
            return layers, roots
        nodes = above.select("tree", F.col("block").alias("number"), F.ceil(F.col("n_nodes") / BLOCK_NODES).alias("n_nodes"), F.col("root").alias("digest"))


def _block_paths(layers: list[DataFrame], tree_paths: DataFrame) -> DataFrame:
    """Path from the root of every lowest block upwards, given those of the trees' roots."""
    paths = None
    for blocks in reversed(layers):
        known = blocks.where(F.col("n_nodes") <= BLOCK_NODES).select("tree", "block").join(tree_paths, "tree")
        paths = known.union(paths) if paths else known
        if blocks is not layers[0]:
            columns = "tree string, block long, path string"
            paths = stored(blocks.join(paths, ["tree", "block"]).mapInPandas(_paths_below, columns), "manifest_paths")
    return paths


def document_digest() -> Column:
    """SHA-256 of a document's fields, each preceded by its length in bytes; a null is `-`."""
    fields = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in fields)), 256)


def build_manifest(documents: DataFrame) -> Manifest:
    """Digest every document and build the trees of all sources and the dataset.

    Reads the columns of FIELDS and ignores others. A null source is a source of its own,
    before all others; documents that share an id are ordered by digest. An empty table
    gives an empty manifest. Texts are only read by Spark's own hash function, so very
    long ones cost no memory beyond their row.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    digests = stored(documents.select(source, "doc_id", document_digest().alias("digest")), "document_digests")
    leaves = stored(_numbered(digests, "doc_id", "digest"), "manifest_leaves")
    layers, subroots = _build_trees(leaves)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("digest"))
    subroots = stored(_numbered(subroots, "source"), "manifest_sources")
    top, root = _build_trees(subroots)
    paths = _block_paths(top, root.select("tree", F.lit("").alias("path")))
    paths = top[0].join(paths, ["tree", "block"]).mapInPandas(_paths_below, "tree string, block long, path string")
    dataset_root = F.lit((root.first() or [None, None])[1]).cast("string").alias("dataset_root")
    sources = subroots.join(paths.select(F.col("block").alias("number"), "path"), "number")
    sources = stored(sources.select(F.col("source").alias("tree"), "path", F.col("digest").alias("subroot"), dataset_root), "manifest_sources")
    blocks = layers[0].join(_block_paths(layers, sources.select("tree", "path")), ["tree", "block"])
    blocks = blocks.join(sources.drop("path"), "tree")
    return Manifest(leaves, stored(blocks.drop("root"), "manifest"))


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check received documents against a manifest, each by its own digest and stored siblings.

    Returns per document of the manifest `doc_id`, `leaf`, `subroot`, `root`,
    `proof_sha256` (digest of all siblings on its path), `folded_root` (root that follows
    from the received document) and `verified`. A document that wasn't received has no
    folded root; one that the manifest doesn't list has only its id. Neither is verified.
    Documents that share an id are matched in the order of their digests.
    """
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    received = documents.select("doc_id", document_digest().alias("digest")).withColumn("copy", copy)
    received = received.select(F.col("doc_id").alias("received_id"), F.col("copy").alias("received_copy"), F.col("digest").alias("received"))
    listed = manifest.leaves.withColumn("copy", copy)
    same = F.col("doc_id").eqNullSafe(F.col("received_id")) & (F.col("copy") == F.col("received_copy"))
    matched = stored(listed.join(received, same, "full").drop("copy", "received_copy"), "matched_documents")
    columns = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    checked = (
        matched.where("tree IS NOT NULL").groupBy("tree", _block())
        .cogroup(manifest.blocks.groupBy("tree", "block")).applyInPandas(_prove, columns)
    )
    none = F.lit(None).cast("string")
    unknown = matched.where("tree IS NULL").select("received_id", none, none, none, none, none, F.lit(False))
    return checked.union(unknown)
