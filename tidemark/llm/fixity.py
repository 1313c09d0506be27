"""Fixity audit of archive replicas by Merkle trees over ordered offset ranges.

Each record of an archive file is a leaf. Nodes cover ranges of offsets, a fixed number of
child ranges each, up to one root per file; a node's digest covers its children's in order.
Two replicas are compared from their roots downwards, and only below nodes that differ, so
the audit of intact files ends at the root and damage is found record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.tables import broadcast_if_small, stored

#: Offsets covered by a node above the records. Bounds what one group gathers.
RANGE_BYTES = 1 << 18
FANOUT = 64


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees of all files, records first, as stored tables.

    `records` has `file`, `offset` and `record` (its bytes). Every level has `file`,
    `position` (offset, then number of the range), `parent` and `digest`. Null records are
    hashed as empty ones and rows without file or offset are ignored. Records that share
    an offset count together. Only the digests move between tasks.
    """
    leaf = records.where("file IS NOT NULL AND offset IS NOT NULL").select(
        "file", F.col("offset").cast("long").alias("position"), F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"))
    leaf = leaf.groupBy("file", "position").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest"))
    levels = [stored(leaf.withColumn("parent", F.floor(F.col("position") / RANGE_BYTES)), "merkle_records")]
    last = (levels[0].agg(F.max("parent")).first()[0] or 0) if levels else 0
    while True:
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))
        joined = F.array_join(F.transform(children, lambda x: F.concat_ws(":", x["position"], x["digest"])), ",")
        nodes = levels[-1].groupBy("file", "parent").agg(F.sha2(joined, 256).alias("digest"))
        nodes = nodes.select("file", F.col("parent").alias("position"), "digest", F.floor(F.col("parent") / FANOUT).alias("parent"))
        levels.append(stored(nodes, "merkle_nodes"))
        if last == 0:
            return levels
        last //= FANOUT


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    side = lambda nodes, name: nodes.select("file", "position", F.col("digest").alias(name))
    return side(left, "left").join(side(right, "right"), ["file", "position"], "full").where(~F.col("left").eqNullSafe(F.col("right")))


def audit_replicas(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Records that differ between two trees of `merkle_tree`: `file`, `offset`, `status`.

    The status is `corrupt` if the bytes differ, `missing` if the replica lacks the record
    and `extra` if only the replica has it. Equal replicas give no rows.
    """
    height = max(len(original), len(replica))
    trees = [_raised(tree, height) for tree in (original, replica)]
    suspects = stored(_differing(trees[0][-1], trees[1][-1]).select("file", F.col("position").alias("parent")), "merkle_suspects")
    for level in range(height - 2, -1, -1):
        below = [tree[level].join(broadcast_if_small(suspects), ["file", "parent"], "left_semi") for tree in trees]
        differing = _differing(*below)
        if level:
            suspects = stored(differing.select("file", F.col("position").alias("parent")), "merkle_suspects")
    status = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").otherwise("corrupt")
    return differing.select("file", F.col("position").alias("offset"), status.alias("status"))


def _raised(tree: list[DataFrame], height: int) -> list[DataFrame]:
    """Repeat the roots of a lower tree, so that both have a node per file on every level."""
    return tree + [tree[-1]] * (height - len(tree))
