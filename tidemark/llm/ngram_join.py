"""Documents with nearly equal n-gram sets, by joins of prefix trees.

Every text becomes its set of three-word shingles, held as ascending hashes; that is the
one order of shingles all sets follow. Equal sets form one class and go on as one. Sets
that meet in a task are stored in a prefix tree, where common beginnings are kept once. A
set is compared with all others in one descent: the overlap with a shared beginning is
counted once for all sets below it, and a subtree is left as soon as the lengths that
remain can't lead to a link.

Which sets must meet follows from their differences. Sets of about n shingles that link
differ in at most n / 9.5 of them, so if hashes are cut into two more ranges than that, two
ranges at least are equal in both. Each set is therefore marked by the shingles of each of
its ranges, and linked sets always share a mark:

1. Every set goes to one tree, named by the smallest id it shares a mark with.
2. Marks whose sets met in different trees and are still in different components get a
   tree of their own, in which only the sets outside the largest component are looked up.

Large groups are split over several trees of bounded size, so no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mix, shingle_sets
from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

WORDS = 3
#: A link needs 100 * shared shingles >= 90 * shingles in either set.
SHARED, EITHER = 100, 90
TREE_BYTES = 8 << 20

#: Largest set size of each size class. A set links only within its class and with the classes beside it.
_CLASS_ENDS = [1]
while _CLASS_ENDS[-1] < 1 << 40:
    _CLASS_ENDS.append((_CLASS_ENDS[-1] + 1) * SHARED // EITHER)


def most_differences(size_class: int) -> int:
    """Most shingles that only one of two linked sets has, if neither is above the class."""
    return 2 * _CLASS_ENDS[size_class] * (SHARED - EITHER) // (SHARED + EITHER)


def set_marks(shingles: np.ndarray) -> np.ndarray:
    """Marks of an ascending set of hashes. Different sets that link have one in common.

    With two ranges more than there can be differences, two ranges are equal in both sets.
    Either one of them holds shingles, which make a mark, or both are empty, and each pair
    of empty ranges makes a mark too.
    """
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    marks = []
    own = bisect_left(_CLASS_ENDS, len(shingles))
    for size_class in (own, own + 1):
        differences = most_differences(size_class)
        if not len(shingles) or not differences:
            continue
        ranges = differences + 2
        cuts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
        ends = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
        number = np.arange(ranges, dtype=np.uint64) + np.uint64(size_class << 40)
        filled = ends[1:] > ends[:-1]
        marks.append(mix((sums[ends[1:]] - sums[ends[:-1]])[filled] ^ mix(number[filled])))
        empty = number[~filled]
        if len(empty) > 1:
            left, right = np.triu_indices(len(empty), 1)
            marks.append(mix(mix(empty[left]) + empty[right]))
    return np.concatenate(marks) if marks else np.zeros(0, np.uint64)


class PrefixTree:
    """Ascending sets in a tree whose edges hold the shingles between two branchings.

    Nodes are numbered level by level, so the children of a node have consecutive numbers.
    """

    def __init__(self, sets: list[np.ndarray]):
        rows = sorted(range(len(sets)), key=lambda row: sets[row].astype(">u8").tobytes())
        sizes = np.array([len(sets[row]) for row in rows])
        common = np.zeros(len(rows), int)
        for i in range(1, len(rows)):
            length = min(sizes[i - 1], sizes[i])
            differs = sets[rows[i - 1]][:length] != sets[rows[i]][:length]
            common[i] = differs.argmax() if differs.any() else length
        nodes, edges = [], []
        level = [(0, len(rows), 0)]
        while level:
            below = []
            for first, last, start in level:
                inner = common[first + 1 : last]
                end = inner.min() if len(inner) else sizes[first]
                edges.append(sets[rows[first]][start:end])
                cuts = [first, *(first + 1 + np.flatnonzero(inner == end)), last] if len(inner) else []
                nodes.append((end, sizes[first:last].min(), sizes[first:last].max(), max(0, len(cuts) - 1), rows[first]))
                below += [(a, b, end) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            level = below
        self.depth, self.smallest, self.largest, self.n_children, self.row = np.array(nodes).T
        self.children = 1 + np.cumsum(self.n_children) - self.n_children
        self.edge_size = np.array([len(edge) for edge in edges])
        self.edge_start = np.cumsum(self.edge_size) - self.edge_size
        self.shingles = np.concatenate(edges)
        self.last = np.array([edge[-1] if len(edge) else 0 for edge in edges], np.uint64)

    def linked(self, shingles: np.ndarray) -> np.ndarray:
        """Rows of all sets that link with the given one."""
        found = []
        nodes, shared, passed = np.zeros(1, int), np.zeros(1, int), np.zeros(1, int)
        while len(nodes):
            sizes = self.edge_size[nodes]
            before = np.cumsum(sizes) - sizes
            edge = self.shingles[np.repeat(self.edge_start[nodes] - before, sizes) + np.arange(sizes.sum())]
            place = np.searchsorted(shingles, edge)
            hits = np.concatenate([[0], np.cumsum(shingles[np.minimum(place, len(shingles) - 1)] == edge)])
            shared = shared + hits[before + sizes] - hits[before]
            # Shingles up to the end of the edge can't be shared any more.
            passed = np.maximum(passed, np.where(sizes > 0, np.searchsorted(shingles, self.last[nodes], "right"), 0))
            rest = np.minimum(len(shingles) - passed, self.largest[nodes] - self.depth[nodes])
            alive = (SHARED + EITHER) * (shared + rest) >= EITHER * (len(shingles) + self.smallest[nodes])
            nodes, shared, passed = nodes[alive], shared[alive], passed[alive]
            children = self.n_children[nodes]
            found.append(self.row[nodes[children == 0]])
            before = np.cumsum(children) - children
            shared, passed = np.repeat(shared, children), np.repeat(passed, children)
            nodes = np.repeat(self.children[nodes] - before, children) + np.arange(children.sum())
        return np.concatenate(found)


def joining_links(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between sets of different components, enough of them to join those components.

    Every set outside the most common component is looked up, so no link is missed that
    would join two of them.
    """
    joined = np.unique(components, return_inverse=True)[1]
    if not joined.any():
        return []
    tree = PrefixTree(sets)
    main = np.bincount(joined).argmax()
    links = []
    for row in [np.flatnonzero(joined == main)[0], *np.flatnonzero(joined != main)]:
        if links and joined[row] == main:
            continue
        for other in tree.linked(sets[row]):
            if joined[other] != joined[row]:
                links.append((int(ids[row]), int(ids[other])))
                old, new = (joined[row], joined[other]) if joined[other] == main else (joined[other], joined[row])
                joined[joined == old] = new
    return links


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"], WORDS))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_hash": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "marks": pa.array([set_marks(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "id": batch["doc_id"],
            "shingles": pa.array([s.tobytes() for s in shingle_sets(batch["text"], WORDS)], pa.binary()),
        })


def _join_tree(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("id").sort_values("id")
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    links = joining_links(rows["id"].to_numpy(), rows["component"].to_numpy(), sets)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _trees(n_shingles) -> F.Column:
    return F.ceil(n_shingles * 8 / TREE_BYTES).cast("int")


def _tree_of(trees) -> F.Column:
    return F.pmod(F.xxhash64("id"), trees).cast("int")


def _numbers(count) -> F.Column:
    return F.sequence(F.lit(0), count - 1)


def ngram_components(documents: DataFrame) -> DataFrame:
    """Group documents by links between nearly equal n-gram sets.

    Reads `doc_id` and the whole `text`; other columns are ignored. Returns per row
    `doc_id`, `n_shingles` and `component_id`, the smallest id that can be reached by
    links. Null, empty and blank texts have no shingles and link with nothing; a text of
    one or two words links only with the same words. Rows that share a `doc_id` count as
    one document with several texts. A task holds the shingles of its longest text, about
    40 bytes for each byte of a text.
    """
    marked = stored(
        documents.select("doc_id", "text").mapInArrow(_mark, "doc_id long, n_shingles long, set_hash binary, marks array<long>"),
        "marked_sets",
    )
    filled = marked.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("set_hash").agg(F.min("doc_id").alias("id")), "set_classes")
    members = (
        filled.withColumnRenamed("doc_id", "id").join(classes, ["set_hash", "id"], "left_semi")
        .select("id", "n_shingles", F.explode("marks").alias("mark"))
    )
    common = members.groupBy("mark").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest <> highest")
    members = stored(members.join(stored(common.select("mark", "lowest"), "common_marks"), "mark"), "marked_members")

    homes = stored(members.groupBy("id").agg(F.min("lowest").alias("home"), F.max("n_shingles").alias("n_shingles")), "homes")
    sets = stored(
        documents.select("doc_id", "text").join(homes, F.col("doc_id") == F.col("id"), "left_semi")
        .mapInArrow(_sets, "id long, shingles binary"),
        "compared_sets",
    )
    trees = stored(homes.groupBy("home").agg(_trees(F.sum("n_shingles")).alias("trees")), "trees")
    homes = stored(homes.join(trees, "home").withColumn("tree", _tree_of(F.col("trees")))
                   .withColumn("met_in", F.xxhash64("home", "tree")), "placed_sets")
    # The set that names a group is in each of its trees, so that most sets of large groups join through it.
    named = trees.where("trees > 1").select("home", F.explode(_numbers(F.col("trees"))).alias("tree"), F.col("home").alias("id"))
    links = stored(
        homes.select("home", "tree", "id").union(named).join(sets, "id").withColumn("component", F.col("id"))
        .groupBy("home", "tree").applyInPandas(_join_tree, "a long, b long"),
        "tree_links",
    )
    joined = stored(connected_components(links), "first_components")

    members = members.select("mark", "id", "n_shingles").join(homes.select("id", "met_in"), "id").join(joined, "id", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "id")), "labelled_members")
    apart = stored(
        members.groupBy("mark", "component").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("n_shingles"),
            F.min("met_in").alias("low"), F.max("met_in").alias("high"))
        .groupBy("mark").agg(
            F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("n_components"),
            F.min("low").alias("low"), F.max("high").alias("high"),
            F.sum("n_shingles").alias("all"), F.max(F.struct("n", "n_shingles"))["n_shingles"].alias("most"))
        .where("n_components > 1 AND low <> high")
        .select("mark", "main", _trees(F.col("all")).alias("trees"), F.greatest(F.lit(1), _trees(F.col("all") - F.col("most"))).alias("lookups")),
        "marks_apart",
    )
    members = members.select("mark", "id", "component").join(apart, "mark")
    held = members.select("mark", "id", "component", _tree_of(F.col("trees")).alias("tree"), F.explode(_numbers(F.col("lookups"))).alias("lookup"))
    looked_up = members.where("component <> main").select(
        "mark", "id", "component", F.explode(_numbers(F.col("trees"))).alias("tree"), _tree_of(F.col("lookups")).alias("lookup"))
    rest = (
        held.union(looked_up).join(sets, "id").groupBy("mark", "tree", "lookup").applyInPandas(_join_tree, "a long, b long")
    )
    components = stored(connected_components(links.union(rest)), "components")
    classes = stored(
        classes.join(components, "id", "left").select("set_hash", F.coalesce("component", "id").alias("component_id")), "set_components")
    return marked.join(classes, "set_hash", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def run_ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents of the `documents` table with nearly equal n-gram sets."""
    return ngram_components(read_table(spark, tables_dir, "documents"))
