"""Near-duplicate documents by SetSketch registers, likelihood and exact verification.

Every text becomes its set of distinct five-word shingles. Texts with equal sets form one
class, and only one text of a class goes on. A SetSketch of its set holds, per register,
the truncated logarithm of the smallest of exponentially distributed hashes; sketches of
parts merge by the register-wise maximum. Texts that agree on all registers of a band are
candidates:

1. Each band bucket compares its members with one of them. A likelihood test on the two
   sketches discards hopeless pairs; the others are verified on their full sets.
2. Buckets that still hold texts of different components compare those outside the largest
   component with all others, block by block inside the tasks, and return only links that
   join components.

So copies never expand into all their pairs, yet texts that share a bucket are linked if
their sets demand it. With 32 bands of 4 registers, two texts at similarity 0.75 share no
bucket with a probability under 0.00001.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import shingle_sets
from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

BANDS = 32
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
#: A link needs SIMILAR[0] * shared shingles >= SIMILAR[1] * shingles in either text.
SIMILAR = (100, 75)
REGISTER_BASE = 1.1
REGISTER_RATE = 20.0
#: A pair is discarded if its best similarity is exp(12) times likelier than the least one for a link.
MAX_LOG_RATIO = 12.0
COMPARED_BYTES = 32 << 20

_MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_BLOCK = 1 << 16


def sketch_registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of each set, one row of bytes per set; zeros for an empty set.

    A large set is sketched in parts, so memory beyond the sets stays within a block.
    """
    registers = np.zeros((len(sets), REGISTERS), np.uint8)
    parts = [(i, s[j : j + _SKETCH_BLOCK]) for i, s in enumerate(sets) for j in range(0, len(s), _SKETCH_BLOCK)]
    first = 0
    while first < len(parts):
        last, size = first, 0
        while last < len(parts) and size + len(parts[last][1]) <= _SKETCH_BLOCK:
            size += len(parts[last][1])
            last += 1
        rows = [i for i, _ in parts[first:last]]
        hashes = [part for _, part in parts[first:last]]
        starts = np.cumsum([0, *(len(part) for part in hashes[:-1])])
        hashes = np.concatenate(hashes)
        smallest = np.empty((len(rows), REGISTERS))
        for k, multiplier in enumerate(_MULTIPLIERS):
            smallest[:, k] = np.minimum.reduceat((hashes * multiplier) >> np.uint64(11), starts)
        exponential = -np.log1p(-(smallest + 0.5) / 2**53) / REGISTER_RATE
        values = np.clip(np.floor(1 - np.log(exponential) / np.log(REGISTER_BASE)), 0, 255).astype(np.uint8)
        registers[rows] = merge_sketches(registers[rows], values)
        first = last
    return registers


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sketch of the union of two sets."""
    return np.maximum(left, right)


def _log_likelihood(similarity, above, below, equal, share):
    """Of a Jaccard similarity, given how many registers of a first sketch are above, below and equal."""
    differs = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (REGISTER_BASE - 1) / REGISTER_BASE) / np.log(REGISTER_BASE)
    first, second = differs(share - (1 - share) * similarity), differs(1 - share - share * similarity)
    return above * np.log(first) + below * np.log(second) + equal * np.log(np.clip(1 - first - second, 1e-9, 1))


def may_be_similar(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Which pairs of sketches could belong to sets at the least similarity for a link or above."""
    least = SIMILAR[1] / SIMILAR[0]
    above, below = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    given = above, below, left.shape[1] - above - below, (n_left / (n_left + n_right))[:, None]
    best = _log_likelihood(np.linspace(0, least, 40)[None, :], *given).max(axis=1)
    return best - _log_likelihood(least, *given)[:, 0] <= MAX_LOG_RATIO


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_hash": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "registers": pa.array([r.tobytes() for r in sketch_registers(sets)], pa.binary()),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "id": batch["doc_id"],
            "shingles": pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary()),
        })


@F.pandas_udf(BooleanType())
def _plausible(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.Series:
    rows = lambda column: np.frombuffer(b"".join(column), np.uint8).reshape(-1, REGISTERS)
    return pd.Series(may_be_similar(rows(left), rows(right), n_left.to_numpy(float), n_right.to_numpy(float)))


def _linked(shared, n_left, n_right):
    return SIMILAR[0] * shared >= SIMILAR[1] * (n_left + n_right - shared)


@F.pandas_udf(BooleanType())
def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right, strict=True))
    return pd.Series([bool(_linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))) for a, b in pairs])


def joining_links(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets of different components, enough of them to join those components."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    hashes, members = np.unique(np.concatenate(sets), return_inverse=True)
    found, counts = np.unique(components, return_counts=True)
    common = found[counts.argmax()]
    joined = components.copy()
    links = []
    for row in np.flatnonzero(components != common):
        present = np.zeros(len(hashes), np.int64)
        present[members[starts[row] : starts[row] + sizes[row]]] = 1
        similar = _linked(np.add.reduceat(present[members], starts), sizes[row], sizes)
        for other in np.flatnonzero(similar & (joined != joined[row])):
            if joined[other] != joined[row]:
                links.append((int(ids[row]), int(ids[other])))
                joined[joined == joined[other]] = joined[row]
    return links


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    links = joining_links(rows["id"].to_numpy(), rows["component"].to_numpy(), sets)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _meetings(block_bytes: int):
    """The blocks in which a text of a split bucket is compared, as pairs of a home and a guest block.

    Every text has a home. Only texts outside the bucket's largest component travel: they visit
    all homes, together with the others of their guest block. So the many texts that are
    already joined aren't copied for each block, and a task holds two blocks at most.
    """
    blocks = lambda shingles: F.ceil(shingles * 8 / block_bytes).cast("int")
    homes, guests = blocks(F.col("bucket_size")), blocks(F.col("bucket_size") - F.col("largest.size"))
    own = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    pair = lambda home, guest: F.struct(home.alias("home"), guest.alias("guest"))
    received = F.transform(F.sequence(F.lit(0), guests - 1), lambda guest: pair(own(homes), guest))
    visited = F.transform(F.sequence(F.lit(0), homes - 1), lambda home: pair(home, own(guests)))
    stays = F.col("component") == F.col("largest.component")
    return F.when(stays, received).otherwise(F.array_distinct(F.concat(received, visited)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Reads `doc_id` and the whole `text`; other columns are ignored. Returns per row
    `doc_id`, `n_shingles`, `component_id` (the smallest id of the group) and `kept`
    (whether it is that id). Null, empty and blank texts have no shingles and link with
    nothing; a text of one to four words links only with the same word sequence. Rows
    that share a `doc_id` count as one document with several texts. A very long text takes
    one task some ten times its size in memory, and time in proportion to its length.
    """
    sketches = stored(
        documents.select("doc_id", "text").mapInArrow(
            _sketch, "doc_id long, n_shingles long, set_hash binary, registers binary"
        ),
        "sketches",
    )
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Aggregates are stored before they are joined, so that Spark can split a key shared by very many rows.
    classes = stored(
        filled.groupBy("set_hash").agg(F.min("doc_id").alias("id"), F.count("doc_id").alias("n_texts")), "text_classes")
    distinct = stored(
        filled.withColumnRenamed("doc_id", "id").join(classes.select("set_hash", "id"), ["set_hash", "id"]).dropDuplicates(["set_hash"])
        .select("id", "n_shingles", "registers"),
        "distinct_texts",
    )
    same = (filled.join(classes.where("n_texts > 1"), "set_hash")
            .select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a <> b"))

    width = BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("registers", i * width + 1, F.lit(width)).alias("band_registers")))
    members = distinct.select("id", "n_shingles", F.inline(bands))
    # Flipping the id's bits by a mask of the band gives each band another hub in a group of similar texts.
    mask = F.xxhash64("band").bitwiseAND((1 << 63) - 1)
    bucket = ["band", "band_registers"]
    buckets = stored(
        members.groupBy(*bucket)
        .agg(F.count("id").alias("n_members"), F.min(F.col("id").bitwiseXOR(mask)).alias("first"))
        .where("n_members > 1").select(*bucket, "n_members", F.col("first").bitwiseXOR(mask).alias("hub")),
        "buckets",
    )
    members = stored(members.join(buckets, bucket), "band_members")

    sketch = lambda side: distinct.select(
        F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}"))
    pairs = members.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = (
        pairs.join(sketch("a"), "a").join(sketch("b"), "b")
        .where(F.least("n_a", "n_b") * SIMILAR[0] >= F.greatest("n_a", "n_b") * SIMILAR[1])
        .where(_plausible("registers_a", "registers_b", "n_a", "n_b"))
        .select("a", "b")
    )
    pairs = stored(pairs, "candidate_pairs")
    compared = members.where("n_members > 2").select("id").union(pairs.select("a")).union(pairs.select("b")).distinct()
    sets = stored(
        documents.select("doc_id", "text").join(compared, F.col("doc_id") == F.col("id"), "left_semi")
        .mapInArrow(_sets, "id long, shingles binary"),
        "compared_sets",
    )
    set_of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}"))
    links = stored(
        pairs.join(set_of("a"), "a").join(set_of("b"), "b").where(_similar("set_a", "set_b")).select("a", "b"),
        "similar_pairs",
    )

    joined = connected_components(links)
    members = members.where("n_members > 2").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = stored(members.select("id", "n_shingles", "component", *bucket), "labelled_members")
    split = stored(
        members.groupBy(*bucket, "component").agg(F.sum("n_shingles").alias("size")).groupBy(*bucket)
        .agg(F.count("component").alias("n_components"), F.max(F.struct("size", "component")).alias("largest"),
             F.sum("size").alias("size"))
        .where("n_components > 1").select(*bucket, "size", "largest"),
        "split_buckets",
    )
    rest = (
        members.join(split.withColumnRenamed("size", "bucket_size"), bucket)
        .select("id", "component", *bucket, F.inline(_meetings(COMPARED_BYTES)))
        .join(sets, "id").groupBy(*bucket, "home", "guest").applyInPandas(_compare_blocks, "a long, b long")
    )
    components = connected_components(links.union(rest).union(same))
    component = F.coalesce("component", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
