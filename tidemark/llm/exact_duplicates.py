"""Exact duplicate texts by composable polynomial fingerprints and chunkwise comparison.

A fingerprint is the text's bytes read as a polynomial modulo two primes. Chunks are
hashed side by side and combined by shifting each one by the length before it, so a huge
text needs no sequential pass. Texts with equal fingerprints and lengths are then compared
chunk by chunk; only a group in which some chunk differs is divided further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType

from tidemark.llm.shingles import text_blocks
from tidemark.llm.tables import broadcast_if_small, stored
from tidemark.sources.tables import read_table

CHUNK_BYTES = 1 << 16
PRIMES = (2**31 - 1, 2**31 - 19)
BASE = 1_000_003


def _chunk_powers(prime: int) -> np.ndarray:
    values = np.ones(CHUNK_BYTES, np.uint64)
    for i in range(1, CHUNK_BYTES):
        values[i] = int(values[i - 1]) * BASE % prime
    return values


_POWERS = {prime: _chunk_powers(prime) for prime in PRIMES}


def combine(left: int, left_bytes: int, right: int) -> int:
    """Fingerprint of two joined pieces, from theirs and the length of the left one."""
    parts = [
        ((left >> shift) % 2**31 + pow(BASE, left_bytes, prime) * ((right >> shift) % 2**31)) % prime
        for prime, shift in zip(PRIMES, (31, 0), strict=True)
    ]
    return parts[0] << 31 | parts[1]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One 62-bit fingerprint per text; null and empty texts have 0."""
    result = np.zeros(len(texts), np.int64)
    for first, data, offsets in text_blocks(texts):
        lengths = np.diff(offsets)
        chunks = -(-lengths // CHUNK_BYTES)
        if not chunks.sum():
            continue
        rows = np.repeat(np.arange(len(lengths)), chunks)
        order = np.arange(len(rows)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        starts = offsets[:-1][rows] + order * CHUNK_BYTES
        within = np.arange(len(data)) - np.repeat(starts, np.diff([*starts, len(data)]))
        values = data.astype(np.uint64) + np.uint64(1)
        for prime, shift in zip(PRIMES, (31, 0), strict=True):
            hashes = np.add.reduceat(values * _POWERS[prime][within], starts) % np.uint64(prime)
            shifts = np.array([pow(BASE, CHUNK_BYTES * k, prime) for k in range(chunks.max())], np.uint64)
            hashes = hashes * shifts[order] % np.uint64(prime)
            filled = np.flatnonzero(chunks)
            whole = np.add.reduceat(hashes, (np.cumsum(chunks) - chunks)[filled]) % np.uint64(prime)
            result[first + filled] |= whole.astype(np.int64) << shift
    return result


@F.arrow_udf(LongType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints(texts))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group equal texts and keep the row with the largest `doc_id` of each group.

    Reads `doc_id` and `text` and ignores other columns; a null text equals an empty one.
    Returns per row `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`. Rows that
    repeat both `doc_id` and text are counted each, and all are marked kept if one is.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marks = stored(
        texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                     _fingerprint("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256")),
        "fingerprints",
    )
    same = ["fingerprint", "n_bytes"]
    # Aggregates are stored before they are joined, so that Spark can split a fingerprint shared by very many rows.
    repeated = stored(marks.groupBy(*same).count().where("count > 1 AND n_bytes > 0").select(*same), "repeated_fingerprints")
    suspects = marks.join(repeated, same).select("doc_id", *same).distinct()
    # The text becomes an array of its chunks before rows are made of them, so no row carries more than a chunk.
    numbers = F.sequence(F.lit(0), ((F.col("n_bytes") - 1) / CHUNK_BYTES).cast("int"))
    chunks = F.transform(numbers, lambda i: F.substring("bytes", i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    differing = stored(
        texts.join(suspects, "doc_id").where(F.octet_length("text") == F.col("n_bytes"))
        .select(*same, F.col("text").cast("binary").alias("bytes")).select(*same, F.posexplode(chunks).alias("chunk", "part"))
        .groupBy(*same, "chunk").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        .where("low <> high").select(*same, F.lit(True).alias("differs")).distinct(),
        "fingerprint_collisions",
    )
    marks = marks.join(broadcast_if_small(differing), same, "left")
    # A group with differing chunks is divided by its texts' digests; all others stay whole.
    marks = marks.withColumn("part", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    groups = stored(marks.groupBy(*same, "part").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "equal_texts")
    return marks.join(groups, [*same, "part"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts of the `documents` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
