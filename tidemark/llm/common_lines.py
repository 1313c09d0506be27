"""Reversible removal of lines that many documents share.

An exact table counts in how many documents each line occurs, and documents can be added
to or removed from it. Sharded cuckoo filters hold the lines that are common, support the
same insertions and deletions and pick the few lines worth looking up, which the exact table
confirms. Filters that fit in a task's memory go to the texts; beyond that, the lines' digests go
to the filter of their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

MIN_DOCUMENTS = 10
KEYS_PER_SHARD = 100_000
SLOTS = 4
MAX_MOVES = 500
#: Filters of more bytes in all are not sent to every task; every line is then sent to its filter.
MAX_FILTER_BYTES = 64 << 20
#: About how many lines meet their filter in one group.
LINES_PER_GROUP = 500_000
FILTERS = "shard long, shards long, filter binary"
_SPACE = b" \t\n\v\f\r"


class CuckooFilter:
    """Approximate set of 16-byte keys with deletion. A filter that ran full contains everything."""

    def __init__(self, table: np.ndarray | None):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) * 2 / SLOTS))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy() if data else None)

    def to_bytes(self) -> bytes:
        return b"" if self.table is None else self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = len(self.table) - 1
        marks = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.int64)
        marks[marks == 0] = 1
        first = (keys[:, 0] >> np.uint64(8)).astype(np.int64) & mask
        return marks, first, first ^ (marks * 0x5BD1E995 & mask)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if self.table is None or not keys:
            return np.full(len(keys), self.table is None)
        marks, first, second = self._places(_as_integers(keys))
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: list[bytes]) -> None:
        if self.table is None or not keys:
            return
        mask = len(self.table) - 1
        for mark, *places in zip(*(x.tolist() for x in self._places(_as_integers(keys))), strict=True):
            for place in places:
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    break
            else:
                place = places[1]
                for move in range(MAX_MOVES):
                    slot = move % SLOTS
                    mark, self.table[place, slot] = int(self.table[place, slot]), mark
                    place ^= mark * 0x5BD1E995 & mask
                    free = np.flatnonzero(self.table[place] == 0)
                    if len(free):
                        self.table[place, free[0]] = mark
                        break
                else:
                    self.table = None
                    return

    def delete(self, keys: list[bytes]) -> None:
        """Remove keys that were inserted before."""
        if self.table is None or not keys:
            return
        for mark, *places in zip(*(x.tolist() for x in self._places(_as_integers(keys))), strict=True):
            for place in places:
                found = np.flatnonzero(self.table[place] == mark)
                if len(found):
                    self.table[place, found[0]] = 0
                    break


def _as_integers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _shards_of(keys: list[bytes], shards: int) -> np.ndarray:
    """Shard of each key, by its last four bytes, which the filters themselves don't use."""
    return np.frombuffer(b"".join(keys), ">u4")[3::4].astype(np.int64) % shards


def _shard(shards: int) -> Column:
    """The same shard as a column."""
    return F.conv(F.hex(F.substring("key", 13, 4)), 16, 10).cast("long") % shards


def line_keys(text: str | None) -> list[bytes]:
    """Digest of every line, stripped of ASCII white space and with A-Z lower-cased; empty for a blank line."""
    lines = (text or "").encode().lower().split(b"\n")
    return [hashlib.blake2b(key, digest_size=16).digest() if (key := line.strip(_SPACE)) else b"" for line in lines]


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            keys = [key for text in batch["text"][start : start + 500].to_pylist() for key in {*line_keys(text)} - {b""}]
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary())})


def line_references(documents: DataFrame) -> DataFrame:
    """In how many documents each line occurs: `key`, `n_documents`."""
    keys = documents.select("text").mapInArrow(_distinct_keys, "key binary")
    return keys.groupBy("key").agg(F.count("*").alias("n_documents"))


def update_references(references: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Reference counts after documents came or went; removing what was added restores the table."""
    changes = references.select("key", "n_documents")
    if added is not None:
        changes = changes.union(line_references(added))
    if removed is not None:
        changes = changes.union(line_references(removed).select("key", -F.col("n_documents")))
    return changes.groupBy("key").agg(F.sum("n_documents").alias("n_documents")).where("n_documents > 0")


def _refresh(place: tuple, filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    inserted, deleted = (changes["key"][changes["common"] == flag].tolist() for flag in (True, False))
    kept = CuckooFilter.from_bytes(filters["filter"].iloc[0]) if len(filters) else CuckooFilter.sized(len(inserted))
    kept.delete(deleted)
    kept.insert(inserted)
    return pd.DataFrame({"shard": [place[0]], "shards": [place[1]], "filter": [kept.to_bytes()]})


def common_line_filters(
    after: DataFrame, before: DataFrame | None = None, filters: DataFrame | None = None, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Cuckoo filters of the lines found in at least `min_documents` documents: `shard`, `shards`, `filter`.

    With the reference table and the filters from `before` a change, only lines that became
    common or ceased to be so are inserted or deleted. Filters are built anew, in more shards, once
    one of them ran full or they hold over twice the lines that they were made for.
    """
    common = after.where(F.col("n_documents") >= min_documents).select("key")
    lines = common.count()
    shards = None
    if before is not None and filters is not None:
        shards, smallest = filters.agg(F.max("shards"), F.min(F.octet_length("filter"))).first()
        if shards and (not smallest or lines > 2 * KEYS_PER_SHARD * shards):
            shards = None
    if shards:
        earlier = before.where(F.col("n_documents") >= min_documents).select("key")
        changes = common.join(earlier, "key", "left_anti").withColumn("common", F.lit(True)).union(
            earlier.join(common, "key", "left_anti").withColumn("common", F.lit(False)))
    else:
        shards = lines // KEYS_PER_SHARD + 1
        changes = common.withColumn("common", F.lit(True))
        filters = common.sparkSession.createDataFrame([], FILTERS)
    changes = changes.withColumn("shard", _shard(shards)).withColumn("shards", F.lit(shards).cast("long"))
    return filters.groupBy("shard", "shards").cogroup(changes.groupBy("shard", "shards")).applyInPandas(_refresh, FILTERS)


def _pass_filter(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    if not len(filters):
        return lines[["id", "key"]].iloc[:0]
    return lines.loc[CuckooFilter.from_bytes(filters["filter"].iloc[0]).contains(lines["key"].tolist()), ["id", "key"]]


def lines_in_filters(lines: DataFrame, filters: DataFrame, shards: int, n_lines: int) -> DataFrame:
    """The rows (`id`, `key`) whose key the filter of its shard may hold.

    Each shard's lines are dealt over several groups by `id`, each with a copy of the filter, so
    neither a large shard nor a line of very many documents fills one task.
    """
    groups = n_lines // (LINES_PER_GROUP * shards) + 1
    lines = lines.withColumn("shard", _shard(shards)).withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(groups)))
    copies = filters.select("shard", "filter", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")).alias("deal"))
    return copies.groupBy("shard", "deal").cogroup(lines.groupBy("shard", "deal")).applyInPandas(_pass_filter, "id long, key binary")


def drop_common_lines(
    documents: DataFrame, references: DataFrame, filters: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove every line found in at least `min_documents` documents.

    Reads `doc_id` and the whole `text`; other columns are ignored. Returns per row
    `doc_id`, the remaining `text`, `n_lines` before and `n_dropped`. A null or empty text
    is one empty line. Blank lines are never common. Repeated rows are treated alike.
    """
    size, shards = filters.agg(F.sum(F.octet_length("filter")), F.max("shards")).first()
    shards, sent = shards or 1, None
    if (size or 0) <= MAX_FILTER_BYTES:
        sent = {row["shard"]: CuckooFilter.from_bytes(row["filter"]) for row in filters.collect()}

    def may_be_common(keys: list[bytes]) -> np.ndarray:
        result, places = np.zeros(len(keys), bool), _shards_of(keys, shards)
        for shard in np.intersect1d(places, list(sent)).tolist():
            held, rows = sent[shard], np.flatnonzero(places == shard)
            result[rows] = held.contains([keys[i] for i in rows])
        return result

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [(row, key) for row, text in enumerate(part["text"].to_pylist()) for key in {*line_keys(text)} - {b""}]
                if sent is not None and found:
                    found = [found[i] for i in np.flatnonzero(may_be_common([key for _, key in found]))]
                rows = pa.array([row for row, _ in found], pa.int64())
                yield pa.RecordBatch.from_pydict(
                    {"id": part["doc_id"].take(rows), "key": pa.array([key for _, key in found], pa.binary())})

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, drops = [], [], []
            for text, common in zip(batch["text"].to_pylist(), batch["common"].to_pylist(), strict=True):
                lines, common = (text or "").split("\n"), {*(common or ())}
                kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in common] if common else lines
                texts.append("\n".join(kept))
                counts.append(len(lines))
                drops.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()),
                                              "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(drops, pa.int64())})

    texts = documents.select("doc_id", "text")
    common = references.where(F.col("n_documents") >= min_documents).select("key")
    lines = texts.mapInArrow(candidates, "id long, key binary")
    if sent is None:
        lines = lines_in_filters(lines, filters, shards, references.agg(F.sum("n_documents")).first()[0] or 0)
    dropped = lines.join(common, "key").groupBy("id").agg(F.collect_set("key").alias("common"))
    return texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "common").mapInArrow(
        rebuild, "doc_id long, text string, n_lines long, n_dropped long")


def run_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each text of the `documents` table without its common lines."""
    documents = read_table(spark, tables_dir, "documents")
    references = stored(line_references(documents), "line_references")
    filters = stored(common_line_filters(references), "line_filters")
    return drop_common_lines(documents, references, filters).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
