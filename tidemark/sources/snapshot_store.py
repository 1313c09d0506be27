"""Versioned snapshot tables with atomic replacement.

A store keeps each snapshot version in its own folder, ``<root>/data/version=<n>``,
and an append-only commit log, ``<root>/_commits``, with one row per committed
version naming the batches it covers. A version becomes visible only when its
commit row is written, after its data, so a failed merge leaves the previous
version readable and a retried one simply rewrites its own folder.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.paths import path_exists

COMMIT_SCHEMA = "version bigint, covers_from string, covers_to string, row_count bigint"


class SnapshotStore:
    """A snapshot table replaced version by version."""

    #: One lock per store folder, so that different stores commit side by side.
    _locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        if not path_exists(self.spark, self._commits):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)

    def current(self) -> tuple[int, str | None, str | None] | None:
        """(version, first covered batch, last covered batch) of the newest commit."""
        row = self.commits().orderBy(F.col("version").desc()).limit(1).collect()
        return (row[0].version, row[0].covers_from, row[0].covers_to) if row else None

    def version_covering(self, label: str | None) -> int | None:
        """The newest committed version whose covered range ends at ``label``."""
        if label is None:
            return None
        row = (self.commits().where(F.col("covers_to") == label).orderBy(F.col("version").desc())
               .limit(1).collect())
        return row[0].version if row else None

    def version_before(self, label: str) -> int | None:
        """The newest committed version whose covered range ends before ``label``."""
        return self.commits().where(F.col("covers_to") < label).agg(F.max("version")).first()[0]

    def path(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version, or a given one."""
        if version is None:
            head = self.current()
            if head is None:
                raise FileNotFoundError(f"no committed snapshot under {self.root}")
            version = head[0]
        return self.spark.read.parquet(self.path(version))

    def commit(self, df: DataFrame, covers_from: str | None, covers_to: str | None) -> int:
        """Write ``df`` as the next version, then record it; returns the version."""
        with self._locks[self.root]:
            head = self.current()
            version = 0 if head is None else head[0] + 1
            df.write.mode("overwrite").parquet(self.path(version))
            rows = self.spark.read.parquet(self.path(version)).count()
            record = self.spark.createDataFrame([(version, covers_from, covers_to, rows)], COMMIT_SCHEMA)
            record.coalesce(1).write.mode("append").parquet(self._commits)
            return version
