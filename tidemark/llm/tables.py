"""Intermediate tables that survive lost executors, and broadcasts with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.session import workspace

BROADCAST_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the session's shared folder and read it back, which cuts its lineage."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if all its values take at most `limit` bytes as text.

    A larger one is left to Spark, which then shuffles both sides.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
