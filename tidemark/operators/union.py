"""Union of deltas aligned by column name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all aligned by name; a column absent from some input is null there."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
