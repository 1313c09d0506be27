"""Bounded samples of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never learnt from, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_per_label(labelled: DataFrame, label: str, rows: int, seed: int = 7) -> DataFrame:
    """About `rows` rows of every label, drawn by a hash of `doc_id`, and at most twice that many.

    The first pass only counts labels, so texts are read once and only for the sample.
    """
    counts = {row[label]: row["count"] for row in labelled.groupBy(label).count().collect()}
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < rows / count))
    return labelled.where(chosen).limit(2 * rows * max(1, len(counts)))
