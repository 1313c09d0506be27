"""Text helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field values that mean "missing" in landed CSV deltas.
NULL_TOKENS = ("", "NA", "NULL", "None", "nan")


def null_tokens_to_null(col: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Map the missing-value tokens to SQL NULL, leaving every other text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def canonical_text(col: str | Column) -> Column:
    """Lower-cased text without leading or trailing white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
