"""Grouped counts and means with the null rules of the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def numeric_value(df: DataFrame, col: str) -> Column:
    """``col`` with NaN turned into null, so that means skip it like a missing value."""
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return F.nanvl(F.col(col), F.lit(None).cast("double"))
    return F.col(col)


def group_count(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; groups with a null in any key are dropped."""
    keys = _as_list(keys)
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, key: str | Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Mean of the non-null values per key; null keys are dropped.

    A group whose values are all missing stays, with a null mean.
    """
    keys = _as_list(key)
    return df.dropna(subset=keys).groupBy(*keys).agg(F.avg(numeric_value(df, value)).alias(name))


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Rows equal in every column but ``ignore`` count once; nulls equal nulls.

    The ignored columns are dropped from the result.
    """
    return df.drop(*[c for c in ignore if c in df.columns]).distinct()


def distinct_with_copies(
    df: DataFrame,
    ignore: str = "batch_id",
    copies: str = "copies",
    first: str = "first_batch",
) -> DataFrame:
    """Like :func:`distinct_rows`, with how many rows each stands for and its first batch."""
    cols = [c for c in df.columns if c != ignore]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies), F.min(ignore).alias(first))
