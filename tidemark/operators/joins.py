"""Key joins with the null and naming rules the reports depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RIGHT_KEY = "__right_key"


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join on a column both sides share; a null key matches a null key.

    One key column comes out. Other names present on both sides get ``suffixes``
    (left, right). Columns come out left first, then the right side's.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lcols = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rcols = [F.col(on).alias(_RIGHT_KEY)] + [
        F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns if c != on
    ]
    lhs = left.select(*lcols)
    rhs = right.select(*rcols)
    return lhs.join(rhs, lhs[on].eqNullSafe(rhs[_RIGHT_KEY]), how).drop(_RIGHT_KEY)


def join_lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on differently named keys, keeping both; null matches null."""
    return left.join(right, left[left_on].eqNullSafe(right[right_on]), how)
