"""Report ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_order(by: str, descending: bool = False, ties: Sequence[str] = ()) -> list:
    """Order by ``by`` (descending if asked), then by the group keys ascending."""
    first = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_first()
    return [first] + [F.col(c).asc_nulls_first() for c in ties]


def sort_report(df: DataFrame, by: str, descending: bool = False, ties: Sequence[str] = ()) -> DataFrame:
    """Sort a report; ties are broken by the group keys so the order is total."""
    return df.orderBy(*report_order(by, descending, ties))


def top_k(
    df: DataFrame,
    k: int,
    by: str,
    descending: bool = True,
    ties: Sequence[str] = (),
    rank: str | None = None,
) -> DataFrame:
    """The first ``k`` rows in report order, optionally numbered 1..k in ``rank``.

    Planned as a ``TakeOrderedAndProject``: each task keeps its own best ``k`` rows,
    so only ``k`` rows per task reach the final merge.
    """
    order = report_order(by, descending, ties)
    head = df.orderBy(*order).limit(k)
    if rank is None:
        return head
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *df.columns).orderBy(rank)
