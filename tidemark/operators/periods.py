"""Validity periods of slowly changing attributes, built from a version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.snapshot import total_tiebreak


def attribute_periods(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    order_by: str = "updated_at",
    tiebreak: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """One row per run of consecutive versions with equal ``attributes`` (null equals null).

    Versions of a key are ordered by ``order_by`` ascending with nulls last, then by
    ``tiebreak`` and the other columns (the reverse of the latest-version order, so
    the last period is the current version). ``seq`` numbers the periods from 1;
    ``valid_from`` is the first version's ``order_by``, ``valid_to`` the next period's
    ``valid_from``, and ``is_current`` marks the last period.
    """
    attributes = list(attributes)
    rest = total_tiebreak(df, [key], order_by, tiebreak)
    order = [F.col(order_by).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(key).orderBy(*order)
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = F.when(F.row_number().over(w) == 1, 1).when(same, 0).otherwise(1)
    marked = df.select(key, *attributes, *[c for c in rest if c not in attributes], order_by).withColumn(
        "__start", starts)
    marked = marked.withColumn("seq", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    periods = marked.where(F.col("__start") == 1).select(key, "seq", *attributes,
                                                         F.col(order_by).alias("valid_from"))
    pw = Window.partitionBy(key).orderBy("seq")
    return periods.select(
        key, "seq", *attributes, "valid_from",
        F.lead("valid_from").over(pw).alias("valid_to"),
        F.lead("seq").over(pw).isNull().alias("is_current"),
    )
