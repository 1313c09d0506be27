"""Rebuilding current state from a version history.

A history holds every landed version of every record. The current state keeps one
row per key: the version with the greatest update time. A version whose update time
is null counts as the newest (the historical behaviour the reports rely on); ties on
the update time go to the later batch.

``latest_per_key`` is a ``row_number() == 1`` window. Catalyst plans it as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map task
sends at most one row per key it has seen: a key with very many versions is reduced
before it reaches the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

_RANK = "__version_rank"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def version_order(
    order_by: str = "updated_at",
    tiebreak: Sequence[str] = ("batch_id",),
    nulls_win: bool = True,
) -> list[Column]:
    """Sort expressions that put the winning version first."""
    ts = F.col(order_by)
    first = ts.desc_nulls_first() if nulls_win else ts.desc_nulls_last()
    return [first] + [F.col(c).desc_nulls_last() for c in tiebreak]


def total_tiebreak(df: DataFrame, keys: Sequence[str], order_by: str, tiebreak: Sequence[str]) -> list[str]:
    """``tiebreak`` followed by every other orderable column, in schema order.

    Two different versions of one key can share both the update time and the batch;
    ranking them on their remaining columns (greatest first, nulls last) makes the
    choice the same on every run, whatever the partitioning.
    """
    taken = set(keys) | {order_by} | set(tiebreak)
    rest = [f.name for f in df.schema.fields if f.name not in taken and not isinstance(f.dataType, MapType)]
    return [c for c in tiebreak if c in df.columns] + rest


def prune_for(df: DataFrame, keys: Sequence[str], order_by: str, tiebreak: Sequence[str],
              columns: Sequence[str]) -> DataFrame:
    """Keep only what is needed to pick the same winners and return ``columns``.

    The tie-break order runs over the remaining columns in schema order, so cutting
    it after the last wanted column changes no winner's wanted values. Everything
    after that cut is never read, which lets the scan skip it.
    """
    rest = total_tiebreak(df, keys, order_by, tiebreak)
    wanted = set(columns)
    last = max((i for i, c in enumerate(rest) if c in wanted), default=-1)
    keep = list(dict.fromkeys([*keys, order_by, *[c for c in tiebreak if c in df.columns], *rest[: last + 1],
                               *[c for c in columns if c in df.columns]]))
    return df.select(*keep)


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str = "updated_at",
    tiebreak: Sequence[str] = ("batch_id",),
    nulls_win: bool = True,
    total: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per key: the version with the greatest ``order_by``.

    ``nulls_win=True`` ranks a null ``order_by`` above every value; pass ``False``
    for sources that leave it null on insert, so that a dated update wins. Ties go
    to the greatest ``tiebreak`` columns (the later batch by default), and with
    ``total`` any remaining tie is settled by the other columns (see
    :func:`total_tiebreak`). Null keys form one group. All columns are returned
    unchanged, or only what :func:`prune_for` keeps when ``columns`` names the ones
    a consumer needs.
    """
    keys = _as_list(keys)
    if columns is not None:
        df = prune_for(df, keys, order_by, tiebreak, columns)
    if total:
        tiebreak = total_tiebreak(df, keys, order_by, tiebreak)
    else:
        tiebreak = [c for c in tiebreak if c in df.columns]
    window = Window.partitionBy(*keys).orderBy(*version_order(order_by, tiebreak, nulls_win))
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def as_of(df: DataFrame, batch: str, batch_col: str = "batch_id") -> DataFrame:
    """Rows landed in ``batch`` or earlier; batch labels sort as text in time order."""
    return df.where(F.col(batch_col) <= F.lit(batch))


def merge_snapshot(
    snapshot: DataFrame,
    delta: DataFrame,
    keys: str | Sequence[str],
    order_by: str = "updated_at",
    tiebreak: Sequence[str] = ("batch_id",),
    nulls_win: bool = True,
) -> DataFrame:
    """Merge newly landed versions into a stored snapshot (an upsert by key).

    A delta row replaces the stored row of its key when it ranks higher under
    :func:`latest_per_key`'s order; new keys are inserted and nothing is deleted.
    Merging the same delta twice changes nothing.
    """
    combined = snapshot.unionByName(delta.select(*snapshot.columns))
    return latest_per_key(combined, keys, order_by, tiebreak, nulls_win)
