"""Compare a source table with the state rebuilt from its landed deltas, and repair the landing zone.

Deletions leave no trace in update times, and a change can be missed. Both sides are therefore
summarised by hash ranges of the key: a digest of a range's rows, equal if all of them are. Only
these digests meet in a join, and rows are compared only in ranges whose digests differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.snapshot import latest_per_key
from tidemark.plans.extract import Landing
from tidemark.session import workspace
from tidemark.sources.landing import read_history, write_delta
from tidemark.sources.paths import path_exists
from tidemark.sources.runlog import RunRecord

#: Rows that a range holds on average.
RANGE_ROWS = 1000


class ResyncError(RuntimeError):
    """Raised when source and landing zone still differ after a repair."""


def _range(key: str, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges)).alias("range")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read back, so that several looks at them don't compute them again."""
    path = workspace(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def range_digests(rows: DataFrame, key: str, columns: list[str], ranges: int) -> DataFrame:
    """Per key range its row count and a digest that doesn't depend on the order of rows."""
    # Spark's hash skips nulls, so their places are hashed as well.
    hashed = rows.select(_range(key, ranges), F.xxhash64(key, *columns, *[F.col(c).isNull() for c in columns]).alias("digest"))
    return hashed.groupBy("range").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("digest").alias("parity"),
        F.sum(F.pmod("digest", F.lit((1 << 31) - 1))).alias("total"))


def differing_rows(source: DataFrame, landed: DataFrame, key: str, ignore: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Keys whose current rows differ: ``key``, ``status`` and the names of ``differing`` columns.

    ``status`` is `deleted` (only landed), `missing` (only at the source) or `outdated`. Both
    sides have one row per key, which is never null.
    """
    columns = [c for c in source.columns if c != key and c not in ignore]
    ranges = max(1, -(-source.count() // RANGE_ROWS))
    ours, theirs = (range_digests(side, key, columns, ranges) for side in (landed, source))
    same = [ours[c].eqNullSafe(theirs[c]) for c in ("n", "parity", "total")]
    unequal = ours.join(theirs, "range", "full").where(~(same[0] & same[1] & same[2])).select("range")
    # Held as a table: with few differences it is small and broadcast, with many it is joined like any other.
    unequal = _stored(unequal, "unequal_ranges")

    def suspects(side: DataFrame, name: str) -> DataFrame:
        rows = side.select(key, _range(key, ranges), F.struct(*columns).alias(name))
        return rows.join(unequal, "range", "left_semi").drop("range")

    pairs = suspects(source, "source").join(suspects(landed, "landed"), key, "full")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"landed.{c}")), F.lit(c)) for c in sorted(columns)]))
    both = F.col("source").isNotNull() & F.col("landed").isNotNull()
    status = F.when(F.col("source").isNull(), "deleted").when(F.col("landed").isNull(), "missing").otherwise("outdated")
    found = pairs.select(key, status.alias("status"), F.when(both, differs).otherwise(F.array().cast("array<string>")).alias("differing"))
    return found.where((F.col("status") != "outdated") | (F.size("differing") > 0))


def landed_state(landing: Landing, table: str, key: str, like: DataFrame) -> DataFrame:
    """Current rows of a landed table, without keys recorded as deleted and not landed again since."""
    spark = landing.spark
    rows = read_history(spark, landing.root, table, schema=like.schema, fmt=landing.fmt, batch_col=landing.batch_col)
    current = latest_per_key(rows, key, tiebreak=(landing.batch_col,))
    gone = f"{landing.root}/{table}_deleted"
    if path_exists(spark, gone):
        deleted = spark.read.schema(f"{key} {like.schema[key].dataType.simpleString()}, deleted_in string").parquet(gone)
        deleted = deleted.groupBy(F.col(key).alias("deleted_key")).agg(F.max("deleted_in").alias("deleted_in"))
        current = current.join(deleted, (F.col(key) == F.col("deleted_key")) & (F.col("deleted_in") >= F.col(landing.batch_col)), "left_anti")
    return current.select(*like.columns)


def resync(landing: Landing, source: DataFrame, table: str, key: str, run_ts: dt.datetime, label: str) -> DataFrame:
    """List what differs between ``source`` and the landed state, then repair the landing zone.

    Missing and outdated rows land as batch ``label``, which must be later than all others, and
    deleted keys are recorded beside the history, so that :func:`landed_state` leaves them out.
    The source is read once, so that both comparisons see the same rows.
    Raises :class:`ResyncError` if a second comparison still finds a difference. Repeating a
    stopped repair with the same label completes it.
    """
    spark = landing.spark
    source = _stored(source, "source_rows")
    found = _stored(differing_rows(source, _stored(landed_state(landing, table, key, source), "landed_rows"), key), "resync")
    counts = {r.status: r["count"] for r in found.groupBy("status").count().collect()}
    repaired = counts.get("missing", 0) + counts.get("outdated", 0)
    if repaired:
        rows = source.join(found.where("status <> 'deleted'").select(key), key, "left_semi").select(*source.columns)
        write_delta(rows, landing.root, table, label, fmt=landing.fmt, batch_col=landing.batch_col)
        landing.log.append(RunRecord(table, label, None, run_ts, repaired, None, "written", "repair"))
    if counts.get("deleted"):
        deleted = found.where("status = 'deleted'").select(key, F.lit(label).alias("deleted_in"))
        deleted.write.mode("overwrite").parquet(f"{landing.root}/{table}_deleted/run={label}")
    if counts and not differing_rows(
            source, _stored(landed_state(landing, table, key, source), "repaired_rows"), key).isEmpty():
        raise ResyncError(f"{table} still differs from its source after repair {label}")
    return found
