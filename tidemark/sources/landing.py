"""Landed delta histories and published reports.

A table's history lives under ``<root>/<table>/`` with one ``<batch_col>=<label>``
folder per landed batch. Writes use dynamic partition overwrite, so landing the same
batch again replaces that batch and nothing else; an empty delta writes no folder.
Reports are published as new label folders under ``<root>/<report>/`` and earlier
ones are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.paths import path_exists

#: CSV options for landed deltas that keep values exactly: quotes are escaped by
#: doubling, padding is not trimmed, timestamps keep microseconds, and null is written
#: as ``\N`` so that it stays distinct from an empty string (written as ``""``).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

#: CSV options for published reports: as above, but a missing value is an empty field.
REPORT_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}


def _map_text(df: DataFrame, pattern: str, change: str, batch_col: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != batch_col]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, change) for name in texts})


def _escape_null_mark(df: DataFrame, batch_col: str) -> DataFrame:
    """Put a backslash before text that reads like the null mark, so that it isn't taken for null."""
    return _map_text(df, r"\A(\\+N)\z", r"\\$1", batch_col)


def _unescape_null_mark(df: DataFrame, batch_col: str) -> DataFrame:
    return _map_text(df, r"\A\\(\\+N)\z", "$1", batch_col)


class NoHistoryError(FileNotFoundError):
    """Raised when a table has no landed batch."""


def table_path(root: str, table: str) -> str:
    """The exact folder of one table's history (never a sibling with a similar name)."""
    return f"{root.rstrip('/')}/{table}"


def write_delta(
    df: DataFrame,
    root: str,
    table: str,
    batch_id: str,
    fmt: str = "parquet",
    batch_col: str = "batch_id",
) -> None:
    """Land ``df`` as batch ``batch_id`` of ``table``.

    ``batch_id`` names the batch's partition folder. Rewriting a batch replaces only
    that batch, also when ``df`` has no rows any more.
    """
    if fmt == "csv":
        df = _escape_null_mark(df, batch_col)
    writer = df.drop(batch_col).write.mode("overwrite")
    path = batch_path(root, table, batch_id, batch_col)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def write_batches(df: DataFrame, root: str, table: str, fmt: str = "parquet", batch_col: str = "batch_id") -> None:
    """Land every batch present in ``df`` (by its ``batch_col``) in one job.

    Each batch folder is replaced as a whole, so rerunning a backfill of some
    batches leaves the others untouched. Rows are gathered by batch, so a small batch
    becomes one file and a large one is written by several tasks.
    """
    if fmt == "csv":
        df = _escape_null_mark(df, batch_col)
    writer = df.hint("rebalance", batch_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_col)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(table_path(root, table))
    else:
        writer.format(fmt).save(table_path(root, table))


def batch_path(root: str, table: str, batch_id: str, batch_col: str = "batch_id") -> str:
    return f"{table_path(root, table)}/{batch_col}={batch_id}"


def count_batch(spark: SparkSession, root: str, table: str, batch_id: str, fmt: str = "parquet",
                batch_col: str = "batch_id") -> int:
    """Rows landed in one batch (0 when none was written); Parquet answers from footers."""
    path = batch_path(root, table, batch_id, batch_col)
    if not path_exists(spark, path):
        return 0
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path).count()


def history_schema(schema: StructType, batch_col: str = "batch_id") -> StructType:
    """``schema`` with the batch column last and typed as text."""
    fields = [f for f in schema.fields if f.name != batch_col]
    return StructType(fields + [StructField(batch_col, StringType(), True)])


def read_history(
    spark: SparkSession,
    root: str,
    table: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    batches: Sequence[str] | None = None,
    batch_col: str = "batch_id",
) -> DataFrame:
    """Every landed batch of ``table`` as one history, keeping each row's batch.

    Only ``<root>/<table>/`` is read. With ``batches`` (for example the batches a run
    log names) only those partitions are scanned. An empty or missing history raises
    :class:`NoHistoryError` instead of returning zero rows.
    """
    path = table_path(root, table)
    if not path_exists(spark, path):
        raise NoHistoryError(f"no landed batch for table {table!r} under {path}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(history_schema(schema, batch_col))
    df = reader.load(path)
    if fmt == "csv":
        df = _unescape_null_mark(df, batch_col)
    if batches is not None:
        df = df.where(F.col(batch_col).isin(list(batches)))
    if df.isEmpty():
        raise NoHistoryError(f"no landed batch for table {table!r} under {path}")
    return df


def write_report(
    df: DataFrame,
    root: str,
    name: str,
    label: str,
    fmt: str = "csv",
    headers: dict[str, str] | None = None,
    single_file: bool = False,
) -> str:
    """Publish a report as a new ``label`` folder under ``<root>/<name>/``.

    The frame's row order is kept: a sorted frame is range-partitioned, so its part
    files follow the sort. ``headers`` renames columns to display names. Earlier
    labels are left untouched; republishing one label replaces it.
    """
    out = df
    if headers:
        out = out.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    path = f"{root.rstrip('/')}/{name}/batch_id={label}"
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**REPORT_CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_reports(df: DataFrame, root: str, name: str, headers: dict[str, str] | None = None) -> str:
    """Publish the reports of many runs in one job, each under the label in its rows' ``batch_id``.

    Republishing some labels replaces those only. Returns the report's folder.
    """
    path = f"{root.rstrip('/')}/{name}"
    out = df.select(*[F.col(c).alias((headers or {}).get(c, c)) for c in df.columns]).hint("rebalance", "batch_id")
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
    writer.options(**REPORT_CSV_OPTIONS).csv(path)
    return path


def count_report(spark: SparkSession, path: str, fmt: str = "csv") -> int:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**REPORT_CSV_OPTIONS)
    return reader.load(path).count()


def read_report(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "csv") -> DataFrame:
    """Read a published report back."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**REPORT_CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
