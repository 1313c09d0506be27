"""Watermark reports over the extraction control table, and time formatting jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import batch_label, format_label, to_local_time
from tidemark.operators.watermarks import (
    control_table_check,
    watermark_lookup,
    watermark_status,
    watermark_upsert,
)
from tidemark.plans.extract import DAILY_RUN
from tidemark.session import workspace
from tidemark.sources.snapshot_store import SnapshotStore
from tidemark.sources.tables import CONTROL_TABLE, SOURCE_TABLES, read_table


def batch_labels(control: DataFrame) -> DataFrame:
    """Every dated control row with its mark in the three batch-label layouts."""
    return control.where(F.col("last_run_date").isNotNull()).select(
        "table_name", "last_run_date",
        batch_label("last_run_date", "compact").alias("label_compact"),
        batch_label("last_run_date", "dashed").alias("label_dashed"),
        batch_label("last_run_date", "text").alias("label_text"),
    )


def local_update_times(billing: DataFrame) -> DataFrame:
    """Bill update times read as UTC and shown as Asia/Kolkata wall time."""
    return billing.select("billing_id", "updated_at", to_local_time("updated_at").alias("local_updated_at"))


def run_watermark_lookup(spark: SparkSession, tables_dir: str,
                         tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    return watermark_lookup(read_table(spark, tables_dir, CONTROL_TABLE), tables)


def run_watermark_status(spark: SparkSession, tables_dir: str,
                         tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    return watermark_status(read_table(spark, tables_dir, CONTROL_TABLE), tables)


#: Tables whose marks the upsert job moves to the daily run time.
UPSERT_TABLES = ("billing", "customer_information", "device_information")


def persist_marks(control: DataFrame, store: SnapshotStore, label: str) -> DataFrame:
    """Commit a new control table as the next version of ``store`` and read it back."""
    return store.read(store.commit(control, None, label))


def run_watermark_upsert(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DAILY_RUN) -> DataFrame:
    updated = watermark_upsert(read_table(spark, tables_dir, CONTROL_TABLE), [(t, run_ts) for t in UPSERT_TABLES])
    return persist_marks(updated, SnapshotStore(spark, workspace(spark, "watermark_upsert")), format_label(run_ts))


def run_control_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control_table_check(read_table(spark, tables_dir, CONTROL_TABLE), SOURCE_TABLES)


def run_batch_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_labels(read_table(spark, tables_dir, CONTROL_TABLE))


def run_to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return local_update_times(read_table(spark, tables_dir, "billing"))


# --- reference SQL ----------------------------------------------------------------

_NAMES = " UNION ALL ".join(f"SELECT '{t}' AS table_name" for t in SOURCE_TABLES)
_EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"

WATERMARK_LOOKUP_SQL = f"""
SELECT n.table_name, COALESCE(MAX(c.last_run_date), {_EPOCH}) AS since, MAX(c.last_run_date) IS NOT NULL AS has_mark
FROM ({_NAMES}) n LEFT JOIN etl_last_run_metadata c ON c.table_name = n.table_name GROUP BY n.table_name
"""

WATERMARK_STATUS_SQL = f"""
SELECT n.table_name, COALESCE(MAX(c.last_run_date), {_EPOCH}) AS last_run_date
FROM ({_NAMES}) n LEFT JOIN etl_last_run_metadata c ON c.table_name = n.table_name GROUP BY n.table_name
"""

_UPD = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, TIMESTAMP '{DAILY_RUN.isoformat(sep=' ')}' AS run_ts" for t in UPSERT_TABLES)

WATERMARK_UPSERT_SQL = f"""
SELECT COALESCE(c.table_name, u.table_name) AS table_name, COALESCE(u.run_ts, c.mark) AS last_run_date
FROM (SELECT table_name, MAX(last_run_date) AS mark FROM etl_last_run_metadata GROUP BY table_name) c
FULL JOIN ({_UPD}) u ON c.table_name = u.table_name
"""

_SOURCES = " UNION ALL ".join(f"SELECT '{t}' AS table_name" for t in SOURCE_TABLES)

CONTROL_TABLE_CHECK_SQL = f"""
SELECT COALESCE(c.table_name, s.table_name) AS table_name, COALESCE(c.rows, 0) AS rows,
       COALESCE(c.null_marks, 0) AS null_marks, COALESCE(c.rows, 0) > 1 AS duplicate,
       s.table_name IS NOT NULL AS known, COALESCE(c.mark, {_EPOCH}) AS effective_mark
FROM (SELECT table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE last_run_date IS NULL) AS null_marks,
             MAX(last_run_date) AS mark FROM etl_last_run_metadata GROUP BY table_name) c
FULL JOIN ({_SOURCES}) s ON c.table_name = s.table_name
"""

BATCH_LABEL_SQL = """
SELECT table_name, last_run_date, strftime(last_run_date, '%Y%m%d_%H%M%S') AS label_compact,
       strftime(last_run_date, '%Y-%m-%d_%H-%M-%S') AS label_dashed,
       strftime(last_run_date, '%Y-%m-%d %H:%M:%S') AS label_text
FROM etl_last_run_metadata WHERE last_run_date IS NOT NULL
"""

TO_LOCAL_TIME_SQL = """
SELECT billing_id, updated_at, updated_at + INTERVAL 330 MINUTE AS local_updated_at FROM billing
"""
