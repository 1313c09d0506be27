"""Current state of bills, customers, plans and devices, and point-in-time states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.snapshot import as_of, latest_per_key
from tidemark.sources.tables import read_table


def current_bills(billing: DataFrame, nulls_win: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest landed version per ``billing_id`` (only what ``columns`` needs, if given)."""
    return latest_per_key(billing, "billing_id", nulls_win=nulls_win, columns=columns)


def current_customers(customers: DataFrame, nulls_win: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest landed version per ``customer_id``."""
    return latest_per_key(customers, "customer_id", nulls_win=nulls_win, columns=columns)


def current_plans(plans: DataFrame, nulls_win: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest landed version per plan ``tier``."""
    return latest_per_key(plans, "tier", nulls_win=nulls_win, columns=columns)


def current_devices(devices: DataFrame, nulls_win: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest landed version per ``device_id``."""
    return latest_per_key(devices, "device_id", nulls_win=nulls_win, columns=columns)


def bills_as_of(billing: DataFrame, batch: str) -> DataFrame:
    """State of every bill after ``batch``: the latest version among batches <= it."""
    return current_bills(as_of(billing, batch))


def last_batch(df: DataFrame, batch_col: str = "batch_id") -> str | None:
    """The greatest batch label of a history (one scalar to the driver)."""
    return df.agg({batch_col: "max"}).first()[0]


def run_latest_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_bills(read_table(spark, tables_dir, "billing"))


def run_latest_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_customers(read_table(spark, tables_dir, "customer_information"))


def run_latest_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_plans(read_table(spark, tables_dir, "plans"))


def run_latest_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_devices(read_table(spark, tables_dir, "device_information"))


#: Audit point used by the as-of jobs: the state after the last batch of June 2024.
AUDIT_BATCH = "20240630_235959"


def run_snapshot_as_of(spark: SparkSession, tables_dir: str, batch: str = AUDIT_BATCH) -> DataFrame:
    return bills_as_of(read_table(spark, tables_dir, "billing"), batch)


#: Column order of the landed tables, used to spell the full version order in SQL.
TABLE_COLUMNS = {
    "billing": ["billing_id", "customer_id", "bill_amount", "due_date", "payment_date", "billing_period",
                "currency", "notes", "created_at", "updated_at", "batch_id"],
    "customer_information": ["customer_id", "value_segment", "connection_type", "customer_name", "email",
                             "address", "created_at", "updated_at", "batch_id"],
    "plans": ["tier", "plan_version", "monthly_fee", "data_limit_gb", "description", "created_at",
              "updated_at", "batch_id"],
    "device_information": ["device_id", "customer_id", "brand", "model", "os_version", "imei", "created_at",
                           "updated_at", "batch_id"],
}


def version_order_sql(table: str, key: str) -> str:
    """The ORDER BY of :func:`latest_per_key` for ``table``, in SQL."""
    rest = [c for c in TABLE_COLUMNS[table] if c not in (key, "updated_at", "batch_id")]
    return ", ".join(["updated_at DESC NULLS FIRST", "batch_id DESC NULLS LAST"]
                     + [f"{c} DESC NULLS LAST" for c in rest])


def _latest_sql(table: str, key: str, where: str = "", source: str | None = None) -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY {version_order_sql(table, key)}) AS rn FROM {source or table}{where}) WHERE rn = 1"
    )


LATEST_BILLING_SQL = _latest_sql("billing", "billing_id")
LATEST_CUSTOMER_SQL = _latest_sql("customer_information", "customer_id")
LATEST_PLAN_SQL = _latest_sql("plans", "tier")
LATEST_DEVICE_SQL = _latest_sql("device_information", "device_id")
SNAPSHOT_AS_OF_SQL = _latest_sql("billing", "billing_id", f" WHERE batch_id <= '{AUDIT_BATCH}'")
