"""The telecom source tables and their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The five mutable source tables that are extracted every day.
SOURCE_TABLES = ("billing", "customer_information", "device_information", "plans", "customer_rating")

#: Record key of each table (its first column).
KEYS = {
    "billing": "billing_id",
    "customer_information": "customer_id",
    "device_information": "device_id",
    "plans": "tier",
    "customer_rating": "rating_id",
}

#: The extraction control table: one mark per source table.
CONTROL_TABLE = "etl_last_run_metadata"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
