"""Loading landed CSV deltas from another producer into typed histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import workspace
from tidemark.sources.csv_deltas import (
    CSV_LAYOUTS,
    header_drift,
    split_good_and_bad,
    type_records,
    typed_deltas,
    validate_deltas,
)
from tidemark.sources.csv_files import read_csv_records
from tidemark.sources.landing import NoHistoryError, history_schema
from tidemark.sources.tables import read_table


def land_csv_deltas(files: DataFrame, table: str, root: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Type ``table``'s CSV deltas and land them under ``root``.

    Good rows become Parquet batches ``<root>/<table>/batch_label=<label>``;
    quarantined records go to ``<root>/<table>_quarantine``. Files are parsed once, into
    ``<root>/<table>_records``. Files without a good record give no rows.
    Raises :class:`NoHistoryError` when the table has no file at all.
    """
    if files.where(F.col("table_name") == table).isEmpty():
        raise NoHistoryError(f"no CSV delta file for table {table!r}")
    return _land(typed_deltas(files, table), table, root, strict)


def land_csv_files(spark: SparkSession, path: str, table: str, root: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Type and land the CSV files of ``table`` under ``path`` like :func:`land_csv_deltas`.

    Large files are split over many tasks. Their pieces stay in ``<root>/<table>_pieces``.
    """
    records = read_csv_records(spark, path, table, f"{root}/{table}_pieces").where("record_no > 0")
    return _land(type_records(records, CSV_LAYOUTS[table]), table, root, strict)


def _land(typed: DataFrame, table: str, root: str, strict: bool) -> tuple[DataFrame, DataFrame]:
    spark = typed.sparkSession
    typed.write.mode("overwrite").parquet(f"{root}/{table}_records")
    good, bad = split_good_and_bad(spark.read.schema(typed.schema).parquet(f"{root}/{table}_records"), table, strict)
    good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_label").parquet(f"{root}/{table}")
    bad.write.mode("overwrite").parquet(f"{root}/{table}_quarantine")
    landed = spark.read.schema(history_schema(good.schema, "batch_label")).parquet(f"{root}/{table}")
    return landed.select(*good.columns), spark.read.schema(bad.schema).parquet(f"{root}/{table}_quarantine")


def delta_scan(files: DataFrame, file_key: str, root: str) -> DataFrame:
    """Typed rows of one billing CSV file, with its bad records quarantined under ``root``."""
    good, _ = land_csv_deltas(files.where(F.col("file_key") == file_key), "billing", root)
    return good.drop("file_key", "batch_label")


def first_billing_file(files: DataFrame) -> str | None:
    return files.where(F.col("table_name") == "billing").agg(F.min("file_key")).first()[0]


def run_delta_scan(spark: SparkSession, tables_dir: str, file_key: str | None = None) -> DataFrame:
    files = read_table(spark, tables_dir, "delta_files")
    return delta_scan(files, file_key or first_billing_file(files) or "", workspace(spark, "delta_scan"))


def run_csv_delta_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = land_csv_deltas(read_table(spark, tables_dir, "delta_files"), "billing",
                              workspace(spark, "csv_delta_load"))
    return good


def _typed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    good, _ = land_csv_deltas(read_table(spark, tables_dir, "delta_files"), table, workspace(spark, "csv_load"))
    return good


def run_csv_customer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir, "customer_information")


def run_csv_rating_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir, "customer_rating")


def run_csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_drift(read_table(spark, tables_dir, "delta_files"))


def run_csv_delta_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_deltas(read_table(spark, tables_dir, "delta_files"))


CSV_HEADER_DRIFT_SQL = """
SELECT table_name, regexp_replace(split_part(content, chr(10), 1), chr(13) || '$', '') AS header,
       COUNT(DISTINCT file_key) AS file_count
FROM delta_files GROUP BY 1, 2 ORDER BY 1, 2
"""
