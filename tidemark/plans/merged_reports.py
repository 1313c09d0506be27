"""The published reports over landed histories merged with another producer's CSV deltas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import format_label
from tidemark.operators.snapshot import latest_per_key
from tidemark.operators.union import union_by_name
from tidemark.plans.csv_loads import land_csv_files
from tidemark.plans.pipelines import AMOUNT_REPORT, LATE_REPORT
from tidemark.plans.reports import (
    BILL_COLUMNS,
    CUSTOMER_COLUMNS,
    PLAN_COLUMNS,
    avg_bill_by_tier,
    late_payment_report,
    rating_by_connection,
)
from tidemark.streaming.arrivals import RATING_REPORT

#: Of versions with equal update times, the one with the latest run and then the greatest of these is current.
VERSION_ORDER = ("batch_id", "created_at", "value_segment", "connection_type")
#: Ratings equal in these columns are one rating, whichever producer delivered them.
RATING_IDENTITY = ("rating_id", "customer_id", "rating", "comment", "created_at", "updated_at")
REPORT_SCHEMA = "item string, value_segment string, connection_type string, value double, report string, batch_id string"


def merge_csv(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Add typed CSV records to a landed history, aligned by name, under the batch label of their run."""
    batch = F.replace(F.col("batch_label"), F.lit("-")).alias("batch_id")
    return union_by_name([landed, records.select("*", batch).drop("file_key", "batch_label")])


def merged_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All three reports over merged histories, one row per report row."""
    current = lambda table, key, columns: latest_per_key(tables[table], key, tiebreak=VERSION_ORDER, columns=columns)
    bills = current("billing", "billing_id", BILL_COLUMNS)
    customers = current("customer_information", "customer_id", CUSTOMER_COLUMNS)
    plans = current("plans", "tier", PLAN_COLUMNS)
    late = late_payment_report(bills, customers)
    tiers = avg_bill_by_tier(bills, customers, plans)
    ratings = rating_by_connection(tables["customer_rating"].select(*RATING_IDENTITY).distinct(), customers)
    row = lambda report, item, value: (F.lit(report).alias("report"), F.col(item).cast("string").alias("item"),
                                       F.col(value).cast("double").alias("value"))
    return union_by_name([
        late.select(*row(LATE_REPORT, "customer_id", "late_payment_count"), "value_segment", "connection_type"),
        tiers.select(*row(AMOUNT_REPORT, "plan_tier", "average_bill_amount")),
        ratings.select(*row(RATING_REPORT, "connection_type", "average_rating")),
    ])


def publish_merged_reports(tables: Mapping[str, DataFrame], csv_files: Mapping[str, str], root: str,
                           run_time: dt.datetime) -> DataFrame:
    """Merge the CSV files of some tables into their histories and publish all reports of this run.

    ``csv_files`` names a folder of files per table. Records that can't be typed go to
    ``<root>/landing/<table>_quarantine`` with their file and the reason. The reports become
    new folders ``<root>/reports/report=<name>/batch_id=<label>``, all by one write: if any
    of them fails, none appears. A rerun replaces those of its own label only.
    """
    spark = next(iter(tables.values())).sparkSession
    merged = dict(tables)
    for table, path in csv_files.items():
        records, _ = land_csv_files(spark, path, table, f"{root}/landing")
        merged[table] = merge_csv(tables[table], records)
    label = format_label(run_time)
    # The reports are small, so each goes to one file.
    merged_reports(merged).withColumn("batch_id", F.lit(label)).repartition("report").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("report", "batch_id").parquet(f"{root}/reports")
    published = spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/reports").where(F.col("batch_id") == label)
    return published.select("report", "item", "value_segment", "connection_type", "value")
