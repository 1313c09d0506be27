"""Customer care: profiles, retention signals, billing terms, deletions at the source.

Bills, ratings and devices are reduced to one row per customer before any join, so an
account that owns a large share of them never reaches one task. Where single bills are
joined, the join is null-safe: both sides are then shuffled for it alone, and adaptive
execution can split the partition of a large account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.billing import is_late
from tidemark.functions.time import change_time
from tidemark.operators.aggregates import distinct_rows, numeric_value
from tidemark.operators.joins import join_on_key
from tidemark.plans.reports import BILL_COLUMNS
from tidemark.plans.snapshots import _latest_sql, current_bills, current_customers, current_devices, current_plans
from tidemark.session import workspace
from tidemark.sources.tables import read_table

#: Day on which bills count as overdue for the retention list.
FOLLOW_UP_DAY = dt.date(2024, 12, 31)


def customer_360(customers: DataFrame, bills: DataFrame, plans: DataFrame, ratings: DataFrame,
                 devices: DataFrame) -> DataFrame:
    """One profile per current customer: plan fee, billing, arrears, ratings and devices.

    ``ratings`` is the landed history, whose repeated rows count once; the other frames
    hold current rows. Missing amounts and ratings are skipped; counts and sums of
    nothing are 0, the mean rating of nothing is null.
    """
    amount = numeric_value(bills, "bill_amount")
    billed = bills.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bills"), F.count_if(is_late()).alias("late_bills"),
        F.sum(amount).alias("billed_amount"),
        F.sum(F.when(F.col("payment_date").isNull(), amount)).alias("unpaid_amount"))
    rated = distinct_rows(ratings).groupBy("customer_id").agg(
        F.count("rating").alias("ratings"), F.avg("rating").alias("average_rating"))
    owned = devices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("devices"))
    fees = plans.select(F.col("tier").alias("value_segment"), "monthly_fee")
    profile = customers.select("customer_id", "value_segment", "connection_type")
    for part in (billed, rated, owned):
        profile = profile.join(part, "customer_id", "left")
    return profile.join(fees, "value_segment", "left").select(
        "customer_id", "value_segment", "connection_type", "monthly_fee",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("bills", "late_bills")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("billed_amount", "unpaid_amount")],
        F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings"), "average_rating",
        F.coalesce(F.col("devices"), F.lit(0)).alias("devices"))


def customer_churn_signals(ratings: DataFrame, bills: DataFrame, customers: DataFrame, day: dt.date) -> DataFrame:
    """Customers whose latest valid rating is 1 or 2 and who have a bill overdue on ``day``.

    The latest rating has the greatest creation time (a missing one is the oldest), then
    the greatest rating_id and batch, then the lowest rating. An overdue bill is unpaid
    with a due date before ``day``.
    """
    latest = (ratings.where(F.col("customer_id").isNotNull() & F.col("rating").between(1, 5)).groupBy("customer_id")
              .agg(F.max(F.struct("created_at", "rating_id", "batch_id", (-F.col("rating")).alias("negated")))
                   .alias("last")))
    low = latest.select("customer_id", (-F.col("last.negated")).cast("int").alias("rating"),
                        F.col("last.created_at").alias("rated_at")).where("rating <= 2")
    amount = numeric_value(bills, "bill_amount")
    overdue = (bills.where(F.col("payment_date").isNull() & (F.col("due_date") < F.lit(day)))
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("overdue_bills"),
                                           F.sum(amount).alias("overdue_amount"),
                                           F.min("due_date").alias("oldest_due_date")))
    contact = customers.select("customer_id", "customer_name", "email")
    return low.join(overdue, "customer_id").join(contact, "customer_id", "left").select(
        "customer_id", "customer_name", "email", "rating", "rated_at", "overdue_bills", "overdue_amount",
        "oldest_due_date")


def device_os_drift(devices: DataFrame) -> DataFrame:
    """Current devices per brand and OS version, with each version's share of its brand.

    Empty and null versions are one missing version (null), which has no share.
    """
    version = F.when(F.col("os_version") != "", F.col("os_version"))
    counts = devices.groupBy("brand", version.alias("os_version")).agg(F.count(F.lit(1)).alias("devices"))
    known = F.when(F.col("os_version").isNotNull(), F.col("devices"))
    return counts.withColumn("share", known / F.sum(known).over(Window.partitionBy("brand")))


def _dated_versions(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``values`` of each dated version with the time span ``[valid_from, valid_to)`` in which it holds.

    Of versions with equal times only the last landed one has a span that isn't empty.
    """
    order = Window.partitionBy(key).orderBy("updated_at", "batch_id", *values)
    return df.where(F.col(key).isNotNull() & F.col("updated_at").isNotNull()).select(
        F.col(key).alias("version_of"), *values, F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(order).alias("valid_to"))


def _held_at(versions: DataFrame, time: str) -> F.Column:
    later = versions["valid_to"].isNull() | (F.col(time) < versions["valid_to"])
    return (F.col(time) >= versions["valid_from"]) & later


def bill_terms_at_issue(bills: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Every current bill with its customer's segment and that plan's fee as they were at its issue.

    ``customers`` and ``plans`` are histories; versions without an update time are
    ignored. A bill without known terms stays, with nulls. ``excess`` is what was billed
    above the fee.
    """
    segments = _dated_versions(customers, "customer_id", ["value_segment"])
    fees = _dated_versions(plans, "tier", ["plan_version", "monthly_fee"])
    issued = bills.select("billing_id", "customer_id", "created_at", "bill_amount")
    known = issued.join(segments, issued["customer_id"].eqNullSafe(segments["version_of"])
                        & _held_at(segments, "created_at"), "left").select(*issued.columns, "value_segment")
    return known.join(fees, (known["value_segment"] == fees["version_of"]) & _held_at(fees, "created_at"),
                      "left").select(
        *issued.columns, "value_segment", "plan_version", "monthly_fee",
        (F.col("bill_amount") - F.col("monthly_fee")).alias("excess"))


def _current_with_deletion(history: DataFrame, deletions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Current ``columns`` per key and whether the record was ``deleted`` at the source after its last change."""
    version = F.struct(F.col("updated_at").isNull().alias("undated"), "updated_at", "batch_id", *columns)
    current = history.groupBy(key).agg(F.max(version).alias("current"), F.max(change_time()).alias("changed_at"))
    last = deletions.groupBy(key).agg(F.max("deleted_at").alias("deleted_at"))
    deleted = F.col("deleted_at").isNotNull() & (
        F.col("changed_at").isNull() | (F.col("deleted_at") >= F.col("changed_at")))
    return current.join(last, key, "left").select(
        key, *[F.col(f"current.{c}").alias(c) for c in columns], deleted.alias("deleted"))


def live_bills(billing: DataFrame, customers: DataFrame, deleted_bills: DataFrame, deleted_customers: DataFrame,
               root: str) -> DataFrame:
    """Current bills that were not deleted at the source, with their live customer's segment.

    A record changed after its last deletion is live again. Written under ``root``:
    ``bills`` (the result) and ``customers``, partitioned by ``deleted``, so that reports
    read the live customers from one folder.
    """
    spark = billing.sparkSession
    _current_with_deletion(customers, deleted_customers, "customer_id", ["value_segment", "connection_type"]).write.mode(
        "overwrite").partitionBy("deleted").parquet(f"{root}/customers")
    schema = "customer_id bigint, value_segment string, connection_type string, deleted boolean"
    owners = spark.read.schema(schema).parquet(f"{root}/customers")
    live = _current_with_deletion(billing, deleted_bills, "billing_id", list(BILL_COLUMNS)).where("NOT deleted")
    shown = [F.when(~F.col("deleted"), F.col(c)).alias(c) for c in ("value_segment", "connection_type")]
    result = join_on_key(live.drop("deleted"), owners, "customer_id", "left").select(
        "billing_id", *BILL_COLUMNS, *shown, F.coalesce("deleted", F.lit(False)).alias("customer_deleted"))
    result.write.mode("overwrite").parquet(f"{root}/bills")
    return spark.read.schema(result.schema).parquet(f"{root}/bills")


def run_customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_360(
        current_customers(read_table(spark, tables_dir, "customer_information"),
                          columns=["value_segment", "connection_type"]),
        current_bills(read_table(spark, tables_dir, "billing"), columns=BILL_COLUMNS),
        current_plans(read_table(spark, tables_dir, "plans"), columns=["monthly_fee"]),
        read_table(spark, tables_dir, "customer_rating"),
        current_devices(read_table(spark, tables_dir, "device_information"), columns=["customer_id"]))


def run_customer_churn_signals(spark: SparkSession, tables_dir: str, day: dt.date = FOLLOW_UP_DAY) -> DataFrame:
    return customer_churn_signals(
        read_table(spark, tables_dir, "customer_rating"),
        current_bills(read_table(spark, tables_dir, "billing"), columns=BILL_COLUMNS),
        current_customers(read_table(spark, tables_dir, "customer_information"), columns=["customer_name", "email"]),
        day)


def run_device_os_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_os_drift(current_devices(read_table(spark, tables_dir, "device_information"),
                                           columns=["brand", "os_version"]))


def run_bill_terms_at_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bill_terms_at_issue(
        current_bills(read_table(spark, tables_dir, "billing")),
        read_table(spark, tables_dir, "customer_information"), read_table(spark, tables_dir, "plans"))


def run_live_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ("billing", "customer_information", "deleted_bills", "deleted_customers")
    return live_bills(*[read_table(spark, tables_dir, t) for t in tables], workspace(spark, "live_bills"))


_BILLS = _latest_sql("billing", "billing_id")
_CUSTOMERS = _latest_sql("customer_information", "customer_id")
_DEVICES = _latest_sql("device_information", "device_id")

CUSTOMER_360_SQL = f"""
SELECT c.customer_id, c.value_segment, c.connection_type, p.monthly_fee, coalesce(b.bills, 0),
       coalesce(b.late_bills, 0), coalesce(b.billed_amount, 0.0), coalesce(b.unpaid_amount, 0.0),
       coalesce(r.ratings, 0), r.average_rating, coalesce(d.devices, 0)
FROM ({_CUSTOMERS}) c
LEFT JOIN ({_latest_sql("plans", "tier")}) p ON p.tier = c.value_segment
LEFT JOIN (SELECT customer_id, count(*) AS bills, sum(bill_amount) AS billed_amount,
                  count(*) FILTER (WHERE NOT coalesce(payment_date <= due_date, false)) AS late_bills,
                  sum(bill_amount) FILTER (WHERE payment_date IS NULL) AS unpaid_amount
           FROM ({_BILLS}) GROUP BY 1) b ON b.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, count(rating) AS ratings, avg(rating) AS average_rating
           FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM customer_rating) GROUP BY 1) r
       ON r.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS devices FROM ({_DEVICES}) GROUP BY 1) d ON d.customer_id = c.customer_id
"""

CUSTOMER_CHURN_SIGNALS_SQL = f"""
SELECT r.customer_id, c.customer_name, c.email, r.rating, r.created_at, count(*), sum(b.bill_amount), min(b.due_date)
FROM (SELECT * FROM customer_rating WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, rating_id DESC,
                                 batch_id DESC, rating) = 1) r
JOIN ({_BILLS}) b ON b.customer_id = r.customer_id AND b.payment_date IS NULL AND b.due_date < DATE '{FOLLOW_UP_DAY}'
LEFT JOIN ({_CUSTOMERS}) c ON c.customer_id = r.customer_id
WHERE r.rating <= 2 GROUP BY 1, 2, 3, 4, 5
"""

DEVICE_OS_DRIFT_SQL = f"""
WITH counts AS (SELECT brand, nullif(os_version, '') AS os_version, count(*) AS devices FROM ({_DEVICES}) GROUP BY 1, 2)
SELECT brand, os_version, devices, CASE WHEN os_version IS NOT NULL THEN devices / (
    SELECT sum(k.devices) FROM counts k WHERE k.brand IS NOT DISTINCT FROM c.brand AND k.os_version IS NOT NULL) END
FROM counts c
"""

BILL_TERMS_AT_ISSUE_SQL = f"""
WITH segments AS (
    SELECT b.billing_id, c.value_segment FROM ({_BILLS}) b
    JOIN customer_information c ON c.customer_id = b.customer_id AND c.updated_at <= b.created_at
    QUALIFY row_number() OVER (PARTITION BY b.billing_id ORDER BY c.updated_at DESC, c.batch_id DESC,
                               c.value_segment DESC NULLS LAST) = 1),
fees AS (
    SELECT b.billing_id, p.plan_version, p.monthly_fee FROM ({_BILLS}) b JOIN segments s USING (billing_id)
    JOIN plans p ON p.tier = s.value_segment AND p.updated_at <= b.created_at
    QUALIFY row_number() OVER (PARTITION BY b.billing_id ORDER BY p.updated_at DESC, p.batch_id DESC,
                               p.plan_version DESC NULLS LAST) = 1)
SELECT b.billing_id, b.customer_id, b.created_at, b.bill_amount, s.value_segment, f.plan_version, f.monthly_fee,
       b.bill_amount - f.monthly_fee
FROM ({_BILLS}) b LEFT JOIN segments s USING (billing_id) LEFT JOIN fees f USING (billing_id)
"""


def _deleted_sql(table: str, key: str, deletions: str) -> str:
    return (f"SELECT d.{key} FROM (SELECT {key}, max(deleted_at) AS deleted_at FROM {deletions} GROUP BY 1) d "
            f"JOIN (SELECT {key}, max(greatest(created_at, updated_at)) AS changed_at FROM {table} GROUP BY 1) t "
            f"ON t.{key} = d.{key} WHERE t.changed_at IS NULL OR d.deleted_at >= t.changed_at")


LIVE_BILLS_SQL = f"""
WITH gone AS ({_deleted_sql("customer_information", "customer_id", "deleted_customers")})
SELECT b.billing_id, b.customer_id, b.bill_amount, b.due_date, b.payment_date, c.value_segment, c.connection_type,
       b.customer_id IS NOT NULL AND b.customer_id IN (SELECT customer_id FROM gone)
FROM ({_BILLS}) b
LEFT JOIN ({_CUSTOMERS}) c ON c.customer_id = b.customer_id AND c.customer_id NOT IN (SELECT customer_id FROM gone)
WHERE b.billing_id NOT IN ({_deleted_sql("billing", "billing_id", "deleted_bills")})
"""
