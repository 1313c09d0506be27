"""Data-quality audits of the landed histories and current state.

They explain why rows drop out of the reports (orphans, unmatched segments, text
variants), expose how the history was landed (repeats, conflicts, late arrivals)
and rebuild the batch manifest from the data itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import canonical_text
from tidemark.functions.time import change_time, label_time, wall_micros
from tidemark.operators.aggregates import distinct_rows, distinct_with_copies
from tidemark.operators.union import union_by_name
from tidemark.plans.snapshots import _latest_sql, current_bills, current_customers
from tidemark.sources.tables import KEYS, read_table


def _without_customer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows whose customer is null or appears in no customer row, with the ``reason``.

    The customer side stays unaggregated: both sides are then shuffled for this join
    alone, and adaptive execution can split the partition of a very large customer.
    """
    known = customers.select("customer_id")
    reason = F.when(F.col("customer_id").isNull(), "null customer").otherwise("unknown customer")
    return rows.join(known, "customer_id", "left_anti").withColumn("reason", reason)


def orphan_bills(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Current bills whose customer is null or appears in no customer row."""
    return _without_customer(bills.select("billing_id", "customer_id", "bill_amount"), customers).select(
        "billing_id", "customer_id", "bill_amount", "reason")


def orphan_devices(devices: DataFrame, customers: DataFrame) -> DataFrame:
    """Current devices whose owner is null or appears in no customer row."""
    return _without_customer(devices.select("device_id", "customer_id", "brand"), customers).select(
        "device_id", "customer_id", "brand", "reason")


def orphan_ratings(ratings: DataFrame, customers: DataFrame) -> DataFrame:
    """De-duplicated ratings that cannot join a customer, counted by cause."""
    per_customer = distinct_rows(ratings).groupBy("customer_id").agg(F.count(F.lit(1)).alias("ratings"))
    return _without_customer(per_customer, customers).groupBy("reason").agg(F.sum("ratings").alias("ratings"))


def segments_without_plan(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Current segments (null included) that equal no plan tier, with their customer counts."""
    seg = customers.groupBy("value_segment").agg(F.count(F.lit(1)).alias("customers"))
    tiers = plans.select("tier").distinct()
    return seg.join(tiers, seg["value_segment"].eqNullSafe(tiers["tier"]), "left_anti").orderBy("value_segment")


def unpaid_overdue_bills(bills: DataFrame, day: dt.date) -> DataFrame:
    """Current bills still unpaid after their due date as of ``day``."""
    d = F.lit(day.isoformat()).cast("date")
    return (bills.where(F.col("payment_date").isNull() & F.col("due_date").isNotNull() & (F.col("due_date") < d))
            .select("billing_id", "customer_id", "bill_amount", "due_date",
                    F.datediff(d, F.col("due_date")).alias("days_overdue")))


def text_variant_report(customers: DataFrame, columns: tuple[str, ...] = ("value_segment", "connection_type")) -> DataFrame:
    """Raw values that share a canonical form (trimmed, lower-cased) with another raw value."""
    long = union_by_name(
        customers.select(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers"))
    counts = counts.withColumn("canonical", canonical_text("value"))
    shared = (counts.groupBy("column_name", "canonical").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") >= 2).drop("variants"))
    return (counts.join(shared, ["column_name", "canonical"])
            .select("column_name", "canonical", "value", "customers")
            .orderBy("column_name", "canonical", "value"))


def null_time_winners(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: keys, keys whose current version has a null update time, and those among
    them that also have dated versions."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        per_key = df.groupBy(key).agg(
            F.max(F.col("updated_at").isNull().cast("int")).alias("has_null"),
            F.max(F.col("updated_at").isNotNull().cast("int")).alias("has_dated"),
        )
        parts.append(per_key.agg(
            F.count(F.lit(1)).alias("keys"),
            F.sum("has_null").cast("bigint").alias("null_current"),
            F.sum(F.col("has_null") * F.col("has_dated")).cast("bigint").alias("null_over_dated"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return union_by_name(parts)


def version_conflicts(billing: DataFrame) -> DataFrame:
    """(billing_id, updated_at) groups holding two or more different versions."""
    key = ["billing_id", "updated_at"]
    versions = (distinct_rows(billing).groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
                .where(F.col("versions") >= 2))
    batches = billing.groupBy(*key).agg(F.count_distinct("batch_id").alias("batches"),
                                        F.max("batch_id").alias("winning_batch"))
    cond = (versions["billing_id"] == batches["billing_id"]) & versions["updated_at"].eqNullSafe(batches["updated_at"])
    return versions.join(batches, cond).select(
        versions["billing_id"], versions["updated_at"], "versions", "batches", "winning_batch")


def bill_revision_counts(billing: DataFrame) -> DataFrame:
    """Per bill: rows, distinct versions, batches, amounts, first and last batch, paid."""
    per_bill = billing.groupBy("billing_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("bill_amount").alias("amounts"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.max(F.col("payment_date").isNotNull()).alias("paid"),
    )
    versions = distinct_rows(billing).groupBy("billing_id").agg(F.count(F.lit(1)).alias("versions"))
    return per_bill.join(versions, "billing_id").select(
        "billing_id", "rows", "versions", "batches", "amounts", "first_batch", "last_batch", "paid")


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows equal in all but the batch, once each, with copies and first batch."""
    return distinct_with_copies(ratings)


def duplicate_extracts(billing: DataFrame) -> DataFrame:
    """Bill versions landed in more than one batch."""
    cols = [c for c in billing.columns if c != "batch_id"]
    g = billing.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    return g.where(F.col("batches") >= 2).select(
        "billing_id", "updated_at", "bill_amount", "copies", "batches", "first_batch", "last_batch")


def batch_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """One line per (table, batch): rows, distinct keys and change-time range."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.min(F.least("created_at", "updated_at")).alias("min_change"),
            F.max(F.greatest("created_at", "updated_at")).alias("max_change"),
        ).select(F.lit(name).alias("table_name"), "batch_id", label_time("batch_id").alias("batch_time"),
                 "row_count", "distinct_keys", "min_change", "max_change"))
    return union_by_name(parts)


def late_arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, batch): rows, and rows whose change time is at or before the run time
    of an earlier batch of the same table."""
    parts = []
    for name, df in tables.items():
        batches = df.select("batch_id").distinct().withColumn("run_time", label_time("batch_id"))
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        # One row per batch of one table: the run list, not the data, goes through this window.
        batches = batches.withColumn("threshold", F.max("run_time").over(earlier)).select("batch_id", "threshold")
        rows = df.select("batch_id", change_time().alias("change_time"))
        joined = rows.join(batches, "batch_id")
        late = F.coalesce(F.col("change_time") <= F.col("threshold"), F.lit(False))
        parts.append(joined.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        ).select(F.lit(name).alias("table_name"), "batch_id", "rows", "late_rows"))
    return union_by_name(parts)


def landing_latency(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, batch): rows with a change time, and the mean and greatest hours from
    change to landing (the batch's run time)."""
    parts = []
    for name, df in tables.items():
        lag = (wall_micros(label_time("batch_id")) - wall_micros(change_time())) / F.lit(3_600_000_000.0)
        parts.append(df.where(change_time().isNotNull()).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(lag).alias("mean_hours"), F.max(lag).alias("max_hours"),
        ).select(F.lit(name).alias("table_name"), "batch_id", "rows", "mean_hours", "max_hours"))
    return union_by_name(parts)


# --- runners ----------------------------------------------------------------------

#: Day the overdue report is taken on: the first day after the landed year.
OVERDUE_DAY = dt.date(2025, 1, 1)


def run_orphan_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_bills(current_bills(read_table(spark, tables_dir, "billing")),
                        read_table(spark, tables_dir, "customer_information"))


def run_orphan_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidemark.plans.snapshots import current_devices

    return orphan_devices(current_devices(read_table(spark, tables_dir, "device_information"),
                                          columns=("customer_id", "brand")),
                          read_table(spark, tables_dir, "customer_information"))


def run_orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_ratings(read_table(spark, tables_dir, "customer_rating"),
                          read_table(spark, tables_dir, "customer_information"))


def run_segments_without_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments_without_plan(current_customers(read_table(spark, tables_dir, "customer_information")),
                                 read_table(spark, tables_dir, "plans"))


def run_unpaid_overdue_bills(spark: SparkSession, tables_dir: str, day: dt.date = OVERDUE_DAY) -> DataFrame:
    return unpaid_overdue_bills(current_bills(read_table(spark, tables_dir, "billing")), day)


def run_text_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_variant_report(current_customers(read_table(spark, tables_dir, "customer_information")))


def run_null_time_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("billing", "customer_information", "plans", "device_information")
    return null_time_winners({n: read_table(spark, tables_dir, n) for n in names})


def run_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_conflicts(read_table(spark, tables_dir, "billing"))


def run_bill_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bill_revision_counts(read_table(spark, tables_dir, "billing"))


def run_distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ratings(read_table(spark, tables_dir, "customer_rating"))


def run_duplicate_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_extracts(read_table(spark, tables_dir, "billing"))


def run_batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("billing", "customer_information", "plans", "customer_rating", "device_information")
    return batch_manifest({n: read_table(spark, tables_dir, n) for n in names})


def run_landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("billing", "customer_information", "customer_rating", "device_information")
    return landing_latency({n: read_table(spark, tables_dir, n) for n in names})


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("billing", "customer_information", "customer_rating", "device_information")
    return late_arrivals({n: read_table(spark, tables_dir, n) for n in names})


# --- reference SQL ----------------------------------------------------------------

_CB = _latest_sql("billing", "billing_id")
_CC = _latest_sql("customer_information", "customer_id")
_DISTINCT_RATINGS = ("SELECT DISTINCT rating_id, customer_id, rating, comment, channel, created_at, updated_at "
                     "FROM customer_rating")

ORPHAN_BILLS_SQL = f"""
SELECT billing_id, customer_id, bill_amount,
       CASE WHEN customer_id IS NULL THEN 'null customer' ELSE 'unknown customer' END AS reason
FROM ({_CB}) b
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_information
                                                 WHERE customer_id IS NOT NULL)
"""

ORPHAN_DEVICES_SQL = f"""
SELECT device_id, customer_id, brand,
       CASE WHEN customer_id IS NULL THEN 'null customer' ELSE 'unknown customer' END AS reason
FROM ({_latest_sql("device_information", "device_id")}) d
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_information
                                                 WHERE customer_id IS NOT NULL)
"""

ORPHAN_RATINGS_SQL = f"""
SELECT CASE WHEN customer_id IS NULL THEN 'null customer' ELSE 'unknown customer' END AS reason,
       COUNT(*) AS ratings
FROM ({_DISTINCT_RATINGS}) r
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_information
                                                 WHERE customer_id IS NOT NULL)
GROUP BY 1
"""

SEGMENTS_WITHOUT_PLAN_SQL = f"""
SELECT value_segment, COUNT(*) AS customers FROM ({_CC}) c
WHERE NOT EXISTS (SELECT 1 FROM plans p WHERE p.tier IS NOT DISTINCT FROM c.value_segment)
GROUP BY value_segment ORDER BY value_segment
"""

UNPAID_OVERDUE_BILLS_SQL = f"""
SELECT billing_id, customer_id, bill_amount, due_date,
       CAST(DATE '{OVERDUE_DAY.isoformat()}' - due_date AS INTEGER) AS days_overdue
FROM ({_CB}) b
WHERE payment_date IS NULL AND due_date IS NOT NULL AND due_date < DATE '{OVERDUE_DAY.isoformat()}'
"""

TEXT_VARIANT_REPORT_SQL = f"""
WITH c AS ({_CC}),
long AS (SELECT 'value_segment' AS column_name, value_segment AS value FROM c
         UNION ALL SELECT 'connection_type', connection_type FROM c),
counts AS (SELECT column_name, value, COUNT(*) AS customers,
                  lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS canonical
           FROM long WHERE value IS NOT NULL GROUP BY column_name, value),
shared AS (SELECT column_name, canonical FROM counts GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT column_name, canonical, value, customers FROM counts JOIN shared USING (column_name, canonical)
ORDER BY 1, 2, 3
"""

NULL_TIME_WINNERS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS keys, SUM(has_null) AS null_current,
       SUM(has_null * has_dated) AS null_over_dated
FROM (SELECT {k}, MAX(CAST(updated_at IS NULL AS INTEGER)) AS has_null,
             MAX(CAST(updated_at IS NOT NULL AS INTEGER)) AS has_dated FROM {t} GROUP BY {k})"""
    for t, k in (("billing", "billing_id"), ("customer_information", "customer_id"), ("plans", "tier"),
                 ("device_information", "device_id")))

VERSION_CONFLICTS_SQL = """
WITH v AS (SELECT billing_id, updated_at, COUNT(*) AS versions
           FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM billing) GROUP BY 1, 2 HAVING COUNT(*) >= 2),
b AS (SELECT billing_id, updated_at, COUNT(DISTINCT batch_id) AS batches, MAX(batch_id) AS winning_batch
      FROM billing GROUP BY 1, 2)
SELECT v.billing_id, v.updated_at, versions, batches, winning_batch
FROM v JOIN b ON v.billing_id = b.billing_id AND v.updated_at IS NOT DISTINCT FROM b.updated_at
"""

BILL_REVISION_COUNTS_SQL = """
SELECT b.billing_id, rows, versions, batches, amounts, first_batch, last_batch, paid
FROM (SELECT billing_id, COUNT(*) AS rows, COUNT(DISTINCT batch_id) AS batches,
             COUNT(DISTINCT bill_amount) AS amounts, MIN(batch_id) AS first_batch, MAX(batch_id) AS last_batch,
             BOOL_OR(payment_date IS NOT NULL) AS paid FROM billing GROUP BY billing_id) b
JOIN (SELECT billing_id, COUNT(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM billing)
      GROUP BY billing_id) v ON b.billing_id = v.billing_id
"""

DISTINCT_RATINGS_SQL = """
SELECT rating_id, customer_id, rating, comment, channel, created_at, updated_at,
       COUNT(*) AS copies, MIN(batch_id) AS first_batch
FROM customer_rating GROUP BY ALL
"""

DUPLICATE_EXTRACTS_SQL = """
SELECT billing_id, updated_at, bill_amount, copies, batches, first_batch, last_batch
FROM (SELECT billing_id, customer_id, bill_amount, due_date, payment_date, billing_period, currency, notes,
             created_at, updated_at, COUNT(*) AS copies, COUNT(DISTINCT batch_id) AS batches,
             MIN(batch_id) AS first_batch, MAX(batch_id) AS last_batch
      FROM billing GROUP BY ALL) WHERE batches >= 2
"""

BATCH_MANIFEST_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, batch_id, strptime(batch_id, '%Y%m%d_%H%M%S') AS batch_time,
       COUNT(*) AS row_count, COUNT(DISTINCT {k}) AS distinct_keys,
       LEAST(MIN(created_at), MIN(updated_at)) AS min_change,
       GREATEST(MAX(created_at), MAX(updated_at)) AS max_change
FROM {t} GROUP BY batch_id"""
    for t, k in KEYS.items() if t in ("billing", "customer_information", "plans", "customer_rating",
                                      "device_information"))

LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, r.batch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE GREATEST(created_at, updated_at) <= b.threshold) AS late_rows
FROM {t} r JOIN (SELECT batch_id, MAX(strptime(batch_id, '%Y%m%d_%H%M%S')) OVER
                 (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS threshold
                 FROM (SELECT DISTINCT batch_id FROM {t})) b ON r.batch_id = b.batch_id
GROUP BY r.batch_id"""
    for t in ("billing", "customer_information", "customer_rating", "device_information"))

LANDING_LATENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, batch_id, COUNT(*) AS rows,
       AVG(epoch_us(strptime(batch_id, '%Y%m%d_%H%M%S')) - epoch_us(GREATEST(created_at, updated_at))) / 3600000000.0
         AS mean_hours,
       MAX(epoch_us(strptime(batch_id, '%Y%m%d_%H%M%S')) - epoch_us(GREATEST(created_at, updated_at))) / 3600000000.0
         AS max_hours
FROM {t} WHERE GREATEST(created_at, updated_at) IS NOT NULL GROUP BY batch_id"""
    for t in ("billing", "customer_information", "customer_rating", "device_information"))
