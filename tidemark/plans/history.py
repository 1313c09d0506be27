"""Point-in-time questions over a version history.

The history is never re-read per batch. States after successive batches are derived
in one pass: for each key, the batches in which its state changed are found with a
running maximum of the version order, and per-batch totals are running sums over
those change events. A key with many versions only ever meets its own rows inside
a window, and everything summed per batch is first pre-aggregated per
(key, batch), so no task holds more than one key's change events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.billing import is_late
from tidemark.operators.periods import attribute_periods
from tidemark.operators.snapshot import as_of, latest_per_key, merge_snapshot, prune_for
from tidemark.plans.reports import late_payment_report
from tidemark.plans.snapshots import AUDIT_BATCH, _latest_sql, bills_as_of, version_order_sql
from tidemark.session import workspace
from tidemark.sources.paths import path_exists
from tidemark.sources.snapshot_store import SnapshotStore
from tidemark.sources.tables import read_table

_SENTINEL = "1900-01-01 00:00:00"


def late_payment_report_as_of(billing: DataFrame, customers: DataFrame, batch: str) -> DataFrame:
    """The late-payment report as it stood after ``batch``."""
    return late_payment_report(latest_per_key(as_of(billing, batch), "billing_id"),
                               latest_per_key(as_of(customers, batch), "customer_id"))


def snapshot_diff(billing: DataFrame, old_batch: str, new_batch: str) -> DataFrame:
    """Bills inserted or changed (in any column but the batch) between two batches."""
    old = bills_as_of(billing, old_batch)
    new = bills_as_of(billing, new_batch)
    cols = [c for c in billing.columns if c not in ("billing_id", "batch_id")]
    o = old.select("billing_id", *[F.col(c).alias("old_" + c) for c in cols])
    n = new.select("billing_id", *[F.col(c).alias("new_" + c) for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col("new_" + c).eqNullSafe(F.col("old_" + c))
    joined = n.join(o.withColumn("__had_old", F.lit(True)), "billing_id", "left")
    change = F.when(F.col("__had_old").isNull(), "inserted").when(~same, "updated")
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("billing_id", "change", "old_updated_at", "new_updated_at", "old_payment_date",
                    "new_payment_date", "old_bill_amount", "new_bill_amount"))


def customer_segment_history(customers: DataFrame) -> DataFrame:
    """Validity periods of each customer's (value_segment, connection_type).

    Versions are ordered by update time (null last), then batch; consecutive
    versions with equal attributes (null equal to null) form one period.
    """
    return attribute_periods(customers, "customer_id", ["value_segment", "connection_type"])


def plan_fee_history(plans: DataFrame) -> DataFrame:
    """Validity periods of each plan tier's monthly fee and data limit."""
    return attribute_periods(plans, "tier", ["monthly_fee", "data_limit_gb"])


def state_changes(df: DataFrame, key: str) -> DataFrame:
    """Rows that became the current version of their key, one per (key, batch) at most.

    Adds ``__first`` (the key's first state) and the previous state's columns as
    ``__prev`` (a struct of every column but the batch).
    """
    cols = [c for c in df.columns if c != "batch_id"]
    best = latest_per_key(df, [key, "batch_id"])
    rank = F.struct(F.col("updated_at").isNull().alias("n"),
                    F.coalesce(F.col("updated_at"), F.lit(_SENTINEL).cast("timestamp_ntz")).alias("t"))
    by_batch = Window.partitionBy(key).orderBy("batch_id")
    best = best.withColumn("__rank", rank).withColumn(
        "__prev_rank", F.max("__rank").over(by_batch.rowsBetween(Window.unboundedPreceding, -1)))
    winners = best.where(F.col("__prev_rank").isNull() | (F.col("__rank") >= F.col("__prev_rank")))
    winners = winners.drop("__rank", "__prev_rank").withColumn("__content", F.struct(*cols))
    return (winners.withColumn("__prev", F.lag("__content").over(by_batch))
            .withColumn("__first", F.col("__prev").isNull()))


def replay_batches(billing: DataFrame) -> DataFrame:
    """Per batch in label order: bills in the state, bills changed by it, late bills."""
    changes = state_changes(billing.withColumn("__late", is_late().cast("int")), "billing_id")
    prev_late = F.coalesce(F.col("__prev.__late"), F.lit(0))
    changed = F.col("__first") | ~F.col("__content").eqNullSafe(F.col("__prev"))
    per_batch = changes.groupBy("batch_id").agg(
        F.count_if(F.col("__first")).alias("new_keys"),
        F.count_if(changed).alias("changed"),
        F.sum(F.col("__late") - prev_late).alias("late_delta"),
    )
    batches = billing.select("batch_id").distinct()
    totals = running_totals(batches, per_batch, {"bills": "new_keys", "late_bills": "late_delta"}, ["changed"])
    return totals.select("batch_id", "bills", "changed", "late_bills")


def resume_replay(billing: DataFrame, store, results_path: str) -> DataFrame:
    """Apply the batches landed after the last applied one and append their rows.

    ``store`` (a :class:`~tidemark.sources.snapshot_store.SnapshotStore`) keeps the
    bill state after the last applied batch; ``results_path`` keeps one row per
    applied batch, as :func:`replay_batches` gives, in one folder per resumed step. Only newer batches are read, their
    changes are found against the stored state, and running totals continue from the
    last stored row, so a stopped replay resumes where it ended. Returns every row so
    far, in batch order.
    """
    spark = billing.sparkSession
    head = store.current()
    last = head[2] if head else None
    new_rows = billing.where(F.col("batch_id") > last) if last else billing

    def applied() -> DataFrame:
        if not path_exists(spark, results_path):
            return replay_batches(billing.limit(0))
        return spark.read.parquet(results_path).drop("upto").orderBy("batch_id")

    batches = new_rows.select("batch_id").distinct()
    if batches.isEmpty():
        return applied()
    prior = (applied().where(F.col("batch_id") <= last).orderBy(F.col("batch_id").desc()).limit(1).collect()
             if last and path_exists(spark, results_path) else [])
    base_bills, base_late = (prior[0].bills, prior[0].late_bills) if prior else (0, 0)
    state = store.read(head[0]).select(*billing.columns) if head else billing.limit(0)
    changes = state_changes(state.unionByName(new_rows).withColumn("__late", is_late().cast("int")), "billing_id")
    changes = changes.where(F.col("batch_id") > last) if last else changes
    prev_late = F.coalesce(F.col("__prev.__late"), F.lit(0))
    changed = F.col("__first") | ~F.col("__content").eqNullSafe(F.col("__prev"))
    per_batch = changes.groupBy("batch_id").agg(
        F.count_if(F.col("__first")).alias("new_keys"),
        F.count_if(changed).alias("changed"),
        F.sum(F.col("__late") - prev_late).alias("late_delta"),
    )
    totals = running_totals(batches, per_batch, {"bills": "new_keys", "late_bills": "late_delta"}, ["changed"])
    rows = totals.select("batch_id", (F.col("bills") + F.lit(base_bills)).cast("bigint").alias("bills"), "changed",
                         (F.col("late_bills") + F.lit(base_late)).cast("bigint").alias("late_bills"))
    newest = batches.agg(F.max("batch_id")).first()[0]
    # Rows go to a folder named by the newest batch they cover and the state is
    # committed after them: a crash in between is repaired by rerunning, which
    # rewrites the same folder.
    rows.write.mode("overwrite").parquet(f"{results_path}/upto={newest}")
    store.commit(merge_snapshot(state, new_rows, "billing_id") if head else latest_per_key(new_rows, "billing_id"),
                 head[1] if head else None, newest)
    return applied()


def running_totals(batches: DataFrame, per_batch: DataFrame, running: dict[str, str], plain: list[str]) -> DataFrame:
    """Running sums of per-batch figures over all batches, and plain figures beside them."""
    # One row per batch label: the list of runs, not the data, goes through this window.
    timeline = batches.join(per_batch, "batch_id", "left").na.fill(0, subset=list(running.values()) + plain)
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    out = timeline.select(
        "batch_id",
        *[F.sum(src).over(w).cast("bigint").alias(name) for name, src in running.items()],
        *[F.col(c).cast("bigint").alias(c) for c in plain],
    )
    return out.orderBy("batch_id")


# --- runners ----------------------------------------------------------------------

#: Second audit point: the state after the last batch of September 2024.
LATER_AUDIT_BATCH = "20240930_235959"


def run_late_payment_report_as_of(spark: SparkSession, tables_dir: str, batch: str = AUDIT_BATCH) -> DataFrame:
    return late_payment_report_as_of(read_table(spark, tables_dir, "billing"),
                                     read_table(spark, tables_dir, "customer_information"), batch)


def run_snapshot_diff(spark: SparkSession, tables_dir: str, old_batch: str = AUDIT_BATCH,
                      new_batch: str = LATER_AUDIT_BATCH) -> DataFrame:
    return snapshot_diff(read_table(spark, tables_dir, "billing"), old_batch, new_batch)


def run_customer_segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segment_history(read_table(spark, tables_dir, "customer_information"))


def run_plan_fee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_fee_history(read_table(spark, tables_dir, "plans"))


def run_replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every landed batch, keeping the state from which a later replay continues."""
    root = workspace(spark, "replay_batches")
    return resume_replay(read_table(spark, tables_dir, "billing"), SnapshotStore(spark, f"{root}/bills"),
                         f"{root}/rows")


# --- reference SQL ----------------------------------------------------------------

_LATE = "NOT COALESCE(payment_date <= due_date, FALSE)"


def _v1_as_of(batch_expr: str) -> str:
    cb = _latest_sql("billing", "billing_id", f" WHERE batch_id <= {batch_expr}")
    cc = _latest_sql("customer_information", "customer_id", f" WHERE batch_id <= {batch_expr}")
    return f"""SELECT b.customer_id, c.value_segment, c.connection_type, COUNT(*) AS late_payment_count
FROM ({cb}) b JOIN ({cc}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE {_LATE} AND b.customer_id IS NOT NULL AND c.value_segment IS NOT NULL AND c.connection_type IS NOT NULL
GROUP BY b.customer_id, c.value_segment, c.connection_type"""


LATE_PAYMENT_REPORT_AS_OF_SQL = _v1_as_of(f"'{AUDIT_BATCH}'") + " ORDER BY late_payment_count DESC, customer_id"

_S1 = _latest_sql("billing", "billing_id", f" WHERE batch_id <= '{AUDIT_BATCH}'")
_S2 = _latest_sql("billing", "billing_id", f" WHERE batch_id <= '{LATER_AUDIT_BATCH}'")
_DIFF_COLS = ["customer_id", "bill_amount", "due_date", "payment_date", "billing_period", "currency", "notes",
              "created_at", "updated_at"]

SNAPSHOT_DIFF_SQL = f"""
SELECT n.billing_id, CASE WHEN o.billing_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at,
       o.payment_date AS old_payment_date, n.payment_date AS new_payment_date,
       o.bill_amount AS old_bill_amount, n.bill_amount AS new_bill_amount
FROM ({_S2}) n LEFT JOIN ({_S1}) o ON n.billing_id = o.billing_id
WHERE o.billing_id IS NULL OR NOT ({' AND '.join(f'n.{c} IS NOT DISTINCT FROM o.{c}' for c in _DIFF_COLS)})
"""

_SEG_ORDER = ("updated_at ASC NULLS LAST, batch_id ASC NULLS FIRST, value_segment ASC NULLS FIRST, "
              "connection_type ASC NULLS FIRST, customer_name ASC NULLS FIRST, email ASC NULLS FIRST, "
              "address ASC NULLS FIRST, created_at ASC NULLS FIRST")

CUSTOMER_SEGMENT_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_SEG_ORDER}) AS rn,
                  lag(value_segment) OVER (PARTITION BY customer_id ORDER BY {_SEG_ORDER}) AS pv,
                  lag(connection_type) OVER (PARTITION BY customer_id ORDER BY {_SEG_ORDER}) AS pc
           FROM customer_information),
s AS (SELECT *, CASE WHEN rn = 1 OR NOT (value_segment IS NOT DISTINCT FROM pv
                                        AND connection_type IS NOT DISTINCT FROM pc) THEN 1 ELSE 0 END AS st FROM o),
q AS (SELECT *, SUM(st) OVER (PARTITION BY customer_id ORDER BY rn) AS seq FROM s)
SELECT customer_id, CAST(seq AS INTEGER) AS seq, value_segment, connection_type, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to,
       lead(seq) OVER (PARTITION BY customer_id ORDER BY seq) IS NULL AS is_current
FROM q WHERE st = 1
"""

REPLAY_BATCHES_SQL = """
WITH batches AS (SELECT DISTINCT batch_id FROM billing),
ranked AS (SELECT *, row_number() OVER (PARTITION BY at_batch, billing_id
                  ORDER BY """ + version_order_sql("billing", "billing_id") + """) AS rn
           FROM (SELECT bt.batch_id AS at_batch, h.* FROM batches bt JOIN billing h ON h.batch_id <= bt.batch_id)),
state AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
numbered AS (SELECT s.*, dense_rank() OVER (ORDER BY at_batch) AS k FROM state s),
cmp AS (SELECT n.at_batch, n.billing_id,
               NOT COALESCE(n.payment_date <= n.due_date, FALSE) AS late,
               p.billing_id IS NULL OR NOT (n.customer_id IS NOT DISTINCT FROM p.customer_id
                 AND n.bill_amount IS NOT DISTINCT FROM p.bill_amount AND n.due_date IS NOT DISTINCT FROM p.due_date
                 AND n.payment_date IS NOT DISTINCT FROM p.payment_date
                 AND n.billing_period IS NOT DISTINCT FROM p.billing_period
                 AND n.currency IS NOT DISTINCT FROM p.currency AND n.notes IS NOT DISTINCT FROM p.notes
                 AND n.created_at IS NOT DISTINCT FROM p.created_at
                 AND n.updated_at IS NOT DISTINCT FROM p.updated_at) AS changed
        FROM numbered n LEFT JOIN numbered p ON p.billing_id = n.billing_id AND p.k = n.k - 1)
SELECT at_batch AS batch_id, COUNT(*) AS bills, COUNT(*) FILTER (WHERE changed) AS changed,
       COUNT(*) FILTER (WHERE late) AS late_bills
FROM cmp GROUP BY at_batch ORDER BY at_batch
"""

_PLAN_ORDER = ("updated_at ASC NULLS LAST, batch_id ASC NULLS FIRST, plan_version ASC NULLS FIRST, "
               "monthly_fee ASC NULLS FIRST, data_limit_gb ASC NULLS FIRST, description ASC NULLS FIRST, "
               "created_at ASC NULLS FIRST")

PLAN_FEE_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY tier ORDER BY {_PLAN_ORDER}) AS rn,
                  lag(monthly_fee) OVER (PARTITION BY tier ORDER BY {_PLAN_ORDER}) AS pf,
                  lag(data_limit_gb) OVER (PARTITION BY tier ORDER BY {_PLAN_ORDER}) AS pl
           FROM plans),
s AS (SELECT *, CASE WHEN rn = 1 OR NOT (monthly_fee IS NOT DISTINCT FROM pf
                                        AND data_limit_gb IS NOT DISTINCT FROM pl) THEN 1 ELSE 0 END AS st FROM o),
q AS (SELECT *, SUM(st) OVER (PARTITION BY tier ORDER BY rn) AS seq FROM s)
SELECT tier, CAST(seq AS INTEGER) AS seq, monthly_fee, data_limit_gb, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY tier ORDER BY seq) AS valid_to,
       lead(seq) OVER (PARTITION BY tier ORDER BY seq) IS NULL AS is_current
FROM q WHERE st = 1
"""
