"""Bills, late bills and amounts per customer, kept up to date from changes, run by run.

A run looks up the stored versions of the bills in its delta. Each bill whose current version
changes is taken off its old customer and added to its new one. Only these changes are written,
and a customer's totals are the sum of all changes so far, so a run writes as much as changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.billing import is_late
from tidemark.operators.aggregates import numeric_value
from tidemark.operators.snapshot import latest_per_key, prune_for, total_tiebreak, version_order
from tidemark.sources.paths import path_exists

KEY, ORDER = "billing_id", "updated_at"
#: Deltas up to this many rows are sent to all tasks that look up stored bills, which then stay where they are.
SENT_ROWS = 2_000_000
#: Amounts are added as decimals, so that taking one off again leaves no rounding error.
AMOUNT = "decimal(28,10)"


class BillTotals:
    """Changes of the current bills under ``<root>/bills`` and of customers' totals under ``<root>/totals``, by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _write(self, rows: DataFrame, name: str, label: str) -> DataFrame:
        path = f"{self.root}/{name}/run={label}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def advance(self, delta: DataFrame, label: str, history: DataFrame | None = None) -> DataFrame:
        """Take in the bills landed by run ``label`` and return the totals after it.

        A rerun starts from the runs before it and replaces its own changes. ``history`` holds
        bills landed before the first run.
        """
        wanted = ["customer_id", "bill_amount", "due_date", "payment_date"]
        bills = prune_for(delta, [KEY], ORDER, ("batch_id",), wanted)
        stored = None
        if path_exists(self.spark, f"{self.root}/bills"):
            written = StructType([*bills.schema.fields]).add("change", "integer").add("run", "string")
            stored = self.spark.read.schema(written).parquet(f"{self.root}/bills").where(
                (F.col("run") < label) & (F.col("change") == 1)).select(*bills.columns)
        if stored is None or stored.isEmpty():
            if history is not None:
                bills = bills.unionByName(history.select(*bills.columns))
            changes = latest_per_key(bills, KEY).withColumn("change", F.lit(1))
        else:
            changes = self._replaced(stored, bills)
        changes = self._write(changes, "bills", label)
        self._write(_customer_changes(changes), "totals", label)
        return self.totals(label)

    def _replaced(self, stored: DataFrame, bills: DataFrame) -> DataFrame:
        """New current versions of bills (``change`` 1) and the stored ones that they replace (-1)."""
        keys = bills.select(F.col(KEY).alias("changed_key")).distinct()
        if bills.count() <= SENT_ROWS:
            keys = F.broadcast(keys)
        known = stored.join(keys, F.col(KEY).eqNullSafe(F.col("changed_key")), "left_semi")
        order = version_order(ORDER, total_tiebreak(bills, [KEY], ORDER, ("batch_id",)))
        rows = known.withColumn("known", F.lit(True)).unionByName(bills.withColumn("known", F.lit(False)))
        # A stored version goes before an equal new one, which then changes nothing.
        newest = F.row_number().over(Window.partitionBy(KEY).orderBy(*order, F.desc("known"))) == 1
        before = F.col("known") & (F.row_number().over(Window.partitionBy(KEY, "known").orderBy(*order)) == 1)
        return (rows.withColumn("change", newest.cast("int") - before.cast("int")).where("change <> 0")
                .select(*bills.columns, "change"))

    def totals(self, label: str) -> DataFrame:
        """Per customer with current bills after run ``label``, as ``reports.bill_totals_by_customer`` counts them."""
        counts = ("bills", "late_bills", "amount_n")
        changes = self.spark.read.schema(
            f"customer_id bigint, beyond double, bills bigint, late_bills bigint, amount_n bigint, amount_sum decimal(38,10), "
            "run string").parquet(f"{self.root}/totals").where(F.col("run") <= label)
        sums = changes.repartition("customer_id").groupBy("customer_id", "beyond").agg(
            *[F.sum(c).alias(c) for c in counts], F.sum("amount_sum").alias("amount_sum"))
        amount = F.when(F.col("beyond").isNull(), F.col("amount_sum").cast("double")).when(
            F.col("amount_n") != 0, F.col("beyond") * F.col("amount_n"))
        return sums.groupBy("customer_id").agg(
            *[F.sum(c).alias(c) for c in counts], F.sum(amount).alias("amount_sum")).where("bills > 0")


def _customer_changes(changes: DataFrame) -> DataFrame:
    """What changed bills add to their customers' totals; amounts ``beyond`` a decimal's range are counted by value."""
    value = numeric_value(changes, "bill_amount")
    amount = value.try_cast(AMOUNT)
    signed = F.when(F.col("change") == 1, amount).otherwise(-amount)
    return changes.groupBy("customer_id", F.when(amount.isNull(), value.cast("double")).alias("beyond")).agg(
        F.sum("change").alias("bills"), F.sum(F.when(is_late(), F.col("change")).otherwise(0)).alias("late_bills"),
        F.sum(F.when(value.isNotNull(), F.col("change")).otherwise(0)).alias("amount_n"),
        F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(38,10)").alias("amount_sum"))
