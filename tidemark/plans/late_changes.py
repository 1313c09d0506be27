"""The late-payment report kept up to date from changes, run by run.

A run reads its own deltas and the stored state of the bills and customers they touch. Each
bill that changed takes its late flag from its old owner and gives it to the new one, so
every customer's late count moves by a signed sum. The report's rows before and after each
batch follow from the customers that moved. Nothing else is read or written.

Several batches can be caught up at once: their states follow from one pass over the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.billing import is_late
from tidemark.operators.snapshot import latest_per_key, prune_for
from tidemark.plans.history import running_totals, state_changes
from tidemark.plans.snapshots import version_order_sql
from tidemark.session import workspace
from tidemark.sources.bucketed_store import BucketedStore
from tidemark.sources.paths import path_exists
from tidemark.sources.tables import read_table

GROUP = ("value_segment", "connection_type")
CHANGES_SCHEMA = ("batch_id string, customer_id bigint, value_segment string, connection_type string, "
                  "old_count bigint, new_count bigint")
COUNTS_SCHEMA = "customer_id bigint, batch_id string, late_count bigint, value_segment string, connection_type string"


class LateReport:
    """The late-payment report under ``root``, with its changes per batch.

    ``counts`` holds each customer's late bills, segment and connection type after the last
    finished batch. It is written last in a run, so a run that stops is done again from the
    same state and replaces what it had written.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.counts = self._store("counts", spark.createDataFrame([], COUNTS_SCHEMA), "customer_id")

    def _store(self, name: str, like: DataFrame, key: str) -> BucketedStore:
        return BucketedStore(self.spark, f"{self.root}/{name}", like.schema, key, self.buckets)

    def last_batch(self) -> str | None:
        """The last batch that the report covers."""
        return self.counts.listed().agg(F.max("label")).first()[0]

    def _changed(self, name: str, rows: DataFrame, key: str, last: str | None) -> DataFrame:
        """States that each new batch gave to its keys, found against the stored ones and merged into them."""
        store = self._store(name, rows, key)
        base = -1 if last is None else store.version(until=last)
        stored = store.read(base, store.touched(rows)).join(rows.select(key).distinct(), key, "left_semi")
        changes = state_changes(stored.select(*rows.columns).unionByName(rows), key)
        path = f"{self.root}/{name}_changes"
        (changes.where(F.col("batch_id") > last) if last else changes).write.mode("overwrite").parquet(path)
        store.merge(rows, rows.agg(F.max("batch_id")).first()[0], base)
        return self.spark.read.schema(changes.schema).parquet(path)

    def advance(self, billing: DataFrame, customers: DataFrame) -> None:
        """Take in every batch of both histories after the last finished one."""
        last = self.last_batch()
        # Only what the report reads, and the columns ranked before it, take part.
        bills = prune_for(billing, ["billing_id", "batch_id"], "updated_at", ("batch_id",), ["customer_id", "payment_date", "due_date"])
        people = prune_for(customers, ["customer_id", "batch_id"], "updated_at", ("batch_id",), GROUP)
        if last:
            bills, people = (df.where(F.col("batch_id") > last) for df in (bills, people))
        batches = bills.select("batch_id").union(people.select("batch_id")).distinct()
        newest = batches.agg(F.max("batch_id")).first()[0]
        if newest is None:
            return
        moved = self._changed("bills", bills.withColumn("late", is_late().cast("int")), "billing_id", last)
        gained = moved.select("customer_id", "batch_id", F.col("late").alias("late_change"))
        lost = moved.where(~F.col("__first")).select("__prev.customer_id", "batch_id", -F.col("__prev.late"))
        late = gained.union(lost).where("customer_id IS NOT NULL AND late_change <> 0").withColumn("group", F.lit(None).cast(
            "struct<value_segment:string,connection_type:string>"))
        group = F.struct(*GROUP).alias("group")
        people = self._changed("customers", people, "customer_id", last).where("customer_id IS NOT NULL")
        events = late.union(people.select("customer_id", "batch_id", F.lit(0), group))
        known = self.counts.read(None, self.counts.touched(events)).join(events.select("customer_id").distinct(), "customer_id", "left_semi")
        events = events.union(known.select("customer_id", F.lit("").alias("batch_id"), "late_count", group))
        # A customer has one row per batch at most, however many bills it has.
        events = events.groupBy("customer_id", "batch_id").agg(F.sum("late_change").alias("late_change"), F.max("group").alias("group"))
        by_batch = Window.partitionBy("customer_id").orderBy("batch_id")
        so_far = by_batch.rowsBetween(Window.unboundedPreceding, 0)
        state = events.select("customer_id", "batch_id", F.sum("late_change").over(so_far).alias("late_count"),
                              F.last("group", ignorenulls=True).over(so_far).alias("group"))
        state = state.select("*", F.lag("late_count").over(by_batch).alias("old_count"), F.lag("group").over(by_batch).alias("old_group"))
        path = f"{self.root}/customer_states"
        state.where("batch_id <> ''").write.mode("overwrite").parquet(path)
        state = self.spark.read.schema(state.schema).parquet(path)

        old, new = F.coalesce("old_count", F.lit(0)), F.col("late_count")
        zero = F.lit(0).cast("bigint")
        entry = lambda group, before, after: F.struct(group.alias("group"), before.alias("old_count"), after.alias("new_count"))
        stays = F.col("group").eqNullSafe(F.col("old_group"))
        rows = F.when(stays, F.array(entry(F.col("group"), old, new))).otherwise(
            F.array(entry(F.col("old_group"), old, zero), entry(F.col("group"), zero, new)))
        changes = state.select("batch_id", "customer_id", F.inline(rows)).select(
            "batch_id", "customer_id", "group.*", "old_count", "new_count")
        changes = changes.where("old_count <> new_count AND value_segment IS NOT NULL AND connection_type IS NOT NULL")
        changes.write.mode("overwrite").parquet(f"{self.root}/changes/upto={newest}")
        batches.write.mode("overwrite").parquet(f"{self.root}/batches/upto={newest}")
        self.counts.merge(
            state.select("customer_id", "batch_id", "late_count", "group.*"), newest, self.counts.version(),
            combine=lambda rows: latest_per_key(rows, "customer_id", order_by="batch_id", tiebreak=(), total=False))

    def _written(self, name: str, schema: str) -> DataFrame:
        """Rows of finished runs; those of a stopped one are left out until it is done again."""
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, upto string").parquet(f"{self.root}/{name}")
        return rows.join(self.counts.listed().select(F.col("label").alias("upto")), "upto", "left_semi").drop("upto")

    def changes(self) -> DataFrame:
        """Per batch, the report's rows whose count it changed; 0 where a row is absent."""
        return self._written("changes", CHANGES_SCHEMA)

    def report(self) -> DataFrame:
        """The report after the last batch, in the order of the published one."""
        rows = self.counts.read().where("late_count > 0 AND value_segment IS NOT NULL AND connection_type IS NOT NULL")
        return rows.select("customer_id", *GROUP, F.col("late_count").alias("late_payment_count")).orderBy(
            F.desc("late_payment_count"), "customer_id")

    def totals(self) -> DataFrame:
        """The report's row count and late total after each batch."""
        size = lambda count: (F.col(count) > 0).cast("int")
        moved = self.changes().groupBy("batch_id").agg(
            F.sum(size("new_count") - size("old_count")).alias("rows"), F.sum(F.col("new_count") - F.col("old_count")).alias("late"))
        return running_totals(self._written("batches", "batch_id string"), moved, {"report_rows": "rows", "late_total": "late"}, [])


def _advanced(spark: SparkSession, tables_dir: str, name: str) -> LateReport:
    report = LateReport(spark, workspace(spark, name))
    report.advance(read_table(spark, tables_dir, "billing"), read_table(spark, tables_dir, "customer_information"))
    return report


def run_late_payment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the late-payment report by every landed batch."""
    return _advanced(spark, tables_dir, "late_payment_changes").changes()


def run_late_payment_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and total of the late-payment report after every landed batch."""
    return _advanced(spark, tables_dir, "late_payment_backfill").totals()


# --- reference SQL ----------------------------------------------------------------

#: Every batch's report, recounted from all rows landed until then.
_REPORTS = """
WITH batches AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS before
                 FROM (SELECT batch_id FROM billing UNION SELECT batch_id FROM customer_information)),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY at_batch, billing_id ORDER BY
        """ + version_order_sql("billing", "billing_id") + """) AS rn
      FROM (SELECT bt.batch_id AS at_batch, h.* FROM batches bt JOIN billing h ON h.batch_id <= bt.batch_id))
      WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY at_batch, customer_id ORDER BY
        """ + version_order_sql("customer_information", "customer_id") + """) AS rn
      FROM (SELECT bt.batch_id AS at_batch, h.* FROM batches bt JOIN customer_information h
            ON h.batch_id <= bt.batch_id)) WHERE rn = 1),
g AS (SELECT b.at_batch, b.customer_id, c.value_segment, c.connection_type, COUNT(*) AS n
      FROM b JOIN c ON b.at_batch = c.at_batch AND b.customer_id IS NOT DISTINCT FROM c.customer_id
      WHERE NOT COALESCE(b.payment_date <= b.due_date, FALSE) AND b.customer_id IS NOT NULL
        AND c.value_segment IS NOT NULL AND c.connection_type IS NOT NULL
      GROUP BY 1, 2, 3, 4)
"""

LATE_PAYMENT_BACKFILL_SQL = _REPORTS + """
SELECT bt.batch_id, COUNT(g.n) AS report_rows, COALESCE(SUM(g.n), 0) AS late_total
FROM batches bt LEFT JOIN g ON g.at_batch = bt.batch_id GROUP BY bt.batch_id ORDER BY bt.batch_id
"""

LATE_PAYMENT_CHANGES_SQL = _REPORTS + """
, later AS (SELECT bt.batch_id, g.* FROM g JOIN batches bt ON g.at_batch = bt.before)
SELECT COALESCE(now.at_batch, later.batch_id) AS batch_id, COALESCE(now.customer_id, later.customer_id) AS customer_id,
       COALESCE(now.value_segment, later.value_segment) AS value_segment,
       COALESCE(now.connection_type, later.connection_type) AS connection_type,
       COALESCE(later.n, 0) AS old_count, COALESCE(now.n, 0) AS new_count
FROM g now FULL JOIN later ON now.at_batch = later.batch_id AND now.customer_id = later.customer_id
     AND now.value_segment = later.value_segment AND now.connection_type = later.connection_type
WHERE now.n IS DISTINCT FROM later.n
"""
