"""Care of the landed histories: compaction, restores and erasure of personal data.

Each job writes its result beside the old data and records it as complete last, so a job
that stops midway loses nothing: readers keep what was there, and a rerun repairs the rest.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import change_time
from tidemark.operators.snapshot import as_of, latest_per_key
from tidemark.operators.union import union_by_name
from tidemark.plans.snapshots import _latest_sql
from tidemark.session import workspace
from tidemark.sources.landing import history_schema, read_history, table_path, write_batches
from tidemark.sources.paths import path_exists
from tidemark.sources.snapshot_store import SnapshotStore
from tidemark.sources.tables import KEYS, SOURCE_TABLES, read_table

#: Last batch folded into the base state by default: the end of June 2024.
COMPACT_UNTIL = "20240630_043000"
#: Batch after which the tables are restored by default.
RESTORE_BATCH = "20240930_043000"
#: Personal columns that erasure clears, per table.
PERSONAL_COLUMNS = {
    "customer_information": ("customer_name", "email", "address"),
    "customer_rating": ("comment",),
    "device_information": ("imei",),
}


def fold_history(history: DataFrame, key: str, until: str) -> DataFrame:
    """Keep one row per key of the batches up to ``until``, its state then, and every later row.

    States after ``until`` or any later batch stay the same, and folding again changes nothing.
    """
    return latest_per_key(as_of(history, until), key).unionByName(history.where(F.col("batch_id") > until))


def compact_history(store: SnapshotStore, history: DataFrame, key: str, until: str) -> DataFrame:
    """Replace the history kept in ``store`` by its folded form; ``history`` seeds an empty store.

    Readers of the store see the old history until the new one is complete.
    """
    head = store.current()
    store.commit(fold_history(store.read(head[0]) if head else history, key, until), None, until)
    return store.read()


def restore_tables(histories: Mapping[str, DataFrame], keys: Mapping[str, str], batch: str, root: str) -> DataFrame:
    """Write every table as it stood after ``batch`` to ``<root>/<table>`` and describe the set.

    Per table: restored rows, their last change, and the rows whose customer wasn't
    restored. This summary is written to ``<root>/_restored`` after all tables, so a set
    without it is incomplete and is restored again under the same folder.
    """
    spark = next(iter(histories.values())).sparkSession

    def restore(table: str) -> DataFrame:
        state = latest_per_key(as_of(histories[table], batch), keys[table]).drop("batch_id")
        state.write.mode("overwrite").parquet(f"{root}/{table}")
        return spark.read.schema(state.schema).parquet(f"{root}/{table}")

    with ThreadPoolExecutor(max_workers=len(histories)) as pool:
        restored = dict(zip(histories, pool.map(restore, histories)))
    known = restored["customer_information"].select("customer_id")
    parts = []
    for table, state in restored.items():
        parts.append(state.agg(F.count(F.lit(1)).alias("restored_rows"), F.max(change_time()).alias("last_change"))
                     .select(F.lit(table).alias("table_name"), "*", F.lit(0).cast("bigint").alias("unlinked_rows")))
        if "customer_id" in state.columns and table != "customer_information":
            owners = state.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
            parts.append(owners.join(known, "customer_id", "left_anti").select(
                F.lit(table).alias("table_name"), F.lit(0).cast("bigint").alias("restored_rows"),
                F.lit(None).cast("timestamp_ntz").alias("last_change"), F.col("count").alias("unlinked_rows")))
    summary = union_by_name(parts).groupBy("table_name").agg(
        F.sum("restored_rows").alias("restored_rows"), F.max("last_change").alias("last_change"),
        F.sum("unlinked_rows").alias("unlinked_rows"))
    summary.write.mode("overwrite").parquet(f"{root}/_restored")
    return spark.read.schema(summary.schema).parquet(f"{root}/_restored")


def deleted_customer_ids(customers: DataFrame, deletions: DataFrame) -> DataFrame:
    """Customers whose last deletion isn't followed by a change, or who have no dated record."""
    changed = customers.groupBy("customer_id").agg(F.max(change_time()).alias("changed_at"))
    last = deletions.groupBy("customer_id").agg(F.max("deleted_at").alias("deleted_at"))
    still = F.col("changed_at").isNull() | (F.col("deleted_at") >= F.col("changed_at"))
    return last.join(changed, "customer_id", "left").where(still).select("customer_id")


def erase_deleted_customers(spark: SparkSession, landing: str, schemas: Mapping, deletions: DataFrame,
                            run: str) -> None:
    """Clear the personal columns of deleted customers in every landed batch under ``landing``.

    Other values and all rows stay. The batches concerned are first written in full under
    ``<landing>/_erasure/<run>``, then replace the landed batches. If the job stops, repeat it
    with the same ``run``: a finished copy is taken as it is, so batches that were being
    replaced are restored from it. In the end the copies are emptied, because customers erased
    by a later run may still be readable in them.
    """
    stage = f"{landing}/_erasure/{run}"
    gone = f"{stage}/deleted_customers"
    if not path_exists(spark, f"{gone}/_SUCCESS"):
        customers = read_history(spark, landing, "customer_information", schema=schemas["customer_information"])
        deleted_customer_ids(customers, deletions).write.mode("overwrite").parquet(gone)
    deleted = spark.read.schema("customer_id bigint").parquet(gone).select(F.col("customer_id").alias("deleted_id"))
    for table, personal in PERSONAL_COLUMNS.items():
        if path_exists(spark, f"{table_path(stage, table)}/_SUCCESS"):
            continue
        rows = read_history(spark, landing, table, schema=schemas[table])
        marked = rows.join(deleted, rows["customer_id"] == deleted["deleted_id"], "left")
        # Only batches that hold a deleted customer are rewritten; there is one label per run.
        touched = marked.where("deleted_id IS NOT NULL").select("batch_id").distinct().collect()
        kept = {c: F.when(F.col("deleted_id").isNull(), F.col(c)) for c in personal}
        write_batches(marked.where(F.col("batch_id").isin([r.batch_id for r in touched])).withColumns(kept)
                      .drop("deleted_id"), stage, table)
    for table in PERSONAL_COLUMNS:
        erased = spark.read.schema(history_schema(schemas[table])).parquet(table_path(stage, table))
        write_batches(erased, landing, table)
    for table in PERSONAL_COLUMNS:
        empty = spark.createDataFrame([], history_schema(schemas[table]))
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table_path(stage, table))


def run_history_compaction(spark: SparkSession, tables_dir: str, until: str = COMPACT_UNTIL) -> DataFrame:
    store = SnapshotStore(spark, workspace(spark, "history_compaction"))
    return compact_history(store, read_table(spark, tables_dir, "billing"), "billing_id", until)


def run_restore_tables(spark: SparkSession, tables_dir: str, batch: str = RESTORE_BATCH) -> DataFrame:
    histories = {t: read_table(spark, tables_dir, t) for t in SOURCE_TABLES}
    return restore_tables(histories, KEYS, batch, workspace(spark, "restore_tables"))


HISTORY_COMPACTION_SQL = f"""
{_latest_sql("billing", "billing_id", f" WHERE batch_id <= '{COMPACT_UNTIL}'")}
UNION ALL SELECT * FROM billing WHERE batch_id > '{COMPACT_UNTIL}'
"""


def _restored_sql(table: str) -> str:
    order = "updated_at DESC NULLS FIRST, batch_id DESC"
    if table != "customer_rating":
        return _latest_sql(table, KEYS[table], f" WHERE batch_id <= '{RESTORE_BATCH}'")
    return (f"SELECT * FROM {table} WHERE batch_id <= '{RESTORE_BATCH}' QUALIFY row_number() OVER ("
            f"PARTITION BY {KEYS[table]} ORDER BY {order}, customer_id DESC NULLS LAST, rating DESC NULLS LAST, "
            "comment DESC NULLS LAST, channel DESC NULLS LAST, created_at DESC NULLS LAST) = 1")


RESTORE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}', count(*), max(greatest(created_at, updated_at)), "
    + ("0" if t in ("customer_information", "plans") else
       "count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id "
       f"FROM customer_information WHERE batch_id <= '{RESTORE_BATCH}'))")
    + f" FROM ({_restored_sql(t)})" for t in SOURCE_TABLES)
