"""Daily pipelines and the sink jobs they are built from.

``billing_reports_run`` backs up all five tables and then publishes the
late-payment and average-bill reports over the full history. ``rating_report_run``
extracts all tables (customers first) and publishes the rating report over this
run's rating and customer deltas when both changed. Reports are published only
after every extract succeeded, and any failure is raised rather than logged, so a
failed run publishes nothing and moves no mark past data it did not land.

Sources are given as frames or as descriptions of database tables or files, see
:func:`tidemark.sources.scan.scan_source`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import format_label, parse_ntz
from tidemark.operators.snapshot import as_of, latest_per_key, merge_snapshot, prune_for
from tidemark.operators.union import union_by_name
from tidemark.plans.bill_totals import BillTotals
from tidemark.plans.extract import (
    DAILY_RUN,
    EXTRACT_BATCH,
    Landing,
    _mark_sql,
    _window_sql,
    backup_tables,
    extracted_rows,
)
from tidemark.plans.reports import avg_bill_from_totals, late_payments_from_totals, rating_by_connection
from tidemark.plans.snapshots import _latest_sql, current_bills, current_customers
from tidemark.session import workspace
from tidemark.sources.bucketed_store import BucketedStore
from tidemark.sources.landing import (
    count_report,
    history_schema,
    read_history,
    read_report,
    table_path,
    write_delta,
    write_report,
)
from tidemark.sources.runlog import RunRecord
from tidemark.sources.scan import open_sources
from tidemark.sources.snapshot_store import SnapshotStore
from tidemark.sources.tables import KEYS, SOURCE_TABLES, read_table

LATE_REPORT, AMOUNT_REPORT = "late_payment_analyses", "billing_amount_analysis"
#: Columns of each published billing report, and the one that the run summary adds up.
REPORT_FIGURES = {
    LATE_REPORT: ("customer_id bigint, value_segment string, connection_type string, late_payment_count bigint",
                  "late_payment_count"),
    AMOUNT_REPORT: ("plan_tier string, average_bill_amount double", "average_bill_amount"),
}

#: Columns, besides the key, that the billing reports read from customers and plans.
REPORT_COLUMNS = {"customer_information": ("value_segment", "connection_type"), "plans": ()}

#: Display headers of the published reports.
AVG_BILL_HEADERS = {"plan_tier": "Plan Tier", "average_bill_amount": "Average Bill Amount"}
RATING_HEADERS = {"connection_type": "Connection Type", "average_rating": "Average Rating"}


def publish(df: DataFrame, root: str, name: str, label: str, headers: dict[str, str] | None = None) -> tuple[str, int]:
    """Publish a report and return its path and the row count read back from it."""
    path = write_report(df, root, name, label, headers=headers)
    return path, count_report(df.sparkSession, path)


def advance_snapshot(store: BucketedStore, delta: DataFrame, history: DataFrame | None, label: str) -> DataFrame:
    """Merge the delta of run ``label`` into the buckets of the stored snapshot that it touches.

    A rerun starts from the same earlier snapshot, so a corrected delta replaces the old
    one. ``history`` seeds the first snapshot.
    """
    before = store.version(before=label)
    if history is not None and before < 0:
        delta = delta.unionByName(history)
    store.merge(delta, label, before)
    return store.read()


def billing_reports_run(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | Mapping[str, str]],
    history: dict[str, DataFrame] | None,
    root: str,
    run_ts: dt.datetime | str,
    control: DataFrame | None = None,
) -> DataFrame:
    """Back up every source, then publish both billing reports over all rows landed so far.

    The current customers and plans and the bill totals of each customer are kept under ``root``
    from run to run, and each run merges its deltas into them. ``history`` holds rows landed
    before the first run.
    """
    sources = open_sources(spark, sources)
    run_ts = parse_ntz(run_ts)
    label = format_label(run_ts)
    landing = Landing(spark, f"{root}/landing", control=control)
    results = {r.table_name: r for r in backup_tables(landing, sources, run_ts, parallelism=len(sources))}

    def advance(table: str) -> DataFrame:
        delta = extracted_rows(landing, sources[table], results[table]).drop(EXTRACT_BATCH)
        before = history[table] if history else None
        if table == "billing":
            return BillTotals(spark, f"{root}/bill_totals").advance(delta, label, before)
        # Only what the reports read, and the columns ranked before it, is kept.
        delta = prune_for(delta, [KEYS[table]], "updated_at", ("batch_id",), REPORT_COLUMNS[table])
        store = BucketedStore(spark, f"{root}/snapshots/{table}", delta.schema, KEYS[table])
        return advance_snapshot(store, delta, before.select(*delta.columns) if history else None, label)

    # The totals and snapshots, and then the two reports, are independent Spark jobs; they
    # run side by side so a cluster is not left idle between them.
    with ThreadPoolExecutor(max_workers=3) as pool:
        totals, customers, plans = pool.map(advance, ("billing", "customer_information", "plans"))
        reports = (
            (LATE_REPORT, late_payments_from_totals(totals, customers), None),
            (AMOUNT_REPORT, avg_bill_from_totals(totals, customers, plans), AVG_BILL_HEADERS),
        )
        futures = [(name, pool.submit(publish, report, f"{root}/reports", name, label, headers))
                   for name, report, headers in reports]
        results = [(name, *fut.result()) for name, fut in futures]
    landing.log.append(*[RunRecord(name, label, None, run_ts, rows, path, "published", "report")
                         for name, path, rows in results])
    return spark.createDataFrame([(name, label, rows) for name, _, rows in results],
                                 "report string, batch_label string, row_count bigint")


def daily_billing_runs(spark: SparkSession, sources: Mapping[str, DataFrame | Mapping[str, str]], root: str,
                       run_times: Sequence[dt.datetime]) -> DataFrame:
    """Do :func:`billing_reports_run` at each of ``run_times``, starting from an empty landing zone.

    Runs whose reports are published are skipped, so after a stop the same call goes on
    with the unfinished run. Per run and report: rows landed by the run, the report's rows
    and the sum of its figures, all read back from what was written.
    """
    sources = open_sources(spark, sources)
    log = Landing(spark, f"{root}/landing").log.read()
    finished = {r.batch_id for r in log.where("kind = 'report'").select("batch_id").distinct().collect()}
    runs = {format_label(t): t for t in sorted(run_times)}
    for label, run_ts in runs.items():
        if label not in finished:
            billing_reports_run(spark, sources, None, root, run_ts)
    landed = union_by_name([
        spark.read.schema(history_schema(df.schema, EXTRACT_BATCH)).parquet(table_path(f"{root}/landing", t))
        .groupBy(F.col(EXTRACT_BATCH).alias("batch_id")).agg(F.count(F.lit(1)).alias("landed"))
        for t, df in sources.items()]).groupBy("batch_id").agg(F.sum("landed").alias("landed_rows"))
    figures = union_by_name([
        read_report(spark, f"{root}/reports/{name}", f"{columns}, batch_id string").groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(figure).cast("double").alias("total"))
        .withColumn("report", F.lit(name)) for name, (columns, figure) in REPORT_FIGURES.items()])
    plan = spark.createDataFrame([(label, t, name) for label, t in runs.items() for name in REPORT_FIGURES],
                                 "batch_id string, run_ts timestamp_ntz, report string")
    return plan.join(landed, "batch_id", "left").join(figures, ["batch_id", "report"], "left").select(
        "run_ts", "report", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("landed_rows", "row_count")],
        F.coalesce("total", F.lit(0.0)).alias("total")).orderBy("run_ts", "report")


def rating_report_run(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | Mapping[str, str]],
    root: str,
    run_ts: dt.datetime | str,
    control: DataFrame | None = None,
) -> DataFrame:
    """Extract every source (customers first), then the rating report on this run's deltas.

    When the rating or the customer delta is empty the report is skipped: nothing is
    published and the run log records status ``skipped``. The result is the report
    (empty when skipped).
    """
    sources = open_sources(spark, sources)
    run_ts = parse_ntz(run_ts)
    label = format_label(run_ts)
    landing = Landing(spark, f"{root}/landing", control=control)
    results = {r.table_name: r for r in backup_tables(landing, sources, run_ts, first=["customer_information"])}
    ratings_res, customers_res = results["customer_rating"], results["customer_information"]
    name = "customer_rating_analyses"
    if ratings_res.row_count == 0 or customers_res.row_count == 0:
        landing.log.append(RunRecord(name, label, None, run_ts, 0, None, "skipped", "report"))
        return spark.createDataFrame([], "connection_type string, average_rating double")
    ratings = extracted_rows(landing, sources["customer_rating"], ratings_res).drop(EXTRACT_BATCH).distinct()
    customers = current_customers(extracted_rows(landing, sources["customer_information"], customers_res)
                                  .drop(EXTRACT_BATCH))
    report = rating_by_connection(ratings, customers)
    path, rows = publish(report, f"{root}/reports", name, label, RATING_HEADERS)
    landing.log.append(RunRecord(name, label, None, run_ts, rows, path, "published", "report"))
    return read_report(spark, path, "connection_type string, average_rating double").orderBy("connection_type")


def rating_reports_by_batch(ratings: DataFrame, customers: DataFrame) -> DataFrame:
    """The rating report of every batch landed in both tables, in one pass.

    Per batch: its identical rating rows once, its customers reduced to their latest
    version, joined on customer_id (null matches null); mean of non-null ratings per
    non-null connection type. Batches found in only one table give no rows.
    """
    r = (ratings.distinct().groupBy("batch_id", "customer_id")
         .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n")))
    cur = latest_per_key(customers, ["batch_id", "customer_id"]).select("batch_id", "customer_id", "connection_type")
    joined = r.join(cur, (r["batch_id"] == cur["batch_id"]) & r["customer_id"].eqNullSafe(cur["customer_id"]))
    return (joined.where(F.col("connection_type").isNotNull())
            .groupBy(r["batch_id"], "connection_type")
            .agg(F.try_divide(F.sum("rating_sum"), F.sum("rating_n").cast("double")).alias("average_rating"))
            .orderBy("batch_id", "connection_type"))


def publish_ready_rating_reports(
    landing: Landing,
    ratings_schema,
    customers_schema,
    root: str,
    report: str = "customer_rating_analyses",
) -> list[str]:
    """Publish the rating report of every run whose rating and customer deltas have both
    landed and that has no published report yet; returns the batches published.

    Readiness and completion are read from the run log, so a batch is published once,
    also across restarts; a run with only one of its deltas waits for the other.
    """
    log = landing.log.read()
    written = log.where((F.col("kind") == "extract") & (F.col("status") == "written"))
    both = (written.where(F.col("table_name") == "customer_rating").select("batch_id")
            .intersect(written.where(F.col("table_name") == "customer_information").select("batch_id")))
    done = log.where((F.col("kind") == "report") & (F.col("table_name") == report)).select("batch_id")
    ready = sorted(r.batch_id for r in both.subtract(done).collect())
    if not ready:
        return []
    bc = landing.batch_col
    ratings = read_history(landing.spark, landing.root, "customer_rating", schema=ratings_schema, batches=ready,
                           batch_col=bc)
    customers = read_history(landing.spark, landing.root, "customer_information", schema=customers_schema,
                             batches=ready, batch_col=bc)
    for batch in ready:
        r = ratings.where(F.col(bc) == batch).drop(bc).distinct()
        c = current_customers(customers.where(F.col(bc) == batch).drop(bc))
        path, rows = publish(rating_by_connection(r, c), root, report, batch, RATING_HEADERS)
        landing.log.append(RunRecord(report, batch, None, landing_time(batch), rows, path, "published", "report"))
    return ready


def landing_time(batch: str) -> dt.datetime:
    return dt.datetime.strptime(batch, "%Y%m%d_%H%M%S")


def delta_sink(df: DataFrame, root: str, table: str, batch: str, fmt: str = "parquet") -> DataFrame:
    """Land ``df`` as ``batch`` (twice, as a rerun would) and read the history back."""
    for _ in range(2):
        write_delta(df.drop("batch_id"), root, table, batch, fmt=fmt)
    return read_history(df.sparkSession, root, table, schema=df.drop("batch_id").schema, fmt=fmt)


def snapshot_upsert(billing: DataFrame, store: SnapshotStore, old_batch: str, new_batch: str) -> DataFrame:
    """Advance a stored bill snapshot from ``old_batch`` to ``new_batch``.

    The store is seeded with the state after ``old_batch`` if it is empty; the delta
    is every row landed after the last batch it covers, up to ``new_batch``. The merged snapshot is
    committed as a new version and returned as read back.
    """
    if store.current() is None:
        store.commit(current_bills(as_of(billing, old_batch)), None, old_batch)
    version, first, covered = store.current()
    delta = billing.where((F.col("batch_id") > covered) & (F.col("batch_id") <= new_batch))
    merged = merge_snapshot(store.read(version), delta, "billing_id")
    return store.read(store.commit(merged, first, new_batch))


# --- runners ----------------------------------------------------------------------


def run_billing_reports_run(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DAILY_RUN) -> DataFrame:
    sources = {t: read_table(spark, tables_dir, t) for t in SOURCE_TABLES}
    history = {t: sources[t] for t in ("billing", "customer_information", "plans")}
    return billing_reports_run(spark, sources, history, workspace(spark, "billing_reports_run"), run_ts,
                               control=read_table(spark, tables_dir, "etl_last_run_metadata"))


#: First and last day of the span that the daily runs cover by default.
DAILY_SPAN = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def weekday_runs(first: dt.date, last: dt.date, at: dt.time = dt.time(4, 30)) -> list[dt.datetime]:
    """Run times of every Monday to Friday from ``first`` to ``last``."""
    days = (first + dt.timedelta(days=n) for n in range((last - first).days + 1))
    return [dt.datetime.combine(day, at) for day in days if day.weekday() < 5]


def run_daily_billing_runs(spark: SparkSession, tables_dir: str, first: dt.date = DAILY_SPAN[0],
                           last: dt.date = DAILY_SPAN[1]) -> DataFrame:
    sources = {t: read_table(spark, tables_dir, t) for t in SOURCE_TABLES}
    return daily_billing_runs(spark, sources, workspace(spark, "daily_billing_runs"), weekday_runs(first, last))


def run_rating_report_run(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DAILY_RUN) -> DataFrame:
    sources = {t: read_table(spark, tables_dir, t) for t in SOURCE_TABLES}
    return rating_report_run(spark, sources, workspace(spark, "rating_report_run"), run_ts,
                             control=read_table(spark, tables_dir, "etl_last_run_metadata"))


def run_rating_report_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_reports_by_batch(read_table(spark, tables_dir, "customer_rating"),
                                   read_table(spark, tables_dir, "customer_information"))


def largest_batch(df: DataFrame) -> str | None:
    """The batch with the most rows (the later one on a tie); one scalar to the driver."""
    top = (df.groupBy("batch_id").count().orderBy(F.col("count").desc(), F.col("batch_id").desc())
           .limit(1).collect())
    return top[0].batch_id if top else None


def run_delta_sink(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    ratings = read_table(spark, tables_dir, "customer_rating")
    batch = batch or largest_batch(ratings)
    return delta_sink(ratings.where(F.col("batch_id") == batch), workspace(spark, "delta_sink"),
                      "customer_rating", batch)


#: Batches the upsert job merges between: from the end of June to the end of September.
UPSERT_FROM, UPSERT_TO = "20240630_235959", "20240930_235959"


def run_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = SnapshotStore(spark, workspace(spark, "snapshot_upsert"))
    return snapshot_upsert(read_table(spark, tables_dir, "billing"), store, UPSERT_FROM, UPSERT_TO)


# --- reference SQL ----------------------------------------------------------------

_RUN = f"TIMESTAMP '{DAILY_RUN.isoformat(sep=' ')}'"

RATING_REPORT_RUN_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM customer_rating
           WHERE {_window_sql("customer_rating", _mark_sql("customer_rating"), _RUN)}),
c AS ({_latest_sql("customer_information", "customer_id",
                   " WHERE " + _window_sql("customer_information", _mark_sql("customer_information"), _RUN))})
SELECT c.connection_type, AVG(r.rating) AS average_rating
FROM r JOIN c ON r.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.connection_type IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RATING_REPORT_ON_ARRIVAL_SQL = """
WITH r AS (SELECT DISTINCT * FROM customer_rating),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, customer_id ORDER BY
        updated_at DESC NULLS FIRST, value_segment DESC NULLS LAST, connection_type DESC NULLS LAST,
        customer_name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST,
        created_at DESC NULLS LAST) AS rn FROM customer_information) WHERE rn = 1)
SELECT r.batch_id, c.connection_type, AVG(r.rating) AS average_rating
FROM r JOIN c ON r.batch_id = c.batch_id AND r.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.connection_type IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

_LATE = "NOT COALESCE(payment_date <= due_date, FALSE)"

BILLING_REPORTS_RUN_SQL = f"""
SELECT 'late_payment_analyses' AS report, '{format_label(DAILY_RUN)}' AS batch_label, COUNT(*) AS row_count
FROM (SELECT DISTINCT b.customer_id FROM ({_latest_sql("billing", "billing_id")}) b
      JOIN ({_latest_sql("customer_information", "customer_id")}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
      WHERE {_LATE} AND b.customer_id IS NOT NULL AND c.value_segment IS NOT NULL AND c.connection_type IS NOT NULL)
UNION ALL
SELECT 'billing_amount_analysis', '{format_label(DAILY_RUN)}', COUNT(DISTINCT p.tier)
FROM ({_latest_sql("billing", "billing_id")}) b
JOIN ({_latest_sql("customer_information", "customer_id")}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN ({_latest_sql("plans", "tier")}) p ON c.value_segment IS NOT DISTINCT FROM p.tier
"""

DELTA_SINK_SQL = """
SELECT * FROM customer_rating
WHERE batch_id = (SELECT batch_id FROM customer_rating GROUP BY batch_id ORDER BY COUNT(*) DESC, batch_id DESC LIMIT 1)
"""

SNAPSHOT_UPSERT_SQL = _latest_sql("billing", "billing_id", f" WHERE batch_id <= '{UPSERT_TO}'")
