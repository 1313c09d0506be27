"""Rating reports published as soon as both deltas of a run have landed.

The landing zone's run log is the stream: a row appears once a batch is written in full.
Per run, the stream's state holds which tables have arrived and a timer that starts with the
first of them. A run whose tables are all there is reported once; one that is still
incomplete when its timer ends is logged as failed. Both hold across restarts, because state
and progress are in the checkpoint. The state is one small row per run.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidemark.plans.extract import Landing
from tidemark.plans.pipelines import RATING_HEADERS, landing_time, rating_reports_by_batch
from tidemark.sources.landing import read_history, read_report, write_reports
from tidemark.sources.runlog import RUN_LOG_SCHEMA, RunRecord
from tidemark.streaming.jobs import file_stream

RATING_TABLES = ("customer_rating", "customer_information")
RATING_REPORT = "customer_rating_analyses"
WAIT_LIMIT = dt.timedelta(seconds=300)


def run_outcomes(log: DataFrame, tables: Sequence[str], wait_limit: dt.timedelta = WAIT_LIMIT) -> DataFrame:
    """One row per run of a streamed run log: `complete` once all ``tables`` have landed, or `incomplete`
    with the missing ones when they haven't within ``wait_limit`` of the first.

    What arrives after a run's outcome changes nothing.
    """
    needed, patience = set(tables), int(wait_limit.total_seconds() * 1000)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived, deadline = state.get if state.exists else ("", 0)
        if deadline is None:
            return
        now = state.getCurrentProcessingTimeMs()
        deadline = deadline or now + patience
        arrived = needed & (set(arrived.split(",")).union(*(batch["table_name"] for batch in batches)))
        missing = ",".join(sorted(needed - arrived))
        if missing and now < deadline:
            state.update((",".join(sorted(arrived)), deadline))
            state.setTimeoutDuration(max(1, deadline - now))
            return
        state.update((",".join(sorted(arrived)), None))
        yield pd.DataFrame({"batch_id": [key[0]], "outcome": ["incomplete" if missing else "complete"], "missing": [missing]})

    landed = log.where((F.col("kind") == "extract") & (F.col("status") == "written") & F.col("table_name").isin(list(tables)))
    return landed.select("batch_id", "table_name").groupBy("batch_id").applyInPandasWithState(
        follow, "batch_id string, outcome string, missing string", "arrived string, deadline long", "append",
        GroupStateTimeout.ProcessingTimeTimeout)


def rating_report_stream(
    landing: Landing,
    ratings_schema: StructType,
    customers_schema: StructType,
    reports: str,
    checkpoint: str,
    wait_limit: dt.timedelta = WAIT_LIMIT,
    poll: str = "30 seconds",
) -> StreamingQuery:
    """Publish the rating report of every run of ``landing`` under ``reports`` when its deltas are there.

    Runs until it is stopped. Each run ends with one row in the run log, `published` or
    `failed`. All runs that become complete at the same time are computed in one pass.
    """
    spark = landing.spark

    def history(table: str, schema: StructType, runs: list[str]) -> DataFrame:
        rows = read_history(spark, landing.root, table, schema=schema, fmt=landing.fmt, batches=runs, batch_col=landing.batch_col)
        if landing.batch_col != "batch_id":
            rows = rows.drop("batch_id").withColumnRenamed(landing.batch_col, "batch_id")
        return rows

    def publish(outcomes: DataFrame, epoch_id: int) -> None:
        # One row per run. A replayed micro-batch finds its runs in the log and leaves them.
        logged = landing.log.read().where((F.col("kind") == "report") & (F.col("table_name") == RATING_REPORT))
        found = outcomes.join(logged.select("batch_id"), "batch_id", "left_anti").collect()
        complete = sorted(r.batch_id for r in found if r.outcome == "complete")
        rows = {}
        if complete:
            report = rating_reports_by_batch(history("customer_rating", ratings_schema, complete),
                                             history("customer_information", customers_schema, complete))
            path = write_reports(report, reports, RATING_REPORT, RATING_HEADERS)
            published = read_report(spark, path, "connection_type string, average_rating double, batch_id string")
            counted = published.where(F.col("batch_id").isin(complete)).groupBy("batch_id").count()
            rows = {r.batch_id: r["count"] for r in counted.collect()}
        if found:
            landing.log.append(*[
                RunRecord(RATING_REPORT, r.batch_id, None, landing_time(r.batch_id), rows.get(r.batch_id, 0),
                          f"{reports}/{RATING_REPORT}/batch_id={r.batch_id}" if r.batch_id in rows else None,
                          "published" if r.outcome == "complete" else "failed", "report") for r in found])

    outcomes = run_outcomes(file_stream(spark, landing.log.path, RUN_LOG_SCHEMA), RATING_TABLES, wait_limit)
    writer = outcomes.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=poll).start()


def await_reports(query: StreamingQuery, landing: Landing, runs: Sequence[str], timeout_s: float = 600.0) -> None:
    """Wait until each of ``runs`` has a published or failed report; raise if the stream or the time ends first."""
    wanted, deadline = set(runs), time.monotonic() + timeout_s
    while wanted:
        log = landing.log.read().where((F.col("kind") == "report") & (F.col("table_name") == RATING_REPORT))
        wanted -= {r.batch_id for r in log.select("batch_id").collect()}
        if wanted and (not query.isActive or time.monotonic() > deadline):
            raise TimeoutError(f"{len(wanted)} runs without a report, first {min(wanted)}: {query.exception()}")
        time.sleep(0.5 if wanted else 0)
