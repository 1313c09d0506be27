"""Reruns, replayed micro-batches and late or repeated deliveries neither lose nor double rows."""

import datetime as dt
import os
import time
from tidemark.plans.pipelines import snapshot_upsert
from tidemark.session import workspace
from tidemark.sources.snapshot_store import SnapshotStore

RUN = dt.datetime(2024, 3, 2, 4, 30)


def _rows(spark, *rows):
    return spark.createDataFrame(
        [(k, v, dt.datetime(2024, 3, 1), None) for k, v in rows],
        "billing_id long, bill_amount double, created_at timestamp_ntz, updated_at timestamp_ntz")


def _landed(landing, source, label="20240302_043000"):
    path = f"{landing.root}/billing/{landing.batch_col}={label}"
    return sorted((r.billing_id, r.bill_amount) for r in landing.spark.read.schema(source.schema).parquet(path).collect())


def test_upsert_after_a_gap_takes_every_batch_between(spark):
    bills = spark.createDataFrame(
        [(i, None, float(i), None, None, dt.datetime(2024, 1, i), dt.datetime(2024, 1, i), f"b{i}") for i in range(1, 6)],
        "billing_id long, customer_id long, bill_amount double, due_date date, payment_date date, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, batch_id string")
    store = SnapshotStore(spark, workspace(spark, "upsert"))
    snapshot_upsert(bills, store, "b1", "b2")
    assert {r.billing_id for r in snapshot_upsert(bills, store, "b4", "b5").collect()} == {1, 2, 3, 4, 5}
