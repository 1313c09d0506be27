"""Laws of the snapshot and change operators, checked on generated histories."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidemark.operators.snapshot import latest_per_key, merge_snapshot

SCHEMA = "k bigint, v bigint, updated_at timestamp_ntz, batch_id string"

times = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)))
rows = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), times, st.sampled_from(["b1", "b2", "b3"])),
                min_size=1, max_size=25)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(rows)
def test_latest_per_key_is_idempotent_and_partition_independent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = latest_per_key(df, "k")
    assert _bag(latest_per_key(once, "k")) == _bag(once)
    shuffled = spark.createDataFrame(random.Random(1).sample(data, len(data)), SCHEMA).repartition(3)
    assert _bag(latest_per_key(shuffled, "k")) == _bag(once)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_merging_batches_in_any_split_gives_the_same_snapshot(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    whole = latest_per_key(df, "k")
    first = latest_per_key(df.where("batch_id = 'b1'"), "k")
    merged = merge_snapshot(first, df.where("batch_id <> 'b1'"), "k")
    assert _bag(merged) == _bag(whole)
    assert _bag(merge_snapshot(merged, df.where("batch_id <> 'b1'"), "k")) == _bag(whole)


def test_last_segment_period_is_the_current_customer(spark):
    from tests.helpers import data_dir
    from tidemark.plans.history import customer_segment_history
    from tidemark.plans.snapshots import current_customers

    customers = spark.read.parquet(f"{data_dir('odd')}/customer_information.parquet")
    last = {r.customer_id: (r.value_segment, r.connection_type)
            for r in customer_segment_history(customers).where("is_current").collect()}
    current = {r.customer_id: (r.value_segment, r.connection_type) for r in current_customers(customers).collect()}
    assert last == current


def test_a_resumed_replay_equals_the_one_pass_replay(spark):
    import tempfile

    from tests.helpers import data_dir
    from tidemark.plans.history import replay_batches, resume_replay
    from tidemark.sources.snapshot_store import SnapshotStore

    billing = spark.read.parquet(f"{data_dir('sf0.001')}/billing.parquet")
    labels = sorted(r[0] for r in billing.select("batch_id").distinct().collect())
    root = tempfile.mkdtemp(prefix="replay-")
    store = SnapshotStore(spark, f"{root}/state")
    # Stop after the first half of the batches, then resume with the rest.
    resume_replay(billing.where(F.col("batch_id") <= labels[len(labels) // 2]), store, f"{root}/rows")
    resumed = resume_replay(billing, store, f"{root}/rows")
    assert [tuple(r) for r in resumed.collect()] == [tuple(r) for r in replay_batches(billing).collect()]
    assert resume_replay(billing, store, f"{root}/rows").count() == len(labels)


def test_a_replay_step_repeated_after_a_crash_adds_no_rows(spark):
    import tempfile

    from tests.helpers import data_dir
    from tidemark.plans.history import replay_batches, resume_replay
    from tidemark.sources.snapshot_store import SnapshotStore

    billing = spark.read.parquet(f"{data_dir('sf0.001')}/billing.parquet")
    root = tempfile.mkdtemp(prefix="replay-")
    first_half = billing.where("batch_id <= '20240630_235959'")
    resume_replay(first_half, SnapshotStore(spark, f"{root}/state"), f"{root}/rows")
    # The state of that step was lost (as if the run died before committing it): redo it.
    resume_replay(first_half, SnapshotStore(spark, f"{root}/state-lost"), f"{root}/rows")
    out = resume_replay(billing, SnapshotStore(spark, f"{root}/state"), f"{root}/rows")
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in replay_batches(billing).collect()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_a_late_report_caught_up_in_steps_equals_a_full_recount(spark, monkeypatch, tables):
    import tempfile

    from tests.helpers import data_dir
    from tidemark.operators.snapshot import latest_per_key
    from tidemark.plans.late_changes import LateReport
    from tidemark.plans.reports import late_payment_report

    billing = spark.read.parquet(f"{data_dir(tables)}/billing.parquet")
    customers = spark.read.parquet(f"{data_dir(tables)}/customer_information.parquet")
    until = lambda day: [df.where(F.col("batch_id") <= f"2024{day}_235959") for df in (billing, customers)]
    rows = lambda df: sorted(map(str, df.collect()))
    steps = LateReport(spark, tempfile.mkdtemp(prefix="late-"), buckets=8)
    steps.advance(*until("0630"))
    # The next run stops before its last write, and the run after it has more to catch up.
    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setattr(steps.counts, "merge", lambda *_, **__: (_ for _ in ()).throw(OSError("stopped for the test")))
        steps.advance(*until("0715"))
    steps.advance(*until("0801"))
    steps.advance(billing, customers)
    steps.advance(billing, customers)
    once = LateReport(spark, tempfile.mkdtemp(prefix="late-"))
    once.advance(billing, customers)
    assert rows(steps.changes()) == rows(once.changes()) and rows(steps.totals()) == rows(once.totals())
    recount = late_payment_report(latest_per_key(billing, "billing_id"), latest_per_key(customers, "customer_id"))
    assert rows(steps.report()) == rows(recount)
