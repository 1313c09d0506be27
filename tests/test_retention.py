"""Erasure of personal data in landed histories. All names and numbers are made up."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidemark.plans import retention
from tidemark.sources.landing import read_history, write_batches

T = dt.datetime


def _histories(spark):
    times = "created_at timestamp_ntz, updated_at timestamp_ntz, batch_id string"
    customers = spark.createDataFrame(
        [(1, "Ann", "a@example.org", "Road 1", T(2024, 1, 1), None, "b1"),
         (1, "Ann", "a@example.org", "Road 2", T(2024, 1, 1), T(2024, 2, 1), "b2"),
         (2, "Bo", "b@example.org", None, T(2024, 1, 1), T(2024, 6, 1), "b2"),
         (3, "Cy", None, "Road 3", T(2024, 1, 1), None, "b3")],
        f"customer_id bigint, customer_name string, email string, address string, {times}")
    ratings = spark.createDataFrame([(1, 1, "call me", T(2024, 1, 1), None, "b1"), (2, None, "hello", None, None, "b1"),
                                     (3, 9, "unknown", None, None, "b2")],
                                    f"rating_id bigint, customer_id bigint, comment string, {times}")
    devices = spark.createDataFrame([(1, 3, "000", T(2024, 1, 1), None, "b1")],
                                    f"device_id bigint, customer_id bigint, imei string, {times}")
    return {"customer_information": customers, "customer_rating": ratings, "device_information": devices}


def test_a_stopped_erasure_loses_no_row_and_finishes_when_repeated(spark, monkeypatch):
    landing = tempfile.mkdtemp(prefix="erasure-")
    histories = _histories(spark)
    for table, rows in histories.items():
        write_batches(rows, landing, table)
    schemas = {t: rows.schema for t, rows in histories.items()}
    # Customer 1 is deleted, 2 changed after its deletion, 9 has no customer record.
    deletions = spark.createDataFrame([(1, T(2024, 2, 1)), (1, T(2023, 1, 1)), (2, T(2024, 5, 1)), (9, T(2024, 5, 1))],
                                      "customer_id bigint, deleted_at timestamp_ntz")

    def stop(df, root, table):
        if (root, table) == (landing, "customer_rating"):
            raise OSError("stopped for the test")
        write_batches(df, root, table)

    monkeypatch.setattr(retention, "write_batches", stop)
    with pytest.raises(OSError):
        retention.erase_deleted_customers(spark, landing, schemas, deletions, "r1")
    monkeypatch.setattr(retention, "write_batches", write_batches)
    for run in ("r1", "r2"):
        retention.erase_deleted_customers(spark, landing, schemas, deletions, run)
        got = {t: read_history(spark, landing, t, schema=s).collect() for t, s in schemas.items()}
        assert sorted((r.customer_id, r.batch_id, r.customer_name) for r in got["customer_information"]
                      if r.customer_id != 1) == [(2, "b2", "Bo"), (3, "b3", "Cy")]
        assert [(r.customer_name, r.email, r.address) for r in got["customer_information"]
                if r.customer_id == 1] == [(None, None, None)] * 2
        assert {r.rating_id: r.comment for r in got["customer_rating"]} == {1: None, 2: "hello", 3: None}
        assert [r.imei for r in got["device_information"]] == ["000"]


def test_two_erasures_leave_no_erased_value_in_any_file(spark):
    landing = tempfile.mkdtemp(prefix="erasure-")
    histories = _histories(spark)
    for table, rows in histories.items():
        write_batches(rows, landing, table)
    schemas = {t: rows.schema for t, rows in histories.items()}
    deleted = lambda *ids: spark.createDataFrame([(i, T(2024, 12, 1)) for i in ids], "customer_id bigint, deleted_at timestamp_ntz")
    retention.erase_deleted_customers(spark, landing, schemas, deleted(1), "r1")
    retention.erase_deleted_customers(spark, landing, schemas, deleted(1, 2), "r2")
    files = [os.path.join(folder, name) for folder, _, names in os.walk(landing) for name in names if name.endswith(".parquet")]
    left = {str(v) for f in files for row in pq.read_table(f).to_pylist() for v in row.values()}
    assert "Cy" in left and not left & {"Ann", "a@example.org", "Road 1", "Road 2", "Bo", "b@example.org", "call me"}


def test_folding_in_two_steps_equals_folding_at_once(spark):
    customers = _histories(spark)["customer_information"]
    once = retention.fold_history(customers, "customer_id", "b2")
    twice = retention.fold_history(retention.fold_history(customers, "customer_id", "b1"), "customer_id", "b2")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.count() == 3
