"""Daily pipelines on small tables built here: publishing, headers, order and skips."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import pipelines
from tidemark.plans.pipelines import billing_reports_run, daily_billing_runs, rating_report_run

T = dt.datetime
D = dt.date
RUN = T(2024, 2, 1, 4, 30)


def _sources(spark, ratings=True):
    bills = spark.createDataFrame(
        [(b, 1 + b % 3, 10.0 * b, D(2024, 1, 10), D(2024, 1, 9) if b % 2 else None, T(2024, 1, 5), T(2024, 1, 6), "s")
         for b in range(1, 10)],
        "billing_id bigint, customer_id bigint, bill_amount double, due_date date, payment_date date, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, batch_id string")
    customers = spark.createDataFrame(
        [(1, "Gold", "Prepaid", T(2024, 1, 2), T(2024, 1, 20), "s"), (2, "Silver", "Postpaid", T(2024, 1, 2), None, "s"),
         (3, "Gold", "Postpaid", T(2024, 1, 2), T(2024, 1, 3), "s")],
        "customer_id bigint, value_segment string, connection_type string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, batch_id string")
    plans = spark.createDataFrame([("Gold", 1, T(2023, 1, 1), None, "s"), ("Silver", 1, T(2023, 1, 1), None, "s")],
                                  "tier string, plan_version int, created_at timestamp_ntz, updated_at timestamp_ntz, "
                                  "batch_id string")
    rating_rows = [(1, 1, 4, T(2024, 1, 21), T(2024, 1, 21), "s"), (2, 2, 2, T(2024, 1, 22), T(2024, 1, 22), "s"),
                   (2, 2, 2, T(2024, 1, 22), T(2024, 1, 22), "s")] if ratings else []
    ratings_df = spark.createDataFrame(rating_rows, "rating_id bigint, customer_id bigint, rating int, "
                                       "created_at timestamp_ntz, updated_at timestamp_ntz, batch_id string")
    devices = spark.createDataFrame([(1, T(2024, 1, 1), None, "s")],
                                    "device_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, batch_id string")
    return {"billing": bills, "customer_information": customers, "plans": plans, "customer_rating": ratings_df,
            "device_information": devices}


def _csv_rows(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(line.rstrip("\n") for line in fh if line.strip())
    return lines


def test_billing_reports_are_published_in_order_with_headers(spark):
    root = tempfile.mkdtemp(prefix="pipeline-")
    sources = _sources(spark)
    history = {t: sources[t].limit(0) for t in ("billing", "customer_information", "plans")}
    out = {r.report: (r.batch_label, r.row_count) for r in
           billing_reports_run(spark, sources, history, root, RUN).collect()}
    assert out == {"late_payment_analyses": ("20240201_043000", 3), "billing_amount_analysis": ("20240201_043000", 2)}
    late = _csv_rows(f"{root}/reports/late_payment_analyses/batch_id=20240201_043000")
    assert late[0] == "customer_id,value_segment,connection_type,late_payment_count"
    counts = [int(line.rsplit(",", 1)[1]) for line in late[1:] if not line.startswith("customer_id")]
    assert counts == sorted(counts, reverse=True)
    tiers = _csv_rows(f"{root}/reports/billing_amount_analysis/batch_id=20240201_043000")
    assert tiers[0] == "Plan Tier,Average Bill Amount"
    assert [line.split(",")[0] for line in tiers[1:] if not line.startswith("Plan Tier")] == ["Gold", "Silver"]


def test_rating_report_runs_when_both_deltas_changed_and_skips_otherwise(spark):
    root = tempfile.mkdtemp(prefix="pipeline-")
    rows = {tuple(r) for r in rating_report_run(spark, _sources(spark), root, RUN).collect()}
    assert rows == {("Prepaid", 4.0), ("Postpaid", 2.0)}
    skipped_root = tempfile.mkdtemp(prefix="pipeline-")
    assert rating_report_run(spark, _sources(spark, ratings=False), skipped_root, RUN).count() == 0
    log = spark.read.parquet(f"{skipped_root}/landing/_run_log")
    assert log.where(F.col("status") == "skipped").count() == 1
    assert not os.path.exists(f"{skipped_root}/reports")


def test_a_failed_extract_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="pipeline-")
    sources = _sources(spark)
    sources["plans"] = sources["plans"].withColumn("created_at", F.col("tier"))  # cannot be compared with a time
    history = {t: sources[t].limit(0) for t in ("billing", "customer_information", "plans")}
    with pytest.raises(Exception):
        billing_reports_run(spark, sources, history, root, RUN)
    assert not os.path.exists(f"{root}/reports")


def test_daily_runs_resume_after_a_stop_and_end_like_one_single_run(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="pipeline-")
    sources = _sources(spark)
    days = [T(2024, 1, 4, 4, 30), T(2024, 1, 8, 4, 30), RUN]
    publish = pipelines.publish

    def stop_on_second_day(df, folder, name, label, headers=None):
        if label == "20240108_043000" and name == "billing_amount_analysis":
            raise OSError("stopped for the test")
        return publish(df, folder, name, label, headers)

    monkeypatch.setattr(pipelines, "publish", stop_on_second_day)
    with pytest.raises(OSError):
        daily_billing_runs(spark, sources, root, days)
    monkeypatch.setattr(pipelines, "publish", publish)
    rows = [tuple(r) for r in daily_billing_runs(spark, sources, root, days).collect()]
    assert [r[2] for r in rows[::2]] == [5, 9, 4]
    assert rows == [tuple(r) for r in daily_billing_runs(spark, sources, root, days).collect()]
    single = daily_billing_runs(spark, sources, tempfile.mkdtemp(prefix="pipeline-"), [RUN]).collect()
    assert [(r.report, r.row_count, r.total) for r in single] == [(r[1], r[3], r[4]) for r in rows[-2:]]


def test_a_daily_run_writes_only_the_bills_that_changed_and_equals_a_full_recount(spark):
    # Made-up bills: 400 old ones, then one that changes its owner and its far too large amount, and a stale version.
    sources = _sources(spark)
    bill = lambda b, owner, amount, day: (b, owner, amount, D(2024, 1, 10), None, T(2024, 1, 1), T(2024, 1, day), "s")
    rows = [bill(b, 1 + b % 2, 0.1 * b, 2) for b in range(400)] + [bill(900, 3, float("inf"), 2), bill(901, 3, 1e300, 2)]
    changed = [bill(900, 2, 0.3, 9), bill(901, 1, 7.7, 9), bill(5, 1, 99.0, 9), (6, 3, 1.0, None, None, T(2024, 1, 9), T(2024, 1, 1), "s")]
    sources["billing"] = spark.createDataFrame(rows + changed, sources["billing"].schema)
    root = tempfile.mkdtemp(prefix="pipeline-")
    daily = daily_billing_runs(spark, sources, root, [T(2024, 1, 4, 4, 30), RUN]).collect()
    single = daily_billing_runs(spark, sources, tempfile.mkdtemp(prefix="pipeline-"), [RUN]).collect()
    assert [tuple(r)[3:] for r in daily[2:]] == [tuple(r)[3:] for r in single]
    files = [spark.read.parquet(path) for path in glob.glob(f"{root}/**/*.parquet", recursive=True) if "/landing/" not in path]
    written = sum(rows.count() for rows in files if "billing_id" in rows.columns)
    assert written == 402 + 2 * 3
