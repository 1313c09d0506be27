"""Physical plan checks: the shapes the jobs are designed to get from Catalyst."""

import datetime as dt

from tests.helpers import data_dir
from tidemark.plans import reports
from tidemark.plans.snapshots import current_bills


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_reduces_before_the_shuffle(spark):
    plan = _plan(current_bills(spark.read.parquet(f"{data_dir('sf0.001')}/billing.parquet")))
    assert "WindowGroupLimit" in plan
    assert plan.index("Partial") > plan.index("Exchange")


def test_reports_stay_in_the_jvm_and_aggregate_before_joining(spark):
    df = reports.run_late_payment_report(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_count" in plan


def test_report_scans_skip_columns_they_do_not_need(spark):
    plan = _plan(reports.run_late_payment_report(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    billing_scan = [s for s in scans if "billing_id" in s]
    assert billing_scan and all("notes" not in s and "currency" not in s for s in billing_scan)


def test_the_hot_customer_partition_is_split_when_bills_join_by_shuffle(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.shuffle.partitions": "32",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = reports.run_bills_with_customers(spark, data_dir("sf0.1"))
        df.collect()
        plan = _plan(df)
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
