"""Reports over landed histories merged with CSV files. All rows are made up."""

import datetime as dt
import os
import tempfile

import pytest

from tests.helpers import assert_same_rows, data_dir, duck, spark_rows, sql_rows
from tidemark.plans import merged_reports as merged
from tidemark.plans import reports
from tidemark.sources.tables import read_table

RUN = dt.datetime(2025, 1, 10, 4, 30)
TABLES = ("billing", "customer_information", "plans", "customer_rating")


def test_without_csv_records_the_reports_equal_those_of_the_landed_tables(spark):
    tables = {t: read_table(spark, data_dir("sf0.001"), t) for t in TABLES}
    got = spark_rows(merged.publish_merged_reports(tables, {}, tempfile.mkdtemp(prefix="merged-"), RUN))
    con = duck(data_dir("sf0.001"))
    want = [(merged.LATE_REPORT, str(c), s, t, float(n)) for c, s, t, n in sql_rows(con, reports.LATE_PAYMENT_REPORT_SQL)]
    want += [(merged.AMOUNT_REPORT, tier, None, None, v) for tier, v in sql_rows(con, reports.AVG_BILL_BY_TIER_SQL)]
    want += [(merged.RATING_REPORT, c, None, None, v) for c, v in sql_rows(con, reports.AVG_RATING_BY_CONNECTION_FULL_SQL)]
    assert_same_rows(got, want)


def _tables(spark):
    t = dt.datetime(2024, 3, 1)
    times = "created_at timestamp_ntz, updated_at timestamp_ntz, batch_id string"
    return {
        "billing": spark.createDataFrame(
            [(1, 1, 10.0, dt.date(2024, 1, 1), None, t, t, "20240302_043000")],
            f"billing_id bigint, customer_id bigint, bill_amount double, due_date date, payment_date date, {times}"),
        "customer_information": spark.createDataFrame(
            [(1, "Gold", "Prepaid", t, t, "20240302_043000")],
            f"customer_id bigint, value_segment string, connection_type string, {times}"),
        "plans": spark.createDataFrame([("Gold", 1, 5.0, t, t, "20240302_043000"), ("Silver", 1, 3.0, t, t, "20240302_043000")],
                                       f"tier string, plan_version int, monthly_fee double, {times}"),
        "customer_rating": spark.createDataFrame(
            [(1, 1, 4, "ok", "app", t, t, "20240302_043000")],
            f"rating_id bigint, customer_id bigint, rating int, comment string, channel string, {times}"),
    }


def _files(content):
    folders = {}
    for table, text in content.items():
        folders[table] = tempfile.mkdtemp(prefix="csv-")
        with open(os.path.join(folders[table], f"{table}_2024-03-03_04-30-00_1.csv"), "w") as file:
            file.write(text)
    return folders


def test_later_csv_records_win_ties_and_bad_ones_are_quarantined(spark):
    files = _files({
        "customer_information": "updated_at,customer_id,value_segment,connection_type\n2024-03-01 00:00:00,1,Silver,Postpaid\n",
        "billing": "billing_id,customer_id,bill_amount,due_date\n2,1,30,2024-01-01\n3,1,much,2024-01-01\n",
        "customer_rating": "rating_id,customer_id,rating,comment,created_at,updated_at\n"
                           "1,1,4,ok,2024-03-01 00:00:00,2024-03-01 00:00:00\n2,1,1,bad,,\n"})
    root = tempfile.mkdtemp(prefix="merged-")
    got = merged.publish_merged_reports(_tables(spark), files, root, RUN)
    assert_same_rows(spark_rows(got), [
        (merged.LATE_REPORT, "1", "Silver", "Postpaid", 2.0), (merged.AMOUNT_REPORT, "Silver", None, None, 20.0),
        (merged.RATING_REPORT, "Postpaid", None, None, 2.5)])
    bad = spark.read.parquet(f"{root}/landing/billing_quarantine").collect()
    assert [(r.reason, os.path.basename(r.file_key)) for r in bad] == [
        ("bad value: bill_amount", "billing_2024-03-03_04-30-00_1.csv")]


def test_nothing_is_published_if_one_report_fails(spark):
    root = tempfile.mkdtemp(prefix="merged-")
    tables = _tables(spark)
    failing = tables["customer_rating"].selectExpr("* EXCEPT (rating)", "CAST(raise_error('made to fail') AS int) AS rating")
    with pytest.raises(Exception, match="made to fail"):
        merged.publish_merged_reports({**tables, "customer_rating": failing}, {}, root, RUN)
    assert not [name for _, folders, _ in os.walk(root) for name in folders if name.startswith("report=")]
