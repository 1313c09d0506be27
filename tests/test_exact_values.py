"""Values that loaders and labels must keep or refuse exactly."""

import datetime as dt

from tidemark.functions.time import batch_label
from tidemark.plans.csv_loads import land_csv_deltas
from tidemark.plans.pipelines import RATING_HEADERS
from tidemark.session import workspace
from tidemark.sources.csv_deltas import validate_deltas
from tidemark.sources.landing import read_report, write_report


def _files(spark, table, *contents):
    return spark.createDataFrame([(f"k{i}", table, "l", text) for i, text in enumerate(contents)],
                                 "file_key string, table_name string, batch_label string, content string")


def test_very_long_field_loads(spark):
    comment = "x" * 200_000
    good, _ = land_csv_deltas(_files(spark, "customer_rating", f"rating_id,comment\n1,{comment}\n"), "customer_rating", workspace(spark, "csv"))
    assert good.first()["comment"] == comment


def test_number_with_a_type_suffix_is_quarantined(spark):
    good, bad = land_csv_deltas(_files(spark, "billing", "billing_id,bill_amount\n1,5d\n2,5.5e1\n"), "billing", workspace(spark, "csv"))
    assert [(r.billing_id, r.bill_amount) for r in good.collect()] == [(2, 55.0)]
    assert [r.reason for r in bad.collect()] == ["bad value: bill_amount"]


def test_header_only_files_give_no_rows(spark):
    good, bad = land_csv_deltas(_files(spark, "billing", "billing_id,bill_amount\n"), "billing", workspace(spark, "csv"))
    assert (good.count(), bad.count()) == (0, 0)
    assert "bill_amount" in good.columns


def test_quoted_header_validates(spark):
    names = "billing_id,customer_id,bill_amount,due_date,payment_date,created_at,updated_at".split(",")
    text = "﻿" + ",".join(f'"{n}"' for n in names) + "\n1,1,1,,,,\n"
    assert [(r.missing_columns, r.extra_columns, r.status) for r in validate_deltas(_files(spark, "billing", text)).collect()] == [([], [], "ok")]


def test_labels_do_not_depend_on_the_session_zone(spark):
    times = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert tuple(times.select(batch_label("t"), batch_label("t", "dashed"), batch_label("t", "text")).first()) == (
                "20240310_023000", "2024-03-10_02-30-00", "2024-03-10 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_published_rating_report_keeps_quotes_and_line_breaks(spark):
    rows = [('Pre "paid"\nplus, x', 4.5)]
    path = write_report(spark.createDataFrame(rows, "connection_type string, average_rating double"),
                        workspace(spark, "report"), "ratings", "l", headers=RATING_HEADERS)
    assert [tuple(r) for r in read_report(spark, path, "connection_type string, average_rating double").collect()] == rows
