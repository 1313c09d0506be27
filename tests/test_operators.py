"""Generic operators and column functions on small frames built here."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.functions.time import batch_label, label_time, parse_timestamp, to_local_time
from tidemark.operators import (
    distinct_rows,
    group_count,
    group_mean,
    join_lookup,
    join_on_key,
    sort_report,
    top_k,
    union_by_name,
)

T = dt.datetime


def test_group_count_and_mean_drop_null_keys_and_skip_missing_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", float("nan")), ("b", None), (None, 5.0)],
                               "k string, v double")
    assert sorted(tuple(r) for r in group_count(df, "k", "n").collect()) == [("a", 3), ("b", 1)]
    means = {r.k: r.m for r in group_mean(df, "k", "v", "m").collect()}
    assert means == {"a": 1.0, "b": None}


def test_distinct_rows_ignores_the_batch(spark):
    df = spark.createDataFrame([(1, None, "b1"), (1, None, "b2"), (2, "x", "b1")], "k int, v string, batch_id string")
    assert sorted(tuple(r) for r in distinct_rows(df).collect()) == [(1, None), (2, "x")]


def test_join_on_key_matches_nulls_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, None, "l1"), (2, 7, "l2")], "id int, k int, note string")
    right = spark.createDataFrame([(None, "r0"), (7, "r7")], "k int, note string")
    rows = sorted(tuple(r) for r in join_on_key(left, right, "k").collect())
    assert join_on_key(left, right, "k").columns == ["id", "k", "note_x", "note_y"]
    assert rows == [(1, None, "l1", "r0"), (2, 7, "l2", "r7")]
    lookup = join_lookup(left, spark.createDataFrame([(7, "t")], "tier_k int, t string"), "k", "tier_k")
    assert [tuple(r) for r in lookup.collect()] == [(2, 7, "l2", 7, "t")]


def test_sorting_top_k_and_union(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 9), (4, 1)], "customer_id int, n int")
    assert [r.customer_id for r in sort_report(df, "n", descending=True, ties=["customer_id"]).collect()] == [2, 1, 3, 4]
    top = top_k(df, 2, "n", ties=["customer_id"], rank="rank").collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, 2), (2, 1)]
    u = union_by_name([spark.createDataFrame([(1, "a")], "id int, x string"),
                       spark.createDataFrame([("b", 2)], "y string, id int")])
    assert sorted(tuple(r) for r in u.select("id", "x", "y").collect()) == [(1, "a", None), (2, None, "b")]


def test_time_functions_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(T(2024, 3, 10, 1, 2, 3, 456789),), (None,)], "t timestamp_ntz")
    out = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        out.append([tuple(r) for r in df.select(to_local_time("t"), batch_label("t"), batch_label("t", "dashed"),
                                                label_time(batch_label("t"))).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out[0] == out[1]
    assert out[0][0] == (T(2024, 3, 10, 6, 32, 3, 456789), "20240310_010203", "2024-03-10_01-02-03",
                         T(2024, 3, 10, 1, 2, 3))
    assert out[0][1] == (None, None, None, None)


def test_parse_timestamp(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05.5+05:30",),
                                ("2024-01-02 00:00:00Z",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [T(2024, 1, 2, 3, 4, 5), T(2024, 1, 2, 3, 4, 5, 500000), T(2024, 1, 2, 5, 30), None]
    bad = spark.createDataFrame([("2024-13-45 25:61:00",)], "s string")
    assert bad.select(parse_timestamp("s", strict=False)).first()[0] is None
    with pytest.raises(PySparkException):
        bad.select(parse_timestamp("s")).collect()
    assert df.where(F.col("s").isNull()).select(parse_timestamp("s")).first()[0] is None
