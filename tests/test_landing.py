"""Landing batches and reading histories back: exact values, reruns and errors."""

import datetime as dt
import tempfile

import pytest

from tidemark.sources.landing import NoHistoryError, read_history, write_delta
from tidemark.sources.snapshot_store import SnapshotStore

SCHEMA = "id bigint, note string, amount double, at timestamp_ntz"
# Made-up values for the test: padding, quotes, line breaks, Unicode and microseconds.
ROWS = [
    (1, "  padded  ", 1.5, dt.datetime(2024, 1, 1, 1, 2, 3, 456789)),
    (1, "  padded  ", 1.5, dt.datetime(2024, 1, 1, 1, 2, 3, 456789)),
    (2, 'quote " and, comma\nnew line', None, None),
    (3, "नमस्ते 🙂", -2.25, dt.datetime(2024, 2, 29, 23, 59, 59, 1)),
    (4, "", 0.0, dt.datetime(2024, 3, 1)),
    (5, None, 3.0, dt.datetime(2024, 3, 1)),
    (6, "\\N", 3.0, None),
    (7, "\\\\N", None, None),
    (8, "a\\N", None, None),
]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_values_and_rerun_replaces_batch(spark, fmt):
    root = tempfile.mkdtemp(prefix="landing-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_delta(df, root, "t", "b1", fmt=fmt)
    write_delta(df.limit(2), root, "t", "b2", fmt=fmt)
    write_delta(df.where("id = 3"), root, "t", "b2", fmt=fmt)
    back = read_history(spark, root, "t", schema=df.schema, fmt=fmt)
    assert _bag(back.where("batch_id = 'b1'").drop("batch_id")) == _bag(df)
    assert _bag(back.where("batch_id = 'b2'").drop("batch_id")) == _bag(df.where("id = 3"))


def test_empty_delta_writes_no_batch_and_missing_history_raises(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_delta(df.where("id < 0"), root, "t", "b1")
    with pytest.raises(NoHistoryError):
        read_history(spark, root, "t", schema=df.schema)
    with pytest.raises(NoHistoryError):
        read_history(spark, root, "missing", schema=df.schema)


def test_sibling_tables_and_many_batches(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    df = spark.range(1200).selectExpr("id", "cast(id % 1001 as string) as batch_id")
    df.write.partitionBy("batch_id").parquet(f"{root}/t")
    spark.range(5).selectExpr("id", "'x' as batch_id").write.partitionBy("batch_id").parquet(f"{root}/t_archive")
    back = read_history(spark, root, "t", schema=df.drop("batch_id").schema)
    assert back.count() == 1200 and back.select("batch_id").distinct().count() == 1001


def test_snapshot_store_versions(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.current() is None
    v0 = store.commit(spark.range(3), None, "b1")
    v1 = store.commit(spark.range(5), "b1", "b2")
    assert (v0, v1) == (0, 1)
    assert store.read().count() == 5 and store.read(0).count() == 3
    assert store.current() == (1, "b1", "b2")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_landing_every_batch_then_rewriting_one_gives_back_the_table(spark, fmt):
    from tests.helpers import data_dir
    from tidemark.sources.landing import write_batches

    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/customer_rating.parquet")
    root = tempfile.mkdtemp(prefix="landing-")
    write_batches(ratings, root, "customer_rating", fmt=fmt)
    last = ratings.agg({"batch_id": "max"}).first()[0]
    write_delta(ratings.where(f"batch_id = '{last}'").drop("batch_id"), root, "customer_rating", last, fmt=fmt)
    back = read_history(spark, root, "customer_rating", schema=ratings.drop("batch_id").schema, fmt=fmt)
    assert _bag(back.select(*ratings.columns)) == _bag(ratings)


def test_a_failed_snapshot_commit_leaves_the_previous_version(spark):
    from pyspark.sql import functions as F

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.commit(spark.range(4), None, "b1")
    failing = spark.range(6).withColumn("x", F.when(F.col("id") == 5, F.raise_error(F.lit("merge failed"))))
    with pytest.raises(Exception):
        store.commit(failing, None, "b2")
    assert store.current() == (0, None, "b1")
    assert store.read().count() == 4
    assert store.commit(spark.range(2), None, "b2") == 1
