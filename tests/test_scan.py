"""Source scans: every row and column, the change filter pushed into the scan."""

import datetime as dt

import pytest

from tests.helpers import data_dir
from tidemark.plans.pipelines import rating_report_run
from tidemark.session import workspace
from tidemark.sources.scan import cut_query, scan_source, slice_predicates, validate_identifier
from tidemark.sources.tables import SOURCE_TABLES


def test_file_scan_reads_everything_and_pushes_the_change_filter(spark):
    path = f"{data_dir('sf0.001')}/billing.parquet"
    full = scan_source(spark, {"format": "parquet", "path": path})
    assert full.count() == spark.read.parquet(path).count() and full.columns == spark.read.parquet(path).columns
    since, until = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    part = scan_source(spark, {"format": "parquet", "path": path}, since=since, until=until)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(GreaterThan(created_at" in plan
    assert part.where("not ((created_at > timestamp_ntz'2024-06-01 00:00:00') or "
                      "(updated_at > timestamp_ntz'2024-06-01 00:00:00'))").count() == 0


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_split_reads_give_the_same_rows(spark):
    path = f"{data_dir('sf0.01')}/billing.parquet"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    split = scan_source(spark, {"format": "parquet", "path": path})
    assert split.rdd.getNumPartitions() > 1
    small = _bag(split)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert small == _bag(scan_source(spark, {"format": "parquet", "path": path}))


def test_slices_hold_similar_numbers_of_rows_and_each_row_once(spark):
    """The query for the cuts is standard SQL, so Spark can stand in for the database."""
    keys = [None] * 5 + [7] * 50 + list(range(1000, 1300)) + [10**12 + 17 * i for i in range(700)]
    spark.createDataFrame([(k,) for k in keys], "k long").createOrReplaceTempView("bunched_keys")
    for slices in (1, 2, 8):
        predicates = slice_predicates("k", [r.cut for r in spark.sql(cut_query("bunched_keys", "k", slices)).collect()])
        counts = [spark.table("bunched_keys").where(p).count() for p in predicates]
        assert len(counts) == slices and sum(counts) == len(keys) and max(counts) <= 2 * len(keys) / slices
    assert slice_predicates("k", []) == slice_predicates("k", [3, 3]) == ["1 = 1"]


def test_a_pipeline_takes_descriptions_of_its_sources(spark):
    sources = {t: {"format": "parquet", "path": f"{data_dir('sf0.001')}/{t}.parquet"} for t in SOURCE_TABLES}
    frames = {t: spark.read.parquet(spec["path"]) for t, spec in sources.items()}
    run = dt.datetime(2024, 6, 3, 4, 30)
    described, given = (rating_report_run(spark, s, workspace(spark, "described"), run) for s in (sources, frames))
    assert _bag(described) == _bag(given) and described.count() > 0


@pytest.mark.parametrize("name", ["billing", "public.billing"])
def test_plain_table_names_are_accepted(name):
    assert validate_identifier(name) == name


@pytest.mark.parametrize("name", ["billing; drop table x", "bill ing", "a.b.c", "'x'"])
def test_other_table_names_are_rejected(name):
    with pytest.raises(ValueError):
        validate_identifier(name)
