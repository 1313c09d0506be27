"""Ratings that the daily extraction or another producer's files miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import change_time, label_time, wall_micros
from tidemark.plans.csv_loads import land_csv_deltas
from tidemark.session import workspace
from tidemark.sources.tables import read_table


def lookback_sizing(ratings: DataFrame, commits: DataFrame) -> DataFrame:
    """Per run: newly visible ratings, those a plain extract misses, and the lookback that catches them.

    A rating is visible to the first run (``batch_id``) at or after its commit. The plain
    extract reads only changes after the previous run and so misses a rating whose change
    time is older. Ratings without a change time, or committed after the last run, are left
    out; the first run misses nothing. Runs are joined to commits by calendar day.
    """
    # One row per run, so this window stays small.
    runs = ratings.select(label_time("batch_id").alias("run_ts")).distinct().withColumn(
        "mark", F.lag("run_ts").over(Window.orderBy("run_ts")))
    first = runs.agg(F.min("run_ts")).first()[0]
    days = runs.withColumn("day", F.explode(F.sequence(F.to_date(F.coalesce("mark", "run_ts")), F.to_date("run_ts"))))
    changed = ratings.groupBy("rating_id").agg(F.max(change_time()).alias("changed_at")).where("changed_at IS NOT NULL")
    committed = commits.groupBy("rating_id").agg(F.min("committed_at").alias("committed_at"))
    # Everything committed before the first run belongs to that run's day.
    day = F.to_date(F.greatest("committed_at", F.lit(first).cast("timestamp_ntz")))
    seen = changed.join(committed, "rating_id").withColumn("day", day).join(days, "day").where(
        (F.col("committed_at") <= F.col("run_ts")) & (F.col("mark").isNull() | (F.col("committed_at") > F.col("mark"))))
    missed = F.col("changed_at") <= F.col("mark")
    seconds = F.floor((wall_micros("mark") - wall_micros("changed_at")) / F.lit(1_000_000)) + 1
    return seen.groupBy("run_ts", "mark").agg(
        F.count(F.lit(1)).alias("committed"), F.count_if(missed).alias("missed"),
        F.coalesce(F.max(F.when(missed, seconds)), F.lit(0)).cast("bigint").alias("lookback_seconds"))


COMPARED = ("customer_id", "rating", "comment")


def reconcile_ratings(delivered: DataFrame, landed: DataFrame) -> DataFrame:
    """Ratings found only among the delivered or the landed ones, or with other values there.

    Per rating_id the distinct values of each compared column are set side by side; null is
    a value and text is exact. Matching ratings are absent. Equal rows are counted first, so
    a rating repeated very often arrives as one row.
    """
    sides = [df.where(F.col("rating_id").isNotNull()).select("rating_id", *COMPARED, F.lit(side).alias("side"))
             for df, side in ((delivered, "delivered"), (landed, "landed"))]
    rows = sides[0].unionByName(sides[1]).groupBy("rating_id", *COMPARED, "side").agg(F.count(F.lit(1)).alias("n"))

    def values(column: str, side: str) -> F.Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct(column))))

    totals = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0)).alias(name)
              for side, name in (("delivered", "delivered_records"), ("landed", "landed_rows"))]
    differing = F.array(*[F.when(values(c, "delivered") != values(c, "landed"), F.lit(c)) for c in sorted(COMPARED)])
    status = (F.when(F.col("landed_rows") == 0, "not landed").when(F.col("delivered_records") == 0, "not delivered")
              .otherwise("mismatch"))
    compared = rows.groupBy("rating_id").agg(F.array_compact(differing).alias("differing"), *totals)
    return compared.where(F.size("differing") > 0).withColumn("status", status).select(
        "rating_id", "status",
        F.when(F.col("status") == "mismatch", F.col("differing")).otherwise(F.array().cast("array<string>"))
        .alias("differing"), "delivered_records", "landed_rows")


def run_lookback_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookback_sizing(read_table(spark, tables_dir, "customer_rating"),
                           read_table(spark, tables_dir, "rating_commits"))


def run_csv_customer_rating_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "rating_files").withColumn("table_name", F.lit("customer_rating"))
    delivered, _ = land_csv_deltas(files, "customer_rating", workspace(spark, "rating_reconcile"))
    return reconcile_ratings(delivered, read_table(spark, tables_dir, "customer_rating"))


LOOKBACK_SIZING_SQL = """
WITH runs AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS mark FROM (
                  SELECT DISTINCT strptime(batch_id, '%Y%m%d_%H%M%S') AS run_ts FROM customer_rating)),
seen AS (SELECT t, (SELECT min(run_ts) FROM runs WHERE run_ts >= c) AS run_ts
         FROM (SELECT rating_id, max(greatest(created_at, updated_at)) AS t FROM customer_rating GROUP BY 1)
         JOIN (SELECT rating_id, min(committed_at) AS c FROM rating_commits GROUP BY 1) USING (rating_id)
         WHERE t IS NOT NULL)
SELECT run_ts, mark, count(*), count(*) FILTER (WHERE t <= mark),
       coalesce(max((epoch_us(mark) - epoch_us(t)) // 1000000 + 1) FILTER (WHERE t <= mark), 0)
FROM seen JOIN runs USING (run_ts) GROUP BY 1, 2
"""
