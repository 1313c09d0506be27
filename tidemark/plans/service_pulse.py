"""Late payers, lateness and ratings of any span of batches, estimated from one small summary per batch.

A summary holds three mergeable sketches whose size is bounded whatever the batch holds:
distinct customers who paid late (HyperLogLog), days late and ratings (KLL quantiles). A span
is answered by merging the summaries of its batches, without reading landed rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import workspace
from tidemark.sources.tables import read_table

#: log2 of the HyperLogLog registers (standard error 0.8 %) and the KLL size (rank error below 0.5 %).
DISTINCT_SIZE, QUANTILE_SIZE = 14, 800
SPANS = (7, 30, 90)
SUMMARY_SCHEMA = "late_customers binary, days_late binary, ratings binary, batch_id string"


def summarise_batches(billing: DataFrame, ratings: DataFrame) -> DataFrame:
    """One summary per batch found in either table. Rows count as landed, repeats included."""
    late = billing.where("customer_id IS NOT NULL AND payment_date > due_date").select(
        "batch_id", "customer_id", F.datediff("payment_date", "due_date").cast("bigint").alias("days"))
    late = late.groupBy("batch_id").agg(
        F.hll_sketch_agg("customer_id", DISTINCT_SIZE).alias("late_customers"),
        F.kll_sketch_agg_bigint("days", QUANTILE_SIZE).alias("days_late"))
    rated = ratings.where("rating IS NOT NULL").groupBy("batch_id").agg(
        F.kll_sketch_agg_bigint(F.col("rating").cast("bigint"), QUANTILE_SIZE).alias("ratings"))
    batches = billing.select("batch_id").union(ratings.select("batch_id")).distinct()
    return batches.join(late, "batch_id", "left").join(rated, "batch_id", "left").select(
        "late_customers", "days_late", "ratings", "batch_id")


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write each summary to its batch's folder; that of a batch that landed again is replaced."""
    writer = summaries.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id").parquet(path)


def service_pulse(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Figures of the last ``spans`` batches up to and including each batch.

    ``late_customers`` (0 if none), ``p90_days_late`` and ``median_rating`` (null without values).
    """
    # One row per batch: the list of runs, not their data, is numbered in one window.
    numbered = summaries.select("batch_id", F.row_number().over(Window.orderBy("batch_id")).alias("number"))
    spanned = numbered.select("batch_id", "number", F.explode(F.array(*map(F.lit, spans))).alias("span"))
    members = spanned.select("batch_id", "span", F.explode(F.sequence(
        F.greatest(F.lit(1), F.col("number") - F.col("span") + 1), F.col("number"))).alias("number"))
    held = summaries.join(numbered, "batch_id").drop("batch_id")
    merged = members.join(held, "number").groupBy("batch_id", "span").agg(
        F.hll_union_agg("late_customers").alias("late_customers"),
        *[F.kll_merge_agg_bigint(c).alias(c) for c in ("days_late", "ratings")],
        *[F.count(c).alias(f"n_{c}") for c in ("late_customers", "days_late", "ratings")])
    quantile = lambda sketch, share: F.when(
        F.col(f"n_{sketch}") > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(share))).cast("int")
    return merged.select(
        "batch_id", "span",
        F.when(F.col("n_late_customers") > 0, F.hll_sketch_estimate("late_customers")).otherwise(0).cast("double").alias("late_customers"),
        quantile("days_late", 0.9).alias("p90_days_late"), quantile("ratings", 0.5).alias("median_rating"))


def run_service_pulse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service figures of the last 7, 30 and 90 batches at every batch."""
    path = workspace(spark, "service_pulse")
    store_summaries(summarise_batches(read_table(spark, tables_dir, "billing"), read_table(spark, tables_dir, "customer_rating")), path)
    return service_pulse(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
