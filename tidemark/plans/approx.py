"""Estimates from mergeable sketches and samples.

Sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna style digest of
``percentile_approx`` for quantiles) are built per task and merged, so no group's
values are gathered in one place. Bills are first reduced per customer wherever the
answer allows it, which keeps a customer with a large share of the bills from
skewing the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.billing import is_late
from tidemark.operators.aggregates import numeric_value
from tidemark.operators.joins import join_lookup, join_on_key
from tidemark.plans.reports import BILL_COLUMNS, CUSTOMER_COLUMNS
from tidemark.plans.snapshots import current_bills, current_customers, current_plans
from tidemark.sources.tables import read_table

#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile digest: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_late_customers_by_segment(bills: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers with a late current bill per (segment, connection type)."""
    late_customers = bills.where(is_late()).select("customer_id").distinct()
    joined = join_on_key(late_customers, customers.select("customer_id", "value_segment", "connection_type"),
                         "customer_id")
    return (joined.where(F.col("value_segment").isNotNull() & F.col("connection_type").isNotNull())
            .groupBy("value_segment", "connection_type")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("late_customers"))
            .where(F.col("late_customers") > 0)
            .orderBy("value_segment", "connection_type"))


def bills_by_tier(bills: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Current bills with the tier of their customer's current segment (inner joins)."""
    tiers = plans.select("tier")
    cust = join_lookup(customers.select("customer_id", "value_segment"), tiers, "value_segment", "tier")
    return join_on_key(bills.select("billing_id", "customer_id", "bill_amount"),
                       cust.select("customer_id", "tier"), "customer_id")


def approx_bill_quantiles_by_tier(bills: DataFrame, customers: DataFrame, plans: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of bill amounts per tier."""
    amounts = bills_by_tier(bills, customers, plans).select("tier", numeric_value(bills, "bill_amount").alias("a"))
    q = F.percentile_approx("a", [0.5, 0.9, 0.99], accuracy)
    return (amounts.where(F.col("a").isNotNull() & F.col("tier").isNotNull()).groupBy("tier")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("tier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
            .orderBy("tier"))


def heavy_late_payers(bills: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all late current bills with a customer.

    Late bills are counted per customer (a partial aggregate, so one row per customer
    and task is shuffled); the total comes from the same counts as a scalar
    subquery. The counts are exact, which is within any error bound of an estimate.
    """
    per_customer = (bills.where(is_late() & F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("late_bills")))
    total = per_customer.select(F.sum("late_bills")).scalar()
    return (per_customer.where(F.col("late_bills") >= F.lit(share) * total)
            .select("customer_id", F.col("late_bills").cast("double").alias("late_bills"))
            .orderBy(F.col("late_bills").desc(), "customer_id"))


def sampled_avg_bill_by_tier(bills: DataFrame, customers: DataFrame, plans: DataFrame,
                             fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Mean bill per tier estimated from a Bernoulli sample of current bills.

    Each bill is kept when a seeded hash of its billing_id falls below ``fraction``:
    an independent draw per bill that gives the same sample for the same seed
    however the data is partitioned or ordered.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("billing_id"), F.lit(seed)), F.lit(buckets))
    sample = bills.where(draw < F.lit(int(fraction * buckets)))
    amount = numeric_value(bills, "bill_amount")
    per_customer = sample.groupBy("customer_id").agg(F.sum(amount).alias("s"), F.count(amount).alias("n"))
    tiers = plans.select("tier")
    cust = join_lookup(customers.select("customer_id", "value_segment"), tiers, "value_segment", "tier")
    joined = join_on_key(per_customer, cust.select("customer_id", "tier"), "customer_id")
    return (joined.where(F.col("tier").isNotNull()).groupBy("tier")
            .agg(F.sum("n").alias("sampled"), F.sum("s").alias("s"))
            .where(F.col("sampled") > 0)
            .select("tier", F.col("sampled").cast("bigint").alias("sampled"),
                    (F.col("s") / F.col("sampled")).alias("estimate"))
            .orderBy("tier"))


def _bcp(spark: SparkSession, tables_dir: str):
    return (current_bills(read_table(spark, tables_dir, "billing"), columns=BILL_COLUMNS),
            current_customers(read_table(spark, tables_dir, "customer_information"), columns=CUSTOMER_COLUMNS),
            current_plans(read_table(spark, tables_dir, "plans"), columns=()))


def run_approx_late_customers_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    bills, customers, _ = _bcp(spark, tables_dir)
    return approx_late_customers_by_segment(bills, customers)


def run_approx_bill_quantiles_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_bill_quantiles_by_tier(*_bcp(spark, tables_dir))


def run_approx_heavy_late_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_late_payers(current_bills(read_table(spark, tables_dir, "billing"), columns=BILL_COLUMNS))


def run_sampled_avg_bill_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampled_avg_bill_by_tier(*_bcp(spark, tables_dir))
