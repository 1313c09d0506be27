"""Estimates against exact answers, and model quality on held-out rows."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.functions.billing import is_late
from tidemark.operators.aggregates import distinct_rows
from tidemark.plans import approx, models
from tidemark.plans.approx import bills_by_tier
from tidemark.plans.snapshots import current_bills, current_customers, current_plans


def _current(spark, tables):
    d = data_dir(tables)
    return (current_bills(spark.read.parquet(f"{d}/billing.parquet")),
            current_customers(spark.read.parquet(f"{d}/customer_information.parquet")),
            current_plans(spark.read.parquet(f"{d}/plans.parquet")))


def test_late_customer_estimate_within_five_percent(spark):
    bills, customers, _ = _current(spark, "odd")
    exact = {(r.value_segment, r.connection_type): r.n for r in
             bills.where(is_late()).join(customers, "customer_id")
             .where("value_segment is not null and connection_type is not null")
             .groupBy("value_segment", "connection_type").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {(r.value_segment, r.connection_type): r.late_customers
           for r in approx.approx_late_customers_by_segment(bills, customers).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_fall_in_the_allowed_rank_band(spark):
    bills, customers, plans = _current(spark, "odd")
    amounts = {}
    for r in bills_by_tier(bills, customers, plans).where("bill_amount is not null").collect():
        amounts.setdefault(r.tier, []).append(r.bill_amount)
    for r in approx.approx_bill_quantiles_by_tier(bills, customers, plans).collect():
        values = sorted(amounts[r.tier])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = math.floor((q - 0.01) * r.n), math.ceil((q + 0.01) * r.n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(lo <= k <= hi for k in ranks)


def test_heavy_late_payers_are_exact(spark):
    bills, _, _ = _current(spark, "odd")
    late = bills.where(is_late() & F.col("customer_id").isNotNull())
    total = late.count()
    exact = {r.customer_id: r.n for r in late.groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    got = {r.customer_id: r.late_bills for r in approx.heavy_late_payers(bills).collect()}
    assert set(got) == {c for c, n in exact.items() if n >= 0.01 * total}
    assert all(got[c] == exact[c] for c in got)


def test_sampled_mean_within_four_standard_errors_and_repeatable(spark):
    bills, customers, plans = _current(spark, "odd")
    first = {r.tier: (r.sampled, r.estimate) for r in approx.sampled_avg_bill_by_tier(bills, customers, plans).collect()}
    again = {r.tier: (r.sampled, r.estimate) for r in approx.sampled_avg_bill_by_tier(bills, customers, plans).collect()}
    assert first == again
    stats = {r.tier: (r.m, r.s) for r in bills_by_tier(bills, customers, plans).groupBy("tier")
             .agg(F.avg("bill_amount").alias("m"), F.stddev_pop("bill_amount").alias("s")).collect()}
    for tier, (n, est) in first.items():
        mean, sd = stats[tier]
        assert abs(est - mean) <= 4 * sd / math.sqrt(n)


def test_late_payment_model_ranks_held_out_bills(spark):
    d = data_dir("sf0.01")
    billing = spark.read.parquet(f"{d}/billing.parquet")
    scored = models.late_payment_model(billing, spark.read.parquet(f"{d}/customer_information.parquet"))
    labels = current_bills(billing).select("billing_id", is_late().cast("double").alias("label"))
    joined = scored.join(labels, "billing_id")
    assert joined.count() >= 2000
    assert joined.where("late_probability < 0 or late_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.60


def test_low_rating_model_ranks_held_out_ratings(spark):
    d = data_dir("sf0.01")
    ratings = spark.read.parquet(f"{d}/customer_rating.parquet")
    scored = models.low_rating_model(ratings, spark.read.parquet(f"{d}/customer_information.parquet"),
                                     spark.read.parquet(f"{d}/billing.parquet"))
    labels = (distinct_rows(ratings).where("rating between 1 and 5")
              .select("rating_id", "created_at", (F.col("rating") <= 2).cast("double").alias("label")).distinct())
    joined = scored.join(labels, ["rating_id", "created_at"])
    assert joined.count() >= 1000
    auc = BinaryClassificationEvaluator(rawPredictionCol="low_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.56
