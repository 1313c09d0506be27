"""Predictive models of late payment and low ratings (Spark MLlib).

Features are built point in time: nothing a model sees for a row was recorded
after the moment the prediction is made, so holdout scores are honest. The
pipelines (encoders, assembler, logistic regression) train distributedly, are
saved for later scoring runs, and report the area under the ROC curve on a holdout
split.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.billing import is_late
from tidemark.functions.time import ntz
from tidemark.operators.aggregates import distinct_rows
from tidemark.operators.joins import join_on_key
from tidemark.operators.snapshot import latest_per_key
from tidemark.plans.snapshots import current_bills
from tidemark.session import workspace
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

#: Day that splits training from scoring in both models.
CUTOFF = dt.datetime(2024, 9, 1)
#: End (exclusive) of the due dates the late-payment model scores.
SCORE_UNTIL = dt.date(2024, 12, 1)


def _holdout(col: str, share: int = 5) -> F.Column:
    """Deterministic 1-in-``share`` holdout by a hash of the row key."""
    return F.pmod(F.xxhash64(F.col(col), F.lit(17)), F.lit(share)) == 0


def _pipeline(numeric: list[str], categorical: list[str], label: str) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}__vec" for c in categorical], outputCol="features",
                                handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_and_report(train: DataFrame, key: str, numeric: list[str], categorical: list[str], label: str,
                   model_path: str | None = None) -> tuple[PipelineModel, float]:
    """Fit on all but a hashed one-in-five holdout and report the holdout AUC."""
    pipeline = _pipeline(numeric, categorical, label)
    model = pipeline.fit(train.where(~_holdout(key)))
    auc = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(train.where(_holdout(key))))
    if model_path:
        model.write().overwrite().save(f"{model_path}/model")
        spark = train.sparkSession
        spark.createDataFrame([(label, float(auc))], "label string, holdout_auc double").coalesce(1).write.mode(
            "overwrite").parquet(f"{model_path}/metrics")
    log.info("holdout area under ROC for %s: %.4f", label, auc)
    return model, auc


def _written_once(features: DataFrame, model_path: str | None) -> DataFrame:
    """Features stored beside the model, so that encoders, fit, holdout and scoring share them."""
    if not model_path:
        return features
    features.write.mode("overwrite").parquet(f"{model_path}/features")
    return features.sparkSession.read.schema(features.schema).parquet(f"{model_path}/features")


def _positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def bill_features(billing: DataFrame, customers: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Per current bill: its customer's late record and profile as known before ``cutoff``.

    The record is taken from bill versions updated before the cutoff (their state as
    of then) and excludes the bill itself; the profile is the customer's latest
    version updated before the cutoff.
    """
    before = ntz(cutoff)
    known = latest_per_key(billing.where(F.col("updated_at") < before), "billing_id").select(
        "billing_id", "customer_id",
        (F.col("due_date") < F.lit(cutoff.date().isoformat()).cast("date")).alias("was_due"),
        is_late().cast("int").alias("was_late"))
    record = known.where("was_due AND customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("hist_bills"), F.sum("was_late").alias("hist_late"))
    own = known.where("was_due").select("billing_id", "customer_id", F.col("was_late").alias("own_late"))
    profile = latest_per_key(customers.where(F.col("updated_at") < before), "customer_id").select(
        "customer_id", "value_segment", "connection_type")
    current = current_bills(billing).select("billing_id", "customer_id", "due_date", "payment_date")
    # The bill's own pre-cutoff state is left out of its customer's record (only when
    # it was filed under the same customer). Record and profile are joined first, so that
    # the bills meet them in one null-safe join, whose large customers Spark can split.
    per_customer = record.join(profile.where("customer_id IS NOT NULL"), "customer_id", "full")
    f = join_on_key(current.join(own, ["billing_id", "customer_id"], "left"), per_customer, "customer_id", "left")
    n = F.coalesce(F.col("hist_bills"), F.lit(0)) - F.when(F.col("own_late").isNotNull(), 1).otherwise(0)
    late = F.coalesce(F.col("hist_late"), F.lit(0)) - F.coalesce(F.col("own_late"), F.lit(0))
    return f.select(
        "billing_id", "due_date", "payment_date", "value_segment", "connection_type",
        F.log1p(n.cast("double")).alias("log_history"),
        ((late + F.lit(0.2)) / (n + F.lit(1.0))).alias("late_rate"),
    )


def late_payment_model(billing: DataFrame, customers: DataFrame, model_path: str | None = None,
                       cutoff: dt.datetime = CUTOFF, score_until: dt.date = SCORE_UNTIL) -> DataFrame:
    """Late probability of every current bill due from ``cutoff`` to ``score_until``."""
    feats = _written_once(bill_features(billing, customers, cutoff), model_path)
    cut = F.lit(cutoff.date().isoformat()).cast("date")
    train = feats.where(F.col("due_date") < cut).withColumn("label", is_late().cast("double"))
    model, _ = fit_and_report(train, "billing_id", ["log_history", "late_rate"],
                              ["value_segment", "connection_type"], "label", model_path)
    score = feats.where((F.col("due_date") >= cut) & (F.col("due_date") < F.lit(score_until.isoformat()).cast("date")))
    scored = model.transform(score.drop("payment_date"))
    return scored.select("billing_id", _positive_probability(scored).alias("late_probability"))


def _month_start(col: str) -> F.Column:
    """Midnight of the first day of the month, as a zone-free timestamp."""
    return F.trunc(F.to_date(col), "month").cast("timestamp_ntz")


def rating_features(ratings: DataFrame, customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Per de-duplicated rating in 1..5: the customer's profile and billing record as of
    the start of the rating's month (versions updated earlier, or without a time)."""
    r = (distinct_rows(ratings).where(F.col("rating").between(1, 5))
         .select("rating_id", "customer_id", "rating", "created_at",
                 _month_start("created_at").alias("month")))
    # Billing record per customer and month of change, accumulated month by month.
    # A bill version counts from the start of the month after its update, so a rating
    # only sees versions updated before its own month began.
    monthly = (billing.where(F.col("updated_at").isNotNull())
               .groupBy("customer_id", F.add_months(F.trunc(F.to_date("updated_at"), "month"), 1)
                        .cast("timestamp_ntz").alias("month"))
               .agg(F.count(F.lit(1)).alias("versions"), F.count_if(is_late()).alias("late_versions")))
    profile_events = (customers.select(
        "customer_id", "value_segment", "connection_type", "updated_at", "batch_id",
        F.coalesce(F.add_months(F.trunc(F.to_date("updated_at"), "month"), 1).cast("timestamp_ntz"),
                   F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("month")))
    profile_events = latest_per_key(profile_events, ["customer_id", "month"]).select(
        "customer_id", "month", "value_segment", "connection_type")
    keys = r.select("customer_id", "month").distinct()
    timeline = (keys.withColumn("is_key", F.lit(True))
                .unionByName(monthly.withColumn("is_key", F.lit(False)), allowMissingColumns=True)
                .unionByName(profile_events.withColumn("is_key", F.lit(False)), allowMissingColumns=True))
    # Within a month, rating keys sort after the events effective from that month, so
    # each key sees every billing version and profile that took effect by its month start.
    w = Window.partitionBy("customer_id").orderBy("month", F.col("is_key").asc())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    state = timeline.select(
        "customer_id", "month", "is_key",
        F.sum(F.when(~F.col("is_key"), F.col("versions"))).over(upto).alias("v"),
        F.sum(F.when(~F.col("is_key"), F.col("late_versions"))).over(upto).alias("lv"),
        F.last("value_segment", ignorenulls=True).over(upto).alias("value_segment"),
        F.last("connection_type", ignorenulls=True).over(upto).alias("connection_type"),
    ).where("is_key")
    f = r.join(state, ["customer_id", "month"], "left")
    v = F.coalesce(F.col("v"), F.lit(0)).cast("double")
    lv = F.coalesce(F.col("lv"), F.lit(0)).cast("double")
    return f.select("rating_id", "customer_id", "rating", "created_at", "value_segment", "connection_type",
                    F.log1p(v).alias("log_history"), ((lv + 0.2) / (v + 1.0)).alias("late_rate"))


def low_rating_model(ratings: DataFrame, customers: DataFrame, billing: DataFrame,
                     model_path: str | None = None, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Probability that each rating created from ``cutoff`` on is low (1 or 2)."""
    feats = _written_once(rating_features(ratings, customers, billing), model_path).withColumn(
        "label", (F.col("rating") <= 2).cast("double"))
    before = ntz(cutoff)
    model, _ = fit_and_report(feats.where(F.col("created_at") < before), "rating_id",
                              ["log_history", "late_rate"], ["value_segment", "connection_type"], "label",
                              model_path)
    scored = model.transform(feats.where(F.col("created_at") >= before).drop("rating", "label"))
    return scored.select("rating_id", "created_at", _positive_probability(scored).alias("low_probability"))


def run_late_payment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_payment_model(read_table(spark, tables_dir, "billing"),
                              read_table(spark, tables_dir, "customer_information"),
                              model_path=workspace(spark, "late_payment_model"))


def run_low_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return low_rating_model(read_table(spark, tables_dir, "customer_rating"),
                            read_table(spark, tables_dir, "customer_information"),
                            read_table(spark, tables_dir, "billing"),
                            model_path=workspace(spark, "low_rating_model"))
