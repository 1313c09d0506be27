"""Billing and rating reports over current state.

Every report that groups bills by a customer attribute first reduces the bills to
one row per ``customer_id`` (count, late count, amount sum and count), which Spark
does as a partial aggregate in each map task. A customer holding a large share of
all bills therefore never sends its bills through a shuffle or a join: only one row
per customer and task crosses the exchange, and the join to the customer snapshot
is between two frames with one row per customer. This is exact because the current
customer snapshot has a single row per ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.billing import is_late, on_time
from tidemark.operators.aggregates import distinct_rows, numeric_value
from tidemark.operators.joins import join_lookup, join_on_key
from tidemark.operators.ordering import top_k
from tidemark.plans.snapshots import _latest_sql, current_bills, current_customers, current_devices, current_plans
from tidemark.sources.tables import read_table


def _late_flag() -> Column:
    return F.when(is_late(), 1).otherwise(0)


def bill_totals_by_customer(bills: DataFrame) -> DataFrame:
    """Per ``customer_id`` (null is one group): bills, late bills, amount sum and count, last due date."""
    amount = numeric_value(bills, "bill_amount")
    return bills.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum(_late_flag()).cast("bigint").alias("late_bills"),
        F.sum(amount).alias("amount_sum"),
        F.count(amount).alias("amount_n"),
        F.max("due_date").alias("last_due_date"),
    )


def _with_customer(per_customer: DataFrame, customers: DataFrame, cols: list[str]) -> DataFrame:
    """Attach the current customer's columns to per-customer rows (inner, null matches null)."""
    return join_on_key(per_customer, customers.select("customer_id", *cols), "customer_id")


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total, count.cast("double"))


# --- bill-level views -------------------------------------------------------------


def on_time_flag(bills: DataFrame) -> DataFrame:
    """Every current bill with its never-null ``on_time`` flag."""
    return bills.select("billing_id", "due_date", "payment_date", on_time().alias("on_time"))


def bills_with_customers(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Every current bill joined to its current customer; clashing names get _x / _y."""
    return join_on_key(bills, customers, "customer_id")


def bills_with_plans(bills: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Every current bill with its customer's segment and the current plan of that tier."""
    b = bills.select("billing_id", "customer_id", "bill_amount")
    c = customers.select("customer_id", "value_segment")
    p = plans.select("tier", "plan_version", "monthly_fee")
    joined = join_lookup(join_on_key(b, c, "customer_id"), p, "value_segment", "tier")
    return joined.select("billing_id", "customer_id", "bill_amount", "value_segment", "tier",
                         "plan_version", "monthly_fee")


# --- the published reports --------------------------------------------------------


def late_payment_report(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Late current bills per (customer_id, value_segment, connection_type), most late first.

    Groups with a null among the three keys are dropped; customers without a late
    bill are absent. Ties on the count are ordered by customer_id.
    """
    late = (bills.where(is_late() & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("late_bills")))
    return late_payments_from_totals(late, customers)


def late_payments_from_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`late_payment_report` from the ``late_bills`` of each ``customer_id``."""
    late = totals.where("late_bills > 0").select("customer_id", F.col("late_bills").alias("late_payment_count"))
    cust = customers.select("customer_id", "value_segment", "connection_type").where(
        F.col("customer_id").isNotNull() & F.col("value_segment").isNotNull()
        & F.col("connection_type").isNotNull())
    return (late.join(cust, "customer_id")
            .select("customer_id", "value_segment", "connection_type", "late_payment_count")
            .orderBy(F.col("late_payment_count").desc(), F.col("customer_id").asc()))


def late_payers_top(bills: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the late-payment report, numbered in ``rank``."""
    report = late_payment_report(bills, customers)
    return top_k(report, k, "late_payment_count", descending=True, ties=["customer_id"], rank="rank")


def avg_bill_by_tier(bills: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Mean bill amount per plan tier, each current bill weighted equally."""
    return avg_bill_from_totals(bill_totals_by_customer(bills), customers, plans)


def avg_bill_from_totals(totals: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """:func:`avg_bill_by_tier` from the totals of each ``customer_id``."""
    per_tier = _tier_totals(totals, customers, plans)
    return (per_tier.select(F.col("tier").alias("plan_tier"),
                            _mean(F.col("amount_sum"), F.col("amount_n")).alias("average_bill_amount"))
            .orderBy("plan_tier"))


def _tier_totals(totals: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    per_customer = _with_customer(totals, customers, ["value_segment"])
    tiers = plans.select("tier")
    joined = join_lookup(per_customer, tiers, "value_segment", "tier").where(F.col("tier").isNotNull())
    return joined.groupBy("tier").agg(
        F.sum("bills").alias("bills"),
        F.sum("late_bills").alias("late_bills"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").alias("amount_n"),
    )


def late_rate_by_tier(bills: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Late share and mean bill per tier in one pass over the bills."""
    t = _tier_totals(bill_totals_by_customer(bills), customers, plans)
    return t.select(
        "tier",
        F.col("bills").cast("bigint").alias("bills"),
        F.col("late_bills").cast("bigint").alias("late_bills"),
        _mean(F.col("late_bills"), F.col("bills")).alias("late_share"),
        _mean(F.col("amount_sum"), F.col("amount_n")).alias("average_bill_amount"),
    ).orderBy("tier")


def late_payment_by_segment(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of current bills paid late per (value_segment, connection_type)."""
    per_customer = _with_customer(bill_totals_by_customer(bills), customers,
                                  ["value_segment", "connection_type"])
    g = (per_customer.where(F.col("value_segment").isNotNull() & F.col("connection_type").isNotNull())
         .groupBy("value_segment", "connection_type")
         .agg(F.sum("bills").cast("bigint").alias("bills"), F.sum("late_bills").cast("bigint").alias("late_bills")))
    return g.withColumn("late_share", _mean(F.col("late_bills"), F.col("bills"))).orderBy(
        "value_segment", "connection_type")


def customer_bill_summary(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: bill count, late count, total billed and latest due date."""
    per_customer = _with_customer(bill_totals_by_customer(bills), customers,
                                  ["value_segment", "connection_type"])
    return per_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "value_segment", "connection_type",
        F.col("bills").cast("bigint").alias("bills"),
        F.col("late_bills").cast("bigint").alias("late_bills"),
        F.when(F.col("amount_n") > 0, F.col("amount_sum")).alias("total_amount"),
        "last_due_date",
    ).orderBy("customer_id")


def monthly_billing(bills: DataFrame) -> DataFrame:
    """Per due month (yyyy-MM): bills, amount, unpaid and late counts."""
    amount = numeric_value(bills, "bill_amount")
    return (bills.where(F.col("due_date").isNotNull())
            .groupBy(F.date_format("due_date", "yyyy-MM").alias("due_month"))
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.sum(amount).alias("total_amount"),
                 F.count_if(F.col("payment_date").isNull()).alias("unpaid"),
                 F.count_if(is_late()).alias("late_bills"))
            .orderBy("due_month"))


def outstanding_balance_by_customer(bills: DataFrame, customers: DataFrame, day) -> DataFrame:
    """Per customer with unpaid current bills: how many, how much, and how much is overdue on ``day``.

    Unpaid means no payment date; overdue means unpaid with a due date before ``day``.
    Bills are reduced per customer before the join to the current customer.
    """
    d = F.lit(day.isoformat()).cast("date")
    amount = numeric_value(bills, "bill_amount")
    overdue = F.col("due_date").isNotNull() & (F.col("due_date") < d)
    per_customer = (bills.where(F.col("payment_date").isNull() & F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("unpaid_bills"),
                         F.sum(amount).alias("outstanding_amount"),
                         F.count_if(overdue).alias("overdue_bills"),
                         F.sum(F.when(overdue, amount)).alias("overdue_amount")))
    return (join_on_key(per_customer, customers.select("customer_id", "value_segment", "connection_type"),
                        "customer_id")
            .select("customer_id", "value_segment", "connection_type", "unpaid_bills", "outstanding_amount",
                    "overdue_bills", "overdue_amount")
            .orderBy(F.col("outstanding_amount").desc_nulls_last(), "customer_id"))


#: Payment delay classes of :func:`payment_delay_profile`, in display order.
DELAY_CLASSES = ("on time", "1-7 days", "8-30 days", "over 30 days", "unpaid", "no due date")


def delay_class() -> Column:
    """How late a bill was paid: on time, 1-7, 8-30 or over 30 days late, unpaid, no due date."""
    days = F.datediff(F.col("payment_date"), F.col("due_date"))
    return (F.when(F.col("payment_date").isNull(), "unpaid").when(F.col("due_date").isNull(), "no due date")
            .when(days <= 0, "on time").when(days <= 7, "1-7 days").when(days <= 30, "8-30 days")
            .otherwise("over 30 days"))


def payment_delay_profile(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Current bills and their amounts per customer segment and payment delay class."""
    amount = numeric_value(bills, "bill_amount")
    per_customer = bills.groupBy("customer_id", delay_class().alias("delay")).agg(
        F.count(F.lit(1)).alias("bills"), F.sum(amount).alias("amount"))
    joined = _with_customer(per_customer, customers, ["value_segment"])
    return (joined.where(F.col("value_segment").isNotNull()).groupBy("value_segment", "delay")
            .agg(F.sum("bills").cast("bigint").alias("bills"), F.sum("amount").alias("amount"))
            .orderBy("value_segment", "delay"))


# --- rating reports ---------------------------------------------------------------


def rating_totals_by_customer(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per ``customer_id`` (and ``by``): rating rows, non-null rating sum and count."""
    return ratings.groupBy("customer_id", *(by or [])).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )


def rating_by_connection(ratings: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean rating per non-null connection type of ratings joined to ``customers``.

    ``ratings`` should already be de-duplicated and ``customers`` hold one row per
    customer_id; both are grouped per customer before the join.
    """
    per_customer = _with_customer(rating_totals_by_customer(ratings), customers, ["connection_type"])
    return (per_customer.where(F.col("connection_type").isNotNull())
            .groupBy("connection_type")
            .agg(_mean(F.sum("rating_sum"), F.sum("rating_n")).alias("average_rating"))
            .orderBy("connection_type"))


def avg_rating_by_connection(ratings: DataFrame, customers: DataFrame, batch: str) -> DataFrame:
    """Mean rating per connection type over one run's rating and customer deltas.

    Only ratings and customers landed in ``batch`` take part, so ratings of
    customers not changed in that run are ignored. Identical rating rows count once.
    """
    r = ratings.where(F.col("batch_id") == batch).distinct()
    c = current_customers(customers.where(F.col("batch_id") == batch))
    return rating_by_connection(r, c)


def avg_rating_by_connection_full(ratings: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean rating per connection type over the whole de-duplicated rating history."""
    return rating_by_connection(distinct_rows(ratings), current_customers(customers))


def rating_distribution(ratings: DataFrame, customers: DataFrame) -> DataFrame:
    """Ratings of each value (null included) per connection type."""
    per_customer = _with_customer(rating_totals_by_customer(ratings, ["rating"]), customers,
                                  ["connection_type"])
    return (per_customer.where(F.col("connection_type").isNotNull())
            .groupBy("connection_type", "rating").agg(F.sum("rows").cast("bigint").alias("ratings"))
            .orderBy("connection_type", "rating"))


def rating_by_segment(ratings: DataFrame, customers: DataFrame) -> DataFrame:
    """Non-null rating count and mean per customer segment."""
    per_customer = _with_customer(rating_totals_by_customer(ratings), customers, ["value_segment"])
    return (per_customer.where(F.col("value_segment").isNotNull())
            .groupBy("value_segment")
            .agg(F.sum("rating_n").cast("bigint").alias("ratings"),
                 _mean(F.sum("rating_sum"), F.sum("rating_n")).alias("average_rating"))
            .orderBy("value_segment"))


def devices_by_brand(devices: DataFrame) -> DataFrame:
    """Current devices and distinct owners per non-null brand."""
    return (devices.where(F.col("brand").isNotNull()).groupBy("brand")
            .agg(F.count(F.lit(1)).alias("devices"), F.count_distinct("customer_id").alias("owners"))
            .orderBy("brand"))


def rating_batch_with_both(ratings: DataFrame, customers: DataFrame) -> str | None:
    """The latest batch in which a customer changed and also gave a rating.

    Picks a run whose rating report is not empty by construction (one scalar to the
    driver).
    """
    keys = ["batch_id", "customer_id"]
    both = ratings.select(*keys).distinct().join(customers.select(*keys).distinct(), keys)
    return both.agg(F.max("batch_id")).first()[0]


# --- runners ----------------------------------------------------------------------


#: Columns the billing reports read from each snapshot; the snapshots are pruned to
#: them before the latest version is picked.
BILL_COLUMNS = ("customer_id", "bill_amount", "due_date", "payment_date")
CUSTOMER_COLUMNS = ("value_segment", "connection_type")
PLAN_COLUMNS = ("plan_version", "monthly_fee")


def _bills_customers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (current_bills(read_table(spark, tables_dir, "billing"), columns=BILL_COLUMNS),
            current_customers(read_table(spark, tables_dir, "customer_information"), columns=CUSTOMER_COLUMNS))


def _bcp(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    bills, customers = _bills_customers(spark, tables_dir)
    return bills, customers, current_plans(read_table(spark, tables_dir, "plans"), columns=PLAN_COLUMNS)


def run_late_payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_payment_report(*_bills_customers(spark, tables_dir))


def run_late_payers_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_payers_top(*_bills_customers(spark, tables_dir), k=10)


def run_avg_bill_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_bill_by_tier(*_bcp(spark, tables_dir))


def run_late_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rate_by_tier(*_bcp(spark, tables_dir))


def run_late_payment_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_payment_by_segment(*_bills_customers(spark, tables_dir))


def run_customer_bill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_bill_summary(*_bills_customers(spark, tables_dir))


def run_monthly_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_billing(current_bills(read_table(spark, tables_dir, "billing"), columns=BILL_COLUMNS))


#: Day the outstanding balances are taken on: the first day after the landed year.
BALANCE_DAY = "2025-01-01"


def run_outstanding_balance_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    import datetime as dt

    return outstanding_balance_by_customer(*_bills_customers(spark, tables_dir), dt.date.fromisoformat(BALANCE_DAY))


def run_payment_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_delay_profile(*_bills_customers(spark, tables_dir))


def run_on_time_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_time_flag(current_bills(read_table(spark, tables_dir, "billing"), columns=BILL_COLUMNS))


def run_bills_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bills_with_customers(current_bills(read_table(spark, tables_dir, "billing")),
                                current_customers(read_table(spark, tables_dir, "customer_information")))


def run_bills_with_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bills_with_plans(*_bcp(spark, tables_dir))


def run_avg_rating_by_connection(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    ratings = read_table(spark, tables_dir, "customer_rating")
    customers = read_table(spark, tables_dir, "customer_information")
    if batch is None:
        batch = rating_batch_with_both(ratings, customers) or ""
    return avg_rating_by_connection(ratings, customers, batch)


def _ratings_customers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (distinct_rows(read_table(spark, tables_dir, "customer_rating")),
            current_customers(read_table(spark, tables_dir, "customer_information"), columns=CUSTOMER_COLUMNS))


def run_avg_rating_by_connection_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_by_connection(*_ratings_customers(spark, tables_dir))


def run_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_distribution(*_ratings_customers(spark, tables_dir))


def run_rating_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_by_segment(*_ratings_customers(spark, tables_dir))


def run_devices_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    devices = current_devices(read_table(spark, tables_dir, "device_information"), columns=("customer_id", "brand"))
    return devices_by_brand(devices)


# --- reference SQL (DuckDB, over views named like the tables) -----------------------

_CB = _latest_sql("billing", "billing_id")
_CC = _latest_sql("customer_information", "customer_id")
_CP = _latest_sql("plans", "tier")
_CD = _latest_sql("device_information", "device_id")
_LATE = "NOT COALESCE(payment_date <= due_date, FALSE)"
_DISTINCT_RATINGS = ("SELECT DISTINCT rating_id, customer_id, rating, comment, channel, created_at, updated_at "
                     "FROM customer_rating")

ON_TIME_FLAG_SQL = f"""
SELECT billing_id, due_date, payment_date, COALESCE(payment_date <= due_date, FALSE) AS on_time
FROM ({_CB}) b
"""

BILLS_WITH_CUSTOMERS_SQL = f"""
SELECT b.billing_id, b.customer_id, b.bill_amount, b.due_date, b.payment_date, b.billing_period,
       b.currency, b.notes, b.created_at AS created_at_x, b.updated_at AS updated_at_x, b.batch_id AS batch_id_x,
       c.value_segment, c.connection_type, c.customer_name, c.email, c.address,
       c.created_at AS created_at_y, c.updated_at AS updated_at_y, c.batch_id AS batch_id_y
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
"""

BILLS_WITH_PLANS_SQL = f"""
SELECT b.billing_id, b.customer_id, b.bill_amount, c.value_segment, p.tier, p.plan_version, p.monthly_fee
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN ({_CP}) p ON c.value_segment IS NOT DISTINCT FROM p.tier
"""

LATE_PAYMENT_REPORT_SQL = f"""
SELECT b.customer_id, c.value_segment, c.connection_type, COUNT(*) AS late_payment_count
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE {_LATE} AND b.customer_id IS NOT NULL AND c.value_segment IS NOT NULL AND c.connection_type IS NOT NULL
GROUP BY b.customer_id, c.value_segment, c.connection_type
ORDER BY late_payment_count DESC, customer_id
"""

LATE_PAYERS_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY late_payment_count DESC, customer_id) AS INTEGER) AS rank, *
FROM ({LATE_PAYMENT_REPORT_SQL}) r
ORDER BY rank LIMIT 10
"""

AVG_BILL_BY_TIER_SQL = f"""
SELECT p.tier AS plan_tier, AVG(b.bill_amount) AS average_bill_amount
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN ({_CP}) p ON c.value_segment IS NOT DISTINCT FROM p.tier
WHERE p.tier IS NOT NULL
GROUP BY p.tier ORDER BY plan_tier
"""

LATE_RATE_BY_TIER_SQL = f"""
SELECT p.tier, COUNT(*) AS bills, COUNT(*) FILTER (WHERE {_LATE}) AS late_bills,
       (COUNT(*) FILTER (WHERE {_LATE}))::DOUBLE / COUNT(*) AS late_share,
       AVG(b.bill_amount) AS average_bill_amount
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN ({_CP}) p ON c.value_segment IS NOT DISTINCT FROM p.tier
WHERE p.tier IS NOT NULL
GROUP BY p.tier ORDER BY p.tier
"""

LATE_PAYMENT_BY_SEGMENT_SQL = f"""
SELECT c.value_segment, c.connection_type, COUNT(*) AS bills, COUNT(*) FILTER (WHERE {_LATE}) AS late_bills,
       (COUNT(*) FILTER (WHERE {_LATE}))::DOUBLE / COUNT(*) AS late_share
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.value_segment IS NOT NULL AND c.connection_type IS NOT NULL
GROUP BY c.value_segment, c.connection_type ORDER BY 1, 2
"""

CUSTOMER_BILL_SUMMARY_SQL = f"""
SELECT b.customer_id, c.value_segment, c.connection_type, COUNT(*) AS bills,
       COUNT(*) FILTER (WHERE {_LATE}) AS late_bills, SUM(b.bill_amount) AS total_amount,
       MAX(b.due_date) AS last_due_date
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE b.customer_id IS NOT NULL
GROUP BY b.customer_id, c.value_segment, c.connection_type ORDER BY 1
"""

MONTHLY_BILLING_SQL = f"""
SELECT strftime(due_date, '%Y-%m') AS due_month, COUNT(*) AS bills, SUM(bill_amount) AS total_amount,
       COUNT(*) FILTER (WHERE payment_date IS NULL) AS unpaid,
       COUNT(*) FILTER (WHERE payment_date IS NULL OR payment_date > due_date) AS late_bills
FROM ({_CB}) b WHERE due_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

_RATING_BATCH = ("(SELECT MAX(r.batch_id) FROM customer_rating r JOIN customer_information c "
                 "ON r.batch_id = c.batch_id AND r.customer_id = c.customer_id)")

AVG_RATING_BY_CONNECTION_SQL = f"""
SELECT c.connection_type, AVG(r.rating) AS average_rating
FROM (SELECT DISTINCT * FROM customer_rating WHERE batch_id = {_RATING_BATCH}) r
JOIN ({_latest_sql("customer_information", "customer_id", f" WHERE batch_id = {_RATING_BATCH}")}) c
  ON r.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.connection_type IS NOT NULL
GROUP BY c.connection_type ORDER BY 1
"""

AVG_RATING_BY_CONNECTION_FULL_SQL = f"""
SELECT c.connection_type, AVG(r.rating) AS average_rating
FROM ({_DISTINCT_RATINGS}) r JOIN ({_CC}) c ON r.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.connection_type IS NOT NULL
GROUP BY c.connection_type ORDER BY 1
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT c.connection_type, r.rating, COUNT(*) AS ratings
FROM ({_DISTINCT_RATINGS}) r JOIN ({_CC}) c ON r.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.connection_type IS NOT NULL
GROUP BY c.connection_type, r.rating ORDER BY 1, 2
"""

RATING_BY_SEGMENT_SQL = f"""
SELECT c.value_segment, COUNT(r.rating) AS ratings, AVG(r.rating) AS average_rating
FROM ({_DISTINCT_RATINGS}) r JOIN ({_CC}) c ON r.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.value_segment IS NOT NULL
GROUP BY c.value_segment ORDER BY 1
"""

DEVICES_BY_BRAND_SQL = f"""
SELECT brand, COUNT(*) AS devices, COUNT(DISTINCT customer_id) AS owners
FROM ({_CD}) d WHERE brand IS NOT NULL GROUP BY brand ORDER BY brand
"""

OUTSTANDING_BALANCE_BY_CUSTOMER_SQL = f"""
SELECT b.customer_id, c.value_segment, c.connection_type, COUNT(*) AS unpaid_bills,
       SUM(b.bill_amount) AS outstanding_amount,
       COUNT(*) FILTER (WHERE b.due_date < DATE '{BALANCE_DAY}') AS overdue_bills,
       SUM(b.bill_amount) FILTER (WHERE b.due_date < DATE '{BALANCE_DAY}') AS overdue_amount
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE b.payment_date IS NULL AND b.customer_id IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY outstanding_amount DESC NULLS LAST, customer_id
"""

PAYMENT_DELAY_PROFILE_SQL = f"""
SELECT c.value_segment,
       CASE WHEN b.payment_date IS NULL THEN 'unpaid' WHEN b.due_date IS NULL THEN 'no due date'
            WHEN b.payment_date - b.due_date <= 0 THEN 'on time' WHEN b.payment_date - b.due_date <= 7 THEN '1-7 days'
            WHEN b.payment_date - b.due_date <= 30 THEN '8-30 days' ELSE 'over 30 days' END AS delay,
       COUNT(*) AS bills, SUM(b.bill_amount) AS amount
FROM ({_CB}) b JOIN ({_CC}) c ON b.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE c.value_segment IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""
