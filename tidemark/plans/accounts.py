"""Customer accounts month by month: statements, missing bills and joining cohorts.

Bills are reduced to one row per customer and month before any window or join, so an account
that owns a large share of them never reaches one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.aggregates import numeric_value
from tidemark.plans.snapshots import _latest_sql, current_bills, current_customers, current_plans
from tidemark.sources.tables import read_table

#: First and last month of the statements by default.
STATEMENT_SPAN = (dt.date(2024, 1, 1), dt.date(2024, 12, 1))
_MONTH_TEXT = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_of(col: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc((F.col(col) if isinstance(col, str) else col).cast("date"), "month")


def customer_statements(bills: DataFrame, customers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Monthly statement of every customer for the months ``first`` to ``last``.

    ``bills`` and ``customers`` hold current rows. A bill is charged in the month of its
    creation and paid in full in the month of its payment date; credits count as negative.
    Bills without customer, amount or creation time are ignored. A customer's statements
    begin with the first charge or payment and then cover every month, quiet ones included.
    Each closing balance is the next month's opening balance.
    """
    amount, none = F.col("amount"), F.lit(0.0)
    moves = F.array(
        F.struct(month_of("created_at").alias("month"), amount.alias("charged"), none.alias("paid")),
        F.struct(month_of("payment_date").alias("month"), none.alias("charged"), amount.alias("paid")))
    monthly = (
        bills.withColumn("amount", numeric_value(bills, "bill_amount").cast("double"))
        .where("customer_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL")
        .select("customer_id", F.inline(moves)).where(F.col("month").isNotNull() & (F.col("month") <= F.lit(last)))
        .groupBy("customer_id", "month").agg(F.sum("charged").alias("charged"), F.sum("paid").alias("paid")))
    # One row per customer and month with a movement; it also stands for the quiet months up to the next.
    months = Window.partitionBy("customer_id").orderBy("month")
    quiet_until = F.coalesce(F.add_months(F.lead("month").over(months), -1), F.lit(last))
    balances = (
        monthly.withColumn("closing", F.sum(F.col("charged") - F.col("paid")).over(months))
        .withColumn("opening", F.lag("closing", 1, 0.0).over(months)).withColumn("until", quiet_until)
        .where(F.col("until") >= F.lit(first)))
    named = balances.join(customers.select("customer_id", "customer_name", "address"), "customer_id", "left")
    shown = F.sequence(F.greatest("moved_in", F.lit(first)), F.col("until"), F.expr("INTERVAL '1' MONTH"))
    moved = F.col("month") == F.col("moved_in")
    money = lambda value: F.round(value, 2)
    return named.withColumnRenamed("month", "moved_in").select(
        "*", F.explode(shown).alias("month")).select(
        "customer_id", "month", "customer_name", "address",
        money(F.when(moved, F.col("opening")).otherwise(F.col("closing"))).alias("opening_balance"),
        money(F.when(moved, F.col("charged")).otherwise(0.0)).alias("charged"),
        money(F.when(moved, F.col("paid")).otherwise(0.0)).alias("paid"),
        money("closing").alias("closing_balance"))


def unbilled_months(bills: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Gaps between two billed months of a customer, with the fees lost at today's plan.

    All frames hold current rows. A customer is billed in a month if a bill has it as its
    ``billing_period``; periods that aren't written ``yyyy-MM`` are ignored. The fee is that
    of the plan named exactly like the customer's segment, else null.
    """
    number = F.left("billing_period", F.lit(4)).cast("int") * 12 + F.right("billing_period", F.lit(2)).cast("int") - 1
    text = lambda month: F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"))
    billed = (bills.where(F.col("customer_id").isNotNull() & F.col("billing_period").rlike(_MONTH_TEXT))
              .select("customer_id", number.alias("month")).distinct())
    later = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    gaps = billed.withColumn("next", later).where("next > month + 1").select(
        "customer_id", text(F.col("month") + 1).alias("from_month"), text(F.col("next") - 1).alias("to_month"),
        (F.col("next") - F.col("month") - 1).cast("int").alias("months"))
    fees = plans.select(F.col("tier").alias("value_segment"), "monthly_fee")
    return (gaps.join(customers.select("customer_id", "value_segment"), "customer_id", "left")
            .join(fees, "value_segment", "left")
            .select("customer_id", "from_month", "to_month", "months", "monthly_fee",
                    (F.col("months") * F.col("monthly_fee")).alias("lost_fees")))


def customer_cohorts(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Customers by month of joining, and how many of them were billed each number of months later.

    ``customers`` is the landed history: a customer joins in the month of the earliest
    creation time. ``bills`` holds current rows. Bills of unknown customers, without a creation
    time or from before the joining month are ignored; missing amounts add nothing.
    """
    joined = (customers.where("customer_id IS NOT NULL AND created_at IS NOT NULL").groupBy("customer_id")
              .agg(month_of(F.min("created_at")).alias("cohort_month")))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    billed = (bills.where("customer_id IS NOT NULL AND created_at IS NOT NULL")
              .groupBy("customer_id", month_of("created_at").alias("month"))
              .agg(F.sum(numeric_value(bills, "bill_amount")).alias("amount")))
    number = F.months_between("month", "cohort_month").cast("int")
    return (billed.join(joined, "customer_id").where("month >= cohort_month")
            .groupBy("cohort_month", number.alias("month_number"))
            .agg(F.count(F.lit(1)).alias("billed_customers"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("billed_amount"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "month_number", "customers", "billed_customers", "billed_amount"))


def run_customer_statements(spark: SparkSession, tables_dir: str, first: dt.date = STATEMENT_SPAN[0],
                            last: dt.date = STATEMENT_SPAN[1]) -> DataFrame:
    return customer_statements(
        current_bills(read_table(spark, tables_dir, "billing"),
                      columns=["customer_id", "bill_amount", "payment_date", "created_at"]),
        current_customers(read_table(spark, tables_dir, "customer_information"), columns=["customer_name", "address"]),
        first, last)


def run_unbilled_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unbilled_months(
        current_bills(read_table(spark, tables_dir, "billing"), columns=["customer_id", "billing_period"]),
        current_customers(read_table(spark, tables_dir, "customer_information"), columns=["value_segment"]),
        current_plans(read_table(spark, tables_dir, "plans"), columns=["monthly_fee"]))


def run_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohorts(
        read_table(spark, tables_dir, "customer_information"),
        current_bills(read_table(spark, tables_dir, "billing"), columns=["customer_id", "bill_amount", "created_at"]))


_BILLS = _latest_sql("billing", "billing_id")
_CUSTOMERS = _latest_sql("customer_information", "customer_id")

CUSTOMER_STATEMENTS_SQL = f"""
WITH bills AS (SELECT * FROM ({_BILLS}) WHERE customer_id IS NOT NULL AND bill_amount IS NOT NULL
               AND created_at IS NOT NULL),
moves AS (SELECT customer_id, date_trunc('month', created_at)::DATE AS month, bill_amount AS charged, 0 AS paid FROM bills
          UNION ALL
          SELECT customer_id, date_trunc('month', payment_date)::DATE, 0, bill_amount FROM bills
          WHERE payment_date IS NOT NULL),
months AS (SELECT unnest(generate_series(DATE '{STATEMENT_SPAN[0]}', DATE '{STATEMENT_SPAN[1]}', INTERVAL 1 MONTH))::DATE AS month)
SELECT m.customer_id, s.month, c.customer_name, c.address,
       round(coalesce(sum(charged - paid) FILTER (WHERE m.month < s.month), 0), 2),
       round(coalesce(sum(charged) FILTER (WHERE m.month = s.month), 0), 2),
       round(coalesce(sum(paid) FILTER (WHERE m.month = s.month), 0), 2), round(sum(charged - paid), 2)
FROM months s JOIN moves m ON m.month <= s.month LEFT JOIN ({_CUSTOMERS}) c ON c.customer_id = m.customer_id
GROUP BY 1, 2, 3, 4
"""

UNBILLED_MONTHS_SQL = f"""
WITH billed AS (SELECT DISTINCT customer_id, CAST(billing_period || '-01' AS DATE) AS month FROM ({_BILLS})
                WHERE customer_id IS NOT NULL AND regexp_full_match(billing_period, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
gaps AS (SELECT customer_id, month, lead(month) OVER (PARTITION BY customer_id ORDER BY month) AS later FROM billed)
SELECT g.customer_id, strftime(month + INTERVAL 1 MONTH, '%Y-%m'), strftime(later - INTERVAL 1 MONTH, '%Y-%m'),
       datediff('month', month, later) - 1, p.monthly_fee, (datediff('month', month, later) - 1) * p.monthly_fee
FROM gaps g LEFT JOIN ({_CUSTOMERS}) c ON c.customer_id = g.customer_id
LEFT JOIN ({_latest_sql("plans", "tier")}) p ON p.tier = c.value_segment
WHERE datediff('month', month, later) > 1
"""

CUSTOMER_COHORTS_SQL = f"""
WITH joined AS (SELECT customer_id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM customer_information
                WHERE created_at IS NOT NULL GROUP BY 1)
SELECT j.cohort_month, datediff('month', j.cohort_month, date_trunc('month', b.created_at)::DATE) AS month_number,
       (SELECT count(*) FROM joined k WHERE k.cohort_month = j.cohort_month),
       count(DISTINCT b.customer_id), coalesce(sum(b.bill_amount), 0)
FROM ({_BILLS}) b JOIN joined j ON j.customer_id = b.customer_id
WHERE date_trunc('month', b.created_at) >= j.cohort_month GROUP BY 1, 2
"""
