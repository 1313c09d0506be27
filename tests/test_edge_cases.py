"""Hand-sized histories pinning the null, tie and join rules of the reports."""

import datetime as dt

import pytest

from tidemark.functions.billing import on_time
from tidemark.operators.snapshot import latest_per_key
from tidemark.plans.reports import (
    avg_bill_by_tier,
    avg_rating_by_connection_full,
    late_payment_report,
)
from tidemark.plans.snapshots import current_bills, current_customers, current_plans

D = dt.date
T = dt.datetime

BILLING = [
    (1, 1, 100.0, D(2024, 1, 10), D(2024, 1, 15), T(2024, 1, 15), "b1"),   # superseded
    (1, 1, 110.0, D(2024, 1, 10), D(2024, 1, 10), T(2024, 1, 16), "b1"),   # paid on the due date
    (2, 1, 200.0, D(2024, 1, 10), None, T(2024, 1, 11), "b1"),             # unpaid is late
    (3, 1, None, D(2024, 1, 10), D(2024, 1, 11), T(2024, 1, 11), "b1"),    # counted, not averaged
    (4, 2, 40.0, D(2024, 1, 10), D(2024, 1, 9), T(2024, 1, 20), "b1"),     # loses to the null version
    (4, 2, 50.0, D(2024, 1, 10), D(2024, 1, 12), None, "b1"),              # null update time wins
    (5, 3, 70.0, D(2024, 1, 10), D(2024, 1, 12), T(2024, 1, 12), "b1"),    # customer without connection
    (6, 9, 999.0, D(2024, 1, 10), D(2024, 1, 12), T(2024, 1, 12), "b1"),   # no such customer
    (7, None, 30.0, D(2024, 1, 10), D(2024, 1, 12), T(2024, 1, 12), "b1"), # null joins null
    (8, 4, 80.0, None, D(2024, 1, 1), T(2024, 1, 12), "b1"),               # no due date, no plan
]
BILLING_SCHEMA = ("billing_id bigint, customer_id bigint, bill_amount double, due_date date, payment_date date, "
                  "updated_at timestamp_ntz, batch_id string")

CUSTOMERS = [
    (1, "Silver", "Prepaid", T(2024, 1, 1), "b1"),
    (1, "Gold", "Postpaid", T(2024, 1, 20), "b2"),   # applies to older bills too
    (2, "Silver", "Prepaid", T(2024, 1, 1), "b1"),
    (3, "Silver", None, T(2024, 1, 1), "b1"),
    (4, "Bronze", "Prepaid", T(2024, 1, 1), "b1"),
    (None, "Silver", "Prepaid", T(2024, 1, 1), "b1"),
]
CUSTOMER_SCHEMA = "customer_id bigint, value_segment string, connection_type string, updated_at timestamp_ntz, batch_id string"

PLANS = [("Gold", T(2024, 1, 1), "b1"), ("Gold", T(2024, 1, 5), "b2"), ("Silver", T(2024, 1, 1), "b1"),
         ("Platinum", T(2024, 1, 1), "b1")]
PLAN_SCHEMA = "tier string, updated_at timestamp_ntz, batch_id string"

RATINGS = [
    (1, 5, T(2024, 1, 2), "b1"), (1, 5, T(2024, 1, 2), "b2"),   # the same rating landed twice
    (1, 2, T(2024, 1, 3), "b1"), (2, 4, T(2024, 1, 2), "b1"), (2, None, T(2024, 1, 3), "b1"),
    (3, 1, T(2024, 1, 2), "b1"), (None, 2, T(2024, 1, 2), "b1"),
]
RATING_SCHEMA = "customer_id bigint, rating int, updated_at timestamp_ntz, batch_id string"


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(BILLING, BILLING_SCHEMA), spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA),
            spark.createDataFrame(PLANS, PLAN_SCHEMA), spark.createDataFrame(RATINGS, RATING_SCHEMA))


def test_late_payment_report(frames):
    billing, customers, _, _ = frames
    rows = late_payment_report(current_bills(billing), current_customers(customers)).collect()
    assert [tuple(r) for r in rows] == [(1, "Gold", "Postpaid", 2), (2, "Silver", "Prepaid", 1),
                                        (4, "Bronze", "Prepaid", 1)]


def test_avg_bill_by_tier(frames):
    billing, customers, plans, _ = frames
    rows = avg_bill_by_tier(current_bills(billing), current_customers(customers), current_plans(plans)).collect()
    assert [tuple(r) for r in rows] == [("Gold", 155.0), ("Silver", 50.0)]


def test_avg_rating_by_connection(frames):
    _, customers, _, ratings = frames
    rows = avg_rating_by_connection_full(ratings, customers).collect()
    assert [tuple(r) for r in rows] == [("Postpaid", 3.5), ("Prepaid", 3.0)]


def test_null_update_time_wins_unless_disabled(frames):
    billing = frames[0]
    assert current_bills(billing).where("billing_id = 4").first().bill_amount == 50.0
    assert latest_per_key(billing, "billing_id", nulls_win=False).where("billing_id = 4").first().bill_amount == 40.0


def test_on_time_is_never_null(frames):
    flags = {r.billing_id: r.ok for r in current_bills(frames[0]).select("billing_id", on_time().alias("ok")).collect()}
    assert flags[1] is True and flags[2] is False and flags[8] is False
    assert None not in flags.values()


def test_tie_on_update_time_goes_to_the_later_batch(spark):
    df = spark.createDataFrame([(1, 10.0, T(2024, 1, 1), "20240101_043000"), (1, 11.0, T(2024, 1, 1), "20240102_043000")],
                               "billing_id bigint, bill_amount double, updated_at timestamp_ntz, batch_id string")
    assert latest_per_key(df, "billing_id").first().bill_amount == 11.0
