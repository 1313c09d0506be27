"""Sketch summaries of batches against exact figures."""

import datetime as dt

import pytest

from tests.helpers import data_dir
from tidemark.plans.service_pulse import SUMMARY_SCHEMA, service_pulse, store_summaries, summarise_batches
from tidemark.session import workspace


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_span_is_close_to_the_exact_figures(spark, tables):
    billing, ratings = (spark.read.parquet(f"{data_dir(tables)}/{t}.parquet") for t in ("billing", "customer_rating"))
    late = [(r.batch_id, r.customer_id, (r.payment_date - r.due_date).days) for r in
            billing.where("customer_id IS NOT NULL AND payment_date > due_date").collect()]
    rated = [(r.batch_id, r.rating) for r in ratings.where("rating IS NOT NULL").collect()]
    batches = sorted({r.batch_id for df in (billing, ratings) for r in df.select("batch_id").distinct().collect()})

    def check(value, values, share):
        if not values:
            return value is None
        below, upto = sum(v < value for v in values) / len(values), sum(v <= value for v in values) / len(values)
        return value in values and below <= share + 0.01 and upto >= share - 0.01

    got = service_pulse(summarise_batches(billing, ratings)).collect()
    assert len(got) == 3 * len(batches)
    for row in got[:: len(got) // 90 or 1]:
        at = batches.index(row.batch_id)
        span = set(batches[max(0, at - row.span + 1) : at + 1])
        exact = len({c for b, c, _ in late if b in span})
        assert abs(row.late_customers - exact) <= 0.05 * exact
        assert check(row.p90_days_late, [d for b, _, d in late if b in span], 0.9)
        assert check(row.median_rating, [r for b, r in rated if b in span], 0.5)


def test_a_batch_that_lands_again_replaces_its_summary(spark):
    day = dt.date(2024, 1, 10)
    bills = lambda *rows: spark.createDataFrame([(b, c, day, day + dt.timedelta(days=n)) for b, c, n in rows],
                                                "batch_id string, customer_id long, due_date date, payment_date date")
    ratings = spark.createDataFrame([], "batch_id string, rating int")
    path = workspace(spark, "pulse")
    store_summaries(summarise_batches(bills(("b1", 1, 5), ("b1", 2, 5), ("b2", 3, 1)), ratings), path)
    store_summaries(summarise_batches(bills(("b1", 9, 2)), ratings), path)
    got = service_pulse(spark.read.schema(SUMMARY_SCHEMA).parquet(path), [7]).orderBy("batch_id").collect()
    assert [tuple(r) for r in got] == [("b1", 7, 1.0, 2, None), ("b2", 7, 2.0, 2, None)]
