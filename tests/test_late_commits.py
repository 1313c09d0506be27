"""Comparing delivered ratings with landed ones."""

from tidemark.plans.late_commits import reconcile_ratings

SCHEMA = "rating_id bigint, customer_id bigint, rating int, comment string"


def test_only_missing_and_differing_ratings_are_reported(spark):
    delivered = spark.createDataFrame(
        [(1, 7, 5, "fine"), (1, 7, 5, "fine"), (2, 7, 4, None), (3, 7, 4, "a"), (3, 8, 4, "a"), (4, 1, 1, "x "),
         (None, 1, 1, "no id"), (6, None, None, None)], SCHEMA)
    landed = spark.createDataFrame(
        [(1, 7, 5, "fine"), (2, 7, 4, ""), (3, 7, 4, "a"), (4, 1, 2, "x"), (5, 1, 1, "late"), (5, 1, 1, "late"),
         (6, None, None, None)], SCHEMA)
    rows = {r.rating_id: tuple(r)[1:] for r in reconcile_ratings(delivered, landed).collect()}
    assert rows == {
        2: ("mismatch", ["comment"], 1, 1), 3: ("mismatch", ["customer_id"], 2, 1),
        4: ("mismatch", ["comment", "rating"], 1, 1), 5: ("not delivered", [], 0, 2)}
    assert {r.status for r in reconcile_ratings(delivered, landed.limit(0)).collect()} == {"not landed"}
