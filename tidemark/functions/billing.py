"""Payment flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_time(payment_date: str = "payment_date", due_date: str = "due_date") -> Column:
    """True exactly when both dates are present and the bill was paid by its due date.

    Never null: a missing payment or due date makes the bill not on time, so an
    unpaid bill counts as late even before it falls due. Paying on the due date is
    on time.
    """
    return F.coalesce(F.col(payment_date) <= F.col(due_date), F.lit(False))


def is_late(payment_date: str = "payment_date", due_date: str = "due_date") -> Column:
    """The negation of :func:`on_time`; never null."""
    return ~on_time(payment_date, due_date)
