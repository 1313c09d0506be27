"""DataFrame -> DataFrame operators. None of them does I/O or reads the clock."""

from tidemark.operators.aggregates import distinct_rows, distinct_with_copies, group_count, group_mean
from tidemark.operators.joins import join_lookup, join_on_key
from tidemark.operators.ordering import sort_report, top_k
from tidemark.operators.periods import attribute_periods
from tidemark.operators.snapshot import as_of, latest_per_key, merge_snapshot
from tidemark.operators.union import union_by_name

__all__ = [
    "as_of",
    "attribute_periods",
    "distinct_rows",
    "distinct_with_copies",
    "group_count",
    "group_mean",
    "join_lookup",
    "join_on_key",
    "latest_per_key",
    "merge_snapshot",
    "sort_report",
    "top_k",
    "union_by_name",
]
