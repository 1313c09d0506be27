"""Column expressions used by the operators and reports."""

from tidemark.functions.billing import is_late, on_time
from tidemark.functions.text import canonical_text, null_tokens_to_null
from tidemark.functions.time import (
    EPOCH,
    batch_label,
    label_time,
    ntz,
    parse_timestamp,
    to_local_time,
)

__all__ = [
    "EPOCH",
    "batch_label",
    "canonical_text",
    "is_late",
    "label_time",
    "ntz",
    "null_tokens_to_null",
    "parse_timestamp",
    "on_time",
    "to_local_time",
]
