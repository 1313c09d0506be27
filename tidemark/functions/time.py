"""Time handling: zone-free literals, batch labels and zone conversion.

All timestamps are ``TIMESTAMP_NTZ`` wall times. Nothing here depends on the
session time zone, so results are the same whatever the cluster is configured to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The mark of a table that was never extracted.
EPOCH = dt.datetime(1970, 1, 1)

#: Batch label layouts: compact for batch folders and marks, dashed for file names,
#: text for logs.
LABEL_FORMATS = {
    "compact": "yyyyMMdd_HHmmss",
    "dashed": "yyyy-MM-dd_HH-mm-ss",
    "text": "yyyy-MM-dd HH:mm:ss",
}

#: Zone the extraction marks are kept in.
MARK_ZONE = "Asia/Kolkata"


def ntz(value: dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def parse_ntz(value: dt.datetime | str) -> dt.datetime:
    """Normalise a Python-side timestamp parameter."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def format_label(value: dt.datetime, style: str = "compact") -> str:
    """Driver-side counterpart of :func:`batch_label` for a single run time."""
    python_formats = {
        "compact": "%Y%m%d_%H%M%S",
        "dashed": "%Y-%m-%d_%H-%M-%S",
        "text": "%Y-%m-%d %H:%M:%S",
    }
    return value.strftime(python_formats[style])


def batch_label(col: str | Column, style: str = "compact") -> Column:
    """Format a timestamp as a batch label; fractions of seconds are dropped."""
    # Taken from the text of the zone-free timestamp: formatting it as a date would shift
    # wall times that the session's zone skips.
    text = F.substring((F.col(col) if isinstance(col, str) else col).cast("timestamp_ntz").cast("string"), 1, 19)
    changes = {"compact": (" -:", "_"), "dashed": (" :", "_-"), "text": ("", "")}
    return F.translate(text, *changes[style])


def label_time(col: str | Column, style: str = "compact") -> Column:
    """Read a batch label back as a ``TIMESTAMP_NTZ`` (the run time it names)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp_ntz(c, F.lit(LABEL_FORMATS[style]))


def to_local_time(col: str | Column, zone: str = MARK_ZONE, source_zone: str = "UTC") -> Column:
    """Show a wall time of ``source_zone`` as the same instant in ``zone``, without zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), c)


def change_time(created: str = "created_at", updated: str = "updated_at") -> Column:
    """The later of the non-null creation and update times; null when both are null."""
    return F.greatest(F.col(created), F.col(updated))


def parse_timestamp(col: str | Column, strict: bool = True) -> Column:
    """Parse timestamp text (``yyyy-MM-dd HH:mm:ss`` with an optional fraction) as NTZ.

    Text with a UTC offset is read as that instant shown in the mark zone. With
    ``strict`` a non-null text that cannot be parsed fails the query, whatever the
    session's ANSI setting; otherwise it becomes null.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"
    wall = F.regexp_replace(F.regexp_extract(c, pattern, 1), "T", " ").try_cast("timestamp_ntz")
    offset = F.regexp_extract(c, pattern, 3)
    zone = F.when(offset == "Z", F.lit("UTC")).otherwise(offset)
    parsed = F.when(offset == "", wall).otherwise(F.convert_timezone(zone, F.lit(MARK_ZONE), wall))
    if not strict:
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("cannot parse timestamp: "), c)).cast("timestamp_ntz")
                  ).otherwise(parsed)


def wall_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall time, counted without any zone.

    Differences of these values are exact elapsed wall-clock times, unaffected by the
    session time zone or its daylight-saving gaps.
    """
    c = F.col(col) if isinstance(col, str) else col
    instant = F.make_timestamp(F.year(c), F.month(c), F.day(c), F.hour(c), F.minute(c),
                               F.date_part(F.lit("SECOND"), c), F.lit("UTC"))
    return F.unix_micros(instant)
