"""Typed loading of raw CSV deltas whose headers drift between files.

Input is one row per file: ``(file_key, table_name, batch_label, content)``, a table of
landed file contents. Files are spread over tasks; each
file's lines are read into records by Python's ``csv`` module inside
``mapInPandas`` (quoted fields may hold commas, line breaks and doubled quotes), and
everything after that runs as JVM expressions:

* columns are matched by header name, whatever their order; absent columns are null;
* the missing-value tokens become null; other text is kept exactly, padding included;
* whole numbers written as ``123.0`` are integers; dates are ``yyyy-MM-dd``;
  timestamps are ``yyyy-MM-dd HH:mm:ss`` with an optional fraction to microseconds
  and an optional UTC offset, which is converted to the wall time of the mark zone;
* a record whose field count differs from its header's, or with a non-null value
  that cannot be typed, is quarantined with its file and the reason.

Here one file is parsed by one task and many files parse in parallel. Files in storage,
however large, are split over tasks by ``sources.csv_files``.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import NULL_TOKENS, null_tokens_to_null
from tidemark.functions.time import MARK_ZONE

#: Expected columns and types of each table's CSV deltas; ``remarks`` passes through.
CSV_LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "billing": [("billing_id", "bigint"), ("customer_id", "bigint"), ("bill_amount", "double"),
                ("due_date", "date"), ("payment_date", "date"), ("created_at", "timestamp"),
                ("updated_at", "timestamp")],
    "customer_information": [("customer_id", "bigint"), ("value_segment", "string"),
                             ("connection_type", "string"), ("customer_name", "string"),
                             ("created_at", "timestamp"), ("updated_at", "timestamp")],
    "customer_rating": [("rating_id", "bigint"), ("customer_id", "bigint"), ("rating", "int"),
                        ("comment", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp")],
}

PASS_THROUGH = [("remarks", "string")]

RECORD_SCHEMA = ("file_key string, table_name string, batch_label string, record_no int, "
                 "header array<string>, fields array<string>")
_RECORD_COLUMNS = ["file_key", "table_name", "batch_label", "record_no", "header", "fields"]
#: Parsed records are handed on in frames of at most this many records, or about as many characters.
_BATCH_RECORDS, _BATCH_CHARACTERS = 5000, 4_000_000

_WHOLE = r"^\s*[+-]?\d+(\.0*)?\s*$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TS = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


class BadRecordsError(ValueError):
    """Raised in strict mode when a delta holds records that cannot be typed."""


# The record splitter runs in Python workers; shipping this module's functions by
# value means workers need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_lines(texts: DataFrame) -> DataFrame:
    """Lines of each row's ``content``, in order and with their line breaks, as :func:`parse_lines` takes them.

    A text reaches Python line by line, so its size doesn't matter there.
    """
    # Only the first line carries the header, so that it isn't copied for every line.
    return texts.select(
        "file_key", "table_name", "batch_label", "first_record", "header",
        F.posexplode(F.split(F.coalesce("content", F.lit("")), r"(?<=\n)")).alias("line_no", "line")
    ).withColumn("header", F.when(F.col("line_no") == 0, F.col("header")))


def parse_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of texts given by their lines; a text without a header starts with it."""
    csv.field_size_limit(sys.maxsize)  # the default refuses fields of over 131,072 characters
    text_no = 0

    def text_of(line) -> int:
        nonlocal text_no
        text_no += line.line_no == 0
        return text_no

    def records() -> Iterator[tuple]:
        for _, lines in itertools.groupby((line for pdf in batches for line in pdf.itertuples()), text_of):
            first = next(lines)
            parts = (part for line in itertools.chain([first], lines) for part in io.StringIO(line.line, newline=""))
            rows = (row for row in csv.reader(parts) if row)
            header = first.header
            if header is None:
                header = next(rows, [])
                rows = itertools.chain([header], rows)
            for number, row in enumerate(rows, first.first_record):
                yield first.file_key, first.table_name, first.batch_label, number, header, row

    out, size = [], 0
    for record in records():
        out.append(record)
        size += sum(map(len, record[-1]))
        if len(out) == _BATCH_RECORDS or size > _BATCH_CHARACTERS:
            yield pd.DataFrame(out, columns=_RECORD_COLUMNS)
            out, size = [], 0
    # An empty frame cannot carry the list columns through Arrow.
    if out:
        yield pd.DataFrame(out, columns=_RECORD_COLUMNS)


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per file_key (a key listed twice is the same file)."""
    return files.dropDuplicates(["file_key"])


def split_files(files: DataFrame) -> DataFrame:
    """One row per record with its file's header and raw fields; record 0 is the header itself."""
    content = F.when(F.startswith("content", F.lit("\ufeff")), F.expr("substring(content, 2)")).otherwise(F.col("content"))
    texts = distinct_files(files).select("file_key", "table_name", "batch_label", content.alias("content"),
                                         F.lit(0).alias("first_record"), F.lit(None).cast("array<string>").alias("header"))
    return with_lines(texts).mapInPandas(parse_lines, RECORD_SCHEMA)


def split_records(files: DataFrame) -> DataFrame:
    """One row per data record with its file's header and its raw fields."""
    return split_files(files).where("record_no > 0")


def header_line(content: str | Column = "content") -> Column:
    """The first line of a file, without its line break."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(F.substring_index(c, "\n", 1), "\r$", "")


def _raw(name: str) -> Column:
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))


def typed_value(raw: Column, kind: str, zone: str = MARK_ZONE) -> Column:
    """Type one CSV field; null when it is missing or cannot be typed."""
    v = null_tokens_to_null(raw, NULL_TOKENS)
    if kind in ("bigint", "int"):
        whole = F.regexp_extract(F.trim(v), r"^([+-]?\d+)", 1)
        return F.when(v.rlike(_WHOLE), whole.try_cast(kind))
    if kind == "double":
        return F.when(v.rlike(_NUMBER), v.try_cast("double"))
    if kind == "date":
        return F.when(v.rlike(_DATE), v.try_cast("date"))
    if kind == "timestamp":
        wall = F.regexp_extract(v, _TS, 1).try_cast("timestamp_ntz")
        offset = F.regexp_extract(v, _TS, 3)
        zoned = F.convert_timezone(F.when(offset == "Z", F.lit("UTC")).otherwise(offset), F.lit(zone), wall)
        return F.when(v.rlike(_TS), F.when(offset == "", wall).otherwise(zoned))
    return v


def type_records(records: DataFrame, layout: Sequence[tuple[str, str]],
                 pass_through: Sequence[tuple[str, str]] = PASS_THROUGH) -> DataFrame:
    """Typed columns of ``layout`` plus a ``reason`` (null for a good record)."""
    cols = list(layout) + [c for c in pass_through if c[0] not in dict(layout)]
    typed = {name: typed_value(_raw(name), kind) for name, kind in cols}
    bad = [F.when(null_tokens_to_null(_raw(name)).isNotNull() & typed[name].isNull(), F.lit(name))
           for name, _ in cols]
    bad_cols = F.filter(F.array(*bad), lambda x: x.isNotNull())
    reason = (F.when(F.size("fields") != F.size("header"), F.lit("field count"))
              .when(F.size(bad_cols) > 0, F.concat(F.lit("bad value: "), F.array_join(bad_cols, ","))))
    return records.select(*[typed[n].alias(n) for n, _ in cols], "file_key", "batch_label", "record_no",
                          "header", "fields", reason.alias("reason"))


def typed_deltas(files: DataFrame, table: str) -> DataFrame:
    """Every data record of ``table``'s CSV deltas, typed, with the ``reason`` of a bad one."""
    return type_records(split_records(files.where(F.col("table_name") == table)), CSV_LAYOUTS[table])


def split_good_and_bad(typed: DataFrame, table: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Good records with the table's columns, and quarantined ones with their raw fields.

    In strict mode any bad record raises :class:`BadRecordsError` instead.
    """
    names = [n for n, _ in CSV_LAYOUTS[table]] + [n for n, _ in PASS_THROUGH]
    good = typed.where(F.col("reason").isNull()).select(*names, "file_key", "batch_label")
    bad = typed.where(F.col("reason").isNotNull()).select("file_key", "batch_label", "record_no", "fields", "reason")
    if strict:
        sample = bad.limit(5).collect()
        if sample:
            raise BadRecordsError("; ".join(f"{r.file_key} record {r.record_no}: {r.reason}" for r in sample))
    return good, bad


def load_csv_deltas(files: DataFrame, table: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed good records and quarantined records of ``table``'s CSV deltas.

    Good rows carry the table's columns, ``remarks``, ``file_key`` and
    ``batch_label``; quarantined rows carry ``file_key``, ``batch_label``,
    ``record_no``, the raw ``fields`` and the ``reason``. Both parse the files when
    they are computed; to use both, land them (``plans.csv_loads.land_csv_deltas``).
    """
    return split_good_and_bad(typed_deltas(files, table), table, strict)


def header_drift(files: DataFrame) -> DataFrame:
    """Distinct header lines per table with the number of files using each."""
    return (distinct_files(files).groupBy("table_name", header_line().alias("header"))
            .agg(F.count(F.lit(1)).alias("file_count")).orderBy("table_name", "header"))


def validate_deltas(files: DataFrame) -> DataFrame:
    """Per file: record count, missing and extra columns, bad records and a status."""
    parts = []
    for table, layout in CSV_LAYOUTS.items():
        expected = F.array(*[F.lit(n) for n, _ in layout])
        records = split_files(files.where(F.col("table_name") == table))
        checked = type_records(records, layout, pass_through=())
        data = F.col("record_no") > 0
        per_file = checked.groupBy("file_key").agg(
            F.count_if(data).alias("records"), F.count_if(data & F.col("reason").isNotNull()).alias("bad_records"),
            F.first("header").alias("header_names"))
        parts.append(per_file.select(
            "file_key", F.lit(table).alias("table_name"), "records",
            F.array_sort(F.array_except(expected, F.col("header_names"))).alias("missing_columns"),
            F.array_sort(F.array_except(F.col("header_names"), expected)).alias("extra_columns"),
            "bad_records",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("records") == 0, "empty").when(F.col("bad_records") > 0, "bad")
              .when((F.size("missing_columns") > 0) | (F.size("extra_columns") > 0), "drift").otherwise("ok"))
    return out.withColumn("status", status)
