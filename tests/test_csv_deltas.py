"""CSV delta typing, checked against a plain-Python reading of the same files."""

import csv
import datetime as dt
import io

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.session import workspace
from tidemark.sources.csv_deltas import BadRecordsError, header_drift, load_csv_deltas, parse_lines, validate_deltas

NULLS = {"", "NA", "NULL", "None", "nan"}
TYPES = {
    "billing": {"billing_id": "int", "customer_id": "int", "bill_amount": "float", "due_date": "date",
                "payment_date": "date", "created_at": "ts", "updated_at": "ts", "remarks": "str"},
    "customer_information": {"customer_id": "int", "value_segment": "str", "connection_type": "str",
                             "customer_name": "str", "created_at": "ts", "updated_at": "ts", "remarks": "str"},
    "customer_rating": {"rating_id": "int", "customer_id": "int", "rating": "int", "comment": "str",
                        "created_at": "ts", "updated_at": "ts", "remarks": "str"},
}


def _value(text, kind):
    if text is None or text in NULLS:
        return None
    if kind == "int":
        f = float(text)
        if f != int(f) or "e" in text.lower():
            raise ValueError(text)
        return int(text.strip().split(".")[0])
    if kind == "float":
        return float(text)
    if kind == "date":
        return dt.date.fromisoformat(text)
    if kind == "ts":
        wall, offset = text, None
        if len(text) > 6 and text[-6] in "+-" and text[-3] == ":":
            wall, offset = text[:-6], text[-6:]
        value = dt.datetime.strptime(wall, "%Y-%m-%d %H:%M:%S.%f" if "." in wall else "%Y-%m-%d %H:%M:%S")
        if offset:
            sign = 1 if offset[0] == "+" else -1
            shift = dt.timedelta(hours=int(offset[1:3]), minutes=int(offset[4:6])) * sign
            value = value - shift + dt.timedelta(hours=5, minutes=30)
        return value
    return text


def brute_force(files, table):
    good, seen = [], set()
    for key, tname, label, content in files:
        if tname != table or key in seen:
            continue
        seen.add(key)
        rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        if not rows:
            continue
        header = rows[0]
        for rec in rows[1:]:
            if len(rec) != len(header):
                continue
            raw = dict(zip(header, rec))
            try:
                values = tuple(_value(raw.get(c), k) for c, k in TYPES[table].items())
            except ValueError:
                continue
            good.append(values + (key, label))
    return sorted(good, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(TYPES))
def test_loader_matches_plain_python(spark, tables, table):
    files_df = spark.read.parquet(f"{data_dir(tables)}/delta_files.parquet")
    files = [tuple(r) for r in files_df.select("file_key", "table_name", "batch_label", "content").collect()]
    good, _ = load_csv_deltas(files_df, table)
    assert sorted((tuple(r) for r in good.collect()), key=repr) == brute_force(files, table)


# Made-up delta files for the test: drifting headers, quoting, tokens and bad records.
FILES = [
    ("landing/billing/billing_2024-01-02_04-30-00_1.csv", "billing", "2024-01-02_04-30-00",
     'billing_id,customer_id,bill_amount,due_date,payment_date,created_at,updated_at\n'
     '1,10.0,5.5,2024-01-10,NA,2024-01-01 10:00:00,2024-01-01 10:00:00.123456\n'
     '2,NULL,6,2024-01-10,2024-01-09,2024-01-01 10:00:00+05:30,None\n'),
    ("landing/billing/billing_2024-01-03_04-30-00_2.csv", "billing", "2024-01-03_04-30-00",
     'billing_id,updated_at,bill_amount,customer_id,remarks\n'
     '3,2024-01-02 00:00:00,7.25,11,"said ""hi"", then\nleft"\n'
     '4,2024-13-45 25:61:00,1,11,\n'
     '5,2024-01-02 00:00:00,1\n'),
    ("landing/billing/billing_2024-01-04_04-30-00_3.csv", "billing", "2024-01-04_04-30-00",
     'billing_id,customer_id,bill_amount\n'),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES * 2, "file_key string, table_name string, batch_label string, content string")


def test_header_drift_quotes_and_tokens(files):
    good, bad = load_csv_deltas(files, "billing")
    rows = {r.billing_id: r for r in good.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].customer_id == 10 and rows[1].payment_date is None
    assert rows[1].updated_at == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert rows[2].customer_id is None and rows[2].created_at == dt.datetime(2024, 1, 1, 10, 0)
    assert rows[3].remarks == 'said "hi", then\nleft' and rows[3].due_date is None
    reasons = {r.record_no: r.reason for r in bad.collect()}
    assert reasons == {2: "bad value: updated_at", 3: "field count"}


def test_strict_mode_raises(files):
    with pytest.raises(BadRecordsError):
        load_csv_deltas(files, "billing", strict=True)


def test_header_drift_and_validation(files):
    drift = {(r.table_name, r.header): r.file_count for r in header_drift(files).collect()}
    assert len(drift) == 3 and set(drift.values()) == {1}
    status = {r.file_key.rsplit("_", 1)[-1]: (r.records, r.bad_records, r.status, r.missing_columns, r.extra_columns)
              for r in validate_deltas(files).collect()}
    assert status["1.csv"] == (2, 0, "ok", [], [])
    assert status["2.csv"][:3] == (3, 2, "bad")
    assert status["2.csv"][4] == ["remarks"]
    assert status["3.csv"][:3] == (0, 0, "empty")


EXPECTED = {
    "billing": ["billing_id", "customer_id", "bill_amount", "due_date", "payment_date", "created_at", "updated_at"],
    "customer_information": ["customer_id", "value_segment", "connection_type", "customer_name", "created_at",
                             "updated_at"],
    "customer_rating": ["rating_id", "customer_id", "rating", "comment", "created_at", "updated_at"],
}


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_validation_matches_plain_python(spark, tables):
    files_df = spark.read.parquet(f"{data_dir(tables)}/delta_files.parquet")
    want = {}
    for key, table, _, content in files_df.select("file_key", "table_name", "batch_label", "content").collect():
        rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header, records = rows[0], rows[1:]
        kinds = {c: k for c, k in TYPES[table].items() if c in EXPECTED[table]}
        bad = 0
        for rec in records:
            if len(rec) != len(header):
                bad += 1
                continue
            try:
                [_value(v, kinds[c]) for c, v in zip(header, rec) if c in kinds]
            except ValueError:
                bad += 1
        missing = sorted(set(EXPECTED[table]) - set(header))
        extra = sorted(set(header) - set(EXPECTED[table]))
        status = "empty" if not records else "bad" if bad else "drift" if missing or extra else "ok"
        want[key] = (len(records), missing, extra, bad, status)
    got = {r.file_key: (r.records, r.missing_columns, r.extra_columns, r.bad_records, r.status)
           for r in validate_deltas(files_df).collect()}
    assert got == want


def test_single_file_scan_matches_plain_python(spark):
    from tidemark.plans.csv_loads import delta_scan, first_billing_file

    files_df = spark.read.parquet(f"{data_dir('sf0.1')}/delta_files.parquet")
    key = first_billing_file(files_df)
    files = [tuple(r) for r in files_df.where(F.col("file_key") == key)
             .select("file_key", "table_name", "batch_label", "content").collect()]
    want = sorted((r[:-2] for r in brute_force(files, "billing")), key=repr)
    assert sorted((tuple(r) for r in delta_scan(files_df, key, workspace(spark, "delta_scan")).collect()), key=repr) == want


# Generated rating rows (made up for the test) written as CSV with a shuffled header.
_text = st.text(st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x00"), max_size=12)
_rows = st.lists(st.tuples(st.integers(1, 10**12), st.one_of(st.none(), st.integers(1, 10**12)),
                           st.one_of(st.none(), st.integers(0, 10)), st.one_of(st.none(), _text),
                           st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1))),
                 min_size=0, max_size=8)


@settings(max_examples=10, deadline=None)
@given(_rows, st.permutations(["rating_id", "customer_id", "rating", "comment", "created_at"]))
def test_generated_files_round_trip(spark, rows, header):
    def cell(name, value):
        if value is None:
            return "NA"
        if name == "created_at":
            return value.isoformat(sep=" ")
        return str(value)

    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    names = ["rating_id", "customer_id", "rating", "comment", "created_at"]
    for row in rows:
        values = dict(zip(names, row))
        writer.writerow([cell(n, values[n]) for n in header])
    files = spark.createDataFrame([("k.csv", "customer_rating", "2024-01-01_00-00-00", out.getvalue())],
                                  "file_key string, table_name string, batch_label string, content string")
    good, bad = load_csv_deltas(files, "customer_rating")
    want = []
    for r in rows:
        comment = None if r[3] in NULLS else r[3]
        want.append((r[0], r[1], r[2], comment, r[4]))
    got = [(g.rating_id, g.customer_id, g.rating, g.comment, g.created_at) for g in good.collect()]
    assert bad.count() == 0
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_byte_order_mark_before_the_header_is_ignored(spark):
    content = "\ufeffbilling_id,customer_id\n7,8\n"
    files = spark.createDataFrame([("bom.csv", "billing", "2024-01-01_00-00-00", content)],
                                  "file_key string, table_name string, batch_label string, content string")
    good, _ = load_csv_deltas(files, "billing")
    assert [(r.billing_id, r.customer_id) for r in good.collect()] == [(7, 8)]


def test_records_are_handed_on_before_all_lines_are_read():
    taken = []

    def batches():
        for number in range(40):
            taken.append(number)
            lines = [f'{number},"two\n', 'lines"\n'] * 1000
            yield pd.DataFrame({"file_key": "f", "table_name": "t", "batch_label": "l", "first_record": 0, "header": None,
                                "line_no": range(number * 2000, number * 2000 + 2000), "line": lines})

    frames = parse_lines(batches())
    assert len(next(frames)) <= 5000 and len(taken) < 10
    assert [r for f in frames for r in f["fields"]][-1] == ["39", "two\nlines"]
