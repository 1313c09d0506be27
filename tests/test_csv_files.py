"""Large CSV files split over tasks, compared with Python's reading of each whole file."""

import csv
import io
import random

import pytest

from tidemark.plans.csv_loads import land_csv_files
from tidemark.session import workspace
from tidemark.sources.csv_files import read_csv_records


@pytest.fixture
def small_pieces(spark):
    """Cut files every few hundred bytes and pieces every three lines."""
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "100",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _made_up_file(draw: random.Random, rows: int) -> str:
    """Rating rows made up for the test, with line breaks and stray quotes in and between quoted fields."""
    cells = ["plain", '5" disk', '"quoted, with comma"', '"two\nlines"', '"said ""no""\n\n""never""\n"', '""', '"a"b"c',
             '"' + "long\n" * 30 + '"', '"\n,\n7,8,9\n"', "é\rü"]
    lines = ["rating_id,customer_id,comment"]
    for i in range(rows):
        lines.append(f"{i},{draw.randrange(9)},{draw.choice(cells)}" + draw.choice(["", "", "\r"]))
        if draw.random() < 0.1:
            lines.append("")
    return "\n".join(lines) + draw.choice(["", "\n"])


def test_split_files_equal_whole_files(spark, small_pieces, tmp_path):
    draw = random.Random(11)
    contents = {f"customer_rating_2024-01-0{i}_04-30-00_1.csv": _made_up_file(draw, rows)
                for i, rows in enumerate([200, 90, 1, 0], start=1)}
    contents["customer_rating_2024-01-05_04-30-00_1.csv"] = "\ufeff\n\n\n\n\n\nrating_id\n1\n"
    contents["customer_rating_2024-01-06_04-30-00_1.csv"] = ""
    (tmp_path / "files").mkdir()
    for name, content in contents.items():
        (tmp_path / "files" / name).write_text(content, newline="")
    pieces = str(tmp_path / "pieces")
    got = read_csv_records(spark, str(tmp_path / "files"), "customer_rating", pieces).collect()
    want = []
    for name, content in contents.items():
        rows = [row for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if row]
        want += [(name, name[16:35], i, rows[0], row) for i, row in enumerate(rows)]
    assert sorted((r.file_key.rsplit("/", 1)[1], r.batch_label, r.record_no, r.header, r.fields) for r in got) == sorted(want)
    assert spark.read.parquet(pieces).where("file_key LIKE '%01-01%'").select("block").distinct().count() > 5


def test_landing_types_records_and_sets_bad_ones_aside(spark, small_pieces, tmp_path):
    lines = ["rating_id,comment,rating"] + [f'{i},"first\nsecond",{i % 5}' for i in range(300)] + ["x,,1", "1,2"]
    (tmp_path / "customer_rating_2024-01-01_04-30-00_1.csv").write_text("\n".join(lines))
    good, bad = land_csv_files(spark, str(tmp_path), "customer_rating", workspace(spark, "csv_files"))
    assert sorted((r.rating_id, r.comment, r.rating, r.batch_label) for r in good.collect()) == [
        (i, "first\nsecond", i % 5, "2024-01-01_04-30-00") for i in range(300)]
    assert {r.record_no: r.reason for r in bad.collect()} == {301: "bad value: rating_id", 302: "field count"}


def test_a_header_beyond_the_first_piece_is_refused(spark, small_pieces, tmp_path):
    (tmp_path / "a.csv").write_text('id,"' + "\n" * 20 + '"\n1,2\n')
    with pytest.raises(Exception, match="header does not end"):
        read_csv_records(spark, str(tmp_path), "billing", workspace(spark, "csv_files")).collect()
