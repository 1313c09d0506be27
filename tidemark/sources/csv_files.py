"""Records of large CSV files, each file parsed by many tasks.

A quoted field may hold line breaks, so a task that starts in the middle of a file can't tell
whether it stands inside a field. The files are therefore cut into pieces of whole lines, and
every piece is read twice: as if it began a record, and as if it began inside a quoted field.
Each reading tells whether a field is left open at the end. Chaining these answers in file order
shows where every piece really stands. Lines that end a record of an earlier piece then move
to that piece, and all pieces are parsed independently.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.csv_deltas import RECORD_SCHEMA, parse_lines, with_lines

LABEL_PATTERN = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})"

PIECE_SCHEMA = ("file_key string, block long, part long, content string, first_row array<string>, records long, "
                "open boolean, inner_records long, inner_open boolean, inner_end long")

_END = "end"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _outline(text: str, inside: bool) -> tuple[int, bool, int | None, list[str] | None]:
    """How ``text`` reads from a record's start, or from inside a quoted field.

    Returns the records that begin in it, whether its last field stays open, the length of
    the lines that end the earlier record (None if they don't end it), and its first record.
    """
    csv.field_size_limit(sys.maxsize)
    taken = -1 if inside else 0

    def lines() -> Iterator[str]:
        nonlocal taken
        for line in io.StringIO(('"' if inside else "") + text + "\n", newline=""):
            taken += len(line)
            yield line
        yield _END  # a record of its own, unless a field is still open

    if inside and '"' not in text:
        return 0, True, None, None
    end, records, first, last = None, 0, None, None
    for row in csv.reader(lines()):
        if inside and end is None:
            end = taken
            continue
        records += bool(row)
        first, last = first or row, row
    if last is None:  # the earlier record took in everything
        return 0, True, None, None
    still_open = last != [_END]
    records -= not still_open
    return records, still_open, end, first if records else None


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, before = 0, None
    for pdf in batches:
        rows = []
        for place, lines in pdf.groupby(["file_key", "block"], sort=False)["value"]:
            text = "\n".join(lines)
            if place != before and place[1] == 0:
                text = text.removeprefix("\ufeff")
            part, before = part + 1, place
            records, still_open, _, first = _outline(text, inside=False)
            inner_records, inner_open, inner_end, _ = _outline(text, inside=True)
            rows.append((*place, part, text, first, records, still_open, inner_records, inner_open, inner_end))
        if rows:
            out = pd.DataFrame(rows, columns=["file_key", "block", "part", "content", "first_row", "records", "open",
                                              "inner_records", "inner_open", "inner_end"])
            yield out.astype({"inner_end": "Int64"})


def file_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of the files under ``path``: at most one Arrow batch of lines each, in order of ``block`` and ``part``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_key"), F.col("_metadata.file_block_start").alias("block"), "value")
    return lines.mapInPandas(_pieces, PIECE_SCHEMA)


def piece_starts(pieces: DataFrame) -> DataFrame:
    """Where each piece stands in its file, from the readings of all pieces before it.

    ``inside`` tells whether it begins in a quoted field, ``owner`` then names the piece where
    that record began; ``begun`` counts the records that begin in it, ``first_record`` numbers them.
    """
    in_order = Window.partitionBy("file_key").orderBy("block", "part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A piece keeps the state it is entered with, turns it round, or always ends in the same one.
    turned = F.sum((F.col("open") & ~F.col("inner_open")).cast("int")).over(in_order)
    settled = F.when(F.col("open") == F.col("inner_open"), F.struct(F.col("open").cast("int").alias("state"), "turned"))
    unfinished = F.raise_error(F.concat(F.lit("header does not end in the first lines of "), "file_key"))
    header = F.when((F.col("first_record") == 0) & (F.col("begun") > 0), F.when(
        (F.col("records") == 1) & F.col("open"), unfinished.cast("array<string>")).otherwise(F.col("first_row")))
    return (
        pieces.select("file_key", "block", "part", "first_row", "records", "open", "inner_records", "inner_open")
        .withColumn("turned", turned)
        .withColumn("settled", F.last(settled, ignorenulls=True).over(earlier))
        .withColumn("inside", (F.coalesce("settled.state", F.lit(0)) + F.lag("turned", 1, 0).over(in_order)
                               - F.coalesce("settled.turned", F.lit(0))) % 2 == 1)
        .withColumn("begun", F.when(F.col("inside"), F.col("inner_records")).otherwise(F.col("records")))
        .withColumn("first_record", F.coalesce(F.sum("begun").over(earlier), F.lit(0)))
        .withColumn("owner", F.last(F.when(F.col("begun") > 0, F.struct("block", "part")), ignorenulls=True).over(earlier))
        .withColumn("header", F.max(header).over(Window.partitionBy("file_key")))
        .select("file_key", "block", "part", "inside", "begun", "first_record", "owner", "header")
    )


def read_csv_records(spark: SparkSession, path: str, table: str, pieces_path: str,
                     label_pattern: str = LABEL_PATTERN) -> DataFrame:
    """One row per record of the CSV files under ``path``, as ``csv_deltas.split_files`` gives them.

    The pieces are written to ``pieces_path`` first, so that both looks at them see the same cuts.
    The batch label is taken from the file's name by ``label_pattern``. Blank lines are no records,
    and an empty file gives none. A header must end within a file's first piece. A record has to fit in
    a task's memory, a file doesn't.
    """
    file_pieces(spark, path).write.mode("overwrite").parquet(pieces_path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(pieces_path)
    placed = pieces.select("file_key", "block", "part", "content", "inner_end").join(
        piece_starts(pieces), ["file_key", "block", "part"])
    ends = (
        placed.where("inside")
        .select("file_key", "owner.*", F.struct(
            F.col("block").alias("at"), F.col("part").alias("nth"),
            F.expr("if(inner_end IS NULL, content, left(content, inner_end - 1))").alias("text")).alias("end"))
        .groupBy("file_key", "block", "part")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("end")), lambda e: e["text"]), "\n").alias("ending"))
    )
    own = F.expr("if(inside, substring(content, inner_end + 1), content)")
    return with_lines(
        placed.where("begun > 0").join(ends, ["file_key", "block", "part"], "left")
        .select("file_key", F.lit(table).alias("table_name"),
                F.regexp_extract("file_key", label_pattern, 1).alias("batch_label"),
                "first_record", "header", F.concat_ws("\n", own, "ending").alias("content"))
    ).mapInPandas(parse_lines, RECORD_SCHEMA)
