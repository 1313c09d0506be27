"""Reading a source table: a database over JDBC or a file-based table.

A JDBC source is read in parallel slices of a numeric column, cut where the database says
that they hold similar numbers of rows; a file source is split by Spark into ``spark.sql.files.maxPartitionBytes`` pieces. Either way the
result is the same bag of rows, whatever the split. A change predicate given with
``since``/``until`` is applied as a filter that Spark pushes into the source.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.incremental import changed_since

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def validate_identifier(name: str) -> str:
    """Reject table names that are not plain (optionally schema-qualified) identifiers."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def cut_query(table: str, column: str, slices: int) -> str:
    """Query for the least value of each of ``slices`` parts of a table with similar numbers of rows."""
    validate_identifier(table)
    validate_identifier(column)
    return (f"SELECT MIN({column}) AS cut FROM (SELECT {column}, NTILE({int(slices)}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) parts GROUP BY part")


def slice_predicates(column: str, cuts: Sequence[int]) -> list[str]:
    """Conditions that every row meets exactly one of, whatever its value; nulls go with the least values."""
    cuts = sorted(set(cuts))[1:]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def scan_source(
    spark: SparkSession,
    spec: Mapping[str, str],
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Read every column of a source described by ``spec``.

    ``spec["format"]`` is ``jdbc`` or a file format with ``path``. A database needs ``url`` and
    ``dbtable``; further options, such as ``user``, go to Spark's reader. With ``slice_column``
    (whole numbers) and ``slices`` the database is first asked where to cut, so that parallel
    reads get similar numbers of rows even if keys are bunched. Timestamps without zone are
    read as ``TIMESTAMP_NTZ``.
    """
    options = dict(spec)
    fmt = options.pop("format")
    if fmt == "jdbc":
        table = validate_identifier(options.pop("dbtable"))
        column, slices = options.pop("slice_column", None), int(options.pop("slices", 1))
        options.setdefault("preferTimestampNTZ", "true")
        if column and slices > 1:
            cuts = spark.read.format("jdbc").options(**options).option("query", cut_query(table, column, slices)).load()
            predicates = slice_predicates(column, [int(r[0]) for r in cuts.collect()])
            df = spark.read.jdbc(options.pop("url"), table, predicates=predicates, properties=options)
        else:
            df = spark.read.format("jdbc").options(**options).option("dbtable", table).load()
    else:
        path = options.pop("path")
        df = spark.read.format(fmt).options(**options).load(path)
    if since is not None:
        df = changed_since(df, since, until)
    return df


def open_sources(spark: SparkSession, sources: Mapping[str, DataFrame | Mapping[str, str]]) -> dict[str, DataFrame]:
    """Source tables by name, given as frames or as descriptions for :func:`scan_source`."""
    return {name: source if isinstance(source, DataFrame) else scan_source(spark, source) for name, source in sources.items()}
