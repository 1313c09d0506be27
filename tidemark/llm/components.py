"""Connected components of a large undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.tables import stored


def _join_on_a(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on `a`, where one value may have very many rows.

    The null-safe comparison makes Spark shuffle both sides for this join alone, although one
    of them is already grouped by `a`; only then can it split such a value over several tasks.
    """
    return left.join(right.withColumnRenamed("a", "same_a"), F.col("a").eqNullSafe(F.col("same_a"))).drop("same_a")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it can reach.

    `links` has two id columns `a` and `b`; order, repeats, self-links and nulls don't
    matter. Returns `id`, `component` for all ids but the smallest of each component.
    Each round first points larger neighbours at the smallest one, then smaller ones,
    so the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = _join_on_a(both.where("b > a"), smallest).select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = _join_on_a(larger, smallest).where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(smaller.union(smallest).distinct(), "links")
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
