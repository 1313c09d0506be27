"""Prepare a training corpus: five stages from raw documents to balanced shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.benchmark_leaks import find_benchmark_leaks
from tidemark.llm.languages import fit_languages, predict_language
from tidemark.llm.mixing import mix_documents
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.shards import assign_shards
from tidemark.llm.tables import broadcast_if_small, stored
from tidemark.sources.tables import read_table

LEAK_WORDS = 4


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language isn't recognised, null and empty ones and those without letters among them.

    Languages are learnt from the rows with a `lang`. Without any, no text is recognised and all go.
    """
    return docs.where(~predict_language(F.col("text"), fit_languages(docs))["rejected"])


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = stored(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped_documents")
    return docs.join(broadcast_if_small(dropped), docs["doc_id"] == dropped["dropped_id"], "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Null, empty and blank texts are duplicates of nothing and stay. Rows that repeat a kept id stay with it.
    """
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least LEAK_WORDS words.

    Shorter items, such as the answer "Yes", occur in ordinary texts and tell nothing. Null
    and empty texts contain no item and stay.
    """
    items = read_table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(r"\S+")) >= LEAK_WORDS)
    return _without(docs, find_benchmark_leaks(docs, items))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target shares of tokens.

    A null source or language is a value of its own. Rows that share an id and all three are drawn together.
    """
    return mix_documents(docs).where("drawn").select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot`, replacing columns of these names. Rows that share an id share a shard."""
    return assign_shards(docs.drop("shard", "slot")).select("document.*", "shard", "slot")


STAGES = [
    ("languages", keep_recognised_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", draw_mixture),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, writing each one's result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
