"""Mix documents to target shares of tokens by source, language and topic.

Iterative proportional fitting rakes the token totals of all (source, language, topic)
cells until every marginal meets its target, never above what a cell holds. The ratio of a
cell's fitted to its actual tokens is the probability with which its documents are drawn.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.tables import broadcast_if_small, stored
from tidemark.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
#: First matching pattern names the topic of a text; any other text is "general". Patterns start
#: with the characters they look for, so that most positions fail at once.
TOPICS = {
    "legal": r"(?i)(?=[clw])\b(?:licen[cs]e|copyright|warranty|lizenz|licencia)\b",
    "contacts": r"@(?<=[\w.]@)[\w-]+\.\w",
    "tables": r"\s\|\s",
    "figures": r"\d{3}",
}
#: Share of all tokens that the mixture aims at.
BUDGET = 0.5
#: Without targets, shares are the corpus shares to this power, which lifts small groups.
FLATTENING = 0.7
TOLERANCE = 0.002
MAX_ROUNDS = 30
SEED = 17


def topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    named = F.lit("general")
    for name, pattern in reversed(topics.items()):
        named = F.when(text.rlike(pattern), name).otherwise(named)
    return named


def flattened_targets(cells: DataFrame, dimension: str, power: float = FLATTENING) -> DataFrame:
    """Target share of every value of a dimension, from its share of the tokens."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("n_tokens"), F.lit(power)).alias("share"))
    whole = totals.agg(F.sum("share")).first()[0]
    return totals.select(dimension, (F.col("share") / F.lit(whole)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], budget: float = BUDGET) -> DataFrame:
    """Fit `n_fitted` tokens per cell so that each dimension's sums follow its target shares.

    `cells` has the dimensions and `n_tokens`; each target has its dimension and `share`.
    A value without a target gets nothing. A cell never gets more than it holds, so a
    target beyond the supply is met as far as that goes.
    """
    fitted = cells.withColumn("n_fitted", F.col("n_tokens") * budget)
    fitted = fitted.withColumn("aim", F.lit((cells.agg(F.sum("n_tokens")).first()[0] or 0) * budget).cast("double"))
    for name, shares in targets.items():
        shares = shares.select(F.col(name).alias("value"), F.col("share").alias(f"share_{name}"))
        fitted = fitted.join(shares, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")
    fitted = stored(fitted.fillna(0.0, [f"share_{name}" for name in targets]), "mixture_cells")
    for _ in range(MAX_ROUNDS):
        raked = fitted.withColumn("before", F.col("n_fitted"))
        for name in targets:
            ratio = F.col("aim") * F.col(f"share_{name}") / F.sum("n_fitted").over(Window.partitionBy(name))
            raked = raked.withColumn("n_fitted", F.least("n_tokens", F.col("n_fitted") * F.when(ratio.isNull(), 0.0).otherwise(ratio)))
        raked = stored(raked, "mixture_cells")
        change = raked.agg(F.sum(F.abs(F.col("n_fitted") - F.col("before"))) / F.max("aim")).first()[0]
        fitted = raked.drop("before")
        if change is None or change <= TOLERANCE:
            break
    return fitted


def target_gaps(fitted: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """What a fit of `rake` leaves open: `dimension`, `value`, tokens `wanted` and `fitted` where they differ.

    Targets beyond the supply and a fit that ran out of rounds show here.
    """
    rows = None
    for name in targets:
        sums = fitted.groupBy(F.lit(name).alias("dimension"), F.col(name).alias("value")).agg(
            F.max(F.col("aim") * F.col(f"share_{name}")).alias("wanted"), F.sum("n_fitted").alias("fitted"))
        rows = rows.union(sums) if rows else sums
    return rows.where(F.abs(F.col("wanted") - F.col("fitted")) > F.greatest(F.lit(1.0), F.col("wanted") * 2 * TOLERANCE))


def mix_documents(
    documents: DataFrame, targets: Mapping[str, DataFrame] | None = None, budget: float = BUDGET, seed: int = SEED,
    topics: Column | None = None,
) -> DataFrame:
    """Give every document its calibrated probability and draw the mixture.

    Returns `document` (the whole input row), `topic`, `n_tokens` (words of the text),
    `probability` and `drawn`. The draw depends on `doc_id` and `seed` alone, so a rerun
    draws the same rows. `topics` is a column or expression that names each document's topic; without
    it, patterns in the text do. Null sources, languages and topics are values of their own; a text without
    words counts as one token. An empty table gives an empty result.
    """
    words = F.greatest(F.lit(1), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))).cast("double")
    topics = topic(F.coalesce("text", F.lit(""))) if topics is None else topics
    measured = documents.select(F.struct("*").alias("document"), "source", "lang", topics.alias("topic"), words.alias("n_tokens"))
    cells = stored(measured.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")), "mixture_cells")
    targets = targets or {name: flattened_targets(cells, name) for name in DIMENSIONS}
    rates = rake(cells, targets, budget).select(
        *(F.col(name).alias(f"cell_{name}") for name in DIMENSIONS), (F.col("n_fitted") / F.col("n_tokens")).alias("probability"))
    draw = F.shiftrightunsigned(F.xxhash64("document.doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    same = [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in DIMENSIONS]
    return measured.join(broadcast_if_small(rates), same).select(
        "document", "topic", "n_tokens", "probability", (draw < F.col("probability")).alias("drawn"))


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and draw of every row of the `documents` table."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("document.doc_id", "document.source", "document.lang", "topic", "n_tokens", "probability", "drawn")
