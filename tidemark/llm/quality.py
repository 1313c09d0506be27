"""Text quality by the votes of labelled neighbours in a latent-semantic space.

A text's n-gram counts, damped and weighted by rarity, are projected on the leading singular
vectors of a bounded sample of labelled texts. The labelled vectors go to every task, where
each text gets exact cosine products with all of them, block by block. Its nearest neighbours
vote with their similarity, and votes are weighted so that both labels start even. One more
coordinate is the share of words that repeat one of the two before, which n-grams don't show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.samples import held_out, sample_per_label
from tidemark.llm.shingles import text_blocks, word_hashes
from tidemark.llm.subwords import ngram_counts
from tidemark.sources.tables import read_table

BUCKETS = 2048
NGRAMS = (1, 3)
DIMENSIONS = 48
#: About this many labelled texts per label are neighbours.
SAMPLE_ROWS = 1500
NEIGHBOURS = 15
BLOCK_ROWS = 256
#: Scores from here on count as good.
GOOD = 0.3
#: Votes for good texts if there is nothing to compare.
EVEN = 0.5


@dataclass
class LabelledVectors:
    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, features: np.ndarray) -> np.ndarray:
        counts, repeats = features[:, :-1], features[:, -1:]
        return _normalised(np.hstack([_normalised(_normalised(np.log1p(counts) * self.rarity) @ self.projection), repeats]))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Share of the neighbours' votes that are for good quality."""
        similarity = np.maximum(self.latent(features) @ self.vectors.T, 0)
        nearest = np.argpartition(-similarity, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.take_along_axis(similarity, nearest, axis=1)
        votes = votes * np.where(self.labels == 1, 0.5 / max(1, (self.labels == 1).sum()), 0.5 / max(1, (self.labels == 0).sum()))[nearest]
        total = votes.sum(axis=1)
        good = (votes * self.labels[nearest]).sum(axis=1)
        return np.where(total > 0, good / np.where(total > 0, total, 1), EVEN)


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of n-gram counts per text, with the share of repeated words as last column."""
    repeats = np.zeros(len(texts))
    for first, data, offsets in text_blocks(texts):
        words, first_word = word_hashes(data, offsets)
        again = np.zeros(len(words) + 1)
        again[1:-1] += words[1:] == words[:-1]
        again[2:-1] += words[2:] == words[:-2]
        again = np.cumsum([0, *np.minimum(again, 1)])
        repeats[first : first + len(offsets) - 1] = np.diff(again[first_word]) / np.maximum(np.diff(first_word), 1)
    first = 0
    for counts in ngram_counts(texts, BUCKETS, NGRAMS, fold=False):
        yield np.column_stack([counts, repeats[first : first + len(counts)]])
        first += len(counts)


def fit_vectors(features: np.ndarray, labels: np.ndarray) -> LabelledVectors:
    """Latent-semantic vectors of labelled texts' features."""
    counts = features[:, :-1]
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    weighted = _normalised(np.log1p(counts) * rarity)
    # Eigenvectors of the bucket products are the right singular vectors, whatever the number of rows.
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    model = LabelledVectors(rarity, vectors[:, ::-1][:, :DIMENSIONS].copy(), np.zeros((0, DIMENSIONS + 1)), labels)
    model.vectors = model.latent(features)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LabelledVectors | None:
    """Vectors of about `sample_rows` texts per `quality` label; none if no text is labelled."""
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("id"), "quality")
    chosen = sample_per_label(known.withColumnRenamed("id", "doc_id"), "quality", sample_rows)
    # The sample's size is bounded by a parameter, so its ids can go to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float32).tobytes() for block in text_features(batch["text"]) for row in block]
            yield pa.RecordBatch.from_pydict({"quality": batch["quality"], "counts": pa.array(rows, pa.binary())})

    rows = texts.select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(count, "quality int, counts binary").toArrow()
    if not len(rows):
        return None
    rows = rows.sort_by([("quality", "ascending"), ("counts", "ascending")])
    counts = np.frombuffer(b"".join(x.as_buffer() for x in rows["counts"]), np.float32).reshape(-1, BUCKETS + 1)
    return fit_vectors(counts, rows["quality"].to_numpy())


def score_quality(documents: DataFrame, model: LabelledVectors | None) -> DataFrame:
    """Score the quality of every whole text from 0 to 1: `doc_id`, `score`, `predicted`.

    Other columns are ignored. Null and empty texts have no neighbours and score 0.5, and so
    does every text if nothing was labelled.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for counts in text_features(batch["text"]):
                for start in range(0, len(counts), BLOCK_ROWS):
                    block = counts[start : start + BLOCK_ROWS]
                    scores.append(model.scores(block) if model else np.full(len(block), EVEN))
            scores = np.clip(np.concatenate(scores), 0, 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "score": pa.array(scores), "predicted": pa.array((scores >= GOOD).astype(np.int32))})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of the `documents` table, learnt from four fifths of the `labels`."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    aside = held_out("doc_id", 5, 0)
    scored = score_quality(documents, learn_quality(documents, labels.where(~aside)))
    return scored.select("doc_id", aside.alias("held_out"), "score", "predicted")
