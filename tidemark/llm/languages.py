"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte n-grams, and a linear layer turns that
average into language scores. Both are trained by stochastic gradient descent in numpy on a
bounded sample of labelled texts. A temperature fitted on texts kept aside calibrates the
scores; texts scoring below nearly all correctly recognised ones are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from tidemark.llm.samples import held_out, sample_per_label
from tidemark.llm.subwords import ngram_counts
from tidemark.sources.tables import read_table

BUCKETS = 4096
NGRAMS = (2, 3)
DIMENSIONS = 16
#: About this many labelled texts per language are learnt from.
SAMPLE_ROWS = 600
EPOCHS = 30
BATCH_ROWS = 64
LEARNING_RATE = 1.0
#: Share of correctly recognised texts that may fall below the rejection threshold.
REJECTED = 0.001
UNKNOWN = "und"
PREDICTION = StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("rejected", BooleanType())
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs such as superscript digits and fractions are none."""
    return any(match[0].isalpha() for match in _LETTER_OR_NUMBER.finditer(text or ""))


def text_averages(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of n-gram weights of length one per text; zeros for an empty text.

    Square roots of frequencies keep a word repeated a thousand times from drowning the rest.
    """
    for counts in ngram_counts(texts, BUCKETS, NGRAMS):
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        logits = (averages @ self.embeddings @ self.weights + self.bias) / self.temperature
        exponents = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exponents / exponents.sum(axis=1, keepdims=True)


def train_language_model(averages: np.ndarray, languages: list[str], seed: int = 3) -> LanguageModel:
    """Train on four fifths of the rows and calibrate on the others."""
    names = sorted(set(languages))
    targets = np.eye(len(names))[[names.index(x) for x in languages]]
    random = np.random.default_rng(seed)
    order = random.permutation(len(targets))
    aside, learnt = order[: len(order) // 5], order[len(order) // 5 :]
    model = LanguageModel(names, random.normal(0, 1, (BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, len(names))), np.zeros(len(names)))
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for rows in np.array_split(random.permutation(learnt), -(-len(learnt) // BATCH_ROWS)):
            texts = averages[rows].astype(np.float32)
            error = (model.probabilities(texts) - targets[rows]) / len(rows)
            hidden = texts @ model.embeddings
            back = texts.T @ (error @ model.weights.T)
            model.weights -= rate * hidden.T @ error
            model.bias -= rate * error.sum(axis=0)
            model.embeddings -= rate * back
    if len(aside):
        held = averages[aside].astype(np.float32)
        losses = {}
        for temperature in np.geomspace(0.05, 8, 41):
            model.temperature = float(temperature)
            losses[model.temperature] = -np.log(np.maximum((model.probabilities(held) * targets[aside]).sum(axis=1), 1e-12)).mean()
        model.temperature = min(losses, key=losses.get)
        scores = model.probabilities(held)
        right = scores.max(axis=1)[scores.argmax(axis=1) == targets[aside].argmax(axis=1)]
        # Scores this low are as good as guesses, however few of the calibration texts have them.
        model.threshold = float(min(np.quantile(right, REJECTED), 0.5)) if len(right) else 0.0
    return model


def fit_languages(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn every non-null `lang` of `documents` from a sample of about `sample_rows` texts each."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for block in text_averages(batch["text"]) for row in block]
            yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "average": pa.array(rows, pa.binary())})

    rows = sample_per_label(labelled, "lang", sample_rows).select("text", "lang").mapInArrow(
        average, "lang string, average binary").toArrow().sort_by([("lang", "ascending"), ("average", "ascending")])
    if not len(rows):
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, 1)), np.zeros(1))
    # Half precision is enough for frequencies and keeps the sample small on the driver.
    averages = np.frombuffer(b"".join(x.as_buffer() for x in rows["average"]), np.float16).reshape(-1, BUCKETS)
    return train_language_model(averages, rows["lang"].to_pylist())


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of `lang_pred`, `score` (calibrated probability of that language) and `rejected`.

    A null text or one without a letter has language `und`, score 0 and is rejected.
    """

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.concatenate([np.zeros((0, len(model.languages))), *(model.probabilities(x) for x in text_averages(texts))])
        written = np.array([has_letter(text.as_py()) for text in texts], bool)
        best = np.where(written, scores.max(axis=1, initial=0), 0)
        names = np.where(written, np.array(model.languages, object)[scores.argmax(axis=1)], UNKNOWN)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(best), pa.array(~written | (best < model.threshold))],
            PREDICTION.fieldNames())

    return predict(text)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: `doc_id` and the fields of `predict_language`.

    Other columns are ignored; repeated rows are predicted alike.
    """
    return documents.select("doc_id", predict_language(F.col("text"), model).alias("p")).select("doc_id", "p.*")


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of the `documents` table, learnt from three quarters of it."""
    documents = read_table(spark, tables_dir, "documents")
    aside = held_out("doc_id", 4, 2)
    predicted = identify_languages(documents, fit_languages(documents.where(~aside)))
    return predicted.select("doc_id", aside.alias("held_out"), "lang_pred", "score", "rejected")
