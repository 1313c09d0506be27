"""Personal data by weak supervision: labelers vote, expectation-maximisation weighs them.

Exact patterns find e-mail addresses, IP addresses, card and phone numbers; these are always
reported. Looser patterns propose further spans, such as numbers without a country code. Three
labelers vote on every span: its strict format, a gazetteer of known prefixes and endings, and
the words before it. Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is. Callers can supply the gazetteer as a table. Those estimates label the spans from which a final classifier learns,
and the looser spans that it accepts are reported too.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: A match can only start where a run of digits starts, so the look-behind changes no result.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looser forms that the classifier decides on.
_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}[\x20]?(?:\(at\)|\[at\]|@)[\x20]?[\w-]{1,63}(?:(?:\.|[\x20]?(?:\(dot\)|\[dot\])[\x20]?)[\w-]{1,63}){1,8}"),
    "phone": re.compile(r"(?<![\w.+-])(?:\([0-9]{3}\)[\x20]?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])"),
}
_CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|login|adresse)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|tarjeta|carte|karte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|call|tel|mobile|cell|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\b"),
}
#: Without a table of the caller's: common top-level domains, first digits of card networks, and country or area openings.
GAZETTEER = {
    "email": re.compile(r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|info)$"),
    "ip": re.compile(r"^(?!0|255)"),
    "card": re.compile(r"^(?:3[47]|4|5[1-5]|6)"),
    "phone": re.compile(r"^(?:\+(?:1|33|34|44|49)|\(?[2-9][0-9]{2})"),
}
#: A gazetteer table may hold so many entries, as every task gets them.
MAX_ENTRIES = 20_000
CONTEXT_CHARACTERS = 40
LABELERS = 3
EM_ROUNDS = 50
#: The classifier learns from all spans, grouped by equal features. If there are more groups than this, so many are drawn.
SAMPLE_GROUPS = 20_000
ACCEPTED = 0.9
FEATURES = 12


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the exact patterns by kind and start, found in time linear in the text."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(("ip", match.start(), match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", match.start(), match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append(("phone", match.start(), match.end()))
    return spans


def loose_spans(text: str, exact: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further candidate spans that overlap no exact one."""
    if not ("@" in text or "at" in text or any(map(text.__contains__, "0123456789"))):
        return []
    # Exact spans joined where they overlap, so that one look-up by end tells whether a match is free.
    starts, ends = [], []
    for _, start, end in sorted(exact, key=lambda span: span[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def free(start: int, end: int) -> bool:
        following = bisect_right(ends, start)
        return following == len(starts) or starts[following] >= end

    return [(kind, match.start(), match.end()) for kind, pattern in _LOOSE.items() for match in pattern.finditer(text)
            if free(match.start(), match.end())]


def gazetteer_from(entries: DataFrame) -> dict[str, re.Pattern]:
    """Patterns from a table of known beginnings and endings: `kind`, `place` ("start" or "end") and `entry`.

    Letter case is ignored, and so are rows with a null or an empty entry. Kinds without an entry keep the built-in patterns.
    """
    known = entries.where("entry <> '' AND place IN ('start', 'end')").select("kind", "place", "entry").distinct()
    rows = known.limit(MAX_ENTRIES + 1).collect()
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"the gazetteer holds more than {MAX_ENTRIES} entries")
    found = dict(GAZETTEER)
    for kind in {row["kind"] for row in rows} & {*KINDS}:
        starts, ends = ("|".join(re.escape(row["entry"]) for row in rows if row["kind"] == kind and row["place"] == place)
                        for place in ("start", "end"))
        found[kind] = re.compile("|".join([f"^(?:{starts})"] * bool(starts) + [f"(?:{ends})$"] * bool(ends)), re.IGNORECASE)
    return found


def votes(text: str, span: tuple[str, int, int], exact: bool, gazetteer: Mapping[str, re.Pattern] = GAZETTEER) -> tuple[int, ...]:
    """One vote per labeler: strict format, gazetteer, and the words before the span."""
    kind, start, end = span
    before = text[max(0, start - CONTEXT_CHARACTERS) : start]
    return int(exact), int(bool(gazetteer[kind].search(text[start:end]))), int(bool(_CONTEXT[kind].search(before)))


def features(text: str, span: tuple[str, int, int], gazetteer: Mapping[str, re.Pattern] = GAZETTEER) -> list[float]:
    """What the final classifier sees of a span: its kind, its make-up and its surroundings."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - CONTEXT_CHARACTERS) : start]
    digits = sum(map(str.isdigit, value))
    return [
        1.0, *(float(kind == name) for name in KINDS), digits / len(value), min(len(value), 40) / 40,
        float(bool(_CONTEXT[kind].search(before))), float(bool(gazetteer[kind].search(value))),
        float(" " in value), float("." in value), float(before[-1:].isspace() or not before),
    ]


def labeler_reliability(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a span is personal data for every pattern of votes.

    Expectation-maximisation for two classes whose labelers err independently. It starts
    from the share of positive votes and smooths every rate by one span.
    """
    truth = np.clip(patterns.mean(axis=1), 0.05, 0.95)
    for _ in range(EM_ROUNDS):
        yes, no = counts * truth, counts * (1 - truth)
        share = (yes.sum() + 1) / (counts.sum() + 2)
        hit, false = (yes @ patterns + 1) / (yes.sum() + 2), (no @ patterns + 1) / (no.sum() + 2)
        likelihood = lambda rate: np.prod(np.where(patterns == 1, rate, 1 - rate), axis=1)
        positive, negative = share * likelihood(hit), (1 - share) * likelihood(false)
        truth = positive / (positive + negative)
    return truth


@dataclass
class SpanClassifier:
    weights: np.ndarray
    gazetteer: Mapping[str, re.Pattern] = field(default_factory=lambda: GAZETTEER)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))


def train_classifier(rows: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    """Logistic regression on probable labels, each row counted so many times, by Newton steps with a small ridge."""
    model = SpanClassifier(np.zeros(rows.shape[1]))
    for _ in range(20):
        predicted = model.probability(rows)
        slope = rows.T @ (counts * (predicted - truth)) + model.weights
        curve = (rows * (counts * predicted * (1 - predicted))[:, None]).T @ rows + np.eye(rows.shape[1])
        model.weights = model.weights - np.linalg.solve(curve, slope)
    return model


def learn_personal_data(documents: DataFrame, gazetteer: Mapping[str, re.Pattern] = GAZETTEER) -> SpanClassifier | None:
    """Weigh the labelers over all spans of the corpus and train the span classifier; none without spans."""
    names = ["format", "gazetteer", "context"]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text.as_py() or ""
                exact = exact_spans(text)
                for strict, spans in ((True, exact), (False, loose_spans(text, exact))):
                    found += [(*votes(text, span, strict, gazetteer), features(text, span, gazetteer)) for span in spans]
            columns = [*zip(*found, strict=True)] or [[]] * (LABELERS + 1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int32()) for c in columns[:-1]), pa.array(columns[-1], pa.list_(pa.float64()))], [*names, "features"])

    spans = stored(
        documents.select("text").mapInArrow(candidates, "format int, gazetteer int, context int, features array<double>"),
        "candidate_spans",
    )
    patterns = spans.groupBy(*names).count().orderBy(*names).collect()
    if not patterns:
        return None
    counts = np.array([row["count"] for row in patterns], float)
    truth = labeler_reliability(np.array([[row[name] for name in names] for row in patterns], float), counts)
    known = {tuple(row[name] for name in names): value for row, value in zip(patterns, truth, strict=True)}
    # Equal spans give equal rows, so rows are grouped and weighed by their number. If there are too many groups, priority
    # sampling draws them: a group's weight is at least the first priority left out, so that sums stay right on average.
    chance = (F.shiftrightunsigned(F.xxhash64(*names, "features"), 11) + 0.5) / F.lit(float(1 << 53))
    groups = spans.groupBy(*names, "features").count().withColumn("priority", F.col("count") / chance)
    rows = groups.orderBy(F.desc("priority"), *names, "features").limit(SAMPLE_GROUPS + 1).collect()
    least = rows[SAMPLE_GROUPS]["priority"] if len(rows) > SAMPLE_GROUPS else 0
    rows = rows[:SAMPLE_GROUPS]
    model = train_classifier(
        np.array([row["features"] for row in rows]), np.array([known[tuple(row[name] for name in names)] for row in rows]),
        np.array([max(row["count"], least) for row in rows], float))
    model.gazetteer = gazetteer
    return model


def find_personal_data(documents: DataFrame, model: SpanClassifier | None) -> DataFrame:
    """Personal data in every whole text.

    Reads `doc_id` and `text`; other columns are ignored. Returns per row `doc_id` and
    `spans`, an array of `kind`, `start`, `end` in code points (end exclusive) and `exact`,
    ordered by kind (e-mail, IP, card, phone), then start. Null and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for text in batch["text"]:
                text = text.as_py() or ""
                exact = exact_spans(text)
                loose = loose_spans(text, exact) if model else []
                if loose:
                    accepted = model.probability(np.array([features(text, span, model.gazetteer) for span in loose])) >= ACCEPTED
                    loose = [span for span, good in zip(loose, accepted, strict=True) if good]
                spans = [(*span, True) for span in exact] + [(*span, False) for span in loose]
                spans.sort(key=lambda span: (KINDS.index(span[0]), *span[1:]))
                result.append([dict(zip(("kind", "start", "end", "exact"), span, strict=True)) for span in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "spans": pa.array(result, kind)})

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: int, end: int, exact: boolean>>")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of the `documents` table: counts and digest of exact spans, and all spans as text."""
    documents = read_table(spark, tables_dir, "documents")
    found = find_personal_data(documents, learn_personal_data(documents))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    exact = F.filter("spans", lambda x: x["exact"])
    number = lambda kind: F.size(F.filter("spans", lambda x: x["exact"] & (x["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(exact), 256).alias("base_sha256"), joined("spans").alias("spans"))
