"""Language, quality and personal-data models on small made-up texts."""

import random
import re

import numpy as np
import pytest

from tidemark.llm.languages import fit_languages, identify_languages
from tidemark.llm.personal_data import (
    exact_spans,
    find_personal_data,
    gazetteer_from,
    labeler_reliability,
    learn_personal_data,
    loose_spans,
    passes_luhn,
    votes,
)
from tidemark.llm.quality import learn_quality, score_quality
from tests.llm.test_duplicates_and_lines import documents

WORDS = {"en": "the and of with thing that which from other house", "de": "der und mit nicht werden straße über schön haus auch"}


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        lang = ("en", "de")[i % 2]
        words = [draw.choice(WORDS[lang].split()) for _ in range(draw.randrange(20, 60))]
        good = i % 5 > 0
        rows.append((i, " ".join(words) if good else "### ".join(words) + "!!", lang, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_languages_of_unseen_texts(labelled):
    model = fit_languages(labelled.where("doc_id < 300"))
    rows = identify_languages(labelled.where("doc_id >= 300"), model).join(labelled, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred and not r.rejected for r in rows]) > 0.97


def test_texts_without_letters_and_without_labels(spark, labelled):
    model = fit_languages(labelled)
    odd = documents(spark, [None, "", "12 34 !! ½ ²", "the house " * 20_000])
    assert [(r.lang_pred, r.rejected) for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [
        ("und", True), ("und", True), ("und", True), ("en", False)]
    assert identify_languages(documents(spark, []), fit_languages(documents(spark, []))).count() == 0
    assert identify_languages(odd, fit_languages(odd)).count() == 4


def test_quality_of_unseen_texts(spark, labelled):
    labels = labelled.select("doc_id", "quality")
    model = learn_quality(labelled, labels.where("doc_id < 300"))
    rows = score_quality(labelled.where("doc_id >= 300"), model).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    odd = documents(spark, [None, "", "word " * 50_000])
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert [r.score for r in score_quality(odd, learn_quality(labelled, labels.limit(0))).collect()] == [0.5] * 3


def _plain_spans(text):
    """The exact patterns as plain regular expressions."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m)]


def test_exact_spans_equal_plain_patterns():
    """Made-up strings of the characters that the patterns are built from."""
    draw = random.Random(9)
    pieces = ["a", "b.c", "@", "@x.yz", ".", "-", "+", "+1 ", "4111 1111 1111 1111", "12", "255", "300", " ", "(", ")", "é", "_", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        assert exact_spans(text) == _plain_spans(text), text


def test_long_runs_take_linear_time():
    for run in ("a", "1", "1.", "@", "+1", "a@"):
        exact_spans(run * 200_000)


def test_texts_full_of_spans_take_linear_time():
    """Made-up numbers; comparing all pairs of spans would take minutes."""
    text = "call +1 212 555 0100 or 212-555-0199, mail a@b.cd or a (at) b.cd; " * 20_000
    exact = exact_spans(text)
    loose = loose_spans(text, exact)
    assert (len(exact), len(loose)) == (40_000, 40_000)
    short = exact[:300]
    overlaps = lambda start, end: any(a < end and start < b for _, a, b in short)
    assert loose_spans(text[:9000], short) == [x for x in loose_spans(text[:9000], []) if not overlaps(*x[1:])]


def test_loose_spans_follow_the_votes(spark):
    """Made-up addresses and numbers; the loose ones lack a country code or spell out a sign."""
    texts = [f"Please call phone +1 (212) 555-{i:04d} or mail ann{i}@example.com today" for i in range(200)]
    texts += ["Please call phone 212-555-0199 today", "Nothing here", None]
    docs = documents(spark, texts)
    found = {r.doc_id: r.spans for r in find_personal_data(docs, learn_personal_data(docs)).collect()}
    assert [s.kind for s in found[3]] == ["email", "phone"] and all(s.exact for s in found[3])
    assert not found[201] and not found[202]
    assert [(s.kind, s.exact) for s in found[200]] == [("phone", False)]
    assert find_personal_data(documents(spark, []), learn_personal_data(documents(spark, []))).count() == 0


def test_a_gazetteer_table_replaces_the_built_in_patterns(spark):
    """Made-up entries."""
    rows = [("email", "end", ".Example"), ("email", "end", ".a+b"), ("phone", "start", "+99"), ("email", "end", None), ("fax", "end", "1"), ("ip", "end", "")]
    known = gazetteer_from(spark.createDataFrame(rows * 2, "kind string, place string, entry string"))
    vote = lambda kind, value: votes(value, (kind, 0, len(value)), True, known)[1]
    assert [vote("email", x) for x in ("a@b.example", "a@b.com", "a@b.A+B", "a@b.aab")] == [1, 0, 1, 0]
    assert [vote("phone", "+99 123"), vote("phone", "+1 99"), vote("card", "4111"), vote("ip", "0.0.0.1")] == [1, 0, 1, 0]
    docs = documents(spark, [f"mail ann{i}@shop.example" for i in range(20)])
    model = learn_personal_data(docs, known)
    assert model.gazetteer == known and find_personal_data(docs, model).where("size(spans) = 1").count() == 20


def test_reliable_labelers_outvote_a_random_one():
    patterns = np.array([[1, 1, 0], [1, 1, 1], [0, 0, 0], [0, 0, 1]], float)
    truth = labeler_reliability(patterns, np.array([50, 50, 50, 50.0]))
    assert (truth[:2] > 0.9).all() and (truth[2:] < 0.1).all()
