"""All stages of the corpus pipeline on a small made-up table with odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline
from tidemark.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, dropped_id long, component_id long"
WORDS = {"en": "the house and this water with their morning people would", "de": "das haus und dieses wasser mit ihrem morgen leute würde"}
QUESTION = "Which river carries the most water past the old harbour each spring?"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(2)
    text = lambda lang: " ".join(draw.choice(WORDS[lang].split()) + draw.choice(["", "", "s", "n"]) for _ in range(60))
    rows = [(lang, text(lang)) for lang in ("en", "de") for _ in range(200)]
    copied = rows[0][1]
    rows += [("en", copied), ("en", f"{copied} again"), ("en", f"{text('en')} {QUESTION} {text('en')}"), ("en", f"Yes {text('en')}"),
             (None, None), (None, ""), ("en", "12 34")]
    rows = [(i, text, lang, None if i % 9 == 0 else f"s{i % 3}", None, -1, i, -1) for i, (lang, text) in enumerate(rows)]
    folder = f"file://{tmp_path_factory.mktemp('corpus')}"
    spark.createDataFrame(rows + rows[403:404], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, "Yes"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = sorted(r.doc_id for r in docs.collect())
    gone = [{404, 405, 406}, {400, 401}, {402}]
    for (name, stage), dropped in zip(corpus_pipeline.STAGES[:3], gone, strict=True):
        docs = stored(stage(spark, docs, tables), name)
        left = [i for i in left if i not in dropped]
        assert sorted(r.doc_id for r in docs.collect()) == left, name
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]


def test_whole_run_gives_gapless_shards(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert sorted(result.columns) == sorted([f.split()[0] for f in SCHEMA.split(", ")] + ["slot"])
    rows = result.collect()
    assert 100 < len(rows) < 300
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_tables(spark, tmp_path):
    folder = f"file://{tmp_path}"
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
