"""Find benchmark items inside documents, also when numbers, names or units were exchanged.

Numbers, capitalised names and units become typed placeholders, so a question with new
parameters keeps its template. Every run of eight template tokens of an item, or the whole
template of a shorter one, is looked up among the documents' runs, which start at every token.
Each hit aligns an item with a document. The alignment counts if enough tokens agree and every
exchanged value was exchanged the same way throughout. Items copied word for word are looked up
by their words, too, as capitals and runs of numbers can hide their template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.tables import broadcast_if_small, stored
from tidemark.sources.tables import read_table

WINDOW = 8
#: Least share of an item's tokens that must agree in place.
MIN_AGREEMENT = 0.5
#: A template window needs this many different words to be looked up, so that runs of placeholders don't match.
MIN_WORDS = 4
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|mg|g|kg|t|lb|oz|ml|l|s|sec|min|h|ms|seconds|minutes|hours|days|weeks|months|years|"
    "meters|metres|kilometers|kilometres|miles|feet|inches|grams|kilograms|pounds|liters|litres|gallons|"
    "dollars|euros|cents|usd|eur|gbp|percent|degrees"
)


def tagged_text(text: Column) -> Column:
    """Lower-cased words without punctuation; a name starts with @, a unit after a number with %.

    The words of one name are joined by _, so that a name is one token however long it is.
    Patterns start with the character they look for, as looking back at every position is slow.
    """
    text = F.translate(F.coalesce(text, F.lit("")), "@%_", "   ")
    text = F.regexp_replace(text, r"(\p{Lu})(?<=[\p{L}\p{N},;][ \t].)(?=\p{Ll})", "@$1")
    text = F.regexp_replace(text, r"(@\p{L}++)[ \t](?=@)", "$1_")
    text = F.regexp_replace(text, r"[.,](?<=\d.)(?=\d)", "")
    text = F.regexp_replace(text, rf"(?i)(?<=\d)[ \t]*({UNITS})\b", " %$1")
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}@%_]+", " "))


def _template(token: Column) -> Column:
    first = F.substring(token, 1, 1)
    return F.when(first.isin("@", "%"), first).when(first.between("0", "9"), "#").otherwise(token)


def _plain(text: Column) -> Column:
    return F.translate(text, "_@%", " ")


def _hashes(tokens: Column, kind: str) -> Column:
    """One number per token, as runs of numbers are faster to hash than runs of strings."""
    return F.transform(tokens, lambda token: F.xxhash64(F.lit(kind), token))


def _windows(hashes: str, lengths: list[int]) -> Column:
    """Position and hash of every run of tokens that has one of the lengths."""
    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - length)
        return F.when(F.size(hashes) >= length, F.transform(starts, lambda i: F.struct(
            i.alias("position"), F.xxhash64(F.slice(hashes, i + 1, F.lit(length))).alias("window"))))

    none = F.array().cast("array<struct<position: int, window: bigint>>")
    return F.concat(none, *(F.coalesce(runs(length), none) for length in lengths))


def _item_windows(items: DataFrame) -> tuple[DataFrame, dict[str, list[int]]]:
    """Windows to look up per item, and the lengths they have by kind of token; a window of words has no position."""
    lengths = {kind: sorted(row[0] for row in items.select(F.least(F.size(kind), F.lit(WINDOW))).distinct().collect())
               for kind in ("template", "words")}
    found = []
    for kind, sizes in lengths.items():
        for length in sizes:
            own = items.where(F.least(F.size(kind), F.lit(WINDOW)) == length).select("item", kind, _hashes(F.col(kind), kind).alias("hashes"))
            own = own.select("item", kind, F.explode(_windows("hashes", [length])).alias("at"))
            run = F.slice(kind, F.col("at.position") + 1, F.lit(length))
            if kind == "template":
                own = own.where(F.size(F.filter(F.array_distinct(run), lambda x: ~x.isin("@", "%", "#"))) >= MIN_WORDS)
                position = F.col("at.position")
            else:
                own = own.where("at.position = 0")
                position = F.lit(None).cast("int")
            found.append(own.select("item", position.alias("start"), F.lit(length).alias("length"), "at.window"))
    windows = found[0] if found else items.selectExpr("item", "0 AS start", "0 AS length", "0L AS window")
    for more in found[1:]:
        windows = windows.union(more)
    return windows, lengths


def _alignments(hits: DataFrame) -> DataFrame:
    """Shifts at which to compare an item with a document: each alone, and all of one occurrence together.

    Inserted or dropped words change the shift inside an occurrence by less than the item's length.
    """
    pair = Window.partitionBy("doc_id", "item").orderBy("shift")
    begins = F.coalesce(F.col("shift") - F.lag("shift").over(pair) >= F.col("n_tokens"), F.lit(True))
    part = F.struct("shift", "start", "end")
    together = (
        hits.withColumn("begins", begins.cast("int")).withColumn("occurrence", F.sum("begins").over(pair))
        .groupBy("doc_id", "item", "occurrence").agg(F.collect_list(part).alias("parts")).where(F.size("parts") > 1)
    )
    return hits.select("doc_id", "item", F.array(part).alias("parts")).union(together.select("doc_id", "item", "parts"))


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Reads `doc_id` and the whole `text` of documents, `item_id` and `text` of the benchmark.
    Returns `doc_id`, `item_id`, `agreement` (share of the item's tokens found in place) and
    `changed_slots` (whether parameters were exchanged), one row per pair. Null and empty
    texts match nothing. Items whose template has fewer than four different words are found
    only word for word. Repeated rows give one pair.
    """
    tagged = benchmark.where("item_id IS NOT NULL").select("item_id", tagged_text(F.col("text")).alias("tagged")).where("tagged != ''").distinct()
    tagged = tagged.withColumn("shown", F.col("tagged"))
    # A text all in capitals or small letters shows no names, so items are looked up with theirs spelt out, too.
    spelt_out = tagged.select("item_id", F.translate("tagged", "_", " ").alias("tagged"), F.translate("tagged", "_@", " ").alias("shown"))
    items = stored(
        tagged.union(spelt_out).distinct()
        .select(F.monotonically_increasing_id().alias("item"), "item_id", F.split("tagged", " ").alias("item_tokens"),
                F.transform(F.split("shown", " "), _template).alias("template"), _plain(F.col("tagged")).alias("item_text"))
        .withColumn("words", F.split("item_text", " ")),
        "benchmark_items",
    )
    windows, lengths = _item_windows(items)
    item_windows = stored(windows, "benchmark_windows")
    text = tagged_text(F.col("text")).alias("tagged")
    hits = stored(
        documents.select("doc_id", text)
        .select("doc_id", _hashes(F.transform(F.split("tagged", " "), _template), "template").alias("template"),
                _hashes(F.split(_plain(F.col("tagged")), " "), "words").alias("words"))
        .select("doc_id", F.inline(F.concat(*(_windows(kind, sizes) for kind, sizes in lengths.items()))))
        .join(broadcast_if_small(item_windows), "window")
        .groupBy("doc_id", "item", (F.col("position") - F.col("start")).alias("shift"))
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end")),
        "window_hits",
    )
    # Only documents with a hit are split into tokens again.
    texts = documents.join(broadcast_if_small(hits.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", text)
    copied = (
        texts.join(broadcast_if_small(hits.where("shift IS NULL").select("doc_id", "item")), "doc_id")
        .join(broadcast_if_small(items.select("item", "item_id", "item_text")), "item")
        .where(F.contains(F.concat(F.lit(" "), _plain(F.col("tagged")), F.lit(" ")), F.concat(F.lit(" "), "item_text", F.lit(" "))))
        .select("doc_id", "item_id", F.lit(1.0).alias("agreement"), F.lit(False).alias("changed"))
    )
    sized = hits.where("shift IS NOT NULL").join(broadcast_if_small(items.select("item", F.size("item_tokens").alias("n_tokens"))), "item")
    alignments = stored(_alignments(sized), "alignments")

    def agrees(item: Column, document: Column) -> Column:
        return F.coalesce((_template(item) == _template(document)) | (_plain(item) == _plain(document)), F.lit(False))

    def in_place(token: Column, i: Column) -> Column:
        """The document's token at the shift of the nearest hit; of several that cover it, an agreeing and narrow one."""
        def at(part: Column) -> Column:
            position = part["shift"] + i
            document = F.when(position >= 0, F.get("tokens", position))
            return F.struct(F.greatest(part["start"] - i, i - part["end"] + 1, F.lit(0)).alias("distance"), (~agrees(token, document)).alias("differs"),
                            (part["end"] - part["start"]).alias("width"), document.alias("document"))

        best = F.array_min(F.transform("parts", at))
        return F.struct(token.alias("item"), best["document"].alias("document"), best["differs"].alias("differs"))

    slots = F.array_distinct(F.transform(
        F.filter("agreeing", lambda x: _template(x["item"]) != x["item"]), lambda x: F.struct(x["item"].alias("item"), x["document"].alias("document"))))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda x: x["item"])))
    aligned = (
        texts.select("doc_id", F.split("tagged", " ").alias("tokens"))
        .join(broadcast_if_small(alignments), "doc_id").join(broadcast_if_small(items.select("item", "item_id", "item_tokens")), "item")
        .select("doc_id", "item_id", F.size("item_tokens").alias("n_tokens"), F.transform("item_tokens", in_place).alias("aligned"))
        .select("doc_id", "item_id", "n_tokens", F.filter("aligned", lambda x: ~x["differs"]).alias("agreeing"))
        .select("doc_id", "item_id", (F.size("agreeing") / F.col("n_tokens")).alias("agreement"), slots.alias("slots"))
        .where((F.col("agreement") >= MIN_AGREEMENT) & consistent)
        .select("doc_id", "item_id", "agreement", F.exists("slots", lambda x: _plain(x["item"]) != _plain(x["document"])).alias("changed"))
    )
    return (
        aligned.union(copied).groupBy("doc_id", "item_id")
        .agg(F.max("agreement").alias("agreement"), F.min_by("changed", F.struct(-F.col("agreement"), "changed")).alias("changed_slots"))
    )


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the `documents` table."""
    return find_benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
