"""Toxicity, personal data and URL filters, and the pipeline, over made-up rows."""

import datetime as dt
import random
import re

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderscope.llm import personal_data, toxicity, url_filter
from orderscope.llm.boosted_trees import fitted_trees
from orderscope.llm.storage import stored
from tests.llm.corpus import TEXTS, odd_docs

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def _labelled(spark, size):
    """Invented texts; the toxic ones hold invented insults, at times masked."""
    chance = random.Random(size)
    docs, labels = [], []
    for n in range(size):
        words = [chance.choice(WORDS) for _ in range(chance.randint(5, 60))]
        toxic = n % 4 == 0
        if toxic:
            words[chance.randrange(len(words))] = chance.choice(["zumpel", "krotzig", "zump3l"])
        docs.append((n, " ".join(words)))
        labels.append((n, int(toxic)))
    return odd_docs(spark, docs), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_on_held_out_documents(spark):
    docs, labels = _labelled(spark, 1500)
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fitted_model(docs, labels.where(~held_out))
    scored = docs.where(held_out).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).join(labels, "doc_id")
    rows = scored.collect()
    assert sum((row["score"] >= 0.5) == bool(row["toxic"]) for row in rows) >= 0.97 * len(rows)
    odd = odd_docs(spark).select(toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert len(odd) == len(TEXTS) and all(0 <= row["score"] <= 1 for row in odd)


def test_trees_are_fitted_with_and_without_weights(spark):
    examples = spark.createDataFrame([([float(n)], float(n > 5)) for n in range(10)], "features array<double>, label double")
    for table in (examples, examples.withColumn("weight", F.lit(1.0))):
        found = fitted_trees(table, trees=2, depth=1).probability(np.array([[1.0], [9.0]]))
        assert found[0] < 0.5 < found[1]


def test_toxicity_learns_beside_labelled_texts_without_words(spark):
    docs, labels = _labelled(spark, 60)
    empty = spark.createDataFrame([(1000, None), (1001, ""), (1002, "...")], "doc_id long, text string")
    more = spark.createDataFrame([(1000, 0), (1001, 0), (1002, 0)], "doc_id long, toxic int")
    model = toxicity.fitted_model(docs.select("doc_id", "text").union(empty), labels.union(more))
    assert model.trees


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(None, 1), (1, None), (2, 5)]])
def test_toxicity_without_examples_of_both_labels(spark, labels):
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fitted_model(odd_docs(spark), table)
    assert model.scores(["text", None]).tolist() == [0.0, 0.0]


PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
)


def _checked(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(digit) * (1 + n % 2), 10)) for n, digit in enumerate(reversed(digits))) % 10 == 0
    return (True, kind == 1 and max(map(int, value.split("."))) <= 255, 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15)[kind]


def test_fixed_formats_equal_their_patterns():
    chance = random.Random(9)
    parts = ["a", "_", "@", "@b.c", ".", "1", "25", "4111111111111111", "+", " ", "-", "(", "+49 30 1234567", "256", "é", "0"]
    for _ in range(20_000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 14)))
        want = [(m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text) if _checked(kind, m[0])]
        assert [tuple(span) for span in personal_data.fixed_format_spans(text)] == sorted(want), text


def test_other_forms_are_learned_from_the_fixed_ones(spark):
    chance = random.Random(3)

    def made(n):  # invented addresses and numbers
        phone = f"+1 ({chance.randint(200, 999)}) 555-{chance.randint(1000, 9999)}"
        return n, f"some words u{n}.{chance.choice(WORDS)}@{chance.choice(WORDS)}.example.com and {phone} then more"

    docs = odd_docs(spark, [made(n) for n in range(1500)])
    model = personal_data.fitted_spans(docs)
    texts = ["write jo.doe (at) mail (dot) example (dot) com", "call (269) 555-3296 now", "on 2024-05-13 2024-05-14", "a@b.org", "", None]
    found = personal_data.personal_spans(odd_docs(spark, list(enumerate(texts))), model).collect()
    spans = {row["doc_id"]: [(one["kind"], texts[row["doc_id"]][one["start"] : one["end"]]) for one in row["spans"]] for row in found}
    assert spans == {0: [("email", texts[0][6:])], 1: [("phone", "(269) 555-3296")], 2: [], 3: [("email", "a@b.org")], 4: [], 5: []}
    redacted = odd_docs(spark, [(1, "to a@b.org, 4111 1111 1111 1111"), (2, None), (3, "")])
    rows = redacted.select("doc_id", personal_data.redacted(F.col("text"), model).alias("text")).collect()
    assert dict(map(tuple, rows)) == {1: "to [EMAIL], [CARD]", 2: None, 3: ""}
    assert personal_data.fitted_spans(odd_docs(spark)) is None


def test_rare_addresses_among_many_documents_are_learned_from(spark):
    # Invented addresses in one document of 4,000.
    rare = F.concat(F.lit("write to u"), "id", F.lit(".bell@mail.example.com now"))
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4000 == 0, rare).otherwise("words").alias("text"))
    model = personal_data.fitted_spans(docs)
    text = "write to jo.doe (at) mail (dot) example (dot) com"
    assert model is not None and [text[span.start : span.end] for span in model.accepted(text, [])] == [text[9:]]


def test_numbers_next_to_each_other_are_told_apart(spark):
    chance = random.Random(5)

    def card():  # invented numbers with a right check digit
        digits = f"4{chance.randrange(10**14):014}"
        return next(f"{digits}{n}" for n in range(10) if _checked(2, f"{digits}{n}"))

    def made(n):
        phone = f"+1 ({chance.randint(200, 999)}) 555-{chance.randint(1000, 9999)}"
        return n, f"words {card()} then {phone} and 10.{n % 256}.{chance.randrange(256)}.7 more"

    model = personal_data.fitted_spans(odd_docs(spark, [made(n) for n in range(600)]))
    cases = {  # invented, too
        "x 7536784127813050 4845168114407329 y": [("card", "7536784127813050"), ("card", "4845168114407329")],
        "x 4111 1111 1111 1111 4012 8888 8888 1881 y": [("card", "4111 1111 1111 1111"), ("card", "4012 8888 8888 1881")],
        "x +1 (826) 555-4081 190.137.223.204 y": [("phone", "+1 (826) 555-4081"), ("ip", "190.137.223.204")],
        "x 1 2 3 4 5 6 7 8 9 10 11 12 13 y": [],
    }
    texts = list(cases)
    found = personal_data.personal_spans(odd_docs(spark, list(enumerate(texts))), model).collect()
    spans = {texts[row["doc_id"]]: [(one["kind"], texts[row["doc_id"]][one["start"] : one["end"]]) for one in row["spans"]] for row in found}
    assert spans == cases


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    day = dt.date.fromisoformat
    changes = [  # made-up list changes
        ("ads", "Track.example.com/", day("2024-01-10"), True),
        ("ads", "track.example.com", day("2024-02-10"), False),
        ("ads", "track.example.com", day("2024-02-10"), True),
        ("ads", "track.example.com", day("2024-03-10"), True),
        ("pages", "example.org/bad/page", day("2024-01-01"), True),
        (None, "example.org", day("2024-01-01"), True),
    ]
    captures = [
        (1, "https://a.track.example.com/x?q=1", day("2024-01-10"), True),
        (2, "https://track.example.com", day("2024-01-09"), False),
        (3, "http://u@TRACK.example.com:80/", day("2024-02-09"), True),
        (4, "http://track.example.com/", day("2024-02-10"), False),
        (5, "http://track.example.com/", day("2024-03-10"), True),
        (6, "http://nottrack.example.com/", day("2024-03-11"), False),
        (7, "https://example.org/bad/page/#top", day("2024-03-11"), True),
        (8, "https://example.org/bad/page/more", day("2024-03-11"), False),
        (9, None, day("2024-03-11"), False),
        (9, "no address", day("2024-03-11"), False),
        (None, "http://track.example.com/", None, False),
        (5, "http://track.example.com/", day("2024-03-10"), True),
    ]
    lists = spark.createDataFrame(changes, "list_name string, pattern string, changed_on date, added boolean")
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_on date, lists boolean")
    rows = url_filter.judged_captures(pages.withColumn("host", F.lit("clash")), lists).collect()
    assert sorted((repr(row["page_id"]), row["url"] or "", row["blocked"]) for row in rows) == sorted(
        (repr(page_id), url or "", blocked) for page_id, url, _, blocked in captures
    )
    assert url_filter.judged_captures(pages.where("false"), lists).count() == 0
    assert url_filter.judged_captures(pages, lists.where("false")).where("blocked").count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small), "stage")
        assert docs.columns == columns and 0.5 * size < docs.count() <= size
    assert docs.where("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_takes_odd_rows(spark, small):
    docs = odd_docs(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small), "stage")
    assert docs.count() > 0


def test_a_long_worded_address_is_proposed_whole():
    text = f"write to {'a' * 70} (at) example (dot) com"
    assert [text[span.start : span.end] for span in personal_data.proposed_spans(text)] == [text[9:]]
