"""Spelling variants against comparing all pairs of words."""

from hypothesis import given, settings
from hypothesis import strategies as st

from orderscope.llm.spelling_variants import Acceptor, near_words, spelling_variants
from tests.llm.corpus import odd_docs


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abé", max_size=6), max_size=30))
def test_composed_automata_give_all_pairs_one_edit_apart(words):
    words = sorted(words)
    expected = {(a, b) for n, a in enumerate(words) for b in words[n + 1 :] if one_edit(a, b)}
    assert {tuple(sorted(pair)) for pair in Acceptor(words).one_edit_pairs()} == expected


def test_equal_endings_share_their_states():
    assert len(Acceptor(["bad", "bed", "mad", "med"]).arcs) == 4


def test_near_words_of_a_vocabulary(spark):
    words = ["colour", "color", "colours", "colonr", "dolour", "clour", "oclour", "aaaaaa", "aaaaaaa", "aaaaaaaa", "é" * 6, "é" * 5 + "e"]
    table = spark.createDataFrame([(word, n + 1) for n, word in enumerate(words)], "word string, n long")
    found = sorted(map(tuple, near_words(table).collect()))
    assert found == sorted((a, b, words.index(b) + 1) for a in words for b in words if one_edit(a, b))


def test_forms_roots_and_odd_texts(spark):
    often = [("necessary", 125), ("neccessary", 25), ("neccessarry", 5), ("Separate", 30), ("separate", 10), ("seperate", 8), ("unalike", 6), ("seldom", 4)]
    texts = [(n, f"{word}, " * times) for n, (word, times) in enumerate(often)] + [(90, None), (91, ""), (None, "short words only")]
    rows = {row.word: tuple(row)[1:] for row in spelling_variants(odd_docs(spark, texts)).collect()}
    assert rows == {
        "necessary": (125, 1, None, None, "necessary"),
        "neccessary": (25, 2, "necessary", 125, "necessary"),
        "neccessarry": (5, 1, "neccessary", 25, "necessary"),
        "separate": (40, 1, None, None, "separate"),
        "seperate": (8, 1, "separate", 40, "separate"),
        "unalike": (6, 0, None, None, "unalike"),
    }
    assert spelling_variants(odd_docs(spark, [])).count() == 0


def test_a_very_long_word_counts_whole(spark):
    long = "ab" * 3_000
    texts = [(1, f"{long} " * 30), (2, f"{long}b " * 5)]
    assert {(row.n, row.form_n) for row in spelling_variants(odd_docs(spark, texts)).collect()} == {(30, None), (5, 30)}
