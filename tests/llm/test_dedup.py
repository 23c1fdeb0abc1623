"""Deduplication operators against brute force over small made-up corpora."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderscope.llm import embedding_dedup, simhash_dedup
from orderscope.llm.embedding_dedup import linked_vectors
from orderscope.llm.exact_dedup import _perhaps_among, exact_duplicates
from orderscope.llm.line_dedup import without_repeated_runs
from orderscope.llm.simhash_dedup import close_fingerprints, cut_segments, fingerprint, simhash_duplicates
from orderscope.llm.storage import stored, without_rows
from orderscope.session import scratch_path
from tests.llm.corpus import TEXTS, odd_docs


def _groups(links, nodes):
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_exact_duplicates_of_odd_rows(spark):
    docs = odd_docs(spark)
    found = exact_duplicates(docs)
    rows = found.collect()
    assert len(rows) == len(TEXTS)
    assert sum(row["kept"] for row in rows) == 6
    sizes = {row["doc_id"]: (row["group_size"], row["keep_id"]) for row in rows if row["doc_id"] in (1, 2, 3, 4, 5, 6)}
    assert sizes == {1: (3, 2), 2: (3, 2), 3: (4, 5), 4: (4, 5), 5: (4, 5), 6: (1, 6)}
    left = without_rows(docs, found.where("NOT kept"))
    assert left.columns == docs.columns and left.count() == 6
    assert exact_duplicates(stored(docs.where("false"), "empty")).count() == 0


def test_the_state_is_read_once(spark):
    plan = exact_duplicates(odd_docs(spark))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "BatchScan" not in plan


def test_equal_digests_are_checked_against_the_texts(spark):
    docs = odd_docs(spark, [(1, "aa"), (2, "ab"), (3, "a a"), (4, "b")])
    rows = exact_duplicates(docs, digest=lambda text: F.substring(text, 1, 1)).collect()
    assert {row["doc_id"]: row["keep_id"] for row in rows} == {1: 3, 2: 2, 3: 3, 4: 4}


def test_later_documents_are_judged_against_all_earlier_ones(spark):
    state = scratch_path(spark, "seen")
    exact_duplicates(odd_docs(spark, [(1, "same text"), (2, "other")]), state).count()
    later = exact_duplicates(odd_docs(spark, [(8, "sametext"), (9, "new")]), state).collect()
    assert {row["doc_id"]: (row["keep_id"], row["kept"]) for row in later} == {8: (1, False), 9: (9, True)}


def test_equal_digests_are_checked_against_earlier_texts(spark):
    state = scratch_path(spark, "seen")

    def first_letter(text):
        return F.substring(text, 1, 1)

    exact_duplicates(odd_docs(spark, [(1, "aa"), (2, "ab"), (3, "c")]), state, first_letter).count()
    later = exact_duplicates(odd_docs(spark, [(4, "a b"), (5, "ac"), (6, "b"), (7, "c"), (8, "b")]), state, first_letter)
    found = {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in later.collect()}
    assert found == {4: (4, 2, True), 5: (5, 1, True), 6: (6, 2, True), 7: (3, 2, False), 8: (6, 2, False)}


def test_the_filter_of_repeated_digests_misses_none_and_adds_few(spark):
    digests = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"), "id")
    found = _perhaps_among(digests, digests.where("id % 10 = 0").select("digest"))
    assert found.columns == digests.columns
    assert found.where("id % 10 = 0").count() == 2000 and found.count() < 2020


def test_exact_duplicates_match_brute_force(spark):
    chance = random.Random(2)
    texts = [None, "", *("".join(chance.choice("ab \t\u00a0") for _ in range(chance.randint(0, 5))) for _ in range(200))]
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault("".join(c for c in text or "" if c not in " \t"), []).append((-len(text or ""), doc_id))
    want = {doc_id: (min(group)[1], len(group)) for group in groups.values() for _, doc_id in group}
    found = exact_duplicates(odd_docs(spark, list(enumerate(texts)))).collect()
    assert {row["doc_id"]: (row["keep_id"], row["group_size"]) for row in found} == want
    assert all(row["kept"] == (row["doc_id"] == row["keep_id"]) for row in found)


def test_simhash_groups_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = simhash_duplicates(docs, 4, 4).collect()
    assert len(rows) == len(TEXTS)
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in rows if row["doc_id"] not in (7, None)}
    assert found[3] == found[4] == found[5] == (0, 3)
    assert found[1][1] == found[2][1] == 1
    assert sum(row["kept"] for row in rows) == 6
    assert simhash_duplicates(stored(docs.where("false"), "empty"), 4, 4).count() == 0


def test_segments_get_longer_as_fingerprints_get_more():
    cuts = [cut_segments(4, count) for count in (1000, 10**6, 10**10)]
    assert [len(cut) for cut in cuts] == [5, 3, 2]
    for cut in cuts:
        assert sum(one.radius + 1 for one in cut) == 5 and sum(one.mask for one in cut) == (1 << 64) - 1
        assert all(len(set(one.flips())) == one.lookups for one in cut)


@pytest.mark.parametrize("bits,as_many_as", [(0, None), (1, None), (3, None), (4, None), (4, 10**6), (4, 10**10)])
def test_close_fingerprints_are_all_found(spark, monkeypatch, bits, as_many_as):
    if as_many_as:
        monkeypatch.setattr(simhash_dedup, "cut_segments", lambda max_bits, _: cut_segments(max_bits, as_many_as))
    chance = random.Random(bits)
    prints = {chance.getrandbits(64) for _ in range(20)}
    for one in list(prints):
        for _ in range(4):
            prints.add(one ^ sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, 6))))
    signed = [one - (1 << 64) if one >> 63 else one for one in prints]
    table = spark.createDataFrame([(one,) for one in signed], "fingerprint long")
    found = {tuple(row) for row in close_fingerprints(table, bits).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & mask).bit_count() <= bits}


def test_fingerprint_of_short_and_empty_texts():
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0
    assert fingerprint("One TWO", 4) == fingerprint("one two", 4) != 0


def test_linked_vectors_match_brute_force(spark):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(12, 16))
    vectors = [centres[n % 12] + chance.normal(size=16) * 0.25 for n in range(300)]
    vectors += [vectors[0]] * 5
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(1000 + n, vector) for n, vector in enumerate(odd)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9, tile_numbers=1000)
    unit = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.9, 1)), strict=True)]
    groups = _groups(links, range(len(vectors)))
    counts = np.bincount(np.array(links).ravel(), minlength=len(vectors))
    want = {n: (counts[n], groups[n]) for n in range(len(vectors))} | {1000 + n: (0, 1000 + n) for n in range(len(odd))}
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found.collect()} == want


def whole_numbers_at_the_threshold():
    """Vectors of length 10 and 20; many pairs have a cosine of exactly 0.9."""
    signs = [(a, b, c) for a in (1, -1) for b in (1, -1) for c in (1, -1)]
    vectors = [[10, 0, 0, 0]] + [[9, 3 * a, 3 * b, c] for a, b, c in signs] + [[18, 6 * a, 2 * b, 6 * c] for a, b, c in signs]
    dots = np.array(vectors) @ np.array(vectors).T
    squares = np.diag(dots)
    return np.array(vectors, dtype=float), (dots > 0) & (100 * dots * dots >= 81 * np.outer(squares, squares))


@pytest.mark.parametrize("few", [0, 100_000])
def test_cosines_of_exactly_the_threshold_link(monkeypatch, few):
    monkeypatch.setattr(embedding_dedup, "FEW_PAIRS", few)
    vectors, linked = whole_numbers_at_the_threshold()
    axes = np.linalg.qr(np.random.default_rng(3).normal(size=(4, 4)))[0]
    tile = embedding_dedup.tile_of(np.arange(len(vectors)), np.ones(len(vectors), dtype=int), vectors, axes)
    found = embedding_dedup.compare_tiles(tile, tile, 0.9)
    assert dict(zip(found["key"], found["links"], strict=True)) == {n: row.sum() - 1 for n, row in enumerate(linked) if row.sum() > 1}


def test_threshold_links_of_a_table_with_clashing_columns(spark):
    vectors, linked = whole_numbers_at_the_threshold()
    rows = [(n, vector.tolist(), 0, "x", None) for n, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key long, component_id string, n_links long")
    found = {row["vec_id"]: row["n_links"] for row in linked_vectors(table, 0.9, tile_numbers=12).collect()}
    assert found == {n: row.sum() - 1 for n, row in enumerate(linked)}
    assert linked_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 2.0, 3.0]), (5, [1.0, 2.0, 3.1]), (6, [2.0]), (7, [3.0]), (8, [-1.0])]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    groups = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found}
    assert groups == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6), 8: (0, 8)}


def _without_runs(rows, least):
    """Delete every run of ``least`` characters that starts at an earlier place too, by trying all."""
    lines = [(doc, n, line.strip()) for doc, (_, text) in enumerate(rows) for n, line in enumerate((text or "").split("\n")) if line.strip()]
    gone = set()
    for at in range(len(lines)):
        for before in range(at):
            size = 0
            while (
                at + size < len(lines)
                and lines[at + size][0] == lines[at][0]
                and lines[before + size][0] == lines[before][0]
                and lines[at + size][2] == lines[before + size][2]
            ):
                size += 1
            if sum(len(line[2]) for line in lines[at : at + size]) >= least:
                gone |= {line[:2] for line in lines[at : at + size]}
    return {
        doc_id: text and "\n".join(line for n, line in enumerate(text.split("\n")) if (doc, n) not in gone)
        for doc, (doc_id, text) in enumerate(rows)
    }


@pytest.mark.parametrize("least", [5, 12])
def test_repeated_runs_match_brute_force(spark, least):
    chance = random.Random(least)
    pieces = ["aaaa", "bbb", "cc  ", "d", "", " eeeee"]
    rows = [(n, "\n".join(chance.choice(pieces) for _ in range(chance.randint(0, 25)))) for n in range(40)]
    rows += [(40, None), (41, "")]
    found = without_repeated_runs(odd_docs(spark, rows), least).collect()
    assert {row["doc_id"]: row["text"] for row in found} == _without_runs(rows, least)


def test_repeated_runs_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = without_repeated_runs(docs).collect()
    assert len(rows) == len(TEXTS) and sum(row["n_removed"] for row in rows) == 0
    assert without_repeated_runs(stored(docs.where("false"), "empty")).count() == 0
