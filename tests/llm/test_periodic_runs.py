"""Periodic runs against a search over all periods."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderscope.llm.periodic_runs import SuffixTree, periodic_runs, runs_of
from tests.llm.corpus import LONG, odd_docs


def every_run(symbols, min_length, min_exponent):
    """The same runs by trying each period at each place."""
    size, found = len(symbols), set()
    for period in range(1, size // min_exponent + 1):
        at = 0
        while at + period < size:
            start = at
            while at + period < size and symbols[at] == symbols[at + period]:
                at += 1
            length = at - start + period
            inner = any(s <= start and start + length <= s + n for s, n, p in found if p < period)
            if length >= max(min_length, min_exponent * period) and not inner:
                found.add((start, length, period))
            at += 1
    return sorted(found)


pieces = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 7)), max_size=5)


@settings(max_examples=500, deadline=None)
@given(pieces, st.sampled_from([(6, 4), (2, 2), (10, 3)]))
def test_runs_equal_a_search_over_all_periods(parts, limits):
    symbols = [symbol for part, times in parts for symbol in part * times]
    assert [tuple(run) for run in runs_of(np.array(symbols, dtype=np.int64), *limits).tolist()] == every_run(symbols, *limits)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=2, max_size=40))
def test_suffix_tree_tells_how_far_suffixes_agree(symbols):
    tree = SuffixTree(symbols)
    assert np.argsort(tree.rank).tolist() == sorted(range(len(symbols) + 1), key=lambda n: symbols[n:])
    a, b = np.triu_indices(len(symbols), 1)
    same = [next((n for n in range(len(symbols)) if symbols[i + n : i + n + 1] != symbols[j + n : j + n + 1]), None) for i, j in zip(a, b, strict=True)]
    assert tree.common(a, b).tolist() == same


def test_odd_rows(spark):
    found = periodic_runs(odd_docs(spark)).collect()
    assert len(found) == len(odd_docs(spark).collect())
    by_id = {row.doc_id: row for row in found}
    for blank in (3, 4, 5):
        assert (by_id[blank].words, by_id[blank].runs, by_id[blank].collapsed) == (0, [], "")
    words = len(LONG.split())
    assert [tuple(run) for run in by_id[6].runs] == [(0, words, 1)]
    assert by_id[6].collapsed == "word"
    assert by_id[1].runs == [] and by_id[1].collapsed.startswith("The quick brown")
    assert periodic_runs(odd_docs(spark, [])).count() == 0


def test_only_the_first_period_stays(spark):
    text = "so it\tgoes on\nand on and on and on and  on and on then stops"
    (row,) = periodic_runs(odd_docs(spark, [(1, text)])).collect()
    assert [tuple(run) for run in row.runs] == [(3, 11, 2)]
    assert row.collapsed == "so it goes on and then stops"
