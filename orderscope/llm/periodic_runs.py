"""Stretches of text that repeat themselves word by word: periodic runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_SCHEMA = "doc_id long, words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
OPEN_END = 1 << 62


class SuffixTree:
    """Ukkonen's suffix tree of a sequence, which answers how far two suffixes agree.

    ``symbols`` are positive numbers; an end mark of 0 is added. A depth-first tour of the
    finished tree lists its leaves and, between each two neighbours, the depth of the node
    where the tour turned. The lowest common ancestor of two leaves is the shallowest turn
    between them, which a table of minimums over powers of two finds in constant time.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        text = [*symbols, 0]
        self.width = max(text) + 1
        self._toured(*self._grown(text), len(text))

    def _grown(self, text: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
        """Children by node and symbol, the depth of inner nodes, and the suffix at each leaf."""
        width = self.width
        begin, end, link, child = [0], [0], [0], {}
        depth, suffix = [0], [-1]
        node = edge = length = left = 0
        for at, symbol in enumerate(text):
            left += 1
            unlinked = 0
            while left:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(at)
                    end.append(OPEN_END)
                    link.append(0)
                    depth.append(0)
                    suffix.append(at - left + 1)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    start = begin[below]
                    span = end[below] - start
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = child[key] = len(begin)
                    begin += start, at
                    end += start + length, OPEN_END
                    link += 0, 0
                    depth += left - 1, 0
                    suffix += -1, at - left + 1
                    begin[below] = start + length
                    child[middle * width + text[start + length]] = below
                    child[middle * width + symbol] = middle + 1
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - left + 1
        return child, depth, suffix

    def _toured(self, child: dict[int, int], depth: list[int], suffix: list[int], size: int) -> None:
        keys = np.fromiter(child.keys(), dtype=np.int64, count=len(child))
        parent, symbol = np.divmod(keys, self.width)
        order = np.argsort(parent * self.width - symbol)  # a stack returns the last one first
        parent, children = parent[order], np.fromiter(child.values(), dtype=np.int64, count=len(child))[order]
        # The tour turns at the parent of every node but a first child.
        later = np.append(parent[1:] == parent[:-1], False)
        turn = np.full(len(depth), -1)
        turn[children[later]] = np.array(depth)[parent[later]]
        first = np.searchsorted(parent, np.arange(len(depth) + 1)).tolist()
        children, visited, waiting = children.tolist(), [], [0]
        while waiting:
            node = waiting.pop()
            visited.append(node)
            if suffix[node] < 0:
                waiting += children[first[node] : first[node + 1]]
        visited = np.array(visited)
        leaves, turns = np.array(suffix)[visited], turn[visited]
        self.rank = np.empty(size, dtype=np.int64)
        self.rank[leaves[leaves >= 0]] = np.arange(size)
        self.shallowest = [np.concatenate([[0], turns[turns >= 0]]).astype(np.int32)]
        while (step := 1 << (len(self.shallowest) - 1)) * 2 <= size:
            last = self.shallowest[-1]
            self.shallowest.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and at ``b`` share from their start; ``a != b``."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for one in np.unique(level):
            here, turns = level == one, self.shallowest[one]
            found[here] = np.minimum(turns[low[here] + 1], turns[high[here] + 1 - (1 << one)])
        return found


def runs_of(codes: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> np.ndarray:
    """All runs of a sequence of numbers, as rows (start, length, period) in this order.

    A run is a stretch whose symbols recur every ``period`` places (its smallest period),
    which no neighbour extends, and which has at least ``min_length`` symbols and
    ``min_exponent`` periods (2 or more).

    Inside a run some rotation of the period is a Lyndon word, the smallest of its rotations
    in the order of symbols or in the reverse order. It begins at a suffix and ends before the next
    suffix that sorts lower (or higher), so each place has two candidates. The suffix trees of
    the sequence and of its reversal tell how far a candidate repeats to either side.
    """
    places = _repetitive(codes, min_length, min_exponent)
    if not len(places):
        return np.zeros((0, 3), dtype=np.int64)
    # Stretches that cannot hold a run are shortened to one symbol that occurs nowhere else.
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    known, numbers = np.unique(codes[places], return_inverse=True)
    symbols = np.insert(numbers + 1, gaps, len(known) + 1 + np.arange(len(gaps)))
    places = np.insert(places, gaps, -1)
    size = len(symbols)

    forward = SuffixTree(symbols.tolist())
    rank = forward.rank[:size]
    nexts = np.concatenate([_next_lower(rank.tolist()), _next_lower((-rank).tolist())])
    at = np.tile(np.arange(size), 2)
    at, nexts = at[nexts < size], nexts[nexts < size]
    after = forward.common(at, nexts)
    # The first such word of a run starts within its first period.
    enough = after > (min_exponent - 2) * (nexts - at)
    at, nexts, after = at[enough], nexts[enough], after[enough]
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    before = SuffixTree(symbols[::-1].tolist()).common(size - at, size - nexts)
    period, length = nexts - at, before + nexts - at + after
    valid = length >= np.maximum(min_length, min_exponent * period)
    return np.unique(np.stack([places[(at - before)[valid]], length[valid], period[valid]], axis=1), axis=0)


def _repetitive(codes: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """The places that may lie in a run.

    After its first period, each symbol of a run has occurred within the last period. So only
    stretches where all symbols are that recent, for long enough, can hold a run.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    distance = np.full(size, size)
    distance[order[1:][same]] = np.diff(order)[same]
    inside = np.zeros(size + 1, dtype=np.int64)
    far = np.arange(size)
    longest = 1  # periods from over half of this up to this
    while (shortest := longest // 2 + 1) * min_exponent <= size:
        far = far[distance[far] > longest]
        bounds = np.concatenate([[-1], far, [size]])
        enough = np.flatnonzero(np.diff(bounds) > max(min_length - longest, (min_exponent - 1) * shortest))
        if len(enough):
            np.add.at(inside, np.maximum(0, bounds[enough] + 1 - longest), 1)
            np.add.at(inside, bounds[enough + 1], -1)
        longest *= 2
    return np.flatnonzero(np.cumsum(inside[:-1]))


def _next_lower(values: list[int]) -> np.ndarray:
    """For each place the next one with a lower value, or the length if there is none."""
    found = [len(values)] * len(values)
    waiting: list[int] = []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = at
        waiting.append(at)
    return np.array(found, dtype=np.int64)


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Find the periodic runs of every text, and the text without their repetitions.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are what lies
    between ASCII white space, numbered from 0. Returns one row per input row: ``doc_id``,
    ``words`` (their number), ``runs`` (``start``, ``length`` and ``period`` of each, by
    start and period; see :func:`runs_of`) and ``collapsed``, the words joined by single
    spaces, where of each run only the first period stays.

    NULL, empty and blank texts have no words, no runs and an empty ``collapsed``. Repeated
    rows are treated alike, and an empty table gives no rows. A text is worked on whole; the
    memory it takes grows with its repetitive stretches, about 1 KB for each word in them.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = [_described(text, min_length, min_exponent) for text in part["text"]]
                rows = pd.DataFrame(found, columns=["words", "runs", "collapsed"])
                rows.insert(0, "doc_id", part["doc_id"].astype("Int64").array)
                yield rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, RUN_SCHEMA)


def _described(text: str | None, min_length: int, min_exponent: int) -> tuple[int, list[dict[str, int]], str]:
    words = (text or "").encode().split()  # bytes are split at ASCII white space only
    numbers = {word: n for n, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    runs = runs_of(codes, min_length, min_exponent).tolist()
    stays = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        stays[start + period : start + length] = False
    kept = words if stays.all() else [words[n] for n in np.flatnonzero(stays)]
    found = [{"start": start, "length": length, "period": period} for start, length, period in runs]
    return len(words), found, b" ".join(kept).decode()
