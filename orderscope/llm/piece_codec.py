"""SentencePiece BPE encoding from a table of the last token of every prefix."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: The same with line ends apart, for models that have no piece with a line end.
WORDS_IN_LINES = re.compile(f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n")
LONG_WORD = 64
CACHED_WORDS = 1_000_000
CACHED_PAIRS = 1_000_000
ATOM = -1


class PieceEncoder:
    """Encodes exactly as a SentencePiece BPE model does, without begin or end ids.

    BPE merges the pair with the best score first, the leftmost of equals. Whatever follows,
    the encoding of a prefix ends in one definite token, so a table of these last tokens,
    filled from left to right, is enough to recover all ids from the end backwards. The
    candidates at each position come from an automaton over all pieces; a candidate is
    right if the token before it would stay apart from it (:meth:`_stay_apart`).

    Spaces start words and no piece has one after a letter, so words are encoded alone and
    the ids of up to a million short ones are kept. Only runs of spaces have pieces with
    equal scores, all lower than any other, so they are merged last and apart
    (:meth:`_run`). Models that differ in these points are refused.
    """

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        model = self.model
        normal = [
            i for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.runs = {len(piece): i for piece, i in self.ids.items() if len(piece) > 1 and not piece.strip(SPACE)}
        merged = [piece for piece in self.ids if len(piece) > 1 and piece.strip(SPACE)]
        scores = {piece: model.get_score(self.ids[piece]) for piece in merged}
        run_scores = {model.get_score(i) for i in self.runs.values()}
        if (
            len(set(scores.values())) < len(scores)
            or len(run_scores) > 1
            or (run_scores and scores and max(run_scores) >= min(scores.values()))
            or any(SPACE in piece[1:] for piece in merged)
            or any(character not in self.ids for piece in merged for character in piece)
            or model.piece_to_id("<0x00>") == model.unk_id()
        ):
            raise ValueError("not a byte-fallback BPE model with distinct scores")
        self.bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # A token is its place in the order of merging; single characters need no merge.
        self.order = {piece: n for n, piece in enumerate(sorted(merged, key=scores.get, reverse=True))}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1:
                self.automaton.add_word(piece, piece)
        for piece in self.order:
            parts = merge_by_order(list(piece), self.order, self.order[piece])
            if len(parts) == 2:  # otherwise earlier merges always keep this piece from forming
                self.halves[piece] = (parts[0], parts[1])
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words = WORDS if "\n" in self.ids else WORDS_IN_LINES
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text; NULL counts as empty."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        found, known = [], self.known
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                ids = array("i", self._word(word)).tobytes()
                if len(word) <= LONG_WORD:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _word(self, word: str) -> list[int]:
        letters = word.lstrip(SPACE)
        spaces = len(word) - len(letters)
        if not letters:
            return self._run(spaces)
        tokens = self._merged(word[max(0, spaces - 1) :])
        ids = []
        if spaces > 1:  # the last space belongs to the run unless a letter took it
            alone = tokens[0] == SPACE
            ids = self._run(spaces if alone else spaces - 1)
            tokens = tokens[alone:]
        for token in tokens:
            known = self.ids.get(token)
            if known is None:
                ids.extend([self.bytes[byte] for byte in token.encode()])
            else:
                ids.append(known)
        return ids

    def _merged(self, word: str) -> list[str]:
        last = list(word)
        settled, apart = -1, self.apart
        for end, token in self.automaton.iter(word):  # longest first at each end
            if end == settled:
                continue
            before = end - len(token)
            if before >= 0:
                pair = last[before], token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= CACHED_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self._stay_apart(*pair)
                if not fits:
                    continue
            last[end], settled = token, end
        tokens, end = [], len(word) - 1
        while end >= 0:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether BPE leaves the border between two adjacent tokens alone.

        Undo the merges next to the border, the latest first. At each moment the two tokens
        that touch it must not have been an earlier choice than the merge just undone. Of
        equal merges the leftmost comes first, so one across the border precedes an equal
        one to its right but not one to its left.
        """
        order = self.order
        limit = len(order)
        while True:
            if order.get(left + right, limit) < limit:
                return False
            of_left, of_right = order.get(left, ATOM), order.get(right, ATOM)
            if of_left > of_right:
                limit, left = of_left, self.halves[left][1]
            elif of_right > ATOM:
                limit, right = of_right + 1, self.halves[right][0]
            else:
                return True

    def _run(self, spaces: int) -> list[int]:
        """Ids of a run of spaces: the leftmost pair that makes a piece is merged first."""
        sizes: list[int] = []
        for _ in range(spaces):
            size = 1
            while sizes and sizes[-1] + size in self.runs:
                size += sizes.pop()
            sizes.append(size)
        return [self.ids[SPACE] if size == 1 else self.runs[size] for size in sizes]


def merge_by_order(parts: list[str], order: dict[str, int], below: int) -> list[str]:
    """Plain BPE: merge the adjacent pair that is first in ``order`` until none is left."""
    while True:
        ranked = [(order.get(a + b, below), n) for n, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
        rank, n = min(ranked, default=(below, 0))
        if rank >= below:
            return parts
        parts[n : n + 2] = [parts[n] + parts[n + 1]]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and model file."""
    return PieceEncoder(path)


def encoded_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text with a SentencePiece BPE model and decode the ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``ids`` and ``decoded``. NULL and empty texts have no ids and
    decode to an empty text. An empty table gives no rows.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = [encoder.encode(text) for text in part["text"]]
                decoded = [encoder.model.decode(one.tolist()) if len(one) else "" for one in ids]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "ids": ids, "decoded": decoded})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        encode, "doc_id long, ids array<int>, decoded string"
    )
