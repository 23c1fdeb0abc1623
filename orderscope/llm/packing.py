"""Packing documents into training sequences of one length with almost no padding."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderscope.llm.tokens import text_encoder

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
        "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
    }
)
#: Sequence ids are the task's number times this, plus a count.
SEQUENCES_PER_TASK = 1 << 36
#: Rows are taken from Spark and returned to it in groups that hold about this many ids.
IDS_AT_ONCE = 1 << 20
DOCS_AT_ONCE = 200
#: Ids that may wait in open sequences of a task, as a multiple of the sequence length.
OPEN_SEQUENCES = 2_048


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class SequencePacker:
    """Places pieces one at a time, by the sum-of-squares rule.

    ``counts[level]`` is the number of open sequences filled up to ``level``. A piece goes
    where the sum of the squared counts afterwards is smallest, which keeps open sequences
    spread over many levels, so that a fitting gap is nearly always at hand. Where documents
    don't fit together, such as many of just over half a sequence, open sequences pile up:
    once they hold ``open_ids``, the fullest half of them is filled up from each other.
    """

    def __init__(self, capacity: int, first_sequence: int, open_ids: int | None = None) -> None:
        self.capacity, self.next_sequence = capacity, first_sequence
        self.most_open = OPEN_SEQUENCES * capacity if open_ids is None else open_ids
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.open_ids = self.ready_ids = 0
        self.rows: list[tuple] = []

    def add(self, document: Piece) -> None:
        """Full windows of a long document are sequences of their own; the rest is placed."""
        while len(document.ids) >= self.capacity:
            window, document = document.cut(self.capacity)
            self._close([window])
        if not len(document.ids):
            return
        if document.start:  # a view would keep the whole document in memory
            document = document._replace(ids=document.ids.copy())
        level = self._best_level(len(document.ids))
        self._place([*self._taken(level), document] if level else [document])
        if self.open_ids > self.most_open:
            rest = self._filled_up(self.most_open // 2)
            if rest:
                self._place(list(rest))

    def _place(self, pieces: list[Piece]) -> None:
        level = sum(len(piece.ids) for piece in pieces)
        if level == self.capacity:
            self._close(pieces)
        else:
            self.open.setdefault(level, []).append(pieces)
            self.counts[level] += 1
            self.open_ids += level

    def _taken(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.open_ids -= level
        return self.open[level].pop()

    def _best_level(self, size: int) -> int:
        """The level to fill up, or 0 to open a new sequence; of equals, the fullest."""
        levels = np.flatnonzero(self.counts[: self.capacity - size + 1])
        if not len(levels):
            return 0
        # Moving one sequence from level h to g changes n(h)^2 + n(g)^2 by this much.
        change = 1 - 2 * self.counts[levels] + np.where(levels + size < self.capacity, 1 + 2 * self.counts[levels + size], 0)
        best = len(levels) - 1 - int(np.argmin(change[::-1]))
        return int(levels[best]) if change[best] <= 1 + 2 * self.counts[size] else 0

    def finish(self) -> None:
        """Fill up all open sequences from each other.

        What is left after the last full one is cut into lengths that are powers of two, which
        need no padding.
        """
        left = self._filled_up(0)
        total = sum(len(piece.ids) for piece in left)
        while total:
            size = 1 << (total.bit_length() - 1)
            self._close(self._cut_off(left, size))
            total -= size

    def _filled_up(self, keep_ids: int) -> deque[Piece]:
        """Take open sequences, fullest first, until ``keep_ids`` are left, and lay their pieces
        end to end, cut at the capacity. Returns what does not fill a sequence."""
        left: deque[Piece] = deque()
        waiting = 0
        for level in range(self.capacity - 1, 0, -1):
            while self.counts[level] and self.open_ids > keep_ids:
                left.extend(self._taken(level))
                waiting += level
                if waiting >= self.capacity:
                    self._close(self._cut_off(left, self.capacity))
                    waiting -= self.capacity
        return left

    @staticmethod
    def _cut_off(left: deque[Piece], size: int) -> list[Piece]:
        pieces = []
        while size:
            piece = left.popleft()
            if len(piece.ids) > size:
                piece, rest = piece.cut(size)
                left.appendleft(rest)
            pieces.append(piece)
            size -= len(piece.ids)
        return pieces

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            size = len(piece.ids)
            self.rows.append(
                (piece.doc_id, piece.start, size, piece.ids.tobytes(), piece.doc_tokens, self.next_sequence, offset)
            )
            offset += size
        self.ready_ids += offset
        self.next_sequence += 1

    def take_rows(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [()] * len(PIECE_SCHEMA)
        table = pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, PIECE_SCHEMA.types, strict=True)], schema=PIECE_SCHEMA)
        self.rows, self.ready_ids = [], 0
        return table


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode every text, append ``end_id`` and pack the ids into sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    piece of a document: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (of its whole document),
    ``sequence_id`` and ``offset`` in that sequence. Every id is in exactly one piece.

    A sequence holds ``capacity`` ids or, for a few at the end of each task, a power of two.
    ``capacity`` must be a power of two itself. NULL and empty texts hold the end id alone,
    repeated rows are packed each time, and an empty table gives no rows.

    Each task packs the documents it reads, so nothing is shuffled. In memory it keeps one
    document and at most ``OPEN_SEQUENCES`` times ``capacity`` ids that wait for a place.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        packer = SequencePacker(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                doc_ids, texts = [column.to_pylist() for column in batch.slice(start, DOCS_AT_ONCE).columns]
                for doc_id, text in zip(doc_ids, texts, strict=True):
                    ids = np.append(encoder.encode(text), np.uint32(end_id))
                    packer.add(Piece(doc_id, 0, ids, len(ids)))
                    if packer.ready_ids >= IDS_AT_ONCE:
                        yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(pack, from_arrow_schema(PIECE_SCHEMA))
