"""Round trips of encoded, stored and packed texts against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderscope.llm import elias_fano
from orderscope.llm.packing import Piece, SequencePacker, packed_sequences
from orderscope.llm.piece_codec import encoded_pieces, piece_encoder
from orderscope.llm.storage import stored
from orderscope.llm.token_store import read_tokens, write_tokens
from orderscope.llm.tokens import text_encoder
from orderscope.session import scratch_path
from tests.llm.corpus import TEXTS, odd_docs

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "Bc", "é", "ł", " ", "  ", "\n", "\n\n", "'s", "’", ".", ",", "1", "_", "½", "\t", "\xa0", "日本", "́", "-", "🙂", "▁", "<|endoftext|>", "<|"]


def _made_texts():
    chance = random.Random(4)
    return ["".join(chance.choice(PARTS) for _ in range(chance.randint(0, 14))) for _ in range(3000)]


def _ids(text):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_fast_encoding_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    texts = _made_texts()
    for text, one in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert text_encoder(BYTE_LEVEL).encode(text).tolist() == one.ids, text


def test_prefix_table_equals_sentencepiece():
    model = SentencePieceProcessor(model_file=PIECES)
    for text in _made_texts():
        assert piece_encoder(PIECES).encode(text).tolist() == model.encode(text), text


def test_encoded_pieces_of_odd_rows(spark):
    model = SentencePieceProcessor(model_file=PIECES)
    found = sorted((str(row["doc_id"]), row["ids"], row["decoded"]) for row in encoded_pieces(odd_docs(spark), PIECES).collect())
    assert found == sorted((str(doc_id), model.encode(text or ""), model.decode(model.encode(text or ""))) for doc_id, text in TEXTS)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [1, 1, 5, 90, 90, 4000], list(range(0, 10**6, 777)), [2**40]])
def test_elias_fano_gives_back_every_value(values):
    coded = elias_fano.Sequence(*elias_fano.encode(np.array(values, dtype=np.int64)))
    assert len(coded) == len(values)
    assert coded.select(np.arange(len(values))).tolist() == values


def test_token_store_gives_back_every_document(spark):
    docs = odd_docs(spark)
    path = scratch_path(spark, "tokens")
    write_tokens(docs, path, BYTE_LEVEL, end_id=0)
    rows = read_tokens(spark, path).orderBy("start").collect()
    got = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows]
    assert sorted(map(repr, got)) == sorted(repr((doc_id, [*_ids(text), 0])) for doc_id, text in TEXTS)
    assert [row["doc_id"] for row in rows] == sorted((doc_id for doc_id, _ in TEXTS), key=lambda x: -1 if x is None else x)
    assert [row["start"] for row in rows] == np.cumsum([0, *[row["n_tokens"] for row in rows[:-1]]]).tolist()
    empty = scratch_path(spark, "tokens")
    write_tokens(stored(docs.where("false"), "empty"), empty, BYTE_LEVEL, end_id=0)
    assert read_tokens(spark, empty).count() == 0


def test_packing_holds_every_id_once_without_gaps(spark):
    docs = odd_docs(spark)
    rows = packed_sequences(docs, BYTE_LEVEL, end_id=1, capacity=64).collect()
    assert sum(row["length"] for row in rows) == sum(len(_ids(text)) + 1 for _, text in TEXTS)
    long = sorted((row["start"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows if row["doc_id"] == 6)
    assert [one for _, ids in long for one in ids] == [*_ids(dict(TEXTS)[6]), 1]
    sequences = {}
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert all(size <= 64 and size.bit_count() == 1 for size in sequences.values())
    assert packed_sequences(docs.where("false"), BYTE_LEVEL, end_id=1).count() == 0


def test_documents_that_do_not_fit_together_wait_in_bounded_memory():
    packer, pieces, sizes = SequencePacker(capacity=64, first_sequence=0, open_ids=64 * 20), {}, {}
    for n in range(5_000):
        sizes[n] = 200 if n % 100 == 0 else 35 + n % 5
        packer.add(Piece(n, 0, np.full(sizes[n], n, dtype="<u4"), sizes[n]))
        assert packer.open_ids <= 64 * 20
        waiting = [piece for level in packer.open.values() for one in level for piece in one]
        assert all(piece.ids.base is None or len(piece.ids.base) <= 64 for piece in waiting)
    packer.finish()
    lengths = {}
    for row in packer.take_rows().to_pylist():
        assert row["ids"] == np.full(row["length"], row["doc_id"], dtype="<u4").tobytes()
        pieces.setdefault(row["doc_id"], []).append((row["start"], row["length"]))
        lengths[row["sequence_id"]] = lengths.get(row["sequence_id"], 0) + row["length"]
    for n, size in sizes.items():
        end = 0
        for start, length in sorted(pieces[n]):
            assert start == end
            end += length
        assert end == size
    assert sum(length != 64 for length in lengths.values()) <= 6
