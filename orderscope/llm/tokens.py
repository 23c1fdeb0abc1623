"""Fast encoding of whole texts with a byte-level tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: A byte-level tokenizer always starts a new token at a space followed by something visible,
WORD_START = re.compile(r"(?= \S)")
#: where letters end, and at a letter after a single line end.
PART_START = re.compile(rf"(?<={LETTER})(?=\W)|(?<=\S\n)(?={LETTER})")
LETTERS = re.compile(rf" ?{LETTER}+")
LONG_WORD = 64
#: Room for the words kept since the last change of halves; the older half may take as much again.
CACHED_BYTES = 64 << 20
#: What a word and its ids take beside their own bytes.
ENTRY_BYTES = 130


def _visible_bytes() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


VISIBLE_BYTES = _visible_bytes()


class TextEncoder:
    """Encodes texts to ids exactly as ``Tokenizer.encode`` does without special tokens.

    Most words of a corpus come back again and again, so the ids of short words are kept
    and only new words go to the tokenizer: plain letters straight to its model, anything
    else through all its steps. The tokenizer's added tokens, such as ``<|endoftext|>``, get
    their own ids wherever a text spells them out, so those ids don't mark document ends.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs a task on every core; more threads would only contend for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        splitter = self.tokenizer.pre_tokenizer
        if not isinstance(splitter, ByteLevel) or splitter.add_prefix_space or self.tokenizer.normalizer:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        tokens = self.tokenizer.get_added_tokens_decoder()
        if any(token.single_word or token.lstrip or token.rstrip for token in tokens.values()):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self.added = {token.content: struct.pack("<I", number) for number, token in tokens.items()}
        # The longest one counts where several start; without any, nothing matches.
        self.added_token = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        self.model = self.tokenizer.model
        # It only sees words that aren't kept here, so its own cache would cost more than it saves.
        self.model._resize_cache(0)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text as unsigned 32-bit numbers; NULL counts as empty."""
        known, found = self.known, []
        for n, piece in enumerate(self.added_token.split(text or "")):
            if n % 2:
                found.append(self.added[piece])
                continue
            for word in WORD_START.split(piece):
                found.append(known.get(word) or self._remembered(word, self._word))
        if self.known_bytes > CACHED_BYTES:  # words in use come back from the older half
            self.older, self.known, self.known_bytes = known, {}, 0
        return np.frombuffer(b"".join(found), dtype="<u4")

    def _remembered(self, word: str, encode) -> bytes:
        ids = self.known.get(word) or self.older.get(word) or encode(word)
        if len(word) <= LONG_WORD and word not in self.known:
            self.known[word] = ids
            self.known_bytes += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def _word(self, word: str) -> bytes:
        parts = PART_START.split(word)
        return b"".join([self._remembered(part, self._part) for part in parts]) if len(parts) > 1 else self._part(word)

    def _part(self, part: str) -> bytes:
        if LETTERS.fullmatch(part):
            ids = [token.id for token in self.model.tokenize(part.encode().decode("latin-1").translate(VISIBLE_BYTES))]
        else:
            ids = self.tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)
