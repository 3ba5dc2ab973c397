"""Token ids of whole texts from a tokenizer file, encoding every distinct word once per worker."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from keelson.llm.text_arrays import text_buffer

END_ID = 1  # closes every document
REMEMBERED_WORDS = 800_000  # about 150 MB for each Python worker
_JOINED = 512


class WordEncoder:
    """Ids as a word-based BPE tokenizer gives them, as little-endian 32-bit integers.

    The tokenizer lower-cases, drops white space and never merges across it, so
    a text's ids are those of its words in a row. Special tokens' names in a
    text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.closes = np.zeros(self.size, bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode_block(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, ``END_ID`` last."""
        data, offsets = _split_stops(*text_buffer(texts))
        text = data.tobytes()
        if b"\xcc" not in text and b"\xcd" not in text:  # else a capital may stand before a combining accent
            text = text.lower()
        end = END_ID.to_bytes(4, "little")
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        pieces = [text[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        self._learn(list({w for words in pieces for w in words if w not in self.known}))
        for words in pieces:
            yield b"".join(map(self.known.__getitem__, words)) + end

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words; those of letters only go in joined, as each ends with one word-end token."""
        letters, others = [], []
        for word in words:
            (letters if word.decode().isalpha() else others).append(word)
        groups = [letters[i : i + _JOINED] for i in range(0, len(letters), _JOINED)]
        encoded = self.tokenizer.encode_batch_fast([b" ".join(g).decode() for g in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(group):
                others.extend(group)
                continue
            row, ends = ids.tobytes(), (ends * 4).tolist()
            self.known.update(zip(group, (row[a:b] for a, b in zip([0, *ends], ends))))
        for word, found in zip(
            others, self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        ):
            self.known[word] = np.array(found.ids, "<u4").tobytes()


def _split_stops(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts a space between an ASCII letter and the comma or full stop after it.

    The tokenizer splits there anyway; with the space, "word," and "word." are
    remembered as one word.
    """
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    stop = (data == ord(",")) | (data == ord("."))
    stop[1:] &= letter[:-1]
    stop[:1] = False
    places = np.flatnonzero(stop)
    return np.insert(data, places, 0x20), offsets + places.searchsorted(offsets)


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, shared by the tasks that it runs."""
    return WordEncoder(path)
