"""Deduplicate the words in a text batch so each is tokenized once, several times less work."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

TEXT_BATCH_BYTES = 16 << 20
_SPACE = 0x20
_VISIBLE_ASCII = np.isin(np.arange(256), np.r_[0x21:0x7F])
# UTF-8 lead bytes of the two-byte Latin and Cyrillic letters.
_LETTER_LEAD = np.isin(np.arange(256), np.r_[0xC3:0xCA, 0xD0:0xD2])


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class WordIndex:
    """Non-null texts, dictionary-encoded as sequences of their ``distinct`` words.

    Each word keeps its leading space. Texts are split only at single spaces between characters that
    no tokenizer treats as whitespace, and are not split at all if ``cut`` is False.
    """

    def __init__(self, texts: pa.Array, *, cut: bool = True) -> None:
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]

        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[text_offsets] = True
        if cut:
            spaces = np.flatnonzero(data[2:-1] == _SPACE) + 2
            after_word = (
                _VISIBLE_ASCII[data[spaces - 1]] | _LETTER_LEAD[data[spaces - 2]]
            )
            before_word = (_VISIBLE_ASCII | _LETTER_LEAD)[data[spaces + 1]]
            is_word_start[
                spaces[after_word & before_word & ~is_word_start[spaces + 1]]
            ] = True
        word_offsets = np.flatnonzero(is_word_start)

        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        self.distinct: pa.Array = words.dictionary
        self._words = words.indices
        self._first_words = np.searchsorted(word_offsets, text_offsets)

    def per_text(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of each text's words in order."""
        lists = per_word.take(self._words)
        return pa.ListArray.from_arrays(
            lists.offsets.take(self._first_words), lists.values
        )
