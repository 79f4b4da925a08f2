"""Encode full texts to token ids with ``tokenizers``, with a fast path for byte-level BPE.

A byte-level BPE tokenizer pre-tokenizes text with a regex and merges bytes within each match. Each
distinct run of letters is therefore encoded once per batch, regardless of surrounding punctuation,
and without the regex, which is as expensive as the merges.
"""

from __future__ import annotations

import json
import re
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.words import WordIndex

_WORDS_PER_CALL = 256
# The separator byte between runs of letters, and its token in a byte-level vocabulary.
_DIVIDER, _DIVIDER_TOKEN = "\x00", "Ā"
# One- and two-byte letters from Unicode 3.2, so every tokenizer classifies them as letters.
_LETTERS = "".join(
    char
    for char in map(chr, range(0x800))
    if char.isalpha() and ucd_3_2_0.category(char)[0] == "L"
)
_IS_LETTER = np.isin(
    np.arange(1 << 16), [int.from_bytes(char.encode(), "big") for char in _LETTERS]
)
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# Excludes the space, which attaches to the following letters, and the apostrophe, which may.
_IS_SPLIT_BOUNDARY = np.isin(
    np.arange(256), [*b"\t\n\r", *range(0x21, 0x27), *range(0x28, 0x7F)]
)


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = _is_plain_byte_level_bpe(config)
        self._divider_id = _divider_id(config["model"])
        self._added = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            ids = (_encode_text(self._tokenizer, text) for text in texts.to_pylist())
            return pa.array(ids, pa.list_(pa.int32()))
        # Memory peaks during indexing, so release what Arrow still holds from the previous batch.
        pa.default_memory_pool().release_unused()
        index = WordIndex(texts)
        if self._divider_id is None:
            return index.per_text(self._encode_words(index.distinct))
        return index.per_text(self._encode_in_parts(index.distinct))

    def _encode_in_parts(self, words: pa.Array) -> pa.ListArray:
        """Split ``words`` around runs of letters and encode each distinct part once."""
        parts = _split_at_letters(words, whole=self._holds_added_token(words))
        dict_encoded = parts.values.dictionary_encode()
        distinct = dict_encoded.dictionary
        is_run = _matches(distinct, f"^ ?[{_LETTERS}]+$") & ~self._holds_added_token(
            distinct
        )
        run_ids = self._encode_runs(distinct.filter(is_run))
        other_ids = self._encode_words(distinct.filter(~is_run))
        positions = (
            np.where(is_run, is_run.cumsum(), len(run_ids) + (~is_run).cumsum()) - 1
        )
        ids = pa.concat_arrays([run_ids, other_ids]).take(
            positions[dict_encoded.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        """Apply BPE merges to runs of letters in batches, with a separator after each run."""
        delimited = pc.binary_join_element_wise(runs, _scalar(""), _scalar(_DIVIDER))
        ids = _encode_chunks(
            self._merger, delimited, np.arange(0, len(runs), _WORDS_PER_CALL)
        )
        separators = np.flatnonzero(ids == self._divider_id)
        ends = separators - np.arange(len(separators))
        return pa.ListArray.from_arrays(
            np.r_[0, ends].astype(np.int32), np.delete(ids, separators)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words, then recover word boundaries from token byte lengths."""
        joins_prev = _matches(words, r"^ [!-~\pL]")
        joins_next = _matches(words, r"[!-~\pL]$")
        is_chunk_start = ~(joins_prev & np.roll(joins_next, 1))
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids = _encode_chunks(self._tokenizer, words, np.flatnonzero(is_chunk_start))
        word_ends = pc.binary_length(words).to_numpy().cumsum()
        ends = np.searchsorted(self._token_bytes[ids].cumsum(), word_ends, side="right")
        return pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids)

    def _holds_added_token(self, words: pa.Array) -> np.ndarray:
        return (
            _matches(words, self._added) if self._added else np.zeros(len(words), bool)
        )


def _split_at_letters(words: pa.Array, *, whole: np.ndarray) -> pa.LargeListArray:
    """Split each word around runs of letters, only where the pre-tokenizer would also split."""
    lengths = pc.binary_length(words).to_numpy()
    word_offsets = np.r_[0, lengths.cumsum()]
    data = np.frombuffer(_join_words(words, np.zeros(1, int))[0].as_buffer(), np.uint8)
    is_part_start = np.zeros(len(data) + 1, bool)
    is_part_start[word_offsets] = True

    is_letter = _IS_LETTER[data]
    is_two_byte_letter = _IS_LETTER[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_letter[:-1] |= is_two_byte_letter
    is_letter[1:] |= is_two_byte_letter
    is_letter &= np.repeat(~whole, lengths)
    edges = np.flatnonzero((is_letter[:-1] != is_letter[1:]) & ~is_part_start[1:-1]) + 1
    run_starts = edges[is_letter[edges]]
    run_ends = edges[~is_letter[edges]]
    is_part_start[run_ends[data[run_ends] < 0x80]] = True
    is_part_start[run_starts[_IS_SPLIT_BOUNDARY[data[run_starts - 1]]]] = True
    # The pre-tokenizer splits the last whitespace character before a letter from any earlier ones.
    is_part_start[run_starts[_IS_WHITESPACE[data[run_starts - 1]]] - 1] = True

    part_offsets = np.flatnonzero(is_part_start)
    buffers = pa.py_buffer(part_offsets), pa.py_buffer(data)
    parts = pa.LargeStringArray.from_buffers(len(part_offsets) - 1, *buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(part_offsets, word_offsets), parts
    )


def _encode_chunks(
    tokenizer: Tokenizer, words: pa.Array, starts: np.ndarray
) -> np.ndarray:
    """Encode ``words`` in chunks beginning at ``starts`` and return the concatenated token ids."""
    chunks = ["", *_join_words(words, starts).to_pylist()]
    return np.concatenate([_encode_text(tokenizer, chunk) for chunk in chunks])


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)


def _join_words(words: pa.Array, starts: np.ndarray) -> pa.Array:
    chunks = pa.LargeListArray.from_arrays(np.r_[starts, len(words)], words)
    return pc.binary_join(chunks, _scalar(""))


def _matches(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _scalar(text: str) -> pa.Scalar:
    return pa.scalar(text, pa.large_string())


def _divider_id(model: dict) -> int | None:
    """Return the separator's token id if ``model`` is pure BPE and never merges the separator."""
    if model.get("type") != "BPE" or model.get("ignore_merges"):
        return None
    matching_tokens = [token for token in model["vocab"] if _DIVIDER_TOKEN in token]
    return (
        model["vocab"][_DIVIDER_TOKEN] if matching_tokens == [_DIVIDER_TOKEN] else None
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether each token character maps to one input byte and no token spans two words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            " " in token["content"]
            or not token["content"].isascii()
            or token["rstrip"]
            or token["lstrip"]
            for token in config["added_tokens"]
        )
    )
