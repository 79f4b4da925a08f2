"""Apply the precompiled normalisation rules, such as NFKC, stored in a SentencePiece model.

SentencePiece applies the longest matching rule. The ``Precompiled`` normaliser in ``tokenizers``
does not, so it mishandles decomposed Japanese, Korean and full-width letters.
"""

from __future__ import annotations

import struct

# Bit masks for the fields of a 32-bit trie unit.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_LONG_OFFSET = 0x200
_VALUE = 0x7FFFFFFF
_ASCII = range(1, 0x80)


class CharacterMap:
    """A double-array trie of byte strings, whose leaves point to null-terminated replacements."""

    def __init__(self, charsmap: bytes) -> None:
        (trie_size,) = struct.unpack_from("<I", charsmap)
        self._units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
        self._replacements = charsmap[4 + trie_size :]
        self._ascii_openings = {
            chr(byte) for byte in _ASCII if self._has_ascii_rule(0, byte)
        }

    def apply(self, text: str) -> str:
        """Normalise ``text`` left to right, applying the longest matching rule at each position."""
        if text.isascii() and self._ascii_openings.isdisjoint(text):
            return text
        data = text.encode()
        normalized = bytearray()
        position = 0
        while position < len(data):
            replacement, position = self._longest_rule(data, position)
            normalized += replacement
        return normalized.decode()

    def _longest_rule(self, data: bytes, start: int) -> tuple[bytes, int]:
        """Return the longest match's replacement and end offset, or pass one byte through."""
        node = 0
        longest_match = (data[start : start + 1], start + 1)
        for position in range(start, len(data)):
            if (node := self._child(node, data[position])) is None:
                break
            if self._units[node] & _ENDS_RULE:
                offset = self._units[self._children(node)] & _VALUE
                longest_match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    position + 1,
                )
        return longest_match

    def _has_ascii_rule(self, parent: int, byte: int) -> bool:
        if (node := self._child(parent, byte)) is None:
            return False
        is_terminal = bool(self._units[node] & _ENDS_RULE)
        return is_terminal or any(
            self._has_ascii_rule(node, next_byte) for next_byte in _ASCII
        )

    def _child(self, parent: int, byte: int) -> int | None:
        node = self._children(parent) ^ byte
        return node if byte and self._units[node] & _LABEL == byte else None

    def _children(self, node: int) -> int:
        unit = self._units[node]
        return node ^ ((unit >> 10) << (8 if unit & _LONG_OFFSET else 0))
