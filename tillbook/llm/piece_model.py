"""Parse a SentencePiece model protobuf and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
# Piece types and model types, as numbered in sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Sentinel bytes that never occur in UTF-8. The first represents the space marker during decoding.
_MARKER_BYTE, _STRAY_BYTE = b"\xff", b"\xfe"


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece vocabulary and settings needed for encoding and decoding."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raise ``ValueError`` if it cannot be reproduced exactly."""
        pieces = []
        for entry in (
            dict(_iter_protobuf_fields(value))
            for field_number, value in _iter_protobuf_fields(serialized)
            if field_number == 1
        ):
            (score,) = struct.unpack("<f", entry.get(2, bytes(4)))
            pieces.append(Piece(entry[1].decode(), score, entry.get(3, NORMAL)))
        fields = dict(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(fields.get(field_number, b"")))
            for field_number in (2, 3)
        )

        algorithm = trainer_spec.get(3, UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24, False)
        if (
            algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not normalizer_spec.get(5, True)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        return cls(
            tuple(pieces),
            algorithm,
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            trims_spaces=bool(normalizer_spec.get(4, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the whole text."""
        spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        return self.adds_prefix and not any(
            spans_words(piece.text) for piece in self.pieces
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same ids, for text already normalised with ``character_map``.

        Like SentencePiece, it treats ``<s>`` as plain text.
        """
        steps = []
        if self.trims_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        vocab_has_byte_prefix = any(
            "<0" in text for text, _, kind in self.pieces if kind == NORMAL
        )
        if (
            self.algorithm == UNIGRAM
            and self.byte_fallback
            and not vocab_has_byte_prefix
        ):
            # Prevent unknown characters that spell a byte token (e.g. <0x41>) from matching it.
            byte_token_start = Regex(r"<(?=0x\h\h>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_token_start, "merged_with_previous"
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return each token id's surface bytes, to be joined and passed to :meth:`as_text`."""

        def to_surface(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([int(piece.text[1:-1], 16)]).replace(
                    _MARKER_BYTE, _STRAY_BYTE
                )
            special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
            encoded = piece.text.encode().replace(SPACE_MARKER.encode(), _MARKER_BYTE)
            return special_surfaces.get(piece.kind, encoded)

        return list(map(to_surface, self.pieces))

    def as_text(self, surface_bytes: bytes) -> str:
        """Decode joined surfaces, stripping the prefix marker. Each invalid byte becomes U+FFFD."""
        if self.trims_spaces:
            surface_bytes = surface_bytes.lstrip(_MARKER_BYTE)
        elif self.adds_prefix:
            surface_bytes = surface_bytes.removeprefix(_MARKER_BYTE)
        data = surface_bytes.replace(_MARKER_BYTE, b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub(
                "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
            )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # Special pieces must not match text, so prefix a space, which normalised text never has.
        # Byte pieces must keep their names, so score them below the same text as unknown characters.
        byte_penalty = 8 * (min(piece.score for piece in self.pieces) - 10)
        vocab = [
            (
                (text, byte_penalty if kind == BYTE else score)
                if kind in (NORMAL, BYTE)
                else (f" {text}", score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        # The model stores no merge list: any two pieces merge with the score of the result.
        # SentencePiece breaks ties by taking the leftmost merge, which has the longest left piece.
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + length]
            position += length
