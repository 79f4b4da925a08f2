"""Parity tests for the reimplemented tokenizer against the SentencePiece library on full texts."""

import random
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.character_map import CharacterMap
from tillbook.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from tillbook.llm.queries import PIECE_MODEL
from tillbook.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tillbook.llm.words import tokenizer_file


def build_synthetic_model(
    algorithm, byte_fallback, add_dummy_prefix, remove_extra_whitespaces
):
    """Build a serialized SentencePiece model with a few synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    for text in "▁ a b é t h e ▁a ab ba ▁ab aba th he the ▁the".split():
        pieces.append((text, -rng.uniform(1, 9), NORMAL))
    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_field(2, bytes([0x18, algorithm, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(entries)
        + trainer_spec
        + encode_field(
            3, bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces])
        )
    )


def normalizer(rule_name, marks_words=True):
    """Return a built-in SentencePiece normalizer; ``marks_words`` toggles whitespace handling."""
    model_proto = SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    flags = bytes([0x1A, 6, 0x18, marks_words, 0x20, marks_words, 0x28, marks_words])
    return SentencePieceNormalizer(model_proto=model_proto + flags)


def assert_matches_sentencepiece(model_proto, extra_parts=()):
    parts = [
        *"aab1.é東📦\n\t\u00a0▁    ",
        "the",
        "<s>",
        "<unk>",
        "<0x41>",
        " " * 13,
        "....",
    ]
    parts += extra_parts
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    actual = codec.encode(pa.array(texts), verify=True)
    for text, ids in zip(texts, actual["ids"].to_pylist()):
        assert ids == reference.encode(text), repr(text)
    assert all(actual["matches_library"].to_pylist())
    for ids, text in zip(
        actual["ids"].to_pylist(), codec.decode(actual["ids"]).to_pylist()
    ):
        assert text == reference.decode(ids), ids


def test_parity_with_published_model():
    assert_matches_sentencepiece(Path(tokenizer_file(PIECE_MODEL)).read_bytes())


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "options", [(1, 1, 0), (1, 1, 1), (0, 1, 1), (1, 0, 0), (0, 0, 1)]
)
def test_parity_with_synthetic_models(algorithm, options):
    assert_matches_sentencepiece(build_synthetic_model(algorithm, *options))


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_parity_with_character_map(algorithm, rules):
    decomposed = [
        "e\u0301",
        "\uff21\u0301",
        "\uff76\uff9e",
        "\u1100\u1161",
        "\u2122\ufe0f",
    ]
    model_proto = (
        build_synthetic_model(algorithm, 1, 1, 1)
        + normalizer(rules).serialized_model_proto()
    )
    assert_matches_sentencepiece(
        model_proto, [*"A\ufb01\u2460\x00\x01\u200b\ufeff", "\r\n", *decomposed]
    )


def test_character_normalization_matches_sentencepiece():
    reference = normalizer("nmt_nfkc_cf", marks_words=False)
    model = PieceModel.parse(normalizer("nmt_nfkc_cf").serialized_model_proto())
    character_map = CharacterMap(model.character_map)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    for text in (characters, unicodedata.normalize("NFD", characters)):
        assert character_map.apply(text) == reference.normalize(text)


def test_rejects_unsupported_algorithm():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(build_synthetic_model(3, 0, 1, 1))


def test_edge_case_rows_round_trip(spark):
    path = tokenizer_file(PIECE_MODEL)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    encoded_df = encode_pieces(documents(spark, rows), path, verify=True)
    encode = SentencePieceProcessor(model_file=path).encode
    assert_same_rows(
        collect_rows(encoded_df),
        [(n, encode(text or ""), True, True) for n, text in rows],
    )
    assert_same_rows(
        collect_rows(decode_pieces(encoded_df, path)),
        [(n, text or "") for n, text in rows],
    )


def test_decodes_null_control_and_invalid_ids(spark):
    lead_byte_id = 3 + 0xE2
    rows = [
        (1, None),
        (2, [1, 2]),
        (3, [None, -1, 10**6]),
        (4, [lead_byte_id, lead_byte_id]),
    ]
    encoded_df = table(spark, rows, "doc_id long, ids array<int>").coalesce(1)
    actual = collect_rows(decode_pieces(encoded_df, tokenizer_file(PIECE_MODEL)))
    assert_same_rows(actual, [(1, ""), (2, ""), (3, " ⁇ " * 3), (4, "\ufffd" * 2)])


def test_empty_table(spark):
    path = tokenizer_file(PIECE_MODEL)
    encoded_df = encode_pieces(documents(spark, []), path)
    assert (encoded_df.count(), decode_pieces(encoded_df, path).count()) == (0, 0)
