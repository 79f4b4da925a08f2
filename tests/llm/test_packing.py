"""Tests for sequence packing.

Plans are checked against bounds and known optima, and sequences against the reference tokenizer.
"""

import json
import math
import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.byte_bpe import TextEncoder
from tillbook.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from tillbook.llm.packing_plan import best_fit, plan_packing
from tillbook.llm.queries import PACKING_VOCABULARY
from tillbook.llm.words import tokenizer_file


def test_planner_finds_optimum_that_best_fit_misses():
    histogram = {103: 600, 53: 600, 52: 600, 49: 1200}
    assert (plan_packing(histogram, 204).total(), best_fit(histogram, 204).total()) == (
        900,
        1100,
    )


@pytest.mark.parametrize("copies", [1, 10**9])
@pytest.mark.parametrize("seed", range(3))
def test_plan_packs_every_chunk_once_and_is_near_optimal(seed, copies):
    lengths = Counter(random.Random(seed).choices(range(20, 60), k=2000))
    histogram = {length: count * copies for length, count in lengths.items()}
    plan = plan_packing(histogram, 128)
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert sum(configuration) <= 128
        packed_counts += {
            length: n * count for length, n in Counter(configuration).items()
        }
    assert packed_counts == histogram
    assert plan.total() <= 1.01 * sum(map(math.prod, histogram.items())) / 128


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    parts = [
        *"ab1'.é東📦\n\t\u00a0\u0085\u2003",
        " ",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    path = tokenizer_file(vocabulary)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    expected = Tokenizer.from_file(path).encode_batch(
        texts[7:], add_special_tokens=False
    )
    actual = TextEncoder(Path(path).read_text("utf-8")).encode(pa.array(texts).slice(7))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def read_tokenizer_definition() -> str:
    return Path(tokenizer_file(PACKING_VOCABULARY)).read_text("utf-8")


def assert_matches_reference_tokenizer(definition: str, texts: list[str]) -> None:
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    actual = TextEncoder(definition).encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_words_are_not_reencoded_for_different_adjacent_punctuation():
    encoder = TextEncoder(read_tokenizer_definition())
    words = generate_text(0, 40).split()
    spies = {
        k: Mock(wraps=v) for k, v in vars(encoder).items() if isinstance(v, Tokenizer)
    }
    vars(encoder).update(spies)
    texts = [
        f"so {a}{sep}{b}." for a in words for b in words for sep in (".\n", "-", "/7/")
    ]
    encoder.encode(pa.array(texts))
    tokenizer_inputs = {
        name: "".join(text for call in spy.method_calls for text in call.args[0])
        for name, spy in spies.items()
    }
    assert {"".join(tokenizer_inputs.values()).count(word) for word in words} == {2}
    assert not any(word in tokenizer_inputs["_tokenizer"] for word in words)


def test_word_boundaries_match_reference_tokenizer():
    characters = "asdtl1'.(-éßяλא×́東\r\n\n\t\x00\x0b\x1c    "
    parts = [*characters, "'ll", "re", "<|endoftext|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    texts += [f"{c}s the{c}'s {c}.\n\n{c}{c}e 1{c}2" for c in map(chr, range(0x900))]
    assert_matches_reference_tokenizer(read_tokenizer_definition(), texts)


@pytest.mark.parametrize(
    "texts", [[], [""], ["a"], ["."], ["one\n\n", "two"], ["x" * 30_000]]
)
def test_encodes_batches_with_few_or_no_words(texts):
    assert_matches_reference_tokenizer(read_tokenizer_definition(), texts)


@pytest.mark.parametrize(
    "change", ["no added token", "added word", "merged zero", "whole words"]
)
def test_byte_level_vocabulary_variants_match_reference_tokenizer(change):
    definition = json.loads(read_tokenizer_definition())
    model = definition["model"]
    added_token = definition["added_tokens"].pop()
    if change == "added word":
        definition["added_tokens"] = [
            added_token | {"content": "kilo", "single_word": True}
        ]
    elif change == "merged zero":
        model["vocab"]["oĀ"] = len(model["vocab"])
        model["merges"][0] = (
            "o Ā" if isinstance(model["merges"][0], str) else ["o", "Ā"]
        )
    elif change == "whole words":
        model["vocab"]["bakilo"] = len(model["vocab"])
        model["ignore_merges"] = True
    texts = ["bakilo, kilo_1 kilo\nkilo-so\x00 <|endoftext|>", generate_text(0, 300)]
    assert_matches_reference_tokenizer(json.dumps(definition), texts)


@pytest.mark.usefixtures("spread_out")
def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_file(PACKING_VOCABULARY)
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    chunks_df = tokenize_and_chunk(documents(spark, rows), path, capacity=capacity)
    packed_df = pack_pieces(chunks_df, capacity=capacity)
    sequence_rows = collect_rows(assemble_sequences(packed_df))
    sequences = {
        seq_id: np.frombuffer(ids, "<u4").tolist() for seq_id, ids, *_ in sequence_rows
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        bounds = sorted({0, *range(len(ids), 0, -capacity)})
        expected += [
            (doc_id, n, a, ids[a:b]) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) == capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(map(len, sequences.values())) / capacity + 2


def test_preserves_extra_columns_and_overwrites_existing_positions(spark):
    packed_df = pack_pieces(table(spark, [(5,)] * 4, "length int"), capacity=10)
    actual = collect_rows(packed_df.select("sequence_id", "offset", "row"))
    assert_same_rows(
        actual, [(seq_id, offset, "row") for seq_id in (0, 1) for offset in (0, 5)]
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(spark, [(0,), (None,), (11,), (10,)], "length int"), capacity=10
        )


def test_empty_table(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), tokenizer_file(PACKING_VOCABULARY)
    )
    assert pack_pieces(chunks_df).count() == 0
