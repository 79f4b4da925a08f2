"""SentencePiece encoding and decoding using the ``tokenizers`` library, in one shuffle-free pass.

The model file is read once and broadcast, so executors do not need a local copy.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import BATCH_BYTES, Batches, split_batches, map_batches
from tillbook.llm.character_map import CharacterMap
from tillbook.llm.columns import null_to_empty
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.words import TEXT_BATCH_BYTES, WordIndex

_WORDS_PER_CALL = 4096
_IDS = pa.list_(pa.int32())


def encode_pieces(
    docs: DataFrame, model_path: str, *, threads: int = 2, verify: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, using ``threads`` per task.

    With ``verify``, ``matches_library`` indicates whether SentencePiece gives the same ids for
    every word, and ``round_trips`` whether they decode to the original text. A text that contains
    the word marker U+2581 or is changed by the model's normaliser does not round-trip.

    A null or empty text has no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, including duplicates and rows with a null ``doc_id``. Other columns are ignored,
    and empty input gives an empty result.
    """
    model_broadcast = _broadcast_model(docs, model_path)

    def encode(batches: Batches) -> Batches:
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1), RAYON_NUM_THREADS=str(threads)
        )
        codec = PieceCodec(model_broadcast.value)
        for batch in batches:
            columns = codec.encode(batch["text"], verify=verify)
            result = pa.record_batch({"doc_id": batch["doc_id"], **columns})
            yield from split_batches([result], BATCH_BYTES)

    verify_fields = ", matches_library boolean, round_trips boolean" if verify else ""
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    return map_batches(
        texts, encode, f"doc_id long, ids array<int>{verify_fields}", TEXT_BATCH_BYTES
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Control ids are skipped, null or
    out-of-vocabulary ids decode as the unknown token, and invalid bytes become U+FFFD. Rows are
    decoded independently, including duplicates. Other columns are ignored, and empty input gives
    an empty result.
    """
    model_broadcast = _broadcast_model(encoded, model_path)

    def decode(batches: Batches) -> Batches:
        codec = PieceCodec(model_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", array()).alias("ids")
    )
    return map_batches(ids_df, decode, "doc_id long, text string")


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast[bytes]:
    serialized = Path(model_path).read_bytes()
    PieceModel.parse(serialized)
    return df.sparkSession.sparkContext.broadcast(serialized)


class PieceCodec:
    """Encodes and decodes Arrow arrays that contain no nulls."""

    def __init__(self, serialized: bytes) -> None:
        self._model = PieceModel.parse(serialized)
        self._by_word = self._model.keeps_words_apart
        rules = self._model.character_map
        self._mapped = CharacterMap(rules).apply if rules else str
        self._tokenizer = self._model.tokenizer()
        self._library = SentencePieceProcessor(model_proto=serialized)
        self._surfaces = pa.array(self._model.surfaces())

    def encode(self, texts: pa.Array, *, verify: bool = False) -> dict[str, pa.Array]:
        """Encode ``texts`` and return the columns that :func:`encode_pieces` adds."""
        # Prepend a space so that every word starts with one, which the word marker replaces.
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        index = WordIndex(prefixed, cut=self._by_word)
        id_chunks, mismatches = [pa.array([], _IDS)], []
        for start in range(0, len(index.distinct), _WORDS_PER_CALL):
            words = [
                word[1:]
                for word in index.distinct.slice(start, _WORDS_PER_CALL).to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                list(map(self._mapped, words))
            )
            ids = [encoding.ids for encoding in encodings]
            id_chunks.append(pa.array(ids, _IDS))
            if verify:
                reference_ids = self._library.encode(words, num_threads=1)
                mismatches += [
                    () if a == b else (1,) for a, b in zip(ids, reference_ids)
                ]

        columns = {"ids": index.per_text(pa.concat_arrays(id_chunks))}
        if verify:
            mismatch_counts = index.per_text(pa.array(mismatches, _IDS)).value_lengths()
            batches = split_batches([pa.record_batch(columns)], BATCH_BYTES)
            decoded = pa.concat_arrays([self.decode(batch["ids"]) for batch in batches])
            columns["matches_library"] = pc.equal(mismatch_counts, 0)
            columns["round_trips"] = pc.equal(decoded, texts)
        return columns

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(pc.if_else(in_vocab, flat_ids, None))
        surface_lists = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]),
            surfaces.fill_null(self._model.unknown_surface),
        )
        joined = pc.binary_join(surface_lists, b"").to_pylist()
        return pa.array(map(self._model.as_text, joined), pa.string())
