"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Planning runs on the driver and needs only the histogram of piece lengths. The plan is a slot table
from which each piece's sequence and offset are computed, given its rank among pieces of the same
length. Ranks are assigned by range partition, so no task collects all pieces of a common length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.batches import Batches, map_batches, make_row_batcher
from tillbook.llm.byte_bpe import TextEncoder
from tillbook.llm.columns import null_to_empty
from tillbook.llm.packing_plan import Plan, plan_packing
from tillbook.llm.words import TEXT_BATCH_BYTES
from tillbook.operators.frames import create_empty_df, create_small_df
from tillbook.operators.ordered import running_total
from tillbook.workspace import stage

SEQUENCE_LENGTH = 2048
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, each long, first_sequence long,"
    " first_offset long"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_token_id``, and split it to fit ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). Only a document's first piece can be shorter than ``capacity``. A null or empty text
    yields only the EOS token, and invalid UTF-8 is replaced with U+FFFD. Every row produces its own
    pieces, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    to_batches = make_row_batcher(_PIECES_SCHEMA)

    def generate_pieces(batches: Batches) -> Iterator[tuple]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        for batch in batches:
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                token_bytes = token_ids.values.to_numpy().astype(
                    "<u4"
                ).tobytes() + eos_token_id.to_bytes(4, "little")
                ends = range(
                    len(token_ids) % capacity + 1, len(token_ids) + 2, capacity
                )
                for piece_index, end in enumerate(ends):
                    start = max(end - capacity, 0)
                    yield doc_id, piece_index, start, end - start, token_bytes[
                        4 * start : 4 * end
                    ]

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    return map_batches(
        texts,
        lambda batches: to_batches(generate_pieces(batches)),
        _PIECES_SCHEMA,
        TEXT_BATCH_BYTES,
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own
    position, including duplicates, and the placement of equal-length rows depends only on their
    values. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are
    preserved. Empty input returns an empty result. Raises ``ValueError`` if a length is null or not
    between 1 and ``capacity``.
    """
    staged = stage(
        pieces.drop("sequence_id", "offset").select(
            col("length").cast("long"),
            xxhash64("*").alias("draw"),
            struct("*").alias("row"),
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The slot table grows with the number of configurations, which is bounded by the capacity.
    slots = list(_generate_slots(plan_packing(histogram, capacity)))
    spark = pieces.sparkSession
    slots = broadcast(
        create_small_df(spark, slots, _SLOTS_SCHEMA)
        if slots
        else create_empty_df(spark, _SLOTS_SCHEMA)
    )
    ranked = running_total(
        staged.withColumn("one", lit(1)), "one", order_by=["draw"], within=["length"]
    ).withColumn("rank", col("running") - 1)
    join_condition = expr(
        "length = slot_length AND first_rank <= rank AND rank < end_rank"
    )
    return ranked.join(slots, join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _generate_slots(plan: Plan) -> Iterator[tuple]:
    """Yield one slot per configuration and length, mapping ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for config, count in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(config).items():
            first_rank = next_rank[length]
            yield length, first_rank, first_rank + per_sequence * count, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        first_sequence += count
