"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

A document is split into pieces only if it exceeds the sequence capacity. The packing plan is
computed from a histogram of piece lengths, whose size depends on the capacity, not the corpus
(Gupta and Ho, 1999; Fleszar and Hindi, 2002). Each piece is then assigned a slot based on its
rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)
from starlens.llm.texts import slice_batches
from starlens.llm.token_ids import TextEncoder
from starlens.llm.workers import release_memory, use_small_batches
from starlens.operators.frames import create_literal_df
from starlens.operators.numbering import with_running_total
from starlens.session import get_shuffle_partitions
from starlens.sources.folders import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 1
ENCODE_BYTES = 2 * 2**20
MAX_RANK_BLOCK_ROWS = 2**16

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each ``text``, append ``eod_id``, and split into pieces every ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    Null or empty text yields the single token ``eod_id``. Each row is treated as a separate
    document, including duplicates and rows with null ids. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        for batch in slice_batches(batches, ENCODE_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            release_memory()
            ids = np.insert(ids, offsets[1:], eod_id)
            doc_lengths = np.diff(offsets) + 1
            num_pieces = -(-doc_lengths // capacity)
            doc_index = sizes_to_parent_indices(num_pieces)
            starts = ranges(0, num_pieces) * capacity
            lengths = np.minimum(doc_lengths[doc_index] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_index],
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
                    ),
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces by ``length``, assigning each a zero-based ``sequence_id`` and an ``offset``.

    Existing columns with those names are replaced; all others are kept. Sequences have no gaps and
    at most ``capacity`` tokens. Duplicate rows get separate slots, and equal-length pieces are
    ordered by row hash. Empty input gives empty output. Raises ``ValueError`` if any length is
    null or outside 1 to ``capacity``.
    """
    row = F.struct("*").alias("piece")
    pieces = materialize(pieces.select(row, F.col("length").cast("bigint")))
    if not pieces.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_literal_df(
        pieces.sparkSession,
        _generate_slots(plan_sequences(histogram, capacity)),
        SLOT_SCHEMA,
    )
    # Safe to broadcast: the plan has a few rows per length, regardless of the number of pieces.
    slots = F.broadcast(slots.withColumnRenamed("length", "slot_length"))
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assigned = _rank_within_length(pieces, histogram).join(slots, join_condition)
    position_exprs = {
        "sequence_id": "first_sequence + (rank - first_rank) div per_sequence",
        "offset": "first_offset + (rank - first_rank) % per_sequence * length",
    }
    piece = F.col("piece")
    for name, expr in position_exprs.items():
        piece = piece.withField(name, F.expr(expr))
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, piece ``offsets`` and ``tokens`` count.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("tokens")
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (head, piece) -> concat(head, piece))"
    )
    padded_length = f"int(if((tokens & (tokens - 1)) = 0, tokens, {capacity}))"
    padded_ids = f"rpad({concatenated_ids}, 4 * {padded_length}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids"
    return sequences.selectExpr(
        "sequence_id", padded_ids, "pieces.offset AS offsets", "tokens"
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (packing pattern, sequence count) pairs that exactly cover a length histogram.

    Each pattern combines the longest remaining piece with the pieces that minimize slack.
    It is repeated as many times as the remaining counts allow.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], target: int
) -> Counter:
    """Return the multiset of ``lengths`` (sorted ascending) with the largest sum up to ``target``.

    Bit s of ``reachable`` is set if the lengths tried so far can sum to s. Long pieces are tried
    first, and backtracking uses as few of each short length as possible, saving them for small gaps.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, target)]):
        history.append((length, reachable))
        for _ in range(min(counts[length], target // length)):
            reachable |= (reachable << length) & mask
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            selected[length] += 1
            total -= length
    return selected


def _generate_slots(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row per pattern and length, mapping a rank range to its positions."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting frequent lengths into blocks to limit skew."""
    target_rows = sum(histogram.values()) // (
        4 * get_shuffle_partitions(pieces.sparkSession)
    )
    block_rows = max(1, min(target_rows, MAX_RANK_BLOCK_ROWS))
    block_counts = [
        1 + histogram.get(n, 0) // block_rows
        for n in range(max(histogram, default=0) + 1)
    ]
    num_blocks = F.from_json(F.lit(str(block_counts)), "array<bigint>")[
        F.expr("int(length)")
    ]
    hashed = pieces.withColumn("draw", F.xxhash64("piece")).withColumn("one", F.lit(1))
    salted = hashed.withColumn("block", F.pmod("draw", num_blocks))
    ranked = with_running_total(salted, "one", "draw", ["length"], ["block"])
    return ranked.selectExpr("piece", "length", "running - 1 AS rank")
