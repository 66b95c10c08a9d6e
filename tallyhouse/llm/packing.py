"""Pack documents into training sequences with multiple context lengths (tiers).

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the smallest
tier that fits it, so short documents avoid the cost of long attention windows. Tiers are packed
longest first, filling spare capacity with documents from shorter tiers. Sequences with the same tier
and similar attention cost are then grouped into training steps to reduce stragglers.

Each task tokenizes and packs its own partition, one size-limited pool at a time. This shuffles
neither texts nor token ids, and an already mixed input remains mixed.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.numeric import integer_divide
from tallyhouse.llm.frames import unwrap_rows, wrap_rows
from tallyhouse.llm.tasks import iter_batch_slices
from tallyhouse.llm.tokens import Encoder
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordered import with_running_aggregates, running_count
from tallyhouse.sources.scratch import checkpointed

TIERS = (512, 1024, 2048, 4096)
POOL_BYTES = 4 * 2**20

_PIECES_SCHEMA = """
    doc_id long, doc_tokens long, start long, length long, token_ids binary,
    sequence_id long, offset long, tier int"""
_SEQUENCES_PER_TASK = 2**33


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return the `[start:end]` slice of this piece."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence position.

    Each document is terminated by `eos_id`, which is counted in `doc_tokens`. A piece stores
    `length` tokens from `start` as little-endian 32-bit integers in `token_ids`. It is placed at
    `offset` in `sequence_id`, whose context length is `tier`. Each token is in exactly one piece.
    Sequences are full, except the last of an input partition, which needs padding to the longest tier.

    Null or empty texts produce only `eos_id`, and texts exceeding the longest tier are split. Each
    row is a document, including duplicates and rows with null ids. Other columns are ignored, and
    empty input gives empty output. Packing depends on input partitioning, so save it before reuse.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("tiers must be positive context sizes")
    schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
        remainder: list[Piece] = []
        for batch in batches:
            for pool_slice in iter_batch_slices(batch["text"], POOL_BYTES):
                pieces = _split_documents(
                    batch[pool_slice],
                    broadcast_state.value["encoder"],
                    eos_id,
                    tiers[-1],
                )
                full_sequences, remainder = pack_pool([*remainder, *pieces], tiers)
                pa.default_memory_pool().release_unused()
                if full_sequences:
                    yield _to_record_batch(full_sequences, sequence_ids, schema)
        if remainder:
            yield _to_record_batch([(tiers[-1], remainder)], sequence_ids, schema)

    valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("id"), valid_text.alias("text")
    )
    return texts.mapInArrow(pack_partition, _PIECES_SCHEMA).withColumnRenamed(
        "doc_id", doc_id
    )


def balance_steps(pieces: DataFrame, tokens_per_step: int = 2**15) -> DataFrame:
    """Add each piece's training `step`, numbered per tier, and its sequence's `slot` in that step.

    A step contains `max(tokens_per_step // tier, 1)` sequences with similar attention cost, defined
    as the sum of squared piece lengths. Only the last step of a tier can have fewer. Steps are
    ordered by cost, so randomize their order for training.

    Ties are broken by sequence id. Pieces with a null `sequence_id` or `tier` get no step. Existing
    `step` and `slot` columns are replaced, duplicates are kept, and empty input gives empty output.
    """
    rows = wrap_rows(
        checkpointed(pieces), sequence_id="sequence_id", tier="tier", length="length"
    )
    cost = F.sum(F.col("length") * F.col("length")).alias("cost")
    sequences = checkpointed(rows.groupBy("tier", "sequence_id").agg(cost).dropna())
    sort_keys = ["cost", "sequence_id"]
    ranked = with_running_aggregates(
        sequences, ["tier"], sort_keys, sample_all=True, position=running_count()
    )
    sequences_per_step = F.greatest(
        integer_divide(F.lit(tokens_per_step), F.col("tier")), F.lit(1)
    )
    steps = ranked.select(
        "sequence_id",
        integer_divide(F.col("position") - 1, sequences_per_step).alias("step"),
        ((F.col("position") - 1) % sequences_per_step).alias("slot"),
    )
    return unwrap_rows(
        rows.join(broadcast_if_small(steps), "sequence_id", "left"), "step", "slot"
    )


def pack_pool(
    pieces: list[Piece], tiers: Sequence[int]
) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Bin-pack pieces, returning the full sequences with their tiers and any leftover pieces.

    Each sequence starts with its tier's longest piece, then adds whole pieces from that tier or
    shorter ones while any fit. Remaining capacity is filled with a prefix of the shortest piece.
    """
    pending = sorted(pieces, key=_piece_length)
    full_sequences = []
    for tier, shorter_tier in pairwise([*reversed(tiers), 0]):
        while pending and _piece_length(pending[-1]) > shorter_tier:
            sequence, capacity = [], tier
            while capacity and pending:
                if n_candidates := bisect_right(pending, capacity, key=_piece_length):
                    best_index = (
                        _find_best_fit(pending, n_candidates, capacity)
                        if sequence
                        else -1
                    )
                    sequence.append(pending.pop(best_index))
                else:
                    sequence.append(pending[0].part(0, capacity))
                    pending[0] = pending[0].part(capacity)
                capacity -= _piece_length(sequence[-1])
            if capacity:
                return full_sequences, sequence
            full_sequences.append((tier, sequence))
    return full_sequences, []


def _find_best_fit(pending: list[Piece], n_candidates: int, capacity: int) -> int:
    """Return the index of the longest exact fit, alone or in a pair, else the longest that fits."""
    for index in reversed(range(n_candidates)):
        remaining = capacity - _piece_length(pending[index])
        if 2 * remaining > capacity:
            break
        pair_index = bisect_left(pending, remaining, hi=index, key=_piece_length)
        if (
            remaining == 0
            or pair_index < index
            and _piece_length(pending[pair_index]) == remaining
        ):
            return index
    return n_candidates - 1


def _piece_length(piece: Piece) -> int:
    return len(piece.ids)


def _split_documents(
    docs: pa.RecordBatch, encoder: Encoder, eos_id: int, longest: int
) -> Iterator[Piece]:
    encoded = encoder.encode(docs["text"].cast(pa.string()))
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
    spans = pairwise((offsets + np.arange(len(offsets))).tolist())
    for doc_id, (doc_start, doc_end) in zip(docs["id"].to_pylist(), spans):
        document = Piece(doc_id, doc_end - doc_start, 0, ids[doc_start:doc_end])
        yield from (
            document.part(start, start + longest)
            for start in range(0, doc_end - doc_start, longest)
        )


def _to_record_batch(
    sequences: list[tuple[int, list[Piece]]],
    sequence_ids: Iterator[int],
    schema: pa.Schema,
) -> pa.RecordBatch:
    rows = []
    for (tier, pieces), sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            token_ids = ids.astype("<u4", copy=False).tobytes()
            rows.append(
                (
                    doc_id,
                    doc_tokens,
                    start,
                    len(ids),
                    token_ids,
                    sequence_id,
                    offset,
                    tier,
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), schema=schema)
