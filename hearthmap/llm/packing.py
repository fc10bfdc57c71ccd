"""Hierarchical multi-length sequence packing (Yao et al., "Hierarchical Balance Packing", 2025).

Each document is assigned to the shortest context window that fits it. Starting from the longest
window, each tier is packed best-fit, and the space remaining in its sequences is filled from the
shorter tiers. The sequences of a tier are then grouped into training steps of similar attention
cost. Each task packs its own partition in pools of a few million tokens, so no shuffle is needed
and the corpus order is preserved across pools.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from hearthmap.llm.arrays import (
    to_arrow_binary,
    rebatch_by_bytes,
    lengths_to_offsets,
    parent_indices,
    release_memory,
)
from hearthmap.llm.tokenizer import Encoder, make_encoder_getter

PIECES_SCHEMA = (
    "doc_id bigint, doc_row bigint, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, "
    "offset bigint, window bigint, step_id bigint, worker bigint, token_ids binary"
)

# Row, sequence and step ids use this many low bits for a per-partition counter; the high bits hold the partition id.
SERIAL_BITS = 36

POOL_BYTES = 6 * 2**20


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. Pieces sort by length."""

    length: int
    doc: int
    start: int


class PackedSequence(NamedTuple):
    """A packed sequence: its tier's context window and its ordered pieces."""

    window: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        """The number of token pairs that attend to each other when pieces are masked from one another."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    windows: Sequence[int] = (128, 256, 512, 1024),
    end_id: int = 0,
    workers: int = 8,
    tokenizer_path: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack it into sequences, returning one row per piece.

    A piece is ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens, placed at
    ``offset`` in a sequence; ``token_ids`` stores them as little-endian 32-bit integers. Every token is in
    exactly one piece, and every sequence except the last of a pool fills its ``window``. A step contains
    sequences of one window size, and gives each of the ``workers`` a token budget equal to the longest window.

    A null or empty text yields only the end id, and a very long text is split into full windows plus a
    remainder. Duplicate rows and null ids are all packed; ``doc_row`` distinguishes them. Ties are broken by
    input order, other columns are ignored, and empty input yields no pieces. Which documents share a sequence
    depends on ``pool_bytes`` (the text size of a pool) and on the order and partitioning of the input, so
    materialize the input first if its order is nondeterministic.
    """
    if not windows or min(*windows, workers, pool_bytes) < 1:
        raise ValueError("windows, workers and pool_bytes must be positive")
    get_encoder = make_encoder_getter(docs.sparkSession, end_id, tokenizer_path)
    pack_fn = partial(
        _pack_partition, get_encoder, sorted(set(windows)), workers, pool_bytes
    )
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(pack_fn, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to the window and ``piece_lengths`` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "window", "step_id", "worker").agg(
        sorted_pieces
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        (4 * col("window")).cast("int"),
        lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.withColumns(
        {"piece_lengths": col("pieces.length"), "token_ids": padded_ids}
    ).drop("pieces")


def pack_pool(
    doc_lengths: Sequence[int], windows: Sequence[int]
) -> list[PackedSequence]:
    """Pack documents with the given token counts into sequences. ``windows`` must be sorted in ascending order."""
    tiers: list[list[Piece]] = [[] for _ in windows]
    for doc_index, doc_length in enumerate(doc_lengths):
        for start in range(0, doc_length, windows[-1]):
            piece = Piece(min(windows[-1], doc_length - start), doc_index, start)
            tiers[bisect_left(windows, piece.length)].append(piece)
    for tier in tiers:
        tier.sort()

    sequences = []
    for window, current_tier in zip(reversed(windows), reversed(tiers), strict=True):
        while current_tier:
            pieces, free_space = [], window
            for tier in reversed(tiers):
                while n_fitting := bisect_left(tier, (free_space + 1,)):
                    pieces.append(tier.pop(n_fitting - 1))
                    free_space -= pieces[-1].length
            # No whole piece fits the remaining space, so split one from the shortest non-empty tier to fill it.
            if free_space and (shortest_tier := next(filter(None, tiers), None)):
                piece_to_split = shortest_tier.pop()
                remainder = Piece(
                    piece_to_split.length - free_space,
                    piece_to_split.doc,
                    piece_to_split.start + free_space,
                )
                insort(tiers[bisect_left(windows, remainder.length)], remainder)
                pieces.append(piece_to_split._replace(length=free_space))
                free_space = 0
            sequences.append(
                PackedSequence(
                    windows[bisect_left(windows, window - free_space)], pieces
                )
            )
    return sequences


def balance_steps(
    sequences: list[PackedSequence], tokens_per_worker: int, workers: int
) -> Iterator[tuple[PackedSequence, int, int]]:
    """Yield ``(sequence, step, worker)``. Each step takes sequences of similar cost and assigns them in snake order."""
    step_offset = 0
    sorted_sequences = sorted(
        sequences,
        key=lambda sequence: (sequence.window, sequence.attention_cost),
        reverse=True,
    )
    for window, tier in groupby(sorted_sequences, key=lambda sequence: sequence.window):
        for rank, sequence in enumerate(tier):
            step, index_in_step = divmod(rank, workers * (tokens_per_worker // window))
            round_index, slot = divmod(index_in_step, workers)
            yield sequence, step_offset + step, (
                workers - 1 - slot if round_index % 2 else slot
            )
        step_offset += step + 1


def _pack_partition(
    encoder: Callable[[], Encoder],
    windows: list[int],
    workers: int,
    pool_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    base_row_id = base_sequence_id = base_step_id = (
        TaskContext.get().partitionId() << SERIAL_BITS
    )
    for pool in rebatch_by_bytes(batches, "text", pool_bytes):
        token_ids, doc_offsets = encoder().encode(pool["text"])
        doc_lengths = np.diff(doc_offsets)
        assignments = balance_steps(
            pack_pool(doc_lengths.tolist(), windows), windows[-1], workers
        )
        sequences, steps, worker_ids = zip(*assignments, strict=True)
        lengths, doc_indices, starts = np.array(
            [piece for sequence in sequences for piece in sequence.pieces]
        ).T
        sequence_offsets = lengths_to_offsets(
            [len(sequence.pieces) for sequence in sequences]
        )
        sequence_indices = parent_indices(sequence_offsets)
        token_offsets = lengths_to_offsets(lengths)
        piece_tokens = [
            token_ids[offset : offset + length]
            for offset, length in zip(
                doc_offsets[doc_indices] + starts, lengths, strict=True
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].take(doc_indices),
                "doc_row": base_row_id + doc_indices,
                "doc_tokens": doc_lengths[doc_indices],
                "start": starts,
                "length": lengths,
                "sequence_id": base_sequence_id + sequence_indices,
                "offset": token_offsets[:-1]
                - token_offsets[sequence_offsets[sequence_indices]],
                "window": np.array([sequence.window for sequence in sequences])[
                    sequence_indices
                ],
                "step_id": base_step_id + np.array(steps)[sequence_indices],
                "worker": np.array(worker_ids)[sequence_indices],
                "token_ids": to_arrow_binary(
                    np.concatenate(piece_tokens, dtype="<u4"), token_offsets
                ),
            }
        )
        base_row_id += len(pool)
        base_sequence_id += len(sequences)
        base_step_id += steps[-1] + 1
    release_memory()
