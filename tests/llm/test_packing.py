"""Tests for hierarchical sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from hearthmap.llm.packing import (
    PackedSequence,
    Piece,
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_pool,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, token_ids, unpacked


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def test_fills_gaps_from_shorter_tiers_before_splitting():
    assert pack_pool([21, 12, 4, 3, 3, 3], [4, 8, 16]) == [
        PackedSequence(16, [Piece(16, 0, 0)]),
        PackedSequence(16, [Piece(12, 1, 0), Piece(4, 2, 0)]),
        PackedSequence(8, [Piece(5, 0, 16), Piece(3, 5, 0)]),
        PackedSequence(4, [Piece(3, 4, 0), Piece(1, 3, 0)]),
        PackedSequence(4, [Piece(2, 3, 1)]),
    ]


def reference_packing(doc_tokens, windows):
    """Pack greedily, scanning all remaining pieces for the longest one that fits."""

    def get_tier(length):
        return min(window for window in windows if window >= length)

    max_window, sequences = windows[-1], []
    splits = (
        (doc, total, start)
        for doc, total in enumerate(doc_tokens)
        for start in range(0, total, max_window)
    )
    remaining = {
        Piece(min(max_window, total - start), doc, start)
        for doc, total, start in splits
    }
    while remaining:
        pieces, gap = [], get_tier(max(remaining).length)
        while gap and remaining:
            shortest_tier = [
                piece
                for piece in remaining
                if get_tier(piece.length) == get_tier(min(remaining).length)
            ]
            length, doc, start = selected = max(
                [piece for piece in remaining if piece.length <= gap] or shortest_tier
            )
            remaining.remove(selected)
            if length > gap:
                remaining.add(Piece(length - gap, doc, start + gap))
            pieces.append(Piece(min(length, gap), doc, start))
            gap -= pieces[-1].length
        sequences.append(
            PackedSequence(get_tier(sum(piece.length for piece in pieces)), pieces)
        )
    return sequences


def test_packing_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        windows = sorted(rng.sample([2, 4, 8, 16, 32], rng.randint(1, 4)))
        doc_tokens = [1 + int(rng.expovariate(0.1)) for _ in range(rng.randrange(25))]
        assert pack_pool(doc_tokens, windows) == reference_packing(doc_tokens, windows)


def test_steps_use_one_window_size_and_balance_worker_load():
    rng = random.Random(0)
    sequences = pack_pool(
        [int(rng.lognormvariate(4.5, 1.2)) + 1 for _ in range(8000)],
        [128, 256, 512, 1024],
    )
    assert (
        sum(
            sum(piece.length for piece in pieces) != window
            for window, pieces in sequences
        )
        <= 1
    )
    windows = defaultdict(set)
    token_counts = Counter()
    costs = defaultdict(Counter)
    for sequence, step, worker in balance_steps(sequences, 1024, workers=4):
        windows[step].add(sequence.window)
        token_counts[step, worker] += sequence.window
        costs[step][worker] += sequence.attention_cost
    assert (
        all(len(step_windows) == 1 for step_windows in windows.values())
        and len(set().union(*windows.values())) == 4
    )
    assert (
        max(token_counts.values()) == 1024
        and sum(count < 1024 for count in token_counts.values()) <= 4 * 4
    )
    critical_path_cost = sum(
        max(worker_costs.values()) for worker_costs in costs.values()
    )
    assert 4 * critical_path_cost < 1.05 * sum(
        worker_costs.total() for worker_costs in costs.values()
    )


def test_every_token_is_packed_once_and_sequences_are_gapless(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + i, prose(i % 90, i)) for i in range(900))]
    packed_df = pack_documents(
        documents(spark, rows, "start", "length", "offset", "sequence_id")
    )
    pieces = packed_df.collect()
    reassembled_docs = []
    for parts in group_rows(pieces, "doc_row", "start").values():
        assert [*(part.start for part in parts), parts[0].doc_tokens] == [
            0,
            *accumulate(p.length for p in parts),
        ]
        reassembled_docs.append(
            (parts[0].doc_id, unpacked(b"".join(part.token_ids for part in parts)))
        )
    assert sorted(reassembled_docs, key=str) == sorted(
        ((doc_id, token_ids(text, 0)) for doc_id, text in rows), key=str
    )

    pieces_by_sequence = group_rows(pieces, "sequence_id", "offset")
    num_padded = 0
    for sequence in assemble_sequences(packed_df, pad_id=9).collect():
        parts = pieces_by_sequence.pop(sequence.sequence_id)
        assert [part.offset for part in parts] == [
            0,
            *accumulate(sequence.piece_lengths[:-1]),
        ]
        ids = unpacked(b"".join(part.token_ids for part in parts))
        assert unpacked(sequence.token_ids) == ids + [9] * (sequence.window - len(ids))
        num_padded += len(ids) < sequence.window
    assert not pieces_by_sequence and num_padded <= 3


def test_ids_are_unique_across_pools_and_independent_of_batch_size(spark, configure):
    docs_df = documents(spark, [(n, prose(50, n)) for n in range(90)])
    pieces = pack_documents(docs_df, windows=(64,), pool_bytes=2500).collect()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert pack_documents(docs_df, windows=(64,), pool_bytes=2500).collect() == pieces
    assert (
        len({(piece.doc_id, piece.doc_row) for piece in pieces})
        == len({piece.doc_row for piece in pieces})
        == 90
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert len({(piece.step_id, piece.worker) for piece in pieces}) == len(
        {piece.sequence_id for piece in pieces}
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).count() == 0
