"""Document fingerprinting based on locally consistent parsing.

Each text is parsed bottom-up from its UTF-8 bytes. At each level, runs of identical symbols are collapsed, and
deterministic coin tossing (Cole and Vishkin, 1986) splits the sequence into phrases of two to ten symbols. The
content hashes of these phrases become the symbols of the next level (Mehlhorn, Sundar and Uhrig, 1997). A boundary
depends only on a few neighboring symbols, so a passage yields the same interior phrases regardless of its position.
This also allows very long texts to be parsed in chunks, carrying over only a few symbols per level.

A fingerprint consists of the root hash, a colon, and the smallest phrase signatures (a bottom-k sketch).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_remove,
    array_size,
    array_union,
    greatest,
    lit,
    sort_array,
    split,
    substring_index,
)

from hearthmap.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_oversized_text,
    mix64,
    parent_indices,
    run_starts,
    iter_text_chunks,
    to_utf8_buffer,
)
from hearthmap.llm.frames import text_udf, with_struct_fields

MAX_SIGNATURES = 128

# Four rounds reduce 64-bit symbols to six possible labels while keeping adjacent labels distinct.
COIN_TOSS_ROUNDS = 4

# Phrases shorter than this are common in unrelated texts. Their signatures sort last, so they only appear in the
# fingerprints of short texts.
MIN_INFORMATIVE_BYTES = 12


class PhraseLevel(NamedTuple):
    """One parse tree level: phrase hashes (``names``), their byte offsets, and each text's offsets into ``names``."""

    names: np.ndarray
    byte_bounds: np.ndarray
    bounds: np.ndarray


def with_fingerprint(
    docs_df: DataFrame, size: int | None = MAX_SIGNATURES, **extra_cols: str
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``, without a shuffle.

    ``extra_cols`` maps additional output columns to their source text columns. Identical texts get identical
    fingerprints. Each fingerprint holds at most ``size`` signatures regardless of text length; None keeps them all.
    Null or empty texts have root hash 0 and no signatures. Existing columns with an output name are overwritten.
    Other columns, including their nulls, and duplicate rows are preserved. Empty input yields an empty result.
    """
    source_cols = {"fingerprint": "text", **extra_cols}

    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        # Deduplicate within the batch so each distinct text is parsed only once.
        encoded = pc.dictionary_encode(pa.concat_arrays(columns).fill_null(""))
        fingerprints = pa.concat_arrays(
            [
                compute_fingerprints(chunk, size)
                for chunk in iter_text_chunks(encoded.dictionary)
            ]
        )
        return pa.StructArray.from_arrays(
            map(
                fingerprints.take,
                np.split(encoded.indices.to_numpy(), len(source_cols)),
            ),
            list(source_cols),
        )

    udf = text_udf(
        fingerprint_batch, ", ".join(f"{name} string" for name in source_cols)
    )
    return with_struct_fields(
        docs_df,
        udf(*(F.col(source_col).cast("string") for source_col in source_cols.values())),
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int | None = MAX_SIGNATURES
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    ``size`` must match the size used to build the fingerprints; with None, the similarity is computed over all
    signatures rather than estimated. Returns 1 for identical texts, including empty ones, and null if either
    fingerprint is null.
    """
    left_sigs, right_sigs = (
        array_remove(split(substring_index(col, ":", -1), "-"), "")
        for col in (left, right)
    )
    union = array_union(left_sigs, right_sigs)
    bottom_k = union if size is None else F.slice(sort_array(union), 1, size)
    num_unmatched = array_size(
        array_except(bottom_k, array_intersect(left_sigs, right_sigs))
    )
    return 1 - num_unmatched / greatest(F.size(bottom_k), lit(1))


def compute_fingerprints(
    texts: pa.Array, size: int | None = MAX_SIGNATURES
) -> pa.Array:
    """Return the fingerprint of each text."""
    if data := get_oversized_text(texts):
        return pa.array([compute_fingerprint_chunked(data, size)])
    keys = []
    for level in parse(texts):
        keys.append(
            parent_indices(level.bounds) << 32
            | _compute_signatures(level.names, np.diff(level.byte_bounds))
        )
    roots = np.zeros(len(texts), np.uint64)
    roots[parent_indices(level.bounds)] = level.names

    sorted_keys = _sorted_unique(np.concatenate(keys))
    text_offsets = np.searchsorted(
        sorted_keys, np.arange(len(texts) + 1) << 32
    ).tolist()
    sketches = (sorted_keys[start:end][:size] for start, end in pairwise(text_offsets))
    return pa.array(list(map(_format_fingerprint, roots.tolist(), sketches)))


def compute_fingerprint_chunked(
    data: pa.Buffer | bytes, size: int | None, chunk_bytes: int = CHUNK_BYTES
) -> str:
    """Fingerprint one non-empty text in chunks, so memory use scales with chunk size rather than text length.

    The result is identical to that of ``compute_fingerprints``.
    """
    levels, sketches = [], []
    for start in range(0, len(data), chunk_bytes):
        symbols = np.frombuffer(data[start : start + chunk_bytes], np.uint8)
        lengths = np.ones(len(symbols), np.int64)
        is_last = start + chunk_bytes >= len(data)
        for height in count():
            if height == len(levels):
                levels.append(_LevelBuffer())
            symbols, lengths = levels[height].extend(symbols, lengths, is_last)
            sketches.append(
                _sorted_unique(_compute_signatures(symbols, lengths))[:size].astype(
                    np.uint32
                )
            )
            is_root = is_last and len(symbols) == 1 and height == len(levels) - 1
            if is_root or not len(symbols):
                break
    return _format_fingerprint(
        int(symbols[0]), _sorted_unique(np.concatenate(sketches))[:size]
    )


def parse(texts: pa.Array) -> Iterator[PhraseLevel]:
    """Yield the levels of the texts' parse trees bottom-up, until each text is reduced to a single phrase."""
    data, text_offsets = to_utf8_buffer(texts)
    level = PhraseLevel(
        np.frombuffer(data, np.uint8), np.arange(len(data) + 1), text_offsets
    )
    while True:
        level = _merge_phrases(_merge_runs(level))
        yield level
        if np.diff(level.bounds).max() <= 1:
            return


class _LevelBuffer:
    """Buffer of one level's trailing runs. The first ``settled`` were already emitted; the rest are pending."""

    def __init__(self):
        self.names = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.settled = 0

    def extend(
        self, symbols: np.ndarray, lengths: np.ndarray, is_last: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append symbols with their byte lengths, and return the hashes and byte lengths of finalized phrases."""
        counts = np.concatenate([self.counts, np.ones(len(symbols), np.int64)])
        symbols, lengths = np.concatenate([self.names, symbols]), np.concatenate(
            [self.lengths, lengths]
        )
        run_offsets = run_starts(symbols, [0])
        symbols, counts, lengths = (
            symbols[run_offsets],
            np.add.reduceat(counts, run_offsets),
            np.add.reduceat(lengths, run_offsets),
        )
        run_symbols = (counts - 1).view(np.uint64) * GOLDEN_GAMMA + symbols
        # The last run may continue in the next chunk, and boundary detection needs one run of lookahead.
        boundaries = _find_phrase_boundaries(
            run_symbols, lengths_to_offsets([len(symbols)])
        )
        stable_end = len(symbols) - (0 if is_last else 3)
        boundaries = np.append(
            self.settled,
            boundaries[(boundaries > self.settled) & (boundaries <= stable_end)],
        )
        carry_start = max(boundaries[-1] - COIN_TOSS_ROUNDS, 0)
        self.names, self.counts, self.lengths = (
            values[carry_start:].copy() for values in (symbols, counts, lengths)
        )
        self.settled = boundaries[-1] - carry_start
        return _hash_phrases(run_symbols, boundaries), np.diff(
            lengths_to_offsets(lengths)[boundaries]
        )


def _compute_signatures(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (mix64(symbols) >> 33).view(np.int64) | (
        lengths < MIN_INFORMATIVE_BYTES
    ) << 31


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values, [0])]


def _format_fingerprint(root: int, signatures: np.ndarray) -> str:
    return f"{root:016x}:{signatures.astype('>u4').tobytes().hex('-', 4)}"


def _merge_runs(level: PhraseLevel) -> PhraseLevel:
    """Collapse each run of identical symbols into one symbol that encodes its length, so adjacent symbols differ."""
    boundaries = np.append(run_starts(level.names, level.bounds), len(level.names))
    symbols = (np.diff(boundaries) - 1).view(np.uint64)
    symbols *= GOLDEN_GAMMA
    symbols += level.names[boundaries[:-1]]
    return PhraseLevel(
        symbols,
        level.byte_bounds[boundaries],
        np.searchsorted(boundaries, level.bounds),
    )


def _merge_phrases(level: PhraseLevel) -> PhraseLevel:
    boundaries = _find_phrase_boundaries(level.names, level.bounds)
    return PhraseLevel(
        _hash_phrases(level.names, boundaries),
        level.byte_bounds[boundaries],
        np.searchsorted(boundaries, level.bounds),
    )


def _find_phrase_boundaries(
    symbols: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return phrase boundaries, starting a new phrase at each symbol whose label is a strict local maximum."""
    text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
    labels = symbols
    for _ in range(COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, text_starts)
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[text_starts + 1] = is_boundary[text_starts - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Replace each label with the index and value of the lowest bit that differs from the previous label."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    diff_bits &= -diff_bits
    return 2 * np.bitwise_count(diff_bits - 1) + (labels & diff_bits != 0)


def _hash_phrases(symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash each phrase's symbols in order. A single symbol is the root of a fully parsed text and is left unchanged."""
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    hashes = symbols[starts]
    active = np.arange(len(starts))
    for offset in range(1, lengths.max(initial=0)):
        active = active[lengths[active] > offset]
        hashes[active] = mix64(mix64(hashes[active]) + symbols[starts[active] + offset])
    return hashes
