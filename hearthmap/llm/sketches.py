"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

A sketch has ``num_bins`` bins and is filled in rounds. In each of the first ``num_bins`` rounds, a new
hash function assigns every element of the set to a bin. In round ``num_bins + i``, all elements go to
bin ``i``, so no bin stays empty. Each bin keeps the minimum hash from the earliest round that filled it.
The probability that two sketches match in a bin equals the sets' Jaccard similarity, with the same
concentration bounds as independent MinHashes, but a large set needs only one hash per element.
"""

from __future__ import annotations

import math

import numpy as np

from hearthmap.llm.arrays import mix64, parent_indices

EMPTY_BIN = np.iinfo(np.uint64).max


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a row of ``num_bins`` bins for each set of hashes. Only empty sets have ``EMPTY_BIN`` values."""
    sketches = np.full((len(offsets) - 1, num_bins), EMPTY_BIN)
    set_indices = parent_indices(offsets)
    completed_rounds = 0
    while len(elements):
        # Extra rounds do not change a full sketch, so it is safe to batch several rounds together.
        rounds = np.arange(
            completed_rounds,
            min(completed_rounds + 1 + completed_rounds // 2, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + mix64(rounds))
        bins = np.where(
            rounds < num_bins, (hashes >> 32) * num_bins >> 32, rounds % num_bins
        ).view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            (set_indices * num_bins + bins).ravel(),
            (rounds << 32 | hashes & 0xFFFFFFFF).ravel(),
        )
        is_incomplete = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        elements = elements[is_incomplete]
        set_indices = set_indices[is_incomplete]
        completed_rounds = completed_rounds + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Return each sketch's LSH band keys, hashing every band of ``band_size`` bins together with its position."""
    bin_hashes = mix64(sketches + mix64(np.arange(sketches.shape[1])))
    return bin_hashes.reshape(len(sketches), -1, band_size).sum(axis=2).view(np.int64)


def min_bands_required(
    similarity: float, band_size: int, false_negative_rate: float
) -> int:
    """Return the fewest bands needed to miss a pair at ``similarity`` with probability at most ``false_negative_rate``."""
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-(similarity**band_size)))
        if similarity < 1
        else 1
    )
