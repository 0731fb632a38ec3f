"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017) for text shingle sets.

As with MinHash, the probability that two sketches match at a coordinate equals the Jaccard similarity of their sets,
and the number of matches obeys Chernoff bounds. However, computing ``t`` coordinates for ``n`` shingles takes about
``n + t log t`` hashes instead of ``nt``.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerlight.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
    segment_sums,
)
from ledgerlight.llm.words import shingle_hashes

BAND_ROWS = 4
MISS_PROBABILITY = 5e-8

_EMPTY = np.iinfo(np.uint64).max


def required_bands(threshold: float) -> int:
    """Return the fewest LSH bands that keep the false negative rate at ``threshold`` within ``MISS_PROBABILITY``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return (
        math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-(threshold**BAND_ROWS)))
        if threshold < 1
        else 1
    )


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in a flat array, along with the per-text offsets."""
    hashes, offsets = shingle_hashes(texts, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_starts(hashes)
    distinct_mask[offsets[offsets < len(hashes)]] = True
    return hashes[distinct_mask], lengths_to_offsets(
        segment_sums(distinct_mask, offsets)
    )


def sketch(hashes: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute one sketch of ``num_bins`` coordinates per set.

    Each pass hashes every element to a bin and a random value, and each bin keeps the minimum value from the first
    pass that hits it. A set is finished once all its bins are filled. After ``num_bins`` passes, bins are chosen
    sequentially instead of randomly, so ``2 * num_bins`` passes fill the sketch of any non-empty set.
    """
    bins = np.full((len(offsets) - 1, num_bins), _EMPTY)
    set_ids = offsets_to_segment_ids(offsets)
    is_active = np.diff(offsets) > 0
    pass_bits = (2 * num_bins).bit_length()
    for pass_idx, seed in enumerate(mix64(np.arange(2 * num_bins))):
        if not len(hashes):
            break
        rehashed = mix64(hashes ^ seed)
        bin_ids = (
            ((rehashed & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
            if pass_idx < num_bins
            else pass_idx - num_bins
        )
        np.minimum.at(
            bins.ravel(),
            set_ids * num_bins + bin_ids,
            rehashed >> pass_bits | pass_idx << 64 - pass_bits,
        )
        is_active[is_active] = (bins[is_active] == _EMPTY).any(axis=1)
        in_active_set = is_active[set_ids]
        hashes = hashes[in_active_set]
        set_ids = set_ids[in_active_set]
    return bins


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """Hash each band of ``BAND_ROWS`` sketch coordinates, together with its band index, into a 64-bit key."""
    bands = sketches.reshape(len(sketches), -1, BAND_ROWS)
    keys = mix64(np.arange(bands.shape[1]))
    for row in range(BAND_ROWS):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
