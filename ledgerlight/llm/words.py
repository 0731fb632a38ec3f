"""Split batches of texts into words and word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlight.llm.arrays import (
    GOLDEN_RATIO_64,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. For text ``i``, ``codes[offsets[i]:offsets[i + 1]]`` indexes into ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
    word_counts = np.zeros(len(texts), np.int64)
    word_counts[has_words] = word_lists.value_lengths().to_numpy()
    words = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), lengths_to_offsets(word_counts)
    )


def find_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing.

    ``words`` must be distinct. The hash table is built only on ``words``, the smaller side.
    """
    word_indices = (
        pc.index_in(vocabulary, value_set=words).fill_null(len(words)).to_numpy()
    )
    vocab_indices = np.full(len(words) + 1, -1, np.int32)
    vocab_indices[word_indices] = np.arange(len(vocabulary), dtype=np.int32)
    return vocab_indices[:-1]


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle, including duplicates, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    data, bounds = flat_bytes(words.spellings)
    word_hashes = segment_sums(
        mix64(concat_ranges(0, np.diff(bounds)) << 8 | data), bounds
    )

    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never span two texts.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = mix64(word_hashes)[words.codes]
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes[concat_ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the same shingles as ``shingle_hashes``, as an unhashed set for exact comparison."""
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
