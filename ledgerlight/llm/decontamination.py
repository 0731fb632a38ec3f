"""Benchmark contamination detection using size-partitioned MinHash (based on Zhu et al., "LSH Ensemble", 2016).

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document. Items are therefore
partitioned by shingle count, and for the partition of ``n`` to ``2n - 1`` a document is sketched in blocks of ``2n``.
Under any one permutation, an item's minimum-hash shingle is in the document with probability equal to its containment,
and is then the minimum of its block with probability at least 1/3. This holds regardless of document length or shingle
position. Items that match on enough permutations are verified against the exact, unhashed shingles.

An item with fewer words than a shingle is one shingle of its own width, and documents are shingled at that width too.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.arrays import (
    binary_array,
    bounded_batches,
    flat_bytes,
    mix64,
    concat_ranges,
)
from ledgerlight.llm.documents import (
    fingerprint,
    select_id_and_text,
    text_or_empty,
    exclude_documents,
)
from ledgerlight.llm.words import shingle_hashes, shingle_set, split_words
from ledgerlight.storage.scratch import materialize
from ledgerlight.tasks import map_batches

# Approximate memory limit for one broadcast index. Larger benchmarks are searched in multiple passes.
INDEX_BYTES = 64 << 20
MISS_PROBABILITY = 1e-7

_MIN_SIGNATURE_MATCHES = 3
_BYTES_PER_KEY = 48
_BATCH_BYTES = 1 << 19
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per input row and item (``item_id``, ``text``) with containment of at least ``threshold``.

    The columns are ``doc_id``, the text's ``fingerprint``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``, the fraction of the item's shingles found in the document. Shingles are ``width`` words, ignoring
    case and ASCII punctuation. Every reported pair is verified exactly, and a pair at the threshold is missed with
    probability below ``MISS_PROBABILITY``.

    A text or item that is null or has no words matches nothing. An item with fewer words than a shingle matches texts
    that contain all its words consecutively. Text is never truncated. Items are deduplicated, rows with a null or
    duplicate id are each reported, other columns are ignored, and the result is empty if either input is empty.
    """
    num_permutations = required_permutations(threshold)
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    estimated_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + num_permutations * _BYTES_PER_KEY)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(estimated_bytes / index_bytes)
    texts = select_id_and_text(docs).withColumn(
        "fingerprint", fingerprint(F.col("text"))
    )
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, fingerprint long, item_id {item_type}, item_shingles long, shared_shingles long"

    def search_shard(shard_id: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _MinHashIndex(shard_items, width, num_permutations)
        )
        return map_batches(texts, _verify_candidates, schema, index=index)

    candidates = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return candidates.withColumn("containment", containment).filter(
        containment >= threshold
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows in which ``find_benchmark_items`` finds a match, preserving all columns."""
    matches = find_benchmark_items(docs, benchmark, width, threshold)
    return exclude_documents(
        docs, materialize(matches.select("doc_id", "fingerprint").distinct())
    )


def required_permutations(threshold: float) -> int:
    """Return the fewest permutations that keep the false negative rate at ``threshold`` below ``MISS_PROBABILITY``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    p_match = threshold / 3

    def miss_probability(trials: int) -> float:
        return sum(
            math.comb(trials, k) * p_match**k * (1 - p_match) ** (trials - k)
            for k in range(_MIN_SIGNATURE_MATCHES)
        )

    return next(
        trials
        for trials in count(_MIN_SIGNATURE_MATCHES)
        if miss_probability(trials) < MISS_PROBABILITY
    )


def _normalise_texts(texts: pa.Array) -> pa.StringArray:
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    normalised = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return binary_array(normalised, offsets).view(pa.string())


def _hash_shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = shingle_hashes(texts, width)
    return (hashes >> 32).astype(np.uint32), offsets


class _SizePartition:
    """MinHash signatures of similarly sized items, stored as sorted (permutation, minimum hash) keys."""

    def __init__(self, min_size: int, items: np.ndarray, signatures: np.ndarray):
        self.block = 2 * min_size
        keys = (np.arange(len(signatures))[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._items = items[order % len(items)]
        self._keys, self._starts, self._holders = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._possible = np.zeros(1 << max(18, len(keys).bit_length() + 3), bool)
        self._possible[signatures & len(self._possible) - 1] = True

    def votes(self, signatures: np.ndarray, doc_rows: np.ndarray) -> np.ndarray:
        """Return a bit-packed (document, item) pair for each permutation on which a document block matches the item."""
        positions = np.flatnonzero(
            self._possible.take(signatures & len(self._possible) - 1)
        )
        permutations, blocks = np.divmod(positions, signatures.shape[1])
        keys = permutations << 32 | signatures.ravel()[positions]
        key_indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        doc_rows, key_indices = np.divmod(
            np.unique(
                (doc_rows[blocks] << 32 | key_indices)[self._keys[key_indices] == keys]
            ),
            1 << 32,
        )
        item_counts = self._holders[key_indices]
        return (
            np.repeat(doc_rows, item_counts) << 32
            | self._items[concat_ranges(self._starts[key_indices], item_counts)]
        )


class _MinHashIndex:
    """MinHash index of benchmark items, partitioned by shingle width and power-of-two size range."""

    def __init__(self, items: pa.Table, width: int, num_permutations: int):
        self.ids = items["item_id"].combine_chunks()
        self.texts = _normalise_texts(items["text"].combine_chunks())
        self.widths = np.minimum(np.diff(split_words(self.texts).offsets), width)
        self._factors = mix64(np.arange(num_permutations)).astype(np.uint32) | 1
        self._partitions = {
            w: self._partitioned(w) for w in np.unique(self.widths).tolist() if w
        }

    def _partitioned(self, width: int) -> list[_SizePartition]:
        items = np.flatnonzero(self.widths == width)
        texts = self.texts.take(items)
        hashes, offsets = _hash_shingles(texts, width)
        sizes = np.array([len(shingle_set(text, width)) for text in texts.to_pylist()])
        signatures = np.stack(
            [
                np.minimum.reduceat(hashes * factor, offsets[:-1])
                for factor in self._factors
            ]
        )
        min_sizes = 1 << np.log2(sizes).astype(int)
        return [
            _SizePartition(
                min_size,
                items[min_sizes == min_size],
                signatures[:, min_sizes == min_size],
            )
            for min_size in np.unique(min_sizes)
        ]

    def candidates(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, item) index pairs with enough signature matches, ordered by text index."""
        votes = [np.empty(0, np.int64)]
        for width, partitions in self._partitions.items():
            hashes, offsets = _hash_shingles(texts, width)
            for partition in partitions:
                block_counts = -(-np.diff(offsets) // partition.block)
                doc_rows = np.repeat(np.arange(len(texts)), block_counts)
                starts = (
                    offsets[doc_rows] + concat_ranges(0, block_counts) * partition.block
                )
                positions = np.add.outer(np.arange(partition.block), starts)
                block_hashes = hashes[np.minimum(positions, offsets[doc_rows + 1] - 1)]
                signatures = np.stack(
                    [(block_hashes * factor).min(axis=0) for factor in self._factors]
                )
                votes.append(partition.votes(signatures, doc_rows))
        pairs, match_counts = np.unique(np.concatenate(votes), return_counts=True)
        return np.divmod(pairs[match_counts >= _MIN_SIGNATURE_MATCHES], 1 << 32)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    minhash_index: _MinHashIndex = index.value
    for batch in bounded_batches(batches, _BATCH_BYTES):
        texts = _normalise_texts(batch["text"])
        rows, items = minhash_index.candidates(texts)
        item_sizes, shared_counts = np.zeros((2, len(rows)), np.int64)
        for i, (row, item) in enumerate(zip(rows, items)):
            if i == 0 or row != rows[i - 1]:
                get_doc_shingles = cache(partial(shingle_set, texts[row].as_py()))
            width = int(minhash_index.widths[item])
            item_shingles = shingle_set(minhash_index.texts[item].as_py(), width)
            item_sizes[i], shared_counts[i] = len(item_shingles), len(
                item_shingles & get_doc_shingles(width)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "fingerprint": batch["fingerprint"].take(rows),
                "item_id": minhash_index.ids.take(items),
                "item_shingles": item_sizes,
                "shared_shingles": shared_counts,
            }
        )
