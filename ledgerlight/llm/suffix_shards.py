"""Partition corpus suffixes so that those with a common prefix of ``length`` bytes land in the same shard.

The partition key is the suffix's minimiser: the smallest hash among the anchors (k-grams) in its first ``length``
bytes. Adjacent suffixes usually share a minimiser, so they are shuffled together as a single piece of text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.arrays import (
    eight_byte_windows,
    flat_bytes,
    mix64,
    concat_ranges,
    run_starts,
)
from ledgerlight.tasks import map_batches

MIN_ANCHOR_BYTES = 14
# A shard larger than this multiple of its target size is skewed and gets repartitioned using longer anchors.
SKEW_FACTOR = 2
# Shards are large enough to compress well during the shuffle. Each is sorted in parts that fit in the CPU cache.
PARTS = 6

_SAMPLE_FRACTION = 1 / 64
_BATCH_BYTES = 4 << 20
_HASH_BLOCK = 1 << 15
_PIECE_SUFFIXES = 255


@dataclass(frozen=True)
class ShardLevel:
    """The range of shards used for one anchor length.

    ``crowded`` is a bitmap of the skewed shards, whose suffixes are repartitioned at the next level.
    """

    anchor: int
    shards: range
    crowded: bytes = b""

    def passes_on(self, shards: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking which of the given shards are skewed."""
        if not self.crowded:
            return np.zeros(len(shards), bool)
        byte_idx, bit_idx = np.divmod(shards - self.shards.start, 8)
        return np.frombuffer(self.crowded, np.uint8)[byte_idx] >> bit_idx & 1 == 1


def plan_levels(texts_df: DataFrame, length: int, shard_bytes: int) -> list[ShardLevel]:
    """Plan shards of about ``shard_bytes``, adding levels to handle skew caused by frequent anchors.

    The last possible level hashes all ``length`` bytes, so any remaining skew comes from identical strings, which are
    deduplicated. Shard sizes are estimated from a sample. This only affects load balancing: every plan gives the
    same result.
    """
    num_suffixes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = texts_df.sparkSession.sparkContext.defaultParallelism
    levels: list[ShardLevel] = []
    for anchor_bytes in sorted(
        {MIN_ANCHOR_BYTES, (MIN_ANCHOR_BYTES + length) // 2, length}
    ):
        estimated_bytes = num_suffixes * (
            1 + 2 * (length - 1) / (length - anchor_bytes + 2)
        )
        first_shard = levels[-1].shards.stop if levels else 0
        level = ShardLevel(
            anchor_bytes,
            range(
                first_shard,
                first_shard + max(min_shards, math.ceil(estimated_bytes / shard_bytes)),
            ),
        )
        if anchor_bytes == length or estimated_bytes <= SKEW_FACTOR * shard_bytes:
            break
        sample_df = texts_df.sample(_SAMPLE_FRACTION, seed=1)
        schema = "shard long, bytes long, pieces long"
        skewed_shards = (
            map_batches(
                sample_df, _shard_loads, schema, levels=[*levels, level], length=length
            )
            .groupBy("shard")
            .agg(F.sum("bytes").alias("bytes"), F.sum("pieces").alias("pieces"))
            .filter(
                (F.col("shard") >= first_shard)
                & (F.col("bytes") > SKEW_FACTOR * shard_bytes * _SAMPLE_FRACTION)
            )
            .select(
                "shard",
                (F.col("bytes") - F.col("pieces") * (length - 1)).alias("suffixes"),
            )
            .toArrow()
        )
        if not len(skewed_shards):
            break
        is_skewed = np.zeros(len(level.shards), bool)
        is_skewed[skewed_shards["shard"].to_numpy() - first_shard] = True
        levels.append(
            replace(level, crowded=np.packbits(is_skewed, bitorder="little").tobytes())
        )
        num_suffixes = pc.sum(skewed_shards["suffixes"]).as_py() / _SAMPLE_FRACTION
    return [*levels, level]


def _shard_loads(
    batches: Iterable[pa.RecordBatch], levels: Sequence[ShardLevel], length: int
) -> Iterator[pa.RecordBatch]:
    for pieces in shard_texts(batches, levels, length):
        deduped = pieces.filter(~duplicate_piece_mask(pieces))
        shards, shard_starts, counts = np.unique(
            deduped["shard"].to_numpy(), return_index=True, return_counts=True
        )
        sizes = np.add.reduceat(
            pc.binary_length(deduped["text"]).to_numpy(), shard_starts, dtype=np.int64
        )
        yield pa.record_batch({"shard": shards, "bytes": sizes, "pieces": counts})


def shard_texts(
    batches: Iterable[pa.RecordBatch], levels: Sequence[ShardLevel], length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces and yield batches of them, each sorted by shard.

    Input is processed in bounded chunks regardless of text length. Each piece has a ``shard``, a ``part`` within that
    shard, its document's ``doc_id`` and ``variant``, its ``position`` in the document, and a ``text`` spanning the
    first ``length`` bytes of each of its suffixes.
    """
    for batch in batches:
        data, offsets = flat_bytes(batch["text"])
        for chunk_start in range(0, len(data), _BATCH_BYTES):
            starts = np.maximum(offsets[:-1], chunk_start)
            stops = np.minimum(offsets[1:] - length + 1, chunk_start + _BATCH_BYTES)
            if (in_chunk := starts < stops).any():
                metadata = batch.select(["doc_id", "variant"]).append_column(
                    "position", pa.array(starts - offsets[:-1])
                )
                chunk = data[chunk_start : chunk_start + _BATCH_BYTES + length - 1]
                starts = starts[in_chunk] - chunk_start
                stops = stops[in_chunk] - chunk_start
                yield from _split_into_pieces(
                    chunk, starts, stops, metadata.filter(in_chunk), levels, length
                )


def _split_into_pieces(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    metadata: pa.RecordBatch,
    levels: Sequence[ShardLevel],
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield pieces covering the suffixes in each ``[start, stop)`` range. ``metadata`` has one row per range."""
    level, *remaining_levels = levels
    run_offsets, minimisers = _minimiser_runs(data, level.anchor, length)
    bounds = np.sort(np.concatenate((run_offsets, starts, stops)))
    piece_counts = -(-np.diff(bounds) // _PIECE_SUFFIXES)
    bounds = np.append(
        np.repeat(bounds[:-1], piece_counts)
        + concat_ranges(0, piece_counts) * _PIECE_SUFFIXES,
        bounds[-1],
    )
    source_rows = np.searchsorted(starts, bounds[:-1], "right") - 1
    valid_idx = np.flatnonzero((source_rows >= 0) & (bounds[:-1] < stops[source_rows]))
    hashes = mix64(
        minimisers[np.searchsorted(run_offsets, bounds[valid_idx], "right") - 1]
    )
    slots = (hashes % (len(level.shards) * PARTS)).astype(np.int64)
    order = np.argsort(slots << 24 | np.arange(len(slots)))
    valid_idx, (shards, parts) = valid_idx[order], np.divmod(
        slots[order] + level.shards.start * PARTS, PARTS
    )
    source_rows = source_rows[valid_idx]
    pieces = pa.record_batch(
        {
            "shard": shards,
            "part": parts,
            "doc_id": metadata["doc_id"].take(source_rows),
            "variant": metadata["variant"].take(source_rows),
            "position": (metadata["position"].to_numpy() - starts)[source_rows]
            + bounds[valid_idx],
            "text": _substrings(
                data,
                bounds[valid_idx],
                bounds[valid_idx + 1] - bounds[valid_idx] + length - 1,
            ),
        }
    )
    if (is_skewed := level.passes_on(shards)).any():
        skewed_pieces = pieces.filter(is_skewed)
        pieces = pieces.filter(~is_skewed)
        data, offsets = flat_bytes(skewed_pieces["text"])
        yield from _split_into_pieces(
            data,
            offsets[:-1],
            offsets[1:] - length + 1,
            skewed_pieces,
            remaining_levels,
            length,
        )
    if len(pieces):
        yield pieces


def _minimiser_runs(
    data: np.ndarray, anchor_bytes: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and value of each run of equal minimisers."""
    word_offsets = [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]
    factors = mix64(np.arange(len(word_offsets))) | 1
    anchors_per_suffix = length - anchor_bytes + 1
    run_offsets, minimisers = [], []
    for block_start in range(0, len(data) - length + 1, _HASH_BLOCK):
        windows = eight_byte_windows(
            data[block_start : block_start + _HASH_BLOCK + length - 1]
        ).copy()
        num_anchors = len(windows) - word_offsets[-1]
        min_hashes = sum(
            windows[offset : offset + num_anchors] * factor
            for offset, factor in zip(word_offsets, factors)
        )
        span = 1
        while span < anchors_per_suffix:
            step = min(span, anchors_per_suffix - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        run_idx = np.flatnonzero(run_starts(min_hashes))
        run_offsets.append(block_start + run_idx)
        minimisers.append(min_hashes[run_idx])
    run_offsets = np.concatenate(run_offsets)
    minimisers = np.concatenate(minimisers)
    is_run_start = run_starts(minimisers)
    return run_offsets[is_run_start], minimisers[is_run_start]


def _substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Copy possibly overlapping substrings using Arrow binary views (length, prefix, buffer index, offset).

    Each substring must be longer than 12 bytes, because Arrow stores smaller values inline.
    """
    views = np.zeros((len(starts), 4), np.uint32)
    views[:, 0], views[:, 1], views[:, 3] = (
        lengths,
        eight_byte_windows(data)[starts],
        starts,
    )
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.binary()
    )


def duplicate_piece_mask(pieces: pa.RecordBatch) -> np.ndarray:
    """Return a mask of pieces whose text also occurs with a smaller ``doc_id``. These duplicates need no sorting."""
    text_codes = pieces["text"].dictionary_encode().indices.to_numpy()
    doc_ids = pieces["doc_id"].to_numpy()
    min_doc_ids = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return doc_ids > min_doc_ids[text_codes]
