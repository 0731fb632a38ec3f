"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

Every suffix in the corpus is assigned to a shard of bounded size (``suffix_shards``). Each task sorts a shard's
suffixes one bucket at a time (``suffix_sort``), so that all occurrences of a substring become adjacent.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.arrays import (
    binary_array,
    bounded_batches,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from ledgerlight.llm.documents import fingerprint, select_id_and_text, has_duplicate_ids
from ledgerlight.llm.suffix_shards import (
    SKEW_FACTOR,
    MIN_ANCHOR_BYTES,
    ShardLevel,
    shard_texts,
    duplicate_piece_mask,
    plan_levels,
)
from ledgerlight.llm.suffix_sort import SuffixSorter
from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import materialize, eager_shuffle_cleanup
from ledgerlight.tasks import map_batches

SHARD_BYTES = 8 << 20

_LOCATION_COLUMNS = ("doc_id", "variant", "position", "part")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns, for each input row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive)
    and the remaining bytes in ``kept``. That column is binary because a span may end inside a multi-byte character.
    Substrings are matched against the original input and never cross document boundaries.

    Null texts are treated as empty, and long texts are never truncated. Repeats within a row or between rows with the
    same id are preserved. Rows with a null id are left unchanged and excluded from matching. Other columns are
    ignored, and empty input produces empty output.
    """
    if length < MIN_ANCHOR_BYTES:
        raise ValueError(f"length must be at least {MIN_ANCHOR_BYTES}")
    # The variant is shuffled with every piece, so use a constant, which compresses away, when ids are unique.
    variant = (
        fingerprint(F.col("text")) if has_duplicate_ids(docs) else F.lit(0).cast("long")
    )
    texts = select_id_and_text(docs).withColumn("variant", variant)
    repeats = _find_repeats(texts.dropna(subset="doc_id"), length, shard_bytes)
    spans_by_doc = repeats.groupBy("doc_id", "variant").agg(
        F.collect_list("position").alias("starts"),
        F.collect_list(F.col("position") + F.col("size")).alias("ends"),
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        lookup_join(texts, spans_by_doc, ["doc_id", "variant"]), _remove_spans, schema
    )


def _find_repeats(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return possibly overlapping spans (``position``, ``size``) that cover all bytes to remove."""
    levels = plan_levels(texts, length, shard_bytes)
    blocks = map_batches(
        texts,
        _pack,
        "shard long, places binary, text binary",
        levels=levels,
        length=length,
    )
    by_shard = blocks.repartition(levels[-1].shards.stop, "shard").sortWithinPartitions(
        "shard"
    )
    schema = "doc_id long, variant long, position long, part long, size long"
    with eager_shuffle_cleanup(texts.sparkSession):
        return materialize(
            map_batches(
                by_shard, _search_shards, schema, length=length, shard_bytes=shard_bytes
            )
        )


def _extract_locations(pieces: pa.RecordBatch) -> np.ndarray:
    """Return a ``(5, n)`` array of each piece's document id, variant, position, part and size."""
    return np.stack(
        [
            *(pieces[name].to_numpy() for name in _LOCATION_COLUMNS),
            pc.binary_length(pieces["text"]).to_numpy(),
        ]
    )


def _locations_to_batch(locations: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(locations), names=[*_LOCATION_COLUMNS, "size"])


def _pack(
    batches: Iterable[pa.RecordBatch], levels: Sequence[ShardLevel], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of pieces into one compressed block per shard.

    Only the earliest of identical pieces in a batch is shuffled, so a passage shared by many documents does not skew a
    shard. The locations of the duplicates are sent without text to a negative shard id that varies by batch.
    """
    compress = zstandard.ZstdCompressor(level=3).compress

    def encode_locations(locations: np.ndarray) -> bytes:
        """Delta-encode the ids and split all values into byte planes, leaving mostly runs of zeros, then compress."""
        delta_encoded = np.vstack((np.diff(locations[0], prepend=0), locations[1:]))
        return compress(delta_encoded.ravel().view(np.uint8).reshape(-1, 8).T.tobytes())

    for pieces in shard_texts(batches, levels, length):
        is_duplicate, locations, blocks = (
            duplicate_piece_mask(pieces),
            _extract_locations(pieces),
            [],
        )
        if is_duplicate.any():
            blocks.append(
                (
                    -1 - int(locations[0].sum()) % 2**62,
                    encode_locations(locations[:, is_duplicate]),
                    b"",
                )
            )
        pieces, locations = pieces.filter(~is_duplicate), locations[:, ~is_duplicate]
        shards, (data, offsets) = pieces["shard"].to_numpy(), flat_bytes(pieces["text"])
        for start, end in pairwise([*np.flatnonzero(run_starts(shards)), len(shards)]):
            text = compress(data[offsets[start] : offsets[end]])
            blocks.append(
                (int(shards[start]), encode_locations(locations[:, start:end]), text)
            )
        yield pa.record_batch(list(zip(*blocks)), names=["shard", "places", "text"])


def _unpack(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for shard, encoded, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            locations = (
                np.frombuffer(decompress(encoded), np.uint8)
                .reshape(8, -1)
                .T.copy()
                .view(np.int64)
                .reshape(5, -1)
            )
            locations[0] = np.cumsum(locations[0])
            yield shard, locations, text and decompress(text)


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each shard.

    Pieces are deduplicated whenever a shard exceeds its buffer limit, and always before sorting. Suffixes of identical
    pieces compare equal up to the end of the piece, which makes them the most expensive to sort.
    """
    for shard, blocks in groupby(_unpack(batches), itemgetter(0)):
        if shard < 0:
            yield from (_locations_to_batch(locations) for _, locations, _ in blocks)
            continue
        buffered_locations = []
        text = bytearray()
        buffer_limit = SKEW_FACTOR * shard_bytes
        for _, locations, block_text in blocks:
            buffered_locations.append(locations)
            text += block_text
            if len(text) > buffer_limit:
                pieces, duplicates = _deduplicate_pieces(
                    np.hstack(buffered_locations), text
                )
                yield duplicates
                buffered_locations = [_extract_locations(pieces)]
                text = bytearray(flat_bytes(pieces["text"])[0])
                buffer_limit = max(buffer_limit, 2 * len(text))
        pieces, duplicates = _deduplicate_pieces(np.hstack(buffered_locations), text)
        yield duplicates
        for part in pieces["part"].unique():
            yield _find_repeated_spans(
                pieces.filter(pc.equal(pieces["part"], part)), length
            )


def _deduplicate_pieces(
    locations: np.ndarray, text: bytearray
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Drop pieces identical to one with a smaller id. Return the remaining pieces and the duplicates' locations."""
    pieces = _build_piece_batch(locations, text)
    is_duplicate = duplicate_piece_mask(pieces)
    return pieces.filter(~is_duplicate), _locations_to_batch(locations[:, is_duplicate])


def _build_piece_batch(locations: np.ndarray, text: bytearray) -> pa.RecordBatch:
    return _locations_to_batch(locations).append_column(
        "text",
        binary_array(np.frombuffer(text, np.uint8), lengths_to_offsets(locations[-1])),
    )


def _find_repeated_spans(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans whose suffixes share a ``length``-byte prefix with a suffix from a smaller document id."""
    doc_ids, variants, positions, parts, sizes = _extract_locations(pieces)
    text, offsets = flat_bytes(pieces["text"])
    suffix_starts = concat_ranges(offsets[:-1], sizes - length + 1).astype(np.int32)
    is_repeated = np.zeros(len(text), bool)
    byte_to_piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    for bucket, matching in SuffixSorter(text).sorted_buckets(suffix_starts, length):
        matches_previous = np.zeros(len(bucket) + 1, bool)
        matches_previous[matching] = True
        in_run = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
        suffixes = bucket[in_run]
        is_run_start = ~matches_previous[in_run]
        suffix_doc_ids = doc_ids.take(byte_to_piece.take(suffixes))
        min_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        is_repeated[suffixes[suffix_doc_ids > min_doc_ids]] = True
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    rows = byte_to_piece[starts]
    doc_offsets = positions[rows] + starts - offsets[rows]
    return _locations_to_batch(
        np.stack(
            (
                doc_ids[rows],
                variants[rows],
                doc_offsets,
                parts[rows],
                stops - starts + length - 1,
            )
        )
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, SHARD_BYTES):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans = [[] for _ in texts]
        for row in pc.indices_nonzero(batch["starts"].is_valid()).to_pylist():
            starts, ends = (
                np.sort(batch[name][row].values.to_numpy())
                for name in ("starts", "ends")
            )
            gaps = starts[1:] > ends[:-1]
            starts, ends = (
                starts[np.append(True, gaps)].tolist(),
                ends[np.append(gaps, True)].tolist(),
            )
            spans[row] = list(zip(starts, ends))
            texts[row] = b"".join(
                texts[row][low:high] for low, high in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": pa.array(spans, _SPANS),
                "kept": pa.array(texts, pa.binary()),
            }
        )
