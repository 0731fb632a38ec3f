"""Shuffle narrow numeric rows as compressed blocks, for cases where individual Spark rows would exceed the corpus size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.arrays import lengths_to_offsets

PACKED_BLOCK_SCHEMA = "bucket int, size int, data binary"


def pack_blocks(
    hashes: np.ndarray, num_buckets: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Hash-partition rows into one compressed block per non-empty bucket, preserving row order within each block.

    Each column is split into byte planes, which group bytes of equal significance so that small values compress well.
    """
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    column_offsets = lengths_to_offsets([column.itemsize for column in columns])
    planes = np.empty((column_offsets[-1], len(order)), np.uint8)
    for start, column in zip(column_offsets, columns):
        planes[start : start + column.itemsize] = (
            column[order].view(np.uint8).reshape(-1, column.itemsize).T
        )
    non_empty = np.flatnonzero(sizes)
    bounds = lengths_to_offsets(sizes)
    codec = pa.Codec("zstd", 1)
    data = [
        codec.compress(planes[:, bounds[i] : bounds[i + 1]].tobytes(), asbytes=True)
        for i in non_empty
    ]
    fields = (
        pa.array(non_empty, pa.int32()),
        pa.array(sizes[non_empty], pa.int32()),
        pa.array(data, pa.binary()),
    )
    return pa.record_batch(list(fields), ["bucket", "size", "data"])


def shuffle_by_bucket(
    blocks: DataFrame, num_buckets: int, lookup_blocks: DataFrame | None = None
) -> DataFrame:
    """Shuffle blocks by bucket into ``num_buckets`` partitions, sorting any ``lookup_blocks`` first in each bucket."""
    tagged = blocks.select("bucket", "size", "data", F.lit(False).alias("in_table"))
    if lookup_blocks is not None:
        tagged = tagged.union(
            lookup_blocks.select("bucket", "size", "data", F.lit(True))
        )
    return tagged.repartition(num_buckets, "bucket").sortWithinPartitions(
        "bucket", F.desc("in_table")
    )


def iter_packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each packed block in a partition as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def iter_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[dict], Iterator[dict]]]:
    """For each bucket in a ``shuffle_by_bucket`` partition, yield its lookup blocks and an iterator over the rest."""
    for _, blocks in groupby(iter_packed_blocks(batches), itemgetter("bucket")):
        lookup_blocks = []
        while (block := next(blocks, None)) and block["in_table"]:
            lookup_blocks.append(block)
        yield lookup_blocks, chain([block] if block else [], blocks)


def unpack_blocks(
    blocks: Iterable[dict], dtypes: Sequence[type], batch_rows: float = np.inf
) -> Iterator[list[np.ndarray]]:
    """Decompress blocks into columns of the given NumPy dtypes, in batches of about ``batch_rows`` rows."""
    column_offsets = lengths_to_offsets([np.dtype(dtype).itemsize for dtype in dtypes])
    codec = pa.Codec("zstd")

    def decode_columns(chunks: list[np.ndarray]) -> Iterator[np.ndarray]:
        for dtype, start, end in zip(dtypes, column_offsets, column_offsets[1:]):
            planes = np.concatenate([chunk[start:end] for chunk in chunks], axis=1)
            yield np.stack(planes, axis=1).view(dtype).ravel()

    buffered, num_rows = [], 0
    for block in blocks:
        decompressed = codec.decompress(
            block["data"], block["size"] * int(column_offsets[-1]), asbytes=True
        )
        buffered.append(
            np.frombuffer(decompressed, np.uint8).reshape(-1, block["size"])
        )
        num_rows += block["size"]
        if num_rows >= batch_rows:
            batch = list(decode_columns(buffered))
            buffered = []
            num_rows = 0
            yield batch
    if buffered:
        batch = list(decode_columns(buffered))
        buffered = []
        yield batch
