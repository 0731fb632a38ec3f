"""Store a corpus as one stream of token ids, entropy-coded in blocks that tasks write and read independently.

A token file directory contains three Parquet tables:

- ``frequencies``: the frequency table used to encode every block, computed over the whole corpus.
- ``blocks``: one file per shard, sorted by ``doc_id``. Each row holds the ids and lengths of a group of complete
  documents, their encoded ``stream``, and its ``checkpoints`` (see ``rans``).
- ``shards``: each shard's start offset in the stream. It is written last, so an interrupted write cannot be read.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.llm.arrays import (
    binary_array,
    bounded_batches,
    flat_bytes,
    lengths_to_offsets,
)
from ledgerlight.llm.documents import select_id_and_text
from ledgerlight.llm.rans import Checkpoint, Codec, scale_frequencies
from ledgerlight.llm.tokenizer import BATCH_BYTES, load_tokenizer, broadcast_tokenizer
from ledgerlight.operators.ranking import running_totals
from ledgerlight.storage.scratch import (
    materialize,
    release_materialized,
    eager_shuffle_cleanup,
)
from ledgerlight.tasks import map_batches

BLOCK_TOKENS = 1 << 22

_CHECKPOINT_TYPE = pa.struct(
    {"position": pa.int64(), "states": pa.binary(), "crc32": pa.int64()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "stream": pa.binary(),
    }
)
# Entropy-coded streams do not compress further, and a single row is large enough to fill a Parquet page.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory in ``doc_id`` order.

    Null or empty text produces just the end id, and a document longer than ``block_tokens`` gets its own block. Every
    row is written: rows with duplicate ids are ordered by a hash of their tokens, and null ids sort last. Other
    columns are ignored, and empty input produces files with no documents.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    id_type = np.promote_types(
        load_tokenizer(tokenizer.value).id_type, np.min_scalar_type(np.uint32(end_id))
    )
    tokenized = map_batches(
        select_id_and_text(docs),
        _tokenize,
        "doc_id long, ids binary",
        tokenizer=tokenizer,
        end=id_type.type(end_id),
    )
    tiebreakers = {
        "content": F.xxhash64("ids"),
        "copy": F.monotonically_increasing_id(),
    }
    tokens = materialize(tokenized.withColumns(tiebreakers), compression="zstd")

    partial_counts = map_batches(
        tokens.select("ids"),
        _count_token_ids,
        "token_id long, count long",
        id_type=id_type,
    )
    frequencies = scale_frequencies(
        _to_dense_array(partial_counts.groupBy("token_id").sum("count"))
    )
    frequency_table = pa.table(
        {
            "token_id": np.flatnonzero(frequencies),
            "frequency": frequencies[frequencies > 0],
        }
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
    sorted_docs = (
        tokens.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
    )
    encode_kwargs = {
        "frequencies": frequencies,
        "id_type": id_type,
        "block_tokens": block_tokens,
    }
    blocks = map_batches(
        sorted_docs,
        _encode_shard,
        from_arrow_schema(_BLOCK_SCHEMA).toDDL(),
        **encode_kwargs,
    )
    with eager_shuffle_cleanup(spark):
        blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{path}/blocks")
    release_materialized(tokens)

    shard_sizes = (
        spark.read.parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_offsets = running_totals(shard_sizes, "shard", ["size"]).selectExpr(
        "shard", "size_so_far - size AS shard_start"
    )
    shard_offsets.repartition(1).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit ints).

    ``between`` restricts the read to an inclusive ``doc_id`` range, and only the segments it covers are decoded.
    The read fails if a segment's checksum does not match.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if between:
        blocks = blocks.where(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    blocks_with_offsets = blocks.join(spark.read.parquet(f"{path}/shards"), "shard")
    frequencies = _to_dense_array(spark.read.parquet(f"{path}/frequencies"))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        blocks_with_offsets,
        _decode_blocks,
        schema,
        frequencies=frequencies,
        between=between,
    )


def _to_dense_array(df: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into an array indexed by token id. The vocabulary size bounds the row count."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end: np.integer
) -> Iterator[pa.RecordBatch]:
    encoder = load_tokenizer(tokenizer.value)
    for batch in bounded_batches(batches, BATCH_BYTES):
        data, byte_offsets = flat_bytes(encoder.encode(batch["text"]))
        offsets = byte_offsets // encoder.id_type.itemsize
        ids = np.insert(data.view(encoder.id_type).astype(end.dtype), offsets[1:], end)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": binary_array(ids, offsets + np.arange(len(offsets))),
            }
        )


def _count_token_ids(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in bounded_batches(batches, BATCH_BYTES, "ids"):
        counts = np.bincount(
            flat_bytes(batch["ids"])[0].view(id_type), minlength=len(totals)
        )
        counts[: len(totals)] += totals
        totals = counts
    yield pa.record_batch(
        {"token_id": np.flatnonzero(totals), "count": totals[totals > 0]}
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group a partition's documents into full blocks, carrying each batch's remainder over to the next batch."""
    remainder = []
    for batch in filter(len, batches):
        blocks = list(
            bounded_batches(
                [pa.concat_batches([*remainder, batch])], block_bytes, "ids"
            )
        )
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder


def _encode_shard(
    batches: Iterable[pa.RecordBatch],
    frequencies: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    codec, start_in_shard = Codec(frequencies), 0
    for documents in _iter_blocks(batches, block_tokens * id_type.itemsize):
        data, byte_offsets = flat_bytes(documents["ids"])
        ids = data.view(id_type)
        stream, checkpoints = codec.encode(ids)
        block = {
            "shard": TaskContext.get().partitionId(),
            "start_in_shard": start_in_shard,
            "n_tokens": len(ids),
            "first_doc_id": pc.min(documents["doc_id"]).as_py(),
            "last_doc_id": pc.max(documents["doc_id"]).as_py(),
            "doc_ids": documents["doc_id"].to_pylist(),
            "doc_tokens": np.diff(byte_offsets) // id_type.itemsize,
            "checkpoints": checkpoints,
            "stream": stream,
        }
        yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
        start_in_shard += len(ids)


def _decode_blocks(
    batches: Iterable[pa.RecordBatch],
    frequencies: np.ndarray,
    between: tuple[int, int] | None,
) -> Iterator[pa.RecordBatch]:
    codec = Codec(frequencies)
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        low, high = 0, len(doc_ids)
        if between:
            non_null_ids = doc_ids.drop_null().to_numpy()
            low = np.searchsorted(non_null_ids, between[0])
            high = np.searchsorted(non_null_ids, between[1], "right")
        if low >= high:
            continue
        offsets = lengths_to_offsets(block["doc_tokens"])[low : high + 1]
        checkpoints = [Checkpoint(**checkpoint) for checkpoint in block["checkpoints"]]
        ids = codec.decode(
            block["stream"],
            checkpoints,
            block["n_tokens"],
            range(offsets[0], offsets[-1]),
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[low:high],
                "start": block["shard_start"] + block["start_in_shard"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets - offsets[0]),
            }
        )
