"""BPE encoding and decoding, with a token cache for chunks shared between documents.

Texts are split by content-defined chunking with a Gear rolling hash, so duplicate passages produce identical chunks
at any offset. Chunks that occur in multiple documents are counted across the corpus and encoded once. A chunk
boundary may split a word, so a window around each boundary is re-encoded and expanded until its tokens match those
on both sides.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlight.llm.arrays import (
    binary_array,
    bounded_batches,
    flat_bytes,
    mix64,
    lengths_to_offsets,
)
from ledgerlight.llm.documents import select_id_and_text
from ledgerlight.llm.tokenizer import (
    BATCH_BYTES,
    BatchTokenizer,
    load_tokenizer,
    broadcast_tokenizer,
)
from ledgerlight.tasks import map_batches

CHUNK_BYTES = 1024
# Maximum bytes of text covered by the broadcast token cache. Shared chunks that do not fit (those with the lowest
# savings) are encoded locally by each task.
SHARED_CACHE_BYTES = 32 << 20

_GEAR = mix64(np.arange(256)).astype(np.uint32)
_GEAR_WINDOW = 32
_HASH_BLOCK = 1 << 16
_MIN_CHUNK_BYTES = 2 * _GEAR_WINDOW
_INITIAL_CONTEXT_BYTES = 16
_LAST_WORD_END = re.compile(rb"(?s).*\S(?=\s)")
_NEXT_WORD_END = re.compile(rb"\S(?=\s)")


def encode_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = SHARED_CACHE_BYTES,
) -> DataFrame:
    """Tokenize each document, with the same result as encoding its full text without adding special tokens.

    Returns ``doc_id``, ``n_tokens``, ``ids`` as little-endian 32-bit integers, and ``reused_bytes``, the amount of
    text served from the token cache. With ``decode``, the ids are also decoded into ``decoded`` in the same pass.
    Documents are never shuffled.

    Null or empty text has no tokens, and text is never truncated. Rows with null or duplicate ids are encoded
    independently. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs_df.sparkSession
    texts_df = select_id_and_text(docs_df)
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    token_cache = spark.sparkContext.broadcast(
        _build_token_cache(
            texts_df.select("text"), tokenizer, chunk_bytes, shared_bytes
        )
    )
    schema = "doc_id long, n_tokens long, ids binary, reused_bytes long" + (
        ", decoded string" if decode else ""
    )
    options = {
        "tokenizer": tokenizer,
        "shared": token_cache,
        "chunk_bytes": chunk_bytes,
        "decode": decode,
    }
    return map_batches(texts_df, _encode_texts, schema, **options)


def decode_documents(tokens_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of ``ids``, including special tokens. Null ids are treated as empty."""
    ids_df = tokens_df.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    tokenizer = broadcast_tokenizer(tokens_df.sparkSession, tokenizer_file)
    return map_batches(
        ids_df, _decode_ids, "doc_id long, decoded string", tokenizer=tokenizer
    )


def split_chunks(texts: pa.Array, chunk_bytes: int) -> list[list[bytes]]:
    """Split texts at character boundaries into chunks averaging ``chunk_bytes``. Empty text yields one empty chunk."""
    data, offsets = flat_bytes(texts)
    candidates = [offsets]
    for block_start in range(0, len(data) - _GEAR_WINDOW, _HASH_BLOCK):
        # Vectorise the recurrence hash = 2 * hash + gear[byte] over all positions by doubling the window.
        hashes = _GEAR.take(
            data[
                block_start : min(block_start + _HASH_BLOCK + _GEAR_WINDOW, len(data))
                - 1
            ]
        )
        window = 1
        while window < _GEAR_WINDOW:
            hashes = (hashes[:-window] << window) + hashes[window:]
            window *= 2
        positions = (
            block_start
            + _GEAR_WINDOW
            + np.flatnonzero(hashes < (2**32 - 1) // chunk_bytes)
        )
        candidates.append(positions[data[positions] & 0xC0 != 0x80])
    candidates = np.sort(np.concatenate(candidates))
    boundaries = candidates[1:][np.diff(candidates) >= _MIN_CHUNK_BYTES]
    boundary_ranges = zip(
        np.searchsorted(boundaries, offsets[:-1], "right").tolist(),
        np.searchsorted(boundaries, offsets[1:]).tolist(),
    )
    content, boundaries = data.tobytes(), boundaries.tolist()
    return [
        [
            content[low:high]
            for low, high in pairwise((start, *boundaries[first:last], end))
        ]
        for (start, end), (first, last) in zip(
            pairwise(offsets.tolist()), boundary_ranges
        )
    ]


def _build_token_cache(
    texts_df: DataFrame, tokenizer: Broadcast, chunk_bytes: int, shared_bytes: int
) -> dict[bytes, bytes]:
    """Map digests to token ids for the chunks with the highest document frequency, up to ``shared_bytes`` of text."""
    top_chunks = (
        map_batches(
            texts_df, _list_chunks, "digest binary, size long", chunk_bytes=chunk_bytes
        )
        .groupBy("digest", "size")
        .count()
        .filter(f"count > 1 AND size BETWEEN {_MIN_CHUNK_BYTES} AND {shared_bytes}")
        .orderBy(F.desc("count"), F.desc("size"), "digest")
        .limit(2 * shared_bytes // chunk_bytes)
        .toArrow()
    )
    digests = top_chunks["digest"].filter(
        np.cumsum(top_chunks["size"].to_numpy()) <= shared_bytes
    )
    if not len(digests):
        return {}
    broadcast_digests = texts_df.sparkSession.sparkContext.broadcast(
        frozenset(digests.to_pylist())
    )
    chunks_df = map_batches(
        texts_df,
        _select_chunks,
        "text binary",
        wanted=broadcast_digests,
        chunk_bytes=chunk_bytes,
    )
    distinct_df = chunks_df.distinct().repartition(
        texts_df.sparkSession.sparkContext.defaultParallelism, "text"
    )
    encoded = map_batches(
        distinct_df, _encode_chunks, "digest binary, ids binary", tokenizer=tokenizer
    ).toArrow()
    return dict(zip(encoded["digest"].to_pylist(), encoded["ids"].to_pylist()))


def _list_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, BATCH_BYTES):
        chunks = [
            chunk
            for doc in split_chunks(batch["text"], chunk_bytes)
            for chunk in dict.fromkeys(doc)
        ]
        yield pa.record_batch(
            {
                "digest": list(map(xxh3_128_digest, chunks)),
                "size": list(map(len, chunks)),
            }
        )


def _select_chunks(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending_digests = set(wanted.value)
    for batch in bounded_batches(batches, BATCH_BYTES):
        chunks = {
            xxh3_128_digest(chunk): chunk
            for doc in split_chunks(batch["text"], chunk_bytes)
            for chunk in doc
        }
        matched_chunks = [
            chunk for digest, chunk in chunks.items() if digest in pending_digests
        ]
        pending_digests.difference_update(chunks)
        yield pa.record_batch({"text": pa.array(matched_chunks, pa.binary())})


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, BATCH_BYTES):
        digests = list(map(xxh3_128_digest, batch["text"].to_pylist()))
        yield pa.record_batch(
            {
                "digest": digests,
                "ids": load_tokenizer(tokenizer.value).encode(batch["text"]),
            }
        )


@dataclass(slots=True)
class _EncodedSpan:
    """A span of text and its token ids when encoded in isolation."""

    text: bytearray
    ids: bytearray


def _encode_all(encoder: BatchTokenizer, texts: list[bytes]) -> Iterator[bytes]:
    return iter(encoder.encode(pa.array(texts, pa.binary())).to_pylist())


def _boundary_window(
    left: _EncodedSpan, right: _EncodedSpan, context_bytes: int
) -> tuple[bytearray, bytearray, bytearray]:
    """Return the left and right context of a boundary, and their concatenation.

    Each side covers ``context_bytes``, extended outward to the nearest word end or the edge of the span.
    """
    left_match = _LAST_WORD_END.match(
        left.text, 0, max(len(left.text) - context_bytes, 0)
    )
    right_match = _NEXT_WORD_END.search(right.text, context_bytes)
    tail = left.text[left_match.end() if left_match else 0 :]
    head = right.text[: right_match.end() if right_match else None]
    return tail, head, tail + head


def _repair_chunk_boundaries(
    doc_spans: list[list[_EncodedSpan]], encoder: BatchTokenizer
) -> None:
    """Merge each document's spans into one, in place. Each pass encodes all unresolved boundary windows as a batch."""
    context_bytes, id_size = _INITIAL_CONTEXT_BYTES, encoder.id_type.itemsize
    while doc_spans := [spans for spans in doc_spans if len(spans) > 1]:
        windows = [
            _boundary_window(*pair, context_bytes)
            for spans in doc_spans
            for pair in pairwise(spans)
        ]
        encoded, windows = _encode_all(
            encoder, [part for window in windows for part in window]
        ), iter(windows)
        for spans in doc_spans:
            merged = spans[:1]
            for right in spans[1:]:
                left, (tail, head, _), (tail_ids, head_ids, window_ids) = (
                    merged[-1],
                    next(windows),
                    islice(encoded, 3),
                )
                is_left_aligned = len(tail) == len(left.text) or (
                    tail[:1].isspace()
                    and left.ids.endswith(tail_ids)
                    and window_ids[:id_size] == tail_ids[:id_size]
                )
                is_right_aligned = len(head) == len(right.text) or (
                    right.ids.startswith(head_ids)
                    and window_ids[-id_size:] == head_ids[-id_size:]
                )
                if (
                    is_left_aligned
                    and is_right_aligned
                    and not left.text[-len(tail) - 1 : -len(tail)].isspace()
                ):
                    left.ids[len(left.ids) - len(tail_ids) :] = (
                        window_ids + right.ids[len(head_ids) :]
                    )
                    left.text += right.text
                else:
                    merged.append(right)
            spans[:] = merged
        context_bytes *= 4


def _encode_texts(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    shared: Broadcast,
    chunk_bytes: int,
    decode: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = load_tokenizer(tokenizer.value)
    token_cache = shared.value
    for batch in bounded_batches(batches, BATCH_BYTES):
        chunked_docs = split_chunks(batch["text"], chunk_bytes)
        ids_by_chunk = {
            chunk: token_cache.get(xxh3_128_digest(chunk))
            for doc in chunked_docs
            for chunk in doc
        }
        reused_bytes = [
            sum(len(chunk) for chunk in doc if ids_by_chunk[chunk] is not None)
            for doc in chunked_docs
        ]
        cache_misses = [chunk for chunk, ids in ids_by_chunk.items() if ids is None]
        ids_by_chunk.update(zip(cache_misses, _encode_all(encoder, cache_misses)))
        doc_spans = [
            [
                _EncodedSpan(bytearray(chunk), bytearray(ids_by_chunk[chunk]))
                for chunk in doc
            ]
            for doc in chunked_docs
        ]
        _repair_chunk_boundaries(doc_spans, encoder)

        ids = np.frombuffer(
            b"".join(span.ids for (span,) in doc_spans), encoder.id_type
        ).astype("<u4")
        offsets = (
            lengths_to_offsets([len(span.ids) for (span,) in doc_spans])
            // encoder.id_type.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
                "reused_bytes": reused_bytes,
                **({"decoded": encoder.decode(ids, offsets)} if decode else {}),
            }
        )


def _decode_ids(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, BATCH_BYTES, "ids"):
        data, byte_offsets = flat_bytes(batch["ids"])
        decoded = load_tokenizer(tokenizer.value).decode(
            data.view("<u4"), byte_offsets // 4
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})
