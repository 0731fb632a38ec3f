"""Tokenize Arrow arrays with the ``tokenizers`` library, caching token ids per word to avoid re-encoding."""

import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerlight.llm.arrays import (
    binary_array,
    bounded_slices,
    flat_bytes,
    list_array,
    lengths_to_offsets,
)
from ledgerlight.llm.words import find_word_indices

BATCH_BYTES = 4 << 20

_MEMO_BYTES = 32 << 20
_LIBRARY_CALL_BYTES = 1 << 15
_SPACE = 1
_GRAPHIC = 2
_LETTER = 4
_STOP = 8
_OPENS_WORD = 16
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's  a Test, e.g. of 12.5%\n\n\tdéjà vu... в мире  end. \r\n"


def tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so executors need no local copy. Its size is independent of the data volume."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> "BatchTokenizer":
    """Return the Python worker's shared tokenizer, whose word cache is reused across tasks."""
    return BatchTokenizer(definition)


class BatchTokenizer:
    """Tokenizer that exactly matches the library's output with special tokens, truncation and padding disabled.

    Each text's token ids are packed into one binary value as little-endian ``id_type`` integers. Texts are split at
    boundaries that common pre-tokenizers also use. If a probe shows that splitting changes this tokenizer's output,
    texts are encoded whole instead.
    """

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        vocab_size = max(self._library.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._tokens = pa.array(
            [self._library.id_to_token(token_id) for token_id in range(vocab_size)],
            pa.string(),
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._byte_classes = _byte_classes(added_tokens)
        probes = pa.array(
            [_PROBE_TEXT, *(f"a \n\n{token}  b.{token}, c" for token in added_tokens)]
        )
        if self.encode(probes) != self._encode_each(probes):
            self._byte_classes = bytes(256)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        data, offsets = flat_bytes(texts)
        bounds = self._word_bounds(data, offsets)
        words = binary_array(data, bounds).view(pa.string()).dictionary_encode()
        ids, word_offsets = flat_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return binary_array(ids, word_offsets[np.searchsorted(bounds, offsets)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each id sequence, keeping special tokens. Without a decoder, tokens are joined with spaces."""
        if self._library.decoder is None:
            return pc.binary_join(list_array(self._tokens.take(ids), offsets), " ")
        sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [self._library.decode(seq, skip_special_tokens=False) for seq in sequences],
            pa.string(),
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: before a whitespace run's first and last byte, and between a letter and punctuation."""
        classes = np.frombuffer(data.tobytes().translate(self._byte_classes), np.uint8)
        prev_class = classes[:-2]
        curr_class = classes[1:-1]
        next_class = classes[2:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (curr_class & _SPACE > 0) & (
            prev_class & _GRAPHIC | next_class & _OPENS_WORD > 0
        )
        is_boundary[1:-2] |= (curr_class & _STOP > 0) & (prev_class & _LETTER > 0)
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode distinct words using the cache. If it exceeds its size limit, reset it to the current words."""
        if words.nbytes < _LIBRARY_CALL_BYTES:
            return self._encode_each(words)
        cache_indices = find_word_indices(self._known_words, words)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(uncached_words)]
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        ids = self._known_ids.take(cache_indices)
        if self._known_words.nbytes + self._known_ids.nbytes > _MEMO_BYTES + 8 * len(
            self._known_words
        ):
            self._known_words, self._known_ids = words, ids
        return ids

    def _encode_each(self, texts: pa.StringArray) -> pa.BinaryArray:
        chunks = [pa.array([], pa.binary())]
        for row_slice in bounded_slices(texts, _LIBRARY_CALL_BYTES):
            encodings = self._library.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), self.id_type)
            chunks.append(
                binary_array(
                    ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
                )
            )
        return pa.concat_arrays(chunks)


def _byte_classes(added_tokens: list[str]) -> bytes:
    """Build the lookup table of per-byte flags used to find word boundaries.

    An added token terminates the preceding text, so its first byte does not count as a word start.
    """
    non_word_start_bytes = {
        *range(0x21),
        *_UNICODE_SPACE_LEAD_BYTES,
        *(token.encode()[0] for token in added_tokens),
    }
    return bytes(
        _SPACE * bytes([byte]).isspace()
        | _GRAPHIC * (0x21 <= byte <= 0x7E)
        | _LETTER * bytes([byte]).isalpha()
        | _STOP * (byte in b".,;:!?")
        | _OPENS_WORD * (byte not in non_word_start_bytes)
        for byte in range(256)
    )
