"""Score documents with a word-level probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

A document is tokenized into its words, with A-Z lowercased, plus one end token. The root of the tree assigns a token
with count ``c`` the probability ``(c + 1) / (N + V + 1)``, for ``N`` training tokens and vocabulary size ``V``. A
context becomes a node if it is frequent and its next-token distribution diverges from the one its longest proper suffix
predicts. Each token is scored by the longest suffix of the preceding text that is a node.

Frequent means at least three occurrences, regardless of corpus size. Each frequent word has its own symbol. All other
words map to a single rare symbol and split its probability in the same proportions as at the root. The vocabulary and
symbol n-grams grow with the corpus, so they are counted and fitted as DataFrames. The most frequent are also broadcast
and the rest are joined, with identical results. N-grams are stored and shuffled in packed blocks, one length at a time,
to keep disk usage to a few bytes per token.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    bounded_batches,
    flat_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    segment_sums,
)
from ledgerlight.llm.documents import select_id_and_text, text_or_empty
from ledgerlight.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    shuffle_by_bucket,
    iter_buckets,
    iter_packed_blocks,
    pack_blocks,
    unpack_blocks,
)
from ledgerlight.llm.words import find_word_indices, split_words
from ledgerlight.operators.ranking import number_rows
from ledgerlight.storage.scratch import (
    materialize,
    release_materialized,
    eager_shuffle_cleanup,
)
from ledgerlight.tasks import map_batches

# Maximum number of words and n-grams to broadcast. These limits only reduce join work and do not affect scores.
BROADCAST_WORDS = 1_000_000
BROADCAST_NGRAMS = 400_000

# Words are never empty, so the empty string is safe as the end token. Its symbol is also the first word's context.
_END_TOKEN = ""
_NO_SYMBOL = -1
_END_SYMBOL = 0
_RARE_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
_MIN_SUPPORT = 3
# Pseudocount given to the suffix's prediction when smoothing a context's own counts.
_PRIOR_WEIGHT = 20.0
_BATCH_BYTES = 4 << 20
_BUCKET_TOKENS = 1 << 21
_CHUNK_ROWS = 1 << 19
_FILTER_CELLS = 1 << 21
_FILTER_PARTS = 8
_BIT_PATTERNS = reduce(
    np.bitwise_or,
    (np.uint64(1) << (mix64(np.arange(1 << 12)) >> n & 63) for n in (0, 6, 12)),
)
# Symbols are numbered by descending frequency. Most fit in 16 bits; this sentinel marks those stored separately.
_WIDE_SYMBOL_SENTINEL = 0xFFFF
_SLICES = 4
# Fitting one depth outputs final weights for its contexts, plus draft weights and predictions for its n-grams.
_FITTED_SCHEMA = f"{PACKED_BLOCK_SCHEMA}, content string, nodes long"


class Lexicon(NamedTuple):
    """The end token followed by the most frequent words, with their counts and symbols."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray


class FrequentNgrams(NamedTuple):
    """The most frequent weighted n-grams, stored as rows of ``symbols`` and indexed by ``hashes``."""

    hashes: pd.Index
    symbols: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained tree. ``rare_words`` holds the ``word``, ``count`` and ``symbol`` of every out-of-lexicon word.

    ``nodes`` counts the contexts of each length that passed the divergence test. A token's lift is the log10 ratio of
    its probability under the tree to its probability under the root. The sum of a document's lifts equals the sum of
    its n-gram weights. ``common_runs`` holds the n-grams to broadcast. ``runs`` holds the symbols, count and weight of
    all n-grams, as one DataFrame of packed blocks per length. ``run_filters`` holds a Bloom filter for each DataFrame.
    """

    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    rare_words: DataFrame
    nodes: tuple[int, ...]
    common_runs: FrequentNgrams
    runs: tuple[DataFrame, ...]
    run_filters: tuple[np.ndarray, ...]


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    broadcast_words: int = BROADCAST_WORDS,
    broadcast_runs: int = BROADCAST_NGRAMS,
) -> SuffixTreeModel:
    """Train on all documents in full, with exact counts. Null text is treated as empty, and duplicate rows all count.

    Every n-gram of up to ``max_depth + 1`` symbols that occurs at least three times is used in the divergence test.
    """
    texts = docs.select(
        F.lit(None).cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        vocabulary = _build_vocabulary(texts)
        counts, words_per_count = _histogram(vocabulary.withColumn("rows", F.lit(1)))
        tokens = int(counts @ words_per_count)
        vocab_size = int(words_per_count.sum())
        is_common = (
            F.col("count") > _frequency_cutoff(counts, words_per_count, broadcast_words)
        ) | (F.col("word") == _END_TOKEN)
        lexicon = _build_lexicon(vocabulary.where(is_common))
        rare_words = vocabulary.where(~is_common)

        encoded = _encode_texts(texts, lexicon)
        rare_word_stats = _rare_words_by_row(encoded, rare_words)
        slices = [
            _materialize_zstd(part.select("symbols", "wide", "patches"))
            for part in _iter_corpus_slices(encoded, rare_word_stats, tokens)
        ]
        release_materialized(encoded, rare_word_stats)
        weights, node_counts = _grow_tree(
            reduce(DataFrame.union, slices),
            _build_root(vocabulary, tokens, vocab_size),
            tokens,
            max_depth,
        )
        release_materialized(*slices)
        ngram_lookups = _split_ngrams_for_broadcast(weights, broadcast_runs)
    return SuffixTreeModel(
        tokens, vocab_size, lexicon, rare_words, node_counts, *ngram_lookups
    )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per input row.

    Both scores are log10 probabilities of the full text: ``base_score`` under the root alone and ``score`` under the
    tree. Null or empty text consists of just the end token, and a model trained on no documents scores everything 0.
    Rows with null or duplicate ids are scored individually. Other columns are ignored, and empty input returns no rows.
    """
    tree = docs.sparkSession.sparkContext.broadcast(
        (model.common_runs, model.run_filters)
    )
    schema = "row long, doc_id long, n_tokens long, n_known long, log_counts double, lift double"
    schema += ", symbols binary, wide binary, pending binary"
    with eager_shuffle_cleanup(docs.sparkSession):
        encoded = _encode_texts(select_id_and_text(docs), model.lexicon)
        tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
        rare_word_stats = _rare_words_by_row(encoded, model.rare_words)
        parts = _iter_corpus_slices(encoded, rare_word_stats, tokens)
        slices = [
            _materialize_zstd(
                map_batches(part, _score_common_ngrams, schema, tree=tree)
            )
            for part in parts
        ]
        release_materialized(encoded, rare_word_stats)
        partially_scored = reduce(DataFrame.union, slices)
        buckets = _buckets(max(tokens, model.train_tokens))
        lifts = [
            _score_rare_ngrams(partially_scored, ngrams, length, buckets)
            for length, ngrams in enumerate(model.runs, 1)
        ]
        doc_stats = _materialize_zstd(
            partially_scored.drop("symbols", "wide", "pending")
        )
    release_materialized(*slices)
    tree.unpersist()
    rare_word_stats = (
        reduce(DataFrame.union, lifts)
        .groupBy("row")
        .agg(F.sum("lift").alias("rare_lift"))
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    score = base_score + F.col("lift") + F.zeroifnull("rare_lift")
    return doc_stats.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
    )


def _key_columns(length: int) -> list[str]:
    return [f"s{position}" for position in range(length)]


def _buckets(tokens: int) -> int:
    return tokens // _BUCKET_TOKENS + 1


def _materialize_zstd(rows: DataFrame) -> DataFrame:
    return materialize(rows, compression="zstd")


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and ``symbol``."""
    partial_counts = map_batches(texts, _count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end = F.col("word") == _END_TOKEN
    is_frequent = (F.col("count") >= _MIN_SUPPORT) & ~is_end
    ranked = number_rows(word_counts.where(is_frequent), [F.desc("count"), "word"])
    word_symbol = (
        (F.col("position") - 1 + _FIRST_WORD_SYMBOL).cast("int").alias("symbol")
    )
    unranked = word_counts.where(~is_frequent).withColumn(
        "symbol", F.when(is_end, _END_SYMBOL).otherwise(_RARE_SYMBOL)
    )
    vocabulary = _materialize_zstd(
        ranked.select("word", "count", word_symbol).union(unranked)
    )
    release_materialized(word_counts)
    return vocabulary


def _histogram(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``count`` values in descending order and the sum of ``rows`` for each."""
    histogram = (
        df.groupBy("count")
        .agg(F.sum("rows"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return tuple(column.to_numpy() for column in histogram.columns)


def _frequency_cutoff(counts: np.ndarray, rows: np.ndarray, most: int) -> int:
    return int(counts[np.cumsum(rows) > most].max(initial=0))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, 2 * _BATCH_BYTES):
        words = split_words(batch["text"])
        distinct_words = pa.concat_arrays(
            [words.spellings, pa.array([_END_TOKEN], words.spellings.type)]
        )
        yield pa.record_batch(
            {
                "word": distinct_words,
                "count": np.append(np.bincount(words.codes), len(batch)),
            }
        )


def _build_lexicon(common_words: DataFrame) -> Lexicon:
    table = common_words.toArrow().sort_by("symbol")
    if not len(table):
        return Lexicon(
            pa.array([_END_TOKEN]),
            np.zeros(1, np.int64),
            np.full(1, _END_SYMBOL, np.int32),
        )
    return Lexicon(
        table["word"].combine_chunks(),
        table["count"].to_numpy(),
        table["symbol"].to_numpy(),
    )


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each document with the lexicon and materialize the result with a unique ``row`` id."""
    lexicon_broadcast = texts.sparkSession.sparkContext.broadcast(lexicon)
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, symbols binary, wide binary"
    encoded = map_batches(
        texts,
        _to_symbols,
        f"{schema}, others array<struct<place long, word string>>",
        lexicon=lexicon_broadcast,
    )
    materialized = _materialize_zstd(
        encoded.withColumn("row", F.monotonically_increasing_id())
    )
    lexicon_broadcast.unpersist()
    return materialized


def _to_symbols(
    batches: Iterable[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each document as symbols between two end symbols, and list out-of-lexicon words with their positions."""
    lookup: Lexicon = lexicon.value
    for batch in bounded_batches(batches, _BATCH_BYTES):
        words = split_words(batch["text"])
        indices = find_word_indices(lookup.words, words.spellings)
        symbols = np.where(indices >= 0, lookup.symbols[indices], _RARE_SYMBOL)[
            words.codes
        ]
        padded = np.insert(symbols, np.repeat(words.offsets, 2)[1:-1], _END_SYMBOL)

        log_counts = np.where(indices >= 0, np.log10(lookup.counts[indices] + 1), 0)[
            words.codes
        ]
        is_unmatched = (indices < 0)[words.codes]
        end_count = lookup.counts[0]
        lengths = np.diff(words.offsets)
        unmatched_counts = segment_sums(is_unmatched, words.offsets)
        unmatched_fields = [
            pa.array(concat_ranges(1, lengths)[is_unmatched]),
            words.spellings.take(words.codes[is_unmatched]),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths + 1,
                "n_known": lengths - unmatched_counts + (end_count > 0),
                "log_counts": segment_sums(log_counts, words.offsets)
                + math.log10(end_count + 1),
                **_symbol_columns(padded, lengths_to_offsets(lengths + 2)),
                "others": list_array(
                    pa.StructArray.from_arrays(unmatched_fields, ["place", "word"]),
                    lengths_to_offsets(unmatched_counts),
                ),
            }
        )


def _rare_words_by_row(encoded: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Aggregate out-of-lexicon words per document. ``patches`` holds the positions of those with their own symbol."""
    patch = F.when(F.col("symbol") != _RARE_SYMBOL, F.struct("place", "symbol"))
    return _materialize_zstd(
        encoded.select("row", F.inline("others"))
        .join(rare_words.hint("merge"), "word")
        .repartition("row")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            F.collect_list(patch).alias("patches"),
        )
    )


def _iter_corpus_slices(
    encoded: DataFrame, rare_word_stats: DataFrame, tokens: int
) -> Iterator[DataFrame]:
    """Yield documents joined with their rare words in a few slices, to avoid shuffling the whole corpus at once."""
    num_slices = min(_buckets(tokens), _SLICES)
    for slice_id in range(num_slices):
        in_slice = F.pmod(F.xxhash64("row"), num_slices) == slice_id
        yield _with_rare_words(
            encoded.where(in_slice),
            rare_word_stats.where(in_slice),
            _buckets(tokens // num_slices),
        )


def _with_rare_words(
    encoded: DataFrame, rare_word_stats: DataFrame, num_partitions: int
) -> DataFrame:
    """Add out-of-lexicon words to each document's totals and attach their symbol patches."""
    num_partitions = max(
        num_partitions, encoded.sparkSession.sparkContext.defaultParallelism
    )
    joined = encoded.repartition(num_partitions, "row").join(
        rare_word_stats.repartition(num_partitions, "row").hint("shuffle_hash"),
        "row",
        "left",
    )
    return joined.select(
        "row",
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("rare_log_counts")).alias("log_counts"),
        "symbols",
        "wide",
        "patches",
    )


def _symbol_columns(symbols: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    wide_positions = np.flatnonzero(symbols >= _WIDE_SYMBOL_SENTINEL)
    return {
        "symbols": binary_array(
            np.minimum(symbols, _WIDE_SYMBOL_SENTINEL).astype(np.uint16), offsets
        ),
        "wide": binary_array(
            symbols[wide_positions], np.searchsorted(wide_positions, offsets)
        ),
    }


def _read_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flat_bytes(batch["symbols"])
    symbols = data.view(np.uint16).astype(np.int32)
    symbols[np.flatnonzero(symbols == _WIDE_SYMBOL_SENTINEL)] = flat_bytes(
        batch["wide"]
    )[0].view(np.int32)
    return symbols, byte_offsets // 2


def _read_patched_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols, offsets = _read_symbols(batch)
    positions, values = (
        field.to_numpy() for field in batch["patches"].flatten().flatten()
    )
    symbols[
        np.repeat(
            offsets[:-1], batch["patches"].value_lengths().fill_null(0).to_numpy()
        )
        + positions
    ] = values
    return symbols, offsets


def _windows(
    symbols: np.ndarray, offsets: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, yield the n-gram hash at every position and a mask of n-grams within a single document.

    Unigrams are only used as contexts, so each document's trailing end symbol is masked out.
    """
    hashes = _extend_hashes(np.uint64(0), symbols)
    within_doc = np.ones(len(symbols), bool)
    within_doc[offsets[1:] - 1] = False
    has_next = within_doc
    yield hashes, within_doc
    for step in range(1, max_length):
        hashes = _extend_hashes(hashes[:-1], symbols[step:])
        within_doc = within_doc[:-1] & has_next[step - 1 : -1]
        yield hashes, within_doc


def _extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram after appending one symbol."""
    extended = (symbols + 1).astype(np.uint64)
    extended ^= hashes
    extended *= GOLDEN_RATIO_64
    extended ^= extended >> 32
    return extended


def _hash_ngrams(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash n-grams given as symbol columns, matching the hashes from ``_windows``."""
    return reduce(_extend_hashes, columns, np.uint64(0))


def _ngrams_at(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> list[np.ndarray]:
    return [symbols[step:][starts] for step in range(length)]


def _ngram_keys(columns: list[np.ndarray]) -> pa.Array:
    """Encode each n-gram as a collision-free, fixed-width binary key."""
    ngrams = np.column_stack(columns)
    return pa.Array.from_buffers(
        pa.binary(ngrams.itemsize * len(columns)),
        len(ngrams),
        [None, pa.py_buffer(ngrams)],
    )


def _find_ngram_indices(
    known_ngrams: list[np.ndarray], wanted: list[np.ndarray]
) -> np.ndarray:
    """Return the index of each ``wanted`` n-gram in ``known_ngrams``, or -1 if it is missing."""
    return (
        pc.index_in(_ngram_keys(wanted), value_set=_ngram_keys(known_ngrams))
        .fill_null(-1)
        .to_numpy()
    )


def _unpack_ngrams(
    blocks: Iterable[dict], length: int, *value_types: type, rows: float = np.inf
) -> Iterator[list]:
    """Unpack blocks into ``length`` symbol columns followed by columns of ``value_types``."""
    return unpack_blocks(blocks, [*[np.int32] * length, *value_types], rows)


def _iter_weighted_ngrams(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[list]:
    """Iterate over the symbols, counts and weights in a partition's packed blocks, in chunks."""
    return _unpack_ngrams(
        iter_packed_blocks(batches), length, np.int64, np.float64, rows=_CHUNK_ROWS
    )


def _count_packed_rows(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def _bloom_positions(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and bit mask. The high bits select the cell, so a bucket's cells are contiguous."""
    return (hashes >> 65 - cells.bit_length()).view(np.int64), _BIT_PATTERNS[
        (hashes & 0xFFF).view(np.int64)
    ]


def _pack_ngram_hashes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for *ngrams, _, _ in _iter_weighted_ngrams(batches, length):
        hashes = _hash_ngrams(ngrams)
        yield pack_blocks(hashes, _FILTER_PARTS, [hashes])


def _build_partial_filters(
    batches: Iterable[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    bloom_filter = np.zeros(cells, np.uint64)
    for (hashes,) in unpack_blocks(
        iter_packed_blocks(batches), [np.uint64], _CHUNK_ROWS
    ):
        np.bitwise_or.at(bloom_filter, *_bloom_positions(hashes, cells))
    for part_id, part in enumerate(bloom_filter.reshape(_FILTER_PARTS, -1)):
        if part.any():
            yield pa.record_batch({"part": [part_id], "marks": [part.tobytes()]})


def _build_bloom_filter(
    weighted_ngrams: DataFrame, length: int, size: int
) -> np.ndarray:
    """Build a size-capped Bloom filter of the n-grams. As it fills up, more false positives are shuffled."""
    cells = min(max(1 << (size // 4).bit_length(), _FILTER_PARTS), _FILTER_CELLS)
    hashes = map_batches(
        weighted_ngrams, _pack_ngram_hashes, PACKED_BLOCK_SCHEMA, length=length
    )
    bucketed_hashes = shuffle_by_bucket(hashes, min(_buckets(size), _FILTER_PARTS))
    bloom_filter = np.zeros((_FILTER_PARTS, cells // _FILTER_PARTS), np.uint64)
    for part_id, data in map_batches(
        bucketed_hashes, _build_partial_filters, "part long, marks binary", cells=cells
    ).collect():
        bloom_filter[part_id] = np.frombuffer(data, np.uint64)
    return bloom_filter.ravel()


def _might_contain(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell_indices, bit_masks = _bloom_positions(hashes, len(marks))
    return marks[cell_indices] & bit_masks == bit_masks


def _count_candidate_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, shorter: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams whose prefix and suffix may both be frequent, since no other n-gram can be (Apriori pruning)."""
    for batch in bounded_batches(batches, _BATCH_BYTES // 2, "symbols"):
        symbols, offsets = _read_patched_symbols(batch)
        (shorter_hashes, _), (hashes, within_doc) = deque(
            _windows(symbols, offsets, length), 2
        )
        maybe_frequent = _might_contain(shorter.value, shorter_hashes)
        starts = np.flatnonzero(within_doc & maybe_frequent[:-1] & maybe_frequent[1:])
        # Sort by the upper 32 hash bits to group equal n-grams. A collision can only split a count into partial counts.
        starts = (
            np.sort(hashes[starts] >> 32 << 32 | starts.view(np.uint64)) & 0xFFFFFFFF
        ).view(np.int64)
        ngrams = _ngrams_at(symbols, starts, length)
        group_starts = np.flatnonzero(reduce(np.logical_or, map(run_starts, ngrams)))
        counts = np.diff(group_starts, append=len(starts)).astype(np.int32)
        yield pack_blocks(
            hashes[starts[group_starts]],
            buckets,
            [*(column[group_starts] for column in ngrams), counts],
        )


def _filter_frequent_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Sum each n-gram's partial counts, which all share a bucket, and rebucket the frequent n-grams by suffix."""
    key_columns = _key_columns(length)
    for _, blocks in iter_buckets(batches):
        for columns in _unpack_ngrams(blocks, length, np.int32):
            totals = (
                pa.table(columns, [*key_columns, "count"])
                .group_by(key_columns, use_threads=False)
                .aggregate([("count", "sum")])
            )
            frequent = totals.filter(totals["count_sum"].to_numpy() >= _MIN_SUPPORT)
            *ngrams, counts = (
                frequent[name].to_numpy() for name in [*key_columns, "count_sum"]
            )
            yield pack_blocks(_hash_ngrams(ngrams[1:]), buckets, [*ngrams, counts])


def _attach_suffix_priors(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Join each frequent n-gram to its suffix's relative frequency and probability, then rebucket by context."""
    for lookup_blocks, blocks in iter_buckets(batches):
        for *suffixes, relative_freqs, probabilities in _unpack_ngrams(
            lookup_blocks, length - 1, np.float64, np.float64
        ):
            for *ngrams, counts in _unpack_ngrams(
                blocks, length, np.int64, rows=_CHUNK_ROWS
            ):
                indices = _find_ngram_indices(suffixes, ngrams[1:])
                yield pack_blocks(
                    _hash_ngrams(ngrams[:-1]),
                    buckets,
                    [*ngrams, counts, relative_freqs[indices], probabilities[indices]],
                )


def _pack_fitted_ngrams(
    content: str, ngrams: list, values: list, buckets: int, num_nodes: int = 0
) -> pa.RecordBatch:
    """Pack n-grams and their values into blocks labelled ``content``. Only the first block records ``num_nodes``."""
    blocks = pack_blocks(_hash_ngrams(ngrams), buckets, [*ngrams, *values])
    labelled = blocks.append_column("content", pa.repeat(content, len(blocks)))
    return labelled.append_column(
        "nodes", pa.array((np.arange(len(blocks)) == 0) * num_nodes)
    )


def _build_root(vocabulary: DataFrame, tokens: int, vocab_size: int) -> DataFrame:
    """Build the unigram distribution over symbols. The rare symbol includes the probability of an unknown word."""
    symbol_counts = vocabulary.groupBy("symbol").agg(
        F.sum("count").alias("count"), F.count("*").alias("words")
    )
    smoothed_count = (
        F.col("count") + F.col("words") + (F.col("symbol") == _RARE_SYMBOL).cast("long")
    )
    relative_freq = F.col("count") / max(tokens, 1)
    probability = smoothed_count / (tokens + vocab_size + 1)
    unigrams = symbol_counts.select(
        "symbol",
        "count",
        relative_freq.alias("share"),
        probability.alias("probability"),
    )
    return materialize(
        map_batches(unigrams, _pack_root, _FITTED_SCHEMA, buckets=_buckets(tokens))
    )


def _pack_root(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols, counts, *predictions = (column.to_numpy() for column in batch.columns)
        yield _pack_fitted_ngrams(
            "drafts", [symbols], [counts, np.zeros(len(counts))], buckets
        )
        yield _pack_fitted_ngrams("predictions", [symbols], predictions, buckets)


def _grow_tree(
    sequences: DataFrame, root: DataFrame, tokens: int, max_depth: int
) -> tuple[list, tuple[int, ...]]:
    """Fit the tree in one pass per depth. Return the weighted n-grams per length and the node count per depth."""
    weights = []
    node_counts = []
    previous_level = root
    buckets = _buckets(tokens)
    drafts = previous_level.where("content = 'drafts'")
    while len(weights) < max_depth and (num_drafts := _count_packed_rows(drafts)):
        ngram_kwargs = {"length": len(weights) + 2, "buckets": buckets}
        filter_broadcast = sequences.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(drafts, len(weights) + 1, num_drafts)
        )
        partial_counts = map_batches(
            sequences,
            _count_candidate_ngrams,
            PACKED_BLOCK_SCHEMA,
            shorter=filter_broadcast,
            **ngram_kwargs,
        )
        frequent = materialize(
            map_batches(
                shuffle_by_bucket(partial_counts, buckets),
                _filter_frequent_ngrams,
                PACKED_BLOCK_SCHEMA,
                **ngram_kwargs,
            )
        )
        filter_broadcast.unpersist()
        by_suffix = shuffle_by_bucket(
            frequent, buckets, previous_level.where("content = 'predictions'")
        )
        by_context = shuffle_by_bucket(
            map_batches(
                by_suffix, _attach_suffix_priors, PACKED_BLOCK_SCHEMA, **ngram_kwargs
            ),
            buckets,
            drafts,
        )
        fitted = materialize(
            map_batches(
                by_context, _fit_contexts, _FITTED_SCHEMA, tokens=tokens, **ngram_kwargs
            )
        )
        release_materialized(frequent, previous_level)
        weights.append(materialize(fitted.where("content = 'weights'")))
        node_counts.append(fitted.agg(F.sum("nodes")).first()[0] or 0)
        previous_level = fitted
        drafts = fitted.where("content = 'drafts'")
    weights.append(
        materialize(
            map_batches(
                drafts,
                _repack_weights,
                PACKED_BLOCK_SCHEMA,
                length=len(weights) + 1,
                buckets=buckets,
            )
        )
    )
    release_materialized(previous_level)
    return weights, tuple(node_counts)


def _fit_contexts(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int, tokens: int
) -> Iterator[pa.RecordBatch]:
    """Apply the divergence test and smoothing to each context. All its frequent outcomes are in the same bucket.

    A node contributes its backoff lift for any next symbol, and a frequent n-gram extending the node replaces that
    with its own lift. A context that is not a node falls back to its suffix's prediction.
    """
    for lookup_blocks, blocks in iter_buckets(batches):
        for *contexts, context_counts, weights in _unpack_ngrams(
            lookup_blocks, length - 1, np.int64, np.float64
        ):
            for *ngrams, counts, relative_freqs, priors in _unpack_ngrams(
                blocks, length, np.int64, np.float64, np.float64
            ):
                context_indices = _find_ngram_indices(contexts, ngrams[:-1])
                is_node, backoff_lifts = _find_diverging_contexts(
                    context_counts,
                    context_indices,
                    counts,
                    relative_freqs,
                    priors,
                    tokens,
                )
                weights += backoff_lifts
                lifts = np.where(
                    is_node[context_indices],
                    _smoothed_lift(counts, priors, context_counts[context_indices]),
                    0,
                )
                relative_freqs = np.where(
                    is_node[context_indices],
                    counts / context_counts[context_indices],
                    relative_freqs,
                )
                yield _pack_fitted_ngrams(
                    "drafts",
                    ngrams,
                    [counts, lifts - backoff_lifts[context_indices]],
                    buckets,
                    int(is_node.sum()),
                )
                yield _pack_fitted_ngrams(
                    "predictions", ngrams, [relative_freqs, priors * 10**lifts], buckets
                )
            is_nonzero = weights != 0
            yield _pack_fitted_ngrams(
                "weights",
                [column[is_nonzero] for column in contexts],
                [context_counts[is_nonzero], weights[is_nonzero]],
                buckets,
            )


def _find_diverging_contexts(
    context_counts: np.ndarray,
    context_indices: np.ndarray,
    counts: np.ndarray,
    relative_freqs: np.ndarray,
    priors: np.ndarray,
    tokens: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the contexts that diverge from their longest retained suffix, and their backoff lifts.

    The backoff lift applies to a context's infrequent outcomes. A context diverges if its count times the
    Kullback-Leibler divergence exceeds the Bayesian information criterion penalty for its parameters. The relative
    frequencies are unsmoothed; otherwise a context could be retained merely for undoing the smoothing.
    """

    def sum_by_context(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(context_indices, values, len(context_counts))

    def remaining_mass(values: np.ndarray) -> np.ndarray:
        return np.maximum(1 - sum_by_context(values), math.ulp(1.0))

    num_parameters = sum_by_context(None)
    infrequent_counts = context_counts - sum_by_context(counts)
    log_ratio_sum = sum_by_context(
        counts * np.log(counts / relative_freqs)
    ) + infrequent_counts * np.log(
        np.maximum(infrequent_counts, 1) / remaining_mass(relative_freqs)
    )
    is_node = (num_parameters > 0) & (
        log_ratio_sum - context_counts * np.log(context_counts)
        > num_parameters * math.log(tokens) / 2
    )
    return is_node, np.where(
        is_node,
        _smoothed_lift(infrequent_counts, remaining_mass(priors), context_counts),
        0,
    )


def _smoothed_lift(
    observed: np.ndarray, prior: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Compute an outcome's lift, using its probability given the suffix as a Dirichlet prior."""
    return np.log10(
        (observed / prior + _PRIOR_WEIGHT) / (context_counts + _PRIOR_WEIGHT)
    )


def _repack_weights(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Drop zero-weight n-grams and repack the rest into the given number of buckets."""
    for columns in _iter_weighted_ngrams(batches, length):
        filtered_columns = [column[columns[-1] != 0] for column in columns]
        yield pack_blocks(
            _hash_ngrams(filtered_columns[:length]), buckets, filtered_columns
        )


def _count_frequencies(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for *_, counts, _ in _iter_weighted_ngrams(batches, length):
        yield pa.record_batch(
            list(np.unique(counts, return_counts=True)), ["count", "rows"]
        )


def _select_common_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, width: int, above: int
) -> Iterator[pa.RecordBatch]:
    for *ngrams, counts, weights in _iter_weighted_ngrams(batches, length):
        padding = [np.full(len(counts), _NO_SYMBOL, np.int32)] * (width - length)
        yield pa.record_batch(
            [*ngrams, *padding, weights], [*_key_columns(width), "weight"]
        ).filter(counts > above)


def _split_ngrams_for_broadcast(
    weights: list[DataFrame], most: int
) -> tuple[FrequentNgrams, tuple, tuple]:
    """Return the n-grams to broadcast and, per length, the full table for joining the rest and its Bloom filter."""

    def map_and_union(func: Callable, schema: str, **kwargs) -> DataFrame:
        parts = (
            map_batches(df, func, schema, length=n, **kwargs)
            for n, df in enumerate(weights, 1)
        )
        return reduce(DataFrame.union, parts)

    key_columns = _key_columns(len(weights))
    cutoff = _frequency_cutoff(
        *_histogram(map_and_union(_count_frequencies, "count long, rows long")), most
    )
    schema = ", ".join([*(f"{name} int" for name in key_columns), "weight double"])
    common_table = map_and_union(
        _select_common_ngrams, schema, width=len(key_columns), above=cutoff
    ).toArrow()
    symbols = np.column_stack([common_table[name].to_numpy() for name in key_columns])
    hashes = np.uint64(0)
    for column in symbols.T:
        hashes = np.where(column == _NO_SYMBOL, hashes, _extend_hashes(hashes, column))
    # On a hash collision, only the first n-gram is broadcast. The others fall back to the join.
    hashes, first_indices = np.unique(hashes, return_index=True)
    common_ngrams = FrequentNgrams(
        pd.Index(hashes),
        symbols[first_indices],
        common_table["weight"].to_numpy()[first_indices],
    )
    bloom_filters = (
        _build_bloom_filter(df, length, _count_packed_rows(df))
        for length, df in enumerate(weights, 1)
    )
    return common_ngrams, tuple(weights), tuple(bloom_filters)


def _score_common_ngrams(
    batches: Iterable[pa.RecordBatch], tree: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum broadcast n-gram weights per document. The ``pending`` bitmap flags other n-grams that may have a weight."""
    common_ngrams, bloom_filters = tree.value
    for batch in bounded_batches(batches, _BATCH_BYTES // 16, "symbols"):
        symbols, offsets = _read_patched_symbols(batch)
        lifts = np.zeros(len(symbols))
        pending = np.zeros((len(symbols), (len(bloom_filters) + 7) // 8), np.uint8)
        for depth, (hashes, within_doc) in enumerate(
            _windows(symbols, offsets, len(bloom_filters))
        ):
            is_pending = within_doc & _might_contain(bloom_filters[depth], hashes)
            starts = np.flatnonzero(is_pending)
            indices = common_ngrams.hashes.get_indexer(hashes[starts])
            hits = np.flatnonzero(indices >= 0)
            starts, indices = starts[hits], indices[hits]
            ngrams = _ngrams_at(symbols, starts, depth + 1)
            column_pairs = zip(
                common_ngrams.symbols.take(indices, axis=0).T, [*ngrams, _NO_SYMBOL]
            )
            is_match = np.logical_and.reduce(
                [expected == actual for expected, actual in column_pairs]
            )
            starts = starts[is_match]
            indices = indices[is_match]
            lifts[starts] += common_ngrams.weights[indices]
            is_pending[starts] = False
            pending[: len(is_pending), depth // 8] |= (
                is_pending.view(np.uint8) << depth % 8
            )
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("row", "doc_id", "n_tokens", "n_known", "log_counts")
                },
                "lift": segment_sums(lifts, offsets),
                **_symbol_columns(symbols, offsets),
                "pending": binary_array(pending.ravel(), offsets * pending.shape[1]),
            }
        )


def _score_rare_ngrams(
    partially_scored: DataFrame, ngrams: DataFrame, length: int, buckets: int
) -> DataFrame:
    """Return the ``lift`` per ``row`` from pending n-grams of one length, joining them to their weights by bucket."""
    ngram_kwargs = {"length": length, "buckets": buckets}
    pending = map_batches(
        partially_scored.select("row", "symbols", "wide", "pending"),
        _pack_pending_ngrams,
        PACKED_BLOCK_SCHEMA,
        **ngram_kwargs,
    )
    by_ngram = shuffle_by_bucket(
        pending,
        buckets,
        map_batches(ngrams, _repack_weights, PACKED_BLOCK_SCHEMA, **ngram_kwargs),
    )
    # Lifts are summed chunk by chunk, so they need fewer buckets.
    row_buckets = buckets // 8 + 1
    by_row = shuffle_by_bucket(
        map_batches(
            by_ngram,
            _join_ngram_weights,
            PACKED_BLOCK_SCHEMA,
            length=length,
            buckets=row_buckets,
        ),
        row_buckets,
    )
    return materialize(map_batches(by_row, _sum_lifts, "row long, lift double"))


def _pack_pending_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    byte, bit = divmod(length - 1, 8)
    for batch in bounded_batches(batches, _BATCH_BYTES, "symbols"):
        symbols, offsets = _read_symbols(batch)
        pending = flat_bytes(batch["pending"])[0].reshape(len(symbols), -1)
        starts = np.flatnonzero(pending[:, byte] & 1 << bit != 0)
        ngrams = _ngrams_at(symbols, starts, length)
        row_ids = np.repeat(
            batch["row"].to_numpy(), np.diff(np.searchsorted(starts, offsets))
        )
        yield pack_blocks(_hash_ngrams(ngrams), buckets, [*ngrams, row_ids])


def _join_ngram_weights(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash join each bucket: the weights arrive first and stay in memory while pending n-grams are streamed."""
    for lookup_blocks, blocks in iter_buckets(batches):
        for *known_ngrams, _, weights in _unpack_ngrams(
            lookup_blocks, length, np.int64, np.float64
        ):
            for *ngrams, row_ids in _unpack_ngrams(
                blocks, length, np.int64, rows=_CHUNK_ROWS
            ):
                indices = _find_ngram_indices(known_ngrams, ngrams)
                row_ids, lifts = _sum_lifts_by_row(
                    row_ids[indices >= 0], weights[indices[indices >= 0]]
                )
                yield pack_blocks(mix64(row_ids), buckets, [row_ids, lifts])


def _sum_lifts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, blocks in iter_buckets(batches):
        for row_ids, lifts in unpack_blocks(
            blocks, [np.int64, np.float64], _BUCKET_TOKENS
        ):
            codes, distinct_row_ids = pd.factorize(row_ids)
            yield pa.record_batch(
                {"row": distinct_row_ids, "lift": np.bincount(codes, lifts)}
            )


def _sum_lifts_by_row(
    rows: np.ndarray, lifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the lifts of consecutive entries with the same row id."""
    group_starts = np.flatnonzero(run_starts(rows))
    return rows[group_starts], np.add.reduceat(lifts, group_starts)
