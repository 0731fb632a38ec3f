"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.text import quoted
from ledgerlight.storage.scratch import materialize

# Maximum broadcast Bloom filter size in 64-bit words. At eight keys per word, the false positive rate is under 5%.
FILTER_WORDS = 1 << 22

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 8
_MIN_FILTER_WORDS = 1 << 12


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup table if its runtime size allows, and otherwise splits skewed
    partitions across tasks. It can only split a join that reads directly from two shuffles, which rules out a plain
    join to a table just grouped by the same key. Null-safe keys are hashed differently from plain ones,
    so here each side always gets its own shuffle.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup_join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` against an aggregate that has a large input but is likely to be small.

    Spark estimates an aggregate to be about as large as its input, and would shuffle ``df`` before runtime statistics
    are available. Materializing the summary first lets its actual size decide between a broadcast and a shuffle.
    """
    return lookup_join(df, materialize(summary_df), on, how)


def exclude_known_keys(df: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``known_keys``. Intended for input that was just deduplicated by key.

    Uses an outer join because Spark would push an anti join below the deduplication, sending all rows of a hot
    key to one task.
    """
    flagged_keys = known_keys.select(key, F.lit(True).alias("_known"))
    return (
        df.join(flagged_keys, key, "left")
        .filter(F.col("_known").isNull())
        .drop("_known")
    )


def rows_with_keys(
    table: DataFrame, keys: DataFrame, key: str, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Semi join a large stored table to a batch of keys. ``keys`` is read three times.

    The key range is pushed down to the scan for file skipping. A Bloom filter then prunes rows without a shuffle,
    so only the remaining candidates reach the exact join.
    """
    min_key, max_key, key_count = keys.agg(
        F.min(key), F.max(key), F.approx_count_distinct(key)
    ).first()
    num_words = _bloom_filter_size(key_count, filter_words)
    candidates = _join_bloom_filter(
        table.filter(F.col(key).between(min_key, max_key)),
        keys,
        key,
        num_words,
        "left_semi",
    )
    return candidates.join(keys.select(key).distinct().hint("merge"), key).select(
        *table.columns
    )


def rows_without_keys(
    table: DataFrame, keys: DataFrame, key: str, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Anti join a large stored table to a key set that is too large to broadcast.

    The table is scanned twice instead of being shuffled: only rows that pass a Bloom filter of the keys are joined.
    """
    unmatched, candidates = split_by_keys(table, keys, key, filter_words)
    # Spark greatly underestimates the size of one column of a wide table, and would broadcast millions of keys.
    return unmatched.unionByName(
        candidates.join(keys.select(key).hint("merge"), key, "left_anti")
    )


def split_by_keys(
    table: DataFrame, keys: DataFrame, key: str, filter_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split a table into definite non-matches and possible matches of the stored keys, without shuffling it."""
    num_words = _bloom_filter_size(
        keys.agg(F.approx_count_distinct(key)).first()[0], filter_words
    )
    return _join_bloom_filter(
        table, keys, key, num_words, "left_anti"
    ), _join_bloom_filter(table, keys, key, num_words, "left_semi")


def _bloom_filter_size(key_count: int, max_words: int) -> int:
    """Return the filter size in words for a key count. Sizes are powers of two so Spark can reuse compiled code."""
    return min(
        max(1 << (key_count // _KEYS_PER_WORD).bit_length(), _MIN_FILTER_WORDS),
        max_words,
    )


def _join_bloom_filter(
    table: DataFrame, keys: DataFrame, key: str, num_words: int, how: str
) -> DataFrame:
    """Join a table to a blocked Bloom filter built from ``keys`` (Putze, Sanders and Singler, WEA 2007).

    A key's hash selects one word and a few bits within it. The filter has one row per non-empty word, so ``num_words``
    bounds the broadcast size regardless of the key count. More keys only raise the false positive rate.
    """
    hash_expr = f"xxhash64({quoted(key)})"
    word_index = F.expr(
        f"pmod(shiftright({hash_expr}, {6 * _BITS_PER_KEY}), {num_words})"
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, how)
