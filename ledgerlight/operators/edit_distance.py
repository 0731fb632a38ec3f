"""An exact similarity join for edit distances up to 2, implemented as an equi-join.

Each known string is split into eight segments. Two edits affect at most two of them, so the other six appear unchanged
in the query string: those before the first edit as a prefix, those after the second as a suffix, and those in between
shifted by at most one character. Both sides emit a blocking key for each such combination. A key covers three quarters
of the string, which prevents skew from common suffixes, and the number of keys does not grow with string length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
_SEGMENTS = 8


def find_fuzzy_matches(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Return all pairs of ``query`` and ``known`` strings within two edits, with their Levenshtein ``distance``."""
    known_keys = _explode_segment_masks(
        known.select("known").distinct().withColumn("length", F.length("known"))
    )
    known_keys = known_keys.select("known", _blocking_key("known", shift=F.lit(0)))

    query_length = F.length("query")
    candidate_lengths = F.sequence(
        F.greatest(query_length - MAX_DISTANCE, F.lit(0)), query_length + MAX_DISTANCE
    )
    query_keys = (
        _explode_segment_masks(
            queries.select("query")
            .distinct()
            .withColumn("length", F.explode(candidate_lengths))
        )
        .withColumn("shift", F.explode(F.sequence(F.lit(-1), F.lit(1))))
        .filter(F.abs(query_length - F.col("length") - F.col("shift")) <= 1)
        .select("query", _blocking_key("query", F.col("shift")))
    )
    candidates = query_keys.join(known_keys, "key").select("query", "known").distinct()
    return candidates.withColumn(
        "distance", F.levenshtein("query", "known", MAX_DISTANCE)
    ).filter("distance >= 0")


def _explode_segment_masks(df: DataFrame) -> DataFrame:
    """Emit one row for each pair of segments to exclude from the blocking key."""
    last_segment = F.lit(_SEGMENTS - 1)
    with_first = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_segment - 1))
    )
    return with_first.withColumn(
        "second", F.explode(F.sequence(F.col("first") + 1, last_segment))
    )


def _blocking_key(text_col: str, shift: Column) -> Column:
    length = F.col("length")
    first = F.col("first")
    second = F.col("second")

    def segment_start(segment: Column) -> Column:
        return F.floor(length * segment / _SEGMENTS).cast("int")

    prefix = F.left(text_col, segment_start(first))
    middle = F.substr(
        text_col,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right(text_col, length - segment_start(second + 1))
    return F.xxhash64(length, first, second, prefix, middle, suffix).alias("key")
