"""Approximate nearest neighbours by Jaccard similarity, based on LSH Forest (Bawa, Condie and Ganesan, WWW 2005).

Sorting sets by their smallest item hashes places similar sets next to each other. The sort is repeated with several
hash functions, and each set is compared only with adjacent sets. The cost does not depend on how many sets are
similar, and range partitioning avoids skewed hash buckets.

The number of orderings needed depends on the data. An exhaustive search provides ground truth for a bounded sample of
the sets, and the number of orderings is doubled until the target recall is reached on that sample.
"""

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import materialize, release_materialized
from ledgerlight.tasks import map_batches

log = logging.getLogger(__name__)

AUDITED_SETS = 2_000
# Safety limit only. The search logs a warning if it stops here.
MAX_ORDERINGS = 2_000

# Sets are compared only if this many of their smallest item hashes match.
_MIN_MATCHING_ITEMS = 2
_AUDIT_ROWS = 256


def nearest_sets(
    sets: DataFrame, threshold: float, recall: float = 0.9, tolerance: float = 0.1
) -> DataFrame:
    """Find a near ``neighbor`` and its exact ``similarity`` for each row of ``id`` and sorted distinct ``items``.

    Among rows with a neighbour at or above ``threshold``, ``recall`` is the target fraction matched within
    ``tolerance`` of their best similarity. To allow for sampling error, the search continues until the sample's miss
    rate is at most half the allowed rate. Unmatched rows are omitted. Identical sets always match, and are
    deduplicated before the search. ``sets`` is read twice.
    """
    distinct_sets = materialize(
        sets.groupBy("items").agg(
            F.min("id").alias("lowest"), F.max("id").alias("highest")
        )
    )
    has_duplicate = F.col("lowest") != F.col("highest")
    search_sets = distinct_sets.select(F.col("lowest").alias("id"), "items")
    sample = (
        distinct_sets.where(~has_duplicate)
        .orderBy(F.xxhash64("lowest"))
        .limit(AUDITED_SETS)
        .toArrow()
    )
    exact_scores = map_batches(
        search_sets, _best_similarities, "lowest string, exact double", sample=sample
    )
    ground_truth = materialize(
        exact_scores.groupBy("lowest")
        .agg(F.max("exact").alias("exact"))
        .where(f"exact >= {threshold}")
    )
    best_matches = _search_until_recall(
        search_sets, ground_truth, threshold, tolerance, misses=(1 - recall) / 2
    )

    duplicate_id = F.when(F.col("id") == F.col("lowest"), F.col("highest")).otherwise(
        F.col("lowest")
    )
    return (
        lookup_join(sets, distinct_sets.join(best_matches, "lowest", "left"), ["items"])
        .select(
            *sets.columns,
            F.when(has_duplicate, duplicate_id)
            .otherwise(F.col("best.found"))
            .alias("neighbor"),
            F.when(has_duplicate, 1.0)
            .otherwise(F.col("best.similarity"))
            .alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )


def _search_until_recall(
    sets: DataFrame,
    ground_truth: DataFrame,
    threshold: float,
    tolerance: float,
    misses: float,
) -> DataFrame:
    """Find each set's ``best`` match, doubling the orderings until the sample's miss rate is at most ``misses``.

    The initial number of orderings is enough to find an isolated pair whose similarity is at the threshold.
    """
    collision_prob = min(threshold**_MIN_MATCHING_ITEMS, 1 - misses)
    orderings = range(math.ceil(math.log(misses) / math.log1p(-collision_prob)))
    best_matches = None
    is_hit = F.col("best.similarity") >= F.greatest(
        F.col("exact") - tolerance, F.lit(threshold)
    )
    while True:
        candidates = _score_candidate_pairs(sets, orderings)
        prev_matches = candidates.limit(0) if best_matches is None else best_matches
        best_matches = materialize(
            candidates.union(prev_matches)
            .groupBy("lowest")
            .agg(F.max("best").alias("best"))
        )
        release_materialized(prev_matches)
        sample_size, hits = (
            ground_truth.join(best_matches, "lowest", "left")
            .agg(F.count("*"), F.count_if(is_hit))
            .first()
        )
        log.info(
            "%d orderings give %d of %d audited sets a good neighbour",
            orderings.stop,
            hits,
            sample_size,
        )
        if sample_size - hits <= misses * sample_size:
            return best_matches
        if orderings.stop >= MAX_ORDERINGS:
            log.warning(
                "The search was stopped after %d orderings, short of its recall",
                orderings.stop,
            )
            return best_matches
        orderings = range(orderings.stop, 2 * orderings.stop)


def _score_candidate_pairs(sets: DataFrame, orderings: range) -> DataFrame:
    """Compute the exact similarity of candidate pairs adjacent in any ordering, emitting each in both directions."""
    item_hashes = F.sort_array(
        F.transform("items", lambda item: F.hash("ordering", item))
    )
    signatures = (
        sets.withColumn(
            "ordering", F.explode(F.sequence(F.lit(orderings[0]), F.lit(orderings[-1])))
        )
        .select("id", item_hashes.alias("hashed"))
        .withColumn("head", F.xxhash64(F.slice("hashed", 1, _MIN_MATCHING_ITEMS)))
    )
    sort_keys = ["head", "hashed", "id"]
    sorted_signatures = (
        signatures.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("head", "id")
    )
    pairs = map_batches(sorted_signatures, _adjacent_pairs, "a string, b string")
    similarity = F.col("common") / (
        F.size("items_a") + F.size("items_b") - F.col("common")
    )
    return (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(sets.toDF("a", "items_a"), "a")
        .join(sets.toDF("b", "items_b"), "b")
        .withColumn("common", F.size(F.array_intersect("items_a", "items_b")))
        .select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("lowest", "found"),
            similarity.alias("similarity"),
        )
        .select("lowest", F.struct("similarity", "found").alias("best"))
    )


def _adjacent_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        left = rows[:-1]
        right = rows[1:]
        carryover = [rows[-1:]]
        yield pa.record_batch({"a": left["id"], "b": right["id"]}).filter(
            pc.equal(left["head"], right["head"])
        )


def _best_similarities(
    batches: Iterable[pa.RecordBatch], sample: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each sampled set's highest similarity to any other set in this partition."""
    if not len(sample):
        return
    sample_sets = sample["items"].combine_chunks()
    codes, items = pd.factorize(pd.Index(sample_sets.flatten().to_numpy()))
    # Incidence matrix of items by sampled sets. The last row is all zeros, for items absent from the sample.
    incidence = np.zeros((len(items) + 1, len(sample)), np.uint8)
    incidence[codes, sample_sets.value_parent_indices().to_numpy()] = 1
    max_similarity = np.zeros(len(sample))
    columns = (batch["items"] for batch in batches)
    for sets in (
        column.slice(start, _AUDIT_ROWS)
        for column in columns
        for start in range(0, len(column), _AUDIT_ROWS)
    ):
        sizes = sets.value_lengths().to_numpy()
        item_indices = np.split(
            items.get_indexer(sets.flatten().to_numpy()), np.cumsum(sizes[:-1])
        )
        intersection_sizes = np.stack(
            [incidence[indices].sum(axis=0, dtype=np.int32) for indices in item_indices]
        )
        similarity = intersection_sizes / (
            sizes[:, None] + sample_sets.value_lengths().to_numpy() - intersection_sizes
        )
        max_similarity = np.maximum(
            max_similarity, similarity.max(axis=0, where=similarity < 1, initial=0)
        )
    yield pa.record_batch(
        {"lowest": sample["lowest"].combine_chunks(), "exact": max_similarity}
    )
