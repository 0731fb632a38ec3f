"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

Identical texts collapse into one node. Nodes whose sketches match in a band share a bucket. To avoid an all-pairs
comparison, each bucket is processed in two stages:

1. Compare each member with the bucket's hub only, which resolves a cluster of near duplicates in linear time.
2. If members remain in different components, generate candidate pairs with exact prefix and positional filtering,
   based on the rarest shared shingle and the number of more frequent shingles in each node (Xiao et al., WWW 2008).
   These candidates are also verified, so no match within a bucket is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.arrays import bounded_batches, list_array
from ledgerlight.llm.documents import (
    fingerprint,
    select_id_and_text,
    has_duplicate_ids,
    exclude_documents,
)
from ledgerlight.llm.similarity_sketch import (
    BAND_ROWS,
    band_keys,
    required_bands,
    hash_shingle_sets,
    sketch,
)
from ledgerlight.llm.words import shingle_set
from ledgerlight.operators.components import connected_components
from ledgerlight.operators.dedup import keep_first
from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import (
    materialize,
    release_materialized,
    eager_shuffle_cleanup,
)
from ledgerlight.tasks import map_batches

_BATCH_BYTES = 1 << 20
_SIZE_CLASSES_PER_LOG_UNIT = 100
_TILE_NODES = 256
# Two 64-bit hashes that together identify a text.
_TEXT_KEY = ["fingerprint", "second_fingerprint"]


@dataclass(frozen=True)
class _SimilarityConfig:
    """Match criteria: the shingle ``width`` in words and the minimum Jaccard similarity ``threshold``."""

    width: int
    threshold: Fraction

    def reached(self, shared: int | Column, total_size: int | Column) -> bool | Column:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return (
            shared * self.threshold.denominator
            >= (total_size - shared) * self.threshold.numerator
        )


def group_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign each input row to a near-duplicate group.

    Returns ``doc_id``, the text's ``fingerprint``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that is the row's own id).

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has one
    shingle. Rows match at a Jaccard similarity of at least ``threshold``, verified on the unhashed shingles of the
    full texts.

    Null texts and texts without words match nothing. Rows that share an id are grouped by their own texts, and
    duplicate rows get the same result. Null ids sort last, so ``component_id`` is null only if the group has no other
    id. Other columns are ignored, and empty input produces empty output.
    """
    similarity = _SimilarityConfig(width, Fraction(str(threshold)))
    texts = select_id_and_text(docs).withColumn(
        "fingerprint", fingerprint(F.col("text"))
    )
    keyed = texts.withColumn("second_fingerprint", F.xxhash64(F.lit("second"), "text"))
    schema = "doc_id long, fingerprint long, second_fingerprint long, n_shingles long, buckets array<long>"
    with eager_shuffle_cleanup(docs.sparkSession):
        sketched = map_batches(
            keyed, _sketch_texts, schema, width=width, bands=required_bands(threshold)
        )
        rows = materialize(sketched.withColumn("node", F.monotonically_increasing_id()))
        nodes = materialize(
            keep_first(
                rows.filter("n_shingles > 0"),
                _TEXT_KEY,
                [F.asc_nulls_last("doc_id"), "node"],
            )
        )
        components = _find_components(nodes, texts, similarity)
        labelled = materialize(
            _with_component(nodes.select("node", "doc_id", *_TEXT_KEY), components)
        )
    release_materialized(nodes, components)
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    text_components = lookup_join(
        labelled, component_ids, ["component"], "inner"
    ).select(*_TEXT_KEY, "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return rows.join(text_components, _TEXT_KEY, "left").select(
        "doc_id",
        "fingerprint",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, preserving all columns.

    Rows that share that id and the same text are deduplicated to one.
    """
    groups = group_near_duplicates(docs, width, threshold)
    deduplicated = exclude_documents(
        docs,
        materialize(
            groups.filter("NOT kept").select("doc_id", "fingerprint").distinct()
        ),
    )
    if not has_duplicate_ids(docs):
        return deduplicated
    rows = deduplicated.select(
        F.struct("*").alias("document"),
        "doc_id",
        fingerprint(F.col("text")).alias("fingerprint"),
    )
    return keep_first(
        rows, ["doc_id", "fingerprint"], [F.xxhash64(F.to_json("document"))]
    ).select("document.*")


def _sketch_texts(
    batches: Iterable[pa.RecordBatch], width: int, bands: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _BATCH_BYTES):
        hashes, offsets = hash_shingle_sets(batch["text"], width)
        keys = band_keys(sketch(hashes, offsets, bands * BAND_ROWS))
        with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column(
            "buckets", list_array(keys.ravel(), np.arange(len(batch) + 1) * bands)
        )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one match."""
    members = _bucket_members(nodes)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "node", "doc_id", "fingerprint"
    )
    joined = lookup_join(texts, candidate_nodes, ["doc_id", "fingerprint"], "inner")
    node_texts = materialize(joined.select("node", "text").distinct())

    hub_pairs = members.filter("node != hub").selectExpr("node AS a", "hub AS b")
    hub_components = connected_components(
        _verify_pairs(hub_pairs, node_texts, similarity)
    )
    prefixes = _build_prefixes(
        _find_unresolved_nodes(_with_component(members, hub_components)).join(
            node_texts, "node"
        ),
        similarity,
    )
    edges = _verify_pairs(
        _find_candidate_pairs(prefixes, similarity), node_texts, similarity
    )
    components = connected_components(edges.union(hub_components))
    release_materialized(members, node_texts, hub_components, prefixes)
    return components


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``hub`` for every bucket with more than one node.

    The hub is the member with the largest total bucket size. Among edited copies, this is the closest to the original.
    """
    entries = nodes.select(
        "node", F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    node_centrality = materialize(
        lookup_join(entries, bucket_sizes, ["bucket"], "inner")
        .groupBy("node", "size")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    members = node_centrality.select(
        "node", "size", "company", F.explode("buckets").alias("bucket")
    )
    most_central = F.max(F.struct("company", -F.col("size"), "node"))["node"]
    hubs = members.groupBy("bucket").agg(most_central.alias("hub"))
    with_hubs = materialize(
        lookup_join(members.select("bucket", "node"), hubs, ["bucket"], "inner")
    )
    release_materialized(node_centrality)
    return with_hubs


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` that meet the threshold. Pass hubs as ``b``, whose text is not shuffled again."""
    with_texts = (
        pairs.distinct()
        .join(node_texts.toDF("a", "text"), "a")
        .join(node_texts.toDF("b", "other"), "b")
    )
    return map_batches(
        with_texts, _confirm_links, "a long, b long", similarity=similarity
    )


def _confirm_links(
    batches: Iterable[pa.RecordBatch], similarity: _SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=similarity.width))
    for batch in batches:
        set_pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(batch["text"], batch["other"])
        )
        is_match = [
            similarity.reached(len(a & b), len(a) + len(b)) for a, b in set_pairs
        ]
        yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the non-hub nodes of each bucket in which those nodes span multiple components.

    ``standing`` ranks each node's component, and is higher for components with more unresolved nodes.
    """
    non_hubs = members.filter("node != hub")
    buckets = non_hubs.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_split")
    )
    nodes = (
        lookup_join(non_hubs, buckets.filter("is_split"), ["bucket"], "inner")
        .select("node", "component")
        .distinct()
    )
    with_counts = lookup_join(
        nodes, nodes.groupBy("component").count(), ["component"], "inner"
    )
    return with_counts.select("node", F.struct("count", "component").alias("standing"))


def _build_prefixes(nodes: DataFrame, similarity: _SimilarityConfig) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match in another component.

    ``room`` is the upper bound on the pair's overlap in that case. It counts only shingles that occur in multiple
    components, so documents that merely share a passage are pruned here, regardless of how many there are.
    """
    schema = (
        "node long, standing struct<count: long, component: long>, shingles array<long>"
    )
    hashed = map_batches(nodes, _hash_shingles, schema, width=similarity.width)
    shingle_sets = materialize(hashed.withColumn("size", F.size("shingles")))
    postings = shingle_sets.select(
        "node", "standing", "size", F.explode("shingles").alias("shingle")
    )
    spans_components = F.min("standing.component") != F.max("standing.component")
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), spans_components.alias("crosses")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    prefixes = materialize(
        lookup_join(postings, shingle_stats.filter("crosses"), ["shingle"], "inner")
        .select(
            "shingle",
            "node",
            "standing",
            "size",
            max_overlap.cast("long").alias("room"),
        )
        .filter(similarity.reached(F.col("room"), F.col("size") + F.col("room")))
    )
    release_materialized(shingle_sets)
    return prefixes


def _hash_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _BATCH_BYTES):
        hashes, offsets = hash_shingle_sets(batch["text"], width)
        yield batch.drop_columns("text").append_column(
            "shingles", list_array(hashes.view(np.int64), offsets)
        )


def _find_candidate_pairs(
    prefixes: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs whose overlap bound at a shared prefix shingle meets the threshold.

    Each shingle's postings are split into small tiles of similarly sized nodes. A node probes only the tiles whose
    bounds allow a match with a higher ``standing``, so members of the largest component probe none.
    """
    postings = prefixes.withColumn(
        "size_class", F.floor(F.ln("size") * _SIZE_CLASSES_PER_LOG_UNIT)
    )
    class_stats = postings.groupBy("shingle", "size_class").agg(
        F.ceil(F.count("*") / _TILE_NODES).alias("tiles"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.max("standing").alias("highest_standing"),
    )
    probes = (
        lookup_join(prefixes, class_stats, ["shingle"], "inner")
        .filter("standing < highest_standing")
        .filter(
            similarity.reached(
                F.least("room", "most_room"), F.col("size") + F.col("least_size")
            )
        )
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    tiled = lookup_join(postings, class_stats, ["shingle", "size_class"]).withColumn(
        "tile", F.pmod(F.xxhash64("node"), "tiles")
    )
    return (
        probes.alias("a")
        .join(tiled.alias("b"), ["shingle", "size_class", "tile"])
        .filter("a.standing < b.standing")
        .filter(
            similarity.reached(
                F.least("a.room", "b.room"), F.col("a.size") + F.col("b.size")
            )
        )
        .selectExpr("a.node AS a", "b.node AS b")
    )
