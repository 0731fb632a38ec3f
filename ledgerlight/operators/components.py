"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import materialize, release_materialized
from ledgerlight.tasks import map_batches

# Maximum number of edges a task holds in memory at once.
TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a ``component``, identified by one of its members.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, using a new hash ranking, and
    contracts the graph accordingly. The graph shrinks by a constant factor on average, so even a long chain takes a
    logarithmic number of iterations. Every iteration is materialized to shared storage. Before the shuffle, each task
    reduces its own edges to star graphs, ``max_task_edges`` at a time.
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    id_type = edges.schema["a"].dataType.simpleString()
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        ranked = edges.select(
            "a",
            "b",
            *(
                _node_rank(side, len(mappings))["rank"].alias(f"rank_{side}")
                for side in "ab"
            ),
        )
        star_edges = materialize(
            map_batches(
                ranked,
                _sparsify_edges,
                f"a {id_type}, b {id_type}",
                most=max(max_task_edges, 1),
            )
        )
        release_materialized(edges)
        symmetric_edges = star_edges.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
        )
        min_ranked = F.min(
            F.least(_node_rank("a", len(mappings)), _node_rank("b", len(mappings)))
        )
        mapping = materialize(
            symmetric_edges.groupBy(F.col("a").alias("node")).agg(
                min_ranked["node"].alias("target")
            )
        )
        mappings.append(mapping)
        relabelled = star_edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        contracted = relabelled.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted.filter("a != b").distinct())
        release_materialized(star_edges)
    if not mappings:
        return edges.toDF("node", "component")

    components = materialize(mappings[-1].toDF("node", "component"))
    release_materialized(edges, mappings.pop())
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("target", "component"), ["target"]
        )
        resolved = materialize(
            joined.select("node", F.coalesce("component", "target").alias("component"))
        )
        release_materialized(mapping, components)
        components = resolved
    return components


def _sparsify_edges(
    batches: Iterable[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for chunk in (
        batch.slice(start, most)
        for batch in batches
        for start in range(0, len(batch), most)
    ):
        if buffered_rows + len(chunk) > most:
            yield _build_star_edges(buffer)
            buffer, buffered_rows = [], 0
        buffer.append(chunk)
        buffered_rows += len(chunk)
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each node to the lowest-ranked node of its local component, so one iteration can contract it.

    Uses vectorised union-find: hook each tree to its lowest neighbouring root and compress paths, until no edge
    connects two trees.
    """
    endpoints = pa.concat_arrays(
        [batch[side] for side in "ab" for batch in batches]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = np.concatenate(
        [batch[f"rank_{side}"] for side in "ab" for batch in batches]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes.take(leaves), "b": nodes.take(root[leaves])})


def _node_rank(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), node_col).alias("rank"),
        F.col(node_col).alias("node"),
    )


def components_of_shared_tokens(node_tokens: DataFrame) -> DataFrame:
    """Find connected components, treating two ``node`` values as linked if they share a ``token``.

    Each node is linked only to the lowest node with that token, so a frequent token yields a star instead of a clique.
    Nodes that share no token are omitted. ``node_tokens`` is read twice.
    """
    centres = node_tokens.groupBy("token").agg(
        F.min("node").alias("b"), F.count("*").alias("holders")
    )
    star_edges = lookup_join(
        node_tokens, centres.filter("holders > 1"), ["token"], "inner"
    )
    return connected_components(star_edges.select(F.col("node").alias("a"), "b"))
