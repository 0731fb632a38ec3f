"""Exact maximum inner product search using a dual-tree traversal, distributed over blocks with Spark.

Queries and data are partitioned into cells using the same pivots. Each cell is split into blocks of bounded size, and
each block is indexed as a cover tree. A query block first searches one data block in its own cell, which gives every
query a score lower bound (``floors``). Before shuffling trees for the second pass, Spark prunes the root pairs that
cannot reach the query block's smallest lower bound. Tasks then traverse the remaining pairs.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.cover_tree import (
    NO_SCORE,
    BoundingBalls,
    CoverTree,
    DualTreeSearch,
    inner_product_upper_bound,
)
from ledgerlight.operators.dedup import keep_first, top_n_per_group
from ledgerlight.storage.scratch import materialize, release_materialized
from ledgerlight.tasks import map_batches

BLOCK_ROWS = 8192
# Maximum number of data vectors sampled as pivots. Affects performance only.
MAX_CELLS = 1024

_ROWS_PER_PRODUCT = 2048
_ROOT_TYPE = "struct<centre: array<double>, radius: double, norm: double>"
_SEARCH_RESULT_SCHEMA = "group long, searched long, floors array<long>, query_id array<long>, vec_id array<long>, score array<long>"


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if it is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` data rows with the largest inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, with ties broken by the smaller ``vec_id``.

    A row is dropped if its id or vector is null, the vector contains a null, or its squared norm does not fit in
    63 bits. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    # Search for k + 1 results because a query may match itself. Duplicates of a vector beyond that can never rank.
    search_k = k + 1
    data = materialize(
        top_n_per_group(_clean_vectors(data), search_k, ["vec_id"], ["vector"]).drop(
            "position"
        )
    )
    row_count, width = data.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_cells = min(MAX_CELLS, math.ceil(2 * row_count / block_rows))
    sample = (
        data.orderBy(F.xxhash64("vec_id"))
        .limit(num_cells)
        .select(_resize_vector(width))
        .toArrow()
    )
    pivots = (
        _to_matrix(sample["vector"].combine_chunks()).astype(float)
        if row_count
        else np.zeros((1, width))
    )
    data_blocks = _build_forest(data, pivots, block_rows)
    query_blocks = _build_forest(_clean_vectors(queries), pivots, block_rows).toDF(
        "group", "cell", "query_root", "query_tree"
    )
    release_materialized(data)

    seed_blocks = data_blocks.filter(F.col("block") == F.col("cell")).select(
        "cell", "block", "tree"
    )
    seed_pairs = query_blocks.join(seed_blocks, "cell", "left").withColumn(
        "floors", F.lit(None).cast("array<long>")
    )
    first_pass = materialize(_search_blocks(seed_pairs, search_k))
    lower_bounds = first_pass.select("group", "searched", "floors")
    candidates = _find_candidate_pairs(
        query_blocks.join(lower_bounds, "group"), data_blocks, len(pivots)
    )
    num_partitions = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = candidates.join(
        query_blocks.join(lower_bounds, "group"), "group"
    ).repartition(num_partitions, "block")
    second_pass = _search_blocks(
        pairs.join(data_blocks.select("block", "tree"), "block"), search_k
    )

    matches = first_pass.union(second_pass).select(
        F.inline(F.arrays_zip("query_id", "vec_id", "score"))
    )
    top_k = top_n_per_group(
        matches.filter("query_id != vec_id"),
        k,
        [F.desc("score"), "vec_id"],
        ["query_id"],
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return keep_first(
        typed.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63)),
        ["vec_id"],
        ["vector"],
    )


def _resize_vector(width: int) -> Column:
    """Zero-pad or truncate to the longest data vector's width. Extra query components would be multiplied by zero."""
    return F.slice(
        F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width
    ).alias("vector")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_forest(rows: DataFrame, pivots: np.ndarray, block_rows: int) -> DataFrame:
    """Build one row per ``block`` with its ``cell``, ``root`` and ``tree``. A cell's first block id is the cell id."""
    resized = rows.select("vec_id", _resize_vector(pivots.shape[1]))
    with_cells = materialize(
        map_batches(
            resized,
            _assign_cells,
            "vec_id long, vector array<long>, cell int",
            pivots=pivots,
        )
    )
    cell_sizes = dict(with_cells.groupBy("cell").count().collect())
    num_blocks = F.lit(
        [math.ceil(cell_sizes.get(cell, 1) / block_rows) for cell in range(len(pivots))]
    )[F.col("cell")]
    with_blocks = with_cells.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), num_blocks) * len(pivots) + F.col("cell")
    )
    schema = f"block long, cell int, root {_ROOT_TYPE}, tree binary"
    forest = materialize(with_blocks.groupBy("block").applyInArrow(_build_tree, schema))
    release_materialized(with_cells)
    return forest


def _assign_cells(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    half_squared_norms = np.vecdot(pivots, pivots) / 2
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            rows = batch.slice(start, _ROWS_PER_PRODUCT)
            nearest = (
                _to_matrix(rows["vector"]) @ pivots.T - half_squared_norms
            ).argmax(axis=1)
            yield rows.append_column("cell", pa.array(nearest, pa.int32()))


def _build_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    tree = CoverTree.build(
        rows["vec_id"].to_numpy(), _to_matrix(rows["vector"].combine_chunks())
    )
    root = pa.StructArray.from_arrays(
        [[value] for value in tree.balls(0)], BoundingBalls._fields
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "cell": rows["cell"][:1],
            "root": root,
            "tree": [tree.to_bytes()],
        }
    )


def _find_candidate_pairs(
    query_blocks: DataFrame, data_blocks: DataFrame, num_cells: int
) -> DataFrame:
    """Return the (query ``group``, data ``block``) pairs that have not been searched and cannot be pruned."""
    all_cells = F.explode(F.sequence(F.lit(0), F.lit(num_cells - 1))).alias("cell")
    roots = query_blocks.select(
        "group",
        "searched",
        "query_root",
        F.array_min("floors").alias("worst"),
        all_cells,
    )
    pairs = roots.join(data_blocks.select("cell", "block", "root"), "cell").filter(
        "NOT block <=> searched"
    )
    return map_batches(pairs, _prune_roots, "group long, block long")


def _prune_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_bounding_balls(roots: pa.StructArray) -> BoundingBalls:
        centre, radius, norm = roots.flatten()
        return BoundingBalls(_to_matrix(centre), radius.to_numpy(), norm.to_numpy())

    for batch in filter(len, batches):
        bounds = inner_product_upper_bound(
            to_bounding_balls(batch["query_root"]), to_bounding_balls(batch["root"])
        )
        yield batch.select(["group", "block"]).filter(
            bounds >= batch["worst"].to_numpy()
        )


def _search_blocks(pairs: DataFrame, k: int) -> DataFrame:
    return map_batches(
        pairs.select("group", "block", "floors", "query_tree", "tree"),
        _search_pairs,
        _SEARCH_RESULT_SCHEMA,
        k=k,
    )


def _search_pairs(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, (_, _, prior_bounds, query_tree, data_tree) in enumerate(
            zip(*batch.columns)
        ):
            queries, matches = CoverTree.from_bytes(query_tree.as_py()), np.empty(
                (3, 0), np.int64
            )
            lower_bounds = (
                prior_bounds.values.to_numpy()
                if prior_bounds.is_valid
                else np.full(len(queries.ids), NO_SCORE)
            )
            if data_tree.is_valid:
                search = DualTreeSearch(
                    queries, CoverTree.from_bytes(data_tree.as_py()), k, lower_bounds
                )
                lower_bounds, matches = search.floors, search.matches()
            list_cols = zip(
                ("floors", "query_id", "vec_id", "score"),
                ([values] for values in (lower_bounds, *matches)),
            )
            pair = batch.slice(row_index, 1)
            yield pa.record_batch(
                {"group": pair["group"], "searched": pair["block"], **dict(list_cols)}
            )
