import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlight.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from ledgerlight.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import documents, sort_rows


def generate_clustered_vectors(count: int, width: int = 8) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, width))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(30, size=count)]
        + rng.normal(scale=10, size=(count, width))
    ).astype(np.int64)


def find_top_k_brute_force(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def search(spark, queries, data, k, **options):
    dfs = (
        documents(spark, rows, "vec_id long, vector array<long>")
        for rows in (queries, data)
    )
    return sort_rows(top_inner_products(*dfs, k, **options).collect())


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(600), generate_clustered_vectors(600), leaf_points=4
    )
    assert sorted(tree.ids) == list(range(600))
    for node in np.flatnonzero(tree.children):
        children = tree.first_child[node] + np.arange(tree.children[node])
        centres = tree.balls(children).centre
        scale = tree.radius[node] / 1.3
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert tree.radius[children].max() <= scale
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2) <= scale
        ).sum() == len(children)


def test_dual_tree_search_is_exact_and_prunes_most_pairs_of_clustered_points():
    points = generate_clustered_vectors(20_000)
    query_tree = CoverTree.build(np.arange(900), points[:900])
    data_tree = CoverTree.build(np.arange(20_000), points)
    tree_search = DualTreeSearch(
        query_tree,
        CoverTree.from_bytes(data_tree.to_bytes()),
        5,
        np.full(900, NO_SCORE),
    )
    query_ids, match_ids, _ = tree_search.matches()
    expected = np.argsort(-(points[:900:30] @ points.T), kind="stable")[:, :5]
    assert [
        match_ids[query_ids == query_id].tolist() for query_id in range(0, 900, 30)
    ] == expected.tolist()
    assert tree_search.scored < 0.2 * 900 * 20_000


def test_many_blocks_with_ties_and_skew_match_brute_force(spark):
    points = generate_clustered_vectors(900) // 40
    points[::3] = points[0]
    data = list(enumerate(points.tolist()))
    queries = [*data[::20], (-1, [0] * 8)]
    assert search(spark, queries, data, 7, block_rows=40) == sort_rows(
        find_top_k_brute_force(queries, data, 7)
    )


def test_edge_case_vectors_and_fewer_rows_than_k(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**31 + 1, 1, 5]),
        (5, [2**31 + 3, -1]),
    ]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (2, [4, 4]),
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**32]),
    ]
    assert search(spark, rows, rows, 9) == sort_rows(
        find_top_k_brute_force(valid_rows, valid_rows, 9)
    )


@pytest.mark.parametrize(("queries", "data"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_tables(spark, queries, data):
    assert search(spark, queries, data, 3) == []


def test_quantize_converts_non_finite_components_to_null(spark):
    df = documents(
        spark,
        [([0.5, -0.001, None, float("nan"), float("-inf"), 1e30],)],
        "embedding array<float>",
    )
    assert df.select(quantize(F.col("embedding"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]
