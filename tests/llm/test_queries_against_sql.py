"""Compare corpus queries with their brute-force SQL equivalents, where one exists."""

import pytest

from ledgerlight.llm import queries
from ledgerlight.plain_sql import load_plain_sql
from tests.support import assert_matches_sql, get_data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.benchmark_leaks,
        queries.nearest_embeddings,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), data_dir, load_plain_sql(query.__name__))
