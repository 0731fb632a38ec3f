"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlight.operators.components import (
    components_of_shared_tokens,
    connected_components,
)
from ledgerlight.operators.dedup import keep_first
from ledgerlight.operators.edit_distance import find_fuzzy_matches
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.overlap import shared_member_counts
from ledgerlight.operators.ranking import (
    equal_count_bucket,
    number_rows,
    value_distribution,
    with_rank,
)
from ledgerlight.operators.similar_sets import nearest_sets
from ledgerlight.storage.scratch import materialize
from tests.support import create_df, rows_of


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    values = [7] * 400 + [rng.randint(-50, 3000) for _ in range(800)] + [0, 2**50]
    rows = [
        (row_id, rng.choice(["hot"] * 6 + ["cold", None]), value)
        for row_id, value in enumerate(values)
    ]
    return create_df(
        spark, "id long, team string, value long", [*rows, (-1, "alone", 1)]
    ).repartition(5)


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "key string, seq int, `odd.name` string",
        [("a", 2, "later"), ("a", 1, None), (None, 3, "x")],
    )
    assert rows_of(keep_first(df.repartition(3), ["key"], ["seq"])) == [
        ("a", 1, None),
        (None, 3, "x"),
    ]


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_and_buckets_match_window_functions(skewed, many_partitions, by):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected = skewed.select(
        "id",
        F.row_number().over(window),
        F.ntile(100).over(window),
        F.ntile(7).over(window),
    )
    actual = number_rows(skewed, order_by, by).select(
        "id", "position", equal_count_bucket(100), equal_count_bucket(7)
    )
    assert rows_of(actual) == rows_of(expected)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_with_rank_matches_window_rank(skewed, many_partitions, by):
    expected = skewed.select(
        "id", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("value")))
    )
    assert rows_of(with_rank(skewed, "value", "rank", by), "id", "rank") == rows_of(
        expected
    )


def test_value_distribution_matches_brute_force(skewed):
    values = [row["value"] for row in skewed.collect()]
    expected = [
        (
            value,
            count,
            sum(v < value for v in values),
            sum(v > value for v in values),
            len(values),
            sum(values),
        )
        for value, count in sorted(Counter(values).items())
    ]
    assert rows_of(value_distribution(skewed, "value")) == expected


def test_lookup_join_uses_skew_join_with_aggregated_lookup_table(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 10 = 0, id, 0)")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum("id"), F.max("count")
    )
    assert rows_of(joined_df) == [(sum(range(100_000)), 90_001)]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def group_nodes_by_component(components_df) -> set[frozenset]:
    rows = components_df.collect()
    return {
        frozenset(node for node, node_component in rows if node_component == component)
        for _, component in rows
    }


@pytest.mark.parametrize("task_edges", [0, 40, 1000])
def test_connected_components_handles_long_chains(spark, task_edges):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(200)]
    edges_df = create_df(
        spark,
        "a string, b string",
        [*chain, ("x", "y"), ("y", "x"), ("loop", "loop"), ("x", None)],
    )
    components = group_nodes_by_component(connected_components(edges_df, task_edges))
    assert components == {frozenset(f"c{n:03}" for n in range(201)), frozenset("xy")}


def test_small_graph_is_contracted_without_coalescing_to_one_partition(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df)

    monkeypatch.setattr("ledgerlight.operators.components.materialize", materialize_spy)
    edges_df = spark.range(300).selectExpr("id AS a", "id + 2 AS b").repartition(4)
    assert group_nodes_by_component(connected_components(edges_df)) == {
        frozenset(range(start, 302, 2)) for start in (0, 1)
    }
    assert any("Aggregate" in plan for plan in plans) and not any(
        "Coalesce 1" in plan for plan in plans
    )
    assert connected_components(edges_df.limit(0)).collect() == []


def test_nodes_sharing_high_frequency_token_form_one_component(spark):
    node_tokens = [(f"n{n}", "placeholder") for n in range(500)] + [
        ("n1", "t"),
        ("far", "t"),
        ("solo", "u"),
    ]
    components = group_nodes_by_component(
        components_of_shared_tokens(
            create_df(spark, "node string, token string", node_tokens)
        )
    )
    assert components == {frozenset(["far", *(f"n{n}" for n in range(500))])}


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def test_find_fuzzy_matches_returns_exactly_the_pairs_within_two_edits(spark):
    rng = random.Random(4)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", "A", "Z"]) + text[pos + rng.randrange(2) :]
            )
        return text

    candidates = {
        "".join(rng.choices("ABC", k=length))
        for length in [*range(1, 26), *range(1, 26), 70]
    }
    queries = {add_typos(text) for text in sorted(candidates) for _ in range(15)}
    expected = [
        (query, text, distance)
        for query in queries
        for text in candidates
        if abs(len(query) - len(text)) <= 2
        and (distance := edit_distance(query, text)) <= 2
    ]
    matches_df = find_fuzzy_matches(
        create_df(spark, "query string", zip(queries)),
        create_df(spark, "known string", zip(candidates)),
    )
    assert rows_of(matches_df) == sorted(expected)


def test_shared_member_counts_are_exact_across_hub_tiles(spark):
    rng = random.Random(5)
    owners = [f"o{n}" for n in range(40)]
    owners_by_member = {
        f"m{n}": rng.sample(owners, rng.choice([1, 2, 3, 4, 5, 12, 40]))
        for n in range(90)
    }
    expected = Counter(
        pair
        for group in owners_by_member.values()
        for pair in combinations(sorted(group), 2)
    )
    memberships = [
        (owner, member) for member, group in owners_by_member.items() for owner in group
    ]
    memberships_df = create_df(spark, "owner string, member string", memberships)
    counts_df = shared_member_counts(
        memberships_df, hub_degree=4, owners_per_tile=15, hubs_per_shard=20
    )
    assert {
        (a, b): shared_count for a, b, shared_count in counts_df.collect()
    } == expected


def test_nearest_sets_handles_many_duplicates_and_near_duplicates(
    spark, many_partitions
):
    sets = {f"same{n}": [1, 2, 3, 4, 5] for n in range(300)}
    sets |= {f"near{n}": [*range(10, 19), 1000 + n] for n in range(300)}
    sets |= {
        "left": [20, 21, 22, 23, 24],
        "right": [20, 21, 22, 23, 25],
        "apart": [1, 10, 20, 30, 40],
    }
    matches = nearest_sets(
        create_df(spark, "id string, items array<long>", sets.items()), threshold=0.6
    ).collect()
    assert sorted(row["id"] for row in matches) == sorted(set(sets) - {"apart"})
    for row in matches:
        items = set(sets[row["id"]])
        neighbor_items = set(sets[row["neighbor"]])
        assert row["neighbor"] != row["id"]
        assert row["similarity"] == len(items & neighbor_items) / len(
            items | neighbor_items
        )
