import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlight.network import queries
from ledgerlight.network.centrality import page_rank
from ledgerlight.network.communities import find_communities
from tests.support import get_data_dir, create_df, get_reference_sql_result

PAYMENTS_SCHEMA = (
    "manufacturer_id string, recipient_id string, payment_amount decimal(18,2)"
)


@pytest.mark.parametrize("iterations", [1, 4])
def test_page_rank_matches_reference_power_iteration(spark, iterations):
    payments = [("x", "x", 3), ("x", "b", 1), ("y", "b", 5), ("z", "c", 2)]
    edges = [
        (("manufacturer", payer), ("recipient", payee), amount)
        for payer, payee, amount in payments
    ]
    edges += [(dst, src, amount) for src, dst, amount in edges]
    weighted_degree = Counter()
    for src, _, amount in edges:
        weighted_degree[src] += amount
    scores = dict.fromkeys(weighted_degree, 1 / 6)
    for _ in range(iterations):
        contribs = [
            (dst, scores[src] * amount / weighted_degree[src])
            for src, dst, amount in edges
        ]
        scores = {
            node: 0.15 / 6
            + 0.85 * sum(contrib for dst, contrib in contribs if dst == node)
            for node in scores
        }

    rows = [
        (payer, payee, Decimal(amount))
        for payer, payee, amount in [*payments, ("x", None, 9), ("w", "b", 0)]
    ]
    ranked = page_rank(create_df(spark, PAYMENTS_SCHEMA, rows), iterations).collect()
    assert {
        (row["node_type"], row["node_id"]): row["score"] for row in ranked
    } == pytest.approx(scores, rel=1e-12)


def test_planted_communities_are_recovered(spark):
    rng = random.Random(7)
    rows = [("lonely", "partner", Decimal(0)), ("unkeyed", None, Decimal(1))]
    for group in "abc":
        for recipient in range(40):
            payers = [f"{group}{rng.randrange(5)}" for _ in range(12)] + [
                f"{rng.choice('abc')}0"
            ]
            rows += [(payer, f"{group}-{recipient}", Decimal(1)) for payer in payers]
    actual = {
        row["node_id"]: row["community_id"]
        for row in find_communities(create_df(spark, PAYMENTS_SCHEMA, rows)).collect()
    }
    expected = {node: f"{node[0]}0" for row in rows[2:] for node in row[:2]}
    assert actual == expected | {"lonely": "lonely", "partner": "lonely"}


def test_payment_communities_have_high_modularity(spark, caplog):
    caplog.set_level("INFO", find_communities.__module__)
    nodes_pdf = (
        queries.payment_communities(spark, get_data_dir("sf0.01"))
        .toPandas()
        .set_index("node_id")
    )
    edges_pdf = get_reference_sql_result(
        get_data_dir("sf0.01"), "feed_payments", "manufacturer_id, recipient_id"
    ).dropna()
    src_community, dst_community = (
        edges_pdf[column].map(nodes_pdf["community_id"]) for column in edges_pdf
    )
    null_model_share = (
        src_community.value_counts(normalize=True)
        * dst_community.value_counts(normalize=True)
    ).sum()
    assert len(nodes_pdf) == edges_pdf.nunique().sum()
    assert (src_community == dst_community).mean() - null_model_share > 0.6
    *modularity_history, last_modularity = (
        record.args[1]
        for record in caplog.records
        if record.name == find_communities.__module__
    )
    assert last_modularity < modularity_history[-1] + 1e-9
    assert (src_community == dst_community).mean() - null_model_share == pytest.approx(
        max(modularity_history)
    )
    assert (
        nodes_pdf["inside_share"] * nodes_pdf["payment_count"]
    ).sum() == pytest.approx(2 * (src_community == dst_community).sum())


def test_similar_recipients_against_an_exhaustive_search(spark):
    products_pdf = get_reference_sql_result(
        get_data_dir("sf0.1"),
        "feed_payments",
        "recipient_id, unnest(product_names) AS name",
    )
    all_product_sets = products_pdf.dropna().groupby("recipient_id")["name"].agg(set)
    product_sets = {
        recipient: products
        for recipient, products in all_product_sets.items()
        if len(products) >= 5
    }
    inverted_index = defaultdict(list)
    for recipient, products in product_sets.items():
        for product in products:
            inverted_index[product].append(recipient)
    max_similarity = {}
    for recipient, products in product_sets.items():
        overlaps = Counter(
            other
            for product in products
            for other in inverted_index[product]
            if other != recipient
        )
        max_similarity[recipient] = max(
            (
                n / (len(products) + len(product_sets[other]) - n)
                for other, n in overlaps.items()
            ),
            default=0,
        )

    matches = queries.similar_recipients(spark, get_data_dir("sf0.1")).collect()
    assert len({row["recipient_id"] for row in matches}) == len(matches)
    for recipient, count, other, similarity in matches:
        assert other != recipient and count == len(product_sets[recipient])
        assert (
            similarity
            == len(product_sets[recipient] & product_sets[other])
            / len(product_sets[recipient] | product_sets[other])
            >= 0.6
        )
    near_optimal_count = sum(
        similarity >= max_similarity[recipient] - 0.1
        for recipient, _, _, similarity in matches
    )
    assert near_optimal_count >= 0.95 * sum(
        similarity >= 0.6 for similarity in max_similarity.values()
    )
