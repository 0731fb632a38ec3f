"""Verify that approximate queries stay within their error bounds relative to exact results."""

import math
import random
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from ledgerlight.estimates import queries, sampling, sketches
from tests.support import get_data_dir, create_df, get_reference_sql_result, rows_of


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def all_years(folder):
    columns = "source, record_id, feed_seq, manufacturer_id, recipient_id, program_year, payment_amount, "
    return get_reference_sql_result(
        folder,
        "accepted_payments",
        columns + "coalesce(state, '') AS state, nature_of_payment",
    )


@pytest.fixture(scope="module")
def exact(all_years):
    return all_years[all_years["source"] == "current"]


def test_approx_quantiles_are_within_rank_error_bound(spark, folder, exact):
    groups = {
        ("nature", nature or None): group
        for nature, group in exact.groupby(exact["nature_of_payment"].fillna(""))
    }
    groups["all", None] = exact
    estimates = queries.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(groups)
    for scope, nature, percentile, count, amount in estimates:
        amounts = groups[scope, nature]["payment_amount"]
        assert count == len(amounts)
        assert (amounts < amount).mean() <= percentile / 100 + 0.001
        assert (amounts <= amount).mean() >= percentile / 100 - 0.001


def test_approx_concentration_is_within_error_bounds(spark, folder, exact):
    estimates = queries.approx_concentration(spark, folder).collect()
    assert len(estimates) == exact["state"].nunique()
    for state, count, total, percent in estimates:
        amounts = exact["payment_amount"][exact["state"] == (state or "")]
        low, high = (
            100 * amounts.nlargest(n).sum() / total
            for n in (count * 9 // 1000, math.ceil(count * 0.011))
        )
        assert (count, total) == (len(amounts), pytest.approx(amounts.sum()))
        assert low - 1e-9 <= percent <= high + 1e-9


def test_concentration_splits_ties_at_cutoff(spark):
    rows = [(None, Decimal(10))] * 999 + [
        (None, Decimal(10_010)),
        ("unpaid", Decimal(0)),
    ]
    result = sketches.concentration(
        create_df(spark, "state string, payment_amount decimal(18,2)", rows), by="state"
    )
    assert rows_of(result) == [(None, 1000, 20_000, 50.5)]


def test_approx_recipient_reach_is_within_five_percent(spark, folder, all_years):
    valid_pdf = all_years.dropna(subset=["recipient_id", "program_year"])
    rollup = pd.concat([valid_pdf, valid_pdf.assign(program_year=0)]).groupby(
        ["manufacturer_id", "program_year"]
    )
    exact_counts = rollup["recipient_id"].agg(["size", "nunique"]).to_dict("index")
    estimates = queries.approx_recipient_reach(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for manufacturer, year, count, estimate in estimates:
        expected = exact_counts[manufacturer, year or 0]
        assert count == expected["size"]
        assert abs(estimate - expected["nunique"]) <= max(2, 0.05 * expected["nunique"])


def assert_heavy_hitters(result_df, exact_counts: Counter, one_in: int) -> None:
    estimates = {
        (manufacturer, recipient): estimate
        for manufacturer, recipient, estimate in result_df.collect()
    }
    tolerance = exact_counts.total() / one_in / 2
    assert {
        pair for pair, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[pair] >= tolerance >= abs(estimate - exact_counts[pair])
        for pair, estimate in estimates.items()
    )


def test_frequent_relationships_finds_heavy_hitters_in_feed(spark, folder, exact):
    exact_counts = Counter(
        exact[["manufacturer_id", "recipient_id"]]
        .dropna()
        .itertuples(index=False, name=None)
    )
    assert_heavy_hitters(
        queries.approx_frequent_relationships(spark, folder), exact_counts, 5000
    )


def test_frequent_relationships_handles_sketch_overflow(spark):
    pairs = [("m", f"rare{n}") for n in range(20_000)] + [("1:é", "2:")] * 10_000
    pairs += [
        ("m", f"often{count}") for count in range(100, 500, 20) for _ in range(count)
    ]
    random.Random(6).shuffle(pairs)
    df = create_df(
        spark, "manufacturer_id string, recipient_id string", [*pairs, ("m", None)]
    )
    assert_heavy_hitters(
        sketches.find_frequent_relationships(df, one_in=100), Counter(pairs), 100
    )


def test_audit_sample_has_exact_stratum_sizes_and_no_order_bias(spark, folder, exact):
    sample = queries.state_audit_sample(spark, folder).fillna("").toPandas()
    stratum_sizes = exact.groupby("state").size()
    assert sample["record_id"].is_unique
    assert (
        sample.groupby("state").size().to_dict()
        == ((stratum_sizes + 99) // 100).to_dict()
    )
    assert sample.groupby("state")["weight"].sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    percent_ranks = exact.groupby("state")["feed_seq"].rank(pct=True)[
        exact["record_id"].isin(sample["record_id"])
    ]
    assert abs((percent_ranks <= 0.5).mean() - 0.5) <= 2 / math.sqrt(len(sample))


def test_stratified_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = [(str(n), None if n % 3 else "TX") for n in range(1000)]
    forward_df, reversed_df = (
        create_df(spark, "record_id string, state string", data)
        for data in (rows, rows[::-1])
    )
    sample = rows_of(sampling.stratified_sample(forward_df, "state"))
    assert len(sample) == 11
    assert sample == rows_of(
        sampling.stratified_sample(reversed_df.repartition(5), "state")
    )
