"""Tests for physical plan properties that affect scalability."""

import re
from collections import Counter

import pytest

from ledgerlight.catalog import discover_queries
from ledgerlight.functions.caching import runtime_literal
from ledgerlight.incremental.revisions import get_latest_revisions
from ledgerlight.model.dimensions import recipients
from ledgerlight.operators.joins import (
    lookup_join_summary,
    rows_with_keys,
    rows_without_keys,
    exclude_known_keys,
)
from ledgerlight.plans.quarantine import flag_duplicates
from ledgerlight.sources.dataset import read_revisions, read_table
from ledgerlight.staging.records import staged_feed
from ledgerlight.staging.slicing import StateSlice, take_slice
from tests.support import get_data_dir, create_df, rows_of


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("payment_concentration", 5),
        ("payment_by_nature", 6),
        ("top_manufacturers", 7),
        ("top_specialties", 8),
        ("recipient_concentration", 9),
        ("spend_cube", 10),
        ("top_products", 15),
        ("staging_checks", 34),
    ],
)
def test_reports_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, plan_of, name, columns
):
    plan = plan_of(discover_queries()[name](spark, get_data_dir("sf0.001")))
    assert [
        schema.count(":") for schema in set(re.findall("ReadSchema: (.*)", plan))
    ] == [columns]
    assert not [
        op
        for op in get_plan_operators(plan)
        if re.search("Python|Arrow|Cartesian|NestedLoop", op)
    ]


def test_deduplication_preserves_column_pruning(spark, plan_of):
    data_dir = get_data_dir("sf0.001")
    states_df = recipients(staged_feed(spark, data_dir)).select("recipient_state")
    natures_df = get_latest_revisions(read_revisions(spark, data_dir)).select(
        "nature_of_payment"
    )
    for df in (states_df, natures_df):
        assert re.search("ReadSchema: (.*)", plan_of(df))[1].count(":") == 6


def test_flags_are_shuffled_without_their_source_columns(spark, plan_of):
    plan = plan_of(discover_queries()["row_flags"](spark, get_data_dir("sf0.001")))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == ["4"]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("fact_payment", 1), ("product_unpivot", 1), ("staging_checks", 2)],
)
def test_rows_are_shuffled_only_for_deduplication(spark, plan_of, name, shuffles):
    assert (
        get_plan_operators(
            plan_of(discover_queries()[name](spark, get_data_dir("sf0.001")))
        ).count("Exchange")
        == shuffles
    )


def test_partial_deduplication_runs_before_first_shuffle(spark, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    archive_df = read_table(spark, get_data_dir("sf0.001"), "archive_payment")
    operators = get_plan_operators(
        plan_of(
            exclude_known_keys(
                staged_feed(spark, get_data_dir("sf0.001")), archive_df, "record_id"
            )
        )
    )
    assert (
        operators.index("WindowGroupLimit")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("100k", "BroadcastHashJoin"), ("100b", "SortMergeJoin")]
)
def test_summary_is_broadcast_only_if_actual_size_is_within_threshold(
    spark, plan_of, configure, threshold, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.range(1_000_000).selectExpr("id", "id % 10 AS key")
    assert join in get_plan_operators(
        plan_of(lookup_join_summary(df, df.groupBy("key").count(), ["key"]))
    )


@pytest.mark.parametrize(("threshold", "wide_shuffles"), [("10m", 0), ("-1", 1)])
def test_quarantine_shuffles_wide_feed_at_most_once(
    spark, plan_of, configure, threshold, wide_shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    plan = plan_of(
        flag_duplicates(read_table(spark, get_data_dir("sf0.001"), "payment_feed"))
    )
    column_counts = map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))
    assert sum(count > 10 for count in column_counts) == wide_shuffles


def test_runtime_literal_is_not_inlined_in_plan(spark, plan_of):
    df = spark.range(2).select(runtime_literal(12345).alias("number"))
    assert rows_of(df) == [(12345,), (12345,)]
    assert "12345 AS number" not in plan_of(df)


def test_slice_with_filled_quotas_pushes_down_upper_bound(spark, plan_of):
    feed_df = read_table(spark, get_data_dir("sf0.001"), "payment_feed")
    plan = plan_of(take_slice(feed_df, StateSlice(("TX", "NY"), 10)))
    assert "Exchange" not in get_plan_operators(plan)
    assert re.search(r"PushedFilters: .*LessThan\(feed_seq", plan)


def test_csv_scan_uses_one_python_operator_and_no_shuffle(spark, plan_of):
    operators = get_plan_operators(
        plan_of(discover_queries()["csv_scan"](spark, get_data_dir("sf0.001")))
    )
    assert [op for op in operators if re.search("Python|Arrow|Exchange", op)] == [
        "MapInArrow"
    ]


def test_unmapped_columns_are_pruned_before_staging_shuffle(spark, plan_of, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = plan_of(staged_feed(spark, get_data_dir("sf0.001")).drop("change_type"))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "raw_payload" in shuffle_input and "recipient_city" in shuffle_input
    assert "contextual_information" not in shuffle_input


@pytest.mark.parametrize("name", ["top_manufacturers", "top_specialties"])
def test_ranking_reports_use_hash_aggregate_before_sort_aggregate(spark, plan_of, name):
    operators = get_plan_operators(
        plan_of(discover_queries()[name](spark, get_data_dir("sf0.001")))
    )
    assert operators.index("HashAggregate") < operators.index("SortAggregate")


@pytest.mark.parametrize("name", ["approx_amount_quantiles", "approx_concentration"])
def test_approximate_queries_avoid_object_hash_aggregate(spark, plan_of, name):
    assert "ObjectHashAggregate" not in get_plan_operators(
        plan_of(discover_queries()[name](spark, get_data_dir("sf0.001")))
    )


def get_operators_before_shuffle(plan: str, column: str) -> list[str]:
    """Return the plan operators that precede the first shuffle of the given column."""
    return get_plan_operators(re.split(rf"\) Exchange\nInput .*{column}", plan)[0])


@pytest.mark.parametrize(
    ("batch_size", "filter_words"),
    [(3, 1 << 22), (200, 1)],
    ids=["roomy filter", "full filter"],
)
def test_table_is_prefiltered_by_batch_keys_before_shuffle(
    spark, plan_of, configure, batch_size, filter_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    archive_df = read_table(spark, get_data_dir("sf0.001"), "archive_payment").select(
        "record_id", "payment_amount"
    )
    batch_keys = [
        row[:1]
        for row in rows_of(archive_df.dropna(subset="record_id"))[5 : 5 + batch_size]
    ]
    matched_df = rows_with_keys(
        archive_df,
        create_df(spark, "record_id string", batch_keys * 2),
        "record_id",
        filter_words,
    )
    plan = plan_of(matched_df)
    assert "BroadcastHashJoin" in get_operators_before_shuffle(plan, "payment_amount")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(record_id", plan)
    assert rows_of(matched_df) == [
        row for row in rows_of(archive_df) if row[:1] in batch_keys
    ]


def get_max_shuffle_rows(df) -> int:
    """Return the row count of the largest shuffle. The DataFrame must already have been collected."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return max_rows


@pytest.fixture
def upserted(spark, warehouse, configure):
    """Disable auto-broadcast and create a table of 100,000 IDs, then update every 100th row and delete ID 250."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.keyed_table("t", "id bigint, changed boolean", key="id")
    table.replace(spark.range(100_000).selectExpr("id", "false AS changed"))
    table.upsert(
        spark.range(0, 100_000, 100).selectExpr("id", "true AS changed"),
        remove=spark.range(250, 251),
    )
    return table


def test_key_lookup_on_upserted_table_shuffles_only_matching_rows(spark, upserted):
    matched_df = upserted.rows_of(spark.range(0, 100_000, 250))
    assert sorted(matched_df.collect()) == [
        (id_, id_ % 100 == 0) for id_ in range(0, 100_000, 250) if id_ != 250
    ]
    assert 0 < get_max_shuffle_rows(matched_df) <= 1_100


def test_read_with_large_change_log_shuffles_only_changed_rows(upserted, monkeypatch):
    monkeypatch.setattr("ledgerlight.storage.tables.SMALL_LOG_BYTES", 0)
    result_df = upserted.read()
    assert sorted(result_df.collect()) == [
        (id_, id_ % 100 == 0) for id_ in range(100_000) if id_ != 250
    ]
    assert 0 < get_max_shuffle_rows(result_df) <= 1_100


def test_bloom_filter_with_eight_keys_per_word_has_few_false_positives(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched_df = rows_with_keys(
        spark.range(100_000), spark.range(0, 100_000, 100), "id", filter_words=125
    )
    assert len(matched_df.collect()) == 1_000
    assert 1_000 <= get_max_shuffle_rows(matched_df) < 5_000


@pytest.mark.parametrize(
    "filter_words", [1 << 22, 1], ids=["roomy filter", "full filter"]
)
def test_anti_join_preserves_nulls_and_duplicates(spark, filter_words):
    rows = [(None,), *((id_,) for id_ in range(300))] * 2
    keys_df = create_df(
        spark, "id long", [(None,), *((id_,) for id_ in range(100, 500))] * 2
    )
    unmatched_df = rows_without_keys(
        create_df(spark, "id long", rows), keys_df, "id", filter_words
    )
    assert Counter(row.id for row in unmatched_df.collect()) == dict.fromkeys(
        [None, *range(100)], 2
    )
