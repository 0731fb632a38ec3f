import json
import logging
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlight.schema import AMOUNT
from ledgerlight.staging import load
from ledgerlight.staging.profiling import (
    profile_columns,
    profile_duplicates,
    profile_unparsed_formats,
)
from ledgerlight.staging.queries import csv_load_resume, flagged_payload
from ledgerlight.staging.records import PARSED_COLUMNS, stage
from ledgerlight.staging.slicing import StateSlice, slice_positions, take_slice
from tests.support import (
    get_data_dir,
    feed,
    create_df,
    read_landed_records,
    get_reference_sql_result,
    rows_of,
    simulate_crash_before,
)

VALID_FIELDS = {"manufacturer_id": "m", "profile": "p"}


def test_stage_renames_cleans_and_casts_columns(spark):
    row = {
        "id": " 007 ",
        "amount": "119.00",
        "number_of_payments": "1",
        "program_year": "2025",
        **VALID_FIELDS,
    }
    row |= {
        "date_of_payment": "05/01/2025",
        "payment_publication_date": "6/30/2026",
        "product_name_3": "\tStent ",
    }
    staging_df = stage(feed(spark, row))
    assert rows_of(staging_df, *PARSED_COLUMNS) == [
        (Decimal(119), 1, 2025, date(2025, 5, 1), date(2026, 6, 30))
    ]
    assert rows_of(
        staging_df, "record_id", "product_name_3", "ndc_1", "dq_flags", "raw_payload"
    ) == [("007", "Stent", None, None, None)]


@pytest.mark.parametrize("parse_first", [False, True])
def test_deduplication_keeps_first_usable_row_regardless_of_partitioning(
    spark, parse_first
):
    feed_df = feed(
        spark,
        {"id": "a", "amount": "n/a"},
        {"id": "a ", "amount": "10"},
        {"id": "a", "amount": "20", "recipient_city": "Later", "change_type": "CHANGE"},
        {"id": " ", "amount": "5"},
        {"id": "b", "amount": ""},
        {"id": "A", "amount": "-1"},
    )
    staging_df = stage(feed_df.repartition(4), parse_first=parse_first)
    actual = rows_of(staging_df, "record_id", "feed_seq", AMOUNT, "recipient_city")
    assert actual == [("A", 6, -1, None), ("a", 2, 10, None)]


def test_dq_flags_follow_rule_order_and_raw_payload_is_preserved(spark):
    row = {"amount": " -5", "date_of_payment": "soon"}
    row |= {"related_product_indicator": " YES", "covered_indicator_1": "Covered"}
    feed_df = feed(
        spark, {**row, "Odd.column": 'say "é"\n', "ndc_2": "\u3000", "pdi_5": None}
    )
    (staged_row,) = stage(feed_df).collect()
    assert staged_row["dq_flags"].split(",") == [
        "missing_manufacturer_id",
        "unbuildable_recipient",
        "unparsed_payment_date",
        "negative_amount",
        "product_indicator_without_product",
    ]
    source_row = feed_df.drop("feed_seq").first().asDict()
    assert json.loads(staged_row["raw_payload"]) == {
        name: value or "" for name, value in source_row.items()
    }


def test_tolerated_missing_or_invalid_values_are_not_flagged(spark):
    rows = [{"date_of_payment": " "}, {"payment_publication_date": "x"}]
    rows.append({"related_product_indicator": "Yes", "pdi_5": "1"})
    assert (
        rows_of(stage(feed(spark, *(VALID_FIELDS | row for row in rows))), "dq_flags")
        == [(None,)] * 3
    )


def test_raw_payloads_match_source_rows(spark):
    data_dir = get_data_dir("sf0.01")
    source_rows_by_seq = {
        row.pop("feed_seq"): row
        for row in pq.read_table(f"{data_dir}/payment_feed.parquet").to_pylist()
    }
    expected = {
        record_id: {
            name: value or "" for name, value in source_rows_by_seq[feed_seq].items()
        }
        for record_id, feed_seq in get_reference_sql_result(
            data_dir, "row_flags", "record_id, feed_seq"
        ).to_numpy()
    }
    rows = flagged_payload(spark, data_dir).collect()
    assert {
        row["record_id"]: json.loads(row["raw_payload"]) for row in rows
    } == expected
    extracted_fields = (
        "record_id",
        AMOUNT,
        "date_of_payment",
        "contextual_information",
    )
    assert all(
        row[3:]
        == (91, *(expected[row["record_id"]][name] for name in extracted_fields))
        for row in rows
    )


@pytest.mark.parametrize(
    ("state_slice", "kept"),
    [
        (StateSlice(("TX",), 10), [1, 3, 7]),
        (StateSlice(("TX", "tx", "NY"), 5), [1, 2, 3]),
        (StateSlice(("TX", "NY"), 1), [1, 2]),
        (StateSlice(("ca", "NY")), [2, 4]),
        (StateSlice(None, 6), [1, 2, 3, 4, 5, 6]),
    ],
)
def test_slice_applies_state_filter_and_quota(spark, state_slice, kept):
    states = ["TX", "NY", "tx", "CA", " TX", None, "TX"]
    feed_df = feed(
        spark, *({"recipient_state": state, "amount": None} for state in states)
    ).repartition(3)
    assert rows_of(take_slice(feed_df, state_slice), "feed_seq") == list(zip(kept))
    if state_slice.states:
        assert rows_of(
            slice_positions(feed_df, {"only": state_slice}), "feed_seq"
        ) == list(zip(kept))


@pytest.mark.parametrize(
    "arrival",
    [
        {"feed_seq": "id"},
        {"feed_seq": "id + 9223372036854700000"},
        {"file_id": "id DIV 7", "feed_seq": "id % 7"},
    ],
    ids=["one file", "numbers beyond floating point", "many files"],
)
def test_small_state_quota_is_exact_on_large_feed(spark, arrival):
    state_col = F.expr(
        "CASE WHEN id >= 29900 THEN 'RI' WHEN id % 5 = 0 AND id >= 9000 THEN 'NY' ELSE 'TX' END"
    )
    feed_df = spark.range(30_000).withColumns(
        {"recipient_state": state_col, **{n: F.expr(e) for n, e in arrival.items()}}
    )
    state_slice = StateSlice(("TX", "NY", "RI"), 150)
    expected = list(zip([*range(50), *range(9000, 9250, 5), *range(29_900, 29_950)]))
    assert rows_of(take_slice(feed_df.repartition(3), state_slice), "id") == expected
    assert rows_of(slice_positions(feed_df, {"only": state_slice}), "id") == expected


@pytest.mark.parametrize("states", [(), "TX"])
def test_slice_rejects_empty_states_or_bare_string(states):
    with pytest.raises(ValueError, match="states"):
        StateSlice(states)


def test_refresh_overwrites_staging_and_logs_row_counts(spark, warehouse, caplog):
    load.refresh_staging(warehouse, feed(spark, {"id": "old"}))
    with caplog.at_level(logging.INFO, "ledgerlight"):
        load.refresh_staging(
            warehouse, feed(spark, {"id": "new"}, {"id": "new"}, {"id": None})
        )
    assert rows_of(warehouse.staging.read(), "record_id") == [("new",)]
    assert re.search("Staged 2 rows.* skipped 1 ", caplog.text)


def test_feed_without_amount_column_stages_no_rows(spark, warehouse, caplog):
    with caplog.at_level(logging.INFO, "ledgerlight"):
        load.refresh_staging(warehouse, feed(spark, {}, {}).drop(AMOUNT))
    assert warehouse.staging.read().count() == 0
    assert re.search("Staged 0 rows.* skipped 2 ", caplog.text)


def test_append_inserts_new_ids_and_preserves_existing_rows(spark, warehouse):
    load.refresh_staging(warehouse, feed(spark, {"id": "a"}))
    original_rows = warehouse.staging.read().collect()
    for _ in range(2):
        load.append_staging(
            warehouse,
            feed(
                spark,
                {"id": "a", "amount": "9"},
                {"id": "b"},
                {"id": "b", "amount": "9"},
            ),
        )
    assert rows_of(warehouse.staging.read(), "record_id", "load_number", AMOUNT) == [
        ("a", 1, 1),
        ("b", 2, 1),
    ]
    assert warehouse.staging.read().filter("record_id = 'a'").collect() == original_rows


def test_file_load_recovers_from_crash_before_file_is_marked_loaded(
    spark, warehouse, monkeypatch
):
    contents = [
        f"record_id,{AMOUNT}\na,1\nb,x\na,2",
        "",
        f"{AMOUNT},record_id\n3,b\n4,a",
    ]
    rows = [
        (file_id, "f.csv", content.encode())
        for file_id, content in enumerate(contents, 1)
    ]
    files_df = create_df(spark, "file_id long, file_name string, content binary", rows)
    with simulate_crash_before("append", "loaded_files"), pytest.raises(
        InterruptedError
    ):
        load.load_files(warehouse, files_df.filter("file_id = 1"))
    assert warehouse.staging.read().count() == 1
    load.load_files(warehouse, files_df)
    assert rows_of(load.file_load_report(warehouse)) == [
        (1, 3, 1, 1, 1),
        (2, 0, 0, 0, 0),
        (3, 2, 0, 1, 1),
    ]


def test_resumed_load_matches_sequential_load(spark):
    number_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
    seen_ids, expected = set(), []
    for file_id, (header, *records) in read_landed_records(
        get_data_dir("sf0.1")
    ).items():
        rows = [dict(zip(header, map(str.strip, record))) for record in records]
        ids = [
            row["record_id"]
            for row in rows
            if row.get("record_id") and number_pattern.fullmatch(row.get(AMOUNT, ""))
        ]
        inserted_count = len(set(ids) - seen_ids)
        seen_ids.update(ids)
        expected.append(
            (
                file_id,
                len(records),
                len(records) - len(ids),
                inserted_count,
                len(ids) - inserted_count,
            )
        )
    assert rows_of(csv_load_resume(spark, get_data_dir("sf0.1"))) == expected


def test_profile_columns_handles_blanks_whitespace_and_ties(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("y", None), (" y", " "), ("x😀\n", ""), ("x😀", None), (None, None)],
    )
    assert rows_of(profile_columns(df)) == [
        ("a", 1, 2, 2, 2, "x😀", 2),
        ("b", 5, 0, 0, None, None, 0),
    ]


def test_profile_unparsed_formats_groups_by_pattern_and_ignores_blanks(spark):
    rows = [
        {"amount": amount}
        for amount in ("$7.50", " $7.50", "$10.00", "n/a", " ", None, "3")
    ]
    assert rows_of(
        profile_unparsed_formats(feed(spark, *rows, {"date_of_payment": "2025-05-01"}))
    ) == [
        ("date_of_payment", "9-9-9", 1, 1, "2025-05-01"),
        (AMOUNT, "$9.9", 3, 2, "$7.50"),
        (AMOUNT, "A/A", 1, 1, "n/a"),
    ]


def test_profile_duplicates_compares_parsed_values(spark):
    equivalent_rows = [{"id": "a", "amount": "5"}, {"id": " a", "amount": "5.00"}]
    differing_rows = [
        {"id": "b", "amount": "1", "recipient_city": "X"},
        {"id": "b", "amount": "3"},
        {"id": "c"},
    ]
    assert rows_of(
        profile_duplicates(feed(spark, *equivalent_rows, *differing_rows))
    ) == [
        ("a", 2, 1, 1, "", 0),
        ("b", 2, 2, 3, f"recipient_city,{AMOUNT}", 2),
    ]
