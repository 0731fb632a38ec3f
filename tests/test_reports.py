import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerlight.model.dimensions import (
    accounts,
    aggregate_by_manufacturer,
    manufacturers,
    aggregate_by_recipient,
    recipients,
)
from ledgerlight.model.facts import payments
from ledgerlight.model.star import StarModel
from ledgerlight.reports import distribution, export, rankings
from ledgerlight.reports.standard import StandardReports
from ledgerlight.staging.records import stage
from tests.support import feed, create_df, rows_of


def create_amounts_df(spark, values):
    return create_df(
        spark, "payment_amount decimal(18,2)", [[Decimal(value)] for value in values]
    )


def read_csv_rows(report_dir) -> list[list[str]]:
    (path,) = Path(report_dir).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_reports_group_by_dimension_attributes(spark):
    rows = [("1", "Acme", "a", None), ("1", "Renamed", "a", "Heart")]
    rows += [("2", "Acme", "b", "Skin"), ("2", None, "b", None)]
    columns = (
        "manufacturer_id",
        "manufacturer_name",
        "profile",
        "covered_recipient_specialty_1",
    )
    rejected_row = {**dict.fromkeys(columns, "Rejected"), "amount": "-1"}
    staging_df = stage(
        feed(spark, rejected_row, *(dict(zip(columns, row)) for row in rows))
    )
    for payers_df in (
        aggregate_by_manufacturer(staging_df),
        accounts(manufacturers(staging_df), payments(staging_df)),
    ):
        assert rows_of(rankings.top_manufacturers(payers_df)) == [("Acme", 4, 4, 1)]
    for payees_df in (
        aggregate_by_recipient(staging_df),
        accounts(recipients(staging_df), payments(staging_df)),
    ):
        assert rows_of(rankings.top_specialties(payees_df)) == [("Skin", 2, 2)]


def test_product_in_two_slots_sums_amount_twice_but_counts_payment_once(spark):
    row = {
        "amount": "100",
        "product_name_1": "P",
        "product_name_4": "P",
        "product_type_2": "Drug",
    }
    staging_df = stage(feed(spark, row))
    for product_source_df in (staging_df, None):
        standard_reports = StandardReports.from_model(
            StarModel.from_staging(staging_df), product_source_df
        )
        assert rows_of(standard_reports.reports()["top_products"]) == [
            ("P", None, 1, 200)
        ]


def test_ties_are_sorted_by_name_with_nulls_last(spark):
    natures = [None, *"onmlkjihgfedcba"]
    tied_df = create_df(
        spark,
        "nature_of_payment string, payment_amount decimal(18,2)",
        [(n, Decimal(1)) for n in natures],
    )
    assert [row[0] for row in rankings.payment_by_nature(tied_df).collect()] == list(
        "abcdefghijklmno"
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, None, None)),
        ([119, 5000], (1, 5000, Decimal("97.68"))),
        ([2] * 100, (1, 2, 1)),
        ([2] * 101, (2, 4, Decimal("1.98"))),
        ([2] * 249 + [502], (3, 506, Decimal("50.60"))),
        ([0, 0], (1, 0, None)),
    ],
)
def test_top_one_percent_rounds_count_up_and_breaks_ties(spark, values, expected):
    assert rows_of(
        distribution.payment_concentration(create_amounts_df(spark, values))
    ) == [expected]


@pytest.mark.parametrize(
    ("values", "filled"),
    [
        ([0, 1, 1000], {1: 1, 49: 1}),
        ([5, 5], {1: 2}),
        ([1, "9.99", 10, 1000, 10**7], {1: 1, 7: 1, 8: 1, 22: 1, 49: 1}),
    ],
)
def test_histogram_edges(spark, values, filled):
    histogram_df = distribution.amount_histogram(create_amounts_df(spark, values))
    assert rows_of(histogram_df, "bin", "payment_count") == [
        (n, filled.get(n, 0)) for n in range(1, 50)
    ]


def test_histogram_is_empty_without_positive_amounts(spark):
    assert distribution.amount_histogram(create_amounts_df(spark, [0])).collect() == []


def test_chart_labels_that_collide_after_truncation_are_not_merged(spark):
    report_df = create_df(
        spark,
        "primary_specialty string, total_payment_amount long",
        [("abZ", 9), ("abY", 1), ("c", 1)],
    )
    assert rows_of(rankings.specialty_series(report_df, label_length=2)) == [
        (1, "c", 1),
        (2, "ab", 1),
        (3, "ab", 9),
    ]


def test_export_preserves_special_characters_and_overwrites_previous_output(
    spark, output_dir
):
    names = [
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "bare\rcr",
        "back\\",
        '""',
        "#hash",
        "Große 😀",
        "null",
        "\x01edge\x02",
    ]
    rows = [
        {"manufacturer_name": name, "amount": str(100 - i)}
        for i, name in enumerate(names)
    ]
    export.export_reports(
        StandardReports.from_staging(stage(feed(spark, *rows))), output_dir
    )
    exported_df = export.read_reports(spark, output_dir)
    assert rows_of(
        exported_df.filter("report = 'top_manufacturers'"), "position", "label"
    ) == list(enumerate(names, 1))
    assert rows_of(
        exported_df.filter("report = 'payment_by_nature'"), "label", "avg_amount"
    ) == [(None, 95.5)]
    assert [row[0] for row in read_csv_rows(f"{output_dir}/top_manufacturers")] == [
        "manufacturer_name",
        *names,
    ]
    assert [row[0] for row in read_csv_rows(f"{output_dir}/amount_histogram")] == [
        "bin",
        *map(str, range(1, 50)),
    ]

    export.export_reports(
        StandardReports.from_staging(stage(feed(spark, {"amount": "-1"}))), output_dir
    )
    assert export.missing_outputs(spark, output_dir) == []
    assert rows_of(
        export.read_reports(spark, output_dir), "report", "payment_count"
    ) == [("payment_concentration", 0)]
    assert read_csv_rows(f"{output_dir}/top_specialties") == [
        ["primary_specialty", "payment_count", "total_payment_amount"]
    ]


def test_export_partitions_by_state_and_removes_stale_partitions(spark, output_dir):
    for states in (["NY"], ["tx", "TX", "../é", None]):
        staging_df = stage(
            feed(spark, *({"recipient_state": state} for state in states))
        )
        export.export_state_reports(
            StandardReports.from_staging(staging_df), output_dir
        )
    exported_df = export.read_state_reports(spark, output_dir).filter(
        "report = 'payment_by_nature'"
    )
    assert rows_of(exported_df, "state", "payment_count") == [("../é", 1), ("TX", 2)]
    assert {row[0] for row in read_csv_rows(f"{output_dir}/states/state_code=TX")} == {
        "state",
        "TX",
    }


def read_statements(output_dir) -> dict[str, list[dict]]:
    lines = [
        line
        for path in Path(output_dir).rglob("part-*")
        for line in path.read_text().rstrip().splitlines()
    ]
    payments_by_recipient = {
        document["recipient_id"]: document["payments"]
        for document in map(json.loads, lines)
    }
    assert len(payments_by_recipient) == len(lines)
    return payments_by_recipient
