"""Edge-case tests for the analytics rules, using datasets small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerlight.analytics import (
    compliance,
    manufacturers,
    products,
    recipients,
    relationships,
    rollups,
)
from ledgerlight.functions.products import distinct_slot_values, product_list
from ledgerlight.model import dimensions
from ledgerlight.model.facts import payments
from ledgerlight.staging.records import stage
from tests.support import feed, rows_of


def date_from_offset(days: int) -> date:
    return date(2025, 1, 1) + timedelta(days)


def create_daily_payments(spark, amounts_by_day: list[tuple[int, int]]):
    rows = (
        {
            "profile": "p",
            "date_of_payment": f"{date_from_offset(day):%m/%d/%Y}",
            "amount": str(amount),
        }
        for day, amount in amounts_by_day
    )
    return payments(stage(feed(spark, *rows)))


def test_session_ends_after_gap_of_more_than_three_days(spark):
    sessions_df = relationships.sessionize_payments(
        create_daily_payments(spark, [(0, 1), (3, 2), (3, 4), (7, 8)])
    )
    assert rows_of(
        sessions_df, "start_date", "end_date", "nature_count", "total_amount"
    ) == [
        (date_from_offset(0), date_from_offset(3), 0, 7),
        (date_from_offset(7), date_from_offset(7), 0, 8),
    ]


def test_peak_period_spans_thirty_days_and_breaks_ties_by_earliest_date(spark):
    peaks_df = recipients.find_peak_periods(
        create_daily_payments(spark, [(0, 5), (29, 5), (59, 10)])
    )
    assert rows_of(peaks_df) == [("CR-p", date_from_offset(29), 10, 2, 1, 0.5)]


def test_remainder_cents_are_allocated_to_first_slots(spark):
    payment = {
        "amount": "1.01",
        "product_name_1": "A",
        "product_name_3": "B",
        "product_name_5": "A",
    }
    payments_df = payments(
        stage(feed(spark, payment, {"amount": "7"})), product_list().alias("products")
    )
    assert rows_of(
        products.allocate_product_spend(payments_df).drop("product_type")
    ) == [
        ("A", 1, Decimal("0.67"), Decimal("2.02")),
        ("B", 1, Decimal("0.34"), Decimal("1.01")),
        (None, 1, 7, 7),
    ]


def test_product_pairs_ignore_slot_order_and_duplicates(spark):
    baskets = ["ABA", "BA", "A", "C", ""]
    rows = [
        {f"product_name_{slot}": name for slot, name in enumerate(names, 1)}
        for names in baskets
    ]
    payments_df = payments(
        stage(feed(spark, *rows)), distinct_slot_values("product_name").alias("names")
    )
    assert rows_of(products.find_product_pairs(payments_df)) == [
        ("A", "B", 2, 2, pytest.approx(4 / 3))
    ]


def test_gini_with_unequal_amounts_single_recipient_and_zero_total(spark):
    rows = [
        ("m", "a", "0"),
        ("m", "b", "0"),
        ("m", "c", "9"),
        ("n", "a", "5"),
        ("o", "a", "0"),
        ("p", None, "5"),
    ]
    feed_df = feed(
        spark,
        *(dict(zip(["manufacturer_id", "profile", "amount"], row)) for row in rows),
    )
    assert rows_of(manufacturers.recipient_concentration(payments(stage(feed_df)))) == [
        ("m", 3, 9, 1.0, pytest.approx(2 / 3)),
        ("n", 1, 5, 1.0, 0.0),
        ("o", 1, 0, None, None),
    ]


def test_year_over_year_growth_is_null_when_previous_year_is_missing(spark):
    feed_df = feed(
        spark,
        *(
            {"program_year": year, "amount": year[-1]}
            for year in ("2022", "2023", "2025")
        ),
    )
    growth_df = manufacturers.compute_year_over_year(payments(stage(feed_df)))
    assert rows_of(growth_df, "program_year", "growth") == [
        (2022, None),
        (2023, 0.5),
        (2025, None),
    ]


def test_specialty_rollup_includes_empty_levels(spark):
    paths = ["a||b", "a", "|c"]
    staging_df = stage(
        feed(
            spark,
            *(
                {"profile": path, "covered_recipient_specialty_1": path}
                for path in paths
            ),
        )
    )
    rollup_df = rollups.roll_up_by_specialty(
        dimensions.aggregate_by_recipient(staging_df)
    )
    assert rows_of(rollup_df, "specialty_path", "depth", "share_of_parent") == [
        ("", 1, 1 / 3),
        ("a", 1, 2 / 3),
        ("a|", 2, 0.5),
        ("a||b", 3, 1.0),
        ("|c", 2, 1.0),
    ]


def test_attendee_with_two_payments_is_counted_once(spark):
    attendees = [
        ("a", "75001"),
        ("a", "75001"),
        ("b", "75001-0001"),
        ("c", "75001"),
        ("d", "10001"),
        (None, "75001"),
    ]
    rows = (
        {
            "profile": profile_id,
            "recipient_zip_code": zip_code,
            "date_of_payment": "1/1/2025",
        }
        for profile_id, zip_code in attendees
    )
    events_df = compliance.find_group_events(
        payments(stage(feed(spark, *rows)), "recipient_zip_code")
    )
    assert rows_of(events_df, "zip_code", "attendees", "cost_per_head") == [
        ("75001", 3, Decimal("1.33"))
    ]
