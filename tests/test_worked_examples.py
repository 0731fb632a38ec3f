"""Test queries on small datasets against hand-calculated results, covering ties, null groups and zero totals."""

from datetime import date

import pytest

from ledgerlight.catalog import discover_queries
from ledgerlight.schema import AMOUNT
from tests.support import feed, make_revision, rows_of


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that writes the given feeds to a data directory, runs a named query and collects its rows."""

    def run_query(
        query_name: str,
        *current: dict,
        prior=({"id": None},),
        revisions=(make_revision(1, None, None),),
    ):
        for table, rows in {
            "payment_feed": current,
            "prior_feed": prior,
            "payment_revisions": revisions,
        }.items():
            feed(spark, *rows).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
        return rows_of(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


def paid(
    manufacturer_id: str | None, profile: str | None, amount: float, **overrides
) -> dict:
    return {
        "manufacturer_id": manufacturer_id,
        "profile": profile,
        "amount": str(amount),
        **overrides,
    }


def test_dimension_conflicts_count_nulls_and_case_variants_as_distinct(answer):
    rows = [
        paid("m", "1", 1, recipient_city=city)
        for city in (None, "Waco", "WACO", " Waco")
    ]
    assert answer(
        "dimension_conflicts",
        *rows,
        paid("m", None, 1, manufacturer_name="New", recipient_city="X"),
    ) == [
        ("manufacturer", "m", "manufacturer_name", None, 2, 1),
        ("recipient", "CR-1", "recipient_city", None, 3, 3),
    ]


def test_spend_cube_distinguishes_null_values_from_subtotals(answer):
    quarter_start = date(2025, 4, 1)
    rows = [
        paid("m", "1", 5, recipient_state=state, date_of_payment="6/30/2025")
        for state in ("TX", "NY")
    ]
    result = answer("spend_cube", *rows, paid("m", None, 3, recipient_state="TX"))
    texas_metrics = (2, 1, 10)
    null_recipient_metrics = (1, 0, 3)
    assert [row for row in result if row[0] in (0, 3, 6, 7)] == [
        (0, "TX", None, quarter_start, *texas_metrics),
        (0, None, None, None, *null_recipient_metrics),
        (3, "TX", None, None, *texas_metrics),
        (3, None, None, None, *null_recipient_metrics),
        (6, None, None, quarter_start, *texas_metrics),
        (6, None, None, None, *null_recipient_metrics),
        (7, None, None, None, 3, 1, 13),
    ]
    assert len(result) == 14


def test_monthly_trend_fills_missing_months(answer):
    amounts_by_date = {
        "1/31/2025": 4,
        "3/1/2025": 1,
        "3/9/2025": 2,
        "12/31/2024": 50,
        None: 60,
    }
    rows = [
        paid("m", None, amount, date_of_payment=payment_date)
        for payment_date, amount in amounts_by_date.items()
    ]
    result = answer("manufacturer_monthly_trend", *rows, paid("undated", None, 1))
    assert [row[:2] for row in result] == [
        ("m", date(2025, month, 1)) for month in range(1, 13)
    ]
    first_months = [(1, 4, 4, None), (0, 0, 4, -4), (2, 3, 7, 3), (0, 0, 7, -3)]
    assert [row[2:] for row in result] == first_months + [(0, 0, 7, 0)] * 8


def test_slice_bias_assigns_same_rank_to_ties(answer):
    payments = [("a", "tx", 1), ("a", "CA", 3), ("b", "NY", 4), ("c", " TX", 2)]
    rows = [
        paid(manufacturer_id, None, amount, recipient_state=state)
        for manufacturer_id, state, amount in payments
    ]
    assert answer("slice_bias", *rows) == [
        ("a", 4, 1, 0.4, 0.2, 1, 2),
        ("b", 4, 4, 0.4, 0.8, 1, 1),
        ("c", 2, 0, 0.2, 0.0, 3, 3),
    ]


def test_recipient_profile_breaks_ties_by_id_and_returns_null_share_for_zero_total(
    answer,
):
    rows = [
        paid("z", "1", 5, date_of_payment="2/2/2025"),
        paid("a", "1", 5),
        paid("a", "2", 10),
        paid("a", "3", 0),
    ]
    payment_date = date(2025, 2, 2)
    assert answer(
        "recipient_profile", *rows, paid("q", "1", -9, date_of_payment="1/1/2025")
    ) == [
        ("CR-1", None, None, 2, 2, 10, payment_date, payment_date, "a", 0.5, 1),
        ("CR-2", None, None, 1, 1, 10, None, None, "a", 1.0, 1),
        ("CR-3", None, None, 1, 1, 0, None, None, "a", None, 3),
    ]


def test_outliers_strictly_exceed_upper_iqr_threshold(answer):
    totals = [1, 2, 2, 3, 3, 4, 10, 10.01]
    rows = [
        paid("m", str(i), total, covered_recipient_specialty_1="Eye")
        for i, total in enumerate(totals)
    ]
    assert answer("specialty_peer_outliers", *rows, paid("m", "none", 999)) == [
        ("CR-7", "Eye", 10.01, 8, 2, 3, 4)
    ]


def test_market_share_counts_each_payment_once_per_category(answer):
    rows = [
        paid(
            "b",
            None,
            6,
            product_category_1="Eye",
            product_category_5="Eye",
            product_category_3="Skin",
        )
    ]
    rows += [
        paid("a", None, 6, product_category_2="Eye"),
        paid("a", None, 0, product_category_1="Free"),
    ]
    assert answer("category_market_share", *rows) == [
        ("Eye", 12, 2, "a", 0.5, 0.5),
        ("Skin", 6, 1, "b", 1, 1),
    ]


def test_retention_includes_relationships_resumed_after_inactive_year(answer):
    prior = [
        paid("m", "1", 0, program_year="2023"),
        paid("m", "2", 4, program_year="2023"),
    ]
    current = [
        paid("m", profile, 3, program_year="2025") for profile in ("1", "1", "3", None)
    ]
    assert answer(
        "relationship_retention", *current, paid("m", "2", 9), prior=prior
    ) == [
        (2023, 2023, 2, 4, 1),
        (2023, 2025, 1, 6, 0.5),
        (2025, 2025, 1, 3, 1),
    ]


def test_double_reported_payments_require_distinct_ids_and_positive_amount(answer):
    ids_by_amount = {2.5: ("9", "10", "11"), 0: ("a", "b"), 7: ("c", "c")}
    rows = [
        paid("m", "1", amount, id=id_, date_of_payment="5/1/2025")
        for amount, ids in ids_by_amount.items()
        for id_ in ids
    ]
    assert answer("double_reported_payments", *rows) == [
        ("10", "m", "CR-1", date(2025, 5, 1), 2.5, None, 3, 5)
    ]


def test_publication_diff_ignores_formatting_and_intermediate_versions(answer):
    rows = [
        {
            "id": "a",
            "amount": "5",
            "recipient_city": "Waco",
            "date_of_payment": "1/2/2025",
        },
        {"id": "b"},
    ]
    revisions = [
        make_revision(2, "a", "99", day=1),
        make_revision(1, "a", "5.0", day=2, date_of_payment="01/02/2025"),
    ]
    revisions += [make_revision(3, "b", "1250e-2"), make_revision(4, "new", "1")]
    assert answer("publication_diff", *rows, revisions=revisions) == [
        ("a", "recipient_city", "Waco", None),
        ("b", AMOUNT, "1.00", "12.50"),
    ]


def test_multi_year_load_does_not_deduplicate_ids_across_feeds(answer):
    prior = [
        paid("m", "1", 2, id="a", program_year="2023"),
        paid("m", "1", 3, id="b", program_year="2012"),
    ]
    current = paid(
        "m",
        None,
        4,
        id="a",
        covered_recipient_npi="007",
        pdi_4="x",
        covered_indicator_1="Covered",
    )
    assert answer("multi_year_load", current, prior=prior) == [
        ("current", "a", None, "m", None, 4, None, None, "007", 1),
        ("prior", "a", 2023, "m", "CR-1", 2, None, None, None, 0),
    ]


def test_single_ownership_disclosure_classifies_recipient_as_owner(answer):
    ownership_flag = {"physician_ownership_indicator": "YES"}
    rows = [
        paid("a", "1", 10, **ownership_flag),
        paid("a", "1", 2),
        paid("a", "2", 1),
        paid("a", "3", 5),
        paid("c", "1", 1),
    ]
    assert answer(
        "owner_payments", *rows, paid("b", "1", 7, **ownership_flag), paid("b", "2", 0)
    ) == [
        ("a", 1, 12, 2, 6, 4),
        ("b", 1, 7, 1, 0, None),
    ]


def test_third_party_payees_are_aggregated_by_normalized_name(answer):
    rows = [
        paid("a", "1", 4, name_of_third_party_entity=" Fund", charity_indicator="yes"),
        paid("a", "1", 9),
    ]
    rows += [
        paid("b", None, 1, name_of_third_party_entity="Fund"),
        paid("a", "1", 0, name_of_third_party_entity="Lab"),
    ]
    assert answer("third_party_payees", *rows) == [
        ("Fund", 2, 1, 2, 5, 4),
        ("Lab", 1, 1, 1, 0, 0),
    ]


def test_filing_scorecard_counts_record_under_each_failed_check(answer):
    year_mismatch_row = paid(
        "m", "1", 1, date_of_payment="12/31/2024", program_year="2025"
    )
    rows = [
        paid("m", "1", -1),
        year_mismatch_row,
        paid("m", "1", 1, id="twice"),
        paid("m", "1", 1),
    ]
    revisions = [make_revision(1, "twice", "2"), make_revision(2, "twice", "3")]
    assert answer("manufacturer_filing_scorecard", *rows, revisions=revisions) == [
        ("m", 4, 1, 1, 1, 1, 0.25)
    ]


def test_feed_drift_detects_renames_and_ignores_product_slot_changes(answer):
    prior = [
        {"manufacturer_name": "Old", "product_name_1": name, "product_type_1": "Drug"}
        for name in ("A", "B")
    ]
    current = [
        {"manufacturer_name": "New", "product_name_5": name, "product_type_5": "Drug"}
        for name in ("A", "C")
    ]
    result = answer("feed_drift", *current, prior=prior)
    assert [row for row in result if row[3]] == [
        ("manufacturer_name", 1, 1, 1.0, "New", 1.0),
        ("product_name", 1, 1, 0.5, "B", -0.5),
    ]
    assert len(result) == 12
