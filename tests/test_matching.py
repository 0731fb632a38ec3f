"""Test record linkage on synthetic rows. All names and provider numbers are fictitious."""

from ledgerlight.matching import clusters, repair
from ledgerlight.model.dimensions import (
    manufacturers,
    aggregate_by_recipient,
    recipients,
)
from ledgerlight.model.facts import payment_products
from ledgerlight.staging.records import stage
from tests.support import feed, rows_of

SAMPLE_RECIPIENT = {
    "covered_recipient_first_name": "Ann",
    "covered_recipient_last_name": "Example",
    "recipient_zip_code": "75001",
}


def test_manufacturer_match_prefers_smallest_edit_distance_then_lowest_id(spark):
    candidates = [("3", "Acme Labs"), ("2", "ACME-LABS"), ("1", "Acme Lab")]
    unkeyed = [(None, name) for name in ("acme labss", "Apex Pharma", "é&", None)]
    feed_df = feed(
        spark,
        *(
            {"manufacturer_id": id_, "manufacturer_name": name}
            for id_, name in candidates + unkeyed
        ),
    )
    assert rows_of(
        repair.match_fallback_manufacturers(manufacturers(stage(feed_df)))
    ) == [
        ("MISSING-ACME_LABSS", "2", "ACME-LABS", 1),
        ("MISSING-APEX_PHARMA", None, None, None),
        ("MISSING-é&", None, None, None),
    ]


def test_recipient_match_uses_first_rule_with_candidates(spark):
    shared_npi = {"covered_recipient_npi": "0000000001"}
    unkeyed = [
        {"id": "ambiguous", **SAMPLE_RECIPIENT, **shared_npi},
        {"id": "by name", **SAMPLE_RECIPIENT, "recipient_zip_code": "75001-0001"},
    ]
    feed_df = feed(
        spark,
        {"profile": "1", **SAMPLE_RECIPIENT, **shared_npi},
        {"profile": "2", **shared_npi},
        *unkeyed,
        {"id": "no clue"},
    )
    staging_df = stage(feed_df)
    assert rows_of(
        repair.match_unkeyed_records(staging_df, recipients(staging_df))
    ) == [
        ("ambiguous", "npi", 2, None),
        ("by name", "name_zip", 1, "CR-1"),
        ("no clue", None, 0, None),
    ]


def test_clusters_link_transitively_without_matching_across_identifier_types(spark):
    shared_npi = {"covered_recipient_npi": "0000000001"}
    rows = [
        {"profile": "3", **SAMPLE_RECIPIENT},
        {"profile": "2", **SAMPLE_RECIPIENT, **shared_npi},
        {"profile": "1", **shared_npi, "amount": "-1"},
    ]
    staging_df = stage(
        feed(
            spark,
            *rows,
            {"profile": "4", "teaching_hospital_ccn": "0000000001", "amount": "-1"},
        )
    )
    assert rows_of(clusters.recipient_clusters(aggregate_by_recipient(staging_df))) == [
        *((f"CR-{n}", "CR-1", 3, 2) for n in (1, 2, 3)),
        ("CR-4", "CR-4", 1, 0),
    ]


def test_missing_manufacturer_placeholder_does_not_link_families(spark):
    rows = [
        ("1", "Parent, Inc.", None),
        ("2", "Child", "PARENT INC"),
        ("3", "Other", "--"),
        (None, None, "Other"),
    ]
    columns = ["manufacturer_id", "manufacturer_name", clusters.SUBMITTER_COLUMN]
    staging_df = stage(
        feed(spark, *(dict(zip(columns, row)) for row in rows)),
        also=[clusters.SUBMITTER_COLUMN],
    )
    families = rows_of(clusters.manufacturer_families(staging_df))
    assert [row[1] for row in families] == ["1", "1", "3", "MISSING-MANUFACTURER"]


def test_suggests_most_frequent_name_for_product_code(spark):
    rows = [
        {"ndc_1": "01", "product_name_1": name}
        for name in ("Tablet", "Tablet", "Tablte", None)
    ]
    staging_df = stage(feed(spark, *rows, {"pdi_1": "01"}))
    suggestions_df = repair.suggest_product_names(payment_products(staging_df))
    assert rows_of(suggestions_df, "record_id", "suggested_name", "support") == [
        (id_, "Tablet", 2 / 3) for id_ in "34"
    ]
