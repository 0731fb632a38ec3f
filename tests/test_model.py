from datetime import date

from ledgerlight.model import facts, history
from ledgerlight.model.dimensions import manufacturers, recipient_spend, recipients
from ledgerlight.model.queries import product_unpivot
from ledgerlight.model.star import rebuild_model
from ledgerlight.staging.load import refresh_staging
from ledgerlight.staging.records import stage
from tests.support import feed, rows_of


def test_manufacturer_key_falls_back_to_name(spark):
    rows = [{"manufacturer_name": "Acme é co"}, {}, {"manufacturer_id": "9"}]
    rows.append({"manufacturer_id": "9", "manufacturer_name": "N"})
    staging_df = stage(feed(spark, *rows))
    assert rows_of(
        manufacturers(staging_df), "manufacturer_id", "manufacturer_name"
    ) == [
        ("9", "9"),
        ("MISSING-ACME_é_CO", "Acme é co"),
        ("MISSING-MANUFACTURER", "MISSING-MANUFACTURER"),
    ]
    assert ("9", "N") in rows_of(
        manufacturers(staging_df, latest=True), "manufacturer_id", "manufacturer_name"
    )


def test_recipient_keys_and_names(spark):
    staging_df = stage(
        feed(
            spark,
            {
                "profile": "1",
                "covered_recipient_first_name": "Ann",
                "covered_recipient_last_name": "Example",
            },
            {
                "profile": "2",
                "covered_recipient_last_name": "Sample",
                "covered_recipient_type": "Physician",
            },
            {
                "profile": "3",
                "teaching_hospital_id": "7",
                "teaching_hospital_name": "General",
            },
            {
                "teaching_hospital_id": "07",
                "teaching_hospital_name": "General",
                "amount": "-1",
            },
            {"covered_recipient_first_name": "Nobody"},
        )
    )
    assert rows_of(
        recipients(staging_df), "recipient_id", "recipient_type", "recipient_name"
    ) == [
        ("CR-1", "Unknown", "Ann Example"),
        ("CR-2", "Physician", "Sample"),
        ("CR-3", "Unknown", None),
        ("TH-07", "Unknown", "General"),
    ]
    assert rows_of(facts.payments(staging_df), "recipient_id") == [
        ("CR-1",),
        ("CR-2",),
        ("CR-3",),
        (None,),
    ]


def test_recipient_spend_uses_attributes_from_first_row_even_if_rejected(spark):
    columns = ("profile", "recipient_state", "nature_of_payment", "amount")
    rows = [
        ("1", "TX", "Refund", "-1"),
        ("1", "NY", "Meal", "2"),
        ("2", None, "Fee", "3"),
        ("2", "CA", None, "4"),
    ]
    staging_df = stage(
        feed(
            spark,
            *(dict(zip(columns, row)) for row in [*rows, (None, "FL", "Meal", "5")]),
        )
    )
    assert rows_of(
        recipient_spend(staging_df, columns[2:3]),
        "recipient_id",
        *columns[1:3],
        "total_amount",
    ) == [
        ("CR-1", "TX", "Meal", 2),
        ("CR-2", None, "Fee", 3),
        ("CR-2", None, None, 4),
        (None, None, "Meal", 5),
    ]


def test_each_staged_record_is_either_accepted_or_rejected(spark):
    rows = [
        {"id": str(year), "program_year": year}
        for year in ("2012", "2013", "2030", "2031", None)
    ]
    rows += [
        {"id": "count", "number_of_payments": "-1"},
        {"id": "zero", "amount": "0", "number_of_payments": "-0.5"},
    ]
    rows += [{"id": "refund", "amount": "-0.01"}, {"id": "refund", "amount": "5"}]
    staging_df = stage(feed(spark, *rows))
    assert rows_of(facts.payments(staging_df), "record_id") == list(
        zip(["2013", "2030", "None", "zero"])
    )
    assert rows_of(
        facts.rejected_payments(staging_df),
        "record_id",
        "bad_amount",
        "bad_count",
        "bad_year",
    ) == [
        ("2012", False, False, True),
        ("2031", False, False, True),
        ("count", False, True, False),
        ("refund", True, False, False),
    ]


def test_payment_products_preserves_slot_numbers(spark):
    feed_df = feed(
        spark,
        {"covered_indicator_1": "Covered", "ndc_3": "01"},
        {"amount": "-1", "product_name_1": "Gone"},
    )
    products_df = facts.payment_products(stage(feed_df))
    assert rows_of(
        products_df, "record_id", "product_number", "product_name", "ndc"
    ) == [("1", 3, None, "01")]


def test_rebuild_model_overwrites_previous_build(spark, warehouse):
    for name in ("old", "new"):
        row = dict.fromkeys(
            ["id", "profile", "manufacturer_id", "product_name_1"], name
        )
        refresh_staging(warehouse, feed(spark, row))
        model = rebuild_model(warehouse)
    keys = [[row[0] for row in table.collect()] for table in vars(model).values()]
    assert keys == [["new"], ["CR-new"], ["new"], ["new"]]


def test_returning_to_a_location_starts_a_new_version(spark):
    locations = [
        (1, "Waco"),
        (2, "Reno"),
        (2, "waco"),
        (3, "Reno"),
        (4, None),
        (9, "WACO"),
    ]
    rows = [
        {
            "profile": "1",
            "recipient_state": "TX",
            "recipient_city": city,
            "date_of_payment": f"1/{day}/2025",
        }
        for day, city in locations
    ]
    versions_df = history.location_history(stage(feed(spark, *rows))).drop(
        "recipient_id", "recipient_state"
    )
    assert rows_of(versions_df) == [
        (1, "WACO", date(2025, 1, 1), date(2025, 1, 3), 2),
        (2, "RENO", date(2025, 1, 3), date(2025, 1, 9), 1),
        (3, "WACO", date(2025, 1, 9), None, 1),
    ]


def test_primary_specialty_comes_only_from_first_slot_of_first_row(spark):
    profile_specialties = [
        ("1", [None, "A", "A"]),
        ("1", ["A"]),
        ("2", ["B", "A"]),
        ("2", ["A"]),
        ("3", []),
    ]
    rows = [
        {"profile": profile, **dict(zip(history.SPECIALTY_COLUMNS, specialties))}
        for profile, specialties in profile_specialties
    ]
    assert rows_of(
        history.listed_specialties(
            stage(feed(spark, *rows), also=history.SPECIALTY_COLUMNS)
        )
    ) == [
        ("CR-1", "A", 1, 2, False),
        ("CR-2", "A", 1, 2, False),
        ("CR-2", "B", 1, 1, True),
    ]
