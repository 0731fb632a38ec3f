from datetime import UTC, datetime
from pathlib import Path

import pytest

from ledgerlight.incremental import raw_layer, restatement, revisions, upserts
from ledgerlight.model.star import rebuild_model
from ledgerlight.schema import AMOUNT, MANUFACTURER_SCHEMA
from ledgerlight.staging.load import refresh_staging
from ledgerlight.staging.records import stage
from tests.support import feed, create_df, make_revision, rows_of, simulate_crash_before


def test_late_arriving_revision_does_not_overwrite_newer_revision(spark, warehouse):
    refresh_staging(
        warehouse,
        feed(spark, {"id": "a", "payment_publication_date": "1/1/2099"}, {"id": "b"}),
    )
    first_batch = [
        make_revision(5, "a", "50", day=9),
        make_revision(6, "c", "60", day=None),
    ]
    first_batch.append(make_revision(7, "b", "70", change_type="other"))
    second_batch = [
        make_revision(8, "a", "80", day=2),
        make_revision(9, "a", "90", day=None),
    ]
    second_batch.append(make_revision(2, "c", "20", change_type=" add"))
    for batch in (first_batch, second_batch, first_batch):
        revisions.merge_revisions(warehouse, feed(spark, *batch))
    merged_df = warehouse.staging.read().select(
        "record_id", revisions.merge_action(), "revision_seq", AMOUNT
    )
    assert rows_of(merged_df) == [
        ("a", "updated", 5, 50),
        ("b", "kept", None, 1),
        ("c", "inserted", 2, 20),
    ]
    assert rows_of(rebuild_model(warehouse).payment, "payment_amount") == [
        (1,),
        (20,),
        (50,),
    ]


def test_stale_revision_does_not_restore_deleted_products(spark, warehouse):
    slots = {"product_name_1": "old", "product_name_2": "old"}
    revisions.reset_products(
        warehouse, stage(feed(spark, *({"id": id_, **slots} for id_ in "abcd")))
    )
    newer_batch = [
        make_revision(4, "a", "1"),
        make_revision(5, "b", "-1", **slots),
        make_revision(6, "c", "1", product_name_5="new"),
    ]
    for batch in (newer_batch, [make_revision(1, "a", "1", **slots)]):
        revisions.merge_products(warehouse, feed(spark, *batch))
    stored_rows = rows_of(
        revisions.current_products_table(warehouse).read(),
        "record_id",
        "product_number",
        "revised",
    )
    assert stored_rows == [("c", 5, True), ("d", 1, False), ("d", 2, False)]


def test_totals_are_restated_when_record_is_reclassified_rejected_and_restored(spark):
    staging_df = stage(
        feed(spark, {"id": "a", "amount": "10", "nature_of_payment": "Meal"})
    )
    revisions_df = feed(
        spark,
        make_revision(1, "a", "7", delivery_id=1, change_type="UNCHANGED"),
        make_revision(5, "a", "20", delivery_id=2),
        make_revision(2, "a", "99", delivery_id=3),
        make_revision(6, "a", "-1", delivery_id=4),
        make_revision(7, "a", "30", delivery_id=8, nature_of_payment="Meal"),
    )
    assert rows_of(restatement.compute_restated_totals(staging_df, revisions_df)) == [
        (1, "Meal", 1, 10, 0),
        (2, None, 1, 20, 20),
        (3, None, 1, 20, 0),
        (8, "Meal", 1, 30, 30),
    ]


def test_dimension_upsert_uses_null_safe_comparison(spark, warehouse):
    table = upserts.current_dimension_table(warehouse, "manufacturer")
    target_rows = [
        ("kept", "K", None, None),
        ("same", "S", None, None),
        ("moved", "M", "TX", None),
    ] * 2
    source_rows = [
        ("same", "S", None, None),
        ("moved", "M", None, None),
        ("new", None, None, None),
    ]
    upserts.reset_dimension(
        table, create_df(spark, MANUFACTURER_SCHEMA.toDDL(), target_rows)
    )
    upserts.upsert_dimension(
        table, create_df(spark, MANUFACTURER_SCHEMA.toDDL(), source_rows)
    )
    assert rows_of(table.read(), "manufacturer_id", "manufacturer_state", "action") == [
        ("kept", None, "kept"),
        ("moved", None, "updated"),
        ("new", None, "inserted"),
        ("same", None, "unchanged"),
    ]


def test_raw_layer_recovers_from_crash_without_rewriting_loaded_files(spark, warehouse):
    revision = make_revision(
        1, " a", "5", delivery_id=2, recipient_state=" tx", program_year="2025.0"
    )
    revisions_df = feed(
        spark,
        revision,
        revision,
        make_revision(2, None, "5", delivery_id=1, recipient_state="../x"),
    )
    with simulate_crash_before("append", "raw_layer_audit"), pytest.raises(
        InterruptedError
    ):
        raw_layer.ingest_deliveries(warehouse, revisions_df.filter("delivery_id = 2"))
    raw_table = raw_layer.raw_layer(warehouse)
    initial_files = set(raw_table.read().inputFiles())
    for _ in range(2):
        raw_layer.ingest_deliveries(warehouse, revisions_df)

    assert rows_of(raw_table.read(), "record_id", "recipient_state") == [
        (" a", " tx"),
        (None, "../x"),
    ]
    assert initial_files < set(raw_table.read().inputFiles())
    assert Path(raw_table.path, "year=2025", "state=TX").is_dir()
    audit_df = raw_layer.read_audit_trail(warehouse)
    assert rows_of(audit_df.drop("first_received", "last_received")) == [
        (1, 1, 1, 0, 1, 1, 1),
        (2, 2, 1, 1, 0, 1, 2),
    ]
    assert audit_df.first()["first_received"].astimezone(UTC) == datetime(
        2026, 7, 1, tzinfo=UTC
    )
