from datetime import UTC, date, datetime
from functools import partial

import pytest

from ledgerlight.model.facts import payments
from ledgerlight.schema import AMOUNT
from ledgerlight.staging.records import stage
from ledgerlight.streaming import ingest, monitoring, totals, versions
from ledgerlight.streaming.inbox import read_inbox
from tests.support import feed, make_revision, rows_of, simulate_crash_before


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes each batch of rows as an inbox file and restarts the job after each write."""

    def write_batches_and_run(job, *batches):
        schema = feed(spark, *(row for rows in batches for row in rows)).schema
        for rows in batches:
            feed(spark, *rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
            job(read_inbox(spark, str(tmp_path / "inbox"), schema, files_per_batch=1))

    return write_batches_and_run


def test_ingest_keeps_earliest_valid_record_when_rows_arrive_out_of_order(
    spark, warehouse, deliver
):
    late_rows = [
        {"feed_seq": 1, "id": "a"},
        {"feed_seq": 2, "id": "b", "amount": "?"},
        {"feed_seq": 9, "id": "b"},
    ]
    deliver(
        partial(ingest.ingest_feed, warehouse),
        [{"feed_seq": 5, "id": "a"}, {"feed_seq": 6, "id": "b"}],
        late_rows,
    )
    staged_rows = rows_of(
        warehouse.staging.read(), "record_id", "feed_seq", "loaded_at"
    )
    assert [row[:2] for row in staged_rows] == [("a", 1), ("b", 6)]
    ingest.stage_batch(warehouse, feed(spark, *late_rows))
    assert (
        rows_of(warehouse.staging.read(), "record_id", "feed_seq", "loaded_at")
        == staged_rows
    )


def test_versions_are_counted_once_across_restarts(warehouse, deliver):
    latest = make_revision(2, "a", "20", day=9)
    job = partial(versions.track_latest_versions, warehouse)
    deliver(
        job,
        [latest],
        [latest, make_revision(3, "a", "30", day=None), make_revision(4, "b", "n/a")],
    )
    assert rows_of(
        versions.get_latest_versions_table(warehouse).read(),
        "record_id",
        AMOUNT,
        "versions",
    ) == [("a", 20, 2)]


def test_totals_apply_batch_exactly_once_across_crashes_and_retries(spark, warehouse):
    totals.reset_totals(
        warehouse,
        stage(feed(spark, *({"id": id_, "manufacturer_id": id_} for id_ in "abc"))),
    )
    batch_df = feed(
        spark,
        make_revision(1, "a", "10", manufacturer_id="c"),
        make_revision(2, "b", "-1", manufacturer_id="b"),
    )
    for write_method, table in (
        ("replace", "manufacturer_total_1"),
        ("upsert", "total_contribution"),
    ):
        with simulate_crash_before(write_method, table), pytest.raises(
            InterruptedError
        ):
            totals.apply_batch(warehouse, batch_df)
        assert rows_of(totals.manufacturer_totals(warehouse)) == [
            (id_, 1, 1, 0) for id_ in "abc"
        ]
    for _ in range(2):
        totals.apply_batch(warehouse, batch_df)
        assert rows_of(totals.manufacturer_totals(warehouse)) == [("c", 2, 11, 1)]
    totals.apply_batch(
        warehouse,
        feed(
            spark,
            make_revision(3, "b", "4", manufacturer_id="b"),
            make_revision(0, "a", "99"),
        ),
    )
    assert rows_of(totals.manufacturer_totals(warehouse)) == [
        ("b", 1, 4, 1),
        ("c", 2, 11, 1),
    ]


@pytest.mark.parametrize("max_delay", [None, "400 days"])
def test_daily_metrics_use_utc_dates_and_include_late_rows(
    warehouse, deliver, configure, max_delay
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    recent_row = make_revision(
        1, "a", "5", received_at=datetime(2026, 12, 1, 0, 30, tzinfo=UTC)
    )
    late_row = make_revision(
        2, "b", None, received_at=datetime(2026, 1, 1, 23, 59, tzinfo=UTC)
    )
    deliver(
        partial(monitoring.track_daily_quality, warehouse, max_delay=max_delay),
        [recent_row],
        [late_row, recent_row],
    )
    metrics = rows_of(monitoring.daily_quality(warehouse).read())
    assert metrics == [(date(2026, 1, 1), 1, 1, 0, 0), (date(2026, 12, 1), 1, 0, 1, 5)]


def test_alerts_are_deduplicated(spark, warehouse, deliver):
    warehouse.payment.replace(
        payments(stage(feed(spark, {"id": "a"}, {"id": "b", "dispute_status": "Yes"})))
    )
    disputed_revision = make_revision(1, "a", "1.00", dispute_status="YES")
    other_revisions = [
        make_revision(2, "a", "2", profile="7"),
        make_revision(3, "b", "1", dispute_status="yes"),
        make_revision(4, "new", "9"),
    ]
    deliver(
        partial(monitoring.raise_alerts, warehouse),
        [disputed_revision],
        [disputed_revision, *other_revisions],
    )
    assert rows_of(monitoring.revision_alerts(warehouse).read()) == [
        (1, "a", 1, 1, False, False, True),
        (2, "a", 1, 2, True, True, False),
    ]
