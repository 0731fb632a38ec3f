"""Tests for the shuffle and write volume of a load with quarantine enabled."""

from ledgerlight.plans.quarantine import quarantine_table, stage_with_quarantine
from tests.support import create_large_feed, rows_of, task_figures


def test_duplicate_detection_does_not_shuffle_or_copy_full_feed(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed_df = create_large_feed(spark, tmp_path)
    with task_figures(spark) as metrics:
        stage_with_quarantine(warehouse, feed_df)
    assert rows_of(quarantine_table(warehouse).read(), "feed_seq", "outcome") == [
        (2000, "repeat"),
        (2001, "repeat"),
    ]
    assert (
        metrics["shuffleWriteBytes"] < 100 * feed_df.count()
        and metrics["outputRecords"] < 1.1 * feed_df.count()
    )
