"""Tests for the shuffle volume of a staging load."""

from ledgerlight.staging.load import replace_staging
from ledgerlight.staging.records import stage
from tests.support import create_large_feed, rows_of, task_figures


def test_load_does_not_shuffle_rows_with_unique_ids(spark, warehouse, tmp_path):
    feed_df = create_large_feed(spark, tmp_path)
    with task_figures(spark) as metrics:
        replace_staging(warehouse, feed_df)
    columns = "record_id", "feed_seq", "recipient_city"
    assert rows_of(warehouse.staging.read(), *columns) == rows_of(
        stage(feed_df), *columns
    )
    assert metrics["shuffleWriteBytes"] < 100 * feed_df.count()
