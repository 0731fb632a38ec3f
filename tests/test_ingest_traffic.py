"""Test the shuffle volume of a streaming ingest micro-batch."""

from ledgerlight.streaming.ingest import stage_batch
from tests.support import create_large_feed, rows_of, task_figures


def test_stage_batch_shuffles_and_logs_only_rows_with_conflicting_keys(
    spark, warehouse, tmp_path
):
    feed_df = create_large_feed(spark, tmp_path)
    stage_batch(warehouse, feed_df.filter("feed_seq = 2001"))
    with task_figures(spark) as metrics:
        stage_batch(warehouse, feed_df.filter("feed_seq < 2001"))
    assert rows_of(warehouse.staging.read(), "feed_seq") == [
        (feed_seq,) for feed_seq in range(2000)
    ]
    assert rows_of(
        spark.read.parquet(f"{warehouse.staging.path}/_changes/000000001"), "feed_seq"
    ) == [(1,)]
    assert metrics["shuffleWriteBytes"] < 150 * feed_df.count()
