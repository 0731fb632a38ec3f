"""Test the shuffle volume of building and validating the star schema."""

from ledgerlight.quality.queries import model_checks
from tests.support import create_large_feed, rows_of, task_figures


def test_model_build_and_checks_do_not_shuffle_full_feed(spark, tmp_path):
    feed_df = create_large_feed(spark, tmp_path)
    feed_df.write.parquet(str(tmp_path / "payment_feed.parquet"))
    with task_figures(spark) as metrics:
        observed = rows_of(
            model_checks(spark, str(tmp_path)), "check_number", "observed"
        )
    assert observed == [(check_number, 0) for check_number in range(8, 15)]
    assert metrics["shuffleWriteBytes"] < 150 * feed_df.count()
