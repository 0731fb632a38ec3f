"""Test the driver result size when filtering out the keys of a large change log."""

from ledgerlight.operators.joins import rows_without_keys
from tests.support import task_figures


def test_key_filter_collects_under_ten_bytes_per_key(spark):
    with task_figures(spark) as metrics:
        remaining_count = rows_without_keys(
            spark.range(600_000), spark.range(0, 600_000, 2), "id"
        ).count()
    assert remaining_count == 300_000
    assert metrics["resultSize"] < 10 * 300_000
