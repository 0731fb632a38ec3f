"""Tests for how payment sessionization is partitioned across tasks."""

from ledgerlight.analytics import relationships


def test_partition_count_scales_with_payment_days(spark, monkeypatch):
    monkeypatch.setattr(relationships, "_DAYS_PER_TASK", 20)
    payments_df = spark.range(1000).selectExpr(
        "'M' AS manufacturer_id",
        "string(id % 100) AS recipient_id",
        "DATE'2025-01-01' + int(id DIV 100) AS payment_date",
        "'Meal' AS nature_of_payment",
        "1 AS payment_amount",
    )
    sessions_df = relationships.sessionize_payments(payments_df)
    assert [row.payment_count for row in sessions_df.collect()] == [10] * 100
    assert sessions_df.rdd.getNumPartitions() > 50
