"""Monitoring for the revision stream: daily data quality metrics and alerts on changes to published payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import recipient_key
from ledgerlight.functions.rules import is_usable
from ledgerlight.functions.text import is_in_ignore_case
from ledgerlight.incremental.revisions import filter_applicable_revisions
from ledgerlight.operators.joins import lookup_join, rows_with_keys, exclude_known_keys
from ledgerlight.schema import AMOUNT
from ledgerlight.staging.records import parse_feed
from ledgerlight.storage.tables import KeyedTable, Table
from ledgerlight.storage.warehouse import Warehouse
from ledgerlight.streaming.inbox import run_available_now, deduplicate_messages

_SECONDS_PER_DAY = 86_400


def daily_quality(warehouse: Warehouse) -> KeyedTable:
    """Return the table of volume and quality metrics for the revisions received on each UTC day."""
    schema = "received_day date, row_count bigint, skipped bigint, flagged bigint, total_amount decimal(38,2)"
    return warehouse.keyed_table("daily_quality", schema, key="received_day")


def track_daily_quality(
    warehouse: Warehouse, revisions: DataFrame, max_delay: str | None = None
) -> None:
    """Update ``daily_quality`` from the stream. An out-of-order row counts towards the day it was first received."""
    messages = parse_feed(revisions).select(
        "revision_seq",
        "received_at",
        F.when(is_usable(), F.col(AMOUNT)).alias("usable_amount"),
        (is_usable() & F.col("dq_flags").isNotNull()).alias("flagged"),
    )
    daily_metrics = (
        deduplicate_messages(messages, max_delay)
        .groupBy(F.window("received_at", "1 day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("usable_amount").isNull()).alias("skipped"),
            F.count_if("flagged").alias("flagged"),
            F.coalesce(F.sum("usable_amount"), F.lit(0)).alias("total_amount"),
        )
    )
    # Derive the date from epoch seconds so that it does not depend on the session time zone.
    received_day = F.date_from_unix_date(
        (F.unix_seconds("window.start") / _SECONDS_PER_DAY).cast("int")
    )
    table = daily_quality(warehouse)
    writer = daily_metrics.withColumn(
        "received_day", received_day
    ).writeStream.outputMode("update")
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        warehouse,
        "daily_quality",
    )


def revision_alerts(warehouse: Warehouse) -> Table:
    """Return the table of revisions that change a published payment's amount or recipient, or newly dispute it."""
    return warehouse.table(
        "revision_alert",
        "revision_seq bigint, record_id string, old_amount decimal(18,2), new_amount decimal(18,2), "
        "amount_changed boolean, recipient_changed boolean, newly_disputed boolean",
    )


def raise_alerts(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Compare each revision with the warehouse's payment table, and append to ``revision_alerts`` exactly once.

    Alerts are deduplicated against the target table, which handles both redelivered messages and replayed batches.
    """
    table = revision_alerts(warehouse)

    def append_new_alerts(batch_df: DataFrame, _: int) -> None:
        alerts = _detect_alerts(
            batch_df, warehouse.payment.rows_of(filter_applicable_revisions(batch_df))
        )
        table.append(
            exclude_known_keys(
                alerts,
                rows_with_keys(table.read(), batch_df, "revision_seq"),
                "revision_seq",
            )
        )

    run_available_now(
        revisions.writeStream.foreachBatch(append_new_alerts),
        warehouse,
        "revision_alerts",
    )


def _detect_alerts(revisions: DataFrame, payments: DataFrame) -> DataFrame:
    is_disputed = is_in_ignore_case("dispute_status", "yes")
    published = payments.select(
        "record_id",
        "recipient_id",
        F.col("payment_amount").alias("old_amount"),
        is_disputed.alias("was_disputed"),
    )
    incoming = filter_applicable_revisions(revisions).select(
        "revision_seq",
        "record_id",
        recipient_key().alias("new_recipient_id"),
        F.col(AMOUNT).alias("new_amount"),
        is_disputed.alias("is_disputed"),
    )
    alert_conditions = {
        "amount_changed": F.col("old_amount") != F.col("new_amount"),
        "recipient_changed": ~F.col("recipient_id").eqNullSafe(
            F.col("new_recipient_id")
        ),
        "newly_disputed": F.col("is_disputed") & ~F.col("was_disputed"),
    }
    joined = lookup_join(incoming, published, ["record_id"], "inner").withColumns(
        alert_conditions
    )
    return joined.filter(" OR ".join(alert_conditions)).dropDuplicates(["revision_seq"])
