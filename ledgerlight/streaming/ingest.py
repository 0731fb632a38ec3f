"""Streaming ingestion of the feed into the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.schema import ARRIVAL_COLUMNS
from ledgerlight.staging.load import with_load_metadata
from ledgerlight.staging.records import (
    split_by_ids,
    stage,
    stage_unique,
    usable_id,
    with_arrival_columns,
)
from ledgerlight.storage.scratch import materialize, release_materialized
from ledgerlight.storage.warehouse import Warehouse
from ledgerlight.streaming.inbox import run_available_now


def ingest_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Stream feed rows into staging. Ids are checked against the table, so deduplication has no time limit."""
    run_available_now(
        feed.writeStream.foreachBatch(
            lambda batch_df, _: stage_batch(warehouse, batch_df)
        ),
        warehouse,
        "ingest_feed",
    )


def stage_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Append new records, and upsert existing ones for which the batch has a row earlier in arrival order.

    The comparison is strict, so replaying a batch is idempotent. Every scan of a micro-batch reads all its columns,
    so its ids are materialized once. Only rows whose id may be duplicated or already stored are shuffled.
    """
    arrival_order = F.struct(*ARRIVAL_COLUMNS)
    batch_ids = materialize(
        with_arrival_columns(batch_df).select(usable_id(batch_df).alias("record_id"))
    )
    existing = materialize(
        warehouse.staging.rows_of(batch_ids).select(
            "record_id", arrival_order.alias("stored_place")
        )
    )
    duplicate_ids = (
        batch_ids.groupBy("record_id").count().filter("count > 1").select("record_id")
    )
    conflicting_ids = materialize(duplicate_ids.union(existing.select("record_id")))
    unique_rows, conflicting_rows = split_by_ids(batch_df, conflicting_ids)
    candidates = materialize(
        stage(conflicting_rows).join(existing, "record_id", "left")
    )
    inserts = candidates.filter("stored_place IS NULL")
    updates = candidates.filter(arrival_order < F.col("stored_place"))
    warehouse.staging.append(
        with_load_metadata(
            stage_unique(unique_rows).unionByName(inserts.drop("stored_place"))
        )
    )
    if not updates.isEmpty():
        warehouse.staging.upsert(with_load_metadata(updates))
    release_materialized(batch_ids, existing, conflicting_ids, candidates)
