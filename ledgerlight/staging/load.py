"""Staging table loads: full refresh, idempotent append and resumable ingestion of landed files."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.caching import runtime_literal
from ledgerlight.operators.joins import exclude_known_keys
from ledgerlight.session import run_concurrently
from ledgerlight.sources.landed_files import scan_files
from ledgerlight.staging.records import stage, stage_wide, usable_id
from ledgerlight.storage.scratch import materialize
from ledgerlight.storage.tables import Table
from ledgerlight.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def with_load_metadata(staged_df: DataFrame) -> DataFrame:
    """Add ``loaded_at`` and, if the column is missing, a null ``revision_seq``."""
    if "revision_seq" not in staged_df.columns:
        staged_df = staged_df.withColumn("revision_seq", F.lit(None).cast("long"))
    return staged_df.withColumn("loaded_at", runtime_literal(F.current_timestamp()))


def next_load_number(warehouse: Warehouse) -> int:
    """Return the highest staged load number plus one. Load 1 is reserved for the full refresh."""
    return (warehouse.staging.read().agg(F.max("load_number")).first()[0] or 1) + 1


def replace_staging(warehouse: Warehouse, feed: DataFrame) -> None:
    """Overwrite staging with the feed's records. The shuffle is mostly limited to rows with duplicate ids."""
    warehouse.staging.replace(with_load_metadata(stage_wide(feed)))


def refresh_staging(warehouse: Warehouse, feed: DataFrame) -> None:
    """Overwrite staging with the feed's records and log the usable and skipped row counts.

    The counts come from a separate, concurrent two-column scan, so they stay exact when tasks are retried.
    """
    counts_df = feed.agg(F.count("*"), F.count(usable_id(feed)))
    write = partial(replace_staging, warehouse, feed)
    _, (rows_read, rows_staged) = run_concurrently(
        warehouse.spark, [write, counts_df.first]
    )
    log.info(
        "Staged %d rows, repeats included, and skipped %d without an id or amount",
        rows_staged,
        rows_read - rows_staged,
    )


def append_staging(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append records whose ids are not yet in staging. Existing rows are unchanged, so the append is idempotent."""
    staged_df = stage(feed).withColumn(
        "load_number", runtime_literal(next_load_number(warehouse))
    )
    existing_df = warehouse.staging.rows_of(
        feed.select(usable_id(feed).alias("record_id"))
    )
    warehouse.staging.append(
        with_load_metadata(exclude_known_keys(staged_df, existing_df, "record_id"))
    )


def count_load(feed: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows a load reads, stages (including duplicates), skips and stores."""
    return feed.select(usable_id(feed).alias("record_id")).agg(
        F.count("*").alias("rows_read"),
        F.count("record_id").alias("staged"),
        F.count_if(F.col("record_id").isNull()).alias("skipped"),
        F.count_distinct("record_id").alias("stored"),
    )


def _loaded_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "loaded_files", "file_id bigint, rows_read bigint, rows_usable bigint"
    )


def load_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Append records from landed files that are not yet marked as loaded.

    Files are marked as loaded only after their records are staged. If a load fails between the two steps, the next
    run rereads the files and the append skips records that are already stored.
    """
    loaded_files = _loaded_files_table(warehouse)
    pending_df = files_df.join(loaded_files.read(), "file_id", "left_anti")
    records_df = materialize(scan_files(pending_df))
    append_staging(warehouse, records_df)
    counts_df = records_df.groupBy("file_id").agg(
        F.count("*").alias("rows_read"),
        F.count(usable_id(records_df)).alias("rows_usable"),
    )
    loaded_files.append(
        pending_df.select("file_id").join(counts_df, "file_id", "left").fillna(0)
    )


def file_load_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows read, skipped, stored and ignored as duplicates for each loaded file."""
    stored_counts_df = (
        warehouse.staging.read()
        .groupBy("file_id")
        .agg(F.count("*").alias("rows_stored"))
    )
    files_df = (
        _loaded_files_table(warehouse)
        .read()
        .join(stored_counts_df, "file_id", "left")
        .fillna(0)
    )
    return files_df.select(
        "file_id",
        "rows_read",
        (F.col("rows_read") - F.col("rows_usable")).alias("rows_skipped"),
        "rows_stored",
        (F.col("rows_usable") - F.col("rows_stored")).alias("rows_ignored"),
    )
