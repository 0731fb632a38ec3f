"""Maintain the latest version of each revised record from a stream of revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.incremental.revisions import (
    PRECEDENCE_COLUMNS,
    filter_applicable_revisions,
)
from ledgerlight.operators.dedup import keep_first
from ledgerlight.operators.joins import rows_with_keys
from ledgerlight.schema import STAGED_VALUES, table_schema
from ledgerlight.storage.scratch import materialize, release_materialized
from ledgerlight.storage.tables import KeyedTable
from ledgerlight.storage.warehouse import Warehouse
from ledgerlight.streaming.inbox import run_available_now

_VERSION_COLUMNS = ("revision_seq", *STAGED_VALUES)


def get_latest_versions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding each revised record's latest revision and its ``versions`` count."""
    schema = table_schema("record_id", *_VERSION_COLUMNS).add("versions", "long")
    return warehouse.keyed_table("latest_version", schema, key="record_id")


def track_latest_versions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Update the ``latest_version`` table from the stream. State is kept in tables, avoiding state store growth."""
    run_available_now(
        revisions.writeStream.foreachBatch(
            lambda batch_df, _: merge_batch(warehouse, batch_df)
        ),
        warehouse,
        "versions",
    )


def merge_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert the latest revision and the version count of each record in the batch.

    Versions are counted as distinct ``revision_seq`` values in a log, so redeliveries and batch replays are idempotent.
    """
    table = get_latest_versions_table(warehouse)
    version_log = warehouse.table(
        "version_log", table_schema("record_id", "revision_seq")
    )
    incoming = materialize(
        filter_applicable_revisions(batch_df).selectExpr("record_id", *_VERSION_COLUMNS)
    )
    version_log.append(incoming)
    logged_versions = rows_with_keys(version_log.read(), incoming, "record_id")
    version_counts = logged_versions.groupBy("record_id").agg(
        F.count_distinct("revision_seq").alias("versions")
    )
    candidates = incoming.unionByName(table.rows_of(incoming).drop("versions"))
    latest = keep_first(
        candidates, ["record_id"], [F.desc(name) for name in PRECEDENCE_COLUMNS]
    )
    table.upsert(latest.join(version_counts, "record_id"))
    release_materialized(incoming)
