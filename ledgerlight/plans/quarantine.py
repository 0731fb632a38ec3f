"""Quarantine feed rows that are not loaded into the payment table, so that every input row is accounted for."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.rules import is_rejected
from ledgerlight.model.facts import rejected_payments
from ledgerlight.operators.joins import lookup_join
from ledgerlight.schema import (
    AMOUNT,
    ARRIVAL_COLUMNS,
    KNOWN_SOURCES,
    UNKNOWN_FIELDS,
    table_schema,
)
from ledgerlight.session import run_concurrently
from ledgerlight.staging.load import with_load_metadata
from ledgerlight.staging.records import (
    parse_feed,
    split_by_ids,
    usable_id,
    with_arrival_columns,
)
from ledgerlight.storage.scratch import materialize
from ledgerlight.storage.tables import KeyedTable, Table
from ledgerlight.storage.warehouse import Warehouse


class RowCountMismatchError(RuntimeError):
    """Raised when the loaded and quarantined row counts do not add up to the input row count."""


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows that were not loaded, each with its feed position and ``outcome``."""
    schema = table_schema("outcome", *ARRIVAL_COLUMNS)
    for name in KNOWN_SOURCES:
        schema.add(name, "string")
    return warehouse.table(
        "quarantine", f"{schema.toDDL()}, {UNKNOWN_FIELDS} map<string, string>"
    )


def rejected_revisions(warehouse: Warehouse) -> KeyedTable:
    """Return the table of revised records whose current version violates payment constraints, with the reasons."""
    return warehouse.keyed_table(
        "rejected_revision",
        rejected_payments(warehouse.staging.empty()).schema,
        key="record_id",
    )


def flag_duplicates(feed: DataFrame) -> DataFrame:
    """Add ``_is_repeat``, which is true for every usable row after the first with the same record ID.

    Duplicate IDs are found on a narrow projection. Full-width rows are pre-filtered on those IDs before the join.
    """
    feed = with_arrival_columns(feed)
    arrival_order = F.struct(*ARRIVAL_COLUMNS)
    grouped_by_id = feed.groupBy(usable_id(feed).alias("_record"))
    id_counts = grouped_by_id.agg(
        F.min(arrival_order).alias("_first"), F.count("*").alias("_rows")
    )
    duplicate_ids = materialize(id_counts.filter("_record IS NOT NULL AND _rows > 1"))
    unique_df, candidates_df = split_by_ids(
        feed, duplicate_ids.selectExpr("_record AS record_id")
    )
    joined_df = lookup_join(
        candidates_df.withColumn("_record", usable_id(feed)), duplicate_ids, ["_record"]
    )
    flagged_df = joined_df.select(
        *feed.columns,
        (arrival_order > F.col("_first")).eqNullSafe(True).alias("_is_repeat"),
    )
    return unique_df.withColumn("_is_repeat", F.lit(False)).unionByName(flagged_df)


def stage_with_quarantine(warehouse: Warehouse, feed: DataFrame) -> None:
    """Overwrite staging as ``replace_staging`` does, and overwrite the quarantine table."""
    parsed_df = parse_feed(flag_duplicates(feed).withColumn("_raw", F.struct("*")))
    outcome = (
        F.when(F.col("record_id").isNull(), "no_record_id")
        .when(F.col(AMOUNT).isNull(), "no_amount")
        .when(F.col("_is_repeat"), "repeat")
    )
    staged_df = with_load_metadata(parsed_df.filter(outcome.isNull()))
    quarantine = quarantine_table(warehouse)
    classified_df = parsed_df.select(
        "_raw.*", outcome.when(is_rejected(), "rejected").alias("outcome")
    )
    quarantined_df = classified_df.dropna(subset="outcome").to(quarantine.schema)
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.staging.replace, staged_df),
            partial(quarantine.replace, quarantined_df),
        ],
    )


def reconcile_row_counts(warehouse: Warehouse, rows_read: int) -> None:
    """Raise ``RowCountMismatchError`` unless the payment and quarantine row counts add up to ``rows_read``."""
    loaded_count = warehouse.payment.read().count()
    quarantined_count = quarantine_table(warehouse).read().count()
    if loaded_count + quarantined_count != rows_read:
        raise RowCountMismatchError(
            f"Read {rows_read} rows, but loaded {loaded_count} and quarantined {quarantined_count}"
        )


def outcomes_by_state(warehouse: Warehouse) -> DataFrame:
    """Return the feed row count and total amount per state and outcome, from the staging and quarantine tables."""
    loaded_df = (
        warehouse.staging.read()
        .filter(~is_rejected())
        .withColumn("outcome", F.lit("loaded"))
    )
    quarantined_df = parse_feed(quarantine_table(warehouse).read(), also=["outcome"])
    columns = ["recipient_state", "outcome", AMOUNT]
    outcomes_df = loaded_df.select(*columns).union(quarantined_df.select(*columns))
    return outcomes_df.groupBy("recipient_state", "outcome").agg(
        F.count("*").alias("row_count"), F.sum(AMOUNT).alias("total_amount")
    )
