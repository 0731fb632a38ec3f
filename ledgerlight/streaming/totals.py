"""Incrementally maintain manufacturer totals from a stream of revisions, retracting superseded amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import manufacturer_key
from ledgerlight.functions.rules import accepted_amount
from ledgerlight.incremental.revisions import (
    PRECEDENCE_COLUMNS,
    filter_newer_revisions,
    get_latest_revisions,
)
from ledgerlight.schema import table_schema
from ledgerlight.staging.load import with_load_metadata
from ledgerlight.storage.scratch import persisted
from ledgerlight.storage.tables import KeyedTable, Table
from ledgerlight.storage.warehouse import Warehouse
from ledgerlight.streaming.inbox import run_available_now

_METRIC_COLUMNS = ("payment_count", "total_payment_amount", "revised_count")


def _get_contributions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of per-record contributions. The amount is null if the current version violates constraints."""
    schema = table_schema(
        "record_id", "manufacturer_id", "payment_amount", *PRECEDENCE_COLUMNS
    )
    return warehouse.keyed_table("total_contribution", schema, key="record_id")


def _get_totals_table(warehouse: Warehouse, version: int) -> Table:
    """Return the totals table for a version of the contributions. Versions alternate between two directories."""
    schema = "manufacturer_id string, payment_count bigint, total_payment_amount decimal(38,2), revised_count bigint"
    return warehouse.table(f"manufacturer_total_{version % 2}", schema)


def manufacturer_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current totals for manufacturers with at least one payment."""
    return (
        _get_totals_table(warehouse, _get_contributions_table(warehouse).version())
        .read()
        .filter(F.col("payment_count") > 0)
    )


def reset_totals(warehouse: Warehouse, staged: DataFrame) -> None:
    """Rebuild the contributions and totals from staged records."""
    contributions = _get_contributions_table(warehouse)
    contributions.replace(_compute_contributions(with_load_metadata(staged)))
    deltas = contributions.read().select(
        F.inline(F.array(_build_delta(F.struct("*"), 1)))
    )
    _get_totals_table(warehouse, contributions.version()).replace(
        _aggregate_deltas(deltas)
    )


def track_totals(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Update ``manufacturer_totals`` from a stream of revisions."""
    writer = revisions.writeStream.foreachBatch(
        lambda batch_df, _: apply_batch(warehouse, batch_df)
    )
    run_available_now(writer, warehouse, "manufacturer_totals")


def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Apply the net delta of one batch of revisions to the totals, exactly once.

    The new totals are written to the inactive directory and become current when the contributions upsert commits.
    A retry before that commit starts from the same previous totals; a retry after it finds no newer revisions.
    """
    contributions = _get_contributions_table(warehouse)
    next_totals = _get_totals_table(warehouse, contributions.version() + 1)
    with persisted(
        filter_newer_revisions(
            _compute_contributions(get_latest_revisions(batch_df)), contributions
        )
    ) as changes:
        deltas = changes.select(
            F.inline(
                F.array(
                    _build_delta(F.struct("*"), 1), _build_delta(F.col("stored"), -1)
                )
            )
        )
        next_totals.replace(
            _aggregate_deltas(deltas.unionByName(manufacturer_totals(warehouse)))
        )
        contributions.upsert(changes)


def _compute_contributions(staged: DataFrame) -> DataFrame:
    amount = accepted_amount().alias("payment_amount")
    return staged.select(
        "record_id",
        manufacturer_key().alias("manufacturer_id"),
        amount,
        *PRECEDENCE_COLUMNS,
    )


def _build_delta(contribution: Column, sign: int) -> Column:
    return F.struct(
        contribution["manufacturer_id"].alias("manufacturer_id"),
        F.lit(sign).alias("payment_count"),
        (contribution["payment_amount"] * sign).alias("total_payment_amount"),
        F.when(contribution["revision_seq"].isNotNull(), sign)
        .otherwise(0)
        .alias("revised_count"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    valid_deltas = deltas.filter(F.col("total_payment_amount").isNotNull())
    return valid_deltas.groupBy("manufacturer_id").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
