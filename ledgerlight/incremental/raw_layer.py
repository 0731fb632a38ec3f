"""Append-only raw layer that stores delivered rows uncleaned, with one audit row per delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.parsing import parse_integer
from ledgerlight.functions.rules import FIRST_PROGRAM_YEAR, LAST_PROGRAM_YEAR
from ledgerlight.functions.text import ascii_upper, trim_to_null
from ledgerlight.operators.dedup import keep_first
from ledgerlight.operators.joins import lookup_join, exclude_known_keys
from ledgerlight.operators.ranking import running_totals
from ledgerlight.schema import KNOWN_SOURCES
from ledgerlight.staging.records import usable_id
from ledgerlight.storage.tables import Table
from ledgerlight.storage.warehouse import Warehouse


def raw_layer(warehouse: Warehouse) -> Table:
    """Return the raw table, partitioned by ``year`` and ``state``.

    Missing and invalid values go to the null partition, so bad data cannot inflate the partition count. The source
    columns keep their published values.
    """
    source_ddl = ", ".join(f"{name} string" for name in KNOWN_SOURCES)
    schema = f"revision_seq bigint, delivery_id bigint, received_at timestamp, {source_ddl}, year bigint, state string"
    return warehouse.table("raw_layer", schema, ("year", "state"))


def _audit_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "raw_layer_audit",
        "delivery_id bigint, rows_received bigint, rows_appended bigint, rows_usable bigint, rows_skipped bigint, "
        "states bigint, first_received timestamp, last_received timestamp",
    )


def ingest_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Deduplicate and append the deliveries that have no audit row yet, then write their audit rows.

    Messages already in the raw table are skipped, so a rerun recovers from a failure between the two writes.
    """
    raw_table = raw_layer(warehouse)
    audit_table = _audit_table(warehouse)
    pending = lookup_join(deliveries, audit_table.read(), ["delivery_id"], "left_anti")
    if pending.isEmpty():
        return
    year = parse_integer(F.col("program_year"))
    state = ascii_upper(trim_to_null("recipient_state"))
    partitions = {
        "year": F.when(year.between(FIRST_PROGRAM_YEAR, LAST_PROGRAM_YEAR), year),
        "state": F.when(state.rlike(r"\A[A-Z]{2}\z"), state),
    }
    deduped = keep_first(pending, ["revision_seq"], ["delivery_id"])
    new_df = (
        exclude_known_keys(deduped, raw_table.read(), "revision_seq")
        .withColumns(partitions)
        .to(raw_table.schema)
    )
    # There are many partitions. Rebalancing writes each small one as a single file and splits large ones across tasks.
    raw_table.append(new_df.hint("rebalance", *partitions))
    audit_table.append(_build_audit_rows(pending))


def _build_audit_rows(deliveries: DataFrame) -> DataFrame:
    usable = usable_id(deliveries).isNotNull().alias("usable")
    state = trim_to_null("recipient_state").alias("state")
    messages = deliveries.select(
        "delivery_id", "revision_seq", "received_at", usable, state
    )
    message_counts = messages.groupBy(*messages.columns).count()
    return message_counts.groupBy("delivery_id").agg(
        F.sum("count").alias("rows_received"),
        F.count("*").alias("rows_appended"),
        F.count_if("usable").alias("rows_usable"),
        F.count_if(~F.col("usable")).alias("rows_skipped"),
        F.count_distinct("state").alias("states"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def read_audit_trail(warehouse: Warehouse) -> DataFrame:
    """Return the audit rows with ``layer_rows``, the cumulative row count by delivery ID, regardless of load order."""
    audit_table = _audit_table(warehouse)
    totals = running_totals(audit_table.read(), "delivery_id", ["rows_appended"])
    return totals.select(
        *audit_table.schema.names, F.col("rows_appended_so_far").alias("layer_rows")
    )
