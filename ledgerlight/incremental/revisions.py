"""Merge logic for revisions: republished or newly added records, which may arrive late or be duplicated.

A record's latest revision is chosen by publication date, with ties broken by the highest sequence number. Any revision
supersedes the original feed row. Arrival order is ignored, so merges are idempotent and can be split into batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.caching import runtime_literal
from ledgerlight.functions.products import product_list
from ledgerlight.functions.rules import is_rejected, is_usable
from ledgerlight.functions.text import is_in_ignore_case
from ledgerlight.model.facts import payment_products
from ledgerlight.operators.dedup import keep_first
from ledgerlight.schema import ARRIVAL_COLUMNS, PRODUCT_SOURCES, table_schema
from ledgerlight.staging.load import next_load_number, with_load_metadata
from ledgerlight.staging.records import parse_feed
from ledgerlight.storage.scratch import materialize
from ledgerlight.storage.tables import KeyedTable
from ledgerlight.storage.warehouse import Warehouse

# Change types that represent a new version of a record.
APPLICABLE_CHANGE_TYPES = ("NEW", "ADD", "CHANGE")
PRECEDENCE_COLUMNS = ("payment_publication_date", "revision_seq")


def filter_applicable_revisions(revisions: DataFrame) -> DataFrame:
    """Parse revisions and keep the usable rows with an applicable change type. Supports streaming DataFrames."""
    return parse_feed(revisions).filter(
        is_usable() & is_in_ignore_case("change_type", *APPLICABLE_CHANGE_TYPES)
    )


def precedence_key() -> Column:
    """Return a sort key that is greater for newer revisions. A null publication date sorts as the oldest."""
    return F.struct(*PRECEDENCE_COLUMNS)


def get_latest_revisions(revisions: DataFrame, *by: str) -> DataFrame:
    """Return the latest applicable revision of each record within each ``by`` group."""
    return keep_first(
        filter_applicable_revisions(revisions),
        ["record_id", *by],
        [F.desc(name) for name in PRECEDENCE_COLUMNS],
    )


def filter_newer_revisions(latest_revisions: DataFrame, table: KeyedTable) -> DataFrame:
    """Keep revisions that add a record or supersede a stored one. ``stored`` holds the row being replaced, if any."""
    stored = table.rows_of(latest_revisions).select(
        "record_id", F.struct("*").alias("stored")
    )
    stored_precedence = F.struct(
        *(F.col(f"stored.{name}").alias(name) for name in PRECEDENCE_COLUMNS)
    )
    is_newer = F.col("stored.revision_seq").isNull() | (
        precedence_key() > stored_precedence
    )
    return latest_revisions.join(stored, "record_id", "left").filter(is_newer)


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Upsert the latest revisions into staging. Updated records keep their original arrival order."""
    latest = get_latest_revisions(revisions).withColumn(
        "load_number", runtime_literal(next_load_number(warehouse))
    )
    changes = filter_newer_revisions(latest, warehouse.staging)
    upsert_rows = changes.withColumns(
        {name: F.coalesce(f"stored.{name}", name) for name in ARRIVAL_COLUMNS}
    )
    warehouse.staging.upsert(with_load_metadata(upsert_rows))


def merge_action(last_feed_load: int = 1) -> Column:
    """Label a staged row as kept, updated or inserted, given the number of the last load before the revisions."""
    revision_action = F.when(
        F.col("load_number") <= last_feed_load, "updated"
    ).otherwise("inserted")
    return F.when(F.col("revision_seq").isNull(), "kept").otherwise(revision_action)


def current_products_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of product rows for all payments, kept up to date with revisions."""
    schema = table_schema("record_id", "product_number", *PRODUCT_SOURCES).add(
        "revised", "boolean"
    )
    return warehouse.keyed_table("current_product", schema, key="record_id")


def _product_versions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table tracking each record's applied revision, stored separately as it may have no product rows."""
    return warehouse.keyed_table(
        "current_product_version",
        table_schema("record_id", *PRECEDENCE_COLUMNS),
        key="record_id",
    )


def reset_products(warehouse: Warehouse, staging: DataFrame) -> None:
    """Clear the tracked versions and rebuild ``current_products_table`` from staged rows."""
    versions_table = _product_versions_table(warehouse)
    versions_table.replace(versions_table.empty())
    current_products_table(warehouse).replace(
        payment_products(staging).withColumn("revised", F.lit(False))
    )


def merge_products(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Replace all product rows of each revised record with those of its latest revision, which may have none.

    Versions are written last, so an interrupted merge can safely be rerun.
    """
    versions_table = _product_versions_table(warehouse)
    products = F.when(~is_rejected(), product_list()).alias("products")
    latest = get_latest_revisions(revisions).select(
        "record_id", *PRECEDENCE_COLUMNS, products
    )
    changes = materialize(filter_newer_revisions(latest, versions_table).drop("stored"))
    if not changes.isEmpty():
        product_rows = changes.select(
            "record_id", F.inline("products"), F.lit(True).alias("revised")
        )
        current_products_table(warehouse).upsert(product_rows, remove=changes)
        versions_table.upsert(changes)
