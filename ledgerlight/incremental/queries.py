"""Incremental load queries on a data directory. Loads that must be idempotent run twice before the result is read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.money import money_as_double
from ledgerlight.incremental import raw_layer, restatement, revisions, upserts, years
from ledgerlight.model.dimensions import manufacturers, recipients
from ledgerlight.model.facts import payments
from ledgerlight.schema import AMOUNT
from ledgerlight.sources.dataset import read_revisions, read_table
from ledgerlight.staging.queries import staged_warehouse
from ledgerlight.staging.records import stage, staged_feed
from ledgerlight.staging.slicing import PILOT_SLICE
from ledgerlight.storage.scratch import materialize
from ledgerlight.storage.warehouse import Warehouse

BACKFILLED_YEAR = 2024


def revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions into the staging table and label each record as kept, updated or inserted."""
    warehouse = staged_warehouse(spark, data_dir)
    revisions_df = read_revisions(spark, data_dir)
    for _ in range(2):
        revisions.merge_revisions(warehouse, revisions_df)
    return money_as_double(warehouse.staging.read()).select(
        "record_id",
        revisions.merge_action().alias("action"),
        "revision_seq",
        "manufacturer_id",
        AMOUNT,
        "date_of_payment",
        "nature_of_payment",
        "dispute_status",
        "payment_publication_date",
        "dq_flags",
    )


def product_child_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the product rows of revised records and return the resulting product table."""
    warehouse = Warehouse.temporary(spark)
    revisions.reset_products(warehouse, staged_feed(spark, data_dir))
    revisions_df = read_revisions(spark, data_dir)
    for _ in range(2):
        revisions.merge_products(warehouse, revisions_df)
    return revisions.current_products_table(warehouse).read()


def publication_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that later publications made to previously staged records."""
    return restatement.find_changed_fields(
        read_table(spark, data_dir, "payment_feed"), read_revisions(spark, data_dir)
    )


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals by nature of payment as of each revision delivery."""
    staging = staged_feed(spark, data_dir)
    revisions_df = read_revisions(spark, data_dir)
    return money_as_double(restatement.compute_restated_totals(staging, revisions_df))


def raw_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries into the append-only raw layer and return its audit trail."""
    warehouse = Warehouse.temporary(spark)
    revisions_df = read_revisions(spark, data_dir)
    for _ in range(2):
        raw_layer.ingest_deliveries(warehouse, revisions_df)
    return raw_layer.read_audit_trail(warehouse)


def recipient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest attributes into the archived recipient dimension and return the result."""
    return _run_dimension_upsert(
        spark,
        data_dir,
        "recipient",
        recipients(staged_feed(spark, data_dir), latest=True),
    )


def manufacturer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest names and locations into the archived manufacturer dimension and return the result."""
    return _run_dimension_upsert(
        spark,
        data_dir,
        "manufacturer",
        manufacturers(staged_feed(spark, data_dir), latest=True),
    )


def _run_dimension_upsert(
    spark: SparkSession, data_dir: str, dimension: str, source: DataFrame
) -> DataFrame:
    table = upserts.current_dimension_table(Warehouse.temporary(spark), dimension)
    upserts.reset_dimension(table, read_table(spark, data_dir, f"archive_{dimension}"))
    upserts.upsert_dimension(table, source)
    return table.read()


def multi_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior and current feeds, whose schemas differ, into one payment table partitioned by year."""
    warehouse = Warehouse.temporary(spark)
    years.load_years(warehouse, years.read_all_years(spark, data_dir))
    return money_as_double(years.multi_year_table(warehouse).read())


def year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2024 in the payment archive, extending it from the pilot states to all, and summarise each year."""
    warehouse = Warehouse.temporary(spark)
    archive = years.payment_archive(warehouse)
    prior_payments = materialize(
        payments(stage(read_table(spark, data_dir, "prior_feed")), "recipient_state")
    )
    pilot_payments = prior_payments.filter(
        F.col("recipient_state").isin(PILOT_SLICE.wanted)
    ).drop("recipient_state")
    archive.replace(
        read_table(spark, data_dir, "archive_payment")
        .distinct()
        .unionByName(pilot_payments)
    )
    for _ in range(2):
        years.backfill_year(warehouse, BACKFILLED_YEAR, prior_payments)
    aggregates = (
        F.count("*").alias("payment_count"),
        F.count_distinct("recipient_id").alias("recipient_count"),
        F.sum("payment_amount").alias("total_amount"),
    )
    return money_as_double(archive.read().groupBy("program_year").agg(*aggregates))
