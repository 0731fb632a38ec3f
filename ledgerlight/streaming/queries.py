"""Queries that replay a data directory's tables through the streaming jobs in micro-batches, restarting halfway."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.money import money_as_double
from ledgerlight.model.facts import feed_payments
from ledgerlight.schema import AMOUNT
from ledgerlight.sources.dataset import read_revisions, read_table
from ledgerlight.staging.queries import STAGING_OVERVIEW_COLUMNS
from ledgerlight.staging.records import staged_feed
from ledgerlight.storage.warehouse import Warehouse
from ledgerlight.streaming import ingest, monitoring, totals, versions
from ledgerlight.streaming.inbox import replay


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into staging and return the result, keeping the first row per id across batches."""
    warehouse = Warehouse.temporary(spark)
    replay(
        read_table(spark, data_dir, "payment_feed"),
        "feed_seq",
        partial(ingest.ingest_feed, warehouse),
    )
    return money_as_double(warehouse.staging.read().select(*STAGING_OVERVIEW_COLUMNS))


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each revised record, handling late, out-of-order and duplicate revisions."""
    warehouse = Warehouse.temporary(spark)
    replay(
        read_revisions(spark, data_dir),
        "delivery_id",
        partial(versions.track_latest_versions, warehouse),
    )
    return money_as_double(versions.get_latest_versions_table(warehouse).read()).select(
        "record_id",
        "revision_seq",
        "versions",
        AMOUNT,
        "nature_of_payment",
        "dispute_status",
        "payment_publication_date",
    )


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manufacturer totals, initialized from the feed and updated incrementally by each batch of revisions."""
    warehouse = Warehouse.temporary(spark)
    totals.reset_totals(warehouse, staged_feed(spark, data_dir))
    replay(
        read_revisions(spark, data_dir),
        "delivery_id",
        partial(totals.track_totals, warehouse),
    )
    return money_as_double(totals.manufacturer_totals(warehouse))


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and quality metrics for incoming revisions in daily tumbling windows."""
    warehouse = Warehouse.temporary(spark)
    replay(
        read_revisions(spark, data_dir),
        "delivery_id",
        partial(monitoring.track_daily_quality, warehouse),
    )
    return money_as_double(monitoring.daily_quality(warehouse).read())


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for revisions that change a payment's amount or recipient, or newly dispute it."""
    warehouse = Warehouse.temporary(spark)
    warehouse.payment.replace(feed_payments(spark, data_dir))
    replay(
        read_revisions(spark, data_dir),
        "delivery_id",
        partial(monitoring.raise_alerts, warehouse),
    )
    return money_as_double(monitoring.revision_alerts(warehouse).read())
