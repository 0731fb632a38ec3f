"""Record linkage queries over the full feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.money import money_as_double
from ledgerlight.matching import clusters, repair
from ledgerlight.model.dimensions import (
    manufacturers,
    aggregate_by_recipient,
    recipients,
)
from ledgerlight.model.facts import payment_products
from ledgerlight.staging.records import staged_feed


def manufacturer_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match fallback manufacturer keys, derived from misspelt names with no id, to known manufacturers."""
    return repair.match_fallback_manufacturers(
        manufacturers(staged_feed(spark, data_dir))
    )


def unkeyed_recipient_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records without a recipient id to their likely recipient by provider number, or by name and ZIP code."""
    staging = repair.rows_to_match(staged_feed(spark, data_dir))
    return repair.match_unkeyed_records(staging, recipients(staging))


def recipient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipient profiles into individuals and hospitals, with the total received by each cluster."""
    return money_as_double(
        clusters.recipient_clusters(
            aggregate_by_recipient(staged_feed(spark, data_dir))
        )
    )


def manufacturer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group manufacturer ids into corporate families, with the total paid by each family."""
    return money_as_double(
        clusters.manufacturer_families(
            staged_feed(spark, data_dir, also=[clusters.SUBMITTER_COLUMN])
        )
    )


def product_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """For products with a missing or inconsistent name, suggest the most common name for their drug or device code."""
    return repair.suggest_product_names(payment_products(staged_feed(spark, data_dir)))
