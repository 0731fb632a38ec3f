"""Queries that build the star schema from the feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.money import money_as_double
from ledgerlight.model import dimensions, facts, history, star
from ledgerlight.staging.queries import staged_warehouse
from ledgerlight.staging.records import staged_feed


def dim_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manufacturer dimension: a non-null key with its first-seen attributes."""
    return dimensions.manufacturers(staged_feed(spark, data_dir))


def dim_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recipient dimension: clinicians and teaching hospitals with their first-seen attributes."""
    return dimensions.recipients(staged_feed(spark, data_dir))


def fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table: every staged record that meets the constraints, with both dimension keys."""
    return money_as_double(facts.payments(staged_feed(spark, data_dir)))


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records rejected from the payment fact table, with the rejection reasons."""
    return money_as_double(facts.rejected_payments(staged_feed(spark, data_dir)))


def product_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each payment into one row per populated product slot."""
    return facts.payment_products(staged_feed(spark, data_dir))


def star_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model twice in the same warehouse, then return denormalized payments from the stored tables."""
    warehouse = staged_warehouse(spark, data_dir)
    star.rebuild_model(warehouse)
    denormalized = star.described_payments(star.rebuild_model(warehouse))
    return money_as_double(denormalized).select(
        "record_id",
        "payment_amount",
        "manufacturer_id",
        "manufacturer_name",
        "recipient_id",
        "recipient_name",
        "primary_specialty",
        "product_count",
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension keys with conflicting names, locations or specialties, and the value that was kept."""
    return history.attribute_conflicts(staged_feed(spark, data_dir))


def recipient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's location history with validity dates."""
    return history.location_history(staged_feed(spark, data_dir))


def recipient_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all six specialty columns into a child table of the recipient dimension."""
    return history.listed_specialties(
        staged_feed(spark, data_dir, also=history.SPECIALTY_COLUMNS)
    )
