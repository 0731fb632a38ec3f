"""Query entry points that run each analysis on the full feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.analytics import (
    compliance,
    manufacturers,
    products,
    recipients,
    relationships,
    rollups,
)
from ledgerlight.functions.money import money_as_double
from ledgerlight.functions.products import distinct_slot_values, product_list
from ledgerlight.incremental.years import union_feed_payments, read_all_years
from ledgerlight.model import dimensions
from ledgerlight.model.facts import feed_payments, payments
from ledgerlight.sources.dataset import read_table
from ledgerlight.staging.records import stage, staged_feed, with_arrival_columns
from ledgerlight.staging.slicing import PILOT_SLICE, slice_condition

CURRENT_YEAR = 2025


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by recipient state, nature of payment and quarter, with all subtotals."""
    return money_as_double(rollups.spend_cube(staged_feed(spark, data_dir)))


def specialty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend along the specialty hierarchy, from subspecialty to provider group."""
    staging = staged_feed(spark, data_dir)
    return money_as_double(
        rollups.roll_up_by_specialty(dimensions.aggregate_by_recipient(staging))
    )


def manufacturer_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's monthly spend for the current program year."""
    return money_as_double(
        manufacturers.compute_monthly_trend(
            feed_payments(spark, data_dir), CURRENT_YEAR
        )
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manufacturer's spend and rank across program years."""
    return money_as_double(
        manufacturers.compute_year_over_year(
            union_feed_payments(read_all_years(spark, data_dir))
        )
    )


def recipient_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each manufacturer's spend across recipients."""
    return money_as_double(
        manufacturers.recipient_concentration(feed_payments(spark, data_dir))
    )


def slice_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pilot slice's bias in manufacturer shares and ranks relative to the full feed."""
    feed = with_arrival_columns(read_table(spark, data_dir, "payment_feed"))
    staging = stage(feed.withColumn("in_slice", slice_condition(feed, PILOT_SLICE)))
    return money_as_double(manufacturers.slice_bias(staging))


def recipient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's payment totals, top manufacturer and rank within their state."""
    return money_as_double(
        recipients.build_recipient_profiles(staged_feed(spark, data_dir))
    )


def specialty_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients whose totals are high outliers within their specialty."""
    staging = staged_feed(spark, data_dir)
    return money_as_double(
        recipients.find_peer_outliers(dimensions.aggregate_by_recipient(staging))
    )


def rolling_peak_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rolling 30-day window with the highest total for each recipient."""
    return money_as_double(recipients.find_peak_periods(feed_payments(spark, data_dir)))


def product_allocated_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each payment across its products so that product totals reconcile with actual spend."""
    return money_as_double(
        products.allocate_product_spend(
            feed_payments(spark, data_dir, product_list().alias("products"))
        )
    )


def category_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of spend among manufacturers in each product category."""
    categories = distinct_slot_values("product_category").alias("categories")
    return money_as_double(
        products.compute_market_shares(feed_payments(spark, data_dir, categories))
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are promoted together in the same payments."""
    product_names = distinct_slot_values("product_name").alias("names")
    return money_as_double(
        products.find_product_pairs(feed_payments(spark, data_dir, product_names))
    )


def relationship_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention of manufacturer-recipient relationships across program years."""
    return money_as_double(
        relationships.retention(union_feed_payments(read_all_years(spark, data_dir)))
    )


def double_reported_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payments reported under different record ids."""
    return money_as_double(
        relationships.find_duplicate_payments(feed_payments(spark, data_dir))
    )


def engagement_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fees, travel and meals into engagements to show the full cost of each."""
    return money_as_double(
        relationships.sessionize_payments(feed_payments(spark, data_dir))
    )


def group_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct sponsored meals and other group events from per-attendee payments."""
    return money_as_double(
        compliance.find_group_events(
            feed_payments(spark, data_dir, "recipient_zip_code")
        )
    )


def owner_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manufacturers' payments to clinicians with an ownership interest against those to other recipients."""
    staging = staged_feed(spark, data_dir, also=[compliance.OWNERSHIP_COLUMN])
    return money_as_double(
        compliance.owner_payments(payments(staging, compliance.OWNERSHIP_COLUMN))
    )


def third_party_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the companies and charities paid on behalf of recipients."""
    staging = staged_feed(spark, data_dir, also=compliance.THIRD_PARTY_COLUMNS)
    return money_as_double(
        compliance.third_party_payees(
            payments(staging, *compliance.THIRD_PARTY_COLUMNS)
        )
    )
