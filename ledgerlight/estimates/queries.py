"""Query entry points that compute estimates on the full feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.estimates import sampling, sketches
from ledgerlight.functions.keys import payment_state
from ledgerlight.functions.money import money_as_double
from ledgerlight.incremental.years import union_feed_payments, read_all_years
from ledgerlight.model.facts import feed_payments
from ledgerlight.storage.warehouse import Warehouse


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment amount quantiles per nature of payment and overall."""
    return sketches.amount_quantiles(feed_payments(spark, data_dir))


def approx_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each state's spend that comes from its largest 1% of payments."""
    return money_as_double(
        sketches.concentration(
            feed_payments(spark, data_dir, payment_state()), by="state"
        )
    )


def approx_recipient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each manufacturer's distinct recipient count per program year and overall, from stored sketches."""
    warehouse = Warehouse.temporary(spark)
    sketches.write_reach_sketches(
        warehouse, union_feed_payments(read_all_years(spark, data_dir))
    )
    return sketches.estimate_reach(warehouse)


def approx_frequent_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the manufacturer-recipient pairs with the most payments."""
    return sketches.find_frequent_relationships(feed_payments(spark, data_dir))


def state_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% random sample per state, with weights: an unbiased alternative to the first-rows slice."""
    payments = feed_payments(spark, data_dir, payment_state()).select(
        "record_id", "state", "payment_amount"
    )
    return money_as_double(sampling.stratified_sample(payments, by="state"))
