"""Compliance analyses: sponsored group events, payments to owners, and third-party payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide, divide_half_up
from ledgerlight.functions.text import is_in_ignore_case
from ledgerlight.model.facts import aggregate_spend

OWNERSHIP_COLUMN = "physician_ownership_indicator"
THIRD_PARTY_COLUMNS = ("name_of_third_party_entity", "charity_indicator")


def find_group_events(payments: DataFrame, min_attendees: int = 3) -> DataFrame:
    """Find events where a manufacturer paid several recipients with the same ZIP code, date and nature of payment.

    A sponsored lunch is disclosed as one small payment per attendee, so grouping them reconstructs the event.
    ``payments`` must include each payment's own ``recipient_zip_code``.
    """
    event_key = ["manufacturer_id", "payment_date", "zip_code", "nature_of_payment"]
    with_zip = payments.withColumn("zip_code", F.substring("recipient_zip_code", 1, 5))
    attendee_spend = aggregate_spend(
        with_zip.dropna(subset=["recipient_id", "payment_date", "zip_code"]),
        *event_key,
        "recipient_id"
    )
    return (
        attendee_spend.groupBy(*event_key)
        .agg(
            F.count("*").alias("attendees"),
            F.sum("total_amount").alias("total_amount"),
            divide_half_up(F.sum("total_amount"), F.count("*")).alias("cost_per_head"),
            F.max("total_amount").alias("largest_per_head"),
        )
        .filter(F.col("attendees") >= min_attendees)
    )


def owner_payments(payments: DataFrame) -> DataFrame:
    """Compare spend on owners or investors with spend on other recipients, for each manufacturer that pays owners.

    If any payment discloses an ownership interest, the recipient is an owner for all payments from that manufacturer.
    ``owner_premium`` is the ratio of the mean owner total to the mean non-owner total. Requires ``OWNERSHIP_COLUMN``.
    """
    is_owner, amount = F.col("owns"), F.col("amount")
    return (
        payments.dropna(subset=["recipient_id"])
        .groupBy("manufacturer_id", "recipient_id")
        .agg(
            F.bool_or(is_in_ignore_case(OWNERSHIP_COLUMN, "yes")).alias("owns"),
            F.sum("payment_amount").alias("amount"),
        )
        .groupBy("manufacturer_id")
        .agg(
            F.count_if(is_owner).alias("owner_count"),
            F.sum(F.when(is_owner, amount)).alias("owner_amount"),
            F.count_if(~is_owner).alias("other_count"),
            F.sum(F.when(~is_owner, amount).otherwise(0)).alias("other_amount"),
        )
        .filter(F.col("owner_count") > 0)
        .withColumn(
            "owner_premium",
            safe_divide(
                safe_divide("owner_amount", "owner_count"),
                safe_divide("other_amount", "other_count"),
            ),
        )
    )


def third_party_payees(payments: DataFrame) -> DataFrame:
    """Aggregate payments made on behalf of recipients by third-party entity. Requires ``THIRD_PARTY_COLUMNS``."""
    charity_amount = F.when(
        is_in_ignore_case("charity_indicator", "yes"), F.col("payment_amount")
    ).otherwise(0)
    return (
        payments.dropna(subset=["name_of_third_party_entity"])
        .groupBy(F.col("name_of_third_party_entity").alias("entity_name"))
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("recipient_id").alias("recipient_count"),
            F.count_distinct("manufacturer_id").alias("manufacturer_count"),
            F.sum("payment_amount").alias("total_amount"),
            F.sum(charity_amount).alias("charity_amount"),
        )
    )
