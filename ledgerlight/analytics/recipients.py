"""Recipient analyses: payment profiles, peer outliers, and peak payment periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.keys import manufacturer_key
from ledgerlight.functions.money import ceil_divide, safe_divide
from ledgerlight.functions.rules import is_rejected
from ledgerlight.model.dimensions import recipient_spend
from ledgerlight.model.facts import aggregate_spend
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import value_distribution, with_rank
from ledgerlight.storage.scratch import materialize


def build_recipient_profiles(staging: DataFrame) -> DataFrame:
    """Return each paid recipient's totals, payment date range, top manufacturer, and in-state rank by total."""
    accepted_date = F.when(~is_rejected(), F.col("date_of_payment"))
    amount = F.col("total_amount")
    date_aggs = F.min(accepted_date).alias("first_date"), F.max(accepted_date).alias(
        "last_date"
    )
    payer_spend = recipient_spend(
        staging, [manufacturer_key().alias("payer")], *date_aggs
    ).dropna(subset=["recipient_id"])
    totals = payer_spend.groupBy(
        "recipient_id", "recipient_name", "recipient_state"
    ).agg(
        F.sum("payment_count").alias("payment_count"),
        F.count("*").alias("manufacturer_count"),
        F.sum(amount).alias("total_amount"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("payer", F.struct(-amount, "payer")).alias("top_manufacturer_id"),
        safe_divide(F.max(amount), F.sum(amount)).alias("top_share"),
    )
    return with_rank(
        materialize(totals), "total_amount", "state_rank", by=["recipient_state"]
    )


def find_peer_outliers(
    recipient_totals: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Find recipients whose total exceeds their specialty's Q3 by more than ``iqr_multiplier`` interquartile ranges.

    Quartiles are exact and use the nearest-rank method, so they are observed totals with no interpolation.
    """
    totals = materialize(
        recipient_totals.select(
            "recipient_id", "primary_specialty", "total_amount"
        ).dropna()
    )

    def quartile(n: int) -> Column:
        reaches_rank = F.col("below") + F.col("ties") >= ceil_divide(
            F.col("group_size") * n, 4
        )
        return F.min(F.when(reaches_rank, F.col("total_amount")))

    peer_stats = (
        value_distribution(totals, "total_amount", by=["primary_specialty"])
        .groupBy("primary_specialty")
        .agg(
            F.max("group_size").alias("peer_count"),
            quartile(1).alias("lower_quartile"),
            quartile(2).alias("median"),
            quartile(3).alias("upper_quartile"),
        )
    )
    threshold = F.col("upper_quartile") + iqr_multiplier * (
        F.col("upper_quartile") - F.col("lower_quartile")
    )
    return lookup_join(totals, peer_stats, ["primary_specialty"], "inner").filter(
        F.col("total_amount") > threshold
    )


def find_peak_periods(payments: DataFrame, window_days: int = 30) -> DataFrame:
    """Find each recipient's highest-total window of ``window_days`` calendar days, breaking ties by earliest date.

    The rolling window runs over daily totals, so its row count is bounded regardless of a recipient's payment volume.
    """
    dated_payments = payments.dropna(subset=["recipient_id", "payment_date"])
    daily_payer_spend = materialize(
        aggregate_spend(
            dated_payments, "recipient_id", "payment_date", "manufacturer_id"
        )
    )
    rolling_window = (
        Window.partitionBy("recipient_id")
        .orderBy(F.unix_date("payment_date"))
        .rangeBetween(1 - window_days, 0)
    )
    peaks = (
        daily_payer_spend.groupBy("recipient_id", "payment_date")
        .agg(F.sum("total_amount").alias("daily"))
        .withColumn("rolling", F.sum("daily").over(rolling_window))
        .groupBy("recipient_id")
        .agg(
            F.min_by("payment_date", F.struct(-F.col("rolling"), "payment_date")).alias(
                "window_end"
            ),
            F.sum("daily").alias("overall"),
        )
    )
    return (
        lookup_join(daily_payer_spend, peaks, ["recipient_id"], "inner")
        .filter(F.datediff("window_end", "payment_date").between(0, window_days - 1))
        .groupBy("recipient_id", "window_end")
        .agg(
            F.sum("total_amount").alias("peak_amount"),
            F.sum("payment_count").alias("payment_count"),
            F.count_distinct("manufacturer_id").alias("manufacturer_count"),
            safe_divide(F.sum("total_amount"), F.max("overall")).alias(
                "share_of_total"
            ),
        )
    )
