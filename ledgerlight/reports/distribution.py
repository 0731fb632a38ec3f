"""Exact payment amount distributions: concentration, percentile buckets and a log-scale histogram."""

from collections.abc import Sequence
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import divide_half_up
from ledgerlight.operators.ranking import (
    equal_count_bucket,
    number_rows,
    value_distribution,
    ties_in_top_percent,
)
from ledgerlight.storage.scratch import materialize


def top_percent(
    payments: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return the count and sum of the top 1% of payments, ``total_amount``, and ``extra_aggs`` over the distribution.

    The 1% is rounded up and ties at the cutoff are split. Only distinct amounts are sorted, not individual payments.
    """
    distribution = value_distribution(payments, "payment_amount", by).withColumn(
        "taken", ties_in_top_percent()
    )
    return distribution.groupBy(*by).agg(
        F.coalesce(F.sum("taken"), F.lit(0)).alias("payments_in_top_1pct"),
        F.sum(F.col("payment_amount") * F.col("taken")).alias("top_1pct_amount"),
        F.max("group_sum").alias("total_amount"),
        *extra_aggs,
    )


def payment_concentration(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of the total amount in the top 1% of payments. Without ``by``, always returns one row."""
    percent = divide_half_up(F.col("top_1pct_amount") * 100, F.col("total_amount"))
    return (
        top_percent(payments, by)
        .withColumn("percent_of_total_amount", percent)
        .drop("total_amount")
    )


def amount_percentiles(payments: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Assign each payment to an equal-count bucket by descending amount, breaking ties by record ID."""
    ranked_df = number_rows(
        payments.select("record_id", "payment_amount"),
        [F.desc("payment_amount"), "record_id"],
    )
    return ranked_df.select(
        "record_id",
        "payment_amount",
        equal_count_bucket(num_buckets).alias("payment_percentile"),
    )


def amount_histogram(payments: DataFrame, num_bins: int = 49) -> DataFrame:
    """Count positive payments in log-spaced bins from the minimum to the maximum amount, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. If all amounts are equal they fall in bin 1.
    """
    amount_counts = materialize(
        payments.filter(F.col("payment_amount") > 0).groupBy("payment_amount").count()
    )
    low, high = amount_counts.agg(
        F.min("payment_amount"), F.max("payment_amount")
    ).first()
    edges = F.lit([] if low is None else log_spaced_edges(low, high, num_bins)).cast(
        "array<double>"
    )
    lower_edges = F.slice(edges, 1, num_bins)
    bin_number = F.size(F.filter(lower_edges, lambda edge: edge <= F.col("amount")))
    binned_df = amount_counts.withColumn(
        "amount", F.col("payment_amount").cast("double")
    ).select((F.lit(1) if low == high else bin_number).alias("bin"), "count")
    all_bins_df = payments.sparkSession.tvf.posexplode(lower_edges).select(
        F.col("pos") + 1, F.lit(0)
    )
    bin_counts = (
        binned_df.union(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("count").alias("payment_count"))
    )
    bounds = F.get(edges, F.col("bin") - 1).alias("lower_edge"), F.get(
        edges, "bin"
    ).alias("upper_edge")
    # The limit drops no rows. It lets Spark use a top-K sort, avoiding the sampling pass of a global sort.
    return (
        bin_counts.select("bin", *bounds, "payment_count")
        .orderBy("bin")
        .limit(num_bins)
    )


def log_spaced_edges(low: Decimal, high: Decimal, num_bins: int) -> list[float]:
    """Return log-spaced bin edges. Extra decimal precision avoids rounding error on exact edges such as 10."""
    with localcontext(prec=50):
        return [
            float(low * (high / low) ** (Decimal(step) / num_bins))
            for step in range(num_bins + 1)
        ]
