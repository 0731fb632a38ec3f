"""Manufacturer analyses: trends, rankings, spend concentration, and slice sampling bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.functions.rules import accepted_amount
from ledgerlight.model.dimensions import aggregate_by_manufacturer
from ledgerlight.model.facts import aggregate_spend
from ledgerlight.operators.ranking import (
    value_distribution,
    ties_in_top_percent,
    with_rank,
)
from ledgerlight.storage.scratch import materialize


def compute_monthly_trend(payments: DataFrame, year: int) -> DataFrame:
    """Return twelve monthly rows per manufacturer with payments in the calendar year, zero-filling missing months."""
    year_payments = payments.filter(F.year("payment_date") == year)
    monthly_spend = aggregate_spend(
        year_payments, "manufacturer_id", F.month("payment_date").alias("month")
    )
    by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("payment_count", "total_amount")))
    )
    month_totals = F.col("by_month")[F.col("month")]
    all_months = (
        monthly_spend.groupBy("manufacturer_id")
        .agg(by_month.alias("by_month"))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "manufacturer_id",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            *(
                F.coalesce(month_totals[name], F.lit(0)).alias(name)
                for name in ("payment_count", "total_amount")
            ),
        )
    )
    month_window = Window.partitionBy("manufacturer_id").orderBy("month_start")
    return all_months.withColumns(
        {
            "year_to_date": F.sum("total_amount").over(month_window),
            "amount_change": F.col("total_amount")
            - F.lag("total_amount").over(month_window),
        }
    )


def compute_year_over_year(payments: DataFrame) -> DataFrame:
    """Compare each manufacturer's total and rank per program year with those of the immediately preceding year."""
    totals = materialize(
        aggregate_spend(
            payments.dropna(subset=["program_year"]), "manufacturer_id", "program_year"
        )
    )
    prior_year_window = (
        Window.partitionBy("manufacturer_id")
        .orderBy("program_year")
        .rangeBetween(-1, -1)
    )
    with_prior_year = with_rank(
        totals, "total_amount", "year_rank", by=["program_year"]
    ).select(
        *totals.columns,
        F.col("year_rank").cast("int"),
        F.max("total_amount").over(prior_year_window).alias("previous_amount"),
        F.max("year_rank").over(prior_year_window).cast("int").alias("previous_rank"),
    )
    return with_prior_year.withColumn(
        "growth",
        safe_divide(
            F.col("total_amount") - F.col("previous_amount"), "previous_amount"
        ),
    )


def recipient_concentration(payments: DataFrame) -> DataFrame:
    """Compute each manufacturer's Gini coefficient and the share of its spend paid to its top 1% of recipients.

    The sum of pairwise differences is computed without a self-join: each value is added once per smaller
    value and subtracted once per larger value.
    """
    recipient_totals = aggregate_spend(
        payments.dropna(subset=["recipient_id"]), "manufacturer_id", "recipient_id"
    )
    amount = F.col("total_amount")
    recipient_count = F.max("group_size")
    total = F.max("group_sum")
    pairwise_diff_sum = F.sum(
        amount * F.col("ties") * (F.col("below") - F.col("above"))
    )
    return (
        value_distribution(recipient_totals, "total_amount", by=["manufacturer_id"])
        .groupBy("manufacturer_id")
        .agg(
            recipient_count.alias("recipient_count"),
            total.alias("total_amount"),
            safe_divide(F.sum(amount * ties_in_top_percent()), total).alias(
                "top_1pct_share"
            ),
            safe_divide(pairwise_diff_sum, recipient_count * total).alias("gini"),
        )
    )


def slice_bias(staging: DataFrame) -> DataFrame:
    """Compare amount, share and rank per manufacturer name between all payments and rows flagged ``in_slice``."""
    sliced_amount = F.coalesce(
        F.sum(F.when(F.col("in_slice"), accepted_amount())), F.lit(0)
    ).alias("sliced_amount")
    amount_columns = {"national": "total_amount", "slice": "sliced_amount"}
    totals = materialize(
        aggregate_by_manufacturer(staging, sliced_amount)
        .filter(F.col("payment_count") > 0)
        .groupBy("manufacturer_name")
        .agg(*(F.sum(column).alias(scope) for scope, column in amount_columns.items()))
    )
    ranked = with_rank(
        with_rank(totals, "national", "national_rank"), "slice", "slice_rank"
    )
    return ranked.select(
        "manufacturer_name",
        *(F.col(scope).alias(f"{scope}_amount") for scope in amount_columns),
        *(
            safe_divide(scope, totals.agg(F.sum(scope)).scalar()).alias(
                f"{scope}_share"
            )
            for scope in amount_columns
        ),
        *(F.col(f"{scope}_rank").cast("int") for scope in amount_columns),
    )
