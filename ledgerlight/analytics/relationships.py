"""Manufacturer-recipient relationship analyses: retention, duplicate payments, and sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.model.facts import aggregate_spend
from ledgerlight.storage.scratch import materialize

RELATIONSHIP_KEY = ("manufacturer_id", "recipient_id")

_DAYS_PER_TASK = 100_000


def retention(payments: DataFrame) -> DataFrame:
    """Compute active relationships and retention per program year, with cohorts defined by first program year."""
    yearly_spend = aggregate_spend(
        payments.dropna(subset=["recipient_id", "program_year"]),
        *RELATIONSHIP_KEY,
        "program_year",
    )
    cohort_window = Window.partitionBy("first_year").orderBy("program_year")
    return (
        yearly_spend.withColumn(
            "first_year",
            F.min("program_year").over(Window.partitionBy(*RELATIONSHIP_KEY)),
        )
        .groupBy("first_year", "program_year")
        .agg(
            F.count("*").alias("relationships"),
            F.sum("total_amount").alias("total_amount"),
        )
        .withColumn(
            "retention",
            safe_divide("relationships", F.first("relationships").over(cohort_window)),
        )
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find groups of payments with different ids but the same manufacturer, recipient, date, amount and nature."""
    duplicate_key = [
        *RELATIONSHIP_KEY,
        "payment_date",
        "payment_amount",
        "nature_of_payment",
    ]
    excess_amount = F.col("payment_amount") * (F.col("record_count") - 1)
    return (
        payments.dropna(subset=["recipient_id", "payment_date"])
        .filter(F.col("payment_amount") > 0)
        .groupBy(*duplicate_key)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count("*").alias("record_count"),
        )
        .filter(F.col("record_count") > 1)
        .select(
            "first_record_id",
            *duplicate_key,
            "record_count",
            excess_amount.alias("excess_amount"),
        )
    )


def sessionize_payments(payments: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Group a relationship's payments into sessions, e.g. a fee plus travel and meals, with gaps <= ``max_gap_days``.

    Window functions run on payments pre-aggregated by day and nature. The partition count scales with the number of
    aggregated rows, because each task sorts and groups its partition several times.
    """
    daily_spend = materialize(
        payments.dropna(subset=["recipient_id", "payment_date"])
        .groupBy(*RELATIONSHIP_KEY, "payment_date", "nature_of_payment")
        .agg(
            F.count("*").alias("count"),
            F.sum("payment_amount").alias("sum"),
            F.max("payment_amount").alias("max"),
        )
    )
    num_partitions = max(
        daily_spend.count() // _DAYS_PER_TASK + 1,
        daily_spend.sparkSession.sparkContext.defaultParallelism,
    )
    date_window = Window.partitionBy(*RELATIONSHIP_KEY).orderBy("payment_date")
    return (
        daily_spend.repartition(num_partitions, *RELATIONSHIP_KEY)
        .withColumn(
            "gap", F.datediff("payment_date", F.lag("payment_date").over(date_window))
        )
        .withColumn(
            "episode", F.count_if(F.col("gap") > max_gap_days).over(date_window)
        )
        .groupBy(*RELATIONSHIP_KEY, "episode")
        .agg(
            F.min("payment_date").alias("start_date"),
            F.max("payment_date").alias("end_date"),
            F.sum("count").alias("payment_count"),
            F.count_distinct("nature_of_payment").alias("nature_count"),
            F.sum("sum").alias("total_amount"),
            F.max("max").alias("largest_amount"),
        )
        .drop("episode")
    )
