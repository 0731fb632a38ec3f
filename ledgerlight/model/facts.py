"""The payment fact table and its product rows. Both are projections of staging and need no join or shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.keys import manufacturer_key, recipient_key
from ledgerlight.functions.products import product_list
from ledgerlight.functions.rules import constraint_violations, is_rejected
from ledgerlight.schema import AMOUNT, PAYMENT_SCHEMA, PAYMENT_PRODUCT_SCHEMA
from ledgerlight.staging.records import staged_feed


def with_payment_columns(staging: DataFrame) -> DataFrame:
    """Add the payment table's keys and columns to staged rows, without applying its constraints."""
    return staging.withColumns(
        {
            "manufacturer_id": manufacturer_key(),
            "recipient_id": recipient_key(),
            "payment_amount": F.col(AMOUNT),
            "payment_date": F.col("date_of_payment"),
            "publication_date": F.col("payment_publication_date"),
        }
    )


def payments(staging: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per staged record that meets the constraints, with any ``extra_cols`` from staging."""
    return with_payment_columns(staging.filter(~is_rejected())).select(
        *PAYMENT_SCHEMA.names, *extra_cols
    )


def feed_payments(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    """Return the payments from the current feed in ``data_dir``."""
    return payments(staged_feed(spark, data_dir), *extra_cols)


def rejected_payments(staging: DataFrame) -> DataFrame:
    """Return the staged records excluded from ``payments``, with a violation flag for each constraint."""
    violation_flags = [
        is_violated.alias(name) for name, is_violated in constraint_violations().items()
    ]
    return staging.filter(is_rejected()).select(
        "record_id",
        F.col(AMOUNT).alias("payment_amount"),
        "number_of_payments",
        "program_year",
        *violation_flags
    )


def payment_products(staging: DataFrame) -> DataFrame:
    """Return one row per populated product slot of a payment. The surrogate key is unique only within one build."""
    slots = staging.filter(~is_rejected()).select("record_id", F.inline(product_list()))
    return slots.withColumn(
        "payment_product_id", F.monotonically_increasing_id()
    ).select(*PAYMENT_PRODUCT_SCHEMA.names)


def aggregate_spend(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group payments by ``keys`` and compute ``payment_count`` and ``total_amount``."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("payment_count"),
        F.sum("payment_amount").alias("total_amount"),
    )
