"""Payment features for the models. All are categorical, so payments with equal features can be grouped and counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.products import distinct_slot_values
from ledgerlight.model.facts import payments


def specialty_field(specialty: str) -> Column:
    """Extract the second level of a pipe-delimited specialty path. Null if it is missing or empty."""
    return F.nullif(F.split_part(specialty, F.lit("|"), F.lit(2)), F.lit(""))


def build_payment_features(staging: DataFrame) -> DataFrame:
    """Return payments with their feature columns. All derive from the payment's staged row, so no join is needed.

    Product features are sets over all five slots, so they are independent of slot order.
    """
    amount = F.col("payment_amount")
    return payments(
        staging,
        F.floor(F.log2(amount + 1)).alias("amount_band"),
        F.floor(3 * F.log2(amount + 1)).alias("fine_amount_band"),
        (amount % 25 == 0).alias("even_amount"),
        F.col("covered_recipient_type").alias("recipient_type"),
        specialty_field("covered_recipient_specialty_1").alias("field"),
        F.sort_array(distinct_slot_values("product_type")).alias("product_types"),
        F.sort_array(distinct_slot_values("product_category")).alias(
            "product_categories"
        ),
    )
