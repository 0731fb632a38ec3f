"""Top-N reports by manufacturer, nature of payment, product and recipient specialty.

Each accepts ``by``, a list of payment columns. If given, rows are ranked per group and a ``position`` column is added.
The manufacturer and specialty reports take the output of ``model.dimensions.accounts``, built with the same ``by``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import divide_half_up
from ledgerlight.model.facts import aggregate_spend
from ledgerlight.operators.dedup import top_n_per_group

TOTAL_COLUMN = "total_payment_amount"


def top_manufacturers(
    manufacturer_totals: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top manufacturers by total amount, combining IDs that share a name in the dimension table."""
    totals = _aggregate_totals(manufacturer_totals, *by, "manufacturer_name")
    return _with_avg_amount(
        _top_n_by_amount(totals, TOTAL_COLUMN, ["manufacturer_name"], limit, by)
    )


def payment_by_nature(
    payments: DataFrame, limit: int = 15, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``nature_of_payment`` values by total amount. Nulls form their own group."""
    totals = aggregate_spend(payments, *by, "nature_of_payment").withColumnRenamed(
        "total_amount", TOTAL_COLUMN
    )
    return _with_avg_amount(
        _top_n_by_amount(totals, TOTAL_COLUMN, ["nature_of_payment"], limit, by)
    )


def top_products(
    payments: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top products by associated amount. ``payments`` must have a ``products`` array of names and types.

    The full payment amount is attributed to every product slot. A payment is counted only at a product's first
    occurrence in the array, which gives an exact distinct count without shuffling payment IDs.
    """
    exploded = payments.select(
        *by,
        "payment_amount",
        "products",
        F.posexplode("products").alias("place", "product"),
    )
    is_first_occurrence = (
        F.array_position("products", F.col("product")) == F.col("place") + 1
    )
    totals = exploded.groupBy(*by, "product.product_name", "product.product_type").agg(
        F.count_if(is_first_occurrence).alias("payment_count"),
        F.sum("payment_amount").alias("total_associated_amount"),
    )
    return _top_n_by_amount(
        totals, "total_associated_amount", ["product_name", "product_type"], limit, by
    )


def top_specialties(
    recipient_totals: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top specialties by total amount received, using the recipient dimension's primary specialty."""
    totals = _aggregate_totals(
        recipient_totals.dropna(subset=["primary_specialty"]), *by, "primary_specialty"
    )
    return _top_n_by_amount(totals, TOTAL_COLUMN, ["primary_specialty"], limit, by)


def specialty_series(report: DataFrame, label_length: int = 45) -> DataFrame:
    """Format a small ``top_specialties`` report for a horizontal bar chart: ascending amounts, truncated labels."""
    bar = F.struct(
        (-F.col(TOTAL_COLUMN)).alias("order"), "primary_specialty", TOTAL_COLUMN
    )
    bars = report.agg(F.sort_array(F.collect_list(bar), asc=False).alias("bars"))
    return bars.select(F.posexplode("bars").alias("place", "bar")).select(
        (F.col("place") + 1).alias("position"),
        F.substring("bar.primary_specialty", 1, label_length).alias("label"),
        f"bar.{TOTAL_COLUMN}",
    )


def _aggregate_totals(entity_totals: DataFrame, *keys: str) -> DataFrame:
    with_payments = entity_totals.filter(F.col("payment_count") > 0)
    return with_payments.groupBy(*keys).agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("total_amount").alias(TOTAL_COLUMN),
    )


def _with_avg_amount(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_payment_amount",
        divide_half_up(F.col(TOTAL_COLUMN), F.col("payment_count")),
    )


def _top_n_by_amount(
    totals: DataFrame,
    amount_col: str,
    label_cols: list[str],
    limit: int,
    by: Sequence[str],
) -> DataFrame:
    sort_order = [F.desc(amount_col), *map(F.asc_nulls_last, label_cols)]
    return (
        top_n_per_group(totals, limit, sort_order, by)
        if by
        else totals.orderBy(*sort_order).limit(limit)
    )
