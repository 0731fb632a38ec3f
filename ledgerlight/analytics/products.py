"""Product analyses. They use each payment's array of up to five products instead of joining to a product table."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import CENT, floor_divide, safe_divide
from ledgerlight.model.facts import aggregate_spend
from ledgerlight.operators.joins import lookup_join
from ledgerlight.schema import PRODUCT_SLOTS
from ledgerlight.storage.scratch import materialize


def allocate_product_spend(payments: DataFrame) -> DataFrame:
    """Allocate spend to products so that totals reconcile to the cent. Requires a ``products`` array column.

    Each payment is split evenly across its products, with remainder cents assigned to the first ones. Payments
    without products are grouped under a null product name and type.
    """
    labels = F.transform(
        "products",
        lambda product: F.struct(product["product_name"], product["product_type"]),
    )
    exploded = payments.select("payment_amount", labels.alias("labels")).select(
        "*", F.posexplode_outer("labels").alias("place", "label")
    )
    cents = (F.col("payment_amount") * 100).cast("long")
    split_count = F.greatest(F.size("labels"), F.lit(1))
    allocated_cents = floor_divide(cents, split_count) + F.when(
        F.col("place") < cents % split_count, 1
    ).otherwise(0)
    is_first_occurrence = F.array_position("labels", F.col("label")).eqNullSafe(
        F.col("place") + 1
    )
    return exploded.groupBy("label.product_name", "label.product_type").agg(
        F.count_if(is_first_occurrence).alias("payment_count"),
        F.sum(allocated_cents * F.lit(CENT)).alias("allocated_amount"),
        F.sum("payment_amount").alias("associated_amount"),
    )


def compute_market_shares(payments: DataFrame) -> DataFrame:
    """Return each product category's top manufacturer and Herfindahl-Hirschman index (sum of squared shares).

    Requires a ``categories`` array column of distinct values. A payment counts in full toward each of its categories.
    """
    exploded = payments.withColumn("product_category", F.explode("categories"))
    amount = F.col("total_amount")
    total = F.sum("total_amount")
    return (
        aggregate_spend(exploded, "product_category", "manufacturer_id")
        .groupBy("product_category")
        .agg(
            total.alias("total_amount"),
            F.count("*").alias("manufacturer_count"),
            F.min_by("manufacturer_id", F.struct(-amount, "manufacturer_id")).alias(
                "leader_id"
            ),
            safe_divide(F.max(amount), total).alias("leader_share"),
            safe_divide(F.sum(F.pow(amount, 2)), F.pow(total, 2)).alias(
                "concentration_index"
            ),
        )
        .filter(F.col("total_amount") > 0)
    )


def find_product_pairs(payments: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in payments, with their lift. Requires a ``names`` array of distinct values.

    Identical baskets are pre-aggregated. Each basket has five slots, so it expands to at most ten pairs.
    """
    baskets = materialize(
        aggregate_spend(payments, F.sort_array("names").alias("basket")).filter(
            F.size("basket") > 0
        )
    )
    slot_pairs = (
        F.struct(
            F.get("basket", a).alias("product_a"), F.get("basket", b).alias("product_b")
        )
        for a, b in combinations(range(len(PRODUCT_SLOTS)), 2)
    )
    pairs = (
        baskets.select("*", F.inline(F.array(*slot_pairs)))
        .filter(F.col("product_b").isNotNull())
        .groupBy("product_a", "product_b")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.sum("total_amount").alias("associated_amount"),
        )
    )
    product_counts = (
        baskets.select(F.explode("basket").alias("name"), "payment_count")
        .groupBy("name")
        .sum("payment_count")
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            product_counts.toDF(f"product_{side}", f"count_{side}"),
            [f"product_{side}"],
        )
    basket_count = baskets.agg(F.sum("payment_count")).scalar()
    lift = safe_divide("payment_count", "count_a") * safe_divide(
        basket_count, "count_b"
    )
    return pairs.withColumn("lift", lift).drop("count_a", "count_b")
