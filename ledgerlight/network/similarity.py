"""Jaccard similarity of manufacturers by their recipient sets, and of recipients by their product sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.dedup import top_n_per_group
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.overlap import shared_member_counts
from ledgerlight.operators.similar_sets import nearest_sets
from ledgerlight.storage.scratch import materialize


def closest_competitors(payments: DataFrame, limit: int = 5) -> DataFrame:
    """For each manufacturer, return the top ``limit`` others by exact Jaccard similarity of their recipient sets."""
    edges = materialize(
        payments.select("manufacturer_id", "recipient_id").dropna().distinct()
    )
    recipient_counts = edges.groupBy("manufacturer_id").count()
    pairs = shared_member_counts(edges.toDF("owner", "member")).select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("manufacturer_id", "other_id"),
        F.col("shared").alias("shared_recipients"),
    )
    pairs = lookup_join(
        pairs, recipient_counts.toDF("manufacturer_id", "own_size"), ["manufacturer_id"]
    )
    pairs = lookup_join(
        pairs, recipient_counts.toDF("other_id", "other_size"), ["other_id"]
    )
    scored = pairs.withColumn(
        "similarity",
        F.expr("shared_recipients / (own_size + other_size - shared_recipients)"),
    )
    ranked = top_n_per_group(
        scored, limit, [F.desc("similarity"), "other_id"], by=["manufacturer_id"]
    )
    return ranked.select(
        "manufacturer_id", "position", "other_id", "shared_recipients", "similarity"
    )


def lookalike_recipients(
    payments: DataFrame, threshold: float = 0.6, min_products: int = 5
) -> DataFrame:
    """Find each recipient's approximate nearest neighbour by product set.

    ``payments`` must have an array column of product ``names``. Each set stores an eight-byte hash per distinct
    product, so its size is bounded by the product catalogue rather than the number of payments.
    """
    product_sets = materialize(
        payments.select(
            F.col("recipient_id").alias("id"), F.explode("names").alias("name")
        )
        .dropna()
        .groupBy("id")
        .agg(F.sort_array(F.collect_set(F.xxhash64("name"))).alias("items"))
        .filter(F.size("items") >= min_products)
    )
    return nearest_sets(product_sets, threshold).select(
        F.col("id").alias("recipient_id"),
        F.size("items").cast("long").alias("product_count"),
        F.col("neighbor").alias("neighbor_id"),
        "similarity",
    )
