"""Network analyses over the full feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.products import distinct_slot_values
from ledgerlight.model.facts import feed_payments
from ledgerlight.network.centrality import page_rank
from ledgerlight.network.communities import find_communities
from ledgerlight.network.similarity import closest_competitors, lookalike_recipients


def payment_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each manufacturer and recipient in the payment network."""
    return page_rank(feed_payments(spark, data_dir))


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of recipients and manufacturers that transact mostly with one another."""
    return find_communities(feed_payments(spark, data_dir))


def manufacturer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each manufacturer, find the five others with the most similar recipient sets."""
    return closest_competitors(feed_payments(spark, data_dir))


def similar_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recipient, find another whose payments relate to a similar set of products."""
    return lookalike_recipients(
        feed_payments(
            spark, data_dir, distinct_slot_values("product_name").alias("names")
        )
    )
