"""Readers for the input tables in a data directory, each stored as a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_revision_feed(revisions: DataFrame) -> DataFrame:
    """Convert revisions to a feed, using ``revision_seq`` as the ingestion order."""
    return revisions.withColumn("feed_seq", F.col("revision_seq"))


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment revisions in a data directory as a feed."""
    return as_revision_feed(read_table(spark, data_dir, "payment_revisions"))
