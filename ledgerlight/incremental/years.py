"""Multi-year payment tables, partitioned by program year."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.products import product_count
from ledgerlight.model.facts import payments
from ledgerlight.schema import PAYMENT_SCHEMA, table_schema
from ledgerlight.sources.dataset import read_table
from ledgerlight.staging.records import raw_values, stage
from ledgerlight.storage.tables import Table
from ledgerlight.storage.warehouse import Warehouse


def read_all_years(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the prior and current feeds from a data directory, keyed by source name."""
    return {
        "prior": read_table(spark, data_dir, "prior_feed"),
        "current": read_table(spark, data_dir, "payment_feed"),
    }


def union_feed_payments(
    feeds: Mapping[str, DataFrame], *extra_columns: Column | str
) -> DataFrame:
    """Union payments from feeds whose schemas may differ, adding ``source``. Record IDs are unique only per source."""
    dfs = (
        payments(stage(feed), F.lit(source).alias("source"), *extra_columns)
        for source, feed in feeds.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def multi_year_table(warehouse: Warehouse) -> Table:
    """Return the table of payments from all feeds. Rows without a program year go to the null partition."""
    schema = table_schema(
        "source",
        "record_id",
        "program_year",
        "manufacturer_id",
        "recipient_id",
        "payment_amount",
        "payment_date",
        "recipient_state",
        "covered_recipient_npi",
    )
    return warehouse.table(
        "multi_year_payment", schema.add("product_count", "integer"), ("program_year",)
    )


def load_years(warehouse: Warehouse, feeds: Mapping[str, DataFrame]) -> None:
    """Overwrite ``multi_year_table`` with the payments from the given feeds."""
    # Count the products first to keep their 25 columns out of the shuffle.
    with_counts = {
        name: df.withColumn("product_count", product_count(raw_values(df)))
        for name, df in feeds.items()
    }
    payments_df = union_feed_payments(
        with_counts, "recipient_state", "covered_recipient_npi", "product_count"
    )
    multi_year_table(warehouse).replace(payments_df)


def payment_archive(warehouse: Warehouse) -> Table:
    """Return the full payment fact table for past years."""
    return warehouse.table("payment_archive", PAYMENT_SCHEMA, ("program_year",))


def backfill_year(warehouse: Warehouse, year: int, source_payments: DataFrame) -> None:
    """Overwrite only the given year's partition of ``payment_archive`` with the source payments for that year."""
    payment_archive(warehouse).replace_partition(year, source_payments)
