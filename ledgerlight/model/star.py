"""Build the four star schema tables from staging, write them to the warehouse and denormalize them."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.model.dimensions import manufacturers, recipients
from ledgerlight.model.facts import payment_products, payments
from ledgerlight.operators.joins import lookup_join
from ledgerlight.session import run_concurrently
from ledgerlight.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StarModel:
    """The star schema tables. Field names match the warehouse table names."""

    manufacturer: DataFrame
    recipient: DataFrame
    payment: DataFrame
    payment_product: DataFrame

    @classmethod
    def from_staging(cls, staging: DataFrame) -> "StarModel":
        """Build the model lazily from staged rows."""
        return cls(
            manufacturers(staging),
            recipients(staging),
            payments(staging),
            payment_products(staging),
        )

    @classmethod
    def read(cls, warehouse: Warehouse) -> "StarModel":
        """Read the model from the warehouse."""
        return cls(*(getattr(warehouse, table.name).read() for table in fields(cls)))

    def write(self, warehouse: Warehouse) -> None:
        """Overwrite the four tables in the warehouse."""
        writes = (
            partial(getattr(warehouse, table.name).replace, getattr(self, table.name))
            for table in fields(self)
        )
        run_concurrently(warehouse.spark, writes)


def rebuild_model(warehouse: Warehouse) -> StarModel:
    """Fully rebuild the model tables from the staging table and return the stored model."""
    StarModel.from_staging(warehouse.staging.read()).write(warehouse)
    return StarModel.read(warehouse)


def update_model(warehouse: Warehouse, changes: DataFrame) -> StarModel:
    """Incrementally update and return the stored model. ``changes`` holds the staged rows changed since its last write.

    Only those records' payments and products are upserted. The dimensions are small and are rebuilt from a few
    staging columns, because a change can make any other record the first-seen row for a key.
    """
    max_id = (
        warehouse.payment_product.read().agg(F.max("payment_product_id")).first()[0]
        or 0
    )
    products = payment_products(changes).withColumn(
        "payment_product_id", F.col("payment_product_id") + max_id + 1
    )
    staging = warehouse.staging.read()
    writes = (
        partial(warehouse.payment.upsert, payments(changes), remove=changes),
        partial(warehouse.payment_product.upsert, products, remove=changes),
        partial(warehouse.manufacturer.replace, manufacturers(staging)),
        partial(warehouse.recipient.replace, recipients(staging)),
    )
    run_concurrently(warehouse.spark, writes)
    return StarModel.read(warehouse)


def described_payments(model: StarModel) -> DataFrame:
    """Enrich each payment with its manufacturer and recipient attributes and its ``product_count``."""
    counts = model.payment_product.groupBy("record_id").agg(
        F.count("*").cast("int").alias("product_count")
    )
    with_counts = model.payment.join(counts, "record_id", "left").fillna(
        0, ["product_count"]
    )
    return lookup_join(
        lookup_join(with_counts, model.manufacturer, ["manufacturer_id"]),
        model.recipient,
        ["recipient_id"],
    )
