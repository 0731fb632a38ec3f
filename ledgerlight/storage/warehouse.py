"""Warehouse directory layout."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerlight import schema
from ledgerlight.storage.scratch import create_scratch_dir
from ledgerlight.storage.tables import KeyedTable, Table


class Warehouse:
    """The staging table, the four model tables and the job logs, each in a subdirectory of ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.staging = self.keyed_table(
            "staging", schema.STAGING_SCHEMA, key="record_id"
        )
        self.manufacturer = self.table("manufacturer", schema.MANUFACTURER_SCHEMA)
        self.recipient = self.table("recipient", schema.RECIPIENT_SCHEMA)
        self.payment = self.keyed_table(
            "payment", schema.PAYMENT_SCHEMA, key="record_id"
        )
        self.payment_product = self.keyed_table(
            "payment_product", schema.PAYMENT_PRODUCT_SCHEMA, key="record_id"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def create_views(self) -> None:
        """Register the current contents of the staging and model tables as temp views with the same names."""
        for name in (
            "staging",
            "manufacturer",
            "recipient",
            "payment",
            "payment_product",
        ):
            getattr(self, name).read().createOrReplaceTempView(name)

    def table(
        self,
        name: str,
        table_schema: StructType | str,
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        """Return the named table. ``table_schema`` is a ``StructType`` or a DDL string."""
        return Table(
            self.spark, f"{self.path}/{name}", _as_schema(table_schema), partition_by
        )

    def keyed_table(
        self, name: str, table_schema: StructType | str, key: str
    ) -> KeyedTable:
        """Return the named table with support for upserts by ``key``."""
        return KeyedTable(
            self.spark, f"{self.path}/{name}", _as_schema(table_schema), key=key
        )


def _as_schema(table_schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
