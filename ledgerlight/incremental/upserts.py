"""SCD Type 1 dimensions, which keep the latest attributes instead of the first seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.storage.tables import KeyedTable
from ledgerlight.storage.warehouse import Warehouse


def current_dimension_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return the upsert target for ``manufacturer`` or ``recipient``. ``action`` holds each row's last merge action."""
    schema = StructType(list(getattr(warehouse, name).schema)).add("action", "string")
    return warehouse.keyed_table(f"current_{name}", schema, key=f"{name}_id")


def reset_dimension(table: KeyedTable, df: DataFrame) -> None:
    """Overwrite the dimension with the distinct rows of ``df``."""
    table.replace(df.distinct().withColumn("action", F.lit("kept")))


def upsert_dimension(table: KeyedTable, source: DataFrame) -> None:
    """Upsert source rows by key, overwriting all attributes, even with nulls. Keys not in the source are unchanged."""
    attributes = F.struct(*(name for name in source.columns if name != table.key))
    stored = table.read().select(table.key, attributes.alias("stored"))
    matched_action = F.when(F.col("stored") == attributes, "unchanged").otherwise(
        "updated"
    )
    action = F.when(F.col("stored").isNull(), "inserted").otherwise(matched_action)
    table.upsert(source.join(stored, table.key, "left").withColumn("action", action))
