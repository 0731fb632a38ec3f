"""Column expressions for the product slots of a staged row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlight.functions.caching import built_once
from ledgerlight.functions.text import is_blank
from ledgerlight.schema import PRODUCT_SLOTS, PRODUCT_SOURCES

# Filers often set the covered indicator on unused slots, so it does not count as a product on its own.
_IDENTIFYING_FIELDS = [
    field for field in PRODUCT_SOURCES if field != "covered_indicator"
]


def identifying_columns(*slots: int) -> list[str]:
    """Return the staging columns for the given slots in which any value indicates a product."""
    return [f"{field}_{slot}" for slot in slots for field in _IDENTIFYING_FIELDS]


def has_product(slot: int) -> Column:
    """Return whether the slot contains a product."""
    return F.coalesce(*identifying_columns(slot)).isNotNull()


def product_count(raw: Mapping[str, Column]) -> Column:
    """Count the populated product slots, given raw feed columns keyed by staging column name."""
    return sum(
        (~is_blank(*map(raw.get, identifying_columns(slot)))).cast("int")
        for slot in PRODUCT_SLOTS
    )


@built_once
def product_list() -> Column:
    """Return the row's products in slot order, as structs of ``product_number`` and the six product fields."""

    def product_struct(slot: int) -> Column:
        fields = (F.col(f"{field}_{slot}").alias(field) for field in PRODUCT_SOURCES)
        return F.when(
            has_product(slot), F.struct(F.lit(slot).alias("product_number"), *fields)
        )

    return F.array_compact(F.array(*map(product_struct, PRODUCT_SLOTS)))


@built_once
def named_products() -> Column:
    """Return a ``products`` array with the ``product_name`` and ``product_type`` of each slot that has a name."""

    def product_struct(slot: int) -> Column:
        fields = (
            F.col(f"{field}_{slot}").alias(field)
            for field in ("product_name", "product_type")
        )
        return F.when(F.col(f"product_name_{slot}").isNotNull(), F.struct(*fields))

    return F.array_compact(F.array(*map(product_struct, PRODUCT_SLOTS))).alias(
        "products"
    )


def distinct_slot_values(field: str) -> Column:
    """Return a product field's distinct non-null values. Reads five columns, versus thirty for ``product_list``."""
    return F.array_except(
        F.array(*(f"{field}_{slot}" for slot in PRODUCT_SLOTS)),
        F.array(F.lit(None).cast("string")),
    )
