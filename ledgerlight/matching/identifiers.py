"""Identifiers used as match keys to link rows that refer to the same recipient."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlight.functions.text import ascii_upper


def identifiers(npi: Column, name: Column) -> Column:
    """Return the row's fully populated identifiers as structs that sort from most to least reliable ``rule``."""
    empty_zip = F.lit("")
    rules = {
        "npi": (npi, empty_zip),
        "ccn": (F.col("teaching_hospital_ccn"), empty_zip),
        "name_zip": (ascii_upper(name), F.substring("recipient_zip_code", 1, 5)),
    }

    def build_identifier(rank: int, rule: str) -> Column:
        value, zip_code = rules[rule]
        id_struct = F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule).alias("rule"),
            F.array(value, zip_code).alias("parts"),
        )
        return F.when(value.isNotNull() & zip_code.isNotNull(), id_struct)

    return F.array_compact(
        F.array(*(build_identifier(rank, rule) for rank, rule in enumerate(rules)))
    )


def recipient_identifiers() -> Column:
    """Return the identifiers of a recipient dimension row."""
    return identifiers(F.col("recipient_npi"), F.col("recipient_name"))
