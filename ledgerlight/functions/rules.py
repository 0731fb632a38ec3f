"""Row-level validation: staging requirements, data quality flags and payment table constraints."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlight.functions.caching import built_once
from ledgerlight.functions.parsing import parse_amount, parse_date
from ledgerlight.functions.products import identifying_columns
from ledgerlight.functions.text import is_blank, is_in_ignore_case, strip
from ledgerlight.schema import AMOUNT, PRODUCT_SLOTS

# Inclusive range of program years accepted by the payment table.
FIRST_PROGRAM_YEAR = 2013
LAST_PROGRAM_YEAR = 2030


def is_usable() -> Column:
    """Return whether a parsed row has the record ID and amount required for staging."""
    return F.col("record_id").isNotNull() & F.col(AMOUNT).isNotNull()


def lacks_recipient() -> Column:
    """Return whether a parsed row has neither a clinician ID nor a hospital ID."""
    return (
        F.col("covered_recipient_profile_id").isNull()
        & F.col("teaching_hospital_id").isNull()
    )


def failed_rules(raw: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the data quality rules a row fails, or an empty string if all pass.

    ``raw`` maps staging column names to raw feed columns. Do not build the rules from the cleaned columns: Spark's
    optimiser infers a constraint for every subset of the output columns that appear in another column's expression.
    """

    def all_blank(*names: str) -> Column:
        return is_blank(*(raw[name] for name in names))

    product_indicated = is_in_ignore_case(
        strip(raw["related_product_indicator"]), "yes"
    )
    rules = {
        "missing_manufacturer_id": all_blank("manufacturer_id"),
        "unbuildable_recipient": all_blank(
            "covered_recipient_profile_id", "teaching_hospital_id"
        ),
        "unparsed_payment_date": parse_date(raw["date_of_payment"]).isNull()
        & ~all_blank("date_of_payment"),
        "negative_amount": parse_amount(raw[AMOUNT]) < 0,
        "product_indicator_without_product": all_blank(
            *identifying_columns(*PRODUCT_SLOTS)
        )
        & product_indicated,
    }
    return F.concat_ws(",", *(F.when(failed, name) for name, failed in rules.items()))


def constraint_violations() -> dict[str, Column]:
    """Map each payment table constraint to a non-null predicate that is true when a staged row violates it."""
    return {
        "bad_amount": F.coalesce(F.col(AMOUNT) < 0, F.lit(True)),
        "bad_count": F.coalesce(F.col("number_of_payments") < 0, F.lit(False)),
        "bad_year": F.coalesce(
            ~F.col("program_year").between(FIRST_PROGRAM_YEAR, LAST_PROGRAM_YEAR),
            F.lit(False),
        ),
    }


@built_once
def is_rejected() -> Column:
    """Return whether a staged row violates any payment table constraint. Never null."""
    return reduce(or_, constraint_violations().values())


def accepted_amount() -> Column:
    """Return a staged row's amount, or null if the payment table rejects the row."""
    return F.when(~is_rejected(), F.col(AMOUNT))
