"""Key and label expressions for staged rows. Shared by facts and dimensions, so foreign keys need no lookup join."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlight.functions.caching import built_once
from ledgerlight.functions.text import ascii_upper

# Prefixes and placeholders used in stored keys and labels.
FALLBACK_PREFIX = "MISSING-"
UNKNOWN_MANUFACTURER = "MISSING-MANUFACTURER"
CLINICIAN_PREFIX = "CR-"
HOSPITAL_PREFIX = "TH-"
UNKNOWN_RECIPIENT_TYPE = "Unknown"


@built_once
def manufacturer_key() -> Column:
    """Return the manufacturer ID, falling back to a name-derived key, then a placeholder. Never null."""
    normalized_name = ascii_upper(
        F.replace("manufacturer_name", F.lit(" "), F.lit("_"))
    )
    return F.coalesce(
        "manufacturer_id",
        F.concat(F.lit(FALLBACK_PREFIX), normalized_name),
        F.lit(UNKNOWN_MANUFACTURER),
    )


def manufacturer_label() -> Column:
    """Return the manufacturer name, falling back to the ID, then a placeholder. Never null."""
    return F.coalesce(
        "manufacturer_name", "manufacturer_id", F.lit(UNKNOWN_MANUFACTURER)
    )


@built_once
def recipient_key() -> Column:
    """Return the prefixed clinician profile ID, falling back to the prefixed hospital ID. Null if both are missing."""
    return F.coalesce(
        F.concat(F.lit(CLINICIAN_PREFIX), "covered_recipient_profile_id"),
        F.concat(F.lit(HOSPITAL_PREFIX), "teaching_hospital_id"),
    )


def recipient_label() -> Column:
    """Return the clinician's first and last name, skipping missing parts, or the hospital name."""
    name = F.nullif(
        F.concat_ws(" ", "covered_recipient_first_name", "covered_recipient_last_name"),
        F.lit(""),
    )
    return F.when(F.col("covered_recipient_profile_id").isNotNull(), name).otherwise(
        F.col("teaching_hospital_name")
    )


def recipient_type() -> Column:
    """Return the reported recipient type, or a placeholder if it is missing. Never null."""
    return F.coalesce("covered_recipient_type", F.lit(UNKNOWN_RECIPIENT_TYPE))


def payment_state() -> Column:
    """Return the uppercased recipient state from the payment row, aliased as ``state``."""
    return ascii_upper("recipient_state").alias("state")
