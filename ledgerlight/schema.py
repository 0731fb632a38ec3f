"""Column names and types for the feed, the staging table and the star schema."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for money so that sums do not depend on partitioning.
MONEY = DecimalType(18, 2)
AMOUNT = "total_amount_of_payment_usdollars"
PRODUCT_SLOTS = range(1, 6)
SPECIALTY_SLOTS = range(1, 7)

# Ingestion order: by load, then by file, then by position within the file.
ARRIVAL_COLUMNS = ("load_number", "file_id", "feed_seq")

# Optional feed column: a map of values from source columns that are not in KNOWN_SOURCES.
UNKNOWN_FIELDS = "unknown_fields"

# Staging column -> source column in the feed.
PAYMENT_SOURCES = {
    "record_id": "record_id",
    "change_type": "change_type",
    "covered_recipient_type": "covered_recipient_type",
    "teaching_hospital_id": "teaching_hospital_id",
    "teaching_hospital_ccn": "teaching_hospital_ccn",
    "teaching_hospital_name": "teaching_hospital_name",
    "covered_recipient_profile_id": "covered_recipient_profile_id",
    "covered_recipient_npi": "covered_recipient_npi",
    "covered_recipient_first_name": "covered_recipient_first_name",
    "covered_recipient_last_name": "covered_recipient_last_name",
    "recipient_city": "recipient_city",
    "recipient_state": "recipient_state",
    "recipient_zip_code": "recipient_zip_code",
    "recipient_country": "recipient_country",
    "covered_recipient_specialty_1": "covered_recipient_specialty_1",
    "manufacturer_id": "applicable_manufacturer_or_gpo_id",
    "manufacturer_name": "applicable_manufacturer_or_gpo_name",
    "manufacturer_state": "applicable_manufacturer_or_gpo_state",
    "manufacturer_country": "applicable_manufacturer_or_gpo_country",
    AMOUNT: AMOUNT,
    "date_of_payment": "date_of_payment",
    "number_of_payments": "number_of_payments_included_in_total",
    "form_of_payment": "form_of_payment_or_transfer_of_value",
    "nature_of_payment": "nature_of_payment_or_transfer_of_value",
    "dispute_status": "dispute_status_for_publication",
    "related_product_indicator": "related_product_indicator",
    "program_year": "program_year",
    "payment_publication_date": "payment_publication_date",
}

# Product field -> source column in the feed. Both names are suffixed with the slot number.
PRODUCT_SOURCES = {
    "product_name": "name_of_drug_or_device_or_supply",
    "product_category": "product_category_or_therapeutic_area",
    "covered_indicator": "covered_or_noncovered_indicator",
    "product_type": "indicate_drug_or_device_or_supply",
    "ndc": "associated_drug_or_biological_ndc",
    "pdi": "associated_device_or_supply_pdi",
}

MAPPED_SOURCES = PAYMENT_SOURCES | {
    f"{field}_{slot}": f"{source}_{slot}"
    for slot in PRODUCT_SLOTS
    for field, source in PRODUCT_SOURCES.items()
}

# Feed columns that are part of the published schema but are not staged.
UNMAPPED_SOURCES = (
    "covered_recipient_middle_name",
    "covered_recipient_name_suffix",
    "recipient_street_address_line1",
    "recipient_street_address_line2",
    "recipient_province",
    "recipient_postal_code",
    *(f"covered_recipient_primary_type_{slot}" for slot in SPECIALTY_SLOTS),
    *(f"covered_recipient_specialty_{slot}" for slot in SPECIALTY_SLOTS[1:]),
    *(f"covered_recipient_license_state_code{slot}" for slot in range(1, 6)),
    "submitting_manufacturer_or_gpo_name",
    "city_of_travel",
    "state_of_travel",
    "country_of_travel",
    "physician_ownership_indicator",
    "third_party_payment_recipient_indicator",
    "name_of_third_party_entity",
    "charity_indicator",
    "third_party_equals_recipient_indicator",
    "delay_in_publication_indicator",
    "contextual_information",
)

KNOWN_SOURCES = (*MAPPED_SOURCES.values(), *UNMAPPED_SOURCES)

# Long-form alias used in some published headers -> canonical feed column name.
LONG_SOURCE_NAMES = {
    **{
        f"applicable_manufacturer_or_applicable_gpo_making_payment_{suffix}": f"applicable_manufacturer_or_gpo_{suffix}"
        for suffix in ("id", "name", "state", "country")
    },
    "number_of_payments_included_in_total_amount": "number_of_payments_included_in_total",
    **{
        f"{long_name}_{slot}": f"{PRODUCT_SOURCES[field]}_{slot}"
        for slot in PRODUCT_SLOTS
        for field, long_name in (
            ("product_name", "name_of_drug_or_biological_or_device_or_medical_supply"),
            ("product_type", "indicate_drug_or_biological_or_device_or_medical_supply"),
            ("pdi", "associated_device_or_medical_supply_pdi"),
        )
    },
}

# Types of all stored non-string columns. Identifiers and codes remain strings to preserve leading zeros.
_COLUMN_TYPES: dict[str, DataType] = {
    "load_number": IntegerType(),
    "file_id": LongType(),
    "feed_seq": LongType(),
    "revision_seq": LongType(),
    "loaded_at": TimestampType(),
    AMOUNT: MONEY,
    "payment_amount": MONEY,
    "date_of_payment": DateType(),
    "payment_date": DateType(),
    "payment_publication_date": DateType(),
    "publication_date": DateType(),
    "number_of_payments": LongType(),
    "program_year": LongType(),
    "payment_product_id": LongType(),
    "product_number": IntegerType(),
}


def table_schema(*columns: str) -> StructType:
    """Build a schema from the given staging or model column names."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


STAGED_VALUES = tuple(name for name in MAPPED_SOURCES if name != "record_id")

# revision_seq is set only on rows that were merged in from a revision.
STAGING_SCHEMA = table_schema(
    "record_id",
    *ARRIVAL_COLUMNS,
    "revision_seq",
    "dq_flags",
    "raw_payload",
    *STAGED_VALUES,
    "loaded_at",
)

MANUFACTURER_SCHEMA = table_schema(
    "manufacturer_id", "manufacturer_name", "manufacturer_state", "manufacturer_country"
)

RECIPIENT_SCHEMA = table_schema(
    "recipient_id",
    "recipient_type",
    "covered_recipient_profile_id",
    "recipient_npi",
    "teaching_hospital_id",
    "teaching_hospital_ccn",
    "recipient_name",
    "recipient_city",
    "recipient_state",
    "recipient_zip_code",
    "recipient_country",
    "primary_specialty",
)

PAYMENT_SCHEMA = table_schema(
    "record_id",
    "manufacturer_id",
    "recipient_id",
    "payment_amount",
    "payment_date",
    "number_of_payments",
    "program_year",
    "publication_date",
    "nature_of_payment",
    "form_of_payment",
    "change_type",
    "dispute_status",
    "related_product_indicator",
)

PAYMENT_PRODUCT_SCHEMA = table_schema(
    "record_id", "product_number", "payment_product_id", *PRODUCT_SOURCES
)
