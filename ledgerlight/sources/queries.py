"""Queries on the landed CSV files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.schema import AMOUNT
from ledgerlight.sources.dataset import read_table
from ledgerlight.sources.landed_files import check_headers, scan_files

_SCANNED_COLUMNS = (
    "record_id",
    "change_type",
    "covered_recipient_npi",
    "recipient_city",
    "recipient_state",
    "recipient_zip_code",
    AMOUNT,
    "date_of_payment",
    "contextual_information",
    "name_of_drug_or_device_or_supply_1",
    "payment_publication_date",
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed record with its position in the file and its main fields as raw strings."""
    records = scan_files(read_table(spark, data_dir, "feed_files"), _SCANNED_COLUMNS)
    value_exprs = (f"nullif({name}, '') AS {name}" for name in _SCANNED_COLUMNS)
    return records.selectExpr(
        "file_id", "feed_seq AS record_number", *value_exprs, "filled_fields"
    )


def header_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's missing and unknown columns, ragged record counts and whether it can be loaded."""
    return check_headers(read_table(spark, data_dir, "feed_files"))
