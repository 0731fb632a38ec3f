"""Queries that slice, parse, profile and stage the feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.money import money_as_double
from ledgerlight.functions.rules import is_usable
from ledgerlight.schema import AMOUNT, STAGED_VALUES
from ledgerlight.sources.dataset import read_revisions, read_table
from ledgerlight.sources.landed_files import scan_files
from ledgerlight.staging import load, profiling
from ledgerlight.staging.records import (
    PARSED_COLUMNS,
    parse_feed,
    source_fields,
    staged_feed,
)
from ledgerlight.staging.slicing import (
    PILOT_SLICE,
    StateSlice,
    slice_positions,
    take_slice,
)
from ledgerlight.storage.warehouse import Warehouse

NAMED_SLICES = {
    "default": PILOT_SLICE,
    "three_states": StateSlice(("TX", "NY", "CA"), 100_000),
    "smoke": StateSlice(("TX",), 2_000),
    "uneven": StateSlice(("CA", "ca", "NY"), 201),
}

STAGING_OVERVIEW_COLUMNS = (
    "record_id",
    "feed_seq",
    "recipient_state",
    "manufacturer_id",
    AMOUNT,
    "date_of_payment",
    "dq_flags",
)


def staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and load the full current feed into its staging table."""
    warehouse = Warehouse.temporary(spark)
    load.refresh_staging(warehouse, read_table(spark, data_dir, "payment_feed"))
    return warehouse


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed into the staging table and read it back."""
    staged_df = staged_warehouse(spark, data_dir).staging.read()
    return money_as_double(
        staged_df.select("record_id", "feed_seq", "dq_flags", *STAGED_VALUES)
    )


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage TX and NY, refresh the same table with CA and NY, and return the resulting rows."""
    warehouse = Warehouse.temporary(spark)
    feed = read_table(spark, data_dir, "payment_feed")
    for states in (("TX", "NY"), ("CA", "NY")):
        load.refresh_staging(warehouse, take_slice(feed, StateSlice(states)))
    return money_as_double(warehouse.staging.read().select(*STAGING_OVERVIEW_COLUMNS))


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the revisions to the staged feed twice. The first append adds only new ids; the second is a no-op."""
    warehouse = staged_warehouse(spark, data_dir)
    revisions_df = read_revisions(spark, data_dir).drop("revision_seq")
    for _ in range(2):
        load.append_staging(warehouse, revisions_df)
    staged_df = warehouse.staging.read().withColumnRenamed("feed_seq", "source_seq")
    return money_as_double(
        staged_df.select(
            "record_id",
            "load_number",
            "source_seq",
            "change_type",
            AMOUNT,
            "date_of_payment",
            "dq_flags",
        )
    )


def csv_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the landed files, resume with the rest, and return the per-file load report."""
    warehouse = Warehouse.temporary(spark)
    files_df = read_table(spark, data_dir, "feed_files")
    median_file_id = files_df.agg(F.percentile_approx("file_id", 0.5)).first()[0]
    load.load_files(warehouse, files_df.filter(F.col("file_id") <= median_file_id))
    load.load_files(warehouse, files_df)
    return load.file_load_report(warehouse)


def state_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows selected by each named slice, with their row numbers within each state."""
    feed = read_table(spark, data_dir, "payment_feed").select(
        "feed_seq", "recipient_state", "record_id"
    )
    return slice_positions(feed, NAMED_SLICES).select(
        "run", "feed_seq", "state", "position", "record_id"
    )


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed id, amount, count, year and dates of every feed row, and whether it can be staged."""
    parsed_df = parse_feed(read_table(spark, data_dir, "payment_feed"))
    return money_as_double(
        parsed_df.select(
            "feed_seq", "record_id", *PARSED_COLUMNS, is_usable().alias("usable")
        )
    )


def row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records that fail a row-level data quality rule, with the failed rules."""
    return _read_flagged_records(spark, data_dir).select(
        "record_id", "feed_seq", "dq_flags"
    )


def flagged_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged record's raw JSON payload, with commonly inspected fields extracted as columns."""
    flagged_df = _read_flagged_records(spark, data_dir)
    payload = F.col("original")
    return flagged_df.withColumn(
        "original", F.from_json("raw_payload", "map<string, string>")
    ).select(
        "record_id",
        "dq_flags",
        "raw_payload",
        F.size(payload).alias("payload_fields"),
        payload["record_id"].alias("raw_record_id"),
        payload[AMOUNT].alias("raw_amount"),
        payload["date_of_payment"].alias("raw_date"),
        payload["contextual_information"].alias("raw_note"),
    )


def flagged_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all landed files and return each flagged record's source file and fields exactly as received."""
    warehouse = Warehouse.temporary(spark)
    load.replace_staging(
        warehouse, scan_files(read_table(spark, data_dir, "feed_files"))
    )
    return source_fields(warehouse.staging.read())


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged records for each combination of data quality flags."""
    return (
        row_flags(spark, data_dir)
        .groupBy("dq_flags")
        .agg(F.count("*").alias("row_count"))
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that a load reads, accepts, skips and stores."""
    return load.count_load(read_table(spark, data_dir, "payment_feed"))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, padding and cardinality of every source column to detect upstream changes."""
    return profiling.profile_columns(read_table(spark, data_dir, "payment_feed"))


def unparsed_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the formats of amounts, counts, years and dates that fail to parse during a load."""
    return profiling.profile_unparsed_formats(
        read_table(spark, data_dir, "payment_feed")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate record ids and the columns in which their rows conflict."""
    return money_as_double(
        profiling.profile_duplicates(read_table(spark, data_dir, "payment_feed"))
    )


def _read_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_feed(spark, data_dir, parse_first=True).filter(
        F.col("dq_flags").isNotNull()
    )
