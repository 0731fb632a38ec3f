"""Run check suites and audits on a data directory. Failures are returned as rows rather than raised."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.model.star import StarModel, rebuild_model
from ledgerlight.quality import history, suites
from ledgerlight.quality.drift import value_drift
from ledgerlight.quality.repair import repair_model, repair_summary
from ledgerlight.quality.scorecard import filing_scorecard
from ledgerlight.reports.export import export_reports
from ledgerlight.reports.standard import StandardReports
from ledgerlight.sources.dataset import read_revisions, read_table
from ledgerlight.staging.queries import staged_warehouse
from ledgerlight.staging.records import staged_feed
from ledgerlight.staging.slicing import PILOT_SLICE
from ledgerlight.storage.scratch import create_scratch_dir
from ledgerlight.storage.warehouse import Warehouse


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging suite on the full feed, using the pilot states as the allowed states."""
    return suites.check_staging(
        staged_feed(spark, data_dir, parse_first=True), PILOT_SLICE.states
    )


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the model, and run the model suite on the stored tables."""
    warehouse = staged_warehouse(spark, data_dir)
    return suites.check_model(rebuild_model(warehouse), warehouse.staging.read())


def analysis_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports, and check that all files exist and that the total and concentration are in range."""
    reports = StandardReports.from_staging(staged_feed(spark, data_dir))
    output_dir = create_scratch_dir(spark, "reports")
    export_reports(reports, output_dir)
    return suites.check_outputs(reports.payments, output_dir)


def stored_model_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key in the archived model tables that violates a constraint."""
    return suites.model_violations(_read_archived_model(spark, data_dir))


def stored_model_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the archived model that passes all model checks, and summarize changes per table."""
    archived_model = _read_archived_model(spark, data_dir)
    return repair_summary(
        archived_model, repair_model(archived_model, Warehouse.temporary(spark))
    )


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging check history per revision delivery. Runs the checks twice to exercise idempotency."""
    warehouse = Warehouse.temporary(spark)
    revisions = read_revisions(spark, data_dir)
    for _ in range(2):
        history.record_delivery_checks(warehouse, revisions)
    return history.check_trend(warehouse)


def manufacturer_filing_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the data quality of each manufacturer's filings, to identify which need follow-up."""
    return filing_scorecard(
        staged_feed(spark, data_dir, parse_first=True), read_revisions(spark, data_dir)
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift in the monitored columns between the prior and current feeds."""
    return value_drift(
        read_table(spark, data_dir, "prior_feed"),
        read_table(spark, data_dir, "payment_feed"),
    )


def _read_archived_model(spark: SparkSession, data_dir: str) -> StarModel:
    tables = (
        "archive_manufacturer",
        "archive_recipient",
        "archive_payment",
        "archive_product",
    )
    return StarModel(*(read_table(spark, data_dir, table) for table in tables))
