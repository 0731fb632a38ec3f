"""Queries that run the standard reports and exports on the full feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.money import money_as_double
from ledgerlight.functions.products import named_products
from ledgerlight.model.dimensions import manufacturer_totals_with, recipient_totals_with
from ledgerlight.model.facts import feed_payments
from ledgerlight.reports import distribution, export, rankings
from ledgerlight.reports.standard import StandardReports
from ledgerlight.sources.dataset import read_table
from ledgerlight.staging.records import stage_wide, staged_feed
from ledgerlight.storage.scratch import (
    materialize,
    release_materialized,
    create_scratch_dir,
)


def top_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten manufacturers by total payment amount."""
    totals = manufacturer_totals_with("manufacturer_name", staged_feed(spark, data_dir))
    return money_as_double(rankings.top_manufacturers(totals))


def payment_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by nature of payment, to compare frequent small transfers with rare large ones."""
    return money_as_double(rankings.payment_by_nature(feed_payments(spark, data_dir)))


def payment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the total amount that comes from the largest 1% of payments."""
    return money_as_double(
        distribution.payment_concentration(feed_payments(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drugs and devices by associated payment amount."""
    return money_as_double(
        rankings.top_products(feed_payments(spark, data_dir, named_products()))
    )


def top_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties by total amount received."""
    return money_as_double(_specialty_report(spark, data_dir))


def specialty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the top-specialties bar chart."""
    return money_as_double(
        rankings.specialty_series(_specialty_report(spark, data_dir))
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive payments in 49 log-spaced bins to show the long tail of amounts."""
    return distribution.amount_histogram(feed_payments(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to one of 100 equal-count buckets by amount."""
    return money_as_double(
        distribution.amount_percentiles(feed_payments(spark, data_dir))
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports and two chart tables as CSV, then read the reports back."""
    output_dir = create_scratch_dir(spark, "reports")
    export.export_reports(
        StandardReports.from_staging(staged_feed(spark, data_dir)), output_dir
    )
    return export.read_reports(spark, output_dir)


def state_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports for every state in one job, then read them back."""
    output_dir = create_scratch_dir(spark, "reports")
    export.export_state_reports(
        StandardReports.from_staging(staged_feed(spark, data_dir)), output_dir
    )
    return export.read_state_reports(spark, output_dir)


def _specialty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_specialties(
        recipient_totals_with("primary_specialty", staged_feed(spark, data_dir))
    )
