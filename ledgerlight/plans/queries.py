"""End-to-end runs on a data directory. Each uses a temporary warehouse and returns its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.functions.money import money_as_double
from ledgerlight.plans.audited_loads import load_slice, apply_slice_revisions
from ledgerlight.plans.full_run import load_landed_source, revise, run
from ledgerlight.plans.history import RunJournal, check_log, run_log
from ledgerlight.plans.quarantine import outcomes_by_state
from ledgerlight.quality.checks import QualityGateError
from ledgerlight.reports.export import COMBINED_REPORT_SCHEMA, read_reports
from ledgerlight.session import run_concurrently
from ledgerlight.sources.dataset import read_revisions, read_table
from ledgerlight.staging.load import refresh_staging
from ledgerlight.staging.queries import NAMED_SLICES
from ledgerlight.staging.slicing import PILOT_SLICE, StateSlice, take_slice
from ledgerlight.storage.scratch import create_scratch_dir
from ledgerlight.storage.warehouse import Warehouse


def csv_to_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for the pilot slice from landed CSV files, and return the reports or the failed check."""
    source = load_landed_source(read_table(spark, data_dir, "feed_files"), PILOT_SLICE)
    return _reports_or_failure(source, Warehouse.temporary(spark))


def reuse_staging_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pilot states, then resume the pipeline from the staging table alone and return its reports."""
    warehouse = Warehouse.temporary(spark)
    feed = read_table(spark, data_dir, "payment_feed")
    refresh_staging(warehouse, take_slice(feed, StateSlice(PILOT_SLICE.states)))
    return _reports_or_failure(None, warehouse, reuse_staging=True)


def gated_slice_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for two slices, and return each run's check results through the first critical failure."""
    feed = read_table(spark, data_dir, "payment_feed")

    def run_slice(slice_name: str) -> DataFrame:
        warehouse = Warehouse.temporary(spark)
        check_filter = F.lit(True)
        try:
            run(
                feed,
                warehouse,
                create_scratch_dir(spark, "reports"),
                NAMED_SLICES[slice_name],
            )
        except QualityGateError as error:
            check_filter = F.col("check_number") <= error.check_number
        results = check_log(warehouse).read().filter(check_filter)
        return results.select(
            F.lit(slice_name).alias("run"),
            "check_number",
            "check_name",
            "severity",
            "observed",
            "passed",
        )

    default_df, three_states_df = run_concurrently(
        spark, [partial(run_slice, "default"), partial(run_slice, "three_states")]
    )
    return default_df.union(three_states_df)


def national_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the full feed with quarantine enabled, and summarize all rows by state and outcome."""
    warehouse = Warehouse.temporary(spark)
    feed = read_table(spark, data_dir, "payment_feed")
    run(feed, warehouse, create_scratch_dir(spark, "reports"), quarantine=True)
    return money_as_double(outcomes_by_state(warehouse))


def revised_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the full feed, merge the revisions, and return the updated reports."""
    warehouse = Warehouse.temporary(spark)
    output_dir = create_scratch_dir(spark, "reports")
    run(
        read_table(spark, data_dir, "payment_feed"),
        warehouse,
        output_dir,
        quarantine=True,
    )
    revise(read_revisions(spark, data_dir), warehouse, output_dir)
    return read_reports(spark, output_dir)


def run_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log after a smoke load, a full load, a pilot load and a revision run."""
    warehouse = Warehouse.temporary(spark)
    feed = read_table(spark, data_dir, "payment_feed")
    load_slice(RunJournal(warehouse), feed, NAMED_SLICES["smoke"])
    load_slice(RunJournal(warehouse), feed)
    load_slice(RunJournal(warehouse), feed, PILOT_SLICE)
    apply_slice_revisions(RunJournal(warehouse), read_revisions(spark, data_dir))
    runs = run_log(warehouse).read().drop("staging_version", "run_id", "written_at")
    return money_as_double(runs.withColumn("states", F.array_join("states", ",")))


def _reports_or_failure(
    source: DataFrame | None, warehouse: Warehouse, reuse_staging: bool = False
) -> DataFrame:
    spark = warehouse.spark
    output_dir = create_scratch_dir(spark, "reports")
    try:
        run(source, warehouse, output_dir, PILOT_SLICE, reuse_staging)
    except QualityGateError as error:
        row = {
            "report": "failed",
            "position": error.check_number,
            "label": error.check_name,
        }
        failure_df = spark.range(1).select(
            *(F.lit(value).alias(name) for name, value in row.items())
        )
        return failure_df.to(StructType.fromDDL(COMBINED_REPORT_SCHEMA))
    return read_reports(spark, output_dir)
