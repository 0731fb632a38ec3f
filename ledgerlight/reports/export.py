"""Write the standard reports as CSV and read them back. Each output is a directory with one CSV file and header row."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.functions.text import safe_partition_value
from ledgerlight.reports.distribution import amount_histogram
from ledgerlight.reports.rankings import specialty_series
from ledgerlight.reports.standard import StandardReports
from ledgerlight.session import run_concurrently
from ledgerlight.storage.filesystem import find_files, replace_output

_TOTALS_SCHEMA = "payment_count bigint, total_payment_amount decimal(38,2)"
REPORT_SCHEMAS = {
    "top_manufacturers": f"manufacturer_name string, {_TOTALS_SCHEMA}, avg_payment_amount decimal(38,2)",
    "payment_by_nature": f"nature_of_payment string, {_TOTALS_SCHEMA}, avg_payment_amount decimal(38,2)",
    "payment_concentration": (
        "payments_in_top_1pct bigint, top_1pct_amount decimal(38,2), percent_of_total_amount decimal(5,2)"
    ),
    "top_products": (
        "product_name string, product_type string, payment_count bigint, total_associated_amount decimal(38,2)"
    ),
    "top_specialties": f"primary_specialty string, {_TOTALS_SCHEMA}",
}
OUTPUTS = (*REPORT_SCHEMAS, "specialty_series", "amount_histogram")

# Common schema for all five reports, and the mapping from report-specific column names to it.
COMBINED_REPORT_SCHEMA = (
    "report string, position int, label string, product_type string, payment_count bigint, amount double, "
    "avg_amount double, percent_of_total double"
)
_COMMON_COLUMN_NAMES = {
    "manufacturer_name": "label",
    "nature_of_payment": "label",
    "product_name": "label",
    "primary_specialty": "label",
    "payments_in_top_1pct": "payment_count",
    "total_payment_amount": "amount",
    "total_associated_amount": "amount",
    "top_1pct_amount": "amount",
    "avg_payment_amount": "avg_amount",
    "percent_of_total_amount": "percent_of_total",
}

# Escape quotes by doubling, preserve whitespace and use a fixed line separator so that any text round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_reports(standard_reports: StandardReports, output_dir: str) -> None:
    """Write the five reports and the two chart tables, overwriting existing output.

    Each query ends in a top-k or a global aggregate, so it is already a single sorted partition and writes one file.
    """
    spark = standard_reports.payments.sparkSession

    def write_csv(name: str, df: DataFrame) -> None:
        replace_output(spark, _csv_writer(df), f"{output_dir}/{name}")

    def write_report(name: str, df: DataFrame) -> None:
        write_csv(name, df)
        if name == "top_specialties":
            write_csv(
                "specialty_series",
                specialty_series(read_report(spark, output_dir, name)),
            )

    def write_histogram() -> None:
        write_csv("amount_histogram", amount_histogram(standard_reports.payments))

    run_concurrently(
        spark,
        [
            write_histogram,
            *(
                partial(write_report, *report)
                for report in standard_reports.reports().items()
            ),
        ],
    )


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an exported report, adding its row number as ``position``. A single task reads the file in order."""
    df = (
        spark.read.schema(REPORT_SCHEMAS[name])
        .options(**_CSV_OPTIONS)
        .csv(f"{output_dir}/{name}")
    )
    return df.withColumn("position", (F.monotonically_increasing_id() + 1).cast("int"))


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the five exported reports into one DataFrame with ``COMBINED_REPORT_SCHEMA``."""
    return _union_reports(
        {name: read_report(spark, output_dir, name) for name in REPORT_SCHEMAS}
    )


def missing_outputs(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the names of outputs that have no CSV files, or only zero-byte ones."""
    return [
        name
        for name in OUTPUTS
        if not any(find_files(spark, f"{output_dir}/{name}", "*.csv").values())
    ]


def export_state_reports(standard_reports: StandardReports, output_dir: str) -> None:
    """Write the five reports partitioned by state, one file per state, overwriting all existing partitions."""
    reports = standard_reports.reports(by=["state"])
    reports["payment_concentration"] = reports["payment_concentration"].withColumn(
        "position", F.lit(1)
    )
    df = (
        _union_reports(reports, by=["state"])
        .dropna(subset=["state"])
        .withColumn("state_code", safe_partition_value("state"))
        .repartition("state_code")
        .sortWithinPartitions("state_code", "report", "position")
    )
    replace_output(
        df.sparkSession,
        _csv_writer(df).partitionBy("state_code"),
        f"{output_dir}/states",
    )


def read_state_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported reports for all states, with ``state`` followed by the ``COMBINED_REPORT_SCHEMA`` columns."""
    reader = spark.read.schema(f"state string, {COMBINED_REPORT_SCHEMA}").options(
        recursiveFileLookup=True, **_CSV_OPTIONS
    )
    return reader.csv(f"{output_dir}/states")


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(**_CSV_OPTIONS)


def _union_reports(
    reports: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    schema = StructType.fromDDL(
        "".join(f"{name} string, " for name in by) + COMBINED_REPORT_SCHEMA
    )
    renamed_dfs = (
        df.toDF(
            *(_COMMON_COLUMN_NAMES.get(column, column) for column in df.columns)
        ).withColumn("report", F.lit(name))
        for name, df in reports.items()
    )
    return reduce(DataFrame.union, (df.to(schema) for df in renamed_dfs))
