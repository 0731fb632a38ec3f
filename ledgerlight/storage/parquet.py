"""Shared Parquet writer options."""

from pyspark.sql import DataFrame, DataFrameWriter


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that records min/max statistics for numbers, dates and ids, but not other string columns.

    Each file spans nearly the full range of names and categories, so their statistics do not help with data
    skipping, and computing them takes about a fifth of the time of a wide load.
    """
    descriptive_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and not name.endswith("_id")
    ]
    disabled_options = [
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{name}" for name in descriptive_cols),
    ]
    return df.write.format("parquet").options(**dict.fromkeys(disabled_options, False))
