"""Extract selected states from a published file, for teams that do not need or cannot store the full dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.schema import KNOWN_SOURCES, UNKNOWN_FIELDS
from ledgerlight.sources.csv_feed import FieldFilter, open_csv
from ledgerlight.staging.slicing import StateSlice
from ledgerlight.storage.parquet import create_parquet_writer

log = logging.getLogger(__name__)


def extract_states(
    spark: SparkSession, path: str, states: tuple[str, ...], output_dir: str
) -> DataFrame:
    """Write the CSV records for the given states to a new Parquet directory and read them back as a feed.

    All matching records are kept, valid or not, with columns as raw strings and empty strings converted to null.
    ``feed_seq`` is the record's position in the unfiltered source file. Records from other states are never written to
    any table, even in scratch storage. Logs the number of records read and the number kept per state.
    """
    state_slice = StateSlice(states)
    with open_csv(
        spark, path, only=FieldFilter("recipient_state", state_slice.has_state)
    ) as source:
        value_exprs = (f"nullif({name}, '') AS {name}" for name in KNOWN_SOURCES)
        filtered_df = source.feed.selectExpr(
            "file_id", "feed_seq", *value_exprs, UNKNOWN_FIELDS
        )
        create_parquet_writer(filtered_df).save(output_dir)
    output_df = spark.read.schema(filtered_df.schema).parquet(output_dir)
    counts_by_state = dict(
        output_df.groupBy(F.upper("recipient_state")).count().collect()
    )
    state_summary = ", ".join(
        f"{counts_by_state.get(state, 0)} of {state}" for state in state_slice.wanted
    )
    log.info("Read %d records and kept %s", source.records, state_summary)
    return output_df
