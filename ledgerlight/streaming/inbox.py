"""Helpers for running file-source streams over a landing directory."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerlight.storage.filesystem import find_files
from ledgerlight.storage.parquet import create_parquet_writer
from ledgerlight.storage.scratch import create_scratch_dir
from ledgerlight.storage.warehouse import Warehouse

_MIN_ROWS_PER_FILE = 10_000


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream with a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_messages(
    revisions: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``revision_seq``. Keep the input narrow, as all columns pass through Python.

    By default every sequence number stays in the state store, so no row is dropped as late. If the publisher
    guarantees a ``max_delay`` (such as "90 days"), a watermark evicts older entries and bounds the state size.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["revision_seq"], return_index=True)[1])

    # Streaming deduplication has no map-side step, so it would shuffle every copy of a message to a single task.
    locally_deduped = revisions.mapInArrow(deduplicate_batches, revisions.schema)
    if max_delay is None:
        return locally_deduped.dropDuplicates(["revision_seq"])
    return locally_deduped.withWatermark(
        "received_at", max_delay
    ).dropDuplicatesWithinWatermark(["revision_seq"])


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str
) -> None:
    """Process all available data, then stop. The next call resumes from a checkpoint stored in the warehouse."""
    checkpoint_path = f"{warehouse.path}/stream_progress/{job_name}"
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    df: DataFrame,
    order_column: str,
    job: Callable[[DataFrame], None],
    batches_per_run: int = 2,
) -> None:
    """Replay a stored table through a streaming job in two runs, split at the approximate median of ``order_column``.

    Used to backfill a new streaming job. The second run is a real restart from the checkpoint.
    Batch size scales with the backlog while the batch count stays fixed, because each batch may scan a stored table.
    """
    spark = df.sparkSession
    inbox_dir = create_scratch_dir(spark, "inbox")
    row_count, median = df.agg(
        F.count("*"), F.percentile_approx(order_column, 0.5)
    ).first()
    rows_per_batch = ceil(row_count / (2 * batches_per_run))
    # A file is usually read by a single task, so a large batch needs one file per core.
    files_per_batch = max(
        1,
        min(
            rows_per_batch // _MIN_ROWS_PER_FILE, spark.sparkContext.defaultParallelism
        ),
    )
    rows_per_file = ceil(rows_per_batch / files_per_batch)
    files_seen = 0
    for split_df in (
        df.filter(F.col(order_column) <= median),
        df.filter(F.col(order_column) > median),
    ):
        create_parquet_writer(split_df).mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).save(inbox_dir)
        new_file_count = len(find_files(spark, inbox_dir, "*.parquet")) - files_seen
        files_seen += new_file_count
        job(
            read_inbox(
                spark,
                inbox_dir,
                df.schema,
                max(1, ceil(new_file_count / batches_per_run)),
            )
        )
