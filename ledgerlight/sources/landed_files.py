"""Parse landed CSV files (plain or gzip) stored as rows of ``file_id`` (load order), ``file_name`` and ``content``.

Spark cannot decompress a binary column, so one Python step does that and finds record boundaries, block by block.
Fields are split in the JVM, with no shuffle. For files too large for a single binary value, see ``csv_feed``.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.ranking import number_rows
from ledgerlight.schema import AMOUNT, KNOWN_SOURCES, MAPPED_SOURCES
from ledgerlight.sources.csv_records import (
    QUOTED_TEXT,
    as_feed,
    header_names,
    name_list,
    split_fields,
    with_layout,
)
from ledgerlight.storage.scratch import materialize
from ledgerlight.tasks import map_batches

BLOCK_SIZE = 1 << 20

# Columns a file must have for its records to be filtered by state and staged.
REQUIRED_SOURCES = ("record_id", "recipient_state", AMOUNT)

# Captures a record and its line terminator, which is empty only at the end of the input.
_RECORD_PATTERN = re.compile(
    rf'((?:[^"\r\n]++|(?<![^,\n])"{QUOTED_TEXT}"?+|"|\r(?!\n))++)(\r?\n|\Z)'
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "header": pa.string(),
        "first_record": pa.int64(),
        "records": pa.list_(pa.string()),
    }
)


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all non-hidden files in a directory, numbered in path order. Fails on files of 2 GB or more."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    file_ids = materialize(number_rows(files.select("path"), ["path"]))
    return files.join(file_ids, "path").selectExpr(
        "position AS file_id", "path AS file_name", "content"
    )


def scan_files(
    files: DataFrame,
    columns: Sequence[str] = KNOWN_SOURCES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Parse the files into a feed (see ``as_feed``), with ``feed_seq`` starting at 1 in each file."""
    blocks = with_layout(_read_blocks(files, block_size), columns)
    records = blocks.select(
        "file_id",
        "first_record",
        "layout",
        F.posexplode("records").alias("place", "record"),
    )
    return as_feed(
        records.withColumn("feed_seq", F.col("first_record") + F.col("place")), columns
    )


def check_headers(files: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """For each file, compare the header to the published schema and count records with too few or too many fields."""

    def format_column_list(columns: Column) -> Column:
        return F.array_join(F.sort_array(columns), ",")

    def count_ragged_records(sign: int) -> Column:
        return F.sum(
            F.size(
                F.filter(
                    "widths",
                    lambda field_count: F.signum(field_count - F.size("names")) == sign,
                )
            )
        )

    field_counts = F.transform("records", lambda record: F.size(split_fields(record)))
    return (
        _read_blocks(files, block_size)
        .select("file_id", header_names().alias("names"), field_counts.alias("widths"))
        .groupBy("file_id", "names")
        .agg(
            count_ragged_records(-1).alias("short_records"),
            count_ragged_records(1).alias("long_records"),
        )
        .select(
            "file_id",
            F.size("names").alias("column_count"),
            format_column_list(
                F.array_except(name_list(list(MAPPED_SOURCES.values())), "names")
            ).alias("missing_columns"),
            format_column_list(F.array_except("names", name_list(KNOWN_SOURCES))).alias(
                "unknown_columns"
            ),
            "short_records",
            "long_records",
            (F.size(F.array_except(name_list(REQUIRED_SOURCES), "names")) == 0).alias(
                "loadable"
            ),
        )
    )


def read_records(
    content: bytes, compressed: bool, block_size: int = BLOCK_SIZE
) -> Iterator[list[str]]:
    """Yield a file's records, without line terminators, in blocks of about ``block_size`` characters."""
    byte_stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if compressed
        else io.BytesIO(content)
    )
    text_stream = io.TextIOWrapper(
        byte_stream, encoding="utf-8-sig", errors="replace", newline=""
    )
    buffer = text_stream.read(block_size)
    while next_block := text_stream.read(max(block_size, len(buffer) // 2)):
        matches = _RECORD_PATTERN.findall(buffer)
        buffer = (
            matches.pop()[0] if matches and not matches[-1][1] else ""
        ) + next_block
        yield [record for record, _ in matches]
    yield [record for record, _ in _RECORD_PATTERN.findall(buffer)]


def _read_blocks(files: DataFrame, block_size: int) -> DataFrame:
    schema = "file_id bigint, header string, first_record bigint, records array<string>"
    return map_batches(
        files.select("file_id", "file_name", "content"),
        _split_into_blocks,
        schema,
        block_size=block_size,
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of records, including the file's header. An empty file still yields one row."""
    for file_id, file_name, content in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        header, first_record_number = None, 1
        for records in filter(
            None,
            read_records(
                content.as_py(), file_name.as_py().lower().endswith(".gz"), block_size
            ),
        ):
            header = header or records.pop(0)
            yield pa.record_batch(
                [[file_id.as_py()], [header], [first_record_number], [records]],
                _BLOCK_SCHEMA,
            )
            first_record_number += len(records)
        if header is None:
            yield pa.record_batch(
                [[file_id.as_py()], [None], [first_record_number], [[]]], _BLOCK_SCHEMA
            )
