"""Parallel reader for CSV files of any size and column layout, including files with multiline fields.

Spark splits the files into lines. Record boundaries are then derived from each line's quote-state transition: whether
it ends inside quotes when starting outside them, and when starting inside. Transitions are composed within each chunk
of lines (the ``stretch`` column), then across chunks. Only the text of headers and multiline records is shuffled, and
only header text is written to scratch storage.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join, lookup_join_summary
from ledgerlight.operators.ranking import number_rows
from ledgerlight.session import setting
from ledgerlight.sources.csv_records import (
    QUOTED_TEXT,
    as_feed,
    field_pattern,
    one_field,
    with_layout,
)
from ledgerlight.storage.scratch import materialize, release_materialized

# A larger record indicates an unclosed quote, which would consume the rest of the file.
MAX_RECORD_BYTES = 256 << 20

# Scans by quote rather than by field. A quote opens a field only after a comma or at the start of the line.
_OPEN_QUOTE_PATTERN = rf'[^"]*+(?:(?:(?!\A)(?<!,)"|"{QUOTED_TEXT}")[^"]*+)*+"'
_QUOTE_STATE_PATTERNS = {
    "from_outside": rf"\A{_OPEN_QUOTE_PATTERN}",
    "from_inside": rf'\A{QUOTED_TEXT}(?:\z|"{_OPEN_QUOTE_PATTERN})',
}
_CHUNK_KEY = ["file", "split", "stretch"]
_CHUNK_BITS = 16
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


class CsvSource(NamedTuple):
    """A lazily parsed ``feed`` of CSV records (see ``as_feed``) and the total record count."""

    feed: DataFrame
    records: int


class FieldFilter(NamedTuple):
    """A predicate on the raw value of one feed column. Missing fields are treated as empty strings."""

    column: str
    accepts: Callable[[Column], Column]


def read_csv_feed(
    spark: SparkSession,
    path: str,
    keep: Column | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return the ``open_csv`` rows matching ``keep``, materialized to scratch storage so the CSV is parsed once."""
    with open_csv(spark, path, max_record_bytes) as source:
        return materialize(source.feed if keep is None else source.feed.filter(keep))


@contextmanager
def open_csv(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    only: FieldFilter | None = None,
) -> Iterator[CsvSource]:
    """Open a file, directory or glob using each file's own header. The feed is valid only inside the ``with`` block.

    ``file_id`` numbers files in path order and ``feed_seq`` numbers records within each file, both starting at 1.
    Blank lines are skipped. All non-hidden files are read, regardless of name.

    Records rejected by ``only`` are still numbered and counted, but are dropped before being split into fields.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    # Line IDs are stable across scans only if the input splits do not depend on the number of live executors.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with setting(spark, _MIN_PARTITIONS_CONF, min_partitions):
        boundaries = _find_record_boundaries(lines)
        # Materialize this small subset separately so it can be broadcast even when the full table is too large.
        reassembly_boundaries = materialize(
            boundaries.filter("spanning != 0 OR before = 0")
        )
        lines_to_reassemble = _assign_lines_to_records(
            lines, reassembly_boundaries
        ).filter("spanning OR feed_seq = 0")
        lines_with_size = lines_to_reassemble.withColumn(
            "size", F.octet_length("value") + 1
        )
        line_metadata = materialize(
            lines_with_size.withColumn(
                "value", F.when(F.col("feed_seq") == 0, F.col("value"))
            )
        )
        try:
            _validate_record_size(line_metadata, max_record_bytes)
            headers = _reassemble_records(
                line_metadata.filter("feed_seq = 0")
            ).selectExpr("file", "file_id", "record AS header")
            reassembled = _reassemble_records(lines_to_reassemble)
            if only:
                pattern = field_pattern(F.col("layout.places")[0]).alias("pattern")
                patterns = materialize(
                    with_layout(headers, [only.column]).select("file", pattern)
                )
                lines = _apply_field_filter(
                    lines, _record(F.col("value")), patterns, only
                )
                reassembled = _apply_field_filter(
                    reassembled, F.col("record"), patterns, only
                )
            single_line_records = (
                _assign_lines_to_records(lines, boundaries)
                .filter("NOT spanning")
                .select("file_id", "feed_seq", _record(F.col("value")))
            )
            records = single_line_records.union(reassembled.drop("file")).filter(
                "feed_seq > 0"
            )
            layouts = with_layout(headers.drop("file"))
            yield CsvSource(
                as_feed(lookup_join_summary(records, layouts, ["file_id"])),
                _count_records(boundaries),
            )
        finally:
            release_materialized(boundaries, reassembly_boundaries, line_metadata)


def _apply_field_filter(
    df: DataFrame, record: Column, patterns: DataFrame, only: FieldFilter
) -> DataFrame:
    """Filter rows on a single field, extracted from each record with its file's ``pattern``."""
    field = F.coalesce(one_field(record, F.col("pattern")), F.lit(""))
    return (
        lookup_join(df, patterns, ["file"], "inner")
        .filter(only.accepts(field))
        .drop("pattern")
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote-state transitions cumulatively over ``window``, for both possible start states.

    A transition preserves the state, toggles it, or resets it to a constant. The current state is therefore the value
    of the last reset, flipped once for each toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside, from_inside, toggled = map(F.col, (*_QUOTE_STATE_PATTERNS, "swapped"))
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != toggled), ignorenulls=True
    ).over(running_window)
    end_states = {
        name: F.coalesce(last_reset, F.lit(name == "from_inside")) != toggled
        for name in _QUOTE_STATE_PATTERNS
    }
    return transitions.withColumn(
        "swapped", F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    ).withColumns(end_states)


def _collapse_non_quote_text(line: Column) -> Column:
    """Collapse each run of non-quote text to one character that indicates whether it ends in a comma.

    Nothing else affects the quote state, and splitting on a single character is much faster than regex matching.
    """

    def collapse_segment(segment: Column) -> Column:
        return F.when(segment.endswith(","), ",").when(segment != "", "x").otherwise("")

    return F.array_join(F.transform(F.split(line, '"'), collapse_segment), '"')


def _find_record_boundaries(lines: DataFrame) -> DataFrame:
    """Compute record boundaries for each ``group`` of 64 lines.

    ``before`` counts the records that start earlier in the file. The ``starts`` and ``spanning`` bitmasks flag lines
    that start a record and lines that belong to a multiline record.
    """
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line")
    transitions = lines.withColumn(
        "quotes", _collapse_non_quote_text(F.col("value"))
    ).select(
        "file",
        "split",
        F.shiftright("line", _CHUNK_BITS).alias("stretch"),
        "line",
        F.col("value").isin("", "\r").alias("blank"),
        *(
            F.col("quotes").rlike(pattern).alias(name)
            for name, pattern in _QUOTE_STATE_PATTERNS.items()
        ),
    )
    start_flags = {
        f"starts_{name}": ~F.col("blank")
        & ~F.lag(name, 1, name == "from_inside").over(chunk_window)
        for name in _QUOTE_STATE_PATTERNS
    }
    quote_states = materialize(
        _compose_transitions(transitions, chunk_window).withColumns(start_flags)
    )

    file_window = Window.partitionBy("file").orderBy("split", "stretch")
    chunk_summaries = quote_states.groupBy(*_CHUNK_KEY).agg(
        *(F.max_by(name, "line").alias(name) for name in _QUOTE_STATE_PATTERNS),
        *(F.count_if(name).alias(name) for name in start_flags),
    )
    chunks = materialize(
        _compose_transitions(chunk_summaries, file_window)
        .withColumn("is_open", F.lag("from_outside", 1, False).over(file_window))
        .select(
            *_CHUNK_KEY,
            "is_open",
            (
                F.sum(_select_by_start_state("starts_")).over(file_window)
                - _select_by_start_state("starts_")
            ).alias("before"),
        )
    )
    file_ids = number_rows(chunks.select("file").distinct(), ["file"]).selectExpr(
        "file", "position AS file_id"
    )

    def build_bitmask(flag: Column) -> Column:
        return F.bit_or(
            F.call_function(
                "shiftleft", flag.cast("long"), (F.col("line") % 64).cast("int")
            )
        )

    line_groups = (
        quote_states.join(chunks.join(file_ids, "file"), _CHUNK_KEY)
        .groupBy(
            *_CHUNK_KEY, "file_id", "before", F.shiftright("line", 6).alias("group")
        )
        .agg(
            build_bitmask(_select_by_start_state("starts_")).alias("starts"),
            build_bitmask(
                _select_by_start_state("")
                | ~(_select_by_start_state("starts_") | F.col("blank"))
            ).alias("spanning"),
        )
    )
    offset_in_chunk = F.sum(F.bit_count("starts")).over(
        Window.partitionBy(*_CHUNK_KEY).orderBy("group")
    ) - F.bit_count("starts")
    boundaries = materialize(
        line_groups.withColumn("before", F.col("before") + offset_in_chunk).drop(
            "stretch"
        )
    )
    release_materialized(quote_states, chunks)
    return boundaries


def _select_by_start_state(prefix: str) -> Column:
    """Select the column variant that matches the chunk's actual starting quote state."""
    return F.when(F.col("is_open"), F.col(f"{prefix}from_inside")).otherwise(
        F.col(f"{prefix}from_outside")
    )


def _assign_lines_to_records(lines: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the lines that belong to a record, tagged with that record's ``feed_seq`` (0 for the header)."""
    joined = lookup_join(
        lines.withColumn("group", F.shiftright("line", 6)),
        boundaries,
        ["file", "split", "group"],
        "inner",
    )
    # Shift this line's bit into the sign position, discarding the bits of later lines.
    starts_mask, multiline_mask = (
        F.expr(f"shiftleft({name}, CAST(63 - line % 64 AS INT))")
        for name in ("starts", "spanning")
    )
    return joined.select(
        "file",
        "file_id",
        (F.col("before") + F.bit_count(starts_mask) - 1).alias("feed_seq"),
        "split",
        "line",
        "value",
        (starts_mask < 0).alias("starts"),
        (multiline_mask < 0).alias("spanning"),
    ).filter("starts OR spanning")


def _count_records(boundaries: DataFrame) -> int:
    """Count the records, excluding headers."""
    return (
        boundaries.selectExpr(
            "sum(bit_count(starts)) - count_if(before = 0 AND starts != 0)"
        ).first()[0]
        or 0
    )


def _validate_record_size(lines: DataFrame, max_bytes: int) -> None:
    """Raise ``ValueError`` if the total ``size`` of a record's lines exceeds ``max_bytes``, to protect task memory."""
    record_sizes = lines.groupBy("file_id", "feed_seq").agg(F.sum("size").alias("size"))
    if oversized := record_sizes.filter(F.col("size") > max_bytes).first():
        location = f"Record {oversized['feed_seq']} of file {oversized['file_id']}"
        raise ValueError(
            f"{location} has {oversized['size']} bytes, so one of its quotes is probably never closed"
        )


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate each record's lines in file order."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "value")))[
        "value"
    ]
    return lines.groupBy("file", "file_id", "feed_seq").agg(
        _record(F.array_join(sorted_lines, "\n"))
    )


def _record(text: Column) -> Column:
    return (
        F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", ""))
        .otherwise(text)
        .alias("record")
    )
