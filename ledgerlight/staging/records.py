"""Parse, validate and deduplicate feed rows into staged records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.caching import built_once
from ledgerlight.functions.parsing import parse_amount, parse_date, parse_integer
from ledgerlight.functions.rules import failed_rules
from ledgerlight.functions.text import trim_to_null, quoted
from ledgerlight.operators.dedup import keep_first
from ledgerlight.operators.joins import split_by_keys
from ledgerlight.schema import AMOUNT, ARRIVAL_COLUMNS, MAPPED_SOURCES, UNKNOWN_FIELDS
from ledgerlight.sources.dataset import read_table
from ledgerlight.storage.scratch import materialize

PARSERS = {
    AMOUNT: parse_amount,
    "number_of_payments": parse_integer,
    "program_year": parse_integer,
    "date_of_payment": parse_date,
    "payment_publication_date": parse_date,
}
PARSED_COLUMNS = tuple(PARSERS)
_DQ_COLUMNS = ("dq_flags", "raw_payload")


def text_columns(feed: DataFrame) -> list[str]:
    """Return the names of the string columns, which hold the published data. The rest are ingestion metadata."""
    return [name for name, dtype in feed.dtypes if dtype == "string"]


def with_arrival_columns(feed: DataFrame) -> DataFrame:
    """Add ``load_number`` and ``file_id`` if missing, defaulting to a single file in the first load."""
    defaults = {"load_number": "1", "file_id": "0L"}
    missing_exprs = [
        f"{value} AS {name}"
        for name, value in defaults.items()
        if name not in feed.columns
    ]
    return feed.selectExpr("*", *missing_exprs) if missing_exprs else feed


def parse_feed(feed: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Clean, parse and flag every feed row, mapping source columns to their staging names.

    Missing columns are null, non-string columns pass through, and the unmapped source columns in ``also`` are
    cleaned and kept. Flagged rows retain their original values as JSON in ``raw_payload``.
    """
    feed = with_arrival_columns(feed)
    published = _source_columns(feed)
    return feed.select(
        *_passthrough_columns(feed),
        *_parsed_columns(published, tuple(also)).values(),
        *_dq_columns(published),
    )


def stage(
    feed: DataFrame,
    also: Sequence[str] = (),
    by: Sequence[str] = (),
    parse_first: bool = False,
) -> DataFrame:
    """Deduplicate to the earliest usable row per record id and ``by`` group, parsed as in ``parse_feed``.

    An unusable row does not displace a later usable one. The plan is lazy, and reads and cleans only the columns
    used downstream. Flags and payload are computed before the shuffle, so unmapped columns are not shuffled. Values
    other than id and amount are cleaned after it, so that work is parallel even for an unsplittable input file.

    ``parse_first`` returns the same rows but parses everything before the shuffle. Use it when selecting the flags
    and few other columns.
    """
    feed = with_arrival_columns(feed)
    published = _source_columns(feed)
    passthrough_cols = _passthrough_columns(feed)
    # Unusable rows share the null key and are dropped after deduplication. Filtering first would parse every row twice.
    record_id, amount = _id_and_amount(published)
    keyed_df = feed.select("*", record_id.alias("_record"), amount.alias("_amount"))
    precomputed_cols = {
        "record_id": F.col("_record").alias("record_id"),
        AMOUNT: F.col("_amount").alias(AMOUNT),
    }
    parsed_cols = [
        *passthrough_cols,
        *(_parsed_columns(published, tuple(also)) | precomputed_cols).values(),
    ]
    dq_cols = _dq_columns(published)
    if parse_first:
        return keep_first(
            keyed_df.select(*parsed_cols, *dq_cols), [*by, "record_id"], ARRIVAL_COLUMNS
        ).filter(f"{AMOUNT} IS NOT NULL")
    # A struct lets Spark copy the raw row in one block, not field by field. Unused fields are still pruned at the scan.
    unparsed_cols = {*MAPPED_SOURCES.values(), *also} - precomputed_cols.keys()
    struct_fields = [
        *passthrough_cols,
        *(name for name in published if name in unparsed_cols),
        "_amount",
    ]
    row_struct = F.expr(f"struct({', '.join(map(quoted, struct_fields))}) AS _row")
    # The DQ columns must follow the struct. Otherwise, each struct field would double the constraints Spark infers.
    packed_df = keyed_df.select("_record", *by, *ARRIVAL_COLUMNS, row_struct, *dq_cols)
    deduped_df = keep_first(packed_df, [*by, "_record"], ARRIVAL_COLUMNS).select(
        "_record", *_DQ_COLUMNS, "_row.*"
    )
    return deduped_df.filter("_amount IS NOT NULL").select(*parsed_cols, *_DQ_COLUMNS)


def stage_wide(feed: DataFrame) -> DataFrame:
    """Return the same rows as ``stage``, optimized for callers that read most columns.

    The feed is scanned three times. The first scan runs eagerly and reads two columns to find duplicate ids. Only
    rows that may be duplicates are then shuffled and sorted.
    """
    id_counts_df = feed.groupBy(usable_id(feed).alias("record_id")).count()
    unique_df, possible_duplicates_df = split_by_ids(
        feed, materialize(id_counts_df.filter("count > 1"))
    )
    return stage_unique(unique_df).unionByName(stage(possible_duplicates_df))


def stage_unique(feed: DataFrame) -> DataFrame:
    """Return the same rows as ``stage`` without a shuffle. The feed's usable ids must be unique."""
    return parse_feed(feed.filter(usable_id(feed).isNotNull()))


def split_by_ids(feed: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed by usable id into definite non-matches and possible matches of a stored table's ``record_id``."""
    keyed_df = feed.withColumn("_id_hash", F.xxhash64(usable_id(feed)))
    unmatched_df, candidates_df = split_by_keys(
        keyed_df, ids_df.select(F.xxhash64("record_id").alias("_id_hash")), "_id_hash"
    )
    return unmatched_df.drop("_id_hash"), candidates_df.drop("_id_hash")


def staged_feed(
    spark: SparkSession,
    data_dir: str,
    also: Sequence[str] = (),
    parse_first: bool = False,
) -> DataFrame:
    """Read the current feed from ``data_dir`` and return its staged records."""
    return stage(
        read_table(spark, data_dir, "payment_feed"), also, parse_first=parse_first
    )


def source_fields(staged_df: DataFrame) -> DataFrame:
    """Explode each flagged record's payload into one row per field, with its source file and record number."""
    fields = F.explode(F.from_json("raw_payload", "map<string, string>")).alias(
        "field_name", "field_value"
    )
    flagged_df = staged_df.filter(F.col("raw_payload").isNotNull())
    return flagged_df.select(
        "record_id",
        fields,
        "dq_flags",
        "file_id",
        F.col("feed_seq").alias("record_number"),
    )


def usable_id(feed: DataFrame) -> Column:
    """Return a raw row's cleaned record id, or null if its amount is missing or fails to parse."""
    return _id_and_amount(_source_columns(feed))[0]


def raw_values(feed: DataFrame) -> dict[str, Column]:
    """Map each staging name to its raw source column, or to null if the feed lacks that column."""
    return _raw_values(_source_columns(feed))


def _source_columns(feed: DataFrame) -> tuple[str, ...]:
    return (
        *text_columns(feed),
        *(name for name in feed.columns if name == UNKNOWN_FIELDS),
    )


def _passthrough_columns(feed: DataFrame) -> list[str]:
    published = _source_columns(feed)
    return [name for name in feed.columns if name not in published]


@built_once
def _raw_values(published: tuple[str, ...]) -> dict[str, Column]:
    return {
        name: F.col(source) if source in published else _null_string()
        for name, source in MAPPED_SOURCES.items()
    }


@built_once
def _id_and_amount(published: tuple[str, ...]) -> tuple[Column, Column]:
    """Return the parsed record id and amount. If either is null, both are null."""
    parsed_cols = _parsed_columns(published, ())
    record_id = parsed_cols["record_id"]
    amount = parsed_cols[AMOUNT]
    return F.when(amount.isNotNull(), record_id), F.when(record_id.isNotNull(), amount)


@built_once
def _parsed_columns(
    published: tuple[str, ...], also: tuple[str, ...]
) -> dict[str, Column]:
    """Map each staging name to its cleaned and typed column expression."""
    column_mapping = MAPPED_SOURCES | dict(zip(also, also))
    return {
        name: _parse_column(name, source if source in published else None)
        for name, source in column_mapping.items()
    }


@built_once
def _parse_column(name: str, source: str | None) -> Column:
    if name in PARSERS:
        return PARSERS[name](F.col(source) if source else _null_string()).alias(name)
    return (trim_to_null(source) if source else _null_string()).alias(name)


@built_once
def _dq_columns(published: tuple[str, ...]) -> tuple[Column, Column]:
    """Build the ``dq_flags`` and ``raw_payload`` columns. Both are null for rows that pass every rule."""
    violations = failed_rules(_raw_values(published))
    is_flagged = violations != ""
    return F.when(is_flagged, violations).alias("dq_flags"), F.when(
        is_flagged, _row_to_json(published)
    ).alias("raw_payload")


def _row_to_json(published: tuple[str, ...]) -> Column:
    """Serialize a source row to JSON. CSV rows include only their own fields; table rows include all source columns."""
    quoted_names = [quoted(name) for name in published if name != UNKNOWN_FIELDS]
    if UNKNOWN_FIELDS not in published:
        return F.to_json(
            F.expr(
                "struct("
                + ", ".join(f"coalesce({name}, '') AS {name}" for name in quoted_names)
                + ")"
            )
        )
    known_json = F.to_json(
        F.expr(f"struct({', '.join(quoted_names)})"), {"ignoreNullFields": "true"}
    )
    fields = F.map_concat(
        F.from_json(known_json, "map<string, string>"),
        F.coalesce(UNKNOWN_FIELDS, F.create_map()),
    )
    return F.to_json(F.map_filter(fields, lambda _, value: value.isNotNull()))


@built_once
def _null_string() -> Column:
    return F.lit(None).cast("string")
