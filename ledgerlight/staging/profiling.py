"""Raw feed profiling before a load: column statistics and the data that parsing and deduplication will drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.text import trim_to_null, quoted
from ledgerlight.schema import AMOUNT, STAGED_VALUES
from ledgerlight.staging.records import (
    PARSERS,
    parse_feed,
    raw_values,
    text_columns,
    usable_id,
)
from ledgerlight.storage.scratch import materialize


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile each string column's completeness, padding, exact cardinality and most frequent value in one scan."""
    column_names = text_columns(feed)
    unpivoted_df = feed.select(
        F.posexplode(F.array(*map(quoted, column_names))).alias("place", "raw")
    ).dropna()
    # Aggregate the raw values first so that far fewer need cleaning.
    padded_count = F.when(F.col("value") != F.col("raw"), F.col("count"))
    value_counts_df = (
        unpivoted_df.groupBy("place", "raw")
        .count()
        .withColumn("value", trim_to_null("raw"))
        .groupBy("place", "value")
        .agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("rows"),
            F.sum(padded_count).alias("padded"),
        )
        .filter(F.col("rows") > 0)
    )
    column_stats_df = value_counts_df.groupBy("place").agg(
        F.sum("rows").alias("present"),
        F.sum("padded").alias("padded_count"),
        F.count("*").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.struct(-F.col("rows"), "value"))["value"].alias("top_value"),
        F.max("rows").alias("top_count"),
    )
    all_columns_df = (
        feed.groupBy()
        .count()
        .select(
            "count", F.posexplode(F.lit(column_names)).alias("place", "column_name")
        )
    )
    return (
        all_columns_df.join(column_stats_df, "place", "left")
        .fillna(0, ["present", "padded_count", "distinct_count", "top_count"])
        .withColumn("missing_count", F.col("count") - F.col("present"))
        .select(
            "column_name",
            "missing_count",
            "padded_count",
            "distinct_count",
            "max_length",
            "top_value",
            "top_count",
        )
    )


def profile_unparsed_formats(feed: DataFrame) -> DataFrame:
    """Summarize the formats of non-blank amounts, counts, years and dates that fail to parse.

    ``shape`` masks each run of digits as 9 and each run of letters as A, so '$1,005.00' becomes '$9,9.9'. A frequent
    format is worth supporting in the parsers or reporting to the publisher.
    """
    raw_cols = raw_values(feed)
    unparsed_values = F.array(
        *(
            F.when(parse(raw_cols[name]).isNull(), raw_cols[name])
            for name, parse in PARSERS.items()
        )
    )
    format_mask = F.regexp_replace(
        F.regexp_replace("value", "[A-Za-z]+", "A"), "[0-9]+", "9"
    )
    return (
        feed.select(
            F.explode(F.map_from_arrays(F.lit(list(PARSERS)), unparsed_values)).alias(
                "column_name", "raw"
            )
        )
        .select("column_name", trim_to_null("raw").alias("value"))
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_name", format_mask.alias("shape"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min_by("value", F.struct(-F.col("rows"), "value")).alias(
                "commonest_value"
            ),
        )
    )


def profile_duplicates(feed: DataFrame) -> DataFrame:
    """For each id with multiple usable rows, count its distinct versions and list the columns that differ.

    Duplicate ids are found first with a two-column scan, so only their rows are fully parsed.
    """
    keyed_df = feed.withColumn("_record", usable_id(feed))
    duplicate_ids_df = materialize(
        keyed_df.groupBy("_record")
        .count()
        .filter("count > 1")
        .select("_record")
        .dropna()
    )
    versions_df = (
        parse_feed(
            keyed_df.join(duplicate_ids_df, "_record", "left_semi").drop("_record")
        )
        .groupBy("record_id", *STAGED_VALUES)
        .agg(F.count("*").alias("copies"), F.min("feed_seq").alias("kept_seq"))
    )
    conflict_exprs = (
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(STAGED_VALUES)
    )
    return versions_df.groupBy("record_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("kept_seq").alias("kept_seq"),
        F.expr(f"concat_ws(',', {', '.join(conflict_exprs)})").alias(
            "differing_columns"
        ),
        (F.max(AMOUNT) - F.min(AMOUNT)).alias("amount_spread"),
    )
