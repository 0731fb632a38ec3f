"""Exact row numbers, ranks and running totals without a window over an entire group.

A window sends each group to a single task. These operators split the sort order into ranges, compute within each
range, and add an offset for the preceding ranges from a summary with one row per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import floor_divide, ceil_divide
from ledgerlight.operators.joins import lookup_join, lookup_join_summary
from ledgerlight.storage.scratch import materialize

# The bounds of each logarithmic band differ by about 1.6%, which gives fewer than 3,000 bands up to 2^63.
_BANDS_PER_LOG_UNIT = 64


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``. The sort order must have no ties.

    Rows are range partitioned and sorted, then materialized, because re-evaluating the sort could sample
    different partition boundaries.
    """
    sort_keys = [*by, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_stretch": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(*by, "_stretch")
        .agg(F.max("_row").alias("last_row"), F.count("*").alias("size"))
        .select(
            *by,
            "_stretch",
            (
                F.sum("size").over(group_window.orderBy("_stretch")) - F.col("last_row")
            ).alias("_offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    with_offsets = lookup_join_summary(partitioned, offsets, [*by, "_stretch"], "inner")
    return with_offsets.withColumn("position", F.col("_row") + F.col("_offset")).drop(
        "_stretch", "_row", "_offset"
    )


def equal_count_bucket(num_buckets: int) -> Column:
    """Compute SQL's ``ntile`` on the output of ``number_rows``. Remainder rows go one each to the leading buckets."""
    row_index = F.col("position") - 1
    bucket_size = floor_divide(F.col("group_size"), num_buckets)
    remainder = F.col("group_size") % num_buckets
    in_leading_bucket = row_index < remainder * (bucket_size + 1)
    bucket_index = F.when(
        in_leading_bucket, floor_divide(row_index, bucket_size + 1)
    ).otherwise(floor_divide(row_index - remainder, bucket_size))
    return (bucket_index + 1).cast("int")


def running_totals(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_overall`` for each of ``sum_cols``.

    ``order_col`` must be numeric, non-null and unique within each group. Its values are split into logarithmic bands,
    which need no sampling, so the plan stays lazy.
    """
    band = F.floor(
        F.signum(order_col)
        * F.log1p(F.abs(F.col(order_col).cast("double")))
        * _BANDS_PER_LOG_UNIT
    )
    banded = df.withColumn("_stretch", F.struct(*by, band.alias("band")))
    group_window = Window.partitionBy(*(F.col("_stretch")[name] for name in by))
    offsets = (
        banded.groupBy("_stretch")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_stretch",
            *(
                (
                    F.sum(name).over(group_window.orderBy("_stretch")) - F.col(name)
                ).alias(f"{name}_so_far")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in sum_cols
            ),
        )
    )
    band_window = (
        Window.partitionBy("_stretch")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(band_window)
        for name in sum_cols
    }
    return banded.join(offsets, "_stretch").withColumns(running_sums).drop("_stretch")


def value_distribution(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact distribution of a non-null numeric column, with one row per group and distinct value.

    ``ties`` counts the rows with that value, and ``below`` and ``above`` count those with smaller and larger values.
    ``group_size`` and ``group_sum`` describe the whole group.
    """
    counts = (
        df.groupBy(*by, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("worth", F.col(value_col) * F.col("ties"))
    )
    return running_totals(counts, value_col, ["ties", "worth"], by).select(
        *by,
        value_col,
        "ties",
        (F.col("ties_so_far") - F.col("ties")).alias("below"),
        (F.col("ties_overall") - F.col("ties_so_far")).alias("above"),
        F.col("ties_overall").alias("group_size"),
        F.col("worth_overall").alias("group_sum"),
    )


def ties_in_top_percent() -> Column:
    """Count how many of a ``value_distribution`` row's ties fall in the group's top 1%, rounding the cutoff up."""
    remaining_slots = ceil_divide(F.col("group_size"), 100) - F.col("above")
    return F.greatest(F.lit(0), F.least("ties", remaining_slots))


def with_rank(
    df: DataFrame, value_col: str, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a larger value. Reads ``df`` twice."""
    ranks = value_distribution(df, value_col, by).select(
        *by, value_col, (F.col("above") + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, [*by, value_col], "inner")
