"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, limit: int, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark also applies a small ``row_number`` limit before the shuffle, so each map task emits at most
    ``limit`` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in sort order, including its nulls."""
    return top_n_per_group(df, 1, order_by, key_cols).drop("position")
