"""Quantiles and concentration from value counts; distinct counts and heavy hitters from Spark's built-in sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.operators.ranking import value_distribution
from ledgerlight.reports.distribution import top_percent
from ledgerlight.storage.tables import Table
from ledgerlight.storage.warehouse import Warehouse

# HyperLogLog with 2^14 registers: 16 KB per sketch, and a standard error of 0.8%.
REACH_PRECISION = 14
# Number of input partitions per intermediate merge, so that no single task receives every partition's sketch.
_MERGE_FAN_IN = 256


def amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute payment amount quantiles per nature of payment and overall.

    Uses counts per distinct amount. Unlike a sketch, this is exact and no single task has to merge a whole group.
    """
    group_columns = ["scope", "nature_of_payment"]
    stacked_scopes = F.stack(
        F.lit(2), F.lit("nature"), "nature_of_payment", F.lit("all"), F.lit(None)
    ).alias(*group_columns)
    scaled_rank = F.col("percent") * F.col("group_size")
    return (
        value_distribution(
            payments.select(stacked_scopes, "payment_amount"),
            "payment_amount",
            group_columns,
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(
            (100 * F.col("below") < scaled_rank)
            & (scaled_rank <= 100 * (F.col("below") + F.col("ties")))
        )
        .selectExpr(
            *group_columns,
            "percent",
            "group_size AS payment_count",
            "CAST(payment_amount AS DOUBLE) AS amount",
        )
    )


def concentration(payments: DataFrame, by: str) -> DataFrame:
    """Compute the percentage of spend in the top 1% of payments per group with a positive total, from value counts."""
    group_totals = top_percent(
        payments, [by], F.max("group_size").alias("payment_count")
    ).filter("total_amount > 0")
    percent = safe_divide("top_1pct_amount", "total_amount") * 100
    return group_totals.select(
        by, "payment_count", "total_amount", percent.alias("top_1pct_percent")
    )


def reach_sketch_table(warehouse: Warehouse) -> Table:
    """Return the table of HyperLogLog recipient sketches, one per manufacturer and program year."""
    schema = "manufacturer_id string, program_year bigint, payment_count bigint, recipients binary"
    return warehouse.table("reach_summary", schema)


def write_reach_sketches(warehouse: Warehouse, payments: DataFrame) -> None:
    """Overwrite ``reach_sketch_table`` with sketches built from ``payments``."""
    grouped = payments.dropna(subset=["recipient_id", "program_year"]).groupBy(
        "manufacturer_id", "program_year"
    )
    sketch = F.hll_sketch_agg("recipient_id", REACH_PRECISION).alias("recipients")
    reach_sketch_table(warehouse).replace(
        grouped.agg(F.count("*").alias("payment_count"), sketch)
    )


def estimate_reach(warehouse: Warehouse) -> DataFrame:
    """Estimate each manufacturer's distinct recipients per year and overall (null year), using only stored sketches."""
    grouping_sets = [["manufacturer_id", "program_year"], ["manufacturer_id"]]
    return (
        reach_sketch_table(warehouse)
        .read()
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("recipients")).alias(
                "recipient_estimate"
            ),
        )
    )


def find_frequent_relationships(payments: DataFrame, one_in: int = 5_000) -> DataFrame:
    """Find heavy hitters in one pass: all pairs with at least ``1 / one_in`` of payments, and none below half that.

    Only frequent-items sketches are shuffled, never the pairs. A sketch that tracks t items overestimates by at
    most 2.625/t of the row count. The sketch is sized to keep that error below half the threshold.
    """
    max_items_tracked = 6 * one_in
    pairs = payments.dropna(subset=["recipient_id"]).select(
        F.concat(
            F.length("manufacturer_id"), F.lit(":"), "manufacturer_id", "recipient_id"
        ).alias("pair"),
        F.floor(F.spark_partition_id() / _MERGE_FAN_IN).alias("branch"),
    )
    partial_sketches = pairs.groupBy("branch").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows. Spark would otherwise fail combining zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    frequent_items = merged_sketch.select(
        "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    )
    length_prefix = F.substring_index("item", ":", 1)
    id_start = F.length(length_prefix) + 2
    id_length = length_prefix.cast("int")
    return frequent_items.filter(F.col("count") * one_in >= F.col("rows")).select(
        F.substr("item", id_start, id_length).alias("manufacturer_id"),
        F.substr("item", id_start + id_length).alias("recipient_id"),
        F.col("count").alias("payment_estimate"),
    )
