"""Spend aggregations with subtotals: a cube for dashboards and a specialty hierarchy rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.model.dimensions import recipient_spend
from ledgerlight.storage.scratch import materialize


def spend_cube(staging: DataFrame) -> DataFrame:
    """Aggregate spend by recipient state, nature of payment and quarter, with all subtotals.

    The ``rolled_up`` bitmask distinguishes subtotals from null values: 4 for state, 2 for nature, 1 for quarter.
    Payments are pre-aggregated per recipient to reduce the input to the cube's 8x row expansion.
    """
    quarter = F.trunc("date_of_payment", "quarter").alias("quarter_start")
    dimensions = ["recipient_state", "nature_of_payment", "quarter_start"]
    return (
        recipient_spend(staging, ["nature_of_payment", quarter])
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("payment_count").alias("payment_count"),
            F.count_distinct("recipient_id").alias("recipient_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .select(
            "rolled_up", *dimensions, "payment_count", "recipient_count", "total_amount"
        )
    )


def roll_up_by_specialty(recipient_totals: DataFrame) -> DataFrame:
    """Roll up recipient totals to every level of the specialty hierarchy, with each node's share of its parent."""
    measures = ["payment_count", "recipient_count", "total_amount"]
    sums = [F.sum(name).alias(name) for name in measures]
    path_depth = F.regexp_count("primary_specialty", F.lit(r"\|")) + 1
    # Depth 0 is the root of the hierarchy, which provides the denominator for top-level shares.
    nodes = materialize(
        recipient_totals.dropna(subset=["primary_specialty", "total_amount"])
        .withColumn("recipient_count", F.lit(1))
        .groupBy("primary_specialty")
        .agg(*sums)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), path_depth)))
        .groupBy(
            F.expr("substring_index(primary_specialty, '|', depth)").alias(
                "specialty_path"
            ),
            "depth",
        )
        .agg(*sums)
    )
    parents = nodes.selectExpr(
        "specialty_path AS parent",
        "depth + 1 AS depth",
        "total_amount AS parent_amount",
    )
    children = nodes.filter("depth > 0").withColumn(
        "parent", F.expr("substring_index(specialty_path, '|', depth - 1)")
    )
    share = safe_divide("total_amount", "parent_amount").alias("share_of_parent")
    return children.join(parents, ["parent", "depth"]).select(
        "specialty_path", "depth", *measures, share
    )
