"""Measure distribution drift between a baseline feed and the current feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.functions.products import distinct_slot_values
from ledgerlight.operators.joins import lookup_join
from ledgerlight.schema import PRODUCT_SOURCES
from ledgerlight.staging.records import parse_feed
from ledgerlight.storage.scratch import materialize

# Staging columns that reports group or filter by. Recoding their values would silently break trends.
MONITORED_COLUMNS = (
    "change_type",
    "covered_recipient_type",
    "covered_recipient_specialty_1",
    "recipient_state",
    "manufacturer_id",
    "manufacturer_name",
    "form_of_payment",
    "nature_of_payment",
    "dispute_status",
    "product_name",
    "product_category",
    "product_type",
)


def value_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Compute distribution drift per staging column over all rows of two feeds. Null counts as a value.

    ``shifted_share`` is the total variation distance: the share of values that must change for the distributions to
    match. ``top_mover`` is the value whose share changed most. Product fields are pooled across the five slots: a row
    contributes each of its distinct values, or one null if it has none.
    """

    def to_value_array(name: str) -> Column:
        return (
            distinct_slot_values(name)
            if name in PRODUCT_SOURCES
            else F.array(F.col(name).cast("string"))
        )

    def unpivot_feed(feed: DataFrame, is_current: bool) -> DataFrame:
        values_by_column = F.create_map(
            *(item for name in columns for item in (F.lit(name), to_value_array(name)))
        )
        long_df = parse_feed(feed).select(
            F.explode(values_by_column).alias("column_name", "values")
        )
        return long_df.select(
            "column_name",
            F.explode_outer("values").alias("value"),
            F.lit(is_current).alias("later"),
        )

    counts = materialize(
        unpivot_feed(baseline_df, False)
        .union(unpivot_feed(current_df, True))
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("later")).alias("before"),
            F.count_if("later").alias("after"),
        )
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("before").alias("all_before"), F.sum("after").alias("all_after")
    )
    counts = lookup_join(counts, totals, ["column_name"])
    share_change = safe_divide("after", "all_after") - safe_divide(
        "before", "all_before"
    )
    sort_key = F.struct(-F.abs(share_change), F.col("value").isNull(), "value")
    return counts.groupBy("column_name").agg(
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("after") == 0).alias("lost_values"),
        (F.sum(F.abs(share_change)) / 2).alias("shifted_share"),
        F.min_by("value", sort_key).alias("top_mover"),
        F.min_by(share_change, sort_key).alias("top_mover_change"),
    )
