"""Field-level diffs and restated totals resulting from revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.rules import accepted_amount
from ledgerlight.incremental.revisions import (
    filter_applicable_revisions,
    precedence_key,
    get_latest_revisions,
)
from ledgerlight.operators.joins import lookup_join
from ledgerlight.schema import STAGED_VALUES
from ledgerlight.staging.records import stage, usable_id
from ledgerlight.storage.scratch import materialize

# Every publication has its own change type and date, so both are excluded from the diff.
COMPARED_COLUMNS = [
    name
    for name in STAGED_VALUES
    if name not in ("change_type", "payment_publication_date")
]


def find_changed_fields(feed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per staged record and column changed by its latest revision, with both values as strings."""
    revised_ids = materialize(
        revisions.select(usable_id(revisions).alias("_revised")).distinct()
    )
    revised_rows = lookup_join(
        feed.withColumn("_revised", usable_id(feed)),
        revised_ids,
        ["_revised"],
        "left_semi",
    )
    originals = stage(revised_rows.drop("_revised"))
    string_values = F.expr(
        f"array({', '.join(f'CAST({name} AS STRING)' for name in COMPARED_COLUMNS)})"
    )
    versions = originals.select("record_id", string_values.alias("old_value")).join(
        get_latest_revisions(revisions).select(
            "record_id", string_values.alias("new_value")
        ),
        "record_id",
    )
    fields = F.arrays_zip(
        F.lit(COMPARED_COLUMNS).alias("column_name"), "old_value", "new_value"
    )
    changed_fields = F.filter(
        fields, lambda field: ~field["old_value"].eqNullSafe(field["new_value"])
    )
    return versions.select("record_id", F.inline(changed_fields))


def compute_restated_totals(staging: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the count and total per nature of payment as of each delivery, plus that delivery's net change.

    Uses a running sum over a small set of deltas instead of rebuilding snapshots. Each record version is added at
    the delivery where it takes effect and subtracted at the delivery that supersedes it.
    """
    changes = materialize(_compute_net_changes(staging, revisions))
    delivery_ids = (
        revisions.select("delivery_id")
        .distinct()
        .agg(F.collect_list("delivery_id"))
        .scalar()
    )
    delivery_spine = (
        changes.select("nature_of_payment")
        .distinct()
        .withColumn("deliveries", delivery_ids)
        .select("nature_of_payment", F.explode("deliveries").alias("delivery_id"))
    )
    cumulative_window = Window.partitionBy("nature_of_payment").orderBy(
        F.asc_nulls_first("delivery_id")
    )
    return (
        changes.unionByName(delivery_spine, allowMissingColumns=True)
        .groupBy("delivery_id", "nature_of_payment")
        .agg(
            F.sum("count_change").alias("count_change"),
            F.coalesce(F.sum("amount_change"), F.lit(0)).alias("change"),
        )
        .select(
            "delivery_id",
            "nature_of_payment",
            F.sum("count_change").over(cumulative_window).alias("payment_count"),
            F.sum("change").over(cumulative_window).alias("total_payment_amount"),
            F.col("change").alias("amount_change"),
        )
        .filter(F.col("delivery_id").isNotNull() & (F.col("payment_count") > 0))
    )


def _compute_net_changes(staging: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the count and amount deltas per delivery and nature of payment.

    The original feed has a null delivery ID, and a record has at most one version per delivery. Any revision
    supersedes the original, so staging only needs a join on ``record_id`` and is excluded from the window.
    """
    columns = ["record_id", "nature_of_payment", accepted_amount().alias("amount")]
    revised = get_latest_revisions(revisions, "delivery_id").select(
        *columns, "delivery_id", precedence_key().alias("rank")
    )
    first_revised = (
        filter_applicable_revisions(revisions)
        .groupBy("record_id")
        .agg(F.min("delivery_id").alias("replaced_at"))
    )
    originals = staging.select(*columns).join(first_revised, "record_id", "left")
    record_window = Window.partitionBy("record_id").orderBy("delivery_id")
    effective_versions = (
        revised.withColumn(
            "takes_over", F.col("rank") == F.max("rank").over(record_window)
        )
        .filter("takes_over")
        .withColumn("replaced_at", F.lead("delivery_id").over(record_window))
        .unionByName(originals, allowMissingColumns=True)
        .filter(F.col("amount").isNotNull())
    )
    events = F.stack(F.lit(2), "delivery_id", F.lit(1), "replaced_at", F.lit(-1)).alias(
        "delivery_id", "sign"
    )
    return (
        effective_versions.select("nature_of_payment", "amount", events)
        .filter((F.col("sign") == 1) | F.col("delivery_id").isNotNull())
        .groupBy("delivery_id", "nature_of_payment")
        .agg(
            F.sum("sign").alias("count_change"),
            F.sum(F.col("sign") * F.col("amount")).alias("amount_change"),
        )
    )
