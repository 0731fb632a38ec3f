"""Predict which manufacturers will start paying each recipient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import FALLBACK_PREFIX
from ledgerlight.operators.dedup import top_n_per_group
from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import number_rows
from ledgerlight.storage.scratch import materialize

_RELATIONSHIP_KEY = ["recipient_id", "manufacturer_id"]


def forecast_new_payers(features: DataFrame, limit: int = 10) -> DataFrame:
    """Return the manufacturers most likely to pay each recipient for the first time, ranked by ``position``.

    Manufacturers are ranked by the number of recipients they pay in the same specialty field, then overall.
    For a recipient with d existing payers, only the top ``limit`` + d entries of each ranking can qualify, so joining
    just those candidates gives the same result as ranking all manufacturers.
    """
    valid_df = features.dropna(subset=["recipient_id"]).filter(
        ~F.col("manufacturer_id").startswith(FALLBACK_PREFIX)
    )
    known_pairs = materialize(
        valid_df.groupBy(*_RELATIONSHIP_KEY).agg(F.max("field").alias("field"))
    )
    profiles = known_pairs.groupBy("recipient_id").agg(
        F.mode("field", deterministic=True).alias("field"), F.count("*").alias("payers")
    )
    segment_keys = F.stack(F.lit(2), F.lit(0), "field", F.lit(1), F.lit(None)).alias(
        "fallback", "field"
    )
    segments = profiles.select("recipient_id", "payers", segment_keys)

    reach = (
        known_pairs.select(*_RELATIONSHIP_KEY)
        .join(segments, "recipient_id")
        .groupBy("fallback", "field", "manufacturer_id")
        .count()
    )
    rankings = number_rows(
        reach, [F.desc("count"), "manufacturer_id"], by=["fallback", "field"]
    )
    candidate_positions = segments.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.col("payers") + limit))
    )
    candidates = (
        lookup_join(
            candidate_positions,
            materialize(rankings),
            ["fallback", "field", "position"],
            "inner",
        )
        .groupBy(*_RELATIONSHIP_KEY)
        .agg(
            F.min(F.when(F.col("fallback") == 0, F.col("position"))).alias("in_field"),
            F.min("position").alias("any"),
        )
        .join(known_pairs, _RELATIONSHIP_KEY, "left_anti")
    )
    ranked = top_n_per_group(
        candidates, limit, [F.asc_nulls_last("in_field"), "any"], by=["recipient_id"]
    )
    return ranked.select("recipient_id", "position", "manufacturer_id")


def with_outcomes(forecast: DataFrame, later_payments: DataFrame) -> DataFrame:
    """Add a ``came_true`` flag indicating whether each predicted pair appears in ``later_payments``."""
    actuals = (
        later_payments.select(*_RELATIONSHIP_KEY)
        .distinct()
        .withColumn("came_true", F.lit(True))
    )
    return (
        forecast.join(actuals, _RELATIONSHIP_KEY, "left")
        .fillna(False, ["came_true"])
        .select(*forecast.columns, "came_true")
    )
