"""Imputation of a clinician's specialty field from their payers and product categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import CLINICIAN_PREFIX, manufacturer_key
from ledgerlight.functions.products import distinct_slot_values
from ledgerlight.learning.features import specialty_field
from ledgerlight.model.dimensions import recipient_spend
from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import materialize

# Pseudocount added to each feature's clinician count, so a feature seen only once cannot dominate a prediction.
_SMOOTHING = 2


def impute_fields(staging_df: DataFrame) -> DataFrame:
    """Return each paid clinician's ``known_field`` and ``predicted_field``.

    Each of a clinician's payers and product categories is a feature (``clue``) that votes for fields in proportion
    to their frequency among other clinicians with that feature. The clinician's own field is subtracted from those
    counts, which gives exact leave-one-out predictions without retraining for each fold.
    """
    categories = F.sort_array(distinct_slot_values("product_category")).alias(
        "categories"
    )
    spend_df = recipient_spend(
        staging_df, [manufacturer_key().alias("manufacturer_id"), categories]
    )
    # The first feature is constant, so a clinician whose other features are all unique gets the most common field.
    base_features = F.array(
        F.xxhash64(F.lit("anyone")), F.xxhash64(F.lit("payer"), "manufacturer_id")
    )
    features = F.concat(
        base_features,
        F.transform(
            "categories", lambda category: F.xxhash64(F.lit("category"), category)
        ),
    )
    clinician_features_df = materialize(
        spend_df.filter(F.col("recipient_id").startswith(CLINICIAN_PREFIX))
        .withColumn("known_field", specialty_field("primary_specialty"))
        .withColumn("clue", F.explode(features))
        .groupBy("recipient_id", "known_field", "clue")
        .agg(F.count_distinct("manufacturer_id").alias("payers"))
    )
    counts_df = (
        clinician_features_df.dropna()
        .groupBy("clue", F.col("known_field").alias("field"))
        .agg(F.count("*").alias("in_field"))
    )
    feature_stats_df = materialize(
        counts_df.join(
            counts_df.groupBy("clue").agg(F.sum("in_field").alias("holders")), "clue"
        )
    )

    peers_in_field = F.col("in_field") - F.col("field").eqNullSafe(
        F.col("known_field")
    ).cast("int")
    total_peers = F.col("holders") - F.col("known_field").isNotNull().cast("int")
    top_candidate = F.max(F.when(F.col("votes") > 0, F.struct("votes", "field")))
    return (
        lookup_join(clinician_features_df, feature_stats_df, ["clue"])
        .groupBy("recipient_id", "known_field", "field")
        .agg(
            F.round(
                F.sum(F.col("payers") * peers_in_field / (total_peers + _SMOOTHING)), 9
            ).alias("votes")
        )
        .groupBy("recipient_id", "known_field")
        .agg(top_candidate["field"].alias("predicted_field"))
    )
