"""Explainable anomaly scores for payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.joins import lookup_join
from ledgerlight.operators.ranking import number_rows
from ledgerlight.storage.scratch import materialize

_PRODUCT_FEATURE = "product_category"
# Reason -> (feature to score, features that define the peer group).
FACETS = {
    "amount_for_nature": ("amount_band", ("nature_of_payment",)),
    "amount_for_manufacturer": (
        "amount_band",
        ("manufacturer_id", "nature_of_payment"),
    ),
    "form_for_nature": ("form_of_payment", ("nature_of_payment",)),
    "recipient_for_nature": ("recipient_type", ("nature_of_payment",)),
    "nature_for_manufacturer": (
        "nature_of_payment",
        ("manufacturer_id", "recipient_type"),
    ),
    "product_for_manufacturer": (_PRODUCT_FEATURE, ("manufacturer_id",)),
    "product_for_field": (_PRODUCT_FEATURE, ("field",)),
}


def score_anomalies(features: DataFrame) -> DataFrame:
    """Compute each payment's ``anomaly_score``, ``anomaly_rank`` (1 is the most anomalous) and ``main_reason``.

    Each facet adds the log ratio of the peer group's modal frequency to the frequency of the payment's feature value.
    A payment that matches the mode on every facet scores 0, and small peer groups cannot produce large scores.
    All of a payment's products are scored, and the rarest is used.
    """
    columns = dict.fromkeys(
        name
        for feature, peer_features in FACETS.values()
        for name in (feature, *peer_features)
    )
    per_product = features.select(
        "*", F.posexplode_outer("product_categories").alias("place", _PRODUCT_FEATURE)
    )
    df = materialize(
        per_product.select(
            "record_id", "recipient_id", "payment_amount", "place", *columns
        )
    )
    counts = (
        df.select(F.inline(F.array(*map(_facet_count_weight, FACETS))))
        .dropna()
        .groupBy("peers", "cell")
        .count()
    )
    modes = counts.groupBy("peers").agg(F.max("count").alias("usual"))
    rarity = materialize(
        counts.join(modes, "peers").select(
            "cell", F.ln(F.col("usual") / F.col("count")).alias("by")
        )
    )

    for reason in FACETS:
        df = lookup_join(
            df.withColumn("cell", _facet_value_key(reason)),
            rarity.toDF("cell", reason),
            ["cell"],
        )
    payment_columns = [
        "record_id",
        "manufacturer_id",
        "recipient_id",
        "nature_of_payment",
        "payment_amount",
    ]
    facet_scores = df.groupBy(*payment_columns).agg(
        *(F.max(reason).alias(reason) for reason in FACETS)
    )
    top_facet = F.greatest(
        *(
            F.struct(F.col(reason).alias("rarity"), F.lit(reason).alias("name"))
            for reason in FACETS
        )
    )
    scored = facet_scores.select(
        *payment_columns,
        F.when(top_facet["rarity"] > 0, top_facet["name"]).alias("main_reason"),
        sum(map(F.col, FACETS)).alias("anomaly_score"),
    )
    ranked = number_rows(scored, [F.desc("anomaly_score"), "record_id"])
    return ranked.withColumnRenamed("position", "anomaly_rank").drop("group_size")


def _facet_count_weight(reason: str) -> Column:
    """Return the facet keys to count for a payment-product row. Payment-level features count once per payment."""
    keys = F.struct(
        _peer_group_key(reason).alias("peers"), _facet_value_key(reason).alias("cell")
    )
    return (
        keys
        if FACETS[reason][0] == _PRODUCT_FEATURE
        else F.when(F.zeroifnull("place") == 0, keys)
    )


def _peer_group_key(reason: str) -> Column:
    return F.xxhash64(F.lit(reason), *FACETS[reason][1])


def _facet_value_key(reason: str) -> Column:
    return F.xxhash64(_peer_group_key(reason), FACETS[reason][0])
