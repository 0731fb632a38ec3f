"""Cluster keys that refer to the same person, hospital or company, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import UNKNOWN_MANUFACTURER, manufacturer_key
from ledgerlight.functions.rules import accepted_amount
from ledgerlight.functions.text import letters_and_digits
from ledgerlight.matching.identifiers import recipient_identifiers
from ledgerlight.operators.components import components_of_shared_tokens
from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import materialize

SUBMITTER_COLUMN = "submitting_manufacturer_or_gpo_name"


def recipient_clusters(recipient_totals: DataFrame) -> DataFrame:
    """Cluster recipient profiles that share an NPI, a CCN, or a name and ZIP code."""
    nodes = recipient_totals.select(
        "recipient_id", "total_amount", recipient_identifiers()
    )
    nodes = materialize(nodes.toDF("node", "amount", "tokens"))
    clusters = _build_clusters(
        nodes, nodes.select("node", F.explode("tokens").alias("token"))
    )
    return clusters.toDF("recipient_id", "cluster_id", "cluster_size", "cluster_amount")


def manufacturer_families(staging: DataFrame) -> DataFrame:
    """Cluster manufacturer keys that share a name or a submitter. ``staging`` must include ``SUBMITTER_COLUMN``."""
    name_totals = materialize(
        staging.groupBy(
            manufacturer_key().alias("node"), "manufacturer_name", SUBMITTER_COLUMN
        ).agg(F.sum(accepted_amount()).alias("amount"))
    )
    names = F.array_compact(
        F.array(
            letters_and_digits("manufacturer_name"),
            letters_and_digits(SUBMITTER_COLUMN),
        )
    )
    # Exclude the unknown-manufacturer key: unrelated payers share it, so it would merge their families.
    node_tokens = name_totals.filter(F.col("node") != UNKNOWN_MANUFACTURER).select(
        "node", F.explode(names).alias("token")
    )
    clusters = _build_clusters(
        name_totals.groupBy("node").agg(F.sum("amount").alias("amount")), node_tokens
    )
    return clusters.toDF("manufacturer_id", "family_id", "family_size", "family_amount")


def _build_clusters(nodes: DataFrame, node_tokens: DataFrame) -> DataFrame:
    """Return each node with its cluster's minimum node id, size and total ``amount``."""
    labelled = nodes.select("node", "amount").join(
        components_of_shared_tokens(node_tokens), "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    totals = labelled.groupBy("component").agg(
        F.min("node").alias("lowest"),
        F.count("*").alias("size"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total"),
    )
    return lookup_join(labelled, totals, ["component"]).select(
        "node", "lowest", "size", "total"
    )
