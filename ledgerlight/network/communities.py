"""Manufacturer and recipient community detection by maximising bipartite modularity (Barber, Phys. Rev. E 76, 2007).

Modularity is the fraction of payments made within communities, minus the fraction expected under random pairing.
Each manufacturer starts in its own community. Each sweep assigns recipients to their best community, merges small
communities into larger ones where that improves modularity, and then reassigns the manufacturers. Edges are weighted
by payment count rather than amount, so that one large royalty does not outweigh a year of regular contact.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.operators.joins import lookup_join
from ledgerlight.session import setting
from ledgerlight.storage.scratch import (
    materialize,
    release_materialized,
    eager_shuffle_cleanup,
)

log = logging.getLogger(__name__)

_FLOAT_TOLERANCE = 1e-9
# Intermediate tables grow with the node count, and broadcasting would collect them again for every join of every sweep.
_SWEEP_BROADCAST_THRESHOLD = "128k"


def find_communities(payments: DataFrame) -> DataFrame:
    """Return one row per node with its community, identified by the community's lowest manufacturer id.

    ``inside_share`` is the fraction of the node's payments made within its community. Sweeps continue until
    modularity stops improving, and the best assignment is returned.
    """
    by_pair = payments.dropna(subset=["recipient_id"]).groupBy(
        "manufacturer_id", "recipient_id"
    )
    edges = materialize(by_pair.agg(F.count("*").alias("weight")))
    spark = edges.sparkSession
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", _SWEEP_BROADCAST_THRESHOLD
    ), eager_shuffle_cleanup(spark):
        return _sweep_until_converged(edges)


def _sweep_until_converged(edges: DataFrame) -> DataFrame:
    strengths = {
        side: materialize(edges.groupBy(side).agg(F.sum("weight").alias("strength")))
        for side in ("manufacturer_id", "recipient_id")
    }
    manufacturers = strengths["manufacturer_id"].withColumn(
        "community", F.col("manufacturer_id")
    )
    total_weight = manufacturers.agg(F.sum("strength")).first()[0] or 1

    def sum_community_weights(
        side: str, other_side: str, assignments: DataFrame
    ) -> DataFrame:
        """Sum the edge weights between each node on one side and each community on the other."""
        labelled = edges.join(assignments.select(other_side, "community"), other_side)
        return labelled.groupBy(side, "community").agg(F.sum("weight").alias("weight"))

    def assign_communities(
        side: str, candidates: DataFrame, volumes: DataFrame
    ) -> DataFrame:
        gain = F.col("weight") - F.col("strength") / total_weight * F.col("volume")
        scored = lookup_join(candidates, volumes, ["community"]).join(
            strengths[side], side
        )
        best_candidate = F.max(
            F.struct(gain.alias("gain"), "community", "weight", "strength")
        )
        return materialize(
            scored.groupBy(side)
            .agg(best_candidate.alias("best"))
            .select(side, "best.*")
        )

    best_modularity, best_tables = float("-inf"), ()
    for sweep in count(1):
        manufacturer_volumes = manufacturers.groupBy("community").agg(
            F.sum("strength").alias("volume")
        )
        recipients = assign_communities(
            "recipient_id",
            sum_community_weights("recipient_id", "manufacturer_id", manufacturers),
            manufacturer_volumes,
        )
        modularity = (recipients.agg(F.sum("gain")).first()[0] or 0) / total_weight
        log.info("Sweep %d reached modularity %.9f", sweep, modularity)
        if modularity <= best_modularity + _FLOAT_TOLERANCE:
            break
        manufacturer_weights = materialize(
            sum_community_weights("manufacturer_id", "recipient_id", recipients)
        )
        release_materialized(*best_tables)
        best_modularity = modularity
        best_tables = (manufacturers, manufacturer_weights, recipients)
        proposals = _propose_merges(manufacturer_weights, manufacturers, total_weight)
        accepted_merges = proposals.join(
            proposals.select(F.col("community").alias("target")), "target", "left_anti"
        )
        merged = (
            lookup_join(manufacturer_weights, accepted_merges, ["community"])
            .groupBy(
                "manufacturer_id", F.coalesce("target", "community").alias("community")
            )
            .agg(F.sum("weight").alias("weight"))
        )
        manufacturers = assign_communities(
            "manufacturer_id",
            merged,
            merged.groupBy("community").agg(F.sum("weight").alias("volume")),
        )
        release_materialized(proposals)
    release_materialized(edges, manufacturers, recipients)

    manufacturers, manufacturer_weights, recipients = best_tables
    final_assignments = manufacturers.select("manufacturer_id", "community", "strength")
    return _summarize_communities(
        final_assignments.join(
            manufacturer_weights, ["manufacturer_id", "community"], "left"
        ).fillna(0),
        recipients,
    )


def _propose_merges(
    manufacturer_weights: DataFrame, manufacturers: DataFrame, total_weight: int
) -> DataFrame:
    """Return the communities whose best modularity gain comes from merging into a larger ``target``.

    The caller applies a merge only if the target has no proposed merge of its own.
    """
    assignments = manufacturers.select(
        "manufacturer_id", F.col("community").alias("home")
    )
    zero = F.lit(0).cast("long")
    both_directions = F.stack(
        F.lit(2),
        "home",
        "community",
        "weight",
        zero,
        "community",
        "home",
        zero,
        "weight",
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("paid", "received")]
    community_edges = (
        manufacturer_weights.join(assignments, "manufacturer_id")
        .select(both_directions.alias("community", "target", "paid", "received"))
        .groupBy("community", "target")
        .agg(*sum_aggs)
    )
    sizes = community_edges.groupBy("community").agg(F.struct(*sum_aggs).alias("size"))
    own, other = F.col("own"), F.col("other")
    expected_weight = (
        own["paid"] / total_weight * other["received"]
        + other["paid"] / total_weight * own["received"]
    )

    def volume_sort_key(size: Column, id_col: str) -> Column:
        return F.struct(
            (size["paid"] + size["received"]).alias("volume"),
            F.col(id_col).alias("name"),
        )

    merge_candidate = F.struct(
        (F.col("paid") + F.col("received") - expected_weight).alias("gain"),
        (volume_sort_key(other, "target") > volume_sort_key(own, "community")).alias(
            "is_larger"
        ),
        "target",
    )
    with_sizes = lookup_join(
        community_edges, sizes.toDF("community", "own"), ["community"]
    )
    with_sizes = lookup_join(with_sizes, sizes.toDF("target", "other"), ["target"])
    return materialize(
        with_sizes.filter("community != target")
        .groupBy("community")
        .agg(F.max(merge_candidate).alias("best"))
        .filter("best.gain > 0 AND best.is_larger")
        .select("community", "best.target")
    )


def _summarize_communities(
    manufacturers: DataFrame, recipients: DataFrame
) -> DataFrame:
    def select_nodes(assignments: DataFrame, node_type: str) -> DataFrame:
        return assignments.select(
            F.lit(node_type).alias("node_type"),
            F.col(f"{node_type}_id").alias("node_id"),
            "community",
            F.col("strength").alias("payment_count"),
            safe_divide("weight", "strength").alias("inside_share"),
        )

    members = select_nodes(manufacturers, "manufacturer").union(
        select_nodes(recipients, "recipient")
    )
    communities = members.groupBy("community").agg(
        F.min_by("node_id", F.struct("node_type", "node_id")).alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(members, communities, ["community"]).select(
        "node_type",
        "node_id",
        "community_id",
        "community_size",
        "payment_count",
        "inside_share",
    )
