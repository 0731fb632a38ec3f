"""PageRank on the payment network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.storage.scratch import materialize, persisted, release_materialized

_OTHER_SIDE = {"manufacturer": "recipient", "recipient": "manufacturer"}


def page_rank(
    payments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's ``degree`` and PageRank ``score`` over undirected edges weighted by payment amount.

    The graph is bipartite, so one side's scores depend only on the other's. Each pass over the edges therefore
    propagates two successive iterations in one direction, which halves the number of passes. The edges stay
    partitioned by recipient and are not reshuffled as long as Spark can broadcast the manufacturer scores.
    """
    edge_weights = (
        payments.dropna(subset=["recipient_id"])
        .groupBy(*(F.col(f"{side}_id").alias(side) for side in _OTHER_SIDE))
        .agg(F.sum("payment_amount").cast("double").alias("weight"))
    )
    by_recipient = (
        materialize(edge_weights.filter("weight > 0"))
        .repartition("recipient")
        .sortWithinPartitions("recipient")
    )
    with persisted(by_recipient) as edges:
        initial_score = 1 / max(
            1, sum(edges.select(side).distinct().count() for side in _OTHER_SIDE)
        )

        def propagate_scores(scores: DataFrame, side: str) -> DataFrame:
            score_aggs = (
                (
                    (1 - damping) * initial_score
                    + damping * F.sum(F.col(name) * F.col("weight") / F.col("strength"))
                ).alias(name)
                for name in ("previous", "score")
            )
            degree_aggs = F.count("*").alias("degree"), F.sum("weight").alias(
                "strength"
            )
            result = (
                edges.join(scores, side)
                .groupBy(_OTHER_SIDE[side])
                .agg(*degree_aggs, *score_aggs)
            )
            return materialize(result) if side == "recipient" else result

        recipients = edges.groupBy("recipient").agg(F.sum("weight").alias("strength"))
        recipients = recipients.withColumns(
            {"previous": F.lit(initial_score), "score": F.lit(initial_score)}
        )
        side, scores = "manufacturer", propagate_scores(
            recipients, "recipient"
        ).withColumn("previous", F.lit(initial_score))
        prev_scores = recipients
        for _ in range(iterations - 1):
            stale_scores, prev_scores, side, scores = (
                prev_scores,
                scores,
                _OTHER_SIDE[side],
                propagate_scores(scores, side),
            )
            release_materialized(stale_scores)
        other_side_scores = _select_node_scores(
            propagate_scores(scores, side), _OTHER_SIDE[side], "previous"
        )
        return materialize(
            _select_node_scores(scores, side, "score").union(other_side_scores)
        )


def _select_node_scores(scores: DataFrame, side: str, score_col: str) -> DataFrame:
    return scores.select(F.lit(side), side, "degree", score_col).toDF(
        "node_type", "node_id", "degree", "score"
    )
