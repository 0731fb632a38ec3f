"""Exact pairwise intersection sizes for sets represented as (``owner``, ``member``) rows."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.storage.scratch import materialize

# A member with more owners than this is a hub. All other members have bounded fan-out in a self-join.
HUB_DEGREE_THRESHOLD = 32
# Each block of the hub matrix is 16 MB, and the product of two blocks has about a million entries.
OWNERS_PER_TILE = 1024
HUBS_PER_SHARD = 4096


def shared_member_counts(
    memberships: DataFrame,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
    owners_per_tile: int = OWNERS_PER_TILE,
    hubs_per_shard: int = HUBS_PER_SHARD,
) -> DataFrame:
    """Count the ``shared`` members of each pair of owners ``a < b`` with at least one in common.

    ``memberships`` must be distinct, and is read several times. In a self-join, a hub would produce a row for every
    pair of its owners, so hubs are counted by block matrix multiplication instead, and the two counts are summed.
    """
    hubs = materialize(
        memberships.groupBy("member")
        .count()
        .where(F.col("count") > hub_degree)
        .select("member")
    )
    non_hub_memberships = memberships.join(hubs, "member", "left_anti").select(
        "member", "owner"
    )
    counts = (
        non_hub_memberships.toDF("member", "a")
        .join(non_hub_memberships.toDF("member", "b"), "member")
        .where("a < b")
        .select("a", "b", F.lit(1).alias("shared"))
    )
    if hub_count := hubs.count():
        hub_memberships = memberships.join(hubs, "member", "left_semi")
        tiles = ceil(
            hub_memberships.select("owner").distinct().count() / owners_per_tile
        )
        counts = counts.union(
            _block_products(
                hub_memberships, tiles, shards=ceil(hub_count / hubs_per_shard)
            )
        )
    return counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _block_products(memberships: DataFrame, tiles: int, shards: int) -> DataFrame:
    """Compute partial counts per member shard and pair of owner tiles, so even a single hub is split across tasks."""

    def multiply_tiles(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, low_tile, high_tile = key
        row_indices, members = pd.factorize(block["member"])

        def build_incidence_matrix(tile: int) -> tuple[np.ndarray, np.ndarray]:
            in_tile = (block["tile"] == tile).to_numpy()
            col_indices, owners = pd.factorize(block["owner"][in_tile])
            matrix = np.zeros((len(members), len(owners)), np.float32)
            matrix[row_indices[in_tile], col_indices] = 1
            return matrix, owners.to_numpy()

        (left, left_owners), (right, right_owners) = build_incidence_matrix(
            low_tile
        ), build_incidence_matrix(high_tile)
        product = left.T @ right
        left_indices, right_indices = np.nonzero(
            np.triu(product, 1) if low_tile == high_tile else product
        )
        shared_counts = product[left_indices, right_indices].astype(np.int64)
        return pd.DataFrame(
            {
                "a": left_owners[left_indices],
                "b": right_owners[right_indices],
                "shared": shared_counts,
            }
        )

    blocks = (
        memberships.withColumn("tile", F.pmod(F.hash("owner"), F.lit(tiles)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .withColumns(
            {
                "shard": F.pmod(F.hash("member"), F.lit(shards)),
                "low_tile": F.least("tile", "partner"),
                "high_tile": F.greatest("tile", "partner"),
            }
        )
    )
    grouped_blocks = blocks.groupBy("shard", "low_tile", "high_tile")
    products = grouped_blocks.applyInPandas(
        multiply_tiles, "a string, b string, shared long"
    )
    return products.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared"
    )
