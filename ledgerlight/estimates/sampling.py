"""Deterministic stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import ceil_divide, safe_divide
from ledgerlight.operators.joins import lookup_join_summary
from ledgerlight.operators.ranking import number_rows
from ledgerlight.storage.scratch import materialize


def stratified_sample(
    payments: DataFrame, by: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(count / one_in)`` payments per stratum and add an inverse-probability ``weight``.

    The payments with the lowest id hashes are selected, so the sample is independent of row order and partitioning.
    Only candidates under a hash threshold are sorted (Meng, ICML 2013). The probability of too few is below e^-50.
    """
    hashed = materialize(payments).withColumn(
        "lot", F.xxhash64(F.lit(seed), "record_id") / 2.0**64 + 0.5
    )
    stratum_sizes = (
        hashed.groupBy(by)
        .count()
        .withColumn("drawn", ceil_divide(F.col("count"), one_in))
    )
    oversample_size = F.col("drawn") + 10 * F.sqrt("drawn") + 100
    candidates = lookup_join_summary(hashed, stratum_sizes, [by]).filter(
        F.col("lot") * F.col("count") <= oversample_size
    )
    sample = number_rows(candidates, ["lot", "record_id"], [by]).filter(
        F.col("position") <= F.col("drawn")
    )
    return sample.select(
        *payments.columns, safe_divide("count", "drawn").alias("weight")
    )
