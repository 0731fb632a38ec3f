"""Data quality scorecard for manufacturer filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import manufacturer_key
from ledgerlight.functions.rules import is_rejected
from ledgerlight.incremental.revisions import filter_applicable_revisions


def filing_scorecard(staging: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count records per manufacturer key that are flagged, rejected, dated outside their program year or revised.

    ``sound_share`` is the fraction of a manufacturer's records with none of these issues.
    """
    revised_ids = (
        filter_applicable_revisions(revisions)
        .select("record_id", F.lit(True).alias("was_revised"))
        .distinct()
    )
    issue_conditions = {
        "flagged": F.col("dq_flags").isNotNull(),
        "rejected": is_rejected(),
        "misdated": F.coalesce(
            F.year("date_of_payment") != F.col("program_year"), F.lit(False)
        ),
        "revised": F.col("was_revised").isNotNull(),
    }
    return (
        staging.join(revised_ids, "record_id", "left")
        .groupBy(manufacturer_key().alias("manufacturer_id"))
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
            (F.count_if(~F.greatest(*issue_conditions.values())) / F.count("*")).alias(
                "sound_share"
            ),
        )
    )
