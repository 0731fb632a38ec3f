"""Resolve missing manufacturer and recipient ids, and infer product names from product codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import (
    FALLBACK_PREFIX,
    UNKNOWN_MANUFACTURER,
    recipient_key,
)
from ledgerlight.functions.rules import lacks_recipient
from ledgerlight.functions.text import letters_and_digits
from ledgerlight.matching.identifiers import identifiers, recipient_identifiers
from ledgerlight.operators.dedup import keep_first
from ledgerlight.operators.edit_distance import find_fuzzy_matches
from ledgerlight.operators.joins import lookup_join, lookup_join_summary
from ledgerlight.schema import ARRIVAL_COLUMNS, STAGING_SCHEMA
from ledgerlight.storage.scratch import materialize

# Staging columns used to key or match a recipient.
_IDENTIFYING_COLUMNS = (
    "covered_recipient_profile_id",
    "covered_recipient_npi",
    "covered_recipient_first_name",
    "covered_recipient_last_name",
    "teaching_hospital_id",
    "teaching_hospital_ccn",
    "teaching_hospital_name",
    "recipient_zip_code",
)


def match_fallback_manufacturers(manufacturers: DataFrame) -> DataFrame:
    """Match each name-derived fallback key to a manufacturer with a real id and a name within edit distance 2.

    Case, spaces and punctuation are ignored. The closest name is chosen, with ties broken by the lowest id.
    """
    normalized_name = letters_and_digits("manufacturer_name").alias("text")
    names = materialize(
        manufacturers.select("manufacturer_id", "manufacturer_name", normalized_name)
    )
    is_fallback = F.col("manufacturer_id").startswith(FALLBACK_PREFIX)
    fallbacks = names.filter(
        is_fallback & (F.col("manufacturer_id") != UNKNOWN_MANUFACTURER)
    )
    fallbacks = fallbacks.select("manufacturer_id", F.col("text").alias("query"))
    candidates = (
        names.filter(~is_fallback).dropna().toDF("matched_id", "matched_name", "known")
    )
    reference_names = keep_first(candidates, ["known"], ["matched_id"])
    matches = lookup_join(
        find_fuzzy_matches(fallbacks.dropna(), reference_names),
        reference_names,
        ["known"],
    )
    best_matches = keep_first(matches, ["query"], ["distance", "matched_id"])
    return lookup_join(fallbacks, best_matches, ["query"]).select(
        "manufacturer_id", "matched_id", "matched_name", "distance"
    )


def rows_to_match(staging: DataFrame) -> DataFrame:
    """Select both sides of the match in one pass: records without a recipient id, and each recipient's first record.

    Staging columns that are not needed for matching are set to null.
    """
    dedup_key = F.struct(
        recipient_key(), F.when(lacks_recipient(), F.col("record_id"))
    ).alias("party")
    records = staging.select(
        "record_id", *ARRIVAL_COLUMNS, *_IDENTIFYING_COLUMNS, dedup_key
    )
    return materialize(
        keep_first(records, ["party"], ARRIVAL_COLUMNS).drop("party")
    ).to(STAGING_SCHEMA)


def match_unkeyed_records(staging: DataFrame, recipients: DataFrame) -> DataFrame:
    """Match each staged record without a recipient id, using the most reliable rule that yields candidates.

    ``recipient_id`` is set only if there is exactly one candidate. Recipients are aggregated per identifier before
    the join, so a placeholder value shared by thousands of recipients causes no join fan-out.
    """
    candidate_counts = (
        recipients.select(
            "recipient_id", F.explode(recipient_identifiers()).alias("identifier")
        )
        .groupBy("identifier")
        .agg(
            F.count("*").alias("candidates"),
            F.min("recipient_id").alias("recipient_id"),
        )
    )
    full_name = F.concat(
        "covered_recipient_first_name", F.lit(" "), "covered_recipient_last_name"
    )
    record_identifiers = staging.filter(lacks_recipient()).select(
        "record_id",
        F.explode_outer(identifiers(F.col("covered_recipient_npi"), full_name)).alias(
            "identifier"
        ),
    )
    match_struct = F.struct(
        "identifier.rank", "identifier.rule", "candidates", "recipient_id"
    )
    return (
        lookup_join(record_identifiers, candidate_counts, ["identifier"])
        .groupBy("record_id")
        .agg(F.min(F.when(F.col("candidates").isNotNull(), match_struct)).alias("best"))
        .select(
            "record_id",
            F.col("best.rule").alias("matched_by"),
            F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
            F.when(F.col("best.candidates") == 1, F.col("best.recipient_id")).alias(
                "recipient_id"
            ),
        )
    )


def suggest_product_names(products: DataFrame) -> DataFrame:
    """Return product rows whose name is missing or differs from the most common name for their code.

    The code is the drug code, falling back to the device code. ``support`` is the fraction of the code's named rows
    that have the suggested name. Ties are broken by the name that sorts first.
    """
    code_cols = ["code_kind", "code"]
    kind = F.when(F.col("ndc").isNotNull(), "ndc").otherwise("pdi").alias("code_kind")
    with_codes = products.select(
        "record_id",
        "product_number",
        kind,
        F.coalesce("ndc", "pdi").alias("code"),
        "product_name",
    )
    with_codes = materialize(with_codes.dropna(subset=["code"]))
    suggestions = (
        with_codes.dropna(subset=["product_name"])
        .groupBy(*code_cols, "product_name")
        .count()
        .groupBy(*code_cols)
        .agg(
            F.min_by("product_name", F.struct(-F.col("count"), "product_name")).alias(
                "suggested_name"
            ),
            (F.max("count") / F.sum("count")).alias("support"),
        )
    )
    return lookup_join_summary(with_codes, suggestions, code_cols, "inner").filter(
        ~F.col("product_name").eqNullSafe(F.col("suggested_name"))
    )
