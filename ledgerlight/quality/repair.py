"""Repair a stored model whose source data is no longer available, so that it passes the model checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import (
    CLINICIAN_PREFIX,
    HOSPITAL_PREFIX,
    UNKNOWN_MANUFACTURER,
    UNKNOWN_RECIPIENT_TYPE,
)
from ledgerlight.model.star import StarModel
from ledgerlight.operators.dedup import keep_first
from ledgerlight.operators.joins import exclude_known_keys
from ledgerlight.schema import PRODUCT_SLOTS
from ledgerlight.session import run_concurrently
from ledgerlight.storage.warehouse import Warehouse


def repair_model(model: StarModel, warehouse: Warehouse) -> StarModel:
    """Write a repaired copy of a model to another warehouse, and return the stored copy.

    Rows are deduplicated by key. Payments without a valid amount are dropped, as are product rows with an
    out-of-range slot or no matching payment. Payments with a missing dimension row are kept, and a placeholder
    row is inferred from the foreign key.
    """
    valid_df = model.payment.filter(F.col("payment_amount") >= 0).fillna(
        {"manufacturer_id": UNKNOWN_MANUFACTURER}
    )
    warehouse.payment.replace(_deduplicate_by_key(valid_df))
    payments = warehouse.payment.read()

    valid_slots_df = model.payment_product.filter(
        F.col("product_number").isin(*PRODUCT_SLOTS)
    )
    deduplicated_df = keep_first(
        valid_slots_df, ["record_id", "product_number"], ["payment_product_id"]
    )
    products = deduplicated_df.join(payments.select("record_id"), "record_id")
    manufacturers = _completed(
        model.manufacturer, payments, manufacturer_name=F.col("manufacturer_id")
    )
    recipients = _completed(
        model.recipient,
        payments,
        recipient_type=F.lit(UNKNOWN_RECIPIENT_TYPE),
        covered_recipient_profile_id=_strip_id_prefix(CLINICIAN_PREFIX),
        teaching_hospital_id=_strip_id_prefix(HOSPITAL_PREFIX),
    )
    write_tasks = [
        lambda: warehouse.payment_product.replace(products),
        lambda: warehouse.manufacturer.replace(manufacturers),
        lambda: warehouse.recipient.replace(recipients),
    ]
    run_concurrently(warehouse.spark, write_tasks)
    return StarModel.read(warehouse)


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Deduplicate on the first column, using the remaining columns as deterministic tiebreakers."""
    key, *tiebreakers = df.columns
    return keep_first(df, [key], [F.asc_nulls_last(name) for name in tiebreakers])


def _completed(
    dimension: DataFrame, payments: DataFrame, **placeholder_columns: Column
) -> DataFrame:
    key = dimension.columns[0]
    existing_df = _deduplicate_by_key(dimension)
    missing_keys = exclude_known_keys(
        payments.select(key).dropna().distinct(), existing_df, key
    )
    return existing_df.unionByName(
        missing_keys.withColumns(placeholder_columns), allowMissingColumns=True
    )


def _strip_id_prefix(prefix: str) -> Column:
    return F.when(
        F.col("recipient_id").startswith(prefix),
        F.substr("recipient_id", F.lit(len(prefix) + 1)),
    )


def repair_summary(original: StarModel, repaired: StarModel) -> DataFrame:
    """Summarize a repair per table: row counts before and after, duplicates removed, and keys dropped or added."""
    count_before = F.col("before")
    count_after = F.col("after")
    return (
        _keys(original, repaired=False)
        .union(_keys(repaired, repaired=True))
        .groupBy("key", "slot", "table_name")
        .agg(
            F.count_if(~F.col("repaired")).alias("before"),
            F.count_if("repaired").alias("after"),
        )
        .groupBy("table_name")
        .agg(
            F.sum(count_before).alias("rows_before"),
            F.sum(F.greatest(count_before - 1, F.lit(0))).alias("repeats_removed"),
            F.count_if(count_after == 0).alias("keys_dropped"),
            F.count_if(count_before == 0).alias("keys_added"),
            F.sum(count_after).alias("rows_after"),
        )
    )


def _keys(model: StarModel, repaired: bool) -> DataFrame:
    def select_keys(table: str, key: str, slot: str = "0") -> DataFrame:
        return getattr(model, table).selectExpr(
            f"'{table}' AS table_name", f"{key} AS key", f"{slot} AS slot"
        )

    dimension_keys = select_keys("manufacturer", "manufacturer_id").union(
        select_keys("recipient", "recipient_id")
    )
    fact_keys = select_keys("payment", "record_id").union(
        select_keys("payment_product", "record_id", "product_number")
    )
    return dimension_keys.union(fact_keys).withColumn("repaired", F.lit(repaired))
