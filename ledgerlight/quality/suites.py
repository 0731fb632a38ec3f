"""Check suites for the three layers: staging, model and exported reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.functions.rules import lacks_recipient
from ledgerlight.functions.text import is_blank
from ledgerlight.model.star import StarModel
from ledgerlight.operators.joins import exclude_known_keys
from ledgerlight.quality.checks import INFO, WARNING, Check, measure
from ledgerlight.reports.distribution import top_percent
from ledgerlight.reports.export import missing_outputs
from ledgerlight.schema import AMOUNT, PRODUCT_SLOTS

ID_PRESENT = Check(1, "staging.record_id not null")
ID_UNIQUE = Check(2, "staging.record_id unique")
AMOUNT_VALID = Check(3, "staging.amount present and non-negative")
STATE_SELECTED = Check(4, "staging.state in selected")
MANUFACTURER_PRESENT = Check(5, "staging.manufacturer id present", WARNING)
RECIPIENT_KEY_BUILDABLE = Check(6, "staging.recipient key buildable", WARNING)
FLAGGED_ROWS = Check(7, "staging.flagged rows", INFO, passes=lambda _: F.lit(True))
PAYMENT_COUNT_MATCHES_STAGING = Check(8, "final.payment count matches staging")
PAYMENT_UNIQUE = Check(9, "final.payment record_id unique")
PAYMENT_AMOUNT_VALID = Check(10, "final.payment amount valid")
MANUFACTURER_FK_VALID = Check(11, "final.no orphan manufacturer fk")
RECIPIENT_FK_VALID = Check(12, "final.no orphan recipient fk")
SLOT_IN_RANGE = Check(13, "final.product_number in range")
SLOT_UNIQUE = Check(14, "final.payment_product unique")
OUTPUTS_PRESENT = Check(15, "analysis.outputs present")
TOTAL_POSITIVE = Check(16, "analysis.total positive", passes=lambda total: total > 0)
CONCENTRATION_IN_RANGE = Check(
    17,
    "analysis.concentration in range",
    passes=lambda percent: percent.between(0, 100),
)

MODEL_CHECKS = (
    PAYMENT_COUNT_MATCHES_STAGING,
    PAYMENT_UNIQUE,
    PAYMENT_AMOUNT_VALID,
    MANUFACTURER_FK_VALID,
    RECIPIENT_FK_VALID,
    SLOT_IN_RANGE,
    SLOT_UNIQUE,
)
_UNIQUE_KEYS = (PAYMENT_UNIQUE, SLOT_UNIQUE)
_FOREIGN_KEYS = {
    MANUFACTURER_FK_VALID: "manufacturer_id",
    RECIPIENT_FK_VALID: "recipient_id",
}

# Excluded from a run's quality gates because a build cannot violate it. Audits of stored tables include it.
PAYMENT_FK_VALID = Check(18, "final.no orphan payment fk")


def check_staging(
    staging: DataFrame, states: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Run checks 1 to 7 per ``by`` group in a single scan. Check 4 is skipped if ``states`` is ``None``."""
    failure_conditions = {
        ID_PRESENT: is_blank("record_id"),
        AMOUNT_VALID: F.col(AMOUNT).isNull() | (F.col(AMOUNT) < 0),
        MANUFACTURER_PRESENT: F.col("manufacturer_id").isNull(),
        RECIPIENT_KEY_BUILDABLE: lacks_recipient(),
        FLAGGED_ROWS: F.col("dq_flags").isNotNull(),
    }
    if states is not None:
        state = F.col("recipient_state")
        failure_conditions[STATE_SELECTED] = state.isNull() | ~state.isin(
            [code.upper() for code in states]
        )
    count_exprs = (
        F.count_if(cond).alias(f"rows_{check.number}")
        for check, cond in failure_conditions.items()
    )
    counts_by_id = staging.groupBy(*by, "record_id").agg(
        F.count("*").alias("rows"), *count_exprs
    )
    metrics = {
        check: F.coalesce(F.sum(f"rows_{check.number}"), F.lit(0))
        for check in failure_conditions
    }
    metrics[ID_UNIQUE] = F.count_if(F.col("rows") > 1)
    return measure(
        counts_by_id,
        {
            check: metrics[check]
            for check in sorted(metrics, key=lambda check: check.number)
        },
        by,
    )


def _key_occurrence(
    check: Check, key: str | None = None, slot: str | None = None, rows: int = 1
) -> Column:
    """Build one row's contribution to the count for a check and key. Dimension rows use 0 to mark a key as known."""
    return F.expr(
        f"struct({check.number} AS check_number, CAST({key or 'NULL'} AS STRING) AS key_value, "
        f"CAST({slot or 'NULL'} AS INT) AS product_number, {rows} AS row_count)"
    )


def _explode_key_occurrences(df: DataFrame, *occurrences: Column) -> DataFrame:
    return df.select(F.inline(F.array(*occurrences))).dropna(subset=["check_number"])


def _find_violating_keys(model: StarModel, *extra_occurrences: DataFrame) -> DataFrame:
    """Return the keys that violate checks 9 to 14, with their ``check_number`` and ``row_count``.

    Each constraint is expressed as a key occurrence count, so one scan per table and one aggregation evaluate
    them all. No join is needed, and skewed foreign keys are partially aggregated before the shuffle.
    """
    slot_key = ("record_id", "product_number")
    occurrences = [
        _explode_key_occurrences(
            model.payment,
            _key_occurrence(PAYMENT_UNIQUE, "record_id"),
            F.when(
                F.expr("payment_amount IS NULL OR payment_amount < 0"),
                _key_occurrence(PAYMENT_AMOUNT_VALID, "record_id"),
            ),
            *(
                F.when(F.col(key).isNotNull(), _key_occurrence(check, key))
                for check, key in _FOREIGN_KEYS.items()
            ),
        ),
        _explode_key_occurrences(
            model.payment_product,
            _key_occurrence(SLOT_UNIQUE, *slot_key),
            F.when(
                ~F.col("product_number").isin(*PRODUCT_SLOTS),
                _key_occurrence(SLOT_IN_RANGE, *slot_key),
            ),
        ),
        _explode_key_occurrences(
            model.manufacturer,
            _key_occurrence(MANUFACTURER_FK_VALID, "manufacturer_id", rows=0),
        ),
        _explode_key_occurrences(
            model.recipient, _key_occurrence(RECIPIENT_FK_VALID, "recipient_id", rows=0)
        ),
    ]
    expected_count = F.when(
        F.col("check_number").isin([check.number for check in _UNIQUE_KEYS]), 1
    ).otherwise(0)
    return (
        reduce(DataFrame.union, [*occurrences, *extra_occurrences])
        .groupBy("key_value", "product_number", "check_number")
        .agg(
            F.bool_or(F.col("row_count") == 0).alias("known"),
            F.sum("row_count").alias("row_count"),
        )
        .filter(~F.col("known") & (F.col("row_count") != expected_count))
        .drop("known")
    )


def check_model(model: StarModel, staging: DataFrame) -> DataFrame:
    """Run checks 8 to 14. The two uniqueness checks count duplicate keys; the others count rows."""
    violations_df = _find_violating_keys(
        model,
        _explode_key_occurrences(
            staging, _key_occurrence(PAYMENT_COUNT_MATCHES_STAGING)
        ),
        _explode_key_occurrences(
            model.payment, _key_occurrence(PAYMENT_COUNT_MATCHES_STAGING, rows=-1)
        ),
    )

    def count_violations(check: Check) -> Column:
        row_count = F.when(F.col("check_number") == check.number, F.col("row_count"))
        return (
            F.count(row_count)
            if check in _UNIQUE_KEYS
            else F.coalesce(F.sum(row_count), F.lit(0))
        )

    return measure(
        violations_df, {check: count_violations(check) for check in MODEL_CHECKS}
    )


def model_violations(model: StarModel) -> DataFrame:
    """Return every key in a stored model that violates a constraint, since Parquet does not enforce constraints."""
    slot_counts = (
        model.payment_product.dropna(subset=["record_id"])
        .groupBy("record_id", "product_number")
        .count()
    )
    orphans = exclude_known_keys(
        slot_counts, model.payment.select("record_id").distinct(), "record_id"
    )
    orphan_products = orphans.select(
        "record_id", "product_number", F.lit(PAYMENT_FK_VALID.number), "count"
    )
    checks = (*MODEL_CHECKS, PAYMENT_FK_VALID)
    check_names = F.create_map(
        *(F.lit(item) for check in checks for item in (check.number, check.name))
    )
    violations_df = (
        _find_violating_keys(model)
        .union(orphan_products)
        .withColumn("check_name", check_names[F.col("check_number")])
    )
    return violations_df.select(
        "check_name", "key_value", "product_number", "row_count"
    )


def check_outputs(payments: DataFrame, output_dir: str) -> DataFrame:
    """Run checks 15 to 17: the report files exist, the total is positive and the concentration is in range."""
    total_amount = F.max("total_amount")
    top_amount = F.max("top_1pct_amount")
    metrics = {
        OUTPUTS_PRESENT: F.lit(
            float(len(missing_outputs(payments.sparkSession, output_dir)))
        ),
        TOTAL_POSITIVE: F.coalesce(total_amount.cast("double"), F.lit(0.0)),
        CONCENTRATION_IN_RANGE: safe_divide(top_amount, total_amount) * 100,
    }
    return measure(top_percent(payments), metrics)
