from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlight.model.star import StarModel
from ledgerlight.quality import history, suites
from ledgerlight.quality.checks import (
    WARNING,
    Check,
    QualityGateError,
    enforce,
    expect_no_rows,
    measure,
)
from ledgerlight.quality.repair import repair_model, repair_summary
from ledgerlight.schema import (
    AMOUNT,
    MANUFACTURER_SCHEMA,
    PAYMENT_SCHEMA,
    PAYMENT_PRODUCT_SCHEMA,
    RECIPIENT_SCHEMA,
)
from ledgerlight.staging.records import stage
from tests.support import feed, create_df, rows_of

ONE = Decimal(1)


def test_staging_checks_detect_invalid_rows(spark):
    # Deliberately corrupted: a load never stores such rows.
    rows = [
        (None, ONE, "TX", "m", "p"),
        (" ", None, "tx", None, "p"),
        *[("a", -ONE, None, "m", None)] * 3,
    ]
    base_schema = f"record_id string, {AMOUNT} decimal(18,2), recipient_state string, manufacturer_id string, "
    staging_df = create_df(
        spark, base_schema + "covered_recipient_profile_id string", rows
    )
    staging_df = staging_df.withColumns(
        {"teaching_hospital_id": F.lit(None), "dq_flags": F.lit("x")}
    )
    results = rows_of(
        suites.check_staging(staging_df, ["tx"]), "check_number", "observed", "passed"
    )
    assert results == [*zip(range(1, 7), [2, 1, 4, 4, 1, 3], [False] * 6), (7, 5, True)]
    empty_input_results = rows_of(
        suites.check_staging(staging_df.limit(0)), "check_number", "observed", "passed"
    )
    assert empty_input_results == [
        (check_number, 0, True) for check_number in (1, 2, 3, 5, 6, 7)
    ]


def test_model_checks_detect_constraint_violations(spark):
    # Deliberately corrupted: a build never stores such rows.
    payment_schema = "record_id string, manufacturer_id string, recipient_id string, payment_amount decimal(9,2)"
    payments = [("a", "m", "r", ONE)] * 3
    payments += [
        ("b", "gone", None, None),
        ("c", "gone", "lost", -ONE),
        ("d", None, "r", ONE),
    ]
    model = StarModel(
        create_df(spark, "manufacturer_id string", [["m"], ["m"]]),
        create_df(spark, "recipient_id string", [["r"]]),
        create_df(spark, payment_schema, payments),
        create_df(
            spark,
            "record_id string, product_number int",
            [("a", 1), ("a", 1), ("a", 6), ("x", 0)],
        ),
    )
    results_df = suites.check_model(model, staging=spark.range(10))
    assert rows_of(results_df, "check_number", "observed") == list(
        zip(range(8, 15), [4, 1, 2, 2, 1, 2, 1])
    )
    assert rows_of(
        suites.model_violations(model).filter("check_name LIKE '%orphan%'")
    ) == [
        ("final.no orphan manufacturer fk", "gone", None, 2),
        ("final.no orphan payment fk", "x", 0, 1),
        ("final.no orphan recipient fk", "lost", None, 1),
    ]


def test_repair_model_resolves_violations_and_preserves_valid_payments(
    spark, warehouse
):
    # Deliberately corrupted: a build never stores such rows.
    payment_schema = "record_id string, manufacturer_id string, recipient_id string, payment_amount decimal(9,2)"
    payments = [
        *[("a", "m", "CR-1", ONE)] * 3,
        ("b", "m", "CR-2", -ONE),
        ("c", None, "TH-07", ONE),
    ]
    products = [
        ("a", 1, 9, "again"),
        ("a", 1, 2, "first"),
        ("a", 6, 3, None),
        ("b", 1, 4, None),
        ("lost", 1, 5, None),
    ]
    product_schema = "record_id string, product_number int, payment_product_id long, product_name string"
    corrupted_model = StarModel(
        create_df(spark, "manufacturer_id string", [["m"], ["m"]]).to(
            MANUFACTURER_SCHEMA
        ),
        create_df(spark, "recipient_id string", [["CR-1"]]).to(RECIPIENT_SCHEMA),
        create_df(spark, payment_schema, payments).to(PAYMENT_SCHEMA),
        create_df(spark, product_schema, products).to(PAYMENT_PRODUCT_SCHEMA),
    )
    repaired_model = repair_model(corrupted_model, warehouse)
    assert suites.model_violations(repaired_model).collect() == []
    assert rows_of(repaired_model.payment, "record_id", "manufacturer_id") == [
        ("a", "m"),
        ("c", "MISSING-MANUFACTURER"),
    ]
    assert rows_of(repaired_model.payment_product, "product_name") == [("first",)]
    assert rows_of(
        repaired_model.recipient, "recipient_id", "teaching_hospital_id"
    ) == [("CR-1", None), ("TH-07", "07")]
    assert rows_of(repair_summary(corrupted_model, repaired_model)) == [
        ("manufacturer", 2, 1, 0, 1, 2),
        ("payment", 5, 2, 1, 0, 2),
        ("payment_product", 5, 1, 3, 0, 1),
        ("recipient", 1, 0, 0, 1, 2),
    ]


def test_output_checks_detect_invalid_outputs(spark, output_dir):
    for name, content in {"top_products": "header\n", "top_specialties": ""}.items():
        Path(output_dir, name).mkdir(parents=True)
        Path(output_dir, name, "part.csv").write_text(content)
    results_df = suites.check_outputs(
        create_df(spark, "payment_amount decimal(18,2)", [[Decimal(0)]]), output_dir
    )
    assert rows_of(results_df, "check_number", "observed", "passed") == [
        (15, 6, False),
        (16, 0, False),
        (17, None, False),
    ]


def test_quality_gate_reports_first_critical_failure(spark):
    staging_df = stage(feed(spark, {"amount": "-5.00", "recipient_state": "CA"}))
    with pytest.raises(
        ValueError, match=r"^\[FAIL\] staging.amount present"
    ) as exc_info:
        enforce(suites.check_staging(staging_df, ["TX"]).collect())
    assert exc_info.value.check_number == 3


def test_supports_custom_checks(spark):
    df = spark.range(3)
    enforce(expect_no_rows(Check(20, "only a warning", WARNING), df).collect())
    enforce(
        measure(
            df, {Check(21, "three rows", passes=lambda count: count == 3): F.count("*")}
        ).collect()
    )
    with pytest.raises(QualityGateError, match="no rows: observed 3"):
        enforce(expect_no_rows(Check(22, "no rows"), df).collect())


def test_check_history_includes_unusable_and_backfilled_deliveries(spark, warehouse):
    feed_df = feed(
        spark,
        {"delivery_id": 1, "id": "a"},
        {"delivery_id": 4, "id": None},
        {"delivery_id": 9, "id": "a"},
    )
    history.record_delivery_checks(warehouse, feed_df.filter("delivery_id = 9"))
    history.record_delivery_checks(warehouse, feed_df)
    assert rows_of(history.check_trend(warehouse).filter("check_number = 5")) == [
        (1, 5, 1, False, 1, 1.0, None),
        (4, 5, 0, True, 0, None, 1.0),
        (9, 5, 1, False, 1, 1.0, None),
    ]
