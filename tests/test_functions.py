import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlight.functions.money import divide_half_up
from ledgerlight.functions.parsing import parse_amount, parse_date, parse_integer
from ledgerlight.functions.text import (
    ascii_upper,
    trim_to_null,
    safe_partition_value,
    is_blank,
    is_in_ignore_case,
    letters_and_digits,
)
from tests.support import create_df


def evaluate(spark, expression, texts) -> dict:
    return dict(
        create_df(spark, "text string", [[text] for text in texts])
        .select("text", expression)
        .collect()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_cast_mode(configure, request):
    configure({"spark.sql.ansi.enabled": request.param})


def test_whitespace_handling_matches_python_strip(spark):
    rng = random.Random(1)
    alphabet = (
        " \t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u2028\u3000\u200b\ufeff\x00\x7f~!aZ0é…à😀"
    )
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)}
    expected = {None: None} | {text: text.strip() or None for text in texts}
    assert evaluate(spark, trim_to_null("text"), expected) == expected
    assert evaluate(spark, is_blank("text"), expected) == {
        text: value is None for text, value in expected.items()
    }


def test_parse_amount(spark, either_cast_mode):
    valid_cases = {
        "119.00": "119",
        " .5\u3000": "0.5",
        "5.": "5",
        "1e3": "1000",
        "1250e-2": "12.5",
        "+1.005": "1.01",
        "-1.005": "-1.01",
        "-0.004": "0",
        "0e50": "0",
        "1e-999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid_inputs = [
        "",
        " ",
        None,
        "n/a",
        "1,000",
        "$5",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1_0",
        "١٢",
        ".",
        "1e",
        "1 0",
        "1e16",
    ]
    invalid_inputs += ["9999999999999999.995", "1e999999999999"]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_amount(F.col("text")), expected) == expected


def test_parse_integer(spark, either_cast_mode):
    expected = {
        "2.9": 2,
        "-2.9": -2,
        "-0.5": 0,
        ".9": 0,
        "2025.0": 2025,
        "\t7\n": 7,
        "2.5E2": 250,
        "25e-3": 0,
    }
    expected |= {
        "2." + "9" * 45: 2,
        str(2**63 - 1): 2**63 - 1,
        f"-{2**63}.9": -(2**63),
        "0" * 50 + "4": 4,
    }
    expected |= dict.fromkeys([str(2**63), "1e19", "one", "PY2025", "", None])
    assert evaluate(spark, parse_integer(F.col("text")), expected) == expected


def test_numeric_parsing_matches_python_decimal_on_random_inputs(spark):
    rng = random.Random(2)

    def random_digits(max_length: int) -> str:
        return "".join(rng.choices("0459", k=rng.randint(1, max_length)))

    def random_number() -> str:
        mantissa = rng.choice(
            [
                random_digits(12),
                f"{random_digits(8)}.{random_digits(25)}",
                f".{random_digits(5)}",
                f"{random_digits(5)}.",
            ]
        )
        return (
            rng.choice(["", "+", "-"])
            + mantissa
            + rng.choice(["", f"e{rng.randint(-14, 3)}", "E+2"])
        )

    texts = {random_number() for _ in range(2000)}
    expected_amounts = {
        text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=60))
        for text in texts
    }
    assert evaluate(spark, parse_amount(F.col("text")), texts) == expected_amounts
    assert evaluate(spark, parse_integer(F.col("text")), texts) == {
        text: int(Decimal(text)) for text in texts
    }


def test_parse_date(spark, either_cast_mode):
    expected = {
        "05/01/2025": date(2025, 5, 1),
        "\xa05/1/2025\n": date(2025, 5, 1),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid_inputs = [
        "02/30/2025",
        "2/29/2025",
        "13/1/2025",
        "05/01/25",
        "2025-05-01",
        "5/1/2025 00:00",
        "1/1/0000",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_date(F.col("text")), expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (ascii_upper, {"straße é": "STRAßE é", None: None}),
        (letters_and_digits, {"Acmé Labs-2, Inc.": "ACMLABS2INC", "é&": None}),
        (
            lambda column: is_in_ignore_case(column, "yes"),
            {"yEs": True, "yes\n": False, "y": False, None: False},
        ),
    ],
)
def test_text_helpers(spark, function, expected):
    assert evaluate(spark, function("text"), expected) == expected


def test_partition_values_are_path_safe_and_distinct(spark):
    partition_values = evaluate(
        spark, safe_partition_value("text"), ["TX", "../TX", "É", "A" * 300]
    )
    assert partition_values["TX"] == "TX"
    assert len(set(partition_values.values())) == 4
    assert all(
        value.isascii() and value.isalnum() and len(value) < 40
        for value in partition_values.values()
    )


def test_divide_half_up_avoids_double_rounding(spark):
    cases = [
        ("100", 20_001, "0.00"),
        ("0.01", 2, "0.01"),
        ("2.01", 2, "1.01"),
        ("5000000000000", 10**15 + 1, "0.00"),
    ]
    operands = [(Decimal(total), n) for total, n, _ in cases] + [(Decimal(1), 0)]
    df = create_df(spark, "total decimal(38,2), n long", operands)
    means = [
        row[0]
        for row in df.select(divide_half_up(F.col("total"), F.col("n"))).collect()
    ]
    assert means == [Decimal(mean) for _, _, mean in cases] + [None]
