import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from urllib.parse import quote

import numpy as np
from pyspark.sql import functions as F

from tests.support import evaluate_expression
from tillwright.functions import json_values, numbers, text, times, vectors


def random_texts(alphabet: str, count: int = 500) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_title_case_matches_python(spark):
    texts = [
        "men's 3d bib-shorts",
        "a軽b",
        "ŉa",
        "ΟΔΟΣ",
        *random_texts("aBzñÉßǆ 3'-_\t\n\xa0軽🙂𐐨"),
    ]
    assert evaluate_expression(spark, text.title_case("x"), texts) == [
        value.title() for value in texts
    ]


def test_whitespace_functions_handle_unicode_whitespace(spark):
    texts = random_texts("ab \t\n\r\xa0　 \x85")
    assert evaluate_expression(spark, text.strip("x"), texts) == [
        value.strip() for value in texts
    ]
    assert evaluate_expression(spark, text.normalize_whitespace("x"), texts) == [
        " ".join(value.split()) for value in texts
    ]
    assert evaluate_expression(spark, text.is_blank("x"), [None, "", "　\n", " a"]) == [
        True,
        True,
        True,
        False,
    ]


def test_percent_encode_matches_python(spark):
    texts = ["%2F %7E", *random_texts("a Z9*/~+%&=_.-\nñ📦")]
    assert evaluate_expression(spark, text.percent_encode("x"), texts) == [
        quote(value) for value in texts
    ]


def test_round_float_to_cents_matches_numpy(spark):
    amounts = [10.075, 2.675, 0.125, -0.135, *(np.arange(1, 2000) / 200).tolist()]
    assert (
        evaluate_expression(
            spark, numbers.round_float_to_cents(F.col("x")), amounts, "double"
        )
        == np.round(amounts, 2).tolist()
    )


def test_divide_to_cents_is_exact_at_rounding_boundary(spark):
    divisor = Decimal("999999999999999.9800")
    boundary = divisor / 200
    dividends = [
        boundary,
        boundary - Decimal("0.0001"),
        -boundary,
        Decimal("0.0001") - boundary,
    ]
    assert Fraction(boundary) / Fraction(divisor) == Fraction(1, 200)
    quotient = numbers.divide_to_cents(F.col("x"), F.lit(divisor))
    assert evaluate_expression(spark, quotient, dividends, "decimal(24,4)") == [
        0.01,
        0.0,
        -0.01,
        0.0,
    ]
    assert evaluate_expression(
        spark,
        numbers.divide_to_cents(F.col("x"), F.lit(0)),
        [boundary],
        "decimal(24,4)",
    ) == [None]


def test_prices_are_parsed_strictly(spark):
    cases = {
        " 12 ": "12",
        "+.5": "0.5",
        "7.": "7",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.5E2": "150",
        "0e99": "0",
        "1e-999999999": "0",
        "999999999999999.9999": "999999999999999.9999",
    } | dict.fromkeys(
        [
            "1e15",
            "1e999999999",
            "12,5",
            "\t12",
            "12\n",
            "１２",
            "1d",
            ".",
            "1e",
            "Infinity",
        ]
    )
    expected = [value and Decimal(value) for value in cases.values()]
    assert (
        evaluate_expression(spark, numbers.parse_price(F.col("x")), cases) == expected
    )


def test_integers_are_parsed_exactly(spark):
    cases = {
        " -12 ": -12,
        "12.0": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-0.0": 0,
        "0e50": 0,
        "9223372036854775807.0": 2**63 - 1,
    } | dict.fromkeys(
        [
            "12.5",
            "1e-30",
            "12.0000000000000000000001",
            "9223372036854775808",
            "1e19",
            "0x10",
            "?",
        ]
    )
    assert evaluate_expression(spark, numbers.parse_whole(F.col("x")), cases) == list(
        cases.values()
    )


def test_parse_double_accepts_only_finite_numbers(spark):
    cases = {"-3.5e-1": -0.35, "5.": 5.0} | dict.fromkeys(
        ["1e999", "inf", "NAN", "1f", "0x1p3"]
    )
    assert evaluate_expression(spark, numbers.parse_double(F.col("x")), cases) == list(
        cases.values()
    )


def test_only_a_single_well_formed_json_object_is_valid(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "7",
        '"{}"',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "{} x",
        "{}]",
        "{}, {}",
    ]
    invalid.append('{},"end of document"] junk')
    json_values.allow_duplicate_json_keys(spark.range(0))
    is_object = json_values.unwrap_json_object(
        json_values.parse_wrapped_json("x")
    ).isNotNull()
    assert evaluate_expression(spark, is_object, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_cast_json_value_does_not_coerce_types(spark):
    inputs = ['"7"', "7", "7.0", "7e0", "3000000000", "true", "[7]", "null"]

    def cast_inputs(data_type: str) -> list:
        return evaluate_expression(
            spark, json_values.cast_json_value(F.parse_json("x"), data_type), inputs
        )

    assert cast_inputs("string") == ["7", None, None, None, None, None, None, None]
    assert cast_inputs("int") == [None, 7, None, None, None, None, None, None]
    assert cast_inputs(numbers.AMOUNT_TYPE) == [
        None,
        7,
        7,
        7,
        3_000_000_000,
        None,
        None,
        None,
    ]


def test_timestamp_in_session_dst_gap_is_formatted_without_shifting(spark):
    dst_gap_timestamps = [datetime(2025, 9, 7, 0, 30, 5, 999_999)]
    assert evaluate_expression(
        spark, times.format_iso_seconds(F.col("x")), dst_gap_timestamps, "timestamp_ntz"
    ) == ["2025-09-07T00:30:05"]


def test_valid_vector_requires_expected_dimension_and_finite_values(spark):
    inputs = [
        [0.0, -1.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("inf")],
        [-float("inf"), 1.0],
    ]
    assert (
        evaluate_expression(
            spark, vectors.is_valid_vector("x", 2), inputs, "array<float>"
        )
        == [True] + [False] * 7
    )
