"""Tests for column expressions using synthetic boundary values and edge cases."""

import itertools
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tallyframe.functions.fingerprints import row_fingerprint
from tallyframe.functions.names import normalize_name
from tallyframe.functions.parsing import as_int, as_utc_time
from tallyframe.functions.ratios import percent, percent_band, published_percent
from tests.support import plain_files as plain


def evaluate_expression(spark, expression, **columns):
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_as_int_accepts_only_ascii_integers_within_int32_range(spark, either_mode):
    valid_cases = {
        "01": 1,
        " 2 ": 2,
        "+7": 7,
        "-1": -1,
        "2147483647": 2**31 - 1,
        "0" * 30: 0,
    }
    invalid_inputs = [
        "12,0",
        "12.0",
        "2º",
        "#NULO#",
        "",
        "2147483648",
        "1e2",
        "٣",
        "1\xa0",
        None,
    ]
    assert evaluate_expression(spark, as_int("text"), text=list(valid_cases)) == list(
        valid_cases.values()
    )
    assert set(evaluate_expression(spark, as_int("text"), text=invalid_inputs)) == {
        None
    }


def test_as_int_matches_reference_parser_on_short_strings(spark):
    alphabet = ["", "0", "1", "9", "+", "-", ".", " ", "\n", "\x00", "\x1c", "\x7f"]
    texts = sorted({"".join(chars) for chars in itertools.product(alphabet, repeat=4)})
    assert evaluate_expression(spark, as_int("text"), text=texts) == [
        plain.parse_int(text) for text in texts
    ]


def test_timestamps_are_parsed_strictly_as_utc(spark, either_mode):
    valid_cases = {
        "05/10/2025 17:45:38": datetime(2025, 10, 5, 17, 45, 38, tzinfo=UTC),
        "29/02/2024 00:00:00": datetime(2024, 2, 29, tzinfo=UTC),
    }
    invalid_inputs = [
        "29/02/2025 00:00:00",
        "05/10/2025 24:00:00",
        "05/10/2025 17:45:60",
        "5/10/2025 17:45:38",
        " 5/10/2025 17:45:38",
        "05/10/2025 17:45:38 ",
        "2025-10-05 17:45:38",
        None,
    ]
    assert evaluate_expression(
        spark, as_utc_time("text"), text=list(valid_cases)
    ) == list(valid_cases.values())
    assert set(
        evaluate_expression(spark, as_utc_time("text"), text=invalid_inputs)
    ) == {None}


def test_published_percent_rounds_shortest_decimal_representation_half_up(
    spark, either_mode
):
    shares = evaluate_expression(
        spark,
        published_percent("part", "whole"),
        part=[1, 2, 1, -1, 5, 11, None],
        whole=[3, 3, 800, 800, 0, 1, 1],
    )
    assert shares == [
        *map(Decimal, ["33.33", "66.67", "0.13", "-0.13"]),
        None,
        None,
        None,
    ]


def test_percent_returns_null_for_zero_denominator(spark, either_mode):
    assert evaluate_expression(
        spark, percent("part", "whole"), part=[1, 1], whole=[8, 0]
    ) == [12.5, None]


def test_percent_band_is_exact_and_rounds_down(spark):
    counts = dict(part=[29, 57, 1, -1, 1, 1], whole=[100, 100, 3, 3, 0, -5])
    assert evaluate_expression(spark, percent_band("part", "whole"), **counts) == [
        29,
        57,
        33,
        -34,
        None,
        None,
    ]
    assert evaluate_expression(spark, percent_band("part", "whole", 10), **counts)[
        :4
    ] == [20, 50, 30, -40]


def test_normalize_name_strips_accents_and_standardizes_case_and_whitespace(spark):
    names = ["  Ana   Conceição ", "ANA CONCEICAO", "straße", None]
    normalized = evaluate_expression(spark, normalize_name("name"), name=names)
    assert normalized == ["ANA CONCEICAO", "ANA CONCEICAO", "STRASSE", None]


def test_fingerprints_distinguish_values_shifted_between_columns(spark):
    distinct_rows = list(itertools.product([None, "", "a", "aa"], repeat=3))
    df = spark.createDataFrame(distinct_rows * 2, "x STRING, y STRING, z STRING")
    for hash_column in row_fingerprint(df.columns):
        assert df.select(hash_column).distinct().count() == len(distinct_rows)
