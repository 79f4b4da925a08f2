"""Tests for type parsing, exact rounding, date arithmetic and tokenization."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import collect_rows
from tillbook.functions.money import ratio, rounded_mean, multiply_amount
from tillbook.functions.parsing import parse
from tillbook.functions.text import comment_words
from tillbook.functions.times import days_between, truncate_to_hour, seconds_between
from tillbook.operators.frames import create_small_df
from tillbook.session import session_settings
from tillbook.tables import Kind

# The unparseable values are synthetic test data.
VALID_INPUTS = {
    Kind.TEXT: {" a ": " a ", "#N/A": "#N/A", " ": " "},
    Kind.TIME: {
        "2024-02-29 03:04": datetime(2024, 2, 29, 3, 4),
        "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        "2024-03-31 02:30": datetime(2024, 3, 31, 2, 30),
        "0001-01-01 00:00": datetime(1, 1, 1),
    },
    Kind.DATE: {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
    Kind.INTEGER: {" 4 ": 4, "+5": 5, "-007": -7, "\t3\n": 3, "2147483647": 2**31 - 1},
    Kind.NUMBER: {" 1.5 ": 1.5, "-.5": -0.5, "5.": 5.0, "1E-2": 0.01, "1e300": 1e300},
    Kind.AMOUNT: {
        **{
            text: Decimal(text)
            for text in (" 1.005\t", "-0.00", "+1e2", ".1", "0.0049996")
        },
        "1e18": 10**18,
        "1e-99999999": 0,
    },
}
INVALID_INPUTS = {
    Kind.TEXT: [],
    Kind.TIME: [
        "2023-02-29 03:04",
        "2024-01-02 3:04",
        "2024-01-02",
        "2024-01-02T03:04",
        "2024-01-02 24:00",
        "2024-01-02 03:04:60",
        "2024-01-02 03:04:05.6",
        "2024-01-02 03:04Z",
        " 2024-01-02 03:04",
        "2024-01-02 03:04\n",
        "0000-01-01 00:00",
    ],
    Kind.DATE: ["2023-13-01", "2023-1-1", "2023", "2023-01-01 00:00", "2023-01-01 "],
    Kind.INTEGER: ["4.5", "4.0", "1e1", "five", "2147483648", " ", "+", "4 4", "٤"],
    Kind.NUMBER: [
        "1,5",
        "#N/A",
        "NaN",
        "-Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "1e",
        " ",
    ],
    Kind.AMOUNT: ["1,5", "¤4.00", "NaN", "inf", "1_000", "١٢", " ", "1e99999999"],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_parse_is_strict_and_returns_null_for_invalid_input(spark, kind, ansi):
    expected = {
        **VALID_INPUTS[kind],
        **dict.fromkeys([*INVALID_INPUTS[kind], "", None]),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = create_small_df(
            spark, [(text,) for text in expected], "`odd.name` string"
        )
        assert (
            dict(collect_rows(raw_df.select("*", parse("odd.name", kind)))) == expected
        )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(1, 10**12)), min_size=20
    )
)
def test_rounded_mean_rounds_half_up_without_double_rounding(spark, generated_cases):
    near_ties = [
        (5000 * count + offset, count)
        for count in (1, 3, 10**9)
        for offset in (-1, 0, 1)
    ]
    cases = (
        generated_cases
        + near_ties
        + [(-millionths, count) for millionths, count in near_ties]
    )
    rows = [(Decimal(millionths).scaleb(-6), count) for millionths, count in cases]
    sums_df = create_small_df(spark, rows, "amount decimal(38,6), n bigint")
    means_df = sums_df.select(rounded_mean(col("amount"), col("n"), 2))
    with localcontext() as context:
        context.prec = 80
        expected = [
            ((amount / n).quantize(Decimal("0.01"), ROUND_HALF_UP),)
            for amount, n in rows
        ]
    assert collect_rows(means_df) == expected


def test_multiply_amount_preserves_decimal_precision(spark):
    rows = [(Decimal("-1000000000000.0049996001"), count) for count in (0, 1, -1, 3001)]
    amounts_df = create_small_df(spark, rows, "amount decimal(38,10), n bigint")
    expected = [(amount * count,) for amount, count in rows]
    assert (
        collect_rows(amounts_df.select(multiply_amount(col("amount"), col("n"))))
        == expected
    )


def test_mean_and_ratio_return_null_for_zero_denominator(spark):
    one, zero = lit(1), lit(0)
    result_df = spark.range(1).select(rounded_mean(one, zero, 2), ratio(one, zero))
    assert collect_rows(result_df) == [(None, None)]


def test_time_functions_ignore_daylight_saving_gap(spark):
    interval = (datetime(2024, 3, 30, 23, 59), datetime(2024, 3, 31, 2, 30))
    df = create_small_df(spark, [interval], "a timestamp_ntz, b timestamp_ntz")
    result_df = df.select(
        truncate_to_hour("b"), seconds_between(df.a, df.b), days_between("a", "b")
    )
    assert collect_rows(result_df) == [(datetime(2024, 3, 31, 2), 151 * 60, 1)]


def test_comment_words_splits_full_comment_on_non_letters(spark):
    comments = [
        ("TRÈS", "didn't fit2day 📦 Ørath"),
        (None, "x " * 20_000 + "end"),
        (None, None),
    ]
    schema = "review_comment_title_en string, review_comment_message_en string"
    short_row, long_row, null_row = collect_rows(
        create_small_df(spark, comments, schema).select(comment_words())
    )
    assert short_row == (["très", "didn", "t", "fit", "day", "ørath"],)
    assert long_row[0][-1] == "end"
    assert null_row == ([],)
