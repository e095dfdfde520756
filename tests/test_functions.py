"""Tests for parsing, exact monetary arithmetic and label formatting. Malformed values are synthetic."""

import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.builders import create_df
from tillhouse.functions import labels, parsing
from tillhouse.functions.money import (
    discounted_total,
    money_sum,
    safe_ratio,
    rounded_ratio,
)
from tillhouse.functions.text import is_blank, title_case

AMOUNT_EXPR = "double(text)"


def assert_evaluates_to(spark, expression: Column, expected: dict) -> None:
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", expression).collect()) == expected


def utc_timestamp(*parts: int) -> float:
    return datetime(*parts, tzinfo=UTC).timestamp()


def test_parse_number_accepts_only_decimal_literals(spark):
    valid = {"12": 12, " -1.5 ": -1.5, "+.5": 0.5, "7.": 7, "1e3": 1000, "2.5E-1": 0.25}
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "12,50",
        "$5",
        "10%",
        "١",
        "1e999",
    ]
    invalid += ["1d", "0x1p3", "\t1", "1\n"]
    assert_evaluates_to(
        spark, parsing.parse_number("text"), valid | dict.fromkeys(invalid)
    )


def test_parse_whole_number_truncates_and_rejects_int32_overflow(spark):
    expected = {
        "2.75": 2,
        "-0.9": 0,
        "1e2": 100,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "NaN": None,
    }
    expected |= {"0.99999999999999999": 0, f" {'9' * 40}e-39": 9, f"{'0' * 30}12.5": 12}
    expected |= {"1e999": None, "1" * 20 + "d": None}
    assert_evaluates_to(spark, parsing.parse_whole_number("text"), expected)


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    invalid = ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "31-13-2026"]
    invalid += ["2024-1-1 10:00:00", "2024-01-01T10:00:00", "2024-01-01 10:00:00 "]
    expected = {
        "2024-02-29 23:59:59": utc_timestamp(2024, 2, 29, 23, 59, 59)
    } | dict.fromkeys(invalid)
    assert_evaluates_to(spark, parsing.parse_timestamp("text").cast("double"), expected)


def test_parse_iso_timestamp_defaults_missing_fields_and_converts_to_utc(spark):
    valid = {
        " 2024-03-01 ": utc_timestamp(2024, 3, 1),
        "2024-03-01T10:15": utc_timestamp(2024, 3, 1, 10, 15),
        "2024-03-01 10:15:30.25Z": utc_timestamp(2024, 3, 1, 10, 15, 30, 250000),
        "2024-03-01T23:00:00-05:30": utc_timestamp(2024, 3, 2, 4, 30),
    }
    invalid = [
        "01-03-2024",
        "2024-03-01T10",
        "2024-03-01T10:15Z",
        "2024-03-01 10:15:30.1234567",
        "2024-02-30",
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_iso_timestamp("text").cast("double"),
        valid | dict.fromkeys(invalid),
    )


def test_only_spaces_count_as_padding_or_word_separators(spark):
    assert_evaluates_to(
        spark,
        is_blank("text"),
        {None: True, "": True, "  ": True, "\t": False, "NaN": False},
    )
    expected = {
        " HI-FI & radio": "Hi-fi & Radio",
        "éCLAIR\u00a0MIX": "Éclair\u00a0mix",
        "  ": "",
        "": None,
    }
    assert_evaluates_to(spark, title_case("text"), expected)


def test_money_sum_is_exact(spark):
    rng = random.Random(1)
    rows = [
        (Decimal(rng.randint(-(10**9), 10**11)).scaleb(-rng.choice([2, 2, 3, 9])), n)
        for n in range(2000)
    ]
    amounts = create_df(
        spark,
        "amount double, times int",
        [(float(amount), times) for amount, times in rows],
    )
    sums = (
        amounts.repartition(5)
        .agg(money_sum("amount"), money_sum("amount", "times"))
        .first()
    )
    assert sums == (
        float(sum(amount for amount, _ in rows)),
        float(sum(amount * times for amount, times in rows)),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sum_handles_extreme_magnitudes(spark, ansi):
    groups = [
        ["0.1", "0.2"],
        ["1e17", *["5.25"] * 64],
        ["1e20", "1e17"],
        ["1e300", "0.01"],
        ["1e300", "-1e300", "0.07"],
        ["1.7e308", "1.7e308"],
        ["1234567890.125", "0.333", "0.003"],
        ["1.0000000001", "1.0000000004"],
        ["1e-300"],
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    amounts = create_df(
        session,
        "key int, amount double",
        [(n, float(x)) for n, group in enumerate(groups) for x in group],
    )
    subtotals = amounts.groupBy("key").agg(money_sum("amount").alias("amount"))
    totals = subtotals.groupBy("key").agg(money_sum("amount"))
    with localcontext(prec=400):
        assert dict(totals.collect()) == {
            key: float(sum(map(Decimal, group))) for key, group in enumerate(groups)
        }


def test_discounted_total_matches_decimal_arithmetic(spark):
    rows = [
        (n, Decimal(cents) / 100, Decimal(pct))
        for n in (1, 3)
        for cents in range(999)
        for pct in (5, "12.5", 50)
    ]
    input_df = create_df(
        spark,
        "n int, price double, off double",
        [(n, float(price), float(pct)) for n, price, pct in rows],
    )
    totals = [
        total
        for (total,) in input_df.select(discounted_total("n", "price", "off")).collect()
    ]
    assert totals == [
        float((n * price * (100 - pct)).quantize(1, ROUND_HALF_UP) / 100)
        for n, price, pct in rows
    ]


def test_safe_ratio_returns_zero_for_zero_or_null_denominator(spark):
    assert_evaluates_to(
        spark, safe_ratio(F.lit(1), F.expr(AMOUNT_EXPR)), {"4": 0.25, "0": 0, None: 0}
    )
    assert_evaluates_to(spark, safe_ratio(F.expr(AMOUNT_EXPR), F.lit(2)), {None: None})


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    expected = {"3.015": 1.01, "3.014999999": 1.0, "3e17": 1e17, "3e300": 1e300}
    assert_evaluates_to(
        spark, rounded_ratio(F.expr(AMOUNT_EXPR), F.lit(3), 2), expected
    )


def test_label_formatting(spark):
    amount = F.expr(AMOUNT_EXPR)
    assert_evaluates_to(
        spark, labels.format_dollars(amount), {"1234.5": "$1,235", None: None}
    )
    assert_evaluates_to(
        spark, labels.format_dollars(amount, 2), {"1234.5": "$1,234.50"}
    )
    assert_evaluates_to(
        spark, labels.format_thousands(amount), {"1234500": "$1235K", "499": "$0K"}
    )
    assert_evaluates_to(
        spark,
        labels.format_millions(amount),
        {"1234450000": "$1234.5M", "150000": "$0.2M", None: None},
    )
    assert_evaluates_to(
        spark, labels.format_percent(F.lit(1), amount), {"8": "13%", "0": "0%"}
    )
