"""Check column expressions against plain Python. Corrupt strings and email addresses are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from tamiz.functions.figures import DEFAULT_TIERS, format_percent
from tamiz.functions.text import is_email, strip_illegal, trim_white_space
from tamiz.functions.type_maps import suggest_targets_for_declared_type
from tests.building import make_df


def assert_column_function_results(spark, column_fn, cases, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == list(
        cases.values()
    )


def test_format_percent_matches_python_including_rounding_ties(spark):
    totals = (160, 800, 4000, 20_000, 100_000, 2_000_000)
    pairs = [
        (count, total) for total in totals for count in (*range(160), total - 1, total)
    ]
    formatted_df = make_df(spark, "part bigint, whole bigint", pairs).select(
        format_percent(F.col("part"), F.col("whole"))
    )
    assert [row[0] for row in formatted_df.collect()] == [
        f"{count / total * 100:.2f}%" for count, total in pairs
    ]


def test_tier_bounds_are_strict(spark):
    cases = {
        None: None,
        0: "VACIA",
        1: "POCOS",
        99: "POCOS",
        100: "NORMAL",
        10**6: "NORMAL",
        10**6 + 1: "MASIVA",
    }
    assert_column_function_results(spark, DEFAULT_TIERS.of, cases, "bigint")


def test_cleaning_removes_only_illegal_characters(spark):
    all_chars = (
        "".join(map(chr, range(0x100))) + "\N{REPLACEMENT CHARACTER}\N{GRINNING FACE}"
    )
    legal_chars = "\t\n\r" + "".join(map(chr, range(0x20, 0x100))) + "\N{GRINNING FACE}"
    assert_column_function_results(
        spark,
        strip_illegal,
        {all_chars: legal_chars, legal_chars: legal_chars, "\x00": "", None: None},
    )


def test_trims_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE}A B\N{IDEOGRAPHIC SPACE} "
    assert_column_function_results(
        spark,
        trim_white_space,
        {padded: "A B", "\N{ZERO WIDTH SPACE}A": "\N{ZERO WIDTH SPACE}A", " ": ""},
    )


def test_is_email_allows_at_most_one_trailing_line_feed(spark):
    cases = {
        "a@b.co": True,
        "a@b.co\n": True,
        "a@b.co\r": False,
        "a@b.co\n\n": False,
        "a@b.c": False,
        "": False,
    }
    assert_column_function_results(spark, is_email, cases)


def test_declared_types_are_mapped_by_base_type(spark):
    cases = {
        "TIMESTAMP(6) WITH TIME ZONE": ["TIMESTAMP", "ISODate"],
        "number": ["NUMERIC", "NumberLong / Decimal128"],
        "NUMBER (5)": ["VARCHAR", "String"],
        "LONG RAW": ["VARCHAR", "String"],
    }
    assert_column_function_results(
        spark, lambda value: F.array(*suggest_targets_for_declared_type(value)), cases
    )
