"""Unit tests for column expressions."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tallyhall.functions import dates, numbers, text
from tallyhall.functions.similarity import name_score, weighted_score
from tallyhall.settings import Scheme
from tests import brute_force
from tests.support import evaluate, session_settings


def check(spark, expression, cases, dtype="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, dtype))) == cases


def test_cell_number_parses_only_plain_decimals(spark):
    invalid = [
        "1,000",
        "5d",
        "2f",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e999",
        "１２",
        "",
        ".",
        "4\n",
        "1 2",
        None,
    ]
    cases = {"+3": 3.0, ".5": 0.5, "6.": 6.0, "1e2": 100.0, " -4\t": -4.0}
    check(spark, numbers.cell_number("x"), cases | dict.fromkeys(invalid))


def test_extract_leading_number(spark):
    cases = {
        "65.9%": 65.9,
        "1,000": 1.0,
        "\t5d": 5.0,
        "1e": 1.0,
        "1e2x": 100.0,
        "£250": None,
        "1e999": None,
        "": None,
    }
    check(spark, numbers.extract_leading_number("x"), cases)


def test_whole_number_parses_only_64_bit_integers(spark):
    cases = {
        " -7 ": -7,
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "+1": None,
        "1.0": None,
        "1\t": None,
    }
    check(spark, numbers.whole_number("x"), cases)


def test_real_number_accepts_infinity_but_rejects_suffixes_and_hex(spark):
    cases = {
        " -1.5E3 ": -1500.0,
        "-Infinity": -math.inf,
        "inf": math.inf,
        "5d": None,
        "0x1p3": None,
        "": None,
    }
    check(spark, numbers.real_number("x"), cases)


def test_rounding_and_truncation(spark):
    check(
        spark,
        numbers.round_to_int("x"),
        {2.5: 2, 3.5: 4, -2.5: -2, 2.51: 3, None: None},
        "double",
    )
    check(spark, numbers.truncate_to_int("x"), {2.9: 2, -2.9: -2, None: None}, "double")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "to_int", [numbers.round_to_int, numbers.truncate_to_int, numbers.truncated_sum]
)
def test_bigint_overflow_raises(spark, to_int, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="64 bits"
    ):
        evaluate(spark, to_int("x"), [1e19], "double")


def test_integer_percentages_are_truncated(spark):
    check(
        spark, numbers.percent_int(lit(10), "x"), {11: 90, 10: 100, 0: None}, "bigint"
    )
    check(spark, numbers.percent_int("x", lit(100)), {29: 28}, "bigint")


@pytest.mark.parametrize(
    "values, exact, truncated",
    [
        ([0.1] * 10, 1.0, 1),
        ([0.1, 0.2, None, math.nan, math.inf], 0.3, 0),
        ([-1.5, 0.25], -1.25, -1),
        ([2.0**53, 1.0, 1.0, 1.0], 2.0**53 + 4, 2**53 + 3),
        ([2.0**62, 2.0**61, -0.5], 2.0**62 + 2.0**61, 2**62 + 2**61 - 1),
        ([123456789.1, 0.2, -0.3], 123456789.0, 123456789),
        ([0.9999999999999], 0.9999999999999, 0),
        ([5.0, 1e-30, -5.0], 1e-30, 0),
        ([], 0.0, 0),
    ],
)
def test_sums_are_exact(spark, values, exact, truncated):
    sums = struct(numbers.exact_sum("x"), numbers.truncated_sum("x"))
    assert evaluate(spark, sums, values, "double") == [(exact, truncated)]


def test_strips_unicode_whitespace(spark):
    check(
        spark,
        text.strip_right("x"),
        {
            " a b \t\u00a0\u3000\n": " a b",
            "\u00a0": "",
            "a\u200b": "a\u200b",
            None: None,
        },
    )
    check(spark, text.strip("x"), {"\t\u00a0a b\u2003": "a b"})
    check(spark, text.normalise_whitespace("x"), {"\ta \u00a0\nb ": "a b"})


def test_theme_labels(spark):
    check(
        spark,
        text.normalise_theme("x"),
        {"AGE (FUNDED)\t": "AGE - FUNDED", "AGE (Applied)": "AGE (Applied)"},
    )
    check(
        spark,
        text.extract_theme_stage("x"),
        {"AGE - FUNDED": "FUNDED", "- APPLIED": "APPLIED", "AGE -FUNDED": None},
    )
    check(
        spark,
        text.base_theme("x"),
        {
            "AGE \t- APPLIED": "AGE",
            "A - FUNDED - APPLIED": "A - FUNDED",
            "BIDS": "BIDS",
        },
    )
    check(
        spark,
        text.theme_slug("x"),
        {"WEB/PORTAL USE": "web_portal_use", "A (B) - FUNDED": "a_b_funded"},
    )
    assert Scheme("Civic Pillars 2024 ", "revenue").key == "civic_pillars"


def test_number_labels(spark):
    cases = {
        12500.25: "12,500.25",
        0.5: "0.5",
        -2.0: "-2",
        1.0005: "1.001",
        -0.0625: "-0.063",
        999.9996: "1,000",
        None: None,
    }
    check(
        spark,
        numbers.format_number_label("x"),
        cases | {1e21: "1,000,000,000,000,000,000,000"},
        "double",
    )
    check(
        spark,
        numbers.format_number_label("x", "£"),
        {-1234: "£-1,234", 2**63 - 1: f"£{2**63 - 1:,}"},
        "bigint",
    )


def test_compact_labels(spark):
    cases = {
        -5000: "-5000",
        1000: "1000",
        1001: "1.0k",
        1150: "1.2k",
        1250: "1.3k",
        100_000: "100.0k",
        100_500: "101k",
    }
    cases |= {
        10**6: "1000k",
        10**6 + 1: "1.0M",
        10**9: "1000.0M",
        1_049_999_999: "1.0B",
        10**18: "1000000000.0B",
    }
    check(spark, numbers.compact_label("x"), cases, "bigint")


def test_percent_labels(spark):
    cases = {
        346: "65.9%",
        456: "50.0%",
        1848: "12.34%",
        100: "228.0%",
        3200: "7.12%",
        10**7: "0.0%",
        0: None,
    }
    check(spark, numbers.format_percent(lit(228), "x"), cases, "bigint")


def test_short_labels_count_code_points(spark):
    check(
        spark,
        text.short_label("x", upper=True),
        {"🎪côte": "🎪CÔ", "ab": "AB", None: None},
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Sao_Paulo"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    ordinals = {
        1: "1st",
        2: "2nd",
        3: "3rd",
        4: "4th",
        11: "11th",
        12: "12th",
        13: "13th",
        21: "21st",
        22: "22nd",
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        cases = {
            date(2018, 11, day): f"{ordinal} Nov 2018"
            for day, ordinal in ordinals.items()
        }
        check(
            spark, dates.date_label("x", "day_month_year"), cases | {None: None}, "date"
        )
        weeks = {
            date(2022, 11, day): date(2022, 11, friday)
            for day, friday in {1: 4, 4: 4, 5: 11}.items()
        }
        check(spark, dates.week_ending("x"), weeks, "date")
        check(
            spark,
            dates.decimal_year("x"),
            {date(2023, 1, 1): 2023.0, date(2024, 7, 2): 2024.5},
            "date",
        )


def test_decodes_list_literals(spark):
    decoded = {
        "[]": [],
        " [ 'a' , None, ] ": ["a", None],
        r"""["B's", 'a\'\\\n', 'None', '']""": ["B's", "a'\\n", "None", ""],
    }
    malformed = [
        "",
        "bare",
        "['cut",
        "[,]",
        "['a' 'b']",
        "['a',,]",
        "[1]",
        "['a'] x",
        "[NoneNone]",
    ]
    check(
        spark,
        text.decode_list("x"),
        decoded | {cell: [cell] for cell in malformed} | {None: None},
    )
    check(
        spark,
        text.is_unparsed_list("x"),
        dict.fromkeys([*decoded, None], False) | dict.fromkeys(malformed, True),
    )


def test_decodes_large_list_without_truncation(spark):
    cell = repr(["'\"" * 20_000] + ["School"] * 20_000)
    assert evaluate(spark, F.size(text.decode_list("x")), [cell, cell[:-1]]) == [
        20_001,
        1,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text("aN ,'\"\\[]é")), min_size=20))
def test_decode_list_round_trips_repr(spark, item_lists):
    assert evaluate(spark, text.decode_list("x"), map(repr, item_lists)) == item_lists


def test_name_scores(spark):
    score = name_score(text.match_key("x"), lit("ash and elm north"))
    cases = {
        " ASH and-Elm  North": 100.0,
        "Ash & Elm North": 95.0,
        "Ash and Elm South": 100 * (1 - 2 / 17),
        "&": 0.0,
        None: None,
    }
    check(spark, score, cases)


@settings(max_examples=500, deadline=None, database=None)
@given(
    *[st.text("abc  ", max_size=size).map(brute_force.match_key) for size in (12, 90)]
)
def test_weighted_score_matches_reference(left, right):
    assert weighted_score(left, right) == pytest.approx(
        brute_force.weighted_score(left, right)
    )
