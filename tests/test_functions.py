"""Edge-case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rxmill.functions import dates, numbers, parsing, text
from rxmill.sources.inline import inline_table
from tests.support.compare import collect_rows


def assert_expression_results(spark, schema, expression, cases):
    """Assert that the expression maps each input (or input tuple) to its value in ``cases``."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = collect_rows(inline_table(spark, inputs, schema).select(expression))
    assert {
        case: result for case, (result,) in zip(cases, results, strict=True)
    } == cases


def test_normalize_text_preserves_tabs_and_inner_spaces(spark):
    cases = {" côte  sud ": "CÔTE  SUD", "a\t": "A\t", "  ": "", None: None}
    assert_expression_results(spark, "x string", text.normalize_text("x"), cases)


def test_is_palindrome(spark):
    cases = {
        "level": True,
        "Level": False,
        "": True,
        "a ": False,
        "😀é😀": True,
        None: None,
    }
    assert_expression_results(spark, "x string", text.is_palindrome("x"), cases)
    assert_expression_results(
        spark, "x int", text.is_palindrome("x"), {121: True, -121: False}
    )


def test_normalize_ndc(spark):
    cases = {" 1-22-3 ": "00001-0022-03", "12345678901": "12345-6789-01"}
    invalid = [
        "1234567890",
        "123456-1-1",
        "1-1",
        "1-1-1-1",
        "1-1-1\n",
        "a-1-1",
        "٣-1-1",
        "",
        None,
    ]
    assert_expression_results(
        spark, "x string", text.normalize_ndc("x"), cases | dict.fromkeys(invalid)
    )


def test_week_number_and_start_match_us_calendar(spark):
    expected_weeks, expected_week_starts = {}, {}
    week, week_start = 0, None
    for day in (date(1995, 1, 1) + timedelta(days=offset) for offset in range(11_000)):
        if day.isoweekday() == 7:
            week, week_start = week + 1, day
        if (day.month, day.day) == (1, 1):
            week = 1
        expected_weeks[day], expected_week_starts[day] = week, week_start
    assert expected_weeks[date(2000, 12, 31)] == 54
    assert_expression_results(
        spark, "x date", dates.us_week_of_year("x"), expected_weeks
    )
    assert_expression_results(
        spark, "x date", dates.week_start("x"), expected_week_starts
    )


def test_whole_hours_ignore_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    cases = {
        (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4)): 3,
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 5, 29, 59, 999999)): 2,
        (datetime(2024, 3, 10), datetime(2024, 3, 12)): 48,
        (datetime(2024, 3, 10), None): None,
    }
    assert_expression_results(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        dates.whole_hours_between("a", "b"),
        cases,
    )


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    cases = {
        (1005, 1000): Decimal("1.01"),
        (-1005, 1000): Decimal("-1.01"),
        (1005, -1000): Decimal("-1.01"),
        (1005 * 10**15 - 1, 10**18): Decimal("1.00"),
        (2**63 - 1, 1): Decimal(2**63 - 1),
        (1, 0): None,
        (None, 1): None,
    }
    assert_expression_results(
        spark, "a bigint, b bigint", numbers.rounded_ratio("a", "b", 2), cases
    )


def test_growth_rate_is_null_for_zero_or_null_baseline(spark):
    cases = {(3, 2): 0.5, (3, 0): None, (3, None): None}
    assert_expression_results(
        spark, "a int, b int", numbers.growth_rate("a", "b"), cases
    )


# The unparseable values are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {" +007 ": 7, "-2147483648": -(2**31)},
            ["64.5", "1,204", "2147483648", "1e3", "7\t", "7\n", "٣", "-"],
        ),
        (
            "decimal(3,1)",
            {"2": Decimal("2.0"), "2.45": Decimal("2.5"), "-99.94": Decimal("-99.9")},
            ["99.95", "2,5", "1e1", ".", "NaN"],
        ),
        (
            "date",
            dict.fromkeys(
                ["2024-02-09", "2/9/2024", "02/09/2024", " 9-fEb-2024"],
                date(2024, 2, 9),
            ),
            [
                "2024-02-30",
                "31/12/2023",
                "2024-2-9",
                "2/9/24",
                "9-February-2024",
                "0000-01-01",
            ],
        ),
        (
            "timestamp_ntz",
            dict.fromkeys(
                ["2024-03-10 02:30:00.000", "2024-03-10T02:30"],
                datetime(2024, 3, 10, 2, 30),
            ),
            ["2024", "now", "2024-03-10 25:00", "2024-03-10 02:30:00Z"],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, readable, unreadable):
    blanks = ["", "  ", None]
    parsed = parsing.parse_field("x", data_type)
    assert_expression_results(
        spark, "x string", parsed, readable | dict.fromkeys(unreadable + blanks)
    )
    expected_flags = dict.fromkeys([*readable, *blanks], False) | dict.fromkeys(
        unreadable, True
    )
    assert_expression_results(
        spark, "x string", parsing.is_unparseable("x", parsed), expected_flags
    )
