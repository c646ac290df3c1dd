"""Tests for the column expressions that parse and normalize raw values."""

import math
import random
import sys
from datetime import UTC, date, datetime

from pyspark.sql.functions import array, col

from popstrata.functions import dates, links, names, numbers
from popstrata.functions.missing import (
    NULL_MARKERS,
    null_if_missing,
    with_missing_as_null,
)
from popstrata.functions.responses import response_counts
from popstrata.session import session_settings
from popstrata.sources.extracts import literal_table
from tests import brute_force
from tests.comparison import collect_rows
from tests.tables import body


def evaluate_expression(spark, expression, values, value_type="string") -> list:
    """Evaluate an expression on column ``x`` for each value. Repartitioning prevents constant folding."""
    df = literal_table(
        spark, list(enumerate(values)), f"place int, x {value_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("place", expression)), key=lambda row: row[0]
        )
    ]


def assert_expression_results(
    spark, expression, expected: dict, value_type="string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, expected, value_type),
                strict=True,
            )
        )
        == expected
    )


def test_only_exact_null_markers_are_treated_as_missing(spark):
    expected = {
        **dict.fromkeys(NULL_MARKERS),
        **{text: text for text in (" NA", "na", "NAN", " ", "#N/A N/A ")},
    }
    assert_expression_results(spark, null_if_missing(col("x")), expected)
    df = literal_table(
        spark,
        [(text, math.nan, 0) for text in expected],
        "`a.b``c` string, d double, n bigint",
    )
    assert collect_rows(with_missing_as_null(df)) == [
        (text, None, 0) for text in expected.values()
    ]


def test_normal_form_strips_all_unicode_whitespace_and_nothing_else(spark):
    assert set(names.WHITESPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }
    raw_names = [f"{char}A {char}B{char}" for char in names.WHITESPACE] + [
        "\u200bA",
        "İSTANBUL",
        "ΟΔΟΣ",
        "ẞ",
        " ",
    ]
    assert_expression_results(
        spark,
        names.normal_form("x"),
        {None: None, **{name: name.lower().strip() for name in raw_names}},
    )


def test_parse_credited_artists_splits_and_deduplicates(spark):
    expected = {
        "a & b": ["a", "b"],
        "a &  A\t &  & c": ["a", "c"],
        "a&b": ["a&b"],
        "a & & b": ["a", "& b"],
    }
    assert_expression_results(spark, names.parse_credited_artists(col("x")), expected)


def test_standardizes_column_names(spark):
    expected = {
        "Length (s)": "length_s",
        "Length-(s) ": "length_s",
        "Été²": "été",
        "?": "unnamed",
        "a__1": "a_1",
    }
    assert_expression_results(spark, names.standard_column_name("x"), expected)


def test_parse_iso_date_requires_valid_date_and_strict_format(spark):
    invalid = [
        "2015",
        "2015-02-29",
        "2015-2-3",
        "0000-01-01",
        "2015-01-01\n",
        " 2015-01-01",
        "２０１５-01-01",
        None,
    ]
    valid = {
        "2016-02-29": date(2016, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_expression_results(
        spark, dates.parse_iso_date("x"), {**dict.fromkeys(invalid), **valid}
    )


def test_day_and_week_truncation_uses_utc(spark):
    sunday_night = datetime(2024, 9, 29, 23, 59, 59, 999_999, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, UTC)
    expected = {
        sunday_night: [date(2024, 9, 29), date(2024, 9, 23)],
        before_epoch: [date(1969, 12, 31), date(1969, 12, 29)],
    }
    assert_expression_results(
        spark, array(dates.utc_day("x"), dates.utc_week("x")), expected, "timestamp"
    )


def test_extracts_link_keys_from_urls(spark):
    expected = {
        "https://www.tube.example/watch?v=abc&t=1s": "abc&t=1s",
        "https://tube.example/watch?v=a&lv=b": "b",
        "https://tube.example/embed/E": "https://tube.example/embed/E",
        "https://tb.example/xyz?si=q": "xyz?si=q",
        "tb.example": "tb.example",
        "https://tb.example/": None,
        "tube.example tb.example/v=": None,
        "https://TUBE.example/watch?v=abc": None,
        None: None,
    }
    assert_expression_results(spark, links.extract_link_key("x"), expected)


def test_link_hosts_are_configurable(spark):
    with session_settings(
        spark,
        {links.LONG_HOST_SETTING: "clips.test", links.SHORT_HOST_SETTING: "c.test"},
    ):
        assert_expression_results(
            spark,
            links.extract_link_key("x"),
            {"clips.test/w?v=a": "a", "c.test/b": "b", "tb.example/c": None},
        )


def test_decimal_comma_format_uses_shortest_repr_and_round_trips(spark):
    rng = random.Random(3)
    values = [
        0.0,
        2.0,
        1e-3,
        1e-4,
        9.5e-5,
        1e-5,
        0.00095,
        1e7,
        12345678.0,
        1e15,
        1e16,
        2e-15,
        -0.05,
    ]
    for _ in range(20_000):
        values.append(
            rng.randrange(10 ** rng.randint(1, 15))
            / rng.randint(1, 10 ** rng.randint(1, 15))
        )
    formatted = evaluate_expression(
        spark, numbers.format_decimal_comma(col("x")), values, "double"
    )
    assert formatted == [repr(value).replace(".", ",") for value in values]
    assert (
        evaluate_expression(spark, numbers.parse_decimal_comma(col("x")), formatted)
        == values
    )


def test_integer_parsing_preserves_64_bit_precision(spark):
    expected = {
        "120,0": 120,
        "-1,2e3": -1200,
        "1200E-2": 12,
        "0e999999999999": 0,
        "9007199254740993,0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9,223372036854775807e18": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "1e19", "1e999999999999"]),
        **dict.fromkeys(["0,5", "1.0", "1,", " 1", "1\n", "nan", None]),
    }
    assert_expression_results(
        spark, numbers.parse_whole_decimal_comma(col("x")), expected
    )


def extract_response_counts(spark, bodies: list, status: int | None = 200) -> list:
    responses_df = literal_table(
        spark,
        [(i, status, text) for i, text in enumerate(bodies)],
        "n int, status int, body string",
    )
    counts_by_index = dict(
        collect_rows(
            responses_df.repartition(2).select("n", response_counts("status", "body"))
        )
    )
    return [
        counts_by_index[i] and tuple(counts_by_index[i]) for i in range(len(bodies))
    ]


def test_omitted_counts_are_zero_and_failed_or_malformed_responses_are_null(spark):
    # Synthetic API responses, most of them deliberately malformed.
    expected = {
        body(view=10, comment=2): (10, 0, 2),
        body(view="007", like=10**15 - 1): (7, 10**15 - 1, 0),
        body(): (0, 0, 0),
        ' {"items": [{"statistics": {"likeCount": 3, "other": [{}]}}, 5, {"statistics": 1}]}\n': (
            0,
            3,
            0,
        ),
        '{"items":[{"\\u0073tatistics":{"viewCount":"\\u0031"}}]}': (1, 0, 0),
        **dict.fromkeys(
            body(view=count)
            for count in ("", "1.2K", "7.0", "-1", " 1", "1\n", "٣", 10**15)
        ),
        **dict.fromkeys(
            f'{{"items":[{{"statistics":{{"viewCount":{count}}}}}]}}'
            for count in ("null", "7.0", "1e2", "07", "[1]")
        ),
        **dict.fromkeys(
            f'{{"items":{items}}}'
            for items in ("[]", "[{}]", "[null]", '[{"statistics":[]}]', "null")
        ),
        **dict.fromkeys(
            [
                body(view=1)[:-1],
                body(view=1) + "x",
                f"[{body(view=1)}]",
                body(view=1).replace('"', "'"),
            ]
        ),
        '{"items":{"statistics":{}}}': None,
        **dict.fromkeys(
            body(view=5) + suffix for suffix in (',"x":1', ",{}", ',{"seal":0}]}', "]}")
        ),
        '{"items":["{\\"statistics\\":{}}"]}': None,
        '{"items":[{"statistics":{"viewCount":-0}}]}': None,
        '{"seal":[-0, -0.5, 1e-05],"items":[{"id":"a-0","statistics":{"viewCount":0}}]}': (
            0,
            0,
            0,
        ),
        '{"items":[{},{"statistics":{}}]}': None,
        "": None,
        None: None,
    }
    assert (
        dict(zip(expected, extract_response_counts(spark, list(expected)), strict=True))
        == expected
    )
    assert (
        extract_response_counts(spark, [body(view=1)], 500)
        == extract_response_counts(spark, [body(view=1)], None)
        == [None]
    )


def test_response_counts_match_reference_json_parser_on_mutated_bodies(spark):
    valid_body = (
        body(view=120, like=7, favorite=0, comment=2)[:-1]
        + ',"pageInfo":{"totalResults":1}}'
    )
    bodies = [
        valid_body[:pos] + valid_body[pos + 1 :] for pos in range(len(valid_body))
    ]
    bodies += [
        valid_body[:pos] + char + valid_body[pos:]
        for pos in range(len(valid_body) + 1)
        for char in '"\\,:{}[] \n9'
    ]
    mismatches = [
        text
        for text, actual in zip(bodies, extract_response_counts(spark, bodies))
        if actual != brute_force.parse_response_counts(text)
    ]
    assert not mismatches
