from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.errors import NumericConversionError
from reelmart.frames import create_small_df
from reelmart.functions.numbers import (
    conversion_errors,
    percent,
    require_number,
    to_double,
    to_integer,
)
from reelmart.functions.text import (
    blank_to_null,
    clean_list,
    parse_distinct_entries,
    split_list,
    normalize_name,
)
from reelmart.functions.times import hours_between, ceil_to_utc_day, utc_date
from tests.support import hours, collect_sorted_rows, settings


def evaluate(spark, column, texts):
    return dict(
        create_small_df(spark, [(text,) for text in texts], "text string")
        .select("text", column)
        .collect()
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_to_double_parses_only_finite_decimal_strings(spark, ansi):
    valid = {
        "7": 7.0,
        " -7.5 ": -7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "6e-04": 0.0006,
        "1E+2": 100.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1,204",
        "95 min",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t7",
        "7\n",
        "٣",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, to_double("text"), [*valid, *invalid]
        ) == valid | dict.fromkeys(invalid)


def test_to_integer_rounds_half_away_from_zero(spark):
    expected = {
        "2.0": 2,
        "44.5": 45,
        "-2.5": -3,
        "1.2e3": 1200,
        "0.49999999999999999999": 0,
        "0e100": 0,
        "1e-999999999": 0,
        "2147483647.4": 2147483647,
        "-2147483648.4": -2147483648,
        "2147483647.5": None,
        "1e2147483647": None,
    }
    assert evaluate(spark, to_integer("text"), expected) == expected


def test_bigint_conversion_preserves_precision(spark):
    expected = {
        "9007199254740993": 9007199254740993,
        "9223372036854775807.4": 2**63 - 1,
        "9223372036854775808": None,
    }
    assert evaluate(spark, to_integer("text", "bigint"), expected) == expected


def test_require_number_allows_null_and_blank_values(spark):
    expected = {None: None, "": None, "  ": None, "3": 3}
    assert evaluate(spark, require_number("text", "int"), expected) == expected


@pytest.mark.parametrize(
    "text, data_type",
    [("TBA", "int"), ("3e9", "int"), ("1e19", "bigint"), ("1e999", "double")],
)
def test_require_number_error_includes_column_and_value(spark, text, data_type):
    with pytest.raises(
        NumericConversionError, match=f"text: '{text}'"
    ), conversion_errors():
        evaluate(spark, require_number("text", data_type), [text])


def test_unrelated_errors_are_not_wrapped_as_conversion_errors(spark):
    with pytest.raises(
        Exception, match="something else"
    ) as exc_info, conversion_errors():
        evaluate(spark, F.raise_error("something else"), ["1"])
    assert not isinstance(exc_info.value, NumericConversionError)


def test_percent_matches_decimal_half_up_rounding(spark):
    pairs = spark.range(1, 201).select(
        F.explode(F.sequence(F.lit(0), "id")).alias("part"), "id"
    )
    for part, total, share in pairs.withColumn(
        "share", percent(F.col("part"), F.col("id"))
    ).collect():
        assert share == float(
            (Decimal(100 * part) / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )


def test_percent_is_null_for_zero_denominator(spark):
    assert collect_sorted_rows(
        spark.range(1).select(percent(F.col("id"), F.col("id")))
    ) == [(None,)]


def test_trim_preserves_tabs_and_uppercase_follows_unicode(spark):
    assert evaluate(spark, blank_to_null("text"), [" PG ", "  ", "\t"]) == {
        " PG ": "PG",
        "  ": None,
        "\t": "\t",
    }
    assert evaluate(spark, normalize_name("text"), [" weiß  é\t"]) == {
        " weiß  é\t": "WEISS  É\t"
    }


@pytest.mark.parametrize(
    "text, cleaned, parts, entries",
    [
        ("['drama', \"war\"]", "DRAMA, WAR", ["DRAMA", "WAR"], ["DRAMA", "WAR"]),
        (
            "['a' ,, 'A', '\tb',]",
            "A ,, A, \tB,",
            ["A", "", "A", "\tB", ""],
            ["A", "\tB"],
        ),
        ("[]", "", [""], []),
        (None, None, None, None),
    ],
)
def test_list_string_parsing(spark, text, cleaned, parts, entries):
    parsed = F.struct(
        clean_list("text"),
        split_list(clean_list("text")),
        parse_distinct_entries("text"),
    )
    assert tuple(evaluate(spark, parsed, [text])[text]) == (cleaned, parts, entries)


def test_time_functions_ignore_the_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    times = create_small_df(
        spark, [(before_epoch,), (hours(0),), (hours(23.5),)], "time timestamp"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert collect_sorted_rows(
            times.select(
                utc_date("time"), hours_between("time", ceil_to_utc_day("time"))
            )
        ) == [
            (date(1969, 12, 31), 1.0),
            (date(2024, 1, 2), 0.0),
            (date(2024, 1, 2), 0.5),
        ]
