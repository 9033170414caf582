"""Tests for column expressions, using synthetic edge-case values."""

import csv
import io
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from changewright.functions import cleansing, delimited, keys, paths, times, values
from tests.support import generate_all_strings, make_df, md5


def evaluate(spark, expression, inputs, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


def test_cleanse_with_default_and_ascii_whitespace_trimming(spark):
    cases = [
        (' "a b" ', "a b", "a b"),
        ('a"b\fc', "abc", "abc"),
        ("\t x \r\n", "x", "x"),
        ('""', "", ""),
        ("   ", "", ""),
        (None, None, None),
        ("\x01 a \x00", "a", "\x01 a \x00"),
        ("\xa0a\xa0", "\xa0a\xa0", "\xa0a\xa0"),
        ("a \u2028", "a \u2028", "a \u2028"),
    ]
    raw, expected_default, expected_ascii = map(list, zip(*cases))
    assert evaluate(spark, cleansing.cleanse("x"), raw) == expected_default
    assert (
        evaluate(spark, cleansing.cleanse("x", cleansing.ASCII_WHITESPACE), raw)
        == expected_ascii
    )


def test_cleanse_matches_python_reference_and_is_idempotent(spark):
    texts = generate_all_strings('"\f \x00\x1f!é', 4)
    padding = "".join(map(chr, range(0x21)))
    expected = [
        text.replace('"', "").replace("\f", "").strip(padding) for text in texts
    ]
    assert evaluate(spark, cleansing.cleanse("x"), texts) == expected
    assert evaluate(spark, cleansing.cleanse(cleansing.cleanse("x")), texts) == expected
    assert evaluate(spark, cleansing.cleanse_to_null("x"), texts) == [
        e or None for e in expected
    ]


@pytest.mark.parametrize(
    "padding", [cleansing.TRIM_CHARACTERS, cleansing.ASCII_WHITESPACE, " é", "\t"]
)
def test_cleanse_sql_matches_column_expression(spark, padding):
    texts = [None, *generate_all_strings('"\f \t\x00!é', 4)]
    expected = evaluate(spark, cleansing.cleanse("x", padding), texts)
    assert evaluate(spark, expr(cleansing.cleanse_sql("x", padding)), texts) == expected


def test_key_text_stringifies_nulls_and_does_not_escape(spark):
    key_parts = [
        ("3", "é"),
        ("5", None),
        ("5", "null"),
        (None, None),
        ("a~b", "c"),
        ("", ""),
    ]
    expected = ["3~é", "5~null", "5~null", "null~null", "a~b~c", "~"]
    schema = "`a.1` string, b string"
    assert evaluate(spark, keys.key_text(["a.1", "b"]), key_parts, schema) == expected
    assert evaluate(spark, keys.key_hash(["a.1", "b"]), key_parts, schema) == list(
        map(md5, expected)
    )


def test_insert_key_is_selected_only_for_exact_insert_op_code(spark):
    (key_column,) = keys.select_key_by_operation("x", [lit("new")], [lit("old")])
    assert evaluate(spark, key_column, ["I", "i", "U", "D", " I", None]) == [
        "new",
        *["old"] * 5,
    ]


def test_path_parsing_and_uri_decoding(spark):
    inputs = ["a/b/c.csv", "c.csv", "é/ü.csv"]
    assert evaluate(spark, paths.file_name("x"), inputs) == ["c.csv", "c.csv", "ü.csv"]
    assert evaluate(spark, paths.parent_directory("x"), inputs) == ["a/b", "", "é"]
    assert evaluate(spark, paths.decode_uri("x"), ["a%20b+c%25", "a+b"]) == [
        "a b+c%",
        "a+b",
    ]


def test_fields_are_counted_and_extracted_without_splitting(spark):
    lines = ["a|b|c", "||", 'é|"|"|x']
    assert evaluate(spark, delimited.field_count("x"), lines) == [3, 3, 4]
    assert evaluate(spark, delimited.field_at("x", 1), lines) == ["b", "", '"']
    blank_flags = evaluate(
        spark, delimited.is_blank("x"), ["", " \t\x00", "\xa0", " a", '""']
    )
    assert blank_flags == [True, True, False, False, False]


def test_split_ignores_quoted_delimiters(spark):
    lines = ['"a|b"|c', 'a"|b', '""||', "|"]
    expected = [['"a|b"', "c"], ['a"|b'], ['""', "", ""], ["", ""]]
    assert evaluate(spark, delimited.split_outside_quotes("x"), lines) == expected


def test_parse_csv_round_trips_standard_writer_output(spark):
    def to_csv_line(text):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow([text, "x", text])
        return buffer.getvalue()

    texts = generate_all_strings('",\\a \x00#', 3)
    parsed = evaluate(spark, delimited.parse_csv("x", 3), map(to_csv_line, texts))
    assert [tuple(row) for row in parsed] == [
        (text or None, "x", text or None) for text in texts
    ]


def test_parse_csv_pads_and_truncates(spark):
    parsed = evaluate(spark, delimited.parse_csv("x", 2), ["a", "a,b,c", "a," * 50_000])
    assert [tuple(row) for row in parsed] == [("a", None), ("a", "b"), ("a", "a")]


def test_slice_and_cleanse_pads_with_nulls(spark):
    sliced = delimited.slice_and_cleanse(delimited.split_fields("x"), 1, 3)
    expected = [["b", None, ""], ["b", None, None], [None, None, None]]
    assert evaluate(spark, sliced, ['a|" b"||""|e', "a|b", "a"]) == expected


@pytest.mark.parametrize(
    ("convert", "valid", "invalid"),
    [
        (
            values.to_counter,
            {"007": 7, "9" * 9: 10**9 - 1},
            ["9" * 10, "-1", "+1", "1\n", "٣"],
        ),
        (values.to_log_position, {"9" * 18: 10**18 - 1}, ["9" * 19, "1 2", ""]),
        (
            values.to_amount,
            {"-0.5": Decimal("-0.50"), "9999999999.99": Decimal("9999999999.99")},
            ["1.234", "1e3", "12,50", ".5", "1.", "1" * 11],
        ),
        (
            values.to_date,
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            ["2023-02-29", "0000-01-01", "2024-1-1", "2024-01-01 "],
        ),
        (
            values.to_timestamp,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "2024-02-30 00:00:00",
                "2024-01-01",
            ],
        ),
    ],
)
def test_conversions_return_null_for_invalid_input(spark, convert, valid, invalid):
    converted = evaluate(spark, convert("x"), [*valid, *invalid, None])
    assert converted == [*valid.values(), *[None] * (len(invalid) + 1)]


def test_time_arithmetic_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    schema = "x timestamp_ntz"
    assert evaluate(spark, times.truncate_to_hour("x"), [dst_gap_time], schema) == [
        datetime(2024, 3, 10, 2)
    ]
    seconds_since_midnight = times.seconds_between(
        times.timestamp_ntz_literal("2024-03-10"), "x"
    )
    assert evaluate(spark, seconds_since_midnight, [dst_gap_time], schema) == [9000.25]
    tz_aware_time = datetime(2024, 1, 1, 5, tzinfo=timezone(timedelta(hours=5)))
    assert evaluate(spark, times.timestamp_ntz_literal(tz_aware_time), ["any"]) == [
        datetime(2024, 1, 1)
    ]
