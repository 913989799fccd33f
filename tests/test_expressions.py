"""Column expressions: Java-style text handling, times of day and JSON messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnstile.functions.messages import decoded_visit, encode_visit, message_check
from turnstile.functions.text import is_blank, split_fields, split_lines, trim_control
from turnstile.functions.times import closing_time_ns, is_valid_time, time_of_day_ns

NS = 1_000_000_000


def one(spark, column, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("\t a b \r\x00", "a b"),
        ("  Opera ", "Opera"),
        ("\u2003Opera", "\u2003Opera"),
        ("\u00a0", "\u00a0"),
        ("", ""),
        (None, None),
    ],
)
def test_trim_removes_only_control_and_space(spark, text, expected):
    assert one(spark, trim_control("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", True),
        ("   ", True),
        ("\t\r", True),
        ("\u2003", True),
        ("\u3000 ", True),
        ("\u00a0", False),
        (" x ", False),
        (None, None),
    ],
)
def test_blank_means_java_whitespace(spark, text, expected):
    assert one(spark, is_blank("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Opera,12:00,OK", ["Opera", "12:00", "OK"]),
        ("Opera,12:00,", ["Opera", "12:00"]),
        ("Opera,12:00,,,", ["Opera", "12:00"]),
        ("Opera,12:00,,x", ["Opera", "12:00", "", "x"]),
        ('"Opera",12:00,x', ['"Opera"', "12:00", "x"]),
        (",12:00,x", ["", "12:00", "x"]),
        ("Opera ; 12:00", ["Opera ; 12:00"]),
        ("", [""]),
    ],
)
def test_split_drops_trailing_empty_fields_only(spark, text, expected):
    assert one(spark, split_fields("v"), text) == expected


@pytest.mark.parametrize(
    "content, expected",
    [
        ("a\nb\n", ["a", "b"]),
        ("a\r\nb", ["a", "b"]),
        ("a\rb\r", ["a", "b"]),
        ("\ufeffa\n\n", ["a", ""]),
        ("a\n \n", ["a", " "]),
        ("\n", [""]),
        ("", []),
    ],
)
def test_split_lines(spark, content, expected):
    assert one(spark, split_lines("v"), content) == expected


@pytest.mark.parametrize(
    "text, ns",
    [
        ("00:00", 0),
        ("12:00", 12 * 3600 * NS),
        ("18:00:00", 18 * 3600 * NS),
        ("18:00:00.000000001", 18 * 3600 * NS + 1),
        ("18:00:00.5", 18 * 3600 * NS + NS // 2),
        ("18:00:00.", 18 * 3600 * NS),
        ("23:59:59.999999999", 24 * 3600 * NS - 1),
    ],
)
def test_valid_times_in_nanoseconds(spark, text, ns):
    assert one(spark, is_valid_time("v"), text) is True
    assert one(spark, time_of_day_ns("v"), text) == ns


@pytest.mark.parametrize(
    "text",
    ["9:00", "24:00", "25:00", "12h30", " 12:00", "12:00 ", "12:00\n", "12:60", "12:00:60",
     "12:00:00.1234567890", "12:00.5", "", None],
)
def test_invalid_times(spark, text):
    assert one(spark, is_valid_time("v"), text) is False
    assert one(spark, time_of_day_ns("v"), text) is None


def test_midnight_close_rule(spark):
    assert one(spark, closing_time_ns("v"), "00:15") == (23 * 3600 + 59 * 60) * NS
    assert one(spark, closing_time_ns("v"), "00:15:00") == 15 * 60 * NS
    assert one(spark, closing_time_ns("v"), "18:00") == 18 * 3600 * NS


def test_encode_is_compact_ordered_and_keeps_nulls(spark):
    df = spark.createDataFrame([("Café\t\"Q\"\\", "12:00", None)], "l string, t string, s string")
    text = df.select(encode_visit("l", "t", "s")).first()[0]
    assert text == '{"location":"Café\\t\\"Q\\"\\\\","time":"12:00","status":null}'


def test_decode_inverts_encode(spark):
    rows = [("Opera", "12:00", "OK"), ("\tPool", "01:30:00.5", "NOK"), ("a,b", "23:59", None)]
    df = spark.createDataFrame(rows, "location string, time string, status string")
    back = df.select(decoded_visit(encode_visit()).alias("v")).select("v.*").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("text", [None, ""])
def test_decode_of_null_or_empty_is_null(spark, text):
    assert one(spark, decoded_visit("v"), text) is None


def test_decode_missing_field_is_null(spark):
    got = one(spark, decoded_visit("v"), '{"location":"Opera","time":"12:00"}')
    assert (got["location"], got["time"], got["status"]) == ("Opera", "12:00", None)


@pytest.mark.parametrize(
    "text",
    ['{"location":"Opera","time":"12:00","status":"OK","extra":1}', "[1,2]", "not json", '"Opera"'],
)
def test_decode_rejects_other_payloads(spark, text):
    df = spark.createDataFrame([(text,)], "v string").where(message_check("v"))
    with pytest.raises(Exception):
        df.count()


@pytest.mark.parametrize("text", [None, "", '{"location":"Opera"}'])
def test_message_check_passes_decodable_messages(spark, text):
    assert spark.createDataFrame([(text,)], "v string").where(message_check("v")).count() == 1


def test_expressions_run_without_python(spark):
    df = spark.createDataFrame([("Opera,12:00,OK",)], "v string").select(
        time_of_day_ns(F.get(split_fields("v"), 1)), trim_control("v"), is_blank("v")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name, normal",
    [
        ("  Cafe\u0301  Zinnia ", "caf\u00e9 zinnia"),
        ('"Opera"', "opera"),
        ('\t"Opera" ', "opera"),
        ('""Opera""', '"opera"'),
        ("OPERA\u00a0X", "opera\u00a0x"),
        ("A\u030a", "\u00e5"),
        ("\u212b", "\u00e5"),
        ('"', '"'),
        (None, None),
    ],
)
def test_place_name_normal_form(spark, name, normal):
    from turnstile.functions.names import normal_name

    assert one(spark, normal_name("v"), name) == normal
