"""Splitting rules and line parsers on small made-up lines, odd ones included."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import csv_fields, nonword_split, split_dropping_trailing, sql_split, trim_control
from rivulet.functions.times import format_in_zone, parse_event_time
from rivulet.operators.parsing import (
    check_age_lines,
    check_profile_lines,
    check_visit_lines,
    check_word_lines,
    sentence_words,
)
from rivulet.operators.tokenize import tokenize


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize(
    "line, sql, space, nonword",
    [
        ("a  b ", ["a", "", "b", ""], ["a", "", "b"], ["a", "b"]),
        (" a", ["", "a"], ["", "a"], ["", "a"]),
        ("", [""], [""], [""]),
        (" ", ["", ""], [], []),
        ("Hi, hi!", ["Hi,", "hi!"], ["Hi,", "hi!"], ["Hi", "hi"]),
        ("naïve", ["naïve"], ["naïve"], ["na", "ve"]),
        ("tab\there", ["tab\there"], ["tab\there"], ["tab", "here"]),
        ("?? --", ["??", "--"], ["??", "--"], []),
        ("x\n", ["x\n"], ["x\n"], ["x"]),
    ],
)
def test_splitting_rules(spark, line, sql, space, nonword):
    assert one(spark, lambda c: sql_split(c, " "), line) == sql
    assert one(spark, lambda c: split_dropping_trailing(c, " "), line) == space
    assert one(spark, nonword_split, line) == nonword


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, "a b")], "id int, v string")
    assert [tuple(r) for r in tokenize(df, "v", "nonword", keep=("id",)).collect()] == [(2, 0, "a"), (2, 1, "b")]


def test_sql_split_rebuilds_the_line(spark):
    lines = ["a  b ", " ", "", "x\ty", "  lead"]
    df = spark.createDataFrame(list(enumerate(lines)), "id int, v string")
    toks = tokenize(df, "v", "sql", keep=("id",))
    rebuilt = toks.groupBy("id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("pos", "token"))).token, " ").alias("v"))
    assert {r.id: r.v for r in rebuilt.collect()} == dict(enumerate(lines))


@pytest.mark.parametrize(
    "line, fields",
    [("a,b,,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",,", []), ("", [""]), (" , ", [" ", " "])],
)
def test_csv_fields_drop_trailing_empties(spark, line, fields):
    assert one(spark, csv_fields, line) == fields


def test_trim_control_strips_tabs_and_carriage_returns(spark):
    assert one(spark, trim_control, " \t2024-11-13 01:05:10\r ") == "2024-11-13 01:05:10"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-11-13 10:00:59", datetime(2024, 11, 13, 10, 0, 59)),
        ("2024-1-3 1:02:03", datetime(2024, 1, 3, 1, 2, 3)),
        ("2024-11-13 10:00:59.5", datetime(2024, 11, 13, 10, 0, 59, 500000)),
        ("2024-11-13 09:05:07.9999999", datetime(2024, 11, 13, 9, 5, 7, 999999)),
        ("2024-02-30 10:00:00", None),
        ("2024-11-13 24:00:00", None),
        ("2024-11-13 10:60:00", None),
        ("2024-11-13T10:00:00", None),
        ("13-11-2024 10:00:00", None),
        ("2024/11/13 10:00:00", None),
        ("1694689200", None),
        ("n/a", None),
        ("2024-11-13", None),
        ("2024-11-13 10:00:00.1234567890", None),
        (None, None),
    ],
)
def test_event_time_parsing(spark, text, expected):
    assert one(spark, parse_event_time, text) == expected


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = spark.createDataFrame([("2024-11-13 10:00:00",)], "v string").select(
            F.unix_seconds(parse_event_time(F.col("v")))
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1731492000  # 2024-11-13 10:00:00 UTC


def test_display_in_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 11, 13, 23, 30, 5, 999),)], "t timestamp")
    assert df.select(format_in_zone("t", "Asia/Shanghai")).first()[0] == "2024-11-14 07:30:05"


def test_word_line_reasons(spark):
    # Made-up dirty lines in the shapes the word stream delivers.
    lines = [
        (1, " 2024-11-13 00:54:43 , kano "), (2, "yesterday,finezom"), (3, "2024-11-13 01:05:10\t,obtaltu\r"),
        (4, "2024-11-13 03:05:05,gorxasa,x"), (5, ""), (6, "2024-11-13 05:15:50"), (7, "lumka,2024-11-13 07:27:42"),
        (8, "2024-11-13 06:28:28.5,lumste"), (9, "2024-11-13 01:00:00, "), (10, "2024-11-13 01:00:00,,"),
        (11, None),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    got = {r.line_id: (r.reason, r.word if r.reason is None else None) for r in check_word_lines(df).collect()}
    assert got == {
        1: (None, "kano"), 2: ("bad_time", None), 3: (None, "obtaltu"), 4: ("field_count", None),
        5: ("field_count", None), 6: ("field_count", None), 7: ("bad_time", None), 8: (None, "lumste"),
        9: (None, ""), 10: ("field_count", None), 11: ("field_count", None),
    }


def test_visit_profile_and_age_lines(spark):
    # Made-up visit, profile and age lines, with the dirty variants each stream has.
    visits = spark.createDataFrame(
        [(1, " 7,a,2024-11-13 04:39:57"), (2, "7,a"), (3, "42,b,2023-09-14T11:00:00"), (4, "9,c,2024-11-13 08:32:54,ref"),
         (5, "9,c,1694689200"), (6, "9,c,2024-11-13 08:48:04.125")],
        "line_id bigint, value string",
    )
    v = {r.line_id: (r.uid, r.reason) for r in check_visit_lines(visits).collect()}
    assert v == {1: (" 7", None), 2: ("7", "field_count"), 3: ("42", "bad_time"), 4: ("9", None),
                 5: ("9", "bad_time"), 6: ("9", None)}
    profiles = spark.createDataFrame(
        [(1, "ann,female,2024-11-13 10:00:00"), (2, "bob,,2024-11-13 10:00:00"), (3, "cy,male")],
        "line_id bigint, value string",
    )
    p = {r.line_id: (r.sex, r.reason) for r in check_profile_lines(profiles).collect()}
    assert p == {1: ("female", None), 2: ("", None), 3: ("male", "field_count")}
    ages = spark.createDataFrame(
        [(1, "ann, 73,2024-11-13 02:24:39"), (2, "ann,x,2024-11-13 02:24:39"), (3, "ann,3000000000,2024-11-13 02:24:39"),
         (4, "ann,+5,2024-11-13 02:24:39"), (5, "ann,-5,2024-11-13 02:24:39"), (6, "ann,6"), (7, "Ann,007,2024-11-13 02:24:39")],
        "line_id bigint, value string",
    )
    timed = {r.line_id: (r.age, r.reason) for r in check_age_lines(ages).collect()}
    assert timed == {1: (None, "bad_age"), 2: (None, "bad_age"), 3: (None, "bad_age"), 4: (5, None), 5: (-5, None),
                     6: (6, "field_count"), 7: (7, None)}
    untimed = {r.line_id: r.reason for r in check_age_lines(ages, time_col=None).collect()}
    assert untimed[6] is None and untimed[1] == "bad_age"


def test_sentence_lines(spark):
    df = spark.createDataFrame(
        [(1, "w1 w2 w3,2024-11-13 10:00:00"), (2, "a, b ,2024-11-13 10:00:01"), (3, "   ,2024-11-13 10:00:02"),
         (4, ",2024-11-13 10:00:03"), (5, "no time here")],
        "line_id bigint, value string",
    )
    got = [(r.line_id, r.pos, r.word) for r in sentence_words(df, keep=("line_id",)).orderBy("line_id", "pos").collect()]
    assert got == [(1, 0, "w1"), (1, 1, "w2"), (1, 2, "w3"), (2, 0, "a,"), (2, 1, "b"), (4, 0, "")]


def test_long_separator_runs_split_in_linear_time(spark):
    run = 1_000_000
    df = spark.createDataFrame([("a" + " " * run + "b",), ("a" + "é" * run + "b",), (" " * run,)], "t string")
    took = time.perf_counter()
    got = df.select(F.size(nonword_split("t")), F.length(trim_control("t")), F.size(split_dropping_trailing("t", " "))).collect()
    assert [tuple(r) for r in got] == [(2, run + 2, run + 1), (2, run + 2, 1), (0, 0, 0)]
    assert time.perf_counter() - took < 20
