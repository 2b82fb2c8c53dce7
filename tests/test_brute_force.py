"""Splitting and time parsing against plain Python versions, over generated odd strings."""

import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from rivulet.functions.text import csv_fields, nonword_split, split_dropping_trailing, sql_split
from rivulet.functions.times import parse_event_time


def split_then_drop_trailing(text, pattern):
    """Split at every match, then drop empty pieces at the end ('' stays one piece)."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_lines(n, alphabet, max_len, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def test_splitting_rules_match_python(spark):
    lines = random_lines(3000, ["a", "b", "Z", "_", "7", " ", " ", ",", "é", "ï", "!", "\t", "-", "?"], 12, seed=7)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = df.select(
        "i",
        sql_split(F.col("s"), " ").alias("sql"),
        split_dropping_trailing(F.col("s"), " ").alias("space"),
        nonword_split(F.col("s")).alias("nonword"),
        csv_fields(F.col("s")).alias("csv"),
    ).collect()
    for r in got:
        s = lines[r.i]
        assert r.sql == s.split(" "), s
        assert r.space == split_then_drop_trailing(s, " "), s
        assert r.nonword == split_then_drop_trailing(s, r"[^A-Za-z0-9_]+"), s
        assert r.csv == split_then_drop_trailing(s, ","), s


TIME_SHAPE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?")


def python_event_time(text):
    m = TIME_SHAPE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = int((frac or "").ljust(6, "0")[:6])
    return base.replace(microsecond=micros)


def random_times(n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = rng.choice(["2024", "2023", "0999", "20245", "24"])
        mo = rng.choice(["11", "1", "02", "13", "00", "2"])
        d = rng.choice(["13", "3", "29", "30", "31", "00", "7"])
        h = rng.choice(["10", "0", "9", "23", "24", "123"])
        mi = rng.choice(["00", "59", "60", "5"])
        s = rng.choice(["00", "59", "60", "7"])
        frac = rng.choice(["", ".5", ".123456", ".1234567", ".999999999", ".1234567890", "."])
        sep = rng.choice([" ", " ", " ", "T", "  "])
        text = f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}"
        out.append(rng.choice([text, text, " " + text, text + "Z", text.replace("-", "/")]))
    return out


def test_event_time_parsing_matches_python(spark):
    texts = random_times(3000, seed=11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", F.unix_micros(parse_event_time(F.col("t"))).alias("us")).collect()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    valid = 0
    for r in got:
        want = python_event_time(texts[r.i])
        want_us = None if want is None else (want - epoch) // timedelta(microseconds=1)
        assert r.us == want_us, texts[r.i]
        valid += want is not None
    assert 0 < valid < len(texts)
