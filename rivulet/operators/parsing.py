"""Delimited text lines to typed rows, with rejected lines kept apart.

Every parser works on a DataFrame with a string ``value`` column (batch or
streaming) and passes all other columns through.  ``check_*`` adds the typed
columns and a ``reason`` column that is NULL for a valid line, so one pass over
the input feeds both the typed table and the quarantine table.  ``parse_*``
keeps the valid lines only.

Line layouts (fields are comma-separated; empty fields at the end are dropped
before counting):

* word line   ``time,word``       exactly two fields, both stripped of
  characters up to U+0020; the word may end up empty.
* visit line  ``uid,word,time``   at least three fields; uid and word untouched,
  time stripped; extra fields ignored.
* profile line ``name,sex,time``  at least three fields; name and sex untouched.
* age line    ``name,age,time``   at least three fields; age is an optionally
  signed decimal integer within INT, without spaces.
* age pair    ``name,age``        at least two fields, same age rule, time
  optional (used where only the person's age matters).

All parsing is built-in column expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import csv_fields, split_dropping_trailing, trim_control
from rivulet.functions.times import parse_event_time

# Reasons recorded for rejected lines.
FIELD_COUNT = "field_count"
BAD_TIME = "bad_time"
BAD_AGE = "bad_age"

# Optionally signed decimal digits, nothing else.
INT_TEXT = r"\A[+-]?[0-9]+\z"

_FIELDS = "__fields"
_TIME_TEXT = "__time_text"


def _with_fields(df: DataFrame, value: str) -> DataFrame:
    return df.withColumn(_FIELDS, csv_fields(F.col(value)))


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add ``exprs`` as columns computed exactly once per row.

    Catalyst may copy a projected expression into every later filter or
    projection that uses it, so an expensive parse feeding both a validity
    filter and the output would run several times per row.  Generating the
    values as one struct through a one-element ``inline`` turns them into
    plain columns that later operators read instead of recompute.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*[c for c in df.columns if c not in exprs], F.inline(packed))


def _field(i: int) -> Column:
    return F.get(F.col(_FIELDS), i)


def _n_fields() -> Column:
    """Number of fields; a NULL line has none."""
    return F.coalesce(F.size(F.col(_FIELDS)), F.lit(0))


def parse_int_text(text: Column) -> Column:
    """INT value of optionally signed decimal text; NULL for anything else or out of range."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def _time_text(df: DataFrame, i: int) -> DataFrame:
    return df.withColumn(_TIME_TEXT, trim_control(_field(i)))


def _finish(out: DataFrame, reason: Column) -> DataFrame:
    return out.withColumn("reason", reason).drop(_FIELDS, _TIME_TEXT)


def check_word_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``event_time``, ``word`` and ``reason`` for ``time,word`` lines."""
    out = _time_text(_with_fields(df, value), 0)
    out = evaluate_once(out, event_time=parse_event_time(F.col(_TIME_TEXT)), word=trim_control(_field(1)))
    reason = F.when(_n_fields() != 2, F.lit(FIELD_COUNT)).when(F.col("event_time").isNull(), F.lit(BAD_TIME))
    return _finish(out, reason)


def check_visit_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``uid``, ``word``, ``ts`` and ``reason`` for ``uid,word,time`` lines."""
    out = _time_text(_with_fields(df, value), 2)
    out = evaluate_once(out, uid=_field(0), word=_field(1), ts=parse_event_time(F.col(_TIME_TEXT)))
    reason = F.when(_n_fields() < 3, F.lit(FIELD_COUNT)).when(F.col("ts").isNull(), F.lit(BAD_TIME))
    return _finish(out, reason)


def check_profile_lines(df: DataFrame, value: str = "value", time_col: str = "ts1") -> DataFrame:
    """Add ``name``, ``sex``, the time column and ``reason`` for ``name,sex,time`` lines."""
    out = _time_text(_with_fields(df, value), 2)
    out = evaluate_once(out, name=_field(0), sex=_field(1), **{time_col: parse_event_time(F.col(_TIME_TEXT))})
    reason = F.when(_n_fields() < 3, F.lit(FIELD_COUNT)).when(F.col(time_col).isNull(), F.lit(BAD_TIME))
    return _finish(out, reason)


def check_age_lines(df: DataFrame, value: str = "value", time_col: str | None = "ts2", needs_time: bool = True) -> DataFrame:
    """Add ``name``, ``age`` (and the time column) and ``reason`` for age lines.

    With ``time_col=None`` the line needs only ``name,age``; further fields are
    ignored.  Without ``needs_time`` it needs no more either, but a time is read
    where there is one.
    """
    needs_time = needs_time and time_col is not None
    out = _time_text(_with_fields(df, value), 2)
    cols = {"name": _field(0), "age": parse_int_text(_field(1))}
    if time_col is not None:
        cols[time_col] = parse_event_time(F.col(_TIME_TEXT))
    out = evaluate_once(out, **cols)
    min_fields = 3 if needs_time else 2
    reason = F.when(_n_fields() < min_fields, F.lit(FIELD_COUNT)).when(F.col("age").isNull(), F.lit(BAD_AGE))
    if needs_time:
        reason = reason.when(F.col(time_col).isNull(), F.lit(BAD_TIME))
    return _finish(out, reason)


def valid(checked: DataFrame) -> DataFrame:
    """Valid lines of a checked frame, without the ``reason`` column."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def rejected(checked: DataFrame, *cols: str) -> DataFrame:
    """Rejected lines of a checked frame: the given columns, ``value`` and ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select(*cols, "value", "reason")


def parse_word_lines(df: DataFrame, value: str = "value") -> DataFrame:
    return valid(check_word_lines(df, value))


def parse_visit_lines(df: DataFrame, value: str = "value") -> DataFrame:
    return valid(check_visit_lines(df, value))


def parse_profile_lines(df: DataFrame, value: str = "value", time_col: str = "ts1") -> DataFrame:
    return valid(check_profile_lines(df, value, time_col))


def parse_age_lines(df: DataFrame, value: str = "value", time_col: str | None = "ts2") -> DataFrame:
    return valid(check_age_lines(df, value, time_col))


def sentence_words(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``'w1 w2 w3,time'`` lines to one ``(pos, word, timestamp)`` row per word.

    The text after the last comma is the time; the text before it is split at
    single spaces with empty pieces at the end dropped, so commas inside the
    text stay in the words.  Lines whose time does not parse give no rows.
    """
    pattern = r"(?s)\A(.*),([^,]*)\z"
    text = F.regexp_extract(F.col(value), pattern, 1)
    ts = parse_event_time(trim_control(F.regexp_extract(F.col(value), pattern, 2)))
    staged = df.select(*keep, split_dropping_trailing(text, " ").alias("__words"), ts.alias("timestamp"))
    return staged.where(F.col("timestamp").isNotNull()).select(
        *keep, F.posexplode("__words").alias("pos", "word"), "timestamp"
    )


# Line layouts by name, for ``parse_lines``.
LAYOUTS = {
    "word": check_word_lines,
    "visit": check_visit_lines,
    "profile": check_profile_lines,
    "age": check_age_lines,
    "age_pair": lambda df, value="value": check_age_lines(df, value, time_col=None),
}


def parse_lines(df: DataFrame, layout: str, on_error: str = "drop", value: str = "value") -> DataFrame:
    """Typed rows of ``layout`` lines, with the chosen handling of bad lines.

    ``on_error``: ``"drop"`` leaves bad lines out (route them to a quarantine
    table with ``rejected(check_*(df))``), ``"null"`` keeps them with NULL typed
    columns, and ``"fail"`` stops the job at the first bad line.
    """
    checked = LAYOUTS[layout](df, value=value)
    if on_error == "drop":
        return valid(checked)
    typed = [c for c in checked.columns if c not in df.columns and c != "reason"]
    if on_error == "null":
        bad = F.col("reason").isNotNull()
        return checked.select(
            *[F.when(~bad, F.col(c)).alias(c) if c in typed else F.col(c) for c in checked.columns if c != "reason"]
        )
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit(f"bad {layout} line ("), F.col("reason"), F.lit("): "), F.col(value)))
        guard = F.when(F.col("reason").isNotNull(), failure)
        return checked.where(guard.isNull()).drop("reason")
    raise ValueError(f"on_error must be drop, null or fail, not {on_error!r}")
