"""Time-window aggregations, for batch and streaming frames alike.

Windows are half-open ``[start, end)``, aligned to the epoch, and exist only
when they hold a row.  Without ``slide`` a window tumbles; with it each row
falls in ``size / slide`` windows.  Every function groups by Spark's
``window`` expression, so on a stream with a watermark the same code frees
state and emits finished windows in append mode.

Distinct counts come in two forms: an estimate from a fixed-size HyperLogLog
sketch per window (``hll_sketch_agg``; streams accept it, and sketches of the
same window merge, so partial results can be stored and resumed), and the exact
size of the distinct set where the set itself is part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: 2^12 registers give about 1.6% relative
# error with a sketch of a few KB per window.
SKETCH_LG_K = 12


def distinct_sketch(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Mergeable sketch of the non-NULL values of ``col``.

    Sketches skip the empty text, which counts as a value here, so every value
    goes in behind a mark.
    """
    return F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k)


def estimate_distinct(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` (HyperLogLog sketch)."""
    return F.hll_sketch_estimate(distinct_sketch(col, lg_k))


def window_col(time_col: str, size: str, slide: str | None = None) -> Column:
    return F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def window_stats(
    df: DataFrame,
    time_col: str,
    visitor: str,
    size: str,
    slide: str | None = None,
    lg_k: int = SKETCH_LG_K,
    pv: str = "pv",
    uv: str = "uv",
) -> DataFrame:
    """Rows (pv) and estimated distinct ``visitor`` values (uv) per window."""
    agg = df.groupBy(window_col(time_col, size, slide).alias("window")).agg(
        F.count(F.lit(1)).alias(pv), estimate_distinct(visitor, lg_k).alias(uv)
    )
    return agg.select(*_bounds(), pv, uv)


def window_counts(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    size: str,
    slide: str | None = None,
    count: str = "count",
) -> DataFrame:
    """Rows per window and key."""
    agg = df.groupBy(window_col(time_col, size, slide).alias("window"), *keys).agg(F.count(F.lit(1)).alias(count))
    return agg.select(*_bounds(), *keys, count)


def window_vocabulary(
    df: DataFrame,
    time_col: str,
    word: str,
    size: str,
    exact: bool = False,
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Distinct words per window (sorted, for stable output) and their number.

    ``exact=False`` estimates the number with a sketch, as a stream requires;
    ``exact=True`` returns the size of the set.  The set is bounded by the
    vocabulary, not by the number of rows.
    """
    words = F.array_sort(F.collect_set(word))
    n = estimate_distinct(word, lg_k)
    agg = df.groupBy(window_col(time_col, size).alias("window")).agg(words.alias("words_list"), n.alias("__n"))
    count = F.size("words_list").cast("bigint") if exact else F.col("__n")
    return agg.select(*_bounds(), "words_list", count.alias("word_count"))


def with_window_end(df: DataFrame, time_col: str, size: str, name: str = "window_end") -> DataFrame:
    """Add the end of the tumbling window that holds each row."""
    return df.withColumn(name, F.window(F.col(time_col), size).end)
