"""Running counts, grouped sums and bag unions.

On a stream, ``word_count`` and ``running_count`` keep one state row per key
forever (no watermark can free a running total); on a table they are one
aggregation.  Spark aggregates partially before the shuffle, so a hot key costs
one row per task, not one row per occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_count(df: DataFrame, keys: list[str], count: str = "count") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))


def word_count(words: DataFrame, word: str = "word", count: str = "cnt") -> DataFrame:
    """Occurrences of each word; the word column keeps its name."""
    return running_count(words, [word], count)


def grouped_sum(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` per key as BIGINT; NULL values are ignored, all-NULL gives NULL."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by position, keeping duplicates."""
    return reduce(DataFrame.union, dfs)


def increment(df: DataFrame, col: str, by: int = 1, name: str = "value") -> DataFrame:
    """``col + by`` for every row; NULL stays NULL."""
    return df.select((F.col(col) + F.lit(by)).cast("int").alias(name))
