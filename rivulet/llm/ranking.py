"""Positions in a total order over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved

# monotonically_increasing_id() keeps the partition above this bit and the row within it below.
_ROW_BITS = 33


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``rank``, its rows' gapless positions from 0 by the columns ``order``.

    Rows are sorted across the cluster and stored once.  Their number in each
    sorted partition then gives every partition its first rank, so no task
    ever holds more than its own share of the order.
    """
    rows = saved(df.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("rank", _ROW_BITS)
    counts = sorted((r["part"], r["n"]) for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    first, total = [], 0
    for at, n in counts:
        first.append((at, total))
        total += n
    starts = df.sparkSession.createDataFrame(first, "part long, first long")
    ranks = rows.withColumn("part", part).join(F.broadcast(starts), "part")
    return ranks.withColumn("rank", F.col("first") + F.col("rank").bitwiseAND((1 << _ROW_BITS) - 1)).drop("part", "first")
