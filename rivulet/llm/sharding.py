"""Shards of equal row counts, cut along a Hilbert curve through the documents' metadata.

Documents that are close in several metadata columns at once lie close on the
curve, so each shard covers a small range of every column and a reader that
filters on any of them can skip most files.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rivulet.llm.ranking import ranked

# Steps into which each metadata column is divided: 2 ** BITS.
BITS = 5


def hilbert_index(steps: list[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points given by their step (0 to 2 ** bits - 1) per dimension."""
    axes = [np.asarray(s, np.int64).copy() for s in steps]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turn) >> bit & 1)
    return index


def _as_number(docs: DataFrame, name: str) -> Column:
    """The column as a number in its own order; of texts, the six bytes after what all have in common."""
    if not isinstance(docs.schema[name].dataType, StringType):
        return F.col(name).cast("double")
    ends = docs.agg(F.min(name), F.max(name)).first()
    skip = len(commonprefix([(e or "").encode() for e in ends]))
    part = F.expr(f"substring(cast(`{name}` as binary), {skip + 1}, 6)")
    return F.conv(F.rpad(F.hex(part), 12, "0"), 16, 10).cast("double")


def _steps(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension's step by quantile; null has the lowest."""
    numbers = [_as_number(docs, d) for d in dimensions]
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = docs.agg(*[F.percentile_approx(n, shares, 2000).alias(f"q{k}") for k, n in enumerate(numbers)]).first()
    passed = lambda number, own: F.size(F.filter(F.lit(own), lambda cut: cut <= number))
    return [F.when(n.isNull(), 0).otherwise(passed(n, own)) if own else F.lit(0) for n, own in zip(numbers, cuts, strict=True)]


def shard_documents(docs: DataFrame, shards: int, dimensions: list[str], tie: list[str]) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its gapless position there from 0.

    Shards are runs of the Hilbert order over ``dimensions``; their row counts
    differ by one at most.  The columns ``tie`` order rows at the same point of
    the curve, so that the result repeats.  ``docs`` must not have columns
    named ``shard``, ``slot``, ``curve`` or ``rank``; carry only what is needed,
    as the rows are sorted across the cluster.  An empty table gives no rows.
    """

    @F.pandas_udf("long")
    def curve(*steps: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([s.to_numpy() for s in steps], BITS))

    rows = ranked(docs.withColumn("curve", curve(*_steps(docs, dimensions))), "curve", *tie)
    total = rows.count()
    if not total:
        return docs.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shard = F.expr(f"rank * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - first).select(*docs.columns, "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, dimensions: list[str], tie: list[str]) -> None:
    """Write whole documents as one Parquet folder per shard, rows in curve order."""
    placed = shard_documents(docs, shards, dimensions, tie)
    placed.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
