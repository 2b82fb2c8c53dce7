"""Pieces shared by the jobs: reading recorded line tables and replaying their batches.

A *backfill* runs a streaming job's logic over recorded lines in one batch
query.  Each line belongs to the micro-batch of its arrival minute; the
watermark in force during that batch comes from ``rivulet.operators.batches``
and is attached to every row by a join against the per-batch table, which is
checkpointed, counted and broadcast (it has one row per arrival minute).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.batches import BATCH, arrival_minute, batch_maxima, watermarks
from rivulet.session import checked_broadcast, use_utc
from rivulet.sources.tables import read_table

# Lateness allowed by every watermarked job.
DELAY = "1 minute"


def lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A recorded line table with its arrival micro-batch."""
    use_utc(spark)
    return read_table(spark, base_dir, name).withColumn(BATCH, arrival_minute("arrival_ts"))


def stored_marks(per_batch: DataFrame, max_cols: list[str], delay: str = DELAY) -> DataFrame:
    """Watermarks of a per-batch table, checkpointed and size-checked for broadcast.

    The per-batch table (one row per arrival minute) is kept in memory while the
    running maxima read it twice; the checkpointed result no longer needs it.
    """
    per_batch = per_batch.persist()
    try:
        return checked_broadcast(watermarks(per_batch, max_cols, delay))
    finally:
        per_batch.unpersist()


def single_stream_marks(rows: DataFrame, time_col: str, delay: str = DELAY) -> DataFrame:
    """Checked, broadcast-ready watermarks per batch of one stream's valid rows."""
    return stored_marks(batch_maxima(rows, time_col, "__max"), ["__max"], delay)


def with_marks(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Attach the watermark in force during each row's batch."""
    return rows.join(marks.select(BATCH, "watermark"), BATCH)


def two_stream_marks(left: DataFrame, left_time: str, right: DataFrame, right_time: str, delay: str = DELAY) -> DataFrame:
    """Global watermarks for two streams sharing arrival-minute batches.

    ``left`` and ``right`` may include invalid lines (with a NULL time): every
    minute holding a line of either stream is a batch.
    """
    l = left.select(BATCH, F.col(left_time).alias("__lmax"), F.lit(None).cast("timestamp").alias("__rmax"))
    r = right.select(BATCH, F.lit(None).cast("timestamp").alias("__lmax"), F.col(right_time).alias("__rmax"))
    per_batch = l.unionByName(r).groupBy(BATCH).agg(F.max("__lmax").alias("__lmax"), F.max("__rmax").alias("__rmax"))
    return stored_marks(per_batch, ["__lmax", "__rmax"], delay)
