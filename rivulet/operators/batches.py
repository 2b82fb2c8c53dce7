"""Event-time watermarks of a stream delivered in arrival-minute micro-batches.

A streaming job that receives lines in micro-batches tracks, after each batch,
the largest event time it has seen; the watermark in force during a batch is
that largest time from all *earlier* batches minus the allowed delay.  Rows at
or behind the watermark are late: aggregations drop a row whose window has
already closed, joins and de-duplication drop a row whose own time is at or
before the watermark.

These helpers compute exactly those watermarks for recorded input, where each
line carries its arrival time and one micro-batch holds one arrival minute.  A
backfill over recorded lines then gives the same rows the live stream emitted,
without running one micro-batch per minute.

The per-batch table has one row per arrival minute, so its size is set by the
time span, not the data volume.  The running maximum is taken within each day
and then across days, so no step moves more than a day of batches (or the list
of days) into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH = "batch_minute"

# Partitions for the per-minute table.  It holds one row per arrival minute
# (about 10,000 per week), so a few partitions by day carry it whatever the
# data volume; the window by day, the per-day maxima and their join all reuse
# this partitioning instead of shuffling again.
MINUTE_TABLE_PARTITIONS = 8


def interval(delay: str) -> Column:
    """Interval literal from a duration such as ``"1 minute"``."""
    return F.expr(f"INTERVAL {delay}")


def with_event_time(df: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Declare ``time_col`` the event time of a stream, allowing ``delay`` of lateness.

    Text and zone-less timestamps are cast to ``TIMESTAMP`` first, since a
    watermark needs one; the watermark is the largest time seen minus ``delay``.
    """
    dtype = dict(df.dtypes)[time_col]
    if dtype != "timestamp":
        df = df.withColumn(time_col, F.col(time_col).cast("timestamp"))
    return df.withWatermark(time_col, delay)


def arrival_minute(arrival: Column | str) -> Column:
    """Micro-batch of a line: its arrival time truncated to the minute."""
    c = F.col(arrival) if isinstance(arrival, str) else arrival
    return F.date_trunc("minute", c)


def batch_maxima(rows: DataFrame, time_col: str, name: str, batch_col: str = BATCH) -> DataFrame:
    """One row per batch: the largest event time in it (NULL if it held no valid row)."""
    return rows.groupBy(batch_col).agg(F.max(time_col).alias(name))


def _running_max(per_batch: DataFrame, batch_col: str, cols: list[str]) -> DataFrame:
    """For each column, its maximum over earlier batches (``<c>_before``) and through this one."""
    day = "__day"
    staged = per_batch.withColumn(day, F.date_trunc("day", batch_col)).repartition(MINUTE_TABLE_PARTITIONS, day)
    in_day = Window.partitionBy(day).orderBy(batch_col)
    earlier_in_day = in_day.rowsBetween(Window.unboundedPreceding, -1)
    through_in_day = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = staged.select(
        batch_col,
        day,
        *[F.max(c).over(earlier_in_day).alias(f"{c}__b") for c in cols],
        *[F.max(c).over(through_in_day).alias(f"{c}__t") for c in cols],
    )
    # One row per day; the ordered window over days is the only unpartitioned step.
    days = staged.groupBy(day).agg(*[F.max(c).alias(c) for c in cols])
    earlier_days = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(day, *[F.max(c).over(earlier_days).alias(f"{c}__d") for c in cols])
    # One row per day of the time span: a few hundred rows even for a year.
    joined = within.join(F.broadcast(days), day)
    return joined.select(
        batch_col,
        *[F.greatest(f"{c}__b", f"{c}__d").alias(f"{c}_before") for c in cols],
        *[F.greatest(f"{c}__t", f"{c}__d").alias(f"{c}_through") for c in cols],
    )


def watermarks(per_batch: DataFrame, max_cols: list[str], delay: str, batch_col: str = BATCH) -> DataFrame:
    """Watermark in force during each batch and the one after it.

    ``per_batch`` holds one row per batch and, per input stream, the largest
    valid event time in that batch.  With several streams the global watermark
    is the smallest stream watermark, and it is undefined (NULL) until every
    stream has delivered a valid row.  Returns ``batch_col``, ``watermark`` (in
    force during the batch) and ``watermark_after``.
    """
    run = _running_max(per_batch, batch_col, max_cols)
    d = interval(delay)

    def combine(suffix: str) -> Column:
        parts = [F.col(f"{c}_{suffix}") for c in max_cols]
        every = parts[0].isNotNull()
        for p in parts[1:]:
            every = every & p.isNotNull()
        smallest = parts[0] if len(parts) == 1 else F.least(*parts)
        return F.when(every, smallest - d)

    return run.select(batch_col, combine("before").alias("watermark"), combine("through").alias("watermark_after"))


def final_watermark(marks: DataFrame) -> Column:
    """The watermark after the last batch, as a scalar subquery column."""
    return marks.agg(F.max("watermark_after")).scalar()


def is_late_row(time_col: str, watermark_col: str = "watermark") -> Column:
    """Join and de-duplication rule: a row is late if its time is at or before the watermark."""
    return F.col(watermark_col).isNotNull() & (F.col(time_col) <= F.col(watermark_col))


def is_late_window(window_end: Column, watermark_col: str = "watermark") -> Column:
    """Aggregation rule: a row is dropped if its window ends at or before the watermark."""
    return F.col(watermark_col).isNotNull() & (window_end <= F.col(watermark_col))
