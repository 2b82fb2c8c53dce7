"""Jobs over the timed word stream (``time,word`` lines).

Each function takes the Spark session and the folder holding the recorded
tables and returns the job's result as a DataFrame.  Jobs whose result depends
on the watermark replay the stream's arrival-minute micro-batches (see
``rivulet.plans.common``); the others do not depend on batching at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.times import DEFAULT_DISPLAY_ZONE, format_in_zone
from rivulet.operators.batches import BATCH, batch_maxima, final_watermark, is_late_row, is_late_window
from rivulet.operators.dedup import first_per_key
from rivulet.operators.joins import latest_before
from rivulet.operators.parsing import check_word_lines, rejected, valid
from rivulet.operators.windows import distinct_sketch, window_counts, with_window_end
from rivulet.plans.common import DELAY, lines, single_stream_marks, stored_marks, with_marks
from rivulet.session import checked_broadcast, stored

MINUTE = "1 minute"


def word_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid word lines: line_id, arrival_ts, batch_minute, event_time, word."""
    return valid(check_word_lines(lines(spark, base_dir, "word_lines"))).select(
        "line_id", "arrival_ts", BATCH, "event_time", "word"
    )


def parse_word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ``time,word`` lines as typed rows; invalid lines give no row."""
    return word_rows(spark, base_dir).select("line_id", "event_time", "word")


def word_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word line that fails parsing, unchanged, with the reason."""
    return rejected(check_word_lines(lines(spark, base_dir, "word_lines")), "line_id")


def zone_formatted_event_times(spark: SparkSession, base_dir: str, zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Each word event's UTC time and its wall-clock text in ``zone``."""
    rows = word_rows(spark, base_dir)
    return rows.select("line_id", "event_time", format_in_zone("event_time", zone).alias("event_time_local"))


def sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each word in 10-minute windows sliding every 5 minutes, no watermark."""
    return window_counts(word_rows(spark, base_dir), "event_time", ["word"], "10 minutes", "5 minutes")


def minute_partials(rows: DataFrame, keys: list[str], sketch: bool) -> DataFrame:
    """Word rows aggregated per arrival batch, 1-minute window and ``keys``, stored.

    Columns: batch_minute, window_start, window_end, the keys, ``rows``,
    ``max_time`` and, with ``sketch``, a distinct-word HLL sketch.
    """
    aggs = {"rows": F.count(F.lit(1)), "max_time": F.max("event_time")}
    if sketch:
        aggs["sketch"] = distinct_sketch("word")
    grouped = rows.groupBy(BATCH, F.window("event_time", MINUTE).alias("window"), *keys).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    bounds = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    return stored(grouped.select(BATCH, *bounds, *keys, *aggs))


def _minute_partials(spark: SparkSession, base_dir: str, keys: list[str], sketch: bool) -> tuple[DataFrame, DataFrame]:
    """Rows pre-aggregated per arrival batch, 1-minute window and ``keys``, and the batch watermarks.

    Whether a row is late for a per-minute window depends only on its batch and
    its window, so one scan can aggregate rows to (batch, window, keys) with
    their count, largest event time and, if asked, a distinct-word sketch.  The
    watermarks come from this small table (one row per batch and window), and
    the late filter and the final merge run on it too: the raw lines are read
    and parsed once, and the hot word costs one partial row per task.
    """
    partials = minute_partials(word_rows(spark, base_dir), keys, sketch)
    marks = stored_marks(batch_maxima(partials, "max_time", "__max"), ["__max"], DELAY)
    return with_marks(partials, marks), marks


def _kept(partials: DataFrame) -> DataFrame:
    return partials.where(~is_late_window(F.col("window_end")))


def finished_minute_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and estimated distinct words per finished 1-minute window.

    A window is written once, when the watermark (largest event time seen minus
    one minute) passes its end; rows arriving after their window closed are
    dropped.  Windows the final watermark has not passed are still open.
    """
    partials, marks = _minute_partials(spark, base_dir, [], sketch=True)
    merged = _kept(partials).groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("pv"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv")
    )
    return merged.where(F.col("window_end") <= final_watermark(marks))


def finished_minute_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each word per finished 1-minute window, late rows dropped."""
    partials, marks = _minute_partials(spark, base_dir, ["word"], sketch=False)
    counts = _kept(partials).groupBy("window_start", "window_end", "word").agg(F.sum("rows").alias("count"))
    return counts.where(F.col("window_end") <= final_watermark(marks))


def running_minute_pv_uv_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest emitted views and distinct words of every 1-minute window, open ones included.

    In update mode a window is re-emitted whenever a batch changes it; the
    latest emission of each window equals its aggregate over the kept rows.
    """
    partials, _ = _minute_partials(spark, base_dir, [], sketch=True)
    return _kept(partials).groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("pv"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv")
    )


def late_word_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output: word rows dropped because their window had closed, with the watermark."""
    rows = word_rows(spark, base_dir)
    staged = with_window_end(with_marks(rows, single_stream_marks(rows, "event_time")), "event_time", MINUTE)
    late = staged.where(is_late_window(F.col("window_end")))
    return late.select("line_id", "event_time", "word", "arrival_ts", "watermark")


def late_row_drop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per micro-batch: valid rows received and rows dropped by the watermark."""
    partials, _ = _minute_partials(spark, base_dir, [], sketch=False)
    dropped = F.when(is_late_window(F.col("window_end")), F.col("rows")).otherwise(0)
    return partials.groupBy(BATCH).agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum(dropped).cast("bigint").alias("dropped")
    )


def word_watermark_history(spark: SparkSession, base_dir: str, zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """The watermark after each micro-batch, in UTC and as wall-clock text in ``zone``.

    Every arrival minute holding a line is a batch; rows start at the first
    batch holding a valid line, and the watermark never decreases.
    """
    checked = check_word_lines(lines(spark, base_dir, "word_lines"))
    times = checked.select(BATCH, F.when(F.col("reason").isNull(), F.col("event_time")).alias("event_time"))
    marks = stored_marks(batch_maxima(times, "event_time", "__max"), ["__max"], DELAY)
    return marks.where(F.col("watermark_after").isNotNull()).select(
        BATCH, F.col("watermark_after").alias("watermark"), format_in_zone("watermark_after", zone).alias("watermark_local")
    )


def first_arrival_per_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word the first time it arrives on time: its event time and line id."""
    rows = word_rows(spark, base_dir)
    on_time = with_marks(rows, single_stream_marks(rows, "event_time")).where(~is_late_row("event_time"))
    return first_per_key(on_time, ["word"], [BATCH, "line_id"], ["event_time", "line_id"])


# Lag percentiles reported by ``event_lag_by_hour``.
LAG_PERCENTILES = [0.5, 0.95, 0.99]


def event_lag_by_hour(spark: SparkSession, base_dir: str, delay_seconds: int = 60) -> DataFrame:
    """How late word events arrive, per hour of arrival: the evidence for choosing a watermark delay.

    Lag is arrival time minus event time, in seconds (negative for events
    stamped in the future).  Percentiles come from ``percentile_approx``, a
    mergeable summary aggregated per task before the shuffle.  ``beyond_delay``
    counts rows later than ``delay_seconds``: the rows a watermark of that delay
    puts at risk.
    """
    rows = word_rows(spark, base_dir)
    lag = ((F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1_000_000)).alias("lag")
    staged = rows.select("arrival_ts", lag)
    hourly = staged.groupBy(F.window("arrival_ts", "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", LAG_PERCENTILES, 10_000).alias("p"),
        F.max("lag").alias("lag_max"),
        F.sum(F.when(F.col("lag") > delay_seconds, 1).otherwise(0)).cast("bigint").alias("beyond_delay"),
    )
    return hourly.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "rows",
        F.col("p")[0].alias("lag_p50"),
        F.col("p")[1].alias("lag_p95"),
        F.col("p")[2].alias("lag_p99"),
        "lag_max",
        "beyond_delay",
    )


def finished_minute_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right views and distinct words of the minutes that were published without their late lines."""
    partials, _ = _minute_partials(spark, base_dir, ["word"], sketch=False)
    on_time = F.when(is_late_window(F.col("window_end")), 0).otherwise(F.col("rows"))
    words = partials.groupBy("window_start", "window_end", "word").agg(F.sum(on_time).alias("published"), F.sum("rows").alias("rows"))
    minutes = words.groupBy("window_start", "window_end").agg(
        F.sum("published").alias("published_pv"), F.sum("rows").alias("pv"), F.count("*").alias("uv")
    )
    return minutes.where("pv > published_pv")


def minute_results_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each minute's views and distinct words, as batches make them known.

    A minute has its first version once the watermark passes its end, and a new
    one after each later batch with lines of that minute.
    """
    partials, marks = _minute_partials(spark, base_dir, ["word"], sketch=False)
    partials = partials.drop("watermark")
    # The batch that closes a minute is the last one that began with the watermark before the minute's end.
    ends = partials.select("window_end").distinct().withColumn("just_before", F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND"))
    since = F.coalesce("watermark", F.lit("0001-01-01").cast("timestamp")).alias("since")
    steps = marks.select(since, F.col(BATCH).alias("closing"), "watermark_after")
    closed = latest_before(ends, steps, [], "just_before", "since", ties=("closing",), bucket_seconds=86_400)
    closed = closed.where(F.col("watermark_after") >= F.col("window_end")).select("window_end", "closing")

    known = partials.join(checked_broadcast(closed), "window_end").withColumn(BATCH, F.greatest(BATCH, "closing"))
    words = known.groupBy("window_start", "word", BATCH).agg(F.sum("rows").alias("rows"))
    first = F.row_number().over(Window.partitionBy("window_start", "word").orderBy(BATCH)) == 1
    added = words.withColumn("new", first.cast("bigint")).groupBy("window_start", BATCH).agg(F.sum("rows").alias("rows"), F.sum("new").alias("new"))
    so_far = Window.partitionBy("window_start").orderBy(BATCH)
    return added.select(
        "window_start", F.row_number().over(so_far).cast("bigint").alias("version"), BATCH,
        F.sum("rows").over(so_far).alias("pv"), F.sum("new").over(so_far).alias("uv"),
    )


def hourly_top_words(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent words of each hour, with their change from the hour before."""
    hour = F.date_trunc("hour", "event_time").alias("hour_start")
    counts = word_rows(spark, base_dir).groupBy(hour, "word").agg(F.count("*").alias("count"))
    # Each count also appears in the next hour as the number to compare with, so one scan serves both.
    now = F.struct(F.col("hour_start"), F.col("count"), F.lit(0).cast("bigint").alias("before"))
    later = F.struct(
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.lit(0).cast("bigint").alias("count"), F.col("count").alias("before")
    )
    both = counts.select("word", F.inline(F.array(now, later))).groupBy("hour_start", "word")
    both = both.agg(F.sum("count").alias("count"), F.sum("before").alias("before")).where("count > 0")
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("count"), "word"))
    ranked = both.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("hour_start", "rank", "word", "count", (F.col("count") - F.col("before")).alias("change"))
