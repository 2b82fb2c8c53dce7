"""Tables to monitor the feeds by: what the streaming jobs went through, and feeds that went silent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.times import DEFAULT_DISPLAY_ZONE, format_in_zone
from rivulet.operators.batches import BATCH, batch_maxima
from rivulet.operators.parsing import check_visit_lines, check_word_lines
from rivulet.plans.common import lines, stored_marks
from rivulet.session import stored

EVENTS = "stream string, event string, phase int, batch_minute timestamp, watermark timestamp"


def stream_events(spark: SparkSession, stream: str, checked: DataFrame, time_col: str) -> DataFrame:
    """Start, watermark after each arrival minute and termination of one stream of checked lines."""
    times = checked.select(BATCH, F.when(F.col("reason").isNull(), F.col(time_col)).alias("time"))
    marks = stored_marks(batch_maxima(times, "time", "__max"), ["__max"]).where(F.col("watermark_after").isNotNull())
    progress = marks.select(F.lit(stream), F.lit("progress"), F.lit(1), BATCH, "watermark_after")
    ends = spark.createDataFrame([(stream, "started", 0, None, None), (stream, "terminated", 2, None, None)], EVENTS)
    return ends.union(progress)


def stream_job_events(spark: SparkSession, base_dir: str, zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Events of the word and the visit stream, numbered per stream; one row per arrival minute at most."""
    events = reduce(
        DataFrame.union,
        [
            stream_events(spark, "words", check_word_lines(lines(spark, base_dir, "word_lines")), "event_time"),
            stream_events(spark, "visits", check_visit_lines(lines(spark, base_dir, "visit_lines")), "ts"),
        ],
    )
    seq = F.row_number().over(Window.partitionBy("stream").orderBy("phase", BATCH)) - 1
    return events.select(
        "stream", seq.cast("bigint").alias("seq"), "event", BATCH, "watermark", format_in_zone("watermark", zone).alias("watermark_local")
    )


# Feeds that must deliver lines, each with its table: literal rows, so that a feed without any line is missed too.
EXPECTED_FEEDS = "SELECT * FROM VALUES ('text'), ('word'), ('visit'), ('profile'), ('age') AS expected(feed)"


def _median_of_others(ordered: Column, own: Column) -> Column:
    """Median of an ordered array without one occurrence of ``own``; NULL if nothing else is there."""
    others = F.size(ordered) - 1
    skipped = F.array_position(ordered, own) - 1
    at = lambda i: F.get(ordered, F.when(i < skipped, i).otherwise(i + 1).cast("int"))
    return F.when(others > 0, (at(F.floor((others - 1) / 2)) + at(F.floor(others / 2))) / 2)


def feed_outages_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per feed and hour, silent hours included, beside the median of that hour on all other days."""
    expected = spark.sql(EXPECTED_FEEDS)
    hour = F.date_trunc("hour", "arrival_ts").alias("hour_start")
    counts = [
        lines(spark, base_dir, f"{r.feed}_lines").groupBy(F.lit(r.feed).alias("feed"), hour).agg(F.count("*").alias("lines"))
        for r in expected.collect()
    ]
    counts = stored(reduce(DataFrame.union, counts))

    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    days = counts.select(F.date_trunc("day", "hour_start").alias("day")).distinct().select("day", hours)
    due = expected.select("feed", hours).join(days, "hour")
    due = due.select("feed", "hour", (F.col("day") + F.make_dt_interval(hours="hour")).alias("hour_start"))
    seen = due.join(counts, ["feed", "hour_start"], "left").select("feed", "hour", "hour_start", F.coalesce("lines", F.lit(0)).alias("lines"))
    # One array per feed and hour of the day, with one number per day.
    by_hour = seen.groupBy("feed", "hour").agg(
        F.sort_array(F.collect_list("lines")).alias("ordered"), F.collect_list(F.struct("hour_start", "lines")).alias("days")
    )
    each = by_hour.select("feed", "ordered", F.inline("days"))
    return each.select("feed", "hour_start", "lines", _median_of_others(F.col("ordered"), F.col("lines")).cast("double").alias("usual_lines"))
