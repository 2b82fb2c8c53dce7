"""Jobs over the message log (records in the shape a Kafka source delivers).

Tokens of a record are its value decoded as UTF-8 and split at runs of
characters other than ASCII letters, digits and underscore (see
``rivulet.functions.text.nonword_split``).  Producer retries are separate
records and count again unless a job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.batches import BATCH, arrival_minute, batch_maxima, final_watermark, is_late_window
from rivulet.operators.dedup import first_per_key
from rivulet.operators.tokenize import message_text, tokenize
from rivulet.operators.windows import distinct_sketch, window_counts, window_vocabulary
from rivulet.plans.common import stored_marks, with_marks
from rivulet.session import stored, use_utc
from rivulet.sources.kafka import WORD_FEED_TOPIC
from rivulet.sources.tables import read_table


def records(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Recorded message-log records, optionally of one topic."""
    use_utc(spark)
    df = read_table(spark, base_dir, "feed_messages")
    return df.where(F.col("topic") == topic) if topic else df


def feed_tokens(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Tokens of the word feed, one row each, with the ``keep`` columns."""
    recs = records(spark, base_dir, WORD_FEED_TOPIC).select(*keep, message_text("value").alias("text"))
    return tokenize(recs, "text", "nonword", keep=keep, pos=None)


def nonword_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of every record value, with its position; NULL values give none."""
    recs = records(spark, base_dir).select("topic", "partition", "offset", message_text("value").alias("text"))
    return tokenize(recs, "text", "nonword", keep=("topic", "partition", "offset"))


def kafka_minute_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tokens of the word feed per minute of record time, with their exact number."""
    return window_vocabulary(feed_tokens(spark, base_dir), "timestamp", "token", "1 minute", exact=True)


def kafka_sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the word feed in 10-minute windows sliding every 5 minutes."""
    return window_counts(feed_tokens(spark, base_dir), "timestamp", ["token"], "10 minutes", "5 minutes")


def kafka_retry_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per distinct (topic, key, value, create time); NULL equals NULL here.

    Keys and values are compared as bytes and returned as text; partition and
    offset come from the group's lowest (partition, offset).
    """
    kept = first_per_key(
        records(spark, base_dir), ["topic", "key", "value", "timestamp"], ["partition", "offset"], ["partition", "offset"]
    )
    return kept.select(
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
        "partition",
        "offset",
    )


def _polled_minutes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Polled records per poll minute and 1-minute window of create time, and the watermark of each poll minute."""
    use_utc(spark)
    polled = read_table(spark, base_dir, "polled_messages").withColumn(BATCH, arrival_minute("poll_ts"))
    polled = polled.select(BATCH, "timestamp", F.hex("key").alias("key"))
    grouped = polled.groupBy(BATCH, F.window("timestamp", "1 minute").end.alias("window_end"))
    partials = stored(grouped.agg(F.count("*").alias("rows"), F.max("timestamp").alias("max_time"), distinct_sketch("key").alias("keys")))
    marks = stored_marks(batch_maxima(partials, "max_time", "__max"), ["__max"])
    return with_marks(partials, marks), marks


def kafka_finished_minute_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and estimated distinct keys per finished minute of create time, over all topics.

    Every poll minute is a batch.  Records whose window the 1-minute watermark
    had closed before their batch are dropped.
    """
    partials, marks = _polled_minutes(spark, base_dir)
    minutes = partials.where(~is_late_window(F.col("window_end"))).groupBy("window_end").agg(
        F.sum("rows").alias("pv"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("uv")
    )
    start = (F.col("window_end") - F.expr("INTERVAL 1 MINUTE")).alias("window_start")
    return minutes.where(F.col("window_end") <= final_watermark(marks)).select(start, "window_end", "pv", "uv")


def kafka_late_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per poll minute, the records received and those that the 1-minute watermark dropped."""
    partials, _ = _polled_minutes(spark, base_dir)
    dropped = F.when(is_late_window(F.col("window_end")), F.col("rows")).otherwise(0)
    return partials.groupBy(BATCH).agg(F.sum("rows").alias("rows"), F.sum(dropped).alias("dropped"))
