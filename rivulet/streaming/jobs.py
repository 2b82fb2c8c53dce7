"""The streaming jobs: a source stream in, operators, a durable sink out.

Every ``build_*`` function turns a streaming (or batch) DataFrame into the
job's result frame; every ``start_*`` function also starts it with a
checkpoint, so a stopped job resumes after its last committed batch.  Sources
are parameters: a live socket, folder or Kafka subscription, or a recorded
table opened with ``rivulet.sources.tables.stream_table``.

``rivulet.streaming.recorded`` runs these jobs to the end over recorded
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.aggregates import running_count, word_count
from rivulet.operators.dedup import deduplicate
from rivulet.operators.joins import broadcast_if_small, enrich, interval_join
from rivulet.operators.parsing import check_age_lines, check_profile_lines, check_visit_lines, check_word_lines, rejected, valid
from rivulet.operators.tokenize import message_text, tokenize
from rivulet.operators.windows import window_stats
from rivulet.session import prefer_rocksdb_state
from rivulet.sources.kafka import WORD_FEED_TOPIC
from rivulet.streaming.sinks import BatchFolders, KeyedUpsert, Snapshots, start

DELAY = "1 minute"

# Pairs are formed within this many seconds after the profile line.
PAIR_SECONDS = 600


# ---- builders (stream in, stream out) and started jobs -------------------------------


def build_finished_minute_pv_uv(lines: DataFrame, delay: str = DELAY) -> DataFrame:
    """Finished 1-minute windows of word lines: pv and estimated distinct words (append mode)."""
    rows = valid(check_word_lines(lines)).select("event_time", "word").withWatermark("event_time", delay)
    return window_stats(rows, "event_time", "word", "1 minute")


def build_word_count(lines: DataFrame) -> DataFrame:
    """Running count of every space-separated piece (complete or update mode)."""
    return word_count(tokenize(lines, "value", "sql", token="word", pos=None), "word", "cnt")


def build_token_count(records: DataFrame, topic: str = WORD_FEED_TOPIC) -> DataFrame:
    """Running count of message-log tokens of ``topic`` (update mode)."""
    texts = records.where(F.col("topic") == topic).select(message_text("value").alias("text"))
    return running_count(tokenize(texts, "text", "nonword", token="value", pos=None), ["value"])


def build_dedup_visits(lines: DataFrame, keys: list[str] | None, delay: str = DELAY, bounded: bool = False) -> DataFrame:
    """First on-time visit per key; ``ts`` is kept so late rows keep being dropped."""
    rows = valid(check_visit_lines(lines)).select("uid", "word", "ts")
    return deduplicate(rows, keys, "ts", delay, bounded)


def build_interval_join(profiles: DataFrame, ages: DataFrame, delay: str | None = DELAY, how: str = "inner") -> DataFrame:
    """Profile-age pairs within ten minutes, both streams watermarked by ``delay``."""
    p = valid(check_profile_lines(profiles)).select(F.col("line_id").alias("left_line_id"), "name", "sex", "ts1")
    a = valid(check_age_lines(ages)).select(F.col("line_id").alias("right_line_id"), "name", "age", "ts2")
    buckets = PAIR_SECONDS if how == "inner" else None
    joined = interval_join(p, a, "name", "ts1", "ts2", "10 minutes", delay, how, bucket_seconds=buckets)
    return joined.select("left_line_id", "right_line_id", "name", "sex", "ts1", "age", "ts2")


def build_age_enrichment(ages: DataFrame, people: DataFrame) -> DataFrame:
    """Age lines (name,age) with the person's sex; misses are emitted at once with NULL."""
    rows = valid(check_age_lines(ages, time_col=None)).select("line_id", "name", "age")
    return enrich(rows, people, ["name"], "left").select("line_id", "name", "age", "sex")


def start_finished_minute_pv_uv(
    lines: DataFrame, out: str, quarantine: str, checkpoint: str, available_now: bool = False, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append each finished window once to ``out``; bad lines go to ``quarantine``."""
    prefer_rocksdb_state(lines.sparkSession)
    stats = start(
        build_finished_minute_pv_uv(lines),
        "append",
        "parquet",
        out,
        f"{checkpoint}/windows",
        "finished_minute_pv_uv",
        every,
        available_now,
    )
    bad = start(
        rejected(check_word_lines(lines), "line_id"),
        "append",
        "parquet",
        quarantine,
        f"{checkpoint}/quarantine",
        "word_lines_quarantine",
        every,
        available_now,
    )
    return stats, bad


def start_ingest_word_lines(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Land word lines as a typed table partitioned by event date, bad lines set aside.

    Each micro-batch is written to its own folders, overwritten if the batch is
    replayed after a failure, so every line is stored once however often the
    job stops and restarts.
    """
    prefer_rocksdb_state(lines.sparkSession)
    typed_writer = BatchFolders(table, partition_by=["event_date"])
    bad_writer = BatchFolders(quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_word_lines(batch).persist()
        try:
            typed = valid(checked).select(
                "line_id", "event_time", "word", "arrival_ts", F.to_date("event_time").alias("event_date")
            )
            typed_writer(typed, batch_id)
            bad_writer(rejected(checked, "line_id"), batch_id)
        finally:
            checked.unpersist()

    return start(lines, "append", checkpoint=checkpoint, name="ingest_word_lines", available_now=available_now, foreach_batch=write)


def start_token_count_upsert(records: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge each batch's changed token counts into a table keyed by word."""
    prefer_rocksdb_state(records.sparkSession)
    counts = build_token_count(records).withColumnRenamed("value", "word")
    return start(
        counts,
        "update",
        checkpoint=checkpoint,
        name="word_count_upsert",
        available_now=available_now,
        foreach_batch=KeyedUpsert(table, ["word"]),
    )


def build_latest_message(records: DataFrame) -> DataFrame:
    """The newest record of each key of a topic, and whether it deletes the key (update mode).

    Deleting records stay in the state, so an older record that comes late
    doesn't bring its key back.
    """
    newest = F.max(F.struct("timestamp", "offset", "partition", "value")).alias("newest")
    latest = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(newest)
    columns = [F.col(f"newest.{c}").alias(c) for c in ("value", "timestamp", "partition", "offset")]
    return latest.select("topic", "key", *columns, F.col("newest.value").isNull().alias("deleted"))


def start_latest_message_per_key(records: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep a table of each key's newest message current, without deleted keys."""
    prefer_rocksdb_state(records.sparkSession)
    return start(
        build_latest_message(records),
        "update",
        checkpoint=checkpoint,
        name="latest_message_per_key",
        available_now=available_now,
        foreach_batch=KeyedUpsert(table, ["topic", "key"], deleted="deleted"),
    )


def start_word_count_complete(lines: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the complete running word count of each batch as a table version."""
    prefer_rocksdb_state(lines.sparkSession)
    return start(
        build_word_count(lines),
        "complete",
        checkpoint=checkpoint,
        name="word_count_complete",
        available_now=available_now,
        foreach_batch=Snapshots(table),
    )


def build_messages_per_key(records: DataFrame, topic: str = WORD_FEED_TOPIC) -> DataFrame:
    """Running count of records per key (NULL keys form one group), update mode."""
    keyed = records.where(F.col("topic") == topic).select(F.col("key").cast("string").alias("key"))
    return running_count(keyed, ["key"])


def start_age_enrichment(
    ages: DataFrame, people: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Enrich each age line with the person's sex; bad lines go to ``quarantine``.

    The people table is size-checked once, at start, for broadcasting.
    """
    people = broadcast_if_small(people)
    rows_writer, bad_writer = BatchFolders(table), BatchFolders(quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_age_lines(batch, time_col=None).persist()
        try:
            rows = valid(checked).select("line_id", "name", "age")
            rows_writer(rows.join(people, ["name"], "left").select("line_id", "name", "age", "sex"), batch_id)
            bad_writer(rejected(checked, "line_id"), batch_id)
        finally:
            checked.unpersist()

    return start(ages, "append", checkpoint=checkpoint, name="age_enrichment", available_now=available_now, foreach_batch=write)


def start_dedup_visits(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    keys: list[str] | None = ("uid",),
    bounded: bool = False,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the first on-time visit per key to ``out`` (``keys=None``: all columns).

    ``ts`` stays in the output so the watermark keeps dropping late rows.
    """
    prefer_rocksdb_state(lines.sparkSession)
    kept = build_dedup_visits(lines, list(keys) if keys else None, bounded=bounded)
    return start(kept, "append", "parquet", out, checkpoint, "dedup_visits", available_now=available_now)


def start_interval_join(
    profiles: DataFrame,
    ages: DataFrame,
    out: str,
    checkpoint: str,
    how: str = "inner",
    delay: str | None = DELAY,
    available_now: bool = False,
) -> StreamingQuery:
    """Append profile-age pairs (and, for ``leftOuter``, final misses) to ``out``."""
    prefer_rocksdb_state(profiles.sparkSession)
    pairs = build_interval_join(profiles, ages, delay=delay, how=how)
    return start(pairs, "append", "parquet", out, checkpoint, "profile_age_join", available_now=available_now)
