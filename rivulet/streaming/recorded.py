"""Recorded tables run through the streaming jobs until the recording ends.

Each function takes the Spark session and the folder holding the recorded
tables, starts the live job of ``rivulet.streaming.jobs`` over the recording
with ``availableNow`` (its own checkpoint and durable sink under the
checkpoint root), waits for it to finish and returns what it wrote.  These
results do not depend on how the input is cut into micro-batches, so the run
gives the final answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.parsing import check_age_lines, check_profile_lines, check_visit_lines, check_word_lines, rejected, valid
from rivulet.operators.tokenize import tokenize
from rivulet.operators.windows import window_counts, window_stats, window_vocabulary
from rivulet.plans.words import minute_results_versions
from rivulet.session import fresh_dir, prefer_rocksdb_state, use_utc
from rivulet.sources.kafka import payload, record_view
from rivulet.sources.sql import sql
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.jobs import (
    build_messages_per_key,
    build_token_count,
    start_age_enrichment,
    start_ingest_word_lines,
    start_latest_message_per_key,
    start_token_count_upsert,
    start_word_count_complete,
)
from rivulet.streaming.sinks import KeyedUpsert, PublishOnce, Snapshots, read_latest, start


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _run_recorded(spark: SparkSession, *starters) -> None:
    """Start the given queries over a recording and wait until all of them finish."""
    queries = [starter() for starter in starters]
    for q in queries:
        _run(q)


def ingest_word_lines_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the recorded word stream as a typed table partitioned by event date; returns the table."""
    use_utc(spark)
    root = fresh_dir(spark, "ingest_word_lines")
    lines = stream_table(spark, base_dir, "word_lines")
    _run_recorded(
        spark, lambda: start_ingest_word_lines(lines, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint", available_now=True)
    )
    table = spark.read.parquet(f"{root}/table")
    return table.select("line_id", "event_time", "word", "arrival_ts", "event_date")


def word_count_upsert_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the recorded word feed, merged batch by batch into a keyed table."""
    use_utc(spark)
    root = fresh_dir(spark, "word_count_upsert")
    records = stream_table(spark, base_dir, "feed_messages")
    _run_recorded(spark, lambda: start_token_count_upsert(records, f"{root}/table", f"{root}/checkpoint", available_now=True))
    table = read_latest(spark, f"{root}/table")
    if table is None:
        return spark.createDataFrame([], "word string, count bigint")
    return table.select("word", "count")


def publish_lines(spark: SparkSession, base_dir: str, topic: str = "lines", servers: str | None = None) -> DataFrame:
    """Publish every recorded text line as one keyless record; returns the payloads as text.

    With ``servers`` the records go to that Kafka cluster's ``topic``.  Without
    it the records land in a folder standing in for the topic, in the same
    (key, value, topic) layout, so the payloads can be read back.
    """
    use_utc(spark)
    root = fresh_dir(spark, "publish_lines")
    lines = stream_table(spark, base_dir, "text_lines")
    if servers:
        from rivulet.sources.kafka import write_kafka

        _run(write_kafka(lines, servers, topic, f"{root}/checkpoint", available_now=True))
        return read_table(spark, base_dir, "text_lines").select(payload("value"))
    records = lines.select(
        F.lit(None).cast("binary").alias("key"), F.encode(payload("value"), "UTF-8").alias("value"), F.lit(topic).alias("topic")
    )
    _run_recorded(
        spark, lambda: start(records, "append", "parquet", f"{root}/{topic}", f"{root}/checkpoint", "publish_lines", available_now=True)
    )
    return spark.read.parquet(f"{root}/{topic}").select(F.col("value").cast("string").alias("value"))


def people_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


def _stream_root(spark: SparkSession, purpose: str) -> str:
    use_utc(spark)
    return fresh_dir(spark, purpose)


def word_count_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of every space-separated piece of the text stream, complete output."""
    root = _stream_root(spark, "word_count_complete")
    lines = stream_table(spark, base_dir, "text_lines")
    _run_recorded(spark, lambda: start_word_count_complete(lines, f"{root}/table", f"{root}/checkpoint", available_now=True))
    return _latest_or_empty(spark, f"{root}/table", "word string, cnt bigint")


def _latest_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    latest = read_latest(spark, table, schema)
    return latest if latest is not None else spark.createDataFrame([], schema)


def token_count_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running token counts of the word feed in update mode, merged into a table keyed by token."""
    root = _stream_root(spark, "token_count_update")
    records = stream_table(spark, base_dir, "feed_messages")
    prefer_rocksdb_state(spark)
    _run_recorded(
        spark,
        lambda: start(
            build_token_count(records),
            "update",
            checkpoint=f"{root}/checkpoint",
            name="token_count_update",
            available_now=True,
            foreach_batch=KeyedUpsert(f"{root}/table", ["value"]),
        ),
    )
    return _latest_or_empty(spark, f"{root}/table", "value string, count bigint")


def messages_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the word feed per key, emitted in update mode and merged by key."""
    root = _stream_root(spark, "messages_per_key")
    records = stream_table(spark, base_dir, "feed_messages")
    prefer_rocksdb_state(spark)
    _run_recorded(
        spark,
        lambda: start(
            build_messages_per_key(records),
            "update",
            checkpoint=f"{root}/checkpoint",
            name="messages_per_key",
            available_now=True,
            foreach_batch=KeyedUpsert(f"{root}/table", ["key"]),
        ),
    )
    return _latest_or_empty(spark, f"{root}/table", "key string, count bigint")


def record_view_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the log with key and value as text, appended to a table."""
    root = _stream_root(spark, "record_view")
    records = stream_table(spark, base_dir, "feed_messages")
    _run_recorded(
        spark, lambda: start(record_view(records), "append", "parquet", f"{root}/table", f"{root}/checkpoint", "record_view", available_now=True)
    )
    schema = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
    return spark.read.schema(schema).parquet(f"{root}/table")


def age_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the age-line enrichment over the recorded stream; returns the enriched table."""
    root = _stream_root(spark, "age_enrichment")
    ages = stream_table(spark, base_dir, "age_lines")
    people = people_table(spark, base_dir)
    _run_recorded(
        spark, lambda: start_age_enrichment(ages, people, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint", True)
    )
    table = spark.read.schema("line_id bigint, name string, age int, sex string").parquet(f"{root}/table")
    return table.select("line_id", "name", "age", "sex")


def _arrival_words(lines: DataFrame) -> DataFrame:
    return tokenize(lines, "value", "space", keep=("arrival_ts",), token="word", pos=None)


def _complete_snapshots(spark: SparkSession, result: DataFrame, purpose: str, schema: str) -> DataFrame:
    root = _stream_root(spark, purpose)
    prefer_rocksdb_state(spark)
    _run_recorded(
        spark,
        lambda: start(
            result, "complete", checkpoint=f"{root}/checkpoint", name=purpose, available_now=True,
            foreach_batch=Snapshots(f"{root}/table"),
        ),
    )
    return _latest_or_empty(spark, f"{root}/table", schema)


def arrival_minute_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words per minute of arrival, with an estimate of their number (complete mode)."""
    lines = stream_table(spark, base_dir, "text_lines")
    vocab = window_vocabulary(_arrival_words(lines), "arrival_ts", "word", "1 minute")
    schema = "window_start timestamp, window_end timestamp, words_list array<string>, word_count bigint"
    return _complete_snapshots(spark, vocab, "arrival_minute_vocabulary", schema)


def arrival_minute_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each word per minute of arrival, emitted sorted by window (complete mode)."""
    lines = stream_table(spark, base_dir, "text_lines")
    counts = window_counts(_arrival_words(lines), "arrival_ts", ["word"], "1 minute").orderBy("window_start")
    schema = "window_start timestamp, window_end timestamp, word string, count bigint"
    return _complete_snapshots(spark, counts, "arrival_minute_word_counts", schema).orderBy("window_start")


def event_window_pv_uv_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and estimated distinct words per 2-minute event-time window, sorted; bad lines set aside."""
    root = _stream_root(spark, "event_window_pv_uv")
    lines = stream_table(spark, base_dir, "word_lines")
    rows = valid(check_word_lines(lines)).select("event_time", "word")
    stats = window_stats(rows, "event_time", "word", "2 minutes").orderBy("window_start")
    prefer_rocksdb_state(spark)
    _run_recorded(
        spark,
        lambda: start(
            stats, "complete", checkpoint=f"{root}/checkpoint", name="event_window_pv_uv", available_now=True,
            foreach_batch=Snapshots(f"{root}/table"),
        ),
        lambda: start(
            rejected(check_word_lines(lines), "line_id"), "append", "parquet", f"{root}/quarantine",
            f"{root}/checkpoint_quarantine", "event_window_quarantine", available_now=True,
        ),
    )
    schema = "window_start timestamp, window_end timestamp, pv bigint, uv bigint"
    return _latest_or_empty(spark, f"{root}/table", schema).orderBy("window_start")


# Lines and bad lines of all feeds per hour of arrival; every feed is a named stream.
FEED_QUALITY_SQL = """
SELECT feed, date_trunc('HOUR', arrival_ts) AS hour_start, count(*) AS lines, count(reason) AS bad_lines
FROM (
  SELECT 'word' AS feed, arrival_ts, reason FROM word_feed
  UNION ALL SELECT 'visit', arrival_ts, reason FROM visit_feed
  UNION ALL SELECT 'profile', arrival_ts, reason FROM profile_feed
  UNION ALL SELECT 'age', arrival_ts, reason FROM age_feed
)
GROUP BY 1, 2
"""


def feed_quality_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines received and lines that fail parsing, per feed and hour, as one SQL query over four streams."""
    root = _stream_root(spark, "feed_quality")
    checks = {"word": check_word_lines, "visit": check_visit_lines, "profile": check_profile_lines, "age": check_age_lines}
    feeds = {f"{name}_feed": check(stream_table(spark, base_dir, f"{name}_lines")) for name, check in checks.items()}
    quality = sql(spark, FEED_QUALITY_SQL, **feeds)
    _run_recorded(
        spark,
        lambda: start(
            quality, "complete", checkpoint=f"{root}/checkpoint", name="feed_quality", available_now=True, foreach_batch=Snapshots(f"{root}/table")
        ),
    )
    return _latest_or_empty(spark, f"{root}/table", "feed string, hour_start timestamp, lines bigint, bad_lines bigint")


def latest_message_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current message of every key of each topic, from a table that follows the message log."""
    root = _stream_root(spark, "latest_message")
    records = stream_table(spark, base_dir, "feed_messages")
    _run_recorded(spark, lambda: start_latest_message_per_key(records, f"{root}/table", f"{root}/checkpoint", available_now=True))
    table = _latest_or_empty(spark, f"{root}/table", "topic string, key binary, value binary, timestamp timestamp, partition int, offset bigint")
    text = [F.col(c).cast("string").alias(c) for c in ("key", "value")]
    return table.select("topic", *text, "timestamp", "partition", "offset")


MINUTE_RESULT = "window_start timestamp, version bigint, batch_minute timestamp, pv bigint, uv bigint"


def publish_minute_results(results: DataFrame, log: str, progress: str, available_now: bool = False) -> StreamingQuery:
    """Publish each row of a stream of minute results once to the folder ``log``, which stands in for a topic.

    Records are laid out as for a message log: a ``key`` of minute and version,
    and the row as JSON in ``value``.
    """
    key = F.to_json(F.struct("window_start", "version")).alias("key")
    records = results.select(key, F.to_json(F.struct(*results.columns)).alias("value"))
    schema = "key string, value string"
    writer = PublishOnce(
        lambda rows: rows.write.mode("append").parquet(log), lambda spark: spark.read.schema(schema).parquet(log), ["key"], f"{progress}/batches"
    )
    return start(records, "append", checkpoint=f"{progress}/checkpoint", name="minute_results", available_now=available_now, foreach_batch=writer)


def minute_results_changelog(spark: SparkSession, base_dir: str, topic: str = "minute-results") -> DataFrame:
    """Finished minutes and their later corrections, published to ``topic`` and read back from it."""
    root = _stream_root(spark, "minute_results")
    minute_results_versions(spark, base_dir).write.parquet(f"{root}/results")
    results = spark.readStream.schema(MINUTE_RESULT).parquet(f"{root}/results")
    _run_recorded(spark, lambda: publish_minute_results(results, f"{root}/{topic}", f"{root}/progress", available_now=True))
    published = spark.read.schema("key string, value string").parquet(f"{root}/{topic}")
    return published.select(F.from_json("value", MINUTE_RESULT).alias("row")).select("row.*")
