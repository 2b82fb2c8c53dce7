"""Landed feeds, current messages, published results and as-of joins: restarts, replays and odd rows.

All lines and messages are made up for the tests.
"""

import random
import re
import tempfile
from datetime import datetime, timedelta

import pytest
from rivulet.streaming.jobs import start_latest_message_per_key
from rivulet.streaming.sinks import PublishOnce, read_latest

START = datetime(2031, 5, 4, 9)
LINE = "line_id long, arrival_ts timestamp, value string"
MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def add_lines(spark, folder, first):
    """One good and one bad line for every feed."""
    good = {"word": "2031-05-04 09:00:00, pear", "visit": "7,pear,2031-05-04 09:00:00", "profile": "ivo,male,2031-05-04 09:00:00", "age": "ivo,31"}
    for feed, line in good.items():
        rows = [(first, START, line), (first + 1, START, "?")]
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{folder}/{feed}_lines.parquet")


def test_current_messages_follow_updates_deletions_and_late_records(spark, tmp_path):
    messages, table, checkpoint = (f"{tmp_path}/{name}" for name in ("messages", "table", "checkpoint"))
    batches = [
        ([("a", "1", 10), ("b", "1", 10), ("gone", "1", 10), (None, "x", 10)], {"a": "1", "b": "1", "gone": "1"}),
        ([("a", "0", 5), ("gone", None, 20), ("b", "2", 10)], {"a": "1", "b": "2"}),
        ([("gone", "late", 15), ("a", "", 30)], {"a": "", "b": "2"}),
        ([("gone", "new", 40)], {"a": "", "b": "2", "gone": "new"}),
        ([("a", None, 50), ("b", None, 50), ("gone", None, 50)], {}),
    ]
    offset = 0
    for batch, expected in batches:
        rows = []
        for key, value, second in batch:
            offset += 1
            as_bytes = [None if v is None else bytearray(v.encode()) for v in (key, value)]
            rows.append((*as_bytes, "feed", 0, offset, START + timedelta(seconds=second), 0))
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(messages)
        start_latest_message_per_key(spark.readStream.schema(MESSAGE).parquet(messages), table, checkpoint, available_now=True).awaitTermination()
        latest = read_latest(spark, table)
        assert {r.key.decode(): r.value.decode() for r in (latest.collect() if latest else [])} == expected


def test_a_replayed_batch_publishes_nothing_twice(spark, tmp_path):
    log, schema = f"{tmp_path}/log", "key string, n int"
    spark.createDataFrame([], schema).write.parquet(log)
    stops = [True]

    def send(rows):
        """Stands in for a message log; the first call stops after half of the records."""
        half = stops and stops.pop()
        (rows.where("n % 2 = 0") if half else rows).write.mode("append").parquet(log)
        if half:
            raise ConnectionError("stopped halfway")

    publish = lambda: PublishOnce(send, lambda s: s.read.schema(schema).parquet(log), ["key"], f"{tmp_path}/progress")
    batch = spark.createDataFrame([(f"k{n}", n) for n in range(10)], schema)
    with pytest.raises(ConnectionError):
        publish()(batch, 0)
    for _ in range(2):
        publish()(batch, 0)
        assert sorted(r.n for r in spark.read.schema(schema).parquet(log).collect()) == list(range(10))
