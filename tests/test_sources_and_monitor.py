"""Line and message-log sources, the SQL entry point and the watermark monitor.

All lines and records below are made up for the test.
"""

import os
import tempfile
import time
from datetime import datetime

from pyspark.errors import AnalysisException
import pytest

from rivulet.operators.aggregates import word_count
from rivulet.operators.tokenize import tokenize
from rivulet.operators.windows import estimate_distinct
from rivulet.sources.kafka import kafka_options, payload, record_view
from rivulet.sources.lines import read_lines
from rivulet.sources.sql import sql, word_count_sql
from rivulet.sources.tables import KAFKA_SCHEMA, LINE_SCHEMA, stream_table
from rivulet.streaming import jobs
from rivulet.streaming.monitor import WatermarkRecorder, watermark_history
from rivulet.streaming.sinks import start
from streams import SteppedSource, scratch
from test_streaming_fixtures import VALUE


def _write_text(folder, name, lines):
    tmp = os.path.join(folder, f".{name}")
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.rename(tmp, os.path.join(folder, name))


def test_text_folder_lines_with_arrival_time(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-lines-")
    _write_text(folder, "a.txt", ["apple kiwi apple", "kiwi pear"])
    lines = read_lines(spark, "text", path=folder, arrival_time=True)
    q = start(lines, "append", "memory", name="text_lines_src", checkpoint=scratch())
    q.processAllAvailable()
    rows = spark.sql("SELECT * FROM text_lines_src").collect()
    q.stop()
    assert sorted(r.value for r in rows) == ["apple kiwi apple", "kiwi pear"]
    assert all(r.timestamp is not None for r in rows)


def test_socket_and_unknown_sources_are_built_lazily(spark):
    df = read_lines(spark, "socket", host="localhost", port=9999, arrival_time=True)
    assert df.isStreaming
    with pytest.raises(ValueError):
        read_lines(spark, "carrier-pigeon")


def test_kafka_options():
    opts = kafka_options(["b1:9093", "b2:9094"], ["word-feed", "other"], group_id_prefix="wordcount")
    assert opts == {
        "kafka.bootstrap.servers": "b1:9093,b2:9094",
        "subscribe": "word-feed,other",
        "startingOffsets": "earliest",
        "groupIdPrefix": "wordcount",
    }


def test_record_view_and_payload(spark):
    recs = spark.createDataFrame(
        [(b"gw-1", "naïve x".encode(), "word-feed", 0, 5, None, 0), (None, None, "word-feed", 1, 0, None, 0)], KAFKA_SCHEMA
    )
    view = record_view(recs).collect()
    assert [(r.key, r.value) for r in view] == [("gw-1", "naïve x"), (None, None)]
    assert [r.value for r in recs.select(payload("value")).collect()] == ["naïve x", None]


def test_sql_entry_point_matches_dataframe_word_count(spark):
    lines = spark.createDataFrame([("apple kiwi apple",), ("kiwi pear ",), ("",)], VALUE)
    by_sql = sorted(tuple(r) for r in word_count_sql(spark, lines).collect())
    by_api = sorted(tuple(r) for r in word_count(tokenize(lines, "value", "sql", token="word", pos=None)).collect())
    assert by_sql == by_api == [("", 2), ("apple", 2), ("kiwi", 2), ("pear", 1)]
    values = sql(spark, "SELECT * FROM VALUES (1, 10), (1, 10), (2, 20) AS t(id, region)")
    assert values.count() == 3
    sql(spark, "SELECT 1", strict=True, once_only=lines)
    with pytest.raises(AnalysisException):
        sql(spark, "SELECT 1", strict=True, once_only=lines)


def test_watermark_monitor_records_start_batches_and_end(spark):
    recorder = WatermarkRecorder()
    spark.streams.addListener(recorder)
    try:
        src = SteppedSource(spark, VALUE)
        q = start(jobs.build_finished_minute_pv_uv(src.stream()), "append", "memory", name="monitored", checkpoint=scratch())
        src.queries.append(q)
        src.step([("2024-12-02 20:15:10,ember",)])
        src.step([("2024-12-02 20:17:05,slate",)])
        history = watermark_history(spark, q).collect()
        q.stop()
        deadline = time.time() + 20
        while time.time() < deadline and not any(r[0] == "terminated" for r in recorder.rows):
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(recorder)
    events = recorder.events(spark).collect()
    kinds = [e.event for e in events]
    assert kinds[0] == "started" and kinds[-1] == "terminated"
    marks = [e for e in events if e.event == "progress"]
    assert marks and max(e.watermark for e in marks).strftime("%H:%M:%S") == "20:16:05"
    assert max(e.watermark_local for e in marks) == "2024-12-03 04:16:05"
    assert history and history[-1].watermark_local == "2024-12-03 04:16:05"


def test_stream_table_reads_files_and_folders_with_and_without_scheme(spark, tmp_path):
    rows = spark.createDataFrame([(1, datetime(2024, 12, 2), "x")], LINE_SCHEMA)
    rows.coalesce(1).write.parquet(f"{tmp_path}/folder/text_lines.parquet")
    part = next((tmp_path / "folder" / "text_lines.parquet").glob("part-*"))
    (tmp_path / "file").mkdir()
    (tmp_path / "file" / "text_lines.parquet").write_bytes(part.read_bytes())
    for k, base in enumerate([f"{tmp_path}/folder", f"file://{tmp_path}/folder", f"{tmp_path}/file", f"file://{tmp_path}/file"]):
        query = start(stream_table(spark, base, "text_lines"), "append", "memory", name=f"streamed_{k}", checkpoint=scratch(), available_now=True)
        query.awaitTermination()
        assert spark.table(f"streamed_{k}").count() == 1
    with pytest.raises(AnalysisException):
        stream_table(spark, f"{tmp_path}/nowhere", "text_lines")


def test_empty_word_counts_as_a_distinct_value(spark):
    df = spark.createDataFrame([("",), ("",), (None,)], "word string")
    assert df.agg(estimate_distinct("word")).first()[0] == 1
