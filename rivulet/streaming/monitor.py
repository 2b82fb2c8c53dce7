"""Watermark monitoring: query start, each batch's watermark, and termination as table rows.

``WatermarkRecorder`` is a ``StreamingQueryListener``.  It keeps one small
record per event on the Spark driver (events are per micro-batch, not per
row) and turns them into a DataFrame with ``events``.  Batches without a
watermark (before any event time was seen) are skipped.

``EventLog`` writes each event to a table at once instead, so the history of a
query also covers the runs before a restart or a crash.
"""

from __future__ import annotations

import json
import threading
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from rivulet.functions.times import DEFAULT_DISPLAY_ZONE, format_in_zone
from rivulet.streaming.sinks import write_text

EVENT_SCHEMA = StructType(
    [
        StructField("event", StringType(), False),
        StructField("id", StringType(), True),
        StructField("name", StringType(), True),
        StructField("batch_id", LongType(), True),
        StructField("watermark", TimestampType(), True),
    ]
)


def _parse_instant(text: str | None) -> datetime | None:
    if not text:
        return None
    return datetime.strptime(text.replace("Z", "+0000"), "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(timezone.utc)


class WatermarkRecorder(StreamingQueryListener):
    """Records query start, per-batch watermark and termination events."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self.rows: list[tuple] = []

    def onQueryStarted(self, event) -> None:
        with self._lock:
            self.rows.append(("started", str(event.id), event.name, None, None))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        wm = _parse_instant((p.eventTime or {}).get("watermark"))
        if wm is None:
            return
        with self._lock:
            self.rows.append(("progress", str(p.id), p.name, p.batchId, wm))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._lock:
            self.rows.append(("terminated", str(event.id), None, None, None))

    def events(self, spark: SparkSession, zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
        """All recorded events, with the watermark also as wall-clock text in ``zone``."""
        with self._lock:
            rows = list(self.rows)
        df = spark.createDataFrame(rows, EVENT_SCHEMA)
        return df.withColumn("watermark_local", format_in_zone("watermark", zone))


LOG_SCHEMA = "id string, run_id string, name string, event string, batch_id bigint, at timestamp, watermark timestamp, input_rows bigint, error string"


class EventLog(StreamingQueryListener):
    """Appends the start, every batch and the end of all queries of a session to the table ``path``.

    An event is one small file, named by its run and batch, so an event that is
    reported twice is stored once.  Any number of sessions may share a table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _add(self, query, name: str | None, event: str, at: str, batch_id: int | None = None, **more) -> None:
        row = {"id": str(query.id), "run_id": str(query.runId), "name": name, "event": event, "batch_id": batch_id, "at": at, **more}
        number = "" if batch_id is None else f"-{batch_id}"
        write_text(self.spark, f"{self.path}/{query.runId}-{event}{number}.json", json.dumps(row))

    def onQueryStarted(self, event) -> None:
        self._add(event, event.name, "started", event.timestamp)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self._add(p, p.name, "progress", p.timestamp, p.batchId, watermark=(p.eventTime or {}).get("watermark"), input_rows=p.numInputRows)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._add(event, None, "terminated", datetime.now(timezone.utc).isoformat(timespec="milliseconds"), error=event.exception)


def logged_events(spark: SparkSession, path: str, zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """The events of an ``EventLog`` table, numbered by ``seq`` within each query over all of its runs.

    A query's end carries its name too.  ``watermark_local`` is the watermark
    as wall-clock text in ``zone``.
    """
    events = spark.read.schema(LOG_SCHEMA).json(path)
    phase = F.when(F.col("event") == "started", 0).when(F.col("event") == "progress", 1).otherwise(2)
    run = Window.partitionBy("run_id")
    runs = events.withColumn("name", F.max("name").over(run)).withColumn("began", F.min("at").over(run))
    seq = F.row_number().over(Window.partitionBy("id").orderBy("began", "run_id", phase, "batch_id")) - 1
    return runs.withColumn("seq", seq.cast("bigint")).withColumn("watermark_local", format_in_zone("watermark", zone)).drop("began")


def watermark_history(spark: SparkSession, query: StreamingQuery, zone: str = DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Watermark of each recent batch of ``query`` (from its progress reports)."""
    rows = []
    for p in query.recentProgress:
        wm = _parse_instant((p.eventTime or {}).get("watermark"))
        if wm is not None:
            rows.append(("progress", str(p.id), p.name, p.batchId, wm))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    return df.select("id", "name", "batch_id", "watermark", format_in_zone("watermark", zone).alias("watermark_local")).orderBy(
        F.col("batch_id")
    )
