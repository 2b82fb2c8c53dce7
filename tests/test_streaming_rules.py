"""What Spark accepts on streams and what watermarks do there; all lines are made up for the tests."""

import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from streams import SteppedSource, scratch

from rivulet.operators.batches import with_event_time
from rivulet.plans.common import lines
from rivulet.plans.visits import dedup_visits_within_watermark_fixed, visit_rows
from rivulet.streaming.monitor import EventLog, logged_events
from rivulet.streaming.sinks import start

EVENTS = "at timestamp, other timestamp, word string"
T0 = datetime(2025, 3, 4, 9, 0)


def at(minutes: float, word: str = "w"):
    return T0 + timedelta(minutes=minutes), T0, word


def per_minute(df):
    return df.groupBy(F.window("at", "1 minute")).count()


def run(spark, df, mode, name):
    return start(df, mode, "memory", name=name, checkpoint=scratch())


@pytest.mark.parametrize(
    "mode, build",
    [
        ("append", lambda s: per_minute(s.withWatermark("other", "1 minute"))),
        ("append", lambda s: per_minute(s).select("count", F.col("window.start").alias("at")).withWatermark("at", "1 minute")),
        ("complete", lambda s: s.select("word")),
        ("append", lambda s: per_minute(s.withWatermark("word", "1 minute"))),
    ],
    ids=["watermark on another column", "watermark after the aggregation", "complete mode without aggregation", "watermark on text"],
)
def test_rejected(spark, mode, build):
    with pytest.raises(AnalysisException):
        run(spark, build(SteppedSource(spark, EVENTS).stream()), mode, "rejected").stop()


def test_text_times_are_cast_for_a_watermark(spark):
    src = SteppedSource(spark, "at string")
    timed = with_event_time(src.stream(), "at", "1 minute")
    assert dict(timed.dtypes)["at"] == "timestamp"
    src.queries.append(run(spark, per_minute(timed), "append", "text_times"))
    src.step([("2025-03-04 09:00:10",), ("2025-03-04 09:05:00",)])
    assert [(r.window.start, r["count"]) for r in spark.table("text_times").collect()] == [(T0, 1)]
    src.queries[0].stop()


def test_late_rows_count_in_complete_mode_and_without_state(spark):
    src = SteppedSource(spark, EVENTS)
    marked = src.stream().withWatermark("at", "1 minute")
    src.queries += [run(spark, per_minute(marked), "complete", "all_minutes"), run(spark, marked.select("word"), "append", "all_rows")]
    src.step([at(60)])
    src.step([at(0, "late")])
    assert spark.table("all_minutes").count() == spark.table("all_rows").count() == 2
    for query in src.queries:
        query.stop()


def test_duplicates_can_be_dropped_after_a_watermarked_aggregation(spark):
    src = SteppedSource(spark, EVENTS)
    counts = per_minute(src.stream().withWatermark("at", "1 minute")).dropDuplicates(["window"])
    src.queries.append(run(spark, counts, "append", "deduplicated_counts"))
    src.queries[0].stop()


def test_batches_start_at_an_interval(spark):
    src = SteppedSource(spark, EVENTS)
    query = start(src.stream(), "append", "memory", name="paced", checkpoint=scratch(), every="2 seconds")
    src.stage([at(0)])
    query.processAllAvailable()
    src.stage([at(1)])
    query.processAllAvailable()
    starts = [datetime.fromisoformat(p.timestamp.replace("Z", "+00:00")) for p in query.recentProgress if p.numInputRows]
    query.stop()
    assert spark.table("paced").count() == 2
    assert len(starts) == 2 and (starts[1] - starts[0]).total_seconds() >= 1.5


def test_event_log_goes_on_after_a_restart(spark):
    src, table, checkpoint, out = SteppedSource(spark, EVENTS), scratch(), scratch(), scratch()
    for turn in (0, 1):
        log = EventLog(spark, table)
        spark.streams.addListener(log)
        try:
            src.stage([at(10 * turn)])
            counts = per_minute(src.stream().withWatermark("at", "1 minute"))
            start(counts, "append", "parquet", out, checkpoint, "logged", available_now=True).awaitTermination()
            deadline = time.time() + 30
            while time.time() < deadline and logged_events(spark, table).where("event = 'terminated'").count() <= turn:
                time.sleep(0.3)
        finally:
            spark.streams.removeListener(log)
    events = logged_events(spark, table).where("name = 'logged'").orderBy("seq").collect()
    assert [e.seq for e in events] == list(range(len(events))) and len({e.id for e in events}) == 1
    kinds = [e.event for e in events if e.event != "progress"]
    assert kinds == ["started", "terminated", "started", "terminated"] and sum(e.input_rows or 0 for e in events) == 2
    marks = [e.watermark for e in events if e.watermark and e.watermark.year > 1970]
    assert marks == sorted(marks) and marks[-1] == T0 + timedelta(minutes=9)


def test_bounded_deduplication_matches_a_replay_line_by_line(spark, small_dir):
    rows = sorted(visit_rows(spark, small_dir).collect(), key=lambda r: (r.arrival_ts, r.line_id))
    minutes = sorted({r.batch_minute for r in lines(spark, small_dir, "visit_lines").select("batch_minute").distinct().collect()})
    minute, expected, remembered, latest = timedelta(minutes=1), [], {}, None
    by_minute = {m: [r for r in rows if r.batch_minute == m] for m in minutes}
    for m in minutes:
        mark = latest - minute if latest else datetime.min
        for r in by_minute[m]:
            if r.ts > mark and not (r.uid in remembered and remembered[r.uid] + minute > mark):
                remembered[r.uid] = r.ts
                expected.append(r.line_id)
        latest = max([r.ts for r in by_minute[m]] + ([latest] if latest else []), default=None)
    got = dedup_visits_within_watermark_fixed(spark, small_dir).collect()
    assert sorted(r.line_id for r in got) == sorted(expected)
