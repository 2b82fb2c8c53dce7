"""Hand-derived streaming scenarios, run as real micro-batch streams.

Every input line below is made up for the test.
"""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.operators.aggregates import grouped_sum, increment, union_all
from rivulet.operators.parsing import parse_word_lines
from rivulet.operators.windows import window_counts, window_stats
from rivulet.sources.tables import LINE_SCHEMA
from rivulet.streaming import jobs
from rivulet.streaming.sinks import KeyedUpsert, Snapshots, read_latest, start
from streams import SteppedSource, scratch

VALUE = StructType([StructField("value", StringType(), False)])


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def memory_rows(spark, name):
    return spark.sql(f"SELECT * FROM {name}").collect()


def test_watermarked_windows_emit_each_finished_minute_once(spark):
    src = SteppedSource(spark, VALUE)
    stats = jobs.build_finished_minute_pv_uv(src.stream())
    q = start(stats, "append", "memory", name="fixture_b", checkpoint=scratch())
    src.queries.append(q)
    # Made-up events: two in one minute, one that opens the next but one, one out of order, one far ahead.
    lines = [
        "2024-12-02 20:15:10,ember", "2024-12-02 20:15:50,ember", "2024-12-02 20:17:05,slate",
        "2024-12-02 20:16:40,ember", "2024-12-02 20:21:00,moss",
    ]
    emitted_after = []
    for line in lines:
        src.step([(line,)])
        emitted_after.append(sorted(r.window_start.strftime("%H:%M") for r in memory_rows(spark, "fixture_b")))
    assert emitted_after == [[], [], ["20:15"], ["20:15"], ["20:15", "20:16", "20:17"]]
    assert sorted((r.pv, r.uv) for r in memory_rows(spark, "fixture_b")) == [(1, 1), (1, 1), (2, 1)]
    # A line for a window that has closed is dropped and counted as such.
    src.step([("2024-12-02 20:15:30,late",)])
    assert len(memory_rows(spark, "fixture_b")) == 3
    dropped = q.lastProgress["stateOperators"][0]["numRowsDroppedByWatermark"]
    progress = [p for p in q.recentProgress if p["numInputRows"] == 1][-1]
    assert progress["stateOperators"][0]["numRowsDroppedByWatermark"] == 1 or dropped == 1
    q.stop()


def test_event_windows_without_watermark_complete_and_sorted(spark):
    src = SteppedSource(spark, VALUE)
    rows = parse_word_lines(src.stream())
    stats = window_stats(rows, "event_time", "word", "2 minutes").orderBy("window_start")
    q = start(stats, "complete", "memory", name="fixture_a", checkpoint=scratch())
    src.queries.append(q)
    src.step([("2024-12-02 07:20:10,fern",), ("2024-12-02 07:21:59,fern",), ("2024-12-02 07:22:00,reed",),
              ("2024-12-02 07:27:15,fern",), ("2024-12-02 07:27:40,reed",)])
    got = [(r.window_start.strftime("%H:%M"), r.pv, r.uv) for r in memory_rows(spark, "fixture_a")]
    assert got == [("07:20", 2, 1), ("07:22", 1, 1), ("07:26", 2, 2)]
    q.stop()


def test_sliding_windows_put_each_row_in_two(spark):
    df = spark.createDataFrame(
        [("2024-12-02 07:03:00,fern",), ("2024-12-02 07:08:00,reed",), ("2024-12-02 07:09:30,fern",)], VALUE)
    counts = window_counts(parse_word_lines(df), "event_time", ["word"], "10 minutes", "5 minutes")
    got = sorted((r.window_start.strftime("%H:%M"), r.word, r["count"]) for r in counts.collect())
    assert got == [("06:55", "fern", 1), ("07:00", "fern", 2), ("07:00", "reed", 1),
                   ("07:05", "fern", 1), ("07:05", "reed", 1)]


def test_sort_with_update_mode_is_rejected(spark):
    src = SteppedSource(spark, VALUE)
    stats = window_stats(parse_word_lines(src.stream()), "event_time", "word", "2 minutes").orderBy("window_start")
    with pytest.raises(AnalysisException):
        start(stats, "update", "memory", name="bad_sort", checkpoint=scratch())


def test_append_aggregation_without_watermark_is_rejected(spark):
    src = SteppedSource(spark, VALUE)
    stats = window_stats(parse_word_lines(src.stream()), "event_time", "word", "1 minute")
    with pytest.raises(AnalysisException):
        start(stats, "append", "memory", name="no_watermark", checkpoint=scratch())


def test_exact_distinct_count_is_rejected_on_a_stream(spark):
    src = SteppedSource(spark, VALUE)
    rows = parse_word_lines(src.stream())
    exact = rows.groupBy(F.window("event_time", "1 minute")).agg(F.count_distinct("word"))
    with pytest.raises(AnalysisException):
        start(exact, "complete", "memory", name="exact_distinct", checkpoint=scratch())


def test_dedup_by_uid_drops_late_rows_in_steps(spark):
    src = SteppedSource(spark, VALUE)
    kept = jobs.build_dedup_visits(src.stream(), ["uid"])
    q = start(kept, "append", "memory", name="fixture_c", checkpoint=scratch())
    src.queries.append(q)
    # Uid 72 comes ten minutes late, uid 70 comes twice.
    for line in ["70,ash,2024-12-02 08:30:00", "71,elm,2024-12-02 08:29:30", "72,oak,2024-12-02 08:20:00",
                 "70,ash,2024-12-02 08:31:00", "73,fir,2024-12-02 08:30:10"]:
        src.step([(line,)])
    assert sorted(r.uid for r in memory_rows(spark, "fixture_c")) == ["70", "71", "73"]
    q.stop()


def test_dedup_in_one_batch_keeps_every_uid(spark):
    src = SteppedSource(spark, VALUE)
    kept = jobs.build_dedup_visits(src.stream(), ["uid"])
    q = start(kept, "append", "memory", name="fixture_c1", checkpoint=scratch())
    src.queries.append(q)
    src.step([("80,ash,2024-12-02 06:00:00",), ("81,elm,2024-12-02 05:00:00",), ("80,oak,2024-12-02 06:00:05",)])
    assert sorted(r.uid for r in memory_rows(spark, "fixture_c1")) == ["80", "81"]
    q.stop()


def test_dedup_within_watermark_frees_state(spark):
    src = SteppedSource(spark, VALUE)
    kept = jobs.build_dedup_visits(src.stream(), ["uid"], bounded=True)
    q = start(kept, "append", "memory", name="bounded_dedup", checkpoint=scratch())
    src.queries.append(q)
    src.step([("1,a,2024-11-13 10:00:00",), ("2,b,2024-11-13 10:00:10",)])
    src.step([("1,a,2024-11-13 10:00:30",)])  # duplicate within the delay: dropped
    src.step([("9,z,2024-11-13 10:10:00",)])  # moves the watermark far ahead
    src.step([("9,z,2024-11-13 10:10:05",)])
    state_rows = q.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert sorted(r.uid for r in memory_rows(spark, "bounded_dedup")) == ["1", "2", "9"]
    assert state_rows == 1
    q.stop()


PEOPLE = [("mira", "female"), ("odo", "male")]


def test_stream_static_left_join(spark):
    src = SteppedSource(spark, VALUE)
    people = spark.createDataFrame(PEOPLE, "name string, sex string")
    lines = src.stream().withColumn("line_id", F.lit(0).cast("bigint"))
    enriched = jobs.build_age_enrichment(lines, people)
    q = start(enriched.select("name", "age", "sex"), "append", "memory", name="fixture_d", checkpoint=scratch())
    src.queries.append(q)
    src.step([("odo,41",), ("mira,7",), ("quill,63",)])
    got = sorted((r.name, r.age, r.sex) for r in memory_rows(spark, "fixture_d"))
    assert got == [("mira", 7, "female"), ("odo", 41, "male"), ("quill", 63, None)]
    q.stop()


# Made-up people: odo's ages meet both ends of the ten minutes, quill's comes too late, 7 is still open at the end.
LEFT = [
    (5, "mira,female,2024-12-02 15:06:00"), (1, "mira,female,2024-12-02 15:00:00"), (2, "odo,male,2024-12-02 15:01:00"),
    (3, "odo,male,2024-12-02 15:04:30"), (4, "quill,female,2024-12-02 15:02:00"), (6, "odo,male,2024-12-02 15:05:30"),
    (7, "mira,female,2024-12-02 15:20:00"),
]
RIGHT = [
    (102, "odo,41,2024-12-02 15:11:00"), (101, "mira,7,2024-12-02 15:06:00"), (103, "odo,41,2024-12-02 15:11:01"),
    (104, "mira,8,2024-12-02 14:59:59"), (105, "odo,42,2024-12-02 15:14:30"), (106, "quill,5,2024-12-02 15:21:00"),
]
ARRIVAL = datetime(2024, 12, 2, 16, 0, 0)


def _line_rows(rows):
    return [(i, ARRIVAL, v) for i, v in rows]


def _run_join(spark, name, how, steps):
    left, right = SteppedSource(spark, LINE_SCHEMA), SteppedSource(spark, LINE_SCHEMA)
    if how == "inner_unbounded":
        joined = jobs.build_interval_join(left.stream(), right.stream(), delay=None)
    else:
        joined = jobs.build_interval_join(left.stream(), right.stream(), how=how)
    q = start(joined, "append", "memory", name=name, checkpoint=scratch())
    for lrows, rrows in steps:
        if lrows:
            left.step(_line_rows(lrows))
        if rrows:
            right.step(_line_rows(rrows))
        q.processAllAvailable()
    out = memory_rows(spark, name)
    q.stop()
    return out


def test_interval_join_single_batch(spark):
    out = _run_join(spark, "fixture_e1", "inner", [(LEFT, RIGHT)])
    assert sorted((r.left_line_id, r.right_line_id) for r in out) == [
        (1, 101), (2, 102), (3, 102), (3, 103), (3, 105), (5, 101), (6, 102), (6, 103), (6, 105)]
    assert list(out[0].asDict()) == ["left_line_id", "right_line_id", "name", "sex", "ts1", "age", "ts2"]


def test_interval_join_two_steps_drops_late_rows(spark):
    out = _run_join(spark, "fixture_e2", "inner", [(LEFT[:1], RIGHT[:1]), (LEFT[1:], RIGHT[1:])])
    assert sorted((r.left_line_id, r.right_line_id) for r in out) == [
        (5, 101), (6, 102), (6, 103), (6, 105)]


def test_left_outer_interval_join_emits_final_misses(spark):
    out = _run_join(spark, "fixture_e3", "leftOuter", [(LEFT, RIGHT)])
    pairs = sorted((r.left_line_id, r.right_line_id) for r in out if r.right_line_id is not None)
    misses = sorted(r.left_line_id for r in out if r.right_line_id is None)
    assert len(pairs) == 9
    assert misses == [4]


def test_outer_stream_join_without_watermark_is_rejected(spark):
    left, right = SteppedSource(spark, LINE_SCHEMA), SteppedSource(spark, LINE_SCHEMA)
    joined = jobs.build_interval_join(left.stream(), right.stream(), delay=None, how="leftOuter")
    with pytest.raises(AnalysisException):
        start(joined, "append", "memory", name="bad_outer", checkpoint=scratch())


def test_stream_join_in_update_mode_is_rejected(spark):
    left, right = SteppedSource(spark, LINE_SCHEMA), SteppedSource(spark, LINE_SCHEMA)
    joined = jobs.build_interval_join(left.stream(), right.stream())
    with pytest.raises(AnalysisException):
        start(joined, "update", "memory", name="bad_update", checkpoint=scratch())


def test_union_and_grouped_sum(spark):
    pairs = [(7, 10), (7, 10), (8, 20), (9, 20), (9, 20), (9, 30)]
    parts = [spark.createDataFrame([(i, r, 4)], "id int, region int, val int") for i, r in pairs]
    out = grouped_sum(union_all(*parts), ["region", "id"], "val", "sum_val")
    assert sorted(tuple(r) for r in out.collect()) == [
        (10, 7, 8), (20, 8, 4), (20, 9, 8), (30, 9, 4)]


def test_grouped_sum_of_only_nulls_is_null(spark):
    df = spark.createDataFrame([(1, 10, None), (1, 10, None), (2, 10, 5)], "id int, region int, val int")
    got = {(r.region, r.id): r.sum_val for r in grouped_sum(df, ["region", "id"], "val", "sum_val").collect()}
    assert got == {(10, 1): None, (10, 2): 5}


def test_increment(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "val int")
    assert sorted(increment(df, "val").collect(), key=lambda r: (r.value is None, r.value)) == [
        (2,), (3,), (4,), (5,), (None,)]


def test_word_count_complete_and_update_across_batches(spark):
    src = SteppedSource(spark, VALUE)
    counts = jobs.build_word_count(src.stream())
    complete_dir, update_dir = scratch(), scratch()
    qc = start(counts, "complete", checkpoint=scratch(), foreach_batch=Snapshots(complete_dir))
    qu = start(counts, "update", checkpoint=scratch(), foreach_batch=KeyedUpsert(update_dir, ["word"]))
    src.queries += [qc, qu]
    src.step([("apple kiwi apple",)])
    assert sorted(tuple(r) for r in read_latest(spark, complete_dir).collect()) == [("apple", 2), ("kiwi", 1)]
    src.step([("kiwi pear",)])
    assert sorted(tuple(r) for r in read_latest(spark, complete_dir).collect()) == [
        ("apple", 2), ("kiwi", 2), ("pear", 1)]
    assert sorted(tuple(r) for r in read_latest(spark, update_dir).collect()) == [
        ("apple", 2), ("kiwi", 2), ("pear", 1)]
    qc.stop()
    qu.stop()


def test_keyed_upsert_replay_changes_nothing(spark):
    table = scratch()
    writer = KeyedUpsert(table, ["word"])
    writer(spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint"), 0)
    batch1 = spark.createDataFrame([("b", 5), ("c", 1)], "word string, count bigint")
    writer(batch1, 1)
    writer(batch1, 1)  # the same batch again, as after a restart
    assert sorted(tuple(r) for r in read_latest(spark, table).collect()) == [("a", 1), ("b", 5), ("c", 1)]


def test_finished_minutes_job_restarts_without_writing_twice(spark):
    src = SteppedSource(spark, LINE_SCHEMA)
    out, bad, ckpt = scratch(), scratch(), scratch()

    def rows(*pairs):
        return [(i, ARRIVAL, v) for i, v in pairs]

    first = jobs.start_finished_minute_pv_uv(src.stream(), out, bad, ckpt)
    src.queries.extend(first)
    src.step(rows((1, "2024-11-13 10:00:10,a"), (2, "not a line")))
    src.step(rows((3, "2024-11-13 10:02:10,b")))
    for q in first:
        q.stop()
    src.queries.clear()
    src.stage(rows((4, "2024-11-13 10:04:10,c"), (5, "2024-11-13 99:00:00,x")))
    second = jobs.start_finished_minute_pv_uv(src.stream(), out, bad, ckpt)
    src.queries.extend(second)
    for q in second:
        q.processAllAvailable()
    src.step(rows((6, "2024-11-13 10:06:10,d")))
    windows = [r.window_start.strftime("%H:%M") for r in spark.read.parquet(out).collect()]
    reasons = sorted((r.line_id, r.reason) for r in spark.read.parquet(bad).collect())
    for q in second:
        q.stop()
    assert sorted(windows) == ["10:00", "10:02", "10:04"]
    assert reasons == [(2, "field_count"), (5, "bad_time")]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")


def test_unbounded_stream_join_keeps_late_rows(spark):
    out = _run_join(spark, "fixture_e4", "inner_unbounded", [(LEFT[:1], RIGHT[:1]), (LEFT[1:], RIGHT[1:])])
    assert len(out) == 9


def test_update_mode_emits_changed_windows_and_drops_late_rows(spark):
    from rivulet.operators.batches import with_event_time

    src = SteppedSource(spark, VALUE)
    rows = with_event_time(parse_word_lines(src.stream()).select("event_time", "word"), "event_time", "1 minute")
    q = start(window_stats(rows, "event_time", "word", "1 minute"), "update", "memory", name="fixture_w7", checkpoint=scratch())
    src.queries.append(q)
    src.step([("2024-11-13 10:00:10,a",), ("2024-11-13 10:00:20,b",)])
    src.step([("2024-11-13 10:00:30,a",), ("2024-11-13 10:05:00,c",)])
    src.step([("2024-11-13 10:00:40,late",)])
    got = [(r.window_start.strftime("%H:%M"), r.pv, r.uv) for r in memory_rows(spark, "fixture_w7")]
    q.stop()
    assert sorted(got) == [("10:00", 2, 2), ("10:00", 3, 2), ("10:05", 1, 1)]


def test_dedup_all_columns_in_steps(spark):
    src = SteppedSource(spark, VALUE)
    kept = jobs.build_dedup_visits(src.stream(), None)
    q = start(kept, "append", "memory", name="fixture_d2", checkpoint=scratch())
    src.queries.append(q)
    src.step([("1,a,2024-11-13 10:00:00",), ("1,a,2024-11-13 10:00:00",), ("1,b,2024-11-13 10:00:00",)])
    src.step([("1,a,2024-11-13 10:00:00",), ("2,a,2024-11-13 10:05:00",)])
    src.step([("3,a,2024-11-13 10:00:00",)])  # late: at or before the watermark 10:04:00
    got = sorted((r.uid, r.word) for r in memory_rows(spark, "fixture_d2"))
    q.stop()
    assert got == [("1", "a"), ("1", "b"), ("2", "a")]


def test_console_sink_with_trigger(spark):
    src = SteppedSource(spark, VALUE)
    src.stage([("apple kiwi",)])
    q = start(jobs.build_word_count(src.stream()), "complete", "console", checkpoint=scratch(), name="console_demo",
              available_now=True, truncate=False)
    q.awaitTermination()
    assert q.exception() is None


def test_parse_lines_error_handling(spark):
    from pyspark.errors import PySparkException

    from rivulet.operators.parsing import parse_lines
    from rivulet.sources.tables import static_table

    df = static_table(spark, [("mira,37",), ("mira, 37",), ("oskar,64,extra",)], "value string")
    assert [r.age for r in parse_lines(df, "age_pair").collect()] == [37, 64]
    assert [r.age for r in parse_lines(df, "age_pair", on_error="null").collect()] == [37, None, 64]
    with pytest.raises(PySparkException):
        parse_lines(df, "age_pair", on_error="fail").collect()


def test_started_interval_join_resumes_from_its_checkpoint(spark):
    left, right = SteppedSource(spark, LINE_SCHEMA), SteppedSource(spark, LINE_SCHEMA)
    out, ckpt = scratch(), scratch()
    left.stage(_line_rows(LEFT[:1]))
    right.stage(_line_rows(RIGHT[:1]))
    q = jobs.start_interval_join(left.stream(), right.stream(), out, ckpt)
    q.processAllAvailable()
    q.stop()
    left.stage(_line_rows(LEFT[1:]))
    right.stage(_line_rows(RIGHT[1:]))
    q = jobs.start_interval_join(left.stream(), right.stream(), out, ckpt)
    q.processAllAvailable()
    q.stop()
    got = sorted((r.left_line_id, r.right_line_id) for r in spark.read.parquet(out).collect())
    assert got == [(5, 101), (6, 102), (6, 103), (6, 105)]


def test_started_dedup_writes_each_uid_once_across_restarts(spark):
    src = SteppedSource(spark, VALUE)
    out, ckpt = scratch(), scratch()
    src.stage([("1,a,2024-11-13 10:00:00",), ("2,b,2024-11-13 10:00:05",)])
    q = jobs.start_dedup_visits(src.stream(), out, ckpt)
    q.processAllAvailable()
    q.stop()
    src.stage([("1,a,2024-11-13 10:00:30",), ("3,c,2024-11-13 10:01:00",)])
    q = jobs.start_dedup_visits(src.stream(), out, ckpt)
    q.processAllAvailable()
    q.stop()
    assert sorted(r.uid for r in spark.read.parquet(out).collect()) == ["1", "2", "3"]
