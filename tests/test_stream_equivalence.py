"""The batch backfill of a watermarked job equals the live stream fed minute by minute.

A slice of a recorded line table is replayed through the streaming job, one
arrival minute per micro-batch, and the rows it emits are compared with the
backfill of the same slice.
"""

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from rivulet.plans import visits, words
from rivulet.sources.tables import LINE_SCHEMA, read_table
from rivulet.streaming import jobs
from rivulet.streaming.sinks import start
from streams import SteppedSource, scratch


def _slice(spark, src_dir, out_dir, name, minutes, offset_hours=0):
    lines = read_table(spark, src_dir, name)
    first = lines.agg(F.min("arrival_ts")).first()[0]
    lo = F.lit(first) + F.expr(f"INTERVAL {offset_hours} HOURS")
    part = lines.where((F.col("arrival_ts") >= lo) & (F.col("arrival_ts") < lo + F.expr(f"INTERVAL {minutes} MINUTES")))
    part.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    rows = sorted(read_table(spark, out_dir, name).collect(), key=lambda r: (r.arrival_ts, r.line_id))
    by_minute = defaultdict(list)
    for r in rows:
        by_minute[r.arrival_ts.replace(second=0, microsecond=0)].append(tuple(r))
    return by_minute


def test_finished_minutes_match_the_stream(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="rivulet-slice-")
    batches = _slice(spark, sf_dir, base, "word_lines", 40)
    src = SteppedSource(spark, LINE_SCHEMA)
    q = start(jobs.build_finished_minute_pv_uv(src.stream()), "append", "memory", name="eq_minutes", checkpoint=scratch())
    src.queries.append(q)
    for minute in sorted(batches):
        src.step(batches[minute])
    streamed = {(r.window_start, r.pv, r.uv) for r in spark.sql("SELECT * FROM eq_minutes").collect()}
    q.stop()
    backfill = {(r.window_start, r.pv, r.uv) for r in words.finished_minute_pv_uv(spark, base).collect()}
    assert streamed and streamed == backfill


def test_first_visit_per_uid_matches_the_stream(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="rivulet-slice-")
    batches = _slice(spark, sf_dir, base, "visit_lines", 60)
    src = SteppedSource(spark, LINE_SCHEMA)
    kept = jobs.build_dedup_visits(src.stream(), ["uid"])
    q = start(kept, "append", "memory", name="eq_dedup", checkpoint=scratch())
    src.queries.append(q)
    for minute in sorted(batches):
        src.step(batches[minute])
    streamed = {r.uid for r in spark.sql("SELECT * FROM eq_dedup").collect()}
    q.stop()
    backfill = {r.uid for r in visits.dedup_visits_by_uid(spark, base).collect()}
    assert streamed and streamed == backfill
