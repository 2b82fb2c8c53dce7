"""Jobs over the visit stream (``uid,word,time`` lines): de-duplication and visitor counts.

The de-duplicating jobs replay the stream's arrival-minute micro-batches under
a 1-minute watermark: a row whose time is at or before the watermark of its
batch is late and dropped before de-duplication.  The uid ``7`` or ``42`` may
hold a large share of all rows; every step here aggregates partially before it
shuffles, so such a key never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.batches import BATCH, final_watermark, interval, is_late_row
from rivulet.operators.dedup import first_per_key
from rivulet.operators.parsing import check_visit_lines, valid
from rivulet.operators.windows import window_stats
from rivulet.plans.common import DELAY, lines, single_stream_marks, with_marks


def visit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid visit lines: line_id, arrival_ts, batch_minute, uid, word, ts."""
    return valid(check_visit_lines(lines(spark, base_dir, "visit_lines"))).select(
        "line_id", "arrival_ts", BATCH, "uid", "word", "ts"
    )


def parse_visit_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ``uid,word,time`` lines as typed rows; invalid lines give no row."""
    return visit_rows(spark, base_dir).select("line_id", "uid", "word", "ts")


def approx_visitors_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and estimated distinct visitors per hour of event time, no watermark."""
    return window_stats(visit_rows(spark, base_dir), "ts", "uid", "1 hour")


def _on_time(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = visit_rows(spark, base_dir)
    marks = single_stream_marks(rows, "ts")
    return with_marks(rows, marks).where(~is_late_row("ts")), marks


def dedup_visits_by_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """First on-time visit per uid (its word and time)."""
    on_time, _ = _on_time(spark, base_dir)
    return first_per_key(on_time, ["uid"], [BATCH, "line_id"], ["word", "ts"])


def dedup_visits_uid_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """First on-time visit per (uid, word)."""
    on_time, _ = _on_time(spark, base_dir)
    return first_per_key(on_time, ["uid", "word"], [BATCH, "line_id"], ["ts"])


def dedup_visits_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (uid, word, ts) having an on-time row."""
    on_time, _ = _on_time(spark, base_dir)
    return on_time.select("uid", "word", "ts").distinct()


def _unremembered(visits: Column) -> Column:
    """Of one uid's first visits per batch, in order, those that come when the uid is not remembered."""
    nothing = F.struct(F.lit(None).cast("timestamp").alias("until"), F.filter(visits, lambda v: F.lit(False)).alias("kept"))

    def step(state: Column, visit: Column) -> Column:
        free = state["until"].isNull() | (state["until"] <= visit["watermark"])
        kept = F.struct((visit["ts"] + interval(DELAY)).alias("until"), F.concat(state["kept"], F.array(visit)).alias("kept"))
        return F.when(free, kept).otherwise(state)

    return F.aggregate(visits, nothing, step, lambda state: state["kept"])


def dedup_visits_within_watermark_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits kept by uid when a uid is remembered until the watermark passes its visit's time plus a minute.

    Batches are arrival minutes.  Within a batch only a uid's first visit can
    be kept, so an aggregation first leaves one row per uid and batch; a uid
    then has at most as many rows as the recording has minutes.
    """
    on_time, _ = _on_time(spark, base_dir)
    first = F.min(F.struct("arrival_ts", "line_id", "word", "ts", "watermark")).alias("first")
    firsts = on_time.groupBy("uid", BATCH).agg(first).select("uid", F.struct(BATCH, "first.line_id", "first.word", "first.ts", "first.watermark").alias("visit"))
    visits = firsts.groupBy("uid").agg(F.sort_array(F.collect_list("visit")).alias("visits"))
    kept = visits.select("uid", F.explode(_unremembered(F.col("visits"))).alias("visit"))
    return kept.select("visit.line_id", "uid", "visit.word", "visit.ts")


def dedup_visits_within_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits de-duplicated by uid only while a copy can still arrive: uid, word and time of each kept one."""
    return dedup_visits_within_watermark_fixed(spark, base_dir).select("uid", "word", "ts")


def dedup_then_minute_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop resent visits, then visits and estimated distinct visitors per finished minute."""
    on_time, marks = _on_time(spark, base_dir)
    kept = on_time.select("uid", "word", "ts").distinct()
    stats = window_stats(kept, "ts", "uid", "1 minute")
    return stats.where(F.col("window_end") <= final_watermark(marks))
