"""Visits by uid under a watermark, against a plain walk through the lines; events and feed quality by their rules.

All lines are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest

from rivulet.plans.events import stream_job_events
from rivulet.plans.visits import dedup_visits_within_watermark_fixed
from rivulet.streaming.recorded import feed_quality_by_hour

MINUTE = timedelta(minutes=1)


def remembered(rows):
    """Ids of kept lines, one line after the other; ``rows`` hold line_id, arrival, uid and time."""
    kept, largest = [], None
    batches = sorted({r[1].replace(second=0, microsecond=0) for r in rows})
    for batch in batches:
        own = [r for r in rows if r[1].replace(second=0, microsecond=0) == batch]
        mark = largest - MINUTE if largest else datetime.min
        for line_id, _, uid, ts in sorted(own, key=lambda r: (r[1], r[0])):
            if ts > mark and not any(u == uid and t + MINUTE > mark for _, u, t in kept):
                kept.append((line_id, uid, ts))
        largest = max([r[3] for r in own] + ([largest] if largest else []))
    return {k[0] for k in kept}


def test_a_uid_returns_once_the_watermark_has_passed_it(spark, tmp_path):
    start = datetime(2031, 5, 4, 9)
    rows = [
        (i, start + timedelta(seconds=17 * i), f"u{i * i % 5}", start + timedelta(seconds=17 * i - (i * 37) % 140)) for i in range(200)
    ]
    lines = [(i, arrival, f"{uid},w{i},{ts:%Y-%m-%d %H:%M:%S}") for i, arrival, uid, ts in rows]
    spark.createDataFrame(lines, "line_id long, arrival_ts timestamp, value string").write.parquet(f"{tmp_path}/visit_lines.parquet")
    kept = [r["line_id"] for r in dedup_visits_within_watermark_fixed(spark, str(tmp_path)).collect()]
    assert len(kept) == len(set(kept)) > 5
    assert set(kept) == remembered(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_events_start_progress_and_end_in_order(spark, request, folder):
    events = stream_job_events(spark, request.getfixturevalue(folder)).toPandas().sort_values(["stream", "seq"])
    for _, own in events.groupby("stream"):
        assert list(own["seq"]) == list(range(len(own)))
        assert list(own["event"]) == ["started", *["progress"] * (len(own) - 2), "terminated"]
        assert own["watermark"].dropna().is_monotonic_increasing and own["batch_minute"].dropna().is_monotonic_increasing


def test_feed_quality_counts_every_line(spark, small_dir):
    quality = feed_quality_by_hour(spark, small_dir).toPandas()
    for feed, own in quality.groupby("feed"):
        assert own["lines"].sum() == spark.read.parquet(f"{small_dir}/{feed}_lines.parquet").count()
        assert (own["bad_lines"] <= own["lines"]).all() and own["bad_lines"].sum() > 0
    assert set(quality["feed"]) == {"word", "visit", "profile", "age"}
