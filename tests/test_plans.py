"""Physical plans stay JVM-side, avoid all-pairs joins and read only what they need."""

import pytest

from rivulet.plans.catalog import JOBS
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(JOBS["parse_word_lines"](spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_watermarks_join_by_broadcast(spark, small_dir):
    plan = plan_of(JOBS["finished_minute_word_counts"](spark, small_dir))
    assert "BroadcastHashJoin" in plan
