"""Keyed tables rewrite only the buckets a batch changes, and drop what no version needs."""

import os
import tempfile

from rivulet.streaming.sinks import KeyedUpsert, read_latest

COUNTS = "word string, count bigint"


def part_files(table):
    return {os.path.join(d, f) for d, _, files in os.walk(table) for f in files if f.endswith(".parquet")}


def test_a_batch_rewrites_only_its_buckets_and_old_ones_go(spark):
    table = tempfile.mkdtemp(prefix="rivulet-keyed-")
    writer, expected = KeyedUpsert(table, ["word"], buckets=16), {}
    batches = [{f"w{k}": k for k in range(500)} | {None: 3}, {"w7": 70}, {"w7": 71, None: 4}, {}, {"new": 1}, {"w7": 72}]
    for number, changes in enumerate(batches):
        before = part_files(table)
        rows = spark.createDataFrame(list(changes.items()), COUNTS)
        writer(rows, number)
        assert len(part_files(table) - before) <= (16 if number == 0 else len(changes))
        writer(rows, number)
        expected |= changes
        assert {r.word: r["count"] for r in read_latest(spark, table, COUNTS).collect()} == expected
    # Sixteen buckets in use, and at most the one that the last batch replaced.
    assert len(part_files(table)) <= 17


def test_another_writer_goes_on_with_the_table(spark):
    table = tempfile.mkdtemp(prefix="rivulet-keyed-")
    KeyedUpsert(table, ["word"])(spark.createDataFrame([("a", 1), ("b", 2)], COUNTS), 0)
    kept = part_files(table)
    KeyedUpsert(table, ["word"])(spark.createDataFrame([("a", 5)], COUNTS), 1)
    KeyedUpsert(table, ["word"])(spark.createDataFrame([("a", 6)], COUNTS), 2)
    assert sorted(map(tuple, read_latest(spark, table).collect())) == [("a", 6), ("b", 2)]
    assert kept <= part_files(table)


def test_a_table_without_rows(spark):
    table = tempfile.mkdtemp(prefix="rivulet-keyed-")
    KeyedUpsert(table, ["word"])(spark.createDataFrame([], COUNTS), 0)
    assert read_latest(spark, table, COUNTS) is None
