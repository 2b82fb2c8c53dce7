"""Starting streaming queries and writing their output durably.

``start`` wires a streaming DataFrame to a sink with an output mode, trigger,
query name and checkpoint.  ``foreachBatch`` writers make its output into
tables and logs that survive restarts:

* ``BatchFolders`` writes each micro-batch to its own folder named by batch id;
  a batch replayed after a failure is skipped if its folder is complete, so it
  is stored once;
* ``KeyedUpsert`` merges each batch's changed rows into a table keyed by the
  given columns.  Update mode emits running totals, so a merge replaces rows and
  a replayed batch changes nothing;
* ``Snapshots`` keeps the complete result of the latest batch;
* ``PublishOnce`` adds records to a message log, each once.

Tables written by ``KeyedUpsert`` and ``Snapshots`` are folders of versions
``v=<batch id>``; ``read_latest`` reads the newest committed one.  A replayed
batch whose version is committed is skipped.  A version of ``Snapshots`` is a
full copy; one of ``KeyedUpsert`` holds only the key buckets that its batch
changed and points to earlier versions for the rest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_COMMITTED = "_COMMITTED"

# File of a keyed table's version that tells each bucket's folder, and the folders' partition column.
_FOLDERS = "_FOLDERS"
_BUCKET = "key_bucket"

# Parts of a keyed table; a batch rewrites those that hold a key it changes.
BUCKETS = 64


def start(
    df: DataFrame,
    mode: str,
    sink: str = "console",
    path: str | None = None,
    checkpoint: str | None = None,
    name: str | None = None,
    every: str | None = None,
    available_now: bool = False,
    truncate: bool = True,
    partition_by: list[str] | None = None,
    foreach_batch=None,
) -> StreamingQuery:
    """Start ``df`` in output ``mode`` (append, update or complete)."""
    w = df.writeStream.outputMode(mode)
    if name:
        w = w.queryName(name)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif every:
        w = w.trigger(processingTime=every)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if sink == "console":
        return w.format("console").option("truncate", truncate).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(sink).start(path) if path else w.format(sink).start()


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the committed versions of a versioned table."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMITTED)):
            out.append(int(name[2:]))
    return sorted(out)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def _mark_committed(spark: SparkSession, version_path: str) -> None:
    fs, p, jvm = _fs(spark, version_path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, _COMMITTED), True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, on any file system that Spark knows."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def _bucket_folders(spark: SparkSession, version_path: str) -> dict[str, str] | None:
    """Where each bucket of a keyed table's version lies, below the table; None for other tables."""
    fs, p, jvm = _fs(spark, f"{version_path}/{_FOLDERS}")
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None if there is none (or a keyed one is empty)."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    folders = _bucket_folders(spark, f"{path}/v={versions[-1]}")
    if folders is None:
        return reader.parquet(f"{path}/v={versions[-1]}")
    return reader.parquet(*[f"{path}/{folder}" for folder in sorted(folders.values())]) if folders else None


class BatchFolders:
    """``foreachBatch`` writer storing batch ``n`` in ``<path>/batch=<n>``, idempotently."""

    def __init__(self, path: str, partition_by: list[str] | None = None):
        self.path = path
        self.partition_by = partition_by or []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch={batch_id}"
        if _exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        w = batch.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(target)


class KeyedUpsert:
    """``foreachBatch`` writer merging each batch's rows into a table keyed by ``keys``.

    Keys are dealt to ``buckets`` by their hash.  A batch rewrites only the
    buckets whose keys it changes; its version lists where every bucket lies,
    so all others stay in the folders of earlier versions.  A folder that this
    writer made is deleted once neither the newest version nor the one before
    uses it.  The number of buckets is part of the table and must not change.

    ``deleted`` names a boolean column of the batch, not stored, that marks keys
    to remove from the table.
    """

    def __init__(self, path: str, keys: list[str], buckets: int = BUCKETS, deleted: str | None = None):
        self.path = path
        self.keys = keys
        self.deleted = deleted
        self.buckets = buckets
        self.made: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = committed_versions(spark, self.path)
        if versions and batch_id <= versions[-1]:
            return
        before = _bucket_folders(spark, f"{self.path}/v={versions[-1]}") if versions else {}
        bucket = lambda: F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        attempt = f"v={batch_id}/{uuid.uuid4().hex}"
        # Dealt anew, as Spark can't keep a batch in memory that comes sorted from a streaming aggregation.
        batch = batch.repartition(bucket()).persist()
        try:
            touched = [str(r[0]) for r in batch.select(bucket()).distinct().collect()]
            merged = batch.where(~F.col(self.deleted)).drop(self.deleted) if self.deleted else batch
            if earlier := [f"{self.path}/{before[b]}" for b in touched if b in before]:
                current = spark.read.schema(merged.schema).parquet(*earlier)
                changed = batch.select(*[F.col(k).alias(f"__k_{k}") for k in self.keys])
                # NULL is a key value here (records without a key form one group).
                same = [current[k].eqNullSafe(changed[f"__k_{k}"]) for k in self.keys]
                merged = current.join(changed, reduce(lambda a, b: a & b, same), "left_anti").unionByName(merged)
            if touched:
                merged.withColumn(_BUCKET, bucket()).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/{attempt}")
        finally:
            batch.unpersist()
        written = {b: f"{attempt}/{_BUCKET}={b}" for b in touched}
        if self.deleted:
            written = {b: folder for b, folder in written.items() if _exists(spark, f"{self.path}/{folder}")}
        after = {b: folder for b, folder in before.items() if b not in touched} | written
        write_text(spark, f"{self.path}/v={batch_id}/{_FOLDERS}", json.dumps(after))
        _mark_committed(spark, f"{self.path}/v={batch_id}")
        self.made += written.values()
        used = {*before.values(), *after.values()}
        for folder in [f for f in self.made if f not in used]:
            fs, p, _ = _fs(spark, f"{self.path}/{folder}")
            fs.delete(p, True)
            self.made.remove(folder)


class PublishOnce:
    """``foreachBatch`` writer that adds each record to a log once, although batches may be replayed.

    ``send`` appends a DataFrame to the log and ``published`` reads it back;
    rows are recognised by their ``keys``, which are never NULL.  Small files in
    ``progress`` tell which batches were begun and which are done.  Only a batch
    that was begun and not done, because the job stopped in it, looks up what
    the log already holds.
    """

    def __init__(self, send: Callable[[DataFrame], None], published: Callable[[SparkSession], DataFrame], keys: list[str], progress: str):
        self.send = send
        self.published = published
        self.keys = keys
        self.progress = progress

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        begun, done = f"{self.progress}/{batch_id}.begun", f"{self.progress}/{batch_id}.done"
        if _exists(spark, done):
            return
        if _exists(spark, begun):
            batch = batch.join(self.published(spark).select(*self.keys), self.keys, "left_anti").select(*batch.columns)
        write_text(spark, begun, "")
        self.send(batch)
        write_text(spark, done, "")


class Snapshots:
    """``foreachBatch`` writer keeping the complete result of each batch as a version."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/v={batch_id}"
        if _exists(batch.sparkSession, f"{target}/{_COMMITTED}"):
            return
        batch.write.mode("overwrite").parquet(target)
        _mark_committed(batch.sparkSession, target)
