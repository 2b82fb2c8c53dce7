"""Intermediate tables that several steps of an operator read, and the memory that whole texts take on their way to Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import fresh_dir

# Rows of 8-byte keys that a broadcast may hold; beyond it joins go by shuffle.
BROADCAST_KEYS = 2_000_000

# Bytes of texts that go to Python at a time.  Spark's own limits let 10,000 whole texts through at once, in every task.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lets Spark delete a query's shuffle files when the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of ``BATCH_BYTES`` from now on, unless the session already chose a limit."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; nothing needs its shuffle files after that."""
    spark = df.sparkSession
    limit_batches(spark)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written rows cut the lineage and survive the loss of any executor.
    """
    return _write(df, fresh_dir(df.sparkSession, purpose))


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``saved`` whose tables exist only until the block ends."""
    made = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        made.append(fresh_dir(spark, purpose))
        return _write(df, made[-1])

    try:
        yield keep
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def small_keys(keys: DataFrame, limit: int = BROADCAST_KEYS) -> DataFrame:
    """Mark a saved table of keys for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(keys) if keys.count() <= limit else keys
