"""Test support: feed a folder-backed stream one file per step.

Each ``step`` writes one new Parquet file and lets the running queries
process everything available, so every step is one micro-batch (followed by
the no-data batch Spark runs when the watermark moved).
"""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SteppedSource:
    def __init__(self, spark: SparkSession, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.root = tempfile.mkdtemp(prefix="rivulet-stream-")
        self.n = 0
        self.queries = []

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.root)

    def step(self, rows: list[tuple]) -> None:
        self.stage(rows)
        for q in self.queries:
            q.processAllAvailable()

    def stage(self, rows: list[tuple]) -> None:
        """Add one file without processing it yet (to share a batch with other sources)."""
        staging = tempfile.mkdtemp(prefix="rivulet-stage-")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
        (part,) = glob.glob(f"{staging}/out/part-*.parquet")
        os.rename(part, f"{self.root}/step-{self.n:05d}.parquet")
        self.n += 1


def scratch() -> str:
    return tempfile.mkdtemp(prefix="rivulet-out-")
