"""Session settings every job relies on, and where jobs keep durable scratch data.

All times in this library are UTC.  Jobs pin the session time zone so that
parsing, window bounds and dates never depend on the machine they run on.

Durable scratch data (checkpointed side tables, streaming checkpoints, job
outputs) lives under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"

# Rows allowed on the small side of a broadcast join.  The side tables this
# library broadcasts hold one row per arrival minute or per distinct name; the
# check below keeps a larger-than-expected table on the shuffle path instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (parsing and display helpers assume it)."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "GMT", "Z"):
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is a configuration error, because a machine-local
    folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="rivulet-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a checkpoint under the checkpoint root.

    The checkpoint cuts the lineage, so a lost executor costs a re-read of the
    stored rows, not a re-run of the plan.  Without the persist, writing the
    checkpoint would compute the plan a second time.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a side table and mark it for broadcast only if it is small.

    The table is checkpointed (which also cuts its lineage), so counting it is
    cheap and the join that follows reads the stored rows instead of
    recomputing them.  Above ``max_rows`` the table is returned unmarked and the
    planner falls back to a shuffle join.
    """
    kept = stored(df)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    RocksDB holds state off the JVM heap and spills to local disk, so running
    counts, de-duplication keys and join buffers can outgrow executor memory.
    The provider is fixed by a query's first checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)
