"""Line streams: one row per received text line.

``read_lines`` opens a socket or a folder of text files as a stream of
``value`` rows; with ``arrival_time=True`` each row also carries the time it
was received as ``timestamp``.  A socket source is read by the Spark driver
alone and keeps no offsets, so it suits demos only; a folder of files (or a
message log) is the scalable, replayable choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(
    spark: SparkSession,
    source: str = "text",
    path: str | None = None,
    host: str | None = None,
    port: int | None = None,
    arrival_time: bool = False,
    **options: str,
) -> DataFrame:
    """Stream of text lines from ``source`` ``"text"`` (a folder) or ``"socket"``."""
    if source == "socket":
        if host is None or port is None:
            raise ValueError("a socket line source needs a host and a port")
        reader = spark.readStream.format("socket").option("host", host).option("port", port)
        if arrival_time:
            reader = reader.option("includeTimestamp", True)
        return reader.options(**options).load()
    if source != "text":
        raise ValueError(f"unknown line source {source!r}")
    if path is None:
        raise ValueError("a text line source needs a folder path")
    df = spark.readStream.options(**options).text(path)
    if arrival_time:
        # A file's lines arrive together, when the file lands in the folder.
        df = df.select("value", F.col("_metadata.file_modification_time").alias("timestamp"))
    return df
