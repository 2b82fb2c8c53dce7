"""Message-log (Kafka) input and output.

``read_kafka`` subscribes to one topic or a comma-separated list.  Its rows
have the columns of ``KAFKA_SCHEMA``; recorded message logs with the same
columns (``stream_table(..., "feed_messages")``) feed the same operators, so a
job runs unchanged on a live topic or on a recording.

``write_kafka`` publishes one string column as keyless records.  Both need the
``spark-sql-kafka`` package on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Topic the word producers write to.
WORD_FEED_TOPIC = "word-feed"


def kafka_options(
    servers: str | list[str],
    topics: str | list[str],
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
) -> dict[str, str]:
    """Reader options for a subscription to ``topics`` on ``servers``."""
    servers = servers if isinstance(servers, str) else ",".join(servers)
    topics = topics if isinstance(topics, str) else ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
    }
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    return opts


def read_kafka(
    spark: SparkSession,
    servers: str | list[str],
    topics: str | list[str],
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
) -> DataFrame:
    """Stream of records from a Kafka subscription."""
    opts = kafka_options(servers, topics, starting_offsets, group_id_prefix)
    return spark.readStream.format("kafka").options(**opts).load()


def record_view(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8 text (NULL stays NULL)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def payload(value: Column | str) -> Column:
    """Record value for publishing: the text as a string column named ``value``."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string").alias("value")


def write_kafka(
    df: DataFrame,
    servers: str | list[str],
    topic: str,
    checkpoint: str,
    value: str = "value",
    available_now: bool = False,
) -> StreamingQuery:
    """Publish ``value`` of every row as a keyless record to ``topic``.

    With ``available_now`` the query ends once all rows present at its start
    are published.
    """
    servers = servers if isinstance(servers, str) else ",".join(servers)
    writer = (
        df.select(payload(value))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
