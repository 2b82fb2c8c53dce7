"""Recorded inputs as batch or streaming DataFrames, always with explicit schemas.

A table ``name`` lives at ``<base_dir>/<name>.parquet``, either one Parquet file
or a folder of them.  ``read_table`` returns a batch DataFrame;
``stream_table`` the same rows as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One received text line: arrival sequence number, arrival time, raw text.
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("arrival_ts", TimestampType(), False),
        StructField("value", StringType(), False),
    ]
)

# One message-log record, in the shape a Kafka source delivers.
KAFKA_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Message-log records with the time at which a consumer polled them.
POLLED_SCHEMA = StructType([*KAFKA_SCHEMA.fields, StructField("poll_ts", TimestampType(), True)])

PEOPLE_SCHEMA = StructType([StructField("name", StringType(), False), StructField("sex", StringType(), True)])

REGION_VALUES_SCHEMA = StructType(
    [
        StructField("id", IntegerType(), False),
        StructField("region", IntegerType(), False),
        StructField("val", IntegerType(), True),
    ]
)

SCHEMAS = {
    "text_lines": LINE_SCHEMA,
    "word_lines": LINE_SCHEMA,
    "visit_lines": LINE_SCHEMA,
    "profile_lines": LINE_SCHEMA,
    "age_lines": LINE_SCHEMA,
    "feed_messages": KAFKA_SCHEMA,
    "polled_messages": POLLED_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "region_values": REGION_VALUES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch DataFrame of a recorded table, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over a recorded table, with its declared schema.

    The path is given as a pattern that only the table matches: a file stream
    accepts a pattern for a file and a folder alike, on any file system.  A
    table that is not there is an error, as for ``read_table``.
    """
    read_table(spark, base_dir, name)
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def static_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small static table from local rows (for dimensions that fit in code)."""
    return spark.createDataFrame(rows, schema)
