"""Jobs over the free-text line stream: tokenizing, word counts, arrival-time windows.

None of these results depends on how lines are split into micro-batches.  The
tokenizing jobs are plain batch queries; the jobs whose output is a stream's
output (running counts, arrival-time windows, publishing) run the streaming job
over the recording to its end (``rivulet.streaming.recorded``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.times import DISPLAY_FORMAT
from rivulet.operators.parsing import sentence_words
from rivulet.operators.tokenize import tokenize
from rivulet.session import use_utc
from rivulet.sources.tables import read_table
from rivulet.streaming import recorded

MINUTE = "1 minute"


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "text_lines")


def sql_split_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per piece between single spaces, empty pieces kept; joining them gives the line back."""
    return tokenize(text_lines(spark, base_dir), "value", "sql", keep=("line_id",))


def space_split_tokens_with_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words split at single spaces (trailing empty pieces dropped), stamped with arrival time."""
    words = tokenize(text_lines(spark, base_dir), "value", "space", keep=("line_id", "arrival_ts"), token="word")
    return words.select("line_id", "pos", "word", F.col("arrival_ts").alias("timestamp"))


def _arrival_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokenize(text_lines(spark, base_dir), "value", "space", keep=("arrival_ts",), token="word", pos=None)


def sentence_time_lines_to_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``'w1 w2 w3,time'`` lines to one timed row per word.

    Each line is first written in that layout from its text and its arrival
    time (seconds), as a producer of timed sentences would send it.
    """
    built = text_lines(spark, base_dir).select(
        "line_id", F.concat("value", F.lit(","), F.date_format("arrival_ts", DISPLAY_FORMAT)).alias("value")
    )
    return sentence_words(built, keep=("line_id",))


def kafka_line_publish(spark: SparkSession, base_dir: str, topic: str = "lines", servers: str | None = None) -> DataFrame:
    """Payloads of the keyless records published to ``topic`` for every received line."""
    return recorded.publish_lines(spark, base_dir, topic, servers)
