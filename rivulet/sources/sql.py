"""SQL over named streams and tables.

``sql`` registers each keyword argument as a session view under its name and
runs the query; the result is a stream if any view is.  ``strict=True``
refuses to replace a view that already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Running count of every space-separated piece of ``lines.value``, in SQL.
WORD_COUNT_SQL = """
SELECT word, count(1) AS cnt
FROM (SELECT explode(split(value, ' ')) AS word FROM lines)
GROUP BY 1
"""


def sql(spark: SparkSession, text: str, strict: bool = False, **views: DataFrame) -> DataFrame:
    """Run ``text`` with every keyword argument available as a view of that name."""
    for name, df in views.items():
        if strict:
            df.createTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return spark.sql(text)


def word_count_sql(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``(word, cnt)`` over the ``value`` column of ``lines``, written in SQL."""
    return sql(spark, WORD_COUNT_SQL, lines=lines)
