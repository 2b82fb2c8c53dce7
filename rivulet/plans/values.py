"""Batch jobs over the regional value table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.aggregates import grouped_sum, increment
from rivulet.sources.tables import read_table


def region_union_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of ``val`` per (region, id) over the bag of all rows, as BIGINT.

    The table is already the union of every value source; repeated rows all
    count.  Region 10 may hold a third of the rows: the sum is aggregated
    partially in every task before the shuffle.
    """
    values = read_table(spark, base_dir, "region_values")
    return grouped_sum(values, ["region", "id"], "val", "sum_val")


def value_increment(spark: SparkSession, base_dir: str) -> DataFrame:
    """``val + 1`` for every row, repeated rows included; NULL stays NULL."""
    return increment(read_table(spark, base_dir, "region_values"), "val", 1, "value")
