"""How visitors behave over time: sessions, who comes back on later days, and which word follows which.

All jobs count every valid visit line, however late.  A visitor with very many
visits is first reduced to a row per half hour or day, so no task ever holds
all visits of one visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.plans.visits import visit_rows
from rivulet.session import stored

# A visit this long after the one before it starts a new session.
SESSION_GAP = "30 minutes"


def visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's sessions: first and last visit, number of visits and of distinct words.

    Visits within one half-hour slot can't be a gap apart, so a slot never
    spans two sessions, and gaps are looked for between slots only.
    """
    slot = F.window("ts", SESSION_GAP).start.alias("slot")
    visits = visit_rows(spark, base_dir).select("uid", "word", "ts").distinct()
    words = stored(visits.groupBy("uid", slot, "word").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))

    slots = words.groupBy("uid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("uid").orderBy("slot")
    before = F.lag("last").over(in_order)
    opens = F.when(before.isNull() | (F.col("first") >= before + F.expr(f"INTERVAL {SESSION_GAP}")), F.col("first"))
    slots = slots.withColumn("opens", opens).withColumn("session_start", F.last("opens", ignorenulls=True).over(in_order))

    per_word = words.join(slots.select("uid", "slot", "session_start"), ["uid", "slot"]).groupBy("uid", "session_start", "word")
    per_word = per_word.agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    return per_word.groupBy("uid", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("visits"), F.count("*").alias("words")
    )


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many have a visit on each later day."""
    days = visit_rows(spark, base_dir).select("uid", F.to_date("ts").alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("uid")))
    seen = cohorts.groupBy("cohort_day", "day").agg(F.count("*").alias("visitors"))
    first_day = F.when(F.col("day") == F.col("cohort_day"), F.col("visitors"))
    return seen.withColumn("cohort_size", F.max(first_day).over(Window.partitionBy("cohort_day")))


def next_word_of_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word, the words that follow it in visitors' histories: steps, visitors and share of its steps.

    Steps are first taken within half-hour slots; then each slot's last visit
    steps to the first one of the visitor's next slot.
    """
    visits = stored(visit_rows(spark, base_dir).select("uid", F.window("ts", SESSION_GAP).start.alias("slot"), "ts", "word").distinct())
    within = visits.withColumn("next_word", F.lead("word").over(Window.partitionBy("uid", "slot").orderBy("ts", "word")))
    visit = F.struct("ts", "word")
    slots = visits.groupBy("uid", "slot").agg(F.min(visit).alias("first"), F.max(visit).alias("last"))
    across = slots.select("uid", F.col("last.word").alias("word"), F.lead("first.word").over(Window.partitionBy("uid").orderBy("slot")).alias("next_word"))

    steps = within.select("uid", "word", "next_word").unionByName(across).where("next_word is not null")
    per_visitor = steps.groupBy("word", "next_word", "uid").agg(F.count("*").alias("n"))
    pairs = per_visitor.groupBy("word", "next_word").agg(F.sum("n").alias("steps"), F.count("*").alias("visitors"))
    return pairs.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("word")))
