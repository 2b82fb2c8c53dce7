"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node of ``links`` can reach.

    Returns ``node`` and ``component``.  In each round every node moves to the
    neighbour (or itself) that a fresh random order puts first, then once more
    in the same way, and the links are redrawn between the nodes that are left, so their number halves at
    least on average whatever the graph's shape.  A node with very many
    neighbours is only ever aggregated, never gathered in one place.

    Links of a node to itself make it a component of its own.  Links with a
    null end are ignored.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    links = saved(links, "links")
    nodes = saved(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("at", F.col("node")), "nodes")
    links, turn = links.where("a != b"), 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("to"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("near")).select(F.col("a").alias("from"), F.least("near", order("a"))["to"].alias("to"))
        first = saved(first, "moves")
        then = first.select(F.col("from").alias("to"), F.col("to").alias("then"))
        moves = saved(first.join(then, "to", "left").select("from", F.coalesce("then", "to").alias("to")), "moves")
        end = lambda c: moves.select(F.col("from").alias(c), F.col("to").alias(f"{c}_to"))
        links = links.join(end("a"), "a").join(end("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        nodes = nodes.join(end("at"), "at", "left").select("node", F.coalesce("at_to", "at").alias("at"))
        nodes, turn = saved(nodes, "nodes"), turn + 1
    least = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(least, "at").select("node", "component")
