"""Groups of connected nodes in a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.runtime import fresh_dir, write_parquet


def connected_groups(links: DataFrame, a_col: str, b_col: str) -> DataFrame:
    """``(node, first, members)`` for every node with a link: the smallest node of its group, and the group's size.

    In every round each node moves to the neighbour that comes first in a random
    order, if that is before the node itself, and the links are drawn anew
    between the places reached.  That takes a constant share of the places out of
    the graph, so the number of rounds grows with the logarithm of its size,
    whatever its shape, and the rounds get smaller and smaller.  Each is written,
    so a lost executor costs one round at most.  Links with a NULL end are ignored.
    """
    folder = fresh_dir(links.sparkSession, "connected-groups")
    links = write_parquet(links.select(F.col(a_col).alias("a"), F.col(b_col).alias("b")).dropna().distinct(), f"{folder}/links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    moves, left = [], links.where("a <> b")
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(moves))).alias("h"), F.col(c).alias("node"))
        both = left.union(left.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("near")).select(F.col("a").alias("node"), F.least("near", order("a"))["node"].alias("place"))
        step = write_parquet(first, f"{folder}/moves/{len(moves)}")
        moves.append(step)
        ends = left.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a <> to_b")
        left = write_parquet(ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), f"{folder}/left/{len(moves)}")
    roots = None
    for i in range(len(moves) - 1, -1, -1):  # where each node's place ended up
        if roots is None:
            roots = moves[i].toDF("node", "root")
        else:
            later = moves[i].join(roots.toDF("place", "root"), "place", "left")
            roots = write_parquet(later.select("node", F.coalesce("root", "place").alias("root")), f"{folder}/roots/{i}")
    found = nodes.withColumn("root", F.col("node")) if roots is None else nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = found.groupBy("root").agg(F.min("node").alias("first"), F.count("*").alias("members"))
    return found.join(groups, "root").select("node", "first", "members")


def earliest_arrivals(sources: DataFrame, targets: DataFrame, start: str) -> DataFrame:
    """``(node, at, event)`` for every node that ``start`` reaches through events that come strictly one after the other.

    ``sources`` has ``(node, event, at)`` and ``targets`` ``(node, event)``: at
    the time ``at`` an event leads from each of its sources to each of its
    targets.  ``at`` is the earliest arrival at a node and ``event`` what led
    there, ties to the smallest.  ``start`` counts as reached before all events
    and is left out.

    Each round follows only nodes reached for the first time or earlier than
    before, and of their events only those that this adds.  The number of rounds
    is the number of steps of the longest chain that arrives first somewhere.
    Each round is written, so a lost executor costs one round at most.
    """
    spark = sources.sparkSession
    folder = fresh_dir(spark, "earliest-arrivals")
    sources = write_parquet(sources.select("node", "event", "at").dropna().distinct(), f"{folder}/sources")
    targets = write_parquet(targets.select("node", "event").where(F.col("node") != start).dropna().distinct(), f"{folder}/targets")
    first = F.struct("at", "event").alias("first")
    reached = spark.createDataFrame([], targets.schema).select("node", F.struct(F.lit(None).cast(sources.schema["at"].dataType).alias("at"), "event").alias("first"))
    newest = sources.where(F.col("node") == start).select("event", "at")
    step = 0
    while True:
        met = targets.join(newest.distinct(), "event").groupBy("node").agg(F.min(first).alias("first"))
        earlier = met.join(reached.withColumnRenamed("first", "former"), "node", "left").where("former is null or first < former")
        found = write_parquet(earlier, f"{folder}/{step}-found")
        if found.isEmpty():
            return reached.select("node", "first.at", "first.event")
        reached = write_parquet(reached.union(found.select("node", "first")).groupBy("node").agg(F.min("first").alias("first")), f"{folder}/{step}-reached")
        ahead = sources.join(found, "node").where("at > first.at and (former is null or at <= former.at)")
        newest = write_parquet(ahead.select("event", "at").distinct(), f"{folder}/{step}-newest")
        step += 1
