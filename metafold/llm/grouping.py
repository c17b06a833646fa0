"""Distributed grouping: bounded candidate groups, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.runtime import fresh_dir, write_parquet


def candidate_groups(rows: DataFrame, key_col: str, id_col: str, block: int) -> DataFrame:
    """Groups in which all rows that share a key meet pairwise, none much larger than two blocks.

    Returns ``members``, an array of ``(part, <the rows' other columns>)`` for
    each group.  A key with more than ``block`` rows is cut into parts by a hash
    of the id, and each pair of parts forms a group of its own: rows of one
    group are to be compared only across its two parts, or within the part if
    it has one.  Groups of a single row are left out.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy(key_col).count().where(F.col("count") > block).select(key_col, F.ceil(F.col("count") / block).cast("int").alias("_parts"))
    large = write_parquet(sizes, fresh_dir(spark, "large-keys"))  # mostly empty, so that Spark can choose how to join it
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(id_col), parts).cast("int")
    cut = rows.join(large, key_col, "left").withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
    member = F.struct(F.col("_part").alias("part"), *[F.col(c) for c in rows.columns if c != key_col])
    grouped = cut.groupBy(key_col, F.least("_part", "_other").alias("_a"), F.greatest("_part", "_other").alias("_b")).agg(F.collect_list(member).alias("members"))
    return grouped.where(F.size("members") > 1).select("members")


def components(links: DataFrame, a_col: str = "a", b_col: str = "b") -> DataFrame:
    """``(id, root)`` for every id that has a link: ``root`` is the smallest id reachable.

    Alternates two steps that hang every node's neighbours under the smallest
    one, first the larger neighbours, then the smaller, until nothing moves:
    the number of rounds grows with the logarithm of the longest path.  Each
    round is a written table, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    edges = links.select(F.greatest(a_col, b_col).alias("id"), F.least(a_col, b_col).alias("root")).where("id > root").distinct()
    before = None
    for step in range(1000):
        # Larger neighbours go under the smallest of all neighbours and the node itself.
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.min("root").alias("low")).select("id", F.least("id", "low").alias("low"))
        hung = both.where("root > id").join(lowest, "id").select(F.col("root").alias("id"), F.col("low").alias("root")).distinct()
        hung = write_parquet(hung, f"{folder}/{step}-larger")
        # Smaller neighbours go under the smallest of them.
        lowest = hung.groupBy("id").agg(F.min("root").alias("low"))
        lower = hung.join(lowest, "id").where("root > low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = write_parquet(lower.unionByName(lowest.select("id", F.col("low").alias("root"))).distinct(), f"{folder}/{step}-smaller")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
    raise RuntimeError("the components did not settle")
