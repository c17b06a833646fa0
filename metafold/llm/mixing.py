"""Mixing sources to target weights by temperature.

A source with the share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``: 1 keeps the natural mix, 0 gives every source the same.  The
exponent is found by bisection: the flattest mix within a repetition limit, or
the one with a wanted entropy.  Each source then fills its part of the token
budget by passes over permuted blocks of its documents; the last pass ends
where the budget does.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metafold.runtime import fresh_dir, write_parquet

class Target(NamedTuple):
    """A source with ``n`` of all ``total`` tokens is passed over ``scale * (n / total) ** (exponent - 1)`` times."""

    exponent: float
    scale: float
    total: int


def bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 for which ``holds`` is true, given that it stays true above."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def solve(sizes: np.ndarray, sources: np.ndarray, budget: int | None, max_repeats: float, target_entropy: float | None) -> Target:
    """The mix of sources that have tokens: ``sources[i]`` of them have ``sizes[i]`` tokens each.

    Without a budget the mix is as long as it takes to use every document of
    every source once.  With ``target_entropy`` (in nats) the exponent gives
    that entropy, or comes as near as it can; else the mix is as flat as
    ``max_repeats`` allows.
    """
    if not len(sizes):
        return Target(1.0, 1.0, 1)
    total = int((sizes * sources).sum())
    shares = sizes / total

    def scale(exponent: float) -> float:
        """So that all weights add up to one, times the length of the mix for the tokens there are."""
        whole = (sources * shares**exponent).sum()
        return budget / total / whole if budget is not None else (shares ** (1 - exponent)).max()

    def entropy(exponent: float) -> float:
        weights = shares**exponent / (sources * shares**exponent).sum()
        return float(-(sources * weights * np.log(weights)).sum())

    if target_entropy is not None:
        exponent = bisect(lambda x: entropy(x) <= target_entropy)
    else:
        exponent = bisect(lambda x: (scale(x) * shares ** (x - 1)).max() <= max_repeats)
    return Target(exponent, float(scale(exponent)), total)


def words_in(text: Column) -> Column:
    """Number of runs without white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    budget: int | None = None,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with ``mix_pass`` and ``mix_position``.

    ``mix_pass`` counts a document's copies from 0.  Sorting by
    ``mix_position`` (0 to 1) gives the training order, in which every source
    is spread evenly.  Tokens are words.  A source is cut short only by a
    ``budget`` (in tokens) below its size, at a document, never within one; see
    :func:`solve` for the limits.  Null sources form one source; sources
    without any words are taken once, whole.  Rows that repeat an id are taken
    together.  Existing columns of the two names are replaced.
    """
    spark = docs.sparkSession
    source, place = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")), F.xxhash64(F.col(id_col).cast("string"))
    slim = docs.select(source.alias("source"), place.alias("place"), words_in(F.col(text_col)).alias("tokens"))
    slim = write_parquet(slim, fresh_dir(spark, "mix-tokens"))
    totals = write_parquet(slim.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), fresh_dir(spark, "mix-sources"))
    # Sources of one size are alike; n different sizes need n * n / 2 tokens, so there can't be many.
    alike = totals.where("tokens > 0").groupBy("tokens").agg(F.count("*").alias("n")).toArrow()
    target = solve(alike.column("tokens").to_numpy().astype(np.float64), alike.column("n").to_numpy(), budget, max_repeats, target_entropy)
    repeats = F.when(F.col("tokens") > 0, target.scale * F.pow(F.col("tokens") / target.total, target.exponent - 1)).otherwise(1.0)
    plan = totals.withColumn("repeats", repeats).withColumn("passes", F.floor(F.col("repeats") + 1e-9).cast("int"))
    rest = F.greatest(F.lit(0), F.rint((F.col("repeats") - F.col("passes")) * F.col("tokens")).cast("bigint"))
    blocks = F.expr("shiftleft(1L, int(ceil(log2(sqrt(docs)))))")  # as many blocks as documents in a block
    plan = write_parquet(plan.select("source", "repeats", "passes", rest.alias("rest"), blocks.alias("blocks")), fresh_dir(spark, "mix-plan"))

    def rank(turn: Column) -> Column:
        """Place of a document's block in a pass: an odd multiplier permutes a power of two."""
        block = F.col("place").bitwiseAND(F.col("blocks") - 1)
        step = F.xxhash64("source", turn.cast("int")).bitwiseAND(F.lit((1 << 20) - 1))
        return (block * (step * 2 + 1) + step).bitwiseAND(F.col("blocks") - 1)

    # Where the last pass of each source ends: whole blocks first, then documents of one block.
    ranked = slim.join(plan, "source").where("rest > 0").withColumn("rank", rank(F.col("passes")))
    sums = ranked.groupBy("source", "rank", "rest").agg(F.sum("tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = sums.withColumn("before", before).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("tokens")))
    last = last.select("source", "rank", (F.col("rest") - F.col("before")).alias("room"))
    filled = F.sum("tokens").over(Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = ranked.select("source", "rank", "place", "tokens").join(last, ["source", "rank"]).withColumn("filled", filled)
    ends = within.groupBy("source").agg(F.min("rank").alias("last_rank"), F.max(F.when(F.col("filled") <= F.col("room"), F.col("place"))).alias("last_place"))
    ends = write_parquet(plan.join(ends, "source", "left"), fresh_dir(spark, "mix-ends"))

    named = docs.drop("mix_pass", "mix_position").select(F.struct("*").alias("doc"), source.alias("source"), place.alias("place"))
    taken = named.join(ends, "source")
    partly = (rank(F.col("passes")) < F.col("last_rank")) | ((rank(F.col("passes")) == F.col("last_rank")) & (F.col("place") <= F.col("last_place")))
    copies = F.col("passes") + F.coalesce(partly, F.lit(False)).cast("int")
    each = taken.withColumn("copies", copies).where("copies > 0").withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    fraction = F.pmod(F.shiftrightunsigned("place", 20), F.lit(1 << 30)) / (1 << 30)
    position = (F.col("mix_pass") + (rank(F.col("mix_pass")) + fraction) / F.col("blocks")) / F.greatest("repeats", F.lit(1e-9))
    return each.select("doc.*", "mix_pass", F.least(position, F.lit(1.0)).alias("mix_position"))
