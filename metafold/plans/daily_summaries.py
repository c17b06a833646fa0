"""Daily summaries of distinct values that combine to any span of days.

A summary is a HyperLogLog sketch: exact while it holds few values, at most
about 16 KB for many, and within 1 % of the true number in two of three cases.
Sketches of several days combine without counting a value twice, so no session
is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metafold.functions.values import epoch_to_timestamp
from metafold.operators.select import non_null
from metafold.operators.sightings import session_times

SKETCH_BITS = 14


def write_daily_summaries(meta: DataFrame, path: str, group_key: str = "alias.host", counted_key: str = "ip.src") -> None:
    """Adds ``(day, name, sketch)`` for every value of ``group_key`` and UTC day in ``meta`` to the table at ``path``.

    A sketch summarises the values of ``counted_key`` in the sessions of that
    day, by the earliest valid time of each.  Pass the sessions of a new day to
    add it; earlier ones are not read.
    """
    rows = non_null(meta)
    # One sketch a session, then one for each name: pairs of names and counted values are never listed.
    counted = rows.where(F.col("key") == counted_key).groupBy("session_id").agg(F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"))
    names = rows.where(F.col("key") == group_key).select("session_id", F.col("value").alias("name")).distinct()
    days = session_times(meta).select("session_id", F.to_date(epoch_to_timestamp(F.col("first").cast("string"))).alias("day"))
    daily = names.join(counted, "session_id").join(days, "session_id").groupBy("day", "name").agg(F.hll_union_agg("sketch").alias("sketch"))
    daily.write.mode("append").parquet(path)


def distinct_per_span(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """``(name, last_day, estimate)``: distinct values on each day that a name has a summary for and the ``days - 1`` days before."""
    span = Window.partitionBy("name").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    found = spark.read.parquet(path).withColumn("whole", F.hll_union_agg("sketch").over(span))
    return found.select("name", F.col("day").alias("last_day"), F.hll_sketch_estimate("whole").cast("double").alias("estimate"))
