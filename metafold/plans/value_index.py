"""Sessions stored by the values they have, so that looking for a rare value reads little."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.operators.select import non_null, select_keys

PARTS = 64


def _part(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(PARTS)).cast("int")


def write_value_index(meta: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Writes ``(value, session_id, keys)`` for the values of ``keys``, in lower case, and returns the table.

    Values are dealt over folders by their hash and sorted within files, so a
    lookup reads the folders of its values only, and few row groups of them.
    """
    seen = select_keys(non_null(meta), keys).select(F.lower("value").alias("value"), "session_id", "key")
    held = seen.groupBy("value", "session_id").agg(F.array_sort(F.collect_set("key")).alias("keys"))
    dealt = held.withColumn("part", _part(F.col("value"))).hint("rebalance", "part").sortWithinPartitions("part", "value")
    dealt.write.mode("errorifexists").partitionBy("part").parquet(path)
    return meta.sparkSession.read.schema(dealt.schema).parquet(path)


def sessions_with_values(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of the index whose value is one of ``wanted.value``, whatever its case."""
    values = wanted.select(F.lower("value").alias("value")).distinct().withColumn("part", _part(F.col("value")))
    return index.join(values, ["part", "value"]).select("value", "session_id", "keys")
