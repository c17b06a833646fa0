"""The published session table: one clean row per session, stored by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.functions.values import epoch_to_timestamp, integer_value
from metafold.operators.select import non_null
from metafold.operators.sessions import wide_names

LAST_EPOCH = 253402300799


def session_table(meta: DataFrame, number_keys: list[str], text_keys: list[str], time_key: str = "time") -> DataFrame:
    """``session_id, start, day`` and, for each key, the list of its values in record order.

    Records delivered more than once (equal ``id1``) count where they come
    first.  ``start`` is the earliest time that is valid epoch seconds; a
    session without one has a NULL ``start`` and ``day``.  Lists of
    ``number_keys`` are bigint and leave out values that are no such number.
    """
    keys = [*number_keys, *text_keys]
    names = wide_names(keys, reserved=("session_id", "start", "day"))
    # Every record decides whether its session has a row, but only these keys' values are carried.
    value = F.when(F.col("key").isin([*keys, time_key]), F.col("value"))
    record = F.struct("request_id", "seq", "session_id", F.when(value.isNotNull(), F.col("key")).alias("key"), value.alias("value"))
    once = non_null(meta).groupBy("id1").agg(F.min(record).alias("r")).select("r.*")

    seconds = F.when(F.col("key") == time_key, integer_value("value"))
    listed = F.when(F.col("key").isin(keys), F.struct("request_id", "seq", "key", "value"))
    folded = once.groupBy("session_id").agg(
        F.min(F.when(seconds.between(0, LAST_EPOCH), seconds)).cast("string").alias("first"),
        F.array_sort(F.collect_list(listed)).alias("records"),
    )
    values_of = lambda key: F.transform(F.filter("records", lambda r: r["key"] == key), lambda r: r["value"])
    numbers_of = lambda key: F.filter(F.transform(values_of(key), integer_value), lambda n: n.isNotNull())
    lists = [*map(numbers_of, number_keys), *map(values_of, text_keys)]
    start = epoch_to_timestamp("first")
    return folded.select("session_id", start.alias("start"), start.cast("date").alias("day"), *[c.alias(n) for c, n in zip(lists, names)])


def publish_by_day(sessions: DataFrame, path: str) -> DataFrame:
    """Writes the table to a new folder with one sub-folder per ``day`` and returns it.

    Each run publishes a folder of its own, so a repeated run never adds to an
    earlier one; an existing folder is refused.  Days are balanced over the
    tasks first: small ones share a file, large ones get several.
    """
    sessions.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    return sessions.sparkSession.read.schema(sessions.schema).parquet(path).select(sessions.columns)
