"""Counting values and keys.

Counts are computed in two partial-aggregating steps instead of one
``count(DISTINCT ...)``: first the distinct ``(key, value, session_id)``
triples, then a count per ``(key, value)``.  Both steps combine on the map
side, so a value or a session holding a large share of the rows never reaches a
single task as raw rows, and no ``Expand`` doubles the input.

Top-k per key uses ``row_number() <= k`` over a window partitioned by key;
Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each input
partition sends at most ``k`` rows per key.  A single key becomes a
``TakeOrderedAndProject``.  Ties are broken by the value in binary order, which
makes every cut deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.functions.predicates import Condition, require_condition
from metafold.functions.values import is_integer_text
from metafold.operators.select import hydrate, matching_sessions, non_null

UNITS = ("sessions", "records")


def count_by_key(meta: DataFrame) -> DataFrame:
    """``(key, count)``: non-NULL records per key name, duplicates included."""
    return non_null(meta).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def value_counts(
    meta: DataFrame,
    keys: list[str] | tuple[str, ...],
    where: Condition | None = None,
    unit: str = "sessions",
) -> DataFrame:
    """``(key, value, count)`` for each value of each key, keys counted independently.

    ``unit="sessions"`` counts distinct sessions having the value (a session
    with two values counts once for each); ``unit="records"`` counts records.
    With ``where`` only sessions matching the condition are counted.
    """
    keys = list(keys) if not isinstance(keys, str) else [keys]
    if not keys:
        raise ValueError("a non-empty field list is required")
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    rows = non_null(meta).where(F.col("key").isin(keys)).select("session_id", "key", "value")
    if where is not None:
        rows = hydrate(rows, matching_sessions(meta, require_condition(where)))
    if unit == "records":
        return rows.groupBy("key", "value").agg(F.count(F.lit(1)).alias("count"))
    pairs = rows.distinct()
    return pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(counts: DataFrame, size: int, count_col: str = "count") -> DataFrame:
    """At most ``size`` rows per key: highest count first, ties to the smaller value."""
    if size is None or int(size) < 1:
        raise ValueError("size must be at least 1")
    order = [F.col(count_col).desc(), F.col("value").asc()]
    w = Window.partitionBy("key").orderBy(*order)
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= int(size))
        .drop("_rank")
    )


def top_values_one_key(counts: DataFrame, size: int, count_col: str = "count") -> DataFrame:
    """Top ``size`` rows of a single-key count table (a distributed top-N)."""
    if size is None or int(size) < 1:
        raise ValueError("size must be at least 1")
    return counts.orderBy(F.col(count_col).desc(), F.col("value").asc()).limit(int(size))


def aggregate_values(
    meta: DataFrame,
    fields: list[str] | tuple[str, ...] | str,
    where: Condition | None,
    size: int = 20,
    unit: str = "sessions",
    overfetch: int = 1,
) -> DataFrame:
    """The aggregate entry point: count values of ``fields`` over matching sessions, top ``size`` per field.

    Rejects a size below 1, an empty field list and an empty condition.
    ``overfetch`` multiplies the cap; 8 reproduces a store that is sent eight
    times the asked size and whose answer is never trimmed.
    """
    fields = [fields] if isinstance(fields, str) else list(fields or [])
    if not fields:
        raise ValueError("a non-empty field list is required")
    if size is None or int(size) < 1:
        raise ValueError("size must be at least 1")
    if overfetch is None or int(overfetch) < 1:
        raise ValueError("overfetch must be at least 1")
    where = require_condition(where)
    counts = value_counts(meta, fields, where, unit)
    cap = int(size) * int(overfetch)
    if len(fields) == 1:
        return top_values_one_key(counts, cap)
    return top_values(counts, cap)


def key_profile(meta: DataFrame) -> DataFrame:
    """Per key: records, distinct sessions, distinct values, and integer-text records."""
    rows = non_null(meta).select("session_id", "key", "value")
    by_value = (
        rows.groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(
            F.sum("n").alias("records"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.sum(F.when(is_integer_text("value"), F.col("n")).otherwise(0)).alias("integer_values"),
        )
    )
    by_session = (
        rows.select("key", "session_id")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return by_value.join(by_session, "key").select(
        "key",
        F.col("records").cast("bigint"),
        F.col("sessions").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        F.col("integer_values").cast("bigint"),
    )


def approx_distinct_values(meta: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(key, distinct_values)``: HyperLogLog++ estimate of distinct values per key.

    There are few keys and many values per key, which is where a fixed-size
    sketch merged on the map side pays off.
    """
    return (
        non_null(meta)
        .groupBy("key")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_values"))
    )


def approx_value_sessions(meta: DataFrame, key: str) -> DataFrame:
    """``(key, value, sessions)``: distinct sessions per value of one key, as a double.

    Per-value session counts are mostly small, and Spark's HyperLogLog++ keeps a
    dense sketch (about 13 KB at 1% error) for every group in every task, so a
    sketch here would cost far more than it saves.  The two-stage distinct
    count of :func:`value_counts` is exact and cheaper, and its result is
    within any stated error.
    """
    return value_counts(meta, [key]).select("key", "value", F.col("count").cast("double").alias("sessions"))


def approx_top_values(meta: DataFrame, key: str, size: int = 100) -> DataFrame:
    """The ``size`` values of ``key`` in the most sessions, ties to the smaller value.

    Exact, for the reason given at :func:`approx_value_sessions`.
    """
    if size is None or int(size) < 1:
        raise ValueError("size must be at least 1")
    top = value_counts(meta, [key]).orderBy(F.col("count").desc(), F.col("value").asc()).limit(int(size))
    return top.select("key", "value", F.col("count").cast("double").alias("count"))
