"""Finding sessions and fetching their records.

``matching_sessions`` is the first phase of every lookup: it reads only the
records of the keys the condition names (the key filter reaches the Parquet
scan), reduces them to one row per session with partial aggregation, and keeps
the sessions whose flags satisfy the condition.  ``hydrate`` is the second
phase, a left-semi join on ``session_id``; adaptive execution picks broadcast or
sort-merge from the measured size of the id side, so nothing is broadcast
without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.functions.predicates import Condition, require_condition, session_flags


def non_null(meta: DataFrame) -> DataFrame:
    """Records that carry a value; a NULL value never counts as a record of its key."""
    return meta.where(F.col("value").isNotNull())


def select_keys(meta: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Records of the named keys only (``select k1, k2``)."""
    keys = list(keys)
    if not keys:
        raise ValueError("a non-empty key list is required")
    return meta.where(F.col("key").isin(keys))


def matching_sessions(meta: DataFrame, cond: Condition) -> DataFrame:
    """Ids of the sessions that satisfy ``cond``: one ``session_id`` column."""
    cond = require_condition(cond)
    aggs, combined = session_flags(cond)
    rows = non_null(meta).where(F.col("key").isin(sorted(cond.keys())))
    return (
        rows.select("session_id", "key", "value")
        .groupBy("session_id")
        .agg(*aggs)
        .where(combined)
        .select("session_id")
    )


def hydrate(meta: DataFrame, ids: DataFrame, parts: int = 16) -> DataFrame:
    """Every record of the given sessions (a left-semi join on ``session_id``).

    A session's records are spread over ``parts`` join keys, and its id is
    repeated for each, so that a session with a large share of all records
    isn't joined, or folded afterwards, in a single task.
    """
    place = [c for c in ("request_id", "seq") if c in meta.columns] or meta.columns
    part = F.pmod(F.xxhash64(*place), F.lit(parts))
    spread = ids.select("session_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("_part"))
    return meta.withColumn("_part", part).join(spread, ["session_id", "_part"], "left_semi").drop("_part")


def session_ids_from_records(meta: DataFrame) -> DataFrame:
    """Distinct session ids named by ``sessionid`` records (digits only)."""
    rows = non_null(meta).where(F.col("key") == "sessionid")
    ids = F.when(F.col("value").rlike(r"^[0-9]+\z"), F.col("value").try_cast("bigint"))
    return rows.select(ids.alias("session_id")).where(F.col("session_id").isNotNull()).distinct()
