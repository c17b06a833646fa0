"""Assembling sessions from long meta records.

A session can be folded three ways when a key repeats: the ``last`` value wins,
the ``first`` value wins, or ``all`` values are kept as a list in record order.
Order is always the explicit ``(request_id, seq)``; bare ``first``/``last``/
``collect_list`` would depend on shuffle order.

Wide folds compute every selected key and the session condition in a single
``groupBy("session_id")`` over the records of the keys they read, so a fold
costs one shuffle.  A limited query first finds the matching sessions with a
cheap hash aggregation and folds only their records.  Open key sets use maps: the records are first reduced per
``(session_id, key)`` (partial aggregation shrinks a huge session to one row per
key and partition) and only then gathered into one map per session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.functions.predicates import Condition, require_condition, session_flags
from metafold.functions.values import column_name, epoch_to_timestamp, typed_value
from metafold.operators.select import hydrate, matching_sessions, non_null
from metafold.schema import record_order

REPEATED = ("last", "first", "all")


def _ordered_values(values: Column) -> Column:
    """Values of a ``collect_list`` of ``struct(request_id, seq, value)`` in record order."""
    return F.transform(F.array_sort(values), lambda x: x["value"])


def key_fold(key: str, repeated: str = "last") -> Column:
    """Aggregate that folds the values of one key within a group of records."""
    is_key = F.col("key") == F.lit(key)
    if repeated == "last":
        return F.max_by(F.col("value"), F.when(is_key, record_order()))
    if repeated == "first":
        return F.min_by(F.col("value"), F.when(is_key, record_order()))
    if repeated == "all":
        entry = F.when(is_key, F.struct("request_id", "seq", "value"))
        return F.coalesce(_ordered_values(F.collect_list(entry)), F.array().cast("array<string>"))
    raise ValueError(f"repeated must be one of {REPEATED}, not {repeated!r}")


def wide_names(keys: list[str], rename: bool = True, reserved: tuple[str, ...] = ("session_id",)) -> list[str]:
    """Output column names for ``keys``; raises when two keys would share a name."""
    names = [column_name(k) if rename else k for k in keys]
    seen: dict[str, str] = {}
    for k, n in zip(keys, names):
        low = n.lower()
        if low in seen or low in reserved:
            other = seen.get(low, low)
            raise ValueError(f"keys {other!r} and {k!r} both become column {n!r}")
        seen[low] = k
    return names


def wide_columns(keys: list[str], rename: bool, repeated: str, types: dict[str, str] | None) -> list[Column]:
    """The folded columns ``_k0``, ``_k1``, ... under their output names and types; a list gets typed elements."""
    types = types or {}
    if unknown := sorted(types.keys() - set(keys)):
        raise ValueError(f"types are given for keys that are not selected: {unknown}")

    def typed(c: Column, key: str) -> Column:
        if key not in types:
            return c
        return F.transform(c, lambda x: typed_value(x, types[key])) if repeated == "all" else typed_value(c, types[key])

    return [typed(F.col(f"_k{i}"), k).alias(n) for i, (k, n) in enumerate(zip(keys, wide_names(keys, rename), strict=True))]


def fold_sessions(
    meta: DataFrame,
    keys: list[str],
    repeated: str = "last",
    where: Condition | None = None,
    rename: bool = True,
    all_sessions: bool = False,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """One wide row per session: ``session_id`` then one column per key.

    With ``where`` only matching sessions are kept (any value of a repeated key
    may satisfy a term, whatever the fold keeps).  With ``all_sessions`` every
    session that has any non-NULL record appears, so the scan reads all keys;
    otherwise only the selected and condition keys are read.  Values stay text
    unless ``types`` names a type for their key, such as ``{"service":
    "bigint"}``; values that don't fit it become NULL.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("a non-empty key list is required")
    columns = wide_columns(keys, rename, repeated, types)
    rows = non_null(meta)
    needed = set(keys)
    aggs: list[Column] = [key_fold(k, repeated).alias(f"_k{i}") for i, k in enumerate(keys)]
    combined = None
    if where is not None:
        where = require_condition(where)
        flag_aggs, combined = session_flags(where)
        aggs += flag_aggs
        needed |= where.keys()
    is_needed = F.col("key").isin(sorted(needed))
    if all_sessions:  # the other keys only show that a session exists; their values needn't be sorted
        rows = rows.withColumn("value", F.when(is_needed, F.col("value")))
    else:
        rows = rows.where(is_needed)
    out = rows.groupBy("session_id").agg(*aggs)
    if combined is not None:
        out = out.where(combined)
    return out.select("session_id", *columns)


def pivot_last(meta: DataFrame, keys: list[str], **kw) -> DataFrame:
    """Wide sessions where the last value of a repeated key wins."""
    return fold_sessions(meta, keys, "last", **kw)


def pivot_first(meta: DataFrame, keys: list[str], **kw) -> DataFrame:
    """Wide sessions where the first value of a repeated key wins."""
    return fold_sessions(meta, keys, "first", **kw)


def pivot_collect(meta: DataFrame, keys: list[str], **kw) -> DataFrame:
    """Wide sessions holding every value of each key as a list in record order."""
    return fold_sessions(meta, keys, "all", **kw)


def with_timestamp(sessions: DataFrame, time_col: str = "time", out: str = "ts") -> DataFrame:
    """Adds ``ts`` from epoch-seconds text; NULL when the text is not an integer."""
    return sessions.withColumn(out, epoch_to_timestamp(F.col(time_col)))


def last_values(meta: DataFrame) -> DataFrame:
    """``(session_id, key, value)`` with the last non-NULL value of each session key."""
    return (
        non_null(meta)
        .groupBy("session_id", "key")
        .agg(F.max_by(F.col("value"), record_order()).alias("value"))
    )


def session_maps(meta: DataFrame) -> DataFrame:
    """One ``map<key, value>`` per session, last value winning; key names kept as stored."""
    return (
        last_values(meta)
        .groupBy("session_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("meta"))
    )


def key_lists(meta: DataFrame, group: str = "session_id", per_response: bool = False) -> DataFrame:
    """``(group, key, values)`` with every non-NULL value of the key in record order.

    With ``per_response`` the lists are cut per response instead:
    ``(group, key, request_id, values)``.  A response comes from one body, so
    each row stays bounded even for a session that holds a large share of all
    records; concatenating a session key's rows in ``request_id`` order gives
    the full list.
    """
    keys = [group, "key", "request_id"] if per_response else [group, "key"]
    return (
        non_null(meta)
        .groupBy(*keys)
        .agg(_ordered_values(F.collect_list(F.struct("request_id", "seq", "value"))).alias("values"))
    )


def session_lists(meta: DataFrame) -> DataFrame:
    """One ``map<key, array<value>>`` per session with all values in record order."""
    return (
        key_lists(meta)
        .groupBy("session_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "values"))).alias("meta"))
    )


def collapse_response(meta: DataFrame) -> DataFrame:
    """One map per response, ignoring sessions: the value of each key's last record wins."""
    per_key = (
        non_null(meta)
        .groupBy("request_id", "key")
        .agg(F.max_by(F.col("value"), F.col("seq")).alias("value"))
    )
    return per_key.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("meta")
    )


def meta_pairs(meta: DataFrame) -> DataFrame:
    """Each record as a one-entry map ``{key: value}``, ungrouped; copies appear once."""
    return (
        non_null(meta)
        .dropDuplicates(["request_id", "seq"])
        .select(
            "request_id",
            "seq",
            "session_id",
            F.create_map(F.col("key"), F.col("value")).alias("pair"),
        )
    )


def explode_entries(maps: DataFrame, map_col: str = "meta", group: str = "session_id") -> DataFrame:
    """One ``(group, key, value)`` row per map entry: the inverse of ``session_maps``."""
    return maps.select(group, F.explode(F.col(map_col)).alias("key", "value"))


def session_time(meta: DataFrame, key: str = "time") -> DataFrame:
    """``(session_id, time, ts)`` from the last ``time`` record of each session."""
    rows = non_null(meta).where(F.col("key") == key)
    last = rows.groupBy("session_id").agg(F.max_by(F.col("value"), record_order()).alias("time"))
    return with_timestamp(last)


def query_sessions(
    meta: DataFrame,
    keys: list[str] | None,
    where: Condition | None,
    limit: int | None = 1000,
    repeated: str = "last",
    rename: bool = True,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Filter sessions, fold their selected keys, and keep the first ``limit`` sessions.

    Sessions are ranked by their first record in ``(request_id, seq)`` order, so
    the limit is deterministic.  ``limit`` 0 gives no rows; ``None`` or a
    negative limit keeps every session.  ``types`` works as in
    :func:`fold_sessions`.

    The condition is evaluated first, over the records of its keys only, with
    hash aggregation; a semi-join then keeps the records of matching sessions,
    and only those go through the sort-based fold that also finds each
    session's first record.  The limit runs as a distributed top-N.
    """
    if not keys:
        raise ValueError("a non-empty key list is required")
    where = require_condition(where)
    columns = wide_columns(list(keys), rename, repeated, types)
    ids = matching_sessions(meta, where)
    folds = [key_fold(k, repeated).alias(f"_k{i}") for i, k in enumerate(keys)]
    rows = hydrate(non_null(meta), ids).withColumn("value", F.when(F.col("key").isin(list(keys)), F.col("value")))
    grouped = (
        rows
        .groupBy("session_id")
        .agg(*folds, F.min(record_order()).alias("_first"))
    )
    if limit is not None and limit >= 0:
        grouped = grouped.orderBy("_first").limit(int(limit))
    return grouped.select("session_id", *columns)
