"""Who talks to whom, when values were first seen, and text search over all metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.functions.values import epoch_to_timestamp, integer_value
from metafold.operators.select import non_null

_LAST_EPOCH = 253402300799


def session_times(meta: DataFrame) -> DataFrame:
    """``(session_id, first, last)``: epoch seconds of each session's earliest and latest valid ``time`` value."""
    seconds = integer_value("value")
    rows = non_null(meta).where(F.col("key") == "time").select("session_id", seconds.alias("t"))
    return rows.where(F.col("t").between(0, _LAST_EPOCH)).groupBy("session_id").agg(F.min("t").alias("first"), F.max("t").alias("last"))


def traffic_edges(meta: DataFrame, source_key: str = "ip.src", destination_key: str = "ip.dst") -> DataFrame:
    """One row per linked address pair: ``source, destination, sessions, first_seen, last_seen``.

    A session links each of its sources to each of its destinations.
    """
    values = lambda key, name: non_null(meta).where(F.col("key") == key).select("session_id", F.col("value").alias(name)).distinct()
    links = values(source_key, "source").join(values(destination_key, "destination"), "session_id")
    edges = links.join(session_times(meta), "session_id", "left").groupBy("source", "destination")
    found = edges.agg(F.count(F.lit(1)).alias("sessions"), F.min("first").alias("first"), F.max("last").alias("last"))
    return found.select("source", "destination", "sessions", epoch_to_timestamp(F.col("first").cast("string")).alias("first_seen"), epoch_to_timestamp(F.col("last").cast("string")).alias("last_seen"))


def first_sightings(meta: DataFrame, keys: list[str]) -> DataFrame:
    """For each value of ``keys``: its sessions, when they began first and last, and the first of them.

    A session begins at its earliest valid time; without any the last three columns are NULL.
    """
    seen = non_null(meta).where(F.col("key").isin(keys)).select("key", "value", "session_id").distinct()
    timed = seen.join(session_times(meta).select("session_id", F.col("first").alias("t")), "session_id", "left")
    first = F.min(F.when(F.col("t").isNotNull(), F.struct("t", "session_id")))
    found = timed.groupBy("key", "value").agg(F.count(F.lit(1)).alias("sessions"), first.alias("first"), F.max("t").alias("last"))
    moment = lambda c: epoch_to_timestamp(F.col(c).cast("string"))
    return found.select("key", "value", "sessions", moment("first.t").alias("first_seen"), moment("last").alias("last_seen"), F.col("first.session_id").alias("first_session"))


def search_text(meta: DataFrame, terms: list[str]) -> DataFrame:
    """``(term, session_id, keys, hits)``: sessions with values that contain a term, whatever its case."""
    if not terms or not all(terms):
        raise ValueError("search terms must not be empty")
    value = F.lower("value")
    matching = F.filter(F.array(*[F.lit(t) for t in dict.fromkeys(terms)]), lambda t: F.contains(value, F.lower(t)))
    hits = non_null(meta).select("session_id", "request_id", "seq", "key", F.explode(matching).alias("term")).distinct()
    return hits.groupBy("term", "session_id").agg(F.array_sort(F.collect_set("key")).alias("keys"), F.count_distinct("request_id", "seq").alias("hits"))


def likely_users(meta: DataFrame, source_key: str = "ip.src", user_key: str = "user.src") -> DataFrame:
    """``(session_id, user, seen_session, seen_at)`` for each timed session with a source but no user.

    The user is the one last seen, strictly earlier, at any source of the
    session; ties go to the smaller session, then to the first user in binary
    order.  Without such a sighting the last three are NULL.  Sightings are
    searched by source and day, and each day starts from the last sighting
    before it, so a busy source is no single task.
    """
    rows = non_null(meta)
    sources = rows.where(F.col("key") == source_key).select("session_id", F.col("value").alias("source")).distinct()
    timed = sources.join(session_times(meta).select("session_id", F.col("first").alias("t")), "session_id").withColumn("day", F.floor(F.col("t") / 86400))
    users = rows.where(F.col("key") == user_key).groupBy("session_id").agg(F.min("value").alias("user"))
    seen = timed.join(users, "session_id").groupBy("source", "day", "t").agg(F.min(F.struct("session_id", "user")).alias("s"))
    seen = seen.select("source", "day", "t", F.struct("t", "s.session_id", "s.user").alias("seen"))

    wanted = timed.join(users, "session_id", "left_anti")
    both = wanted.select("source", "day", "t", "session_id", F.lit(None).cast(seen.schema["seen"].dataType).alias("seen")).unionByName(seen.withColumn("session_id", F.lit(None).cast("bigint")).select("source", "day", "t", "session_id", "seen"))
    today = Window.partitionBy("source", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("today", F.last("seen", ignorenulls=True).over(today))
    before = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("source", "day").agg(F.max_by("seen", F.when(F.col("seen").isNotNull(), F.col("t"))).alias("latest"))
    days = days.select("source", "day", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    asked = found.where("session_id is not null").join(days, ["source", "day"]).select("session_id", F.coalesce("today", "earlier").alias("s"))
    best = asked.groupBy("session_id").agg(F.min(F.when(F.col("s").isNotNull(), F.struct((-F.col("s.t")).alias("age"), "s.session_id", "s.user"))).alias("b"))
    return best.select("session_id", "b.user", F.col("b.session_id").alias("seen_session"), epoch_to_timestamp((-F.col("b.age")).cast("string")).alias("seen_at"))
