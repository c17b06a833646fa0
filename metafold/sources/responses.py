"""Decoding stored responses of the session store.

A query response body is one envelope ``{"flags":..,"results":{"fields":[record,..]}}``
or a JSON array of envelopes.  A values response has the same shape, with
records carrying ``type``, ``value`` and ``count``.

Bodies are parsed in the JVM with ``from_json`` against an explicit schema whose
leaves are all text, after numbers under ``value`` were put in quotes to keep
their digits; a quoted group is the
same as a bare one, and no type mismatch can null out a whole body.  A lone
envelope parses as an array of one.  A body that is not JSON, or JSON of
another shape, parses to NULL and is reported instead of silently giving no
rows.

Every record gets ``seq = envelope position * 2^32 + field position``, the
explicit order that later folds rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metafold.functions.computed import computed_once
from metafold.functions.values import integer_value, is_json, keep_number_text
from metafold.schema import ENVELOPE_SHIFT, WIRE_ELEMENTS, WIRE_ENVELOPE

_ENVELOPES = T.ArrayType(WIRE_ENVELOPE)


def latest_attempts(responses: DataFrame, ok_only: bool = True) -> DataFrame:
    """One row per request: its highest attempt (with status 200 when ``ok_only``).

    Copies of a stored row are identical, so taking the maximum of the whole
    attempt struct keeps exactly one of them.
    """
    rows = responses
    if ok_only:
        rows = rows.where(F.col("status") == 200)
    latest = rows.groupBy("request_id").agg(
        F.max(F.struct("attempt", "status", "body", "error")).alias("_a")
    )
    return latest.select("request_id", "_a.attempt", "_a.status", "_a.body", "_a.error")


def for_messages(requests: DataFrame, msg: str, query_pattern: str | None = None) -> DataFrame:
    """Request ids of one message kind, optionally with query text matching a pattern."""
    rows = requests.where(F.col("msg") == msg)
    if query_pattern is not None:
        rows = rows.where(F.col("query").rlike(query_pattern))
    return rows.select("request_id")


def parse_bodies(chosen: DataFrame) -> DataFrame:
    """Adds ``envelopes`` (NULL when the body is not an envelope or an array of envelopes)."""
    parsed = F.from_json(keep_number_text("body"), _ENVELOPES, {"allowSingleQuotes": "false"})
    found = chosen.withColumn("envelopes", F.when(is_json("body"), parsed))
    found = found.withColumn("envelopes", F.when(~F.exists("envelopes", lambda e: e.isNull()), F.col("envelopes")))
    return computed_once(found, "envelopes")


def body_problem() -> Column:
    """Why a parsed body cannot be decoded; NULL when it can."""
    unreadable = F.when(F.col("body").isNull(), F.lit("empty body")).otherwise(
        F.lit("body is not an envelope or an array of envelopes")
    )
    return F.when(F.col("envelopes").isNull(), unreadable)


def bad_bodies(parsed: DataFrame) -> DataFrame:
    """``(request_id, error)`` for bodies that cannot be decoded."""
    return parsed.where(F.col("envelopes").isNull()).select("request_id", body_problem().alias("error"))


def wire_records(parsed: DataFrame, keep: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """Raw records of decoded bodies, in body order, every leaf still text.

    Columns: ``request_id, seq, envelope, field, id1, id2, group, type, value,
    count`` and any ``keep`` columns of ``parsed``.  Envelopes without
    ``results`` or with empty ``fields`` add nothing; with ``outer`` they, and
    bodies without any envelope, each give a row whose ``seq`` is NULL.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    envs = parsed.select("request_id", *keep, explode("envelopes").alias("envelope", "env"))
    recs = envs.select(
        "request_id",
        *keep,
        "envelope",
        explode(F.col("env.results.fields")).alias("field", "rec"),
    )
    return recs.select(
        "request_id",
        *keep,
        (F.col("envelope").cast("bigint") * F.lit(ENVELOPE_SHIFT) + F.col("field")).alias("seq"),
        "envelope",
        "field",
        F.col("rec.id1").alias("id1"),
        F.col("rec.id2").alias("id2"),
        F.col("rec.group").alias("group"),
        F.col("rec.type").alias("type"),
        F.col("rec.value").alias("value"),
        F.col("rec.count").alias("count"),
    )


def group_id(c: str = "group") -> Column:
    """Session id from a wire group: a JSON integer or a string holding one."""
    return integer_value(F.col(c))


def record_problem() -> Column:
    """Why a wire record cannot be kept as a meta record; NULL when it can."""
    return F.when(group_id().isNull(), F.lit("group is not an integer")).when(
        F.col("type").isNull(), F.lit("record has no type")
    )


def records_to_meta(records: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Wire records to meta rows, and ``(request_id, seq, error)`` for records that cannot be kept.

    Records with a NULL value are dropped (a null is an absent value, not an
    error); records whose group is not an integer, or that have no type, are
    quarantined.
    """
    checked = records.withColumn("session_id", group_id()).withColumn("_problem", record_problem())
    meta = checked.where(F.col("_problem").isNull() & F.col("value").isNotNull()).select(
        "request_id",
        "seq",
        "session_id",
        F.col("type").alias("key"),
        "value",
        integer_value("id1").alias("id1"),
        integer_value("id2").alias("id2"),
        *keep,
    )
    rejected = checked.where(F.col("_problem").isNotNull()).select(
        "request_id", "seq", F.col("_problem").alias("error"), *keep
    )
    return meta, rejected


def decode_query_responses(
    requests: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stored query responses to meta rows, plus a quarantine of what could not be decoded.

    Uses each request's highest attempt with status 200.  Returns ``(meta,
    quarantine)``; quarantine rows are ``(request_id, seq, error)`` with
    ``seq`` NULL when the whole body was rejected.
    """
    chosen = latest_attempts(responses).join(for_messages(requests, "query"), "request_id", "left_semi")
    parsed = parse_bodies(chosen)
    meta, rejected = records_to_meta(wire_records(parsed))
    whole = bad_bodies(parsed).select("request_id", F.lit(None).cast("bigint").alias("seq"), "error")
    return meta, whole.unionByName(rejected)


def decode_value_responses(
    requests: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stored values responses to ``(request_id, pos, key, value, count)`` and a quarantine.

    ``pos`` counts records over the whole body, envelopes in order.  Each row
    stands alone; records with a NULL value are dropped and nothing is trimmed.
    """
    chosen = latest_attempts(responses).join(for_messages(requests, "values"), "request_id", "left_semi")
    parsed = parse_bodies(chosen)
    return value_records(parsed), bad_bodies(parsed)


def value_records(parsed: DataFrame, keep: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """``(request_id, pos, key, value, count)`` of parsed values bodies; NULL values dropped.

    With ``outer`` they stay, and bodies without records give a row with a NULL ``pos``.
    """
    record = WIRE_ENVELOPE["results"].dataType["fields"].dataType.elementType
    fields = F.flatten(
        F.transform(
            F.col("envelopes"),
            lambda e: F.coalesce(e["results"]["fields"], F.array().cast(T.ArrayType(record))),
        )
    )
    explode = F.posexplode_outer if outer else F.posexplode
    recs = parsed.select("request_id", *keep, explode(fields).alias("pos", "rec"))
    return recs.where(F.lit(outer) | F.col("rec.value").isNotNull()).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("rec.type").alias("key"),
        F.col("rec.value").alias("value"),
        integer_value("rec.count").alias("count"),
        *keep,
    )


def explode_results(requests: DataFrame, responses: DataFrame, msg: str = "query") -> DataFrame:
    """One row per array element of each chosen body: ``request_id, pos, has_results, fields``.

    A lone envelope counts as an array of one; bodies that are not JSON, or are
    JSON other than an object or an array, give no rows.  Elements are kept as
    raw JSON text, so an element that is not an envelope still gets its row.
    """
    chosen = latest_attempts(responses).join(for_messages(requests, msg), "request_id", "left_semi")
    body = F.col("body")
    elements = (
        F.when(~is_json(body), F.lit(None))
        .when(F.json_object_keys(body).isNotNull(), F.array(body))
        .when(F.json_array_length(body).isNotNull(), F.from_json(body, WIRE_ELEMENTS, {"allowSingleQuotes": "false"}))
    )
    elems = chosen.select("request_id", F.posexplode(elements).alias("pos", "elem"))
    keys = F.json_object_keys(F.col("elem"))
    fields = F.json_array_length(F.get_json_object(F.col("elem"), "$.results.fields"))
    return elems.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.array_contains(keys, "results"), F.lit(False)).alias("has_results"),
        F.coalesce(fields, F.lit(0)).cast("int").alias("fields"),
    )


def response_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """For every request: attempts stored, the outcome of its highest attempt, and its records.

    Outcomes: ``not_fetched``, ``failed`` (status not 200), ``bad_body``,
    ``empty`` (no records) and ``ok``.  ``records`` counts the entries of
    ``results.fields`` over all envelopes, NULL values included.
    """
    attempts = responses.groupBy("request_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts")
    )
    latest = parse_bodies(latest_attempts(responses, ok_only=False))
    entries = F.aggregate(
        F.col("envelopes"),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.coalesce(F.array_size(e["results"]["fields"]), F.lit(0)).cast("bigint"),
    )
    outcome = (
        F.when(F.coalesce(F.col("status"), F.lit(0)) != 200, F.lit("failed"))
        .when(F.col("envelopes").isNull(), F.lit("bad_body"))
        .when(entries == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    health = latest.select(
        "request_id",
        outcome.alias("outcome"),
        F.when(outcome == "ok", entries).otherwise(F.lit(0)).cast("bigint").alias("records"),
    )
    return (
        requests.select("request_id", "msg")
        .join(attempts, "request_id", "left")
        .join(health, "request_id", "left")
        .select(
            "request_id",
            "msg",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
            F.coalesce(F.col("outcome"), F.lit("not_fetched")).alias("outcome"),
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        )
    )


def top_values_per_request(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Each values request's records ranked by count, trimmed to the size the user asked for.

    The store is sent eight times the wanted size, so ``size / 8`` (integer
    division) values are kept per request: ``request_id, rank, key, value, count``.
    """
    wanted = requests.select("request_id", (F.col("size") / 8).cast("int").alias("_keep"))
    w = Window.partitionBy("request_id").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        counts.join(wanted, "request_id")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.col("_keep"))
        .select("request_id", "rank", "key", "value", "count")
    )


def lookup_ids(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``(session_id, url)`` for every id returned by stored id-lookup responses.

    Lookup requests are query requests whose text starts with
    ``select sessionid where``; ids are ``sessionid`` record values that are a
    JSON integer or a string of decimal digits.
    """
    lookups = requests.where(
        (F.col("msg") == "query") & F.col("query").startswith("select sessionid where ")
    ).select("request_id", "url")
    chosen = latest_attempts(responses).join(lookups.select("request_id"), "request_id", "left_semi")
    recs = wire_records(parse_bodies(chosen))
    ids = recs.where((F.col("type") == "sessionid") & F.col("value").rlike(r"^[0-9]+\z")).select(
        "request_id", F.col("value").try_cast("bigint").alias("session_id")
    )
    return ids.where(F.col("session_id").isNotNull()).join(lookups, "request_id").select("session_id", "url")
