"""Continuous ingestion, session maps and value counts with Structured Streaming.

All three read Parquet files as they land in a folder, with an explicit
schema, and keep their progress in a checkpoint folder, so a stopped query
resumes where it left off.  Their sinks are idempotent ``foreachBatch``
writers: a micro-batch that is replayed after a failure changes nothing that
was already committed, which makes the end-to-end result exactly-once.

* ``ingest_response_stream`` decodes fetch results into the ledger-based meta
  table of :mod:`metafold.plans.ingest`.
* ``session_map_stream`` appends each micro-batch's last record of every
  ``(session_id, key)`` to a :class:`~metafold.plans.upsert.SessionMapTable`.
* ``value_count_stream`` appends each micro-batch's distinct ``(key, value,
  session_id)``; readers count the distinct sessions.

* ``alert_stream`` reports each session once, when its records fulfil a condition.

Session maps and counts keep no streaming state: what they append may repeat and
come in any order, and every micro-batch costs as much as its own records.
Alerts keep one small row for each session that meets a part of the condition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metafold.functions.predicates import Condition, Term, require_condition
from metafold.plans.ingest import ingest_batch
from metafold.plans.upsert import SessionMapTable, read_log
from metafold.schema import META_SCHEMA, RESPONSES_SCHEMA


def _reader(spark: SparkSession, schema, source_dir: str, path_glob: str | None, max_files: int | None):
    reader = spark.readStream.schema(schema).format("parquet")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(source_dir)


def _start(frame: DataFrame, each, checkpoint_dir: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_response_stream(
    requests: DataFrame,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    path_glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decodes query responses as they arrive into the meta table at ``table_dir``."""
    spark = requests.sparkSession
    stream = _reader(spark, RESPONSES_SCHEMA, source_dir, path_glob, max_files)

    def each(batch: DataFrame, epoch: int) -> None:
        ingest_batch(requests, batch, table_dir, "query", batch=f"{epoch:012d}-{uuid.uuid4().hex[:12]}")

    return _start(stream, each, checkpoint_dir, "append", available_now)


def session_map_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    path_glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains per-session maps, last value by record order winning, as meta records stream in."""
    stream = _reader(spark, META_SCHEMA, source_dir, path_glob, max_files)
    table = SessionMapTable(spark, table_dir)
    return _start(stream, lambda batch, epoch: table.merge(batch), checkpoint_dir, "append", available_now)


SIGHTINGS_SCHEMA = "key string, value string, session_id bigint"


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current ``(key, value, count)`` of distinct sessions (no rows before the first micro-batch)."""
    seen = read_log(spark, table_dir, SIGHTINGS_SCHEMA).distinct()
    return seen.groupBy("key", "value").agg(F.count(F.lit(1)).alias("count"))


def value_count_stream(
    spark: SparkSession,
    source_dir: str,
    keys: list[str],
    table_dir: str,
    checkpoint_dir: str,
    path_glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Logs which sessions have each value of ``keys``; :func:`read_counts` counts them."""
    stream = _reader(spark, META_SCHEMA, source_dir, path_glob, max_files)
    seen = stream.where(F.col("value").isNotNull() & F.col("key").isin(list(keys))).select("key", "value", "session_id")

    def each(batch: DataFrame, epoch: int) -> None:
        batch.distinct().write.mode("append").parquet(table_dir)

    return _start(seen, each, checkpoint_dir, "append", available_now)


ALERTS_SCHEMA = "session_id bigint, complete_id1 bigint"


def fulfilled_at(cond: Condition, ids: dict[Term, Column]) -> Column:
    """The smallest meta id with which a condition holds, from that of each term; NULL if it doesn't yet."""
    if isinstance(cond, Term):
        return ids[cond]
    parts = [fulfilled_at(part, ids) for part in cond.parts]
    if cond.op == "or":
        return F.least(*parts)
    return F.when(~F.array_contains(F.transform(F.array(*parts), lambda x: x.isNull()), True), F.greatest(*parts))


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(session_id, complete_id1)`` of all sessions reported so far."""
    return read_log(spark, table_dir, ALERTS_SCHEMA).groupBy("session_id").agg(F.min("complete_id1").alias("complete_id1"))


def alert_stream(records: DataFrame, cond: Condition, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Reports each session of a stream of meta records once, as soon as it fulfils ``cond``.

    ``complete_id1`` is the smallest meta id such that the session's records up
    to it fulfil the condition.  Records may come in any order, more than once
    and in different micro-batches: a late one adds no second alert, but may
    add a row to the log that lowers the id.  Sessions never expire; with very
    many of them use Spark's RocksDB state store.
    """
    cond = require_condition(cond)
    names = {term: f"_id{i}" for i, term in enumerate(cond.terms())}
    hit = lambda term: (F.col("key") == term.key) & term.record_test(F.col("value"))
    rows = records.where(F.col("value").isNotNull() & F.col("key").isin(sorted(cond.keys())))
    first = rows.groupBy("session_id").agg(*[F.min(F.when(hit(term), F.col("id1"))).alias(name) for term, name in names.items()])
    done = first.select("session_id", fulfilled_at(cond, {t: F.col(n) for t, n in names.items()}).alias("complete_id1")).where("complete_id1 is not null")

    def each(batch: DataFrame, epoch: int) -> None:
        known = read_alerts(batch.sparkSession, table_dir).withColumnRenamed("complete_id1", "known")
        fresh = batch.join(known, "session_id", "left").where("known is null or complete_id1 < known")
        fresh.select("session_id", "complete_id1").write.mode("append").parquet(table_dir)

    return _start(done, each, checkpoint_dir, "update", available_now)


def meta_stream(spark: SparkSession, source_dir: str, path_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Meta records as they land in a folder."""
    return _reader(spark, META_SCHEMA, source_dir, path_glob, max_files)
