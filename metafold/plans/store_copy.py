"""Copying the whole session store, which holds more than one answer can carry.

The range of meta ids is cut into parts that are read side by side, more of them
for a larger store, so that the number of waves does not grow with it.  In every
wave each unfinished part asks for its next page, which starts after the last
meta id that was saved.  A folder holds the copy:

``ranges``
    the parts and their meta ids, fixed by the first run;
``pages``
    raw answers, written once before anything is decoded;
``saved``
    one row per page with its first and last meta id, written **after** the
    pages of its wave, as their commit.

A run that was stopped goes on from the last page saved; an answer that was
written but not committed is asked for again, and nobody reads the first one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.values import epoch_to_timestamp
from metafold.operators.sightings import session_times
from metafold.plans.upsert import read_log
from metafold.sources.remote import Transport, fetch_requests, http_transport
from metafold.sources.responses import parse_bodies, records_to_meta, wire_records
from metafold.sources.store import StoreClient, id_ranges, page_params

RANGES = "part bigint, first bigint, last bigint"
PAGES = "part bigint, wave string, last bigint, body string"
SAVED = "part bigint, wave string, first_id bigint, last_id bigint, records bigint, error string"

PART_PAGES = 8  # in a part whose meta ids have no gaps
MOST_PARTS = 1 << 10  # unless more are asked for


def copy_pages(
    spark: SparkSession,
    url: str,
    folder: str,
    transport: Transport | None = None,
    page_size: int = 100_000,
    ranges: int = 64,
    max_waves: int | None = None,
    **fetch_options,
) -> DataFrame:
    """Copies all pages of a store to ``folder``, or what an earlier run left, and returns the report of all pages.

    The report has the columns of ``saved``; a page without records ends its
    part, and one with an ``error`` was asked for again.  ``ranges`` is the least
    number of parts; ``partitions`` bounds the calls at one time.  ``OSError`` is raised
    if no part gets on.  The copy ends with the newest record at the time of the
    first run; ``max_waves`` stops it earlier.
    """
    send = transport or http_transport()
    parts = read_log(spark, f"{folder}/ranges", RANGES)
    if parts.isEmpty():
        store = StoreClient(url, send)
        oldest, newest = store.ask("select *", 0, 1)[1] or 0, store.newest_id()  # ids may begin anywhere
        wanted = max(ranges, min((newest - oldest) // (PART_PAGES * page_size), MOST_PARTS))
        cut = [(i, *r) for i, r in enumerate(id_ranges(oldest, newest, wanted))]
        spark.createDataFrame(cut, RANGES).write.mode("append").parquet(f"{folder}/ranges")
        parts = read_log(spark, f"{folder}/ranges", RANGES)
    waves = 0
    while max_waves is None or waves < max_waves:
        saved = read_log(spark, f"{folder}/saved", SAVED).where("error is null")
        reached = saved.groupBy("part").agg(F.max("last_id").alias("reached"), F.bool_or(F.col("records") == 0).alias("done"))
        following = F.coalesce(F.col("reached") + 1, "first")
        left = parts.join(reached, "part", "left").withColumn("next", following).where("done is not true and next <= last")
        if left.isEmpty():
            break
        name = uuid.uuid4().hex
        params = F.create_map(*[x for k, v in page_params("select *", 0, page_size).items() for x in (F.lit(k), F.col("next").cast("string") if k == "id1" else F.lit(v))])
        asked = left.select(F.col("part").alias("request_id"), F.lit("get").alias("verb"), F.lit(url).alias("url"), params.alias("params"))
        answers = fetch_requests(asked, send, **fetch_options).groupBy("request_id").agg(F.max(F.struct("attempt", "status", "body", "error")).alias("a"))
        answers = answers.select(F.col("request_id").alias("part"), F.lit(name).alias("wave"), "a.status", "a.body", "a.error").join(parts.select("part", "last"), "part")
        answers.write.mode("append").parquet(f"{folder}/pages")
        ids = F.expr("flatten(transform(envelopes, e -> coalesce(transform(e.results.fields, f -> try_cast(f.id1 AS BIGINT)), array())))")
        wave = read_log(spark, f"{folder}/pages", f"{PAGES}, status int, error string").where(F.col("wave") == name)
        page = parse_bodies(wave).withColumn("ids", F.when(F.col("status") == 200, ids))
        problem = F.when(F.col("ids").isNull(), F.coalesce("error", F.when(F.col("status") == 200, F.lit("unreadable body")), F.concat(F.lit("status "), F.col("status").cast("string")), F.lit("no answer")))
        report = page.select("part", "wave", F.array_min("ids").alias("first_id"), F.array_max("ids").alias("last_id"), F.size("ids").cast("bigint").alias("records"), problem.alias("error"))
        report.write.mode("append").parquet(f"{folder}/saved")
        if read_log(spark, f"{folder}/saved", SAVED).where((F.col("wave") == name) & F.col("error").isNull()).isEmpty():
            raise OSError(f"the store answered none of the requests; see {folder}/saved")
        waves += 1
    return read_log(spark, f"{folder}/saved", SAVED)


def read_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all saved pages: ``id1, id2, session_id, key, value``."""
    saved = read_log(spark, f"{folder}/saved", SAVED).where("records > 0").select("part", "wave")
    pages = read_log(spark, f"{folder}/pages", PAGES).join(saved, ["part", "wave"], "left_semi").withColumnRenamed("part", "request_id")
    records, _ = records_to_meta(wire_records(parse_bodies(pages), ("last",)), ("last",))
    return records.where("id1 <= last").select("id1", "id2", "session_id", "key", "value")  # a page may reach into the next part


def with_session_day(records: DataFrame, parts: int = 16) -> DataFrame:
    """``records`` with ``day``, the UTC date of their session's earliest valid time; NULL without one.

    A session's records are spread over ``parts`` join keys, as one session may
    have a large share of them.
    """
    days = session_times(records).select("session_id", F.to_date(epoch_to_timestamp(F.col("first").cast("string"))).alias("day"))
    spread = days.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = records.withColumn("_part", F.pmod(F.xxhash64("id1"), F.lit(parts)).cast("int"))
    return dealt.join(spread, ["session_id", "_part"], "left").select(*records.columns, "day")
