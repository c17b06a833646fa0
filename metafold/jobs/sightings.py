"""Traffic, newcomer and text search jobs over the stored meta table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.values import epoch_to_timestamp
from metafold.jobs.sessions import NON_NULL_CTE, meta
from metafold.operators import sightings
from metafold.operators.graph import connected_groups, earliest_arrivals
from metafold.operators.select import non_null
from metafold.operators.text_index import search_text_index, write_text_index
from metafold.plans.daily_summaries import distinct_per_span, write_daily_summaries
from metafold.plans.value_index import sessions_with_values, write_value_index
from metafold.runtime import fresh_dir, read_table, write_parquet
from metafold.sources.lines import text_members

log = logging.getLogger(__name__)

NEWCOMER_KEYS = ["alias.host", "user.src", "checksum.src", "checksum.dst"]
SEARCH_TERMS = ["svchost", "résumé", "login failed", "kiosk-0001"]
TRACED_ADDRESS = "10.20.0.5"
INDEXED_TERMS = [".ps1", "Отчёт_2", "SRV-00", "~1"]

_TIMES_CTE = """
times AS (
  SELECT session_id, min(t) AS first, max(t) AS last
  FROM (SELECT session_id, TRY_CAST(value AS BIGINT) AS t FROM nn WHERE key = 'time' AND regexp_full_match(value, '[+-]?[0-9]+'))
  WHERE t BETWEEN 0 AND 253402300799 GROUP BY session_id)
"""


def traffic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the table of address pairs that talk to each other."""
    return write_parquet(sightings.traffic_edges(meta(spark, data_dir)), fresh_dir(spark, "traffic_edges"))


TRAFFIC_EDGES_SQL = f"""
WITH {NON_NULL_CTE}, {_TIMES_CTE},
links AS (
  SELECT DISTINCT s.session_id, s.value AS source, d.value AS destination
  FROM nn s JOIN nn d USING (session_id) WHERE s.key = 'ip.src' AND d.key = 'ip.dst')
SELECT source, destination, count(*), make_timestamp(min(first) * 1000000), make_timestamp(max(last) * 1000000)
FROM links LEFT JOIN times USING (session_id) GROUP BY source, destination
"""


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each host, user and file checksum was first and last seen."""
    return sightings.first_sightings(meta(spark, data_dir), NEWCOMER_KEYS)


FIRST_SIGHTINGS_SQL = f"""
WITH {NON_NULL_CTE}, {_TIMES_CTE},
seen AS (SELECT DISTINCT key, value, session_id FROM nn WHERE key IN ('alias.host', 'user.src', 'checksum.src', 'checksum.dst'))
SELECT key, value, count(*), make_timestamp(min(first) * 1000000), make_timestamp(max(first) * 1000000),
       arg_min(session_id, (first, session_id)) FILTER (WHERE first IS NOT NULL)
FROM seen LEFT JOIN times USING (session_id) GROUP BY key, value
"""


def search_meta_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose values mention suspicious programs, hosts or messages."""
    return sightings.search_text(meta(spark, data_dir), SEARCH_TERMS)


SEARCH_META_TEXT_SQL = f"""
WITH {NON_NULL_CTE}, terms AS (SELECT unnest(['svchost', 'résumé', 'login failed', 'kiosk-0001']) AS term)
SELECT term, session_id, list_sort(list(DISTINCT key)), count(DISTINCT (request_id, seq))
FROM nn JOIN terms ON contains(lower(value), term) GROUP BY term, session_id
"""


def find_values_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that mention scripts, reports, servers or shortened names, found through a saved index."""
    index = fresh_dir(spark, "find_values_by_text")
    write_text_index(meta(spark, data_dir), index)
    return search_text_index(spark, index, INDEXED_TERMS)


FIND_VALUES_BY_TEXT_SQL = f"""
WITH {NON_NULL_CTE}, terms AS (SELECT unnest(['.ps1', 'Отчёт_2', 'SRV-00', '~1']) AS term)
SELECT term, key, value, count(DISTINCT session_id)
FROM nn JOIN terms ON contains(lower(value), lower(term)) GROUP BY term, key, value
"""


def address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that are connected by traffic, directly or through others."""
    rows = non_null(meta(spark, data_dir))
    ends = lambda key, name: rows.where(F.col("key") == key).select("session_id", F.col("value").alias(name)).distinct()
    # Linking every address of a session to its first source connects the same addresses with far fewer links.
    sources, targets = ends("ip.src", "address"), ends("ip.dst", "address")
    hubs = sources.groupBy("session_id").agg(F.min("address").alias("hub")).join(targets.select("session_id").distinct(), "session_id", "left_semi")
    return connected_groups(sources.union(targets).join(hubs, "session_id"), "address", "hub").toDF("address", "group_address", "members")


def host_sources_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many source addresses each host had in the week up to each day, from saved daily summaries."""
    folder = fresh_dir(spark, "host_sources_per_week")
    write_daily_summaries(meta(spark, data_dir), folder)
    return distinct_per_span(spark, folder).toDF("host", "last_day", "sources")


HOST_SOURCES_PER_WEEK_SQL = f"""
WITH {NON_NULL_CTE}, {_TIMES_CTE},
pairs AS (
  SELECT DISTINCT h.value AS host, s.value AS source, CAST(make_timestamp(first * 1000000) AS DATE) AS day
  FROM nn h JOIN nn s USING (session_id) JOIN times USING (session_id) WHERE h.key = 'alias.host' AND s.key = 'ip.src')
SELECT d.host, d.day, count(DISTINCT p.source)
FROM (SELECT DISTINCT host, day FROM pairs) d JOIN pairs p ON p.host = d.host AND p.day BETWEEN d.day - 6 AND d.day GROUP BY d.host, d.day
"""


def match_exported_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that handled a file of an exported case, by checksum; lines that can't be read are saved and counted in the log."""
    keys, folder = ["checksum.src", "checksum.dst"], fresh_dir(spark, "match_exported_files")
    wanted, faults = text_members(read_table(spark, data_dir, "meta_lines"), keys)
    unreadable = write_parquet(faults, f"{folder}/unreadable").count()
    if unreadable:
        log.warning("%d lines could not be read; see %s/unreadable", unreadable, folder)
    index = write_value_index(meta(spark, data_dir), keys, f"{folder}/index")
    return sessions_with_values(index, wanted).withColumnRenamed("value", "checksum")


def attribute_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely user of each session without one: whoever was last seen at the same source address."""
    return sightings.likely_users(meta(spark, data_dir)).withColumnRenamed("user", "user_src")


ATTRIBUTE_USERS_SQL = f"""
WITH {NON_NULL_CTE}, {_TIMES_CTE},
timed AS (SELECT DISTINCT session_id, value AS source, first AS t FROM nn JOIN times USING (session_id) WHERE key = 'ip.src' AND first IS NOT NULL),
users AS (SELECT session_id, min(value) AS who FROM nn WHERE key = 'user.src' GROUP BY session_id),
seen AS (SELECT source, t, min(session_id) AS seen_session, arg_min(who, session_id) AS who FROM timed JOIN users USING (session_id) GROUP BY source, t),
found AS (
  SELECT w.session_id, s.t, s.seen_session, s.who
  FROM (SELECT * FROM timed WHERE session_id NOT IN (SELECT session_id FROM users)) w
  ASOF LEFT JOIN seen s ON w.source = s.source AND w.t > s.t)
SELECT session_id, who, seen_session, make_timestamp(t * 1000000)
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY t DESC NULLS LAST, seen_session, who) AS n FROM found) WHERE n = 1
"""


def trace_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """When something that began at one address could have reached each other address, and in which session."""
    rows = non_null(meta(spark, data_dir))
    ends = lambda key: rows.where(F.col("key") == key).select(F.col("value").alias("node"), F.col("session_id").alias("event")).distinct()
    times = sightings.session_times(rows).select(F.col("session_id").alias("event"), F.col("first").alias("at"))
    found = earliest_arrivals(ends("ip.src").join(times, "event"), ends("ip.dst"), TRACED_ADDRESS)
    return found.select(F.col("node").alias("address"), epoch_to_timestamp(F.col("at").cast("string")).alias("reached_at"), F.col("event").alias("session_id"))


TRACE_SPREAD_SQL = f"""
WITH RECURSIVE {NON_NULL_CTE}, {_TIMES_CTE},
sources AS (SELECT DISTINCT value AS address, session_id, first AS t FROM nn JOIN times USING (session_id) WHERE key = 'ip.src' AND first IS NOT NULL),
targets AS (SELECT DISTINCT value AS address, session_id FROM nn WHERE key = 'ip.dst'),
carried AS (
  SELECT session_id, t FROM sources WHERE address = '10.20.0.5'
  UNION
  SELECT s.session_id, s.t
  FROM (SELECT address, min(t) AS t FROM carried JOIN targets USING (session_id) GROUP BY address) r JOIN sources s ON s.address = r.address AND s.t > r.t)
SELECT address, make_timestamp(min(t) * 1000000), arg_min(session_id, (t, session_id))
FROM carried JOIN targets USING (session_id) WHERE address <> '10.20.0.5' GROUP BY address
"""
