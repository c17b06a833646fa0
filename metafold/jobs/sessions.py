"""Session jobs over the stored meta table: filters, folds, lookups and maps.

Each job takes ``(spark, data_dir)``, reads ``meta_records`` from that folder
and returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over a ``meta_records`` view; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.values import epoch_to_hour, epoch_to_timestamp
from metafold.jobs import conditions as C
from metafold.operators import (
    carry_forward,
    collapse_response,
    explode_entries,
    fold_sessions,
    hydrate,
    matching_sessions,
    meta_pairs,
    query_sessions as fold_and_limit,
    session_lists,
    session_maps,
    session_runs as fold_runs,
    session_time,
)
from metafold.runtime import fresh_dir, read_table, write_parquet

# SQL fragments: records with a value, integer-text tests, and the last value per session key.
NON_NULL_CTE = "nn AS (SELECT * FROM meta_records WHERE value IS NOT NULL)"


def _int_eq(n: int) -> str:
    return f"(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS HUGEINT) = {n})"


INBOUND_PHP_POSTS_HAVING = (
    "bool_or(key = 'direction' AND value = 'inbound') AND bool_or(key = 'service' AND "
    + _int_eq(80)
    + ") AND bool_or(key = 'action' AND value = 'POST') AND bool_or(key = 'extension' AND value = 'php')"
)
OUTBOUND_SINCE_2020_HAVING = (
    "bool_or(key = 'direction' AND value = 'outbound') AND bool_or(key = 'service' AND "
    + _int_eq(80)
    + ") AND bool_or(key = 'action' AND value = 'post') AND bool_or(key = 'extension' AND value = 'php')"
    " AND bool_or(key = 'time' AND regexp_full_match(value, '[+-]?[0-9]+')"
    " AND TRY_CAST(value AS HUGEINT) >= 1577836800)"
)
LAST_VALUE_CTE = (
    "last AS (SELECT session_id, key, value FROM (SELECT session_id, key, value, row_number() OVER "
    "(PARTITION BY session_id, key ORDER BY request_id DESC, seq DESC) AS rn FROM nn) WHERE rn = 1)"
)


def meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meta_records")


def query_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound PHP posts folded to their last ``ip.src``, first 1000 sessions in store order."""
    return fold_and_limit(meta(spark, data_dir), ["ip.src"], C.INBOUND_PHP_POSTS, limit=1000)


QUERY_SESSIONS_SQL = f"""
WITH {NON_NULL_CTE},
s AS (
  SELECT session_id, min((request_id, seq)) AS first_rec,
         arg_max(CASE WHEN key = 'ip.src' THEN value END,
                 CASE WHEN key = 'ip.src' THEN (request_id, seq) END) AS ip_src
  FROM nn GROUP BY session_id HAVING {INBOUND_PHP_POSTS_HAVING})
SELECT session_id, ip_src FROM s ORDER BY first_rec LIMIT 1000
"""


def outbound_php_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of outbound PHP post sessions since 2020: phase one of the lookup."""
    return matching_sessions(meta(spark, data_dir), C.OUTBOUND_PHP_POSTS_SINCE_2020)


OUTBOUND_PHP_POST_IDS_SQL = f"""
WITH {NON_NULL_CTE}
SELECT session_id FROM nn GROUP BY session_id HAVING {OUTBOUND_SINCE_2020_HAVING}
"""


def outbound_php_posts_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lookup with text values compared regardless of case."""
    return matching_sessions(meta(spark, data_dir), C.OUTBOUND_PHP_POSTS_SINCE_2020.ignoring_case())


OUTBOUND_PHP_POSTS_ANY_CASE_SQL = (
    f"WITH {NON_NULL_CTE} SELECT session_id FROM nn GROUP BY session_id HAVING "
    + OUTBOUND_SINCE_2020_HAVING.replace("AND value = 'outbound'", "AND lower(value) = 'outbound'")
    .replace("AND value = 'post'", "AND lower(value) = 'post'")
    .replace("AND value = 'php'", "AND lower(value) = 'php'")
)


def lookup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-phase lookup: matching ids, then every record of those sessions as per-key lists."""
    m = meta(spark, data_dir)
    return session_lists(hydrate(m, matching_sessions(m, C.OUTBOUND_PHP_POSTS_SINCE_2020)))


LOOKUP_SESSIONS_SQL = f"""
WITH {NON_NULL_CTE},
m AS (SELECT session_id FROM nn GROUP BY session_id HAVING {OUTBOUND_SINCE_2020_HAVING}),
k AS (SELECT session_id, key, list(value ORDER BY request_id, seq) AS vals
      FROM nn WHERE session_id IN (SELECT session_id FROM m) GROUP BY session_id, key)
SELECT session_id, map_from_entries(list({{'k': key, 'v': vals}})) AS meta FROM k GROUP BY session_id
"""


def endpoint_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint sessions with an action, their process, file and host keys folded to one row."""
    return fold_sessions(meta(spark, data_dir), C.ENDPOINT_ACTIVITY_KEYS, "last", where=C.ENDPOINT_WITH_ACTION)


ENDPOINT_ACTIVITY_SESSIONS_SQL = (
    f"WITH {NON_NULL_CTE}, m AS (SELECT session_id FROM nn GROUP BY session_id HAVING "
    "bool_or(key = 'device.type' AND value = 'endpoint') AND bool_or(key = 'action')), "
    f"{LAST_VALUE_CTE} SELECT m.session_id, "
    + ", ".join(
        f"max(CASE WHEN key = '{k}' THEN value END) AS {k.replace('.', '_')}" for k in C.ENDPOINT_ACTIVITY_KEYS
    )
    + " FROM m LEFT JOIN last USING (session_id) GROUP BY m.session_id"
)


def select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of the sessions from the busiest source address, one map per session."""
    m = meta(spark, data_dir)
    return session_maps(hydrate(m, matching_sessions(m, C.BUSIEST_SOURCE)))


SELECT_ALL_SQL = f"""
WITH {NON_NULL_CTE}, {LAST_VALUE_CTE},
m AS (SELECT session_id FROM nn GROUP BY session_id HAVING bool_or(key = 'ip.src' AND value = '10.20.0.5'))
SELECT session_id, map_from_entries(list({{'k': key, 'v': value}})) AS meta
FROM last WHERE session_id IN (SELECT session_id FROM m) GROUP BY session_id
"""


def filter_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with service 53 or a PHP extension."""
    return matching_sessions(meta(spark, data_dir), C.DNS_OR_PHP)


FILTER_OR_SQL = f"""
WITH {NON_NULL_CTE}
SELECT session_id FROM nn GROUP BY session_id
HAVING bool_or(key = 'service' AND {_int_eq(53)}) OR bool_or(key = 'extension' AND value = 'php')
"""


def filter_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint sessions that have at least one action record."""
    return matching_sessions(meta(spark, data_dir), C.ENDPOINT_WITH_ACTION)


FILTER_EXISTS_SQL = f"""
WITH {NON_NULL_CTE}
SELECT session_id FROM nn GROUP BY session_id
HAVING bool_or(key = 'device.type' AND value = 'endpoint') AND bool_or(key = 'action')
"""


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a time on 2026-03-10 (UTC), both ends of the day included."""
    return matching_sessions(meta(spark, data_dir), C.MARCH_10_2026)


FILTER_TIME_RANGE_SQL = f"""
WITH {NON_NULL_CTE}
SELECT session_id FROM nn GROUP BY session_id
HAVING bool_or(key = 'time' AND regexp_full_match(value, '[+-]?[0-9]+')
               AND TRY_CAST(value AS HUGEINT) BETWEEN 1773100800 AND 1773187200)
"""


def pivot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide sessions where the first value wins, names with underscores, plus ``ts``."""
    wide = fold_sessions(meta(spark, data_dir), ["ip.src", "action", "service", "time"], "first", all_sessions=True)
    return wide.withColumn("ts", epoch_to_timestamp("time"))


PIVOT_FIRST_SQL = f"""
WITH {NON_NULL_CTE},
f AS (SELECT session_id, key, value FROM (SELECT session_id, key, value, row_number() OVER
      (PARTITION BY session_id, key ORDER BY request_id, seq) AS rn FROM nn) WHERE rn = 1)
SELECT session_id,
  max(CASE WHEN key = 'ip.src' THEN value END) AS ip_src,
  max(CASE WHEN key = 'action' THEN value END) AS action,
  max(CASE WHEN key = 'service' THEN value END) AS service,
  max(CASE WHEN key = 'time' THEN value END) AS time,
  max(CASE WHEN key = 'time' AND regexp_full_match(value, '[+-]?[0-9]+')
      THEN make_timestamp(TRY_CAST(value AS BIGINT) * 1000000) END) AS ts
FROM f GROUP BY session_id
"""


def epoch_to_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's last ``time`` value and its UTC timestamp."""
    return session_time(meta(spark, data_dir))


EPOCH_TO_TS_SQL = f"""
WITH {NON_NULL_CTE}, {LAST_VALUE_CTE}
SELECT session_id, value AS time,
  CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN make_timestamp(TRY_CAST(value AS BIGINT) * 1000000) END AS ts
FROM last WHERE key = 'time'
"""


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per UTC hour of their (last) time value."""
    times = session_time(meta(spark, data_dir)).where(F.col("ts").isNotNull())
    return times.groupBy(epoch_to_hour("time").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions")
    )


SESSION_TIMELINE_SQL = f"""
WITH {NON_NULL_CTE}, {LAST_VALUE_CTE}
SELECT date_trunc('hour', make_timestamp(TRY_CAST(value AS BIGINT) * 1000000)) AS hour,
       CAST(count(*) AS BIGINT) AS sessions
FROM last WHERE key = 'time' AND regexp_full_match(value, '[+-]?[0-9]+') GROUP BY 1
"""


def typed_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns a typed wide session table (last value wins, bad values NULL)."""
    m = meta(spark, data_dir)
    types = {"sessionid": "bigint", "time": "timestamp", "service": "bigint"}
    keys = ["sessionid", "time", "ip.src", "direction", "service", "device.type"]
    typed = fold_sessions(m, keys, "last", all_sessions=True, types=types).withColumnRenamed("time", "ts")
    return write_parquet(typed, fresh_dir(spark, "typed_session_table"))


TYPED_SESSION_TABLE_SQL = f"""
WITH {NON_NULL_CTE}, {LAST_VALUE_CTE},
w AS (SELECT session_id,
  max(CASE WHEN key = 'sessionid' THEN value END) AS sessionid,
  max(CASE WHEN key = 'time' THEN value END) AS time,
  max(CASE WHEN key = 'ip.src' THEN value END) AS ip_src,
  max(CASE WHEN key = 'direction' THEN value END) AS direction,
  max(CASE WHEN key = 'service' THEN value END) AS service,
  max(CASE WHEN key = 'device.type' THEN value END) AS device_type
  FROM last GROUP BY session_id)
SELECT session_id,
  CASE WHEN regexp_full_match(sessionid, '[+-]?[0-9]+') THEN TRY_CAST(sessionid AS BIGINT) END AS sessionid,
  CASE WHEN regexp_full_match(time, '[+-]?[0-9]+') THEN make_timestamp(TRY_CAST(time AS BIGINT) * 1000000) END AS ts,
  ip_src, direction,
  CASE WHEN regexp_full_match(service, '[+-]?[0-9]+') THEN TRY_CAST(service AS BIGINT) END AS service,
  device_type
FROM w
"""


def collapse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response folded into one map, ignoring sessions; the last value of a key wins."""
    return collapse_response(meta(spark, data_dir))


COLLAPSE_RESPONSE_SQL = f"""
WITH {NON_NULL_CTE},
l AS (SELECT request_id, key, value FROM (SELECT request_id, key, value, row_number() OVER
      (PARTITION BY request_id, key ORDER BY seq DESC) AS rn FROM nn) WHERE rn = 1)
SELECT request_id, map_from_entries(list({{'k': key, 'v': value}})) AS meta FROM l GROUP BY request_id
"""


def record_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as a one-entry map of its key to its value, in record order."""
    return meta_pairs(meta(spark, data_dir))


META_PAIRS_SQL = f"""
WITH {NON_NULL_CTE}
SELECT DISTINCT request_id, seq, session_id, map_from_entries([{{'k': key, 'v': value}}]) AS pair FROM nn
"""


def session_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session maps exploded back into one ``(session_id, key, value)`` row per entry."""
    return explode_entries(session_maps(meta(spark, data_dir)))


EXPLODE_ENTRIES_SQL = f"WITH {NON_NULL_CTE}, {LAST_VALUE_CTE} SELECT session_id, key, value FROM last"


def session_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of adjacent records of one session per response, each folded with the last value winning."""
    return fold_runs(meta(spark, data_dir))


SESSION_RUNS_SQL = f"""
WITH {NON_NULL_CTE},
d AS (SELECT DISTINCT request_id, seq, session_id, key, value FROM nn),
s AS (SELECT *, CASE WHEN lag(session_id) OVER (PARTITION BY request_id ORDER BY seq) = session_id
                THEN 0 ELSE 1 END AS st FROM d),
r AS (SELECT *, sum(st) OVER (PARTITION BY request_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM s),
kv AS (SELECT request_id, run, key, arg_max(value, seq) AS value, count(*) AS n, min(session_id) AS session_id
       FROM r GROUP BY request_id, run, key)
SELECT request_id, CAST(run AS BIGINT) AS run, min(session_id) AS session_id, CAST(sum(n) AS BIGINT) AS records,
       map_from_entries(list({{'k': key, 'v': value}})) AS meta
FROM kv GROUP BY request_id, run
"""


def carry_forward_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web route's fold: one map per run, inheriting keys from earlier runs of the response."""
    return carry_forward(meta(spark, data_dir))


