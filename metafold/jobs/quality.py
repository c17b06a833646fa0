"""Quality and paging jobs over the stored meta table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metafold.jobs.sessions import NON_NULL_CTE, meta
from metafold.operators import (
    check_sessionid_consistency as check_ids,
    conflicting_values as conflicts,
    dedupe_meta_records as dedupe,
    key_name_collisions as collisions,
    largest_sessions as largest,
    meta_id_bounds as id_bounds,
    session_pages as pages,
    split_sessions as split,
    validate_meta_records as validate,
)
from metafold.runtime import fresh_dir, write_parquet


def dedupe_meta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the meta table with each meta id once, from its earliest delivery."""
    return write_parquet(dedupe(meta(spark, data_dir)), fresh_dir(spark, "dedupe_meta_records"))


DEDUPE_META_RECORDS_SQL = """
SELECT request_id, seq, session_id, key, value, id1, id2 FROM (
  SELECT *, row_number() OVER (PARTITION BY id1 ORDER BY request_id, seq) AS rn FROM meta_records) WHERE rn = 1
"""


def validate_meta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine of records that break the table's rules and returns it."""
    return write_parquet(validate(meta(spark, data_dir)), fresh_dir(spark, "validate_meta_records"))


VALIDATE_META_RECORDS_SQL = """
WITH p AS (
  SELECT request_id, seq, session_id, key, 'null_value' AS problem FROM meta_records WHERE value IS NULL
  UNION ALL SELECT request_id, seq, session_id, key, 'bad_key' FROM meta_records
    WHERE NOT regexp_full_match(key, '[a-z0-9]+(\\.[a-z0-9]+)*')
  UNION ALL SELECT request_id, seq, session_id, key, 'not_integer' FROM meta_records
    WHERE key IN ('time', 'sessionid', 'service') AND value IS NOT NULL
      AND NOT regexp_full_match(value, '[+-]?[0-9]+')
  UNION ALL SELECT request_id, seq, session_id, key, 'id_mismatch' FROM meta_records
    WHERE key = 'sessionid' AND regexp_full_match(value, '[+-]?[0-9]+')
      AND TRY_CAST(value AS HUGEINT) IS DISTINCT FROM session_id)
SELECT DISTINCT request_id, seq, session_id, key, problem FROM p
"""


def key_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys that would share one column once dots become underscores and case is ignored."""
    return collisions(meta(spark, data_dir))


KEY_NAME_COLLISIONS_SQL = """
WITH k AS (SELECT key, count(*) AS n FROM meta_records GROUP BY key)
SELECT lower(replace(key, '.', '_')) AS "column", list(key ORDER BY key) AS keys, CAST(sum(n) AS BIGINT) AS records
FROM k GROUP BY 1 HAVING count(*) >= 2
"""


def check_sessionid_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose ``sessionid`` key is missing or disagrees with the session id."""
    return check_ids(meta(spark, data_dir))


CHECK_SESSIONID_CONSISTENCY_SQL = f"""
WITH {NON_NULL_CTE},
s AS (SELECT session_id,
        count(*) FILTER (WHERE key = 'sessionid') AS ids,
        count(*) FILTER (WHERE key = 'sessionid' AND NOT coalesce(regexp_full_match(value, '[+-]?[0-9]+')
              AND TRY_CAST(value AS HUGEINT) = session_id, false)) AS bad,
        coalesce(list(DISTINCT value ORDER BY value) FILTER (WHERE key = 'sessionid'), []) AS vals
      FROM nn GROUP BY session_id)
SELECT session_id, CASE WHEN ids = 0 THEN 'missing' ELSE 'mismatch' END AS problem,
       CASE WHEN ids = 0 THEN []::VARCHAR[] ELSE vals END AS "values"
FROM s WHERE ids = 0 OR bad > 0
"""


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session keys holding two or more distinct values, with first and last values."""
    return conflicts(meta(spark, data_dir))


CONFLICTING_VALUES_SQL = f"""
WITH {NON_NULL_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY session_id, key ORDER BY request_id, seq) AS rf,
                row_number() OVER (PARTITION BY session_id, key ORDER BY request_id DESC, seq DESC) AS rl FROM nn)
SELECT session_id, key, max(CASE WHEN rf = 1 THEN value END) AS first_value,
       max(CASE WHEN rl = 1 THEN value END) AS last_value,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values, CAST(count(*) AS BIGINT) AS records
FROM o GROUP BY session_id, key HAVING count(DISTINCT value) >= 2
"""


def largest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 sessions with the most records, to expose skew."""
    return largest(meta(spark, data_dir), 20)


LARGEST_SESSIONS_SQL = """
SELECT session_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT key) AS BIGINT) AS keys
FROM meta_records GROUP BY session_id ORDER BY records DESC, session_id LIMIT 20
"""


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split within a response or spread over several responses."""
    return split(meta(spark, data_dir))


SPLIT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id, seq) request_id, seq, session_id FROM meta_records),
s AS (SELECT *, CASE WHEN lag(session_id) OVER (PARTITION BY request_id ORDER BY seq) = session_id
                THEN 0 ELSE 1 END AS st FROM d)
SELECT session_id, CAST(sum(st) AS BIGINT) AS runs, CAST(count(DISTINCT request_id) AS BIGINT) AS responses,
       CAST(count(*) AS BIGINT) AS records
FROM s GROUP BY session_id HAVING sum(st) > 1
"""


def meta_id_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last meta ids of each response, as page bounds."""
    return id_bounds(meta(spark, data_dir))


META_ID_BOUNDS_SQL = """
SELECT request_id, arg_min(id1, seq) AS first_id1, arg_max(id2, seq) AS last_id2,
       CAST(count(DISTINCT seq) AS BIGINT) AS records
FROM meta_records GROUP BY request_id
"""


def session_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sessions paged a thousand at a time in store order, with each page's meta id bounds."""
    return pages(meta(spark, data_dir), 1000)


SESSION_PAGES_SQL = """
WITH s AS (SELECT session_id, min({'r': request_id, 's': seq, 'id1': id1}) AS f, max({'r': request_id, 's': seq, 'id2': id2}) AS l,
                  count(*) AS n FROM meta_records GROUP BY session_id),
r AS (SELECT *, row_number() OVER (ORDER BY f) AS rk FROM s)
SELECT CAST((rk - 1) // 1000 + 1 AS BIGINT) AS page, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(n) AS BIGINT) AS records, min(f).id1 AS first_id1, max(l).id2 AS last_id2
FROM r GROUP BY 1
"""
