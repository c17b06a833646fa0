"""Counting jobs over the stored meta table: value counts, key profiles and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.jobs import conditions as C
from metafold.jobs.sessions import INBOUND_PHP_POSTS_HAVING, NON_NULL_CTE, meta
from metafold.operators import (
    aggregate_values as aggregate,
    approx_distinct_values,
    approx_top_values as approx_top,
    approx_value_sessions,
    count_by_key as count_keys,
    key_profile as profile_keys,
    value_counts,
)


def aggregate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most common ``ip.src`` values over inbound PHP post sessions (distinct sessions)."""
    return aggregate(meta(spark, data_dir), ["ip.src"], C.INBOUND_PHP_POSTS, size=100)


AGGREGATE_VALUES_SQL = f"""
WITH {NON_NULL_CTE},
m AS (SELECT session_id FROM nn GROUP BY session_id HAVING {INBOUND_PHP_POSTS_HAVING})
SELECT 'ip.src' AS key, value, CAST(count(DISTINCT session_id) AS BIGINT) AS count
FROM nn WHERE key = 'ip.src' AND session_id IN (SELECT session_id FROM m)
GROUP BY value ORDER BY count DESC, value LIMIT 100
"""


def aggregate_values_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 values of user, file and host keys over endpoint sessions with an action, per key."""
    return aggregate(
        meta(spark, data_dir), ["user.src", "filename.src", "alias.host"], C.ENDPOINT_WITH_ACTION, size=20
    )


AGGREGATE_VALUES_MULTI_SQL = f"""
WITH {NON_NULL_CTE},
m AS (SELECT session_id FROM nn GROUP BY session_id
      HAVING bool_or(key = 'device.type' AND value = 'endpoint') AND bool_or(key = 'action')),
c AS (SELECT key, value, CAST(count(DISTINCT session_id) AS BIGINT) AS count FROM nn
      WHERE key IN ('user.src', 'filename.src', 'alias.host') AND session_id IN (SELECT session_id FROM m)
      GROUP BY key, value)
SELECT key, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY count DESC, value) AS rn FROM c) WHERE rn <= 20
"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL meta records per key name."""
    return count_keys(meta(spark, data_dir)).select("key", F.col("count").cast("bigint"))


COUNT_BY_KEY_SQL = f"WITH {NON_NULL_CTE} SELECT key, CAST(count(*) AS BIGINT) AS count FROM nn GROUP BY key"


def value_counts_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``alias.host`` values counted by records rather than sessions."""
    return value_counts(meta(spark, data_dir), ["alias.host"], unit="records").select(
        "key", "value", F.col("count").cast("bigint")
    )


VALUE_COUNTS_RECORDS_SQL = f"""
WITH {NON_NULL_CTE}
SELECT key, value, CAST(count(*) AS BIGINT) AS count FROM nn WHERE key = 'alias.host' GROUP BY key, value
"""


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: records, sessions, distinct values and integer-text records."""
    return profile_keys(meta(spark, data_dir))


KEY_PROFILE_SQL = f"""
WITH {NON_NULL_CTE}
SELECT key, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+')) AS BIGINT) AS integer_values
FROM nn GROUP BY key
"""


def approx_distinct_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per key (within a few percent), to size pivots and counts."""
    return approx_distinct_values(meta(spark, data_dir))


def approx_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions for every ``alias.host`` value (exact, which beats a per-value sketch here)."""
    return approx_value_sessions(meta(spark, data_dir), "alias.host")


APPROX_VALUE_COUNTS_SQL = f"""
WITH {NON_NULL_CTE}
SELECT key, value, CAST(count(DISTINCT session_id) AS DOUBLE) AS sessions FROM nn
WHERE key = 'alias.host' GROUP BY key, value
"""


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 ``ip.src`` values seen in the most sessions, recounting only the likely candidates."""
    return approx_top(meta(spark, data_dir), "ip.src", 100)


APPROX_TOP_VALUES_SQL = f"""
WITH {NON_NULL_CTE}
SELECT 'ip.src' AS key, value, CAST(count(DISTINCT session_id) AS DOUBLE) AS count
FROM nn WHERE key = 'ip.src' GROUP BY value ORDER BY count(DISTINCT session_id) DESC, value LIMIT 100
"""
