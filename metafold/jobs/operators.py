"""Jobs that run one building block each over the stored tables.

They double as examples of the operator API; each reads whole tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.predicates import eq
from metafold.functions.values import underscore_name
from metafold.jobs import conditions as C
from metafold.jobs.sessions import INBOUND_PHP_POSTS_HAVING, LAST_VALUE_CTE, NON_NULL_CTE, OUTBOUND_SINCE_2020_HAVING, meta
from metafold.operators import (
    carry_forward,
    fold_sessions,
    hydrate,
    matching_sessions,
    query_sessions,
    session_ids_from_records,
    session_maps as maps_of,
    top_values as top_per_key,
    value_counts as count_values,
)
from metafold.runtime import read_table
from metafold.sources.lines import load_meta_lines
from metafold.sources.responses import decode_query_responses, decode_value_responses

# Keys the stored bulk selects ask for.
BULK_KEYS = ["sessionid", "time", "ip.src", "ip.dst", "direction", "service", "action", "extension", "alias.host"]


def scan_query_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query responses decoded to meta records in body order."""
    meta_rows, _ = decode_query_responses(
        read_table(spark, data_dir, "upstream_requests"), read_table(spark, data_dir, "upstream_responses")
    )
    return meta_rows


def scan_values_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values responses decoded to ``(request_id, pos, key, value, count)``."""
    counts, _ = decode_value_responses(
        read_table(spark, data_dir, "upstream_requests"), read_table(spark, data_dir, "upstream_responses")
    )
    return counts


def scan_meta_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported JSON lines as meta records with an explicit schema, ordered by meta id."""
    rows, _ = load_meta_lines(read_table(spark, data_dir, "meta_lines"))
    return rows.select(
        F.lit(0).cast("bigint").alias("request_id"),
        F.col("id1").alias("seq"),
        "session_id",
        "key",
        "value",
        "id1",
        "id2",
    )


def select_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``select <bulk keys> where service=53 || extension="php"``: wide rows, last value wins."""
    return fold_sessions(meta(spark, data_dir), BULK_KEYS, "last", where=C.DNS_OR_PHP)


SELECT_KEYS_SQL = (
    f"WITH {NON_NULL_CTE}, {LAST_VALUE_CTE}, m AS (SELECT session_id FROM nn GROUP BY session_id HAVING "
    "bool_or(key = 'service' AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS HUGEINT) = 53) "
    "OR bool_or(key = 'extension' AND value = 'php')) SELECT m.session_id, "
    + ", ".join(f"max(CASE WHEN key = '{k}' THEN value END) AS {k.replace('.', '_')}" for k in BULK_KEYS)
    + " FROM m LEFT JOIN last USING (session_id) GROUP BY m.session_id"
)


def filter_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound sessions (``direction="inbound"``)."""
    return matching_sessions(meta(spark, data_dir), eq("direction", "inbound"))


FILTER_EQ_SQL = f"""
WITH {NON_NULL_CTE} SELECT session_id FROM nn GROUP BY session_id HAVING bool_or(key = 'direction' AND value = 'inbound')
"""


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions matching all four terms of the inbound PHP post condition."""
    return matching_sessions(meta(spark, data_dir), C.INBOUND_PHP_POSTS)


FILTER_AND_SQL = f"WITH {NON_NULL_CTE} SELECT session_id FROM nn GROUP BY session_id HAVING {INBOUND_PHP_POSTS_HAVING}"


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named by the ``sessionid`` records of sessions from the busiest source address."""
    m = meta(spark, data_dir)
    return session_ids_from_records(hydrate(m, matching_sessions(m, C.BUSIEST_SOURCE)))


SESSION_IDS_SQL = f"""
WITH {NON_NULL_CTE},
m AS (SELECT session_id FROM nn GROUP BY session_id HAVING bool_or(key = 'ip.src' AND value = '10.20.0.5'))
SELECT DISTINCT CAST(value AS BIGINT) AS session_id FROM nn
WHERE key = 'sessionid' AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
  AND session_id IN (SELECT session_id FROM m)
"""


def hydrate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record (NULL values included) of the outbound PHP post sessions since 2020."""
    m = meta(spark, data_dir)
    return hydrate(m, matching_sessions(m, C.OUTBOUND_PHP_POSTS_SINCE_2020))


HYDRATE_SESSIONS_SQL = f"""
WITH {NON_NULL_CTE},
m AS (SELECT session_id FROM nn GROUP BY session_id HAVING {OUTBOUND_SINCE_2020_HAVING})
SELECT session_id, request_id, seq, key, value, id1, id2 FROM meta_records WHERE session_id IN (SELECT session_id FROM m)
"""


def normalize_key_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct key with its column name (dots become underscores)."""
    return meta(spark, data_dir).select("key").distinct().withColumn("column", underscore_name("key"))


NORMALIZE_KEY_NAMES_SQL = "SELECT DISTINCT key, replace(key, '.', '_') AS \"column\" FROM meta_records"


def pivot_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per session, last value of ``ip.src``, ``action``, ``service`` and ``time``."""
    return fold_sessions(meta(spark, data_dir), ["ip.src", "action", "service", "time"], "last", all_sessions=True)


PIVOT_LAST_SQL = f"""
WITH {NON_NULL_CTE}, {LAST_VALUE_CTE}
SELECT session_id,
  max(CASE WHEN key = 'ip.src' THEN value END) AS ip_src,
  max(CASE WHEN key = 'action' THEN value END) AS action,
  max(CASE WHEN key = 'service' THEN value END) AS service,
  max(CASE WHEN key = 'time' THEN value END) AS time
FROM last GROUP BY session_id
"""


def pivot_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per session with every ``action``, ``alias.host`` and ``ip.src`` value in record order."""
    return fold_sessions(meta(spark, data_dir), ["action", "alias.host", "ip.src"], "all", all_sessions=True)


PIVOT_COLLECT_SQL = f"""
WITH {NON_NULL_CTE}
SELECT session_id,
  coalesce(list(value ORDER BY request_id, seq) FILTER (WHERE key = 'action'), []) AS action,
  coalesce(list(value ORDER BY request_id, seq) FILTER (WHERE key = 'alias.host'), []) AS alias_host,
  coalesce(list(value ORDER BY request_id, seq) FILTER (WHERE key = 'ip.src'), []) AS ip_src
FROM nn GROUP BY session_id
"""


def session_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map of last values per session, key names as stored."""
    return maps_of(meta(spark, data_dir))


SESSION_MAPS_SQL = f"""
WITH {NON_NULL_CTE}, {LAST_VALUE_CTE}
SELECT session_id, map_from_entries(list({{'k': key, 'v': value}})) AS meta FROM last GROUP BY session_id
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per ``alias.host`` value, over all sessions."""
    return count_values(meta(spark, data_dir), ["alias.host"]).select("key", "value", F.col("count").cast("bigint"))


VALUE_COUNTS_SQL = f"""
WITH {NON_NULL_CTE}
SELECT key, value, CAST(count(DISTINCT session_id) AS BIGINT) AS count FROM nn WHERE key = 'alias.host'
GROUP BY key, value
"""


def value_counts_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per value of ``ip.src``, ``alias.host`` and ``action``, each key on its own."""
    return count_values(meta(spark, data_dir), ["ip.src", "alias.host", "action"]).select(
        "key", "value", F.col("count").cast("bigint")
    )


VALUE_COUNTS_MULTI_SQL = f"""
WITH {NON_NULL_CTE}
SELECT key, value, CAST(count(DISTINCT session_id) AS BIGINT) AS count FROM nn
WHERE key IN ('ip.src', 'alias.host', 'action') GROUP BY key, value
"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 values seen in the most sessions for each of four keys, ties to the smaller value."""
    counts = count_values(meta(spark, data_dir), ["ip.src", "alias.host", "action", "service"])
    return top_per_key(counts, 20).select("key", "value", F.col("count").cast("bigint"))


TOP_VALUES_SQL = f"""
WITH {NON_NULL_CTE},
c AS (SELECT key, value, CAST(count(DISTINCT session_id) AS BIGINT) AS count FROM nn
      WHERE key IN ('ip.src', 'alias.host', 'action', 'service') GROUP BY key, value)
SELECT key, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY count DESC, value) AS rn FROM c) WHERE rn <= 20
"""


def limit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1000 DNS or PHP sessions in store order, with ``ip.src``, ``service`` and ``extension``."""
    return query_sessions(meta(spark, data_dir), ["ip.src", "service", "extension"], C.DNS_OR_PHP, limit=1000)


LIMIT_SESSIONS_SQL = f"""
WITH {NON_NULL_CTE},
s AS (
  SELECT session_id, min({{'r': request_id, 's': seq}}) AS first_rec,
         arg_max(CASE WHEN key = 'ip.src' THEN value END, CASE WHEN key = 'ip.src' THEN {{'r': request_id, 's': seq}} END) AS ip_src,
         arg_max(CASE WHEN key = 'service' THEN value END, CASE WHEN key = 'service' THEN {{'r': request_id, 's': seq}} END) AS service,
         arg_max(CASE WHEN key = 'extension' THEN value END, CASE WHEN key = 'extension' THEN {{'r': request_id, 's': seq}} END) AS extension
  FROM nn GROUP BY session_id
  HAVING bool_or(key = 'service' AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS HUGEINT) = 53)
      OR bool_or(key = 'extension' AND value = 'php'))
SELECT session_id, ip_src, service, extension FROM s ORDER BY first_rec LIMIT 1000
"""


def carry_forward_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of each response with keys inherited from earlier runs."""
    return carry_forward(meta(spark, data_dir))
