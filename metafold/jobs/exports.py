"""Export jobs: the session table by day, and sessions and value counts as JSON objects, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metafold.jobs import conditions as C
from metafold.jobs.sessions import NON_NULL_CTE, meta
from metafold.operators import aggregate_values
from metafold.plans.session_parts import write_session_parts
from metafold.plans.session_table import publish_by_day, session_table
from metafold.runtime import fresh_dir, write_parquet
from metafold.sources.sinks import sessions_json, value_counts_json, write_json_lines


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(spark, name)
    objects = write_parquet(df, f"{folder}/objects")
    write_json_lines(objects, f"{folder}/lines")
    return objects


def export_sessions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every session as a JSON object of its last values and returns ``(session_id, json)``."""
    return _written(spark, sessions_json(meta(spark, data_dir)), "export_sessions_json")


def export_value_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the top 100 ``ip.src`` counts of inbound PHP posts as JSON objects and returns them."""
    counts = aggregate_values(meta(spark, data_dir), ["ip.src"], C.INBOUND_PHP_POSTS, size=100)
    return _written(spark, value_counts_json(counts, "ip.src"), "export_value_counts_json")


def publish_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the table that analysts query, one row per session, and returns it."""
    table = session_table(meta(spark, data_dir), ["service"], ["ip.src", "ip.dst", "action", "alias.host", "user.src"])
    return publish_by_day(table, fresh_dir(spark, "publish_session_table"))


def _list_sql(key: str, value: str = "value") -> str:
    return f"coalesce(list({value} ORDER BY request_id, seq) FILTER (WHERE key = '{key}' AND {value} IS NOT NULL), [])"


_INTEGER_SQL = "CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END"

PUBLISH_SESSION_TABLE_SQL = f"""
WITH {NON_NULL_CTE},
once AS (SELECT * FROM nn QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY request_id, seq) = 1),
timed AS (SELECT *, CASE WHEN key = 'time' THEN {_INTEGER_SQL} END AS t FROM once),
s AS (
  SELECT session_id, make_timestamp(min(t) FILTER (WHERE t BETWEEN 0 AND 253402300799) * 1000000) AS start,
         {_list_sql("service", _INTEGER_SQL)} AS service, {_list_sql("ip.src")} AS ip_src, {_list_sql("ip.dst")} AS ip_dst,
         {_list_sql("action")} AS action, {_list_sql("alias.host")} AS alias_host, {_list_sql("user.src")} AS user_src
  FROM timed GROUP BY session_id)
SELECT session_id, start, CAST(start AS DATE), service, ip_src, ip_dst, action, alias_host, user_src FROM s
"""


def session_lists_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session's values as lists, one part per key and response, from a table stored by session id."""
    return spark.table(write_session_parts(meta(spark, data_dir)))


SESSION_LISTS_IN_PARTS_SQL = f"""
WITH {NON_NULL_CTE}
SELECT session_id, key, request_id, list(value ORDER BY seq) FROM nn GROUP BY session_id, key, request_id
"""
