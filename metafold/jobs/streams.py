"""Streaming and table-maintenance jobs: each runs to the end of the available input.

The ``*`` after a table's name lets a stream read it whether it is a single
file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metafold.jobs import conditions
from metafold.jobs.sessions import NON_NULL_CTE
from metafold.plans.ingest import read_ingested
from metafold.plans.upsert import SessionMapTable
from metafold.runtime import fresh_dir, read_table
from metafold.streaming.streams import (
    alert_stream,
    ingest_response_stream,
    meta_stream,
    read_alerts,
    read_counts,
    session_map_stream,
    value_count_stream,
)


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodes fetch results as a stream into a meta table and returns its final rows."""
    requests = read_table(spark, data_dir, "upstream_requests")
    work = fresh_dir(spark, "stream_ingest_responses")
    query = ingest_response_stream(
        requests, f"{data_dir}/upstream_responses.parquet*", f"{work}/table", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return read_ingested(spark, f"{work}/table", "rows", "query")


def stream_session_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains session maps from streamed meta records and returns the final maps."""
    work = fresh_dir(spark, "stream_session_maps")
    query = session_map_stream(
        spark, f"{data_dir}/meta_records.parquet*", f"{work}/table", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return SessionMapTable(spark, f"{work}/table").maps()


def stream_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-session counts of ``ip.src`` and ``alias.host`` values from streamed records."""
    work = fresh_dir(spark, "stream_value_counts")
    query = value_count_stream(
        spark,
        f"{data_dir}/meta_records.parquet*",
        ["ip.src", "alias.host"],
        f"{work}/table",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return read_counts(spark, f"{work}/table")


def upsert_session_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the meta table into a session-map table and returns the maps."""
    table = SessionMapTable(spark, fresh_dir(spark, "upsert_session_maps"))
    table.merge(read_table(spark, data_dir, "meta_records"))
    return table.maps()


def stream_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows the meta records and reports each inbound PHP post session once, with the record that completed it."""
    work = fresh_dir(spark, "stream_session_alerts")
    records = meta_stream(spark, f"{data_dir}/meta_records.parquet*")
    alert_stream(records, conditions.INBOUND_PHP_POSTS, f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{work}/alerts")


STREAM_SESSION_ALERTS_SQL = f"""
WITH {NON_NULL_CTE}, hits AS (
  SELECT session_id,
         min(id1) FILTER (WHERE key = 'direction' AND value = 'inbound') AS a,
         min(id1) FILTER (WHERE key = 'service' AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS HUGEINT) = 80) AS b,
         min(id1) FILTER (WHERE key = 'action' AND value = 'POST') AS c,
         min(id1) FILTER (WHERE key = 'extension' AND value = 'php') AS d
  FROM nn GROUP BY session_id)
SELECT session_id, greatest(a, b, c, d) FROM hits WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
"""
