"""Jobs that prepare or send requests to the remote session store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.jobs import conditions as C
from metafold.jobs.sessions import meta
from metafold.operators import matching_sessions
from metafold.plans.session_table import publish_by_day
from metafold.plans.store_copy import copy_pages, read_copy, with_session_day
from metafold.runtime import fresh_dir, write_parquet
from metafold.sources.remote import Transport
from metafold.sources.remote import build_requests as per_session_requests
from metafold.sources.store import read_store

# Endpoint of the session store's SDK used for per-session fetches.
STORE_URL = "https://store.example/sdk"


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One per-session fetch request for every endpoint session (phase two of a lookup)."""
    ids = matching_sessions(meta(spark, data_dir), C.ENDPOINT)
    return per_session_requests(ids, STORE_URL)


BUILD_REQUESTS_SQL = """
SELECT session_id, 'get' AS verb, 'https://store.example/sdk' AS url,
       'select * where sessionid=' || CAST(session_id AS VARCHAR) AS query
FROM meta_records WHERE value IS NOT NULL GROUP BY session_id
HAVING bool_or(key = 'device.type' AND value = 'endpoint')
"""


def copy_store_by_day(spark: SparkSession, url: str, transport: Transport, **options) -> DataFrame:
    """Copies a whole store page after page, and returns its records from a table stored by UTC day."""
    work = fresh_dir(spark, "copy_store")
    copy_pages(spark, url, f"{work}/copy", transport, **options)
    records = write_parquet(read_copy(spark, f"{work}/copy"), f"{work}/records")  # decoded once; the days need them twice
    return publish_by_day(with_session_day(records), f"{work}/table")


def long_command_lines(spark: SparkSession, store: str, min_chars: int = 1000) -> DataFrame:
    """Command lines of more than ``min_chars`` characters in the endpoint sessions of a registered store."""
    lines = read_store(spark, store, where=C.ENDPOINT, keys=["param.src", "param.dst"])
    return lines.where(F.length("value") > min_chars).select("session_id", "key", "value").distinct()
