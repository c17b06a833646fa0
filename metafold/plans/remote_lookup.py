"""The two-phase lookup against the remote session store.

Phase one sends id queries (``select sessionid where ...``) and decodes the
returned ids; phase two sends one ``select * where sessionid=N`` per id from
executors and folds the returned records into per-key lists.  Ids never pass
through the driver, and each phase's raw responses are saved once, so later
actions decode the saved copy instead of calling the store again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.operators.sessions import session_lists
from metafold.sources.remote import Transport, build_requests, fetch_query
from metafold.sources.responses import latest_attempts, lookup_ids, parse_bodies, records_to_meta, wire_records


def remote_lookup(
    id_queries: DataFrame,
    work_dir: str,
    transport: Transport | None = None,
    **fetch_options,
) -> DataFrame:
    """``(session_id, meta)`` with every record of the sessions the id queries return.

    ``id_queries`` has ``request_id, url, query``; each query should select
    ``sessionid``.  Per-session fetches go to the url of the (smallest) lookup
    that returned the id.
    """
    spark = id_queries.sparkSession
    lookups = id_queries.select("request_id", "url", "query", F.lit("query").alias("msg"))
    fetch_query(lookups, None, transport, **fetch_options).write.parquet(f"{work_dir}/ids")
    first = spark.read.parquet(f"{work_dir}/ids")
    ids = lookup_ids(lookups, first).groupBy("session_id").agg(F.min("url").alias("url"))
    per_session = build_requests(ids).withColumn("request_id", F.col("session_id"))
    fetch_query(per_session, None, transport, **fetch_options).write.parquet(f"{work_dir}/sessions")
    second = spark.read.parquet(f"{work_dir}/sessions")
    meta, _ = records_to_meta(wire_records(parse_bodies(latest_attempts(second))))
    return session_lists(meta)
