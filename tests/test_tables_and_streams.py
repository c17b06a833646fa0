"""Restartable streams, order-independent merges, injected fetch transports and plan shape."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from metafold.functions import eq, exists
from metafold.jobs import counts, sessions, streams
from metafold.operators import session_maps, value_counts
from metafold.operators.runs import run_positions
from metafold.runtime import fresh_dir, read_table
from metafold.sources.remote import build_requests, fetch_requests
from metafold.streaming.streams import (
    alert_stream,
    meta_stream,
    read_alerts,
    read_counts,
    value_count_stream,
)


def _maps(df):
    return {r.session_id: dict(r.meta) for r in df.collect()}


@pytest.fixture(scope="module")
def meta(spark, odd):
    return spark.read.parquet(os.path.join(odd, "meta_records.parquet")).cache()


def _split(meta, n):
    """Deterministic split of the records into ``n`` parts, in no particular record order."""
    part = F.pmod(F.xxhash64("request_id", "seq", "key"), F.lit(n))
    return [meta.where(part == i) for i in range(n)]


def test_streaming_jobs_read_tables_of_part_files(spark, odd):
    folder = tempfile.mkdtemp(prefix="part-files-")
    for name in ("meta_records", "upstream_requests", "upstream_responses"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.stream_session_maps, streams.stream_value_counts, streams.stream_ingest_responses):
        want = sorted(str(r) for r in job(spark, odd).select(F.to_json(F.struct("*"))).collect())
        assert want and sorted(str(r) for r in job(spark, folder).select(F.to_json(F.struct("*"))).collect()) == want


def test_a_large_session_is_not_folded_where_it_was_joined(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sessions.lookup_sessions(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "_part" in joined


def test_value_count_stream_restarts(spark, meta):
    work = tempfile.mkdtemp(prefix="stream-counts-")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    parts = _split(meta, 2)
    parts[1].write.parquet(f"{src}/a")
    value_count_stream(spark, src + "/*", ["ip.src", "alias.host"], table, ckpt).awaitTermination()
    parts[0].write.parquet(f"{src}/b")
    value_count_stream(spark, src + "/*", ["ip.src", "alias.host"], table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_counts(spark, table).collect())
    want = sorted(tuple(r) for r in value_counts(meta, ["ip.src", "alias.host"]).collect())
    assert got == want


def test_fetch_with_injected_transport(spark):

    # Made-up store answers keyed by query text.
    def transport(verb, url, params, timeout):
        q = params.get("query")
        if q == "boom":
            raise ConnectionError("refused")
        if q == "flaky":
            return 500, "<html>error</html>"
        if q == "odd":
            return None, "body without a status"
        return 200, '{"results":{"fields":[]}}'

    reqs = spark.createDataFrame(
        [(1, "get", "u", {"msg": "query", "query": "ok"}), (2, "post", "u", {"msg": "query", "query": "flaky"}),
         (3, "put", "u", {"msg": "query", "query": "ok"}), (4, "GET", "u", {"msg": "query", "query": "boom"}),
         (5, "get", "u", {"msg": "query", "query": "odd"})],
        "request_id bigint, verb string, url string, params map<string,string>",
    )
    got = sorted((r.request_id, r.attempt, r.status, r.error is None) for r in fetch_requests(reqs, transport).collect())
    assert got == [(1, 1, 200, True), (2, 1, 500, True), (2, 2, 500, True), (3, 1, None, False),
                   (4, 1, None, False), (4, 2, None, False), (5, 1, None, False), (5, 2, None, False)]


def test_build_requests_writes_plain_decimal_ids(spark):
    ids = spark.createDataFrame([(0,), (2000000004501,), (9223372036854775807,)], "session_id bigint")
    got = sorted(r.query for r in build_requests(ids, "https://store.example/sdk").collect())
    assert got == ["select * where sessionid=0", "select * where sessionid=2000000004501",
                   "select * where sessionid=9223372036854775807"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_reach_the_scan_and_no_python_runs(spark, sf001):
    plan = _plan(counts.aggregate_values(spark, sf001))
    assert "PushedFilters: [IsNotNull(value), In(key, [action,direction,extension,service])" in plan
    assert "ReadSchema: struct<session_id:bigint,key:string,value:string>" in plan
    for job in (sessions.query_sessions, sessions.lookup_sessions, sessions.session_runs, counts.key_profile):
        p = _plan(job(spark, sf001))
        assert "Python" not in p and "ArrowEval" not in p and "MapInPandas" not in p


def test_windows_are_partitioned_below_one_response(spark, sf001):
    # The run folds read these positions back from a table, so the windows are in its plan.
    plan = _plan(run_positions(read_table(spark, sf001, "meta_records")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    per_record = [w for w in windows if "lag(session_id" in w]
    assert per_record and all("_bucket" in w for w in per_record)


def test_key_clustered_meta_table_gives_the_same_answers(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    from metafold.jobs import conditions as C
    from metafold.operators import aggregate_values
    from metafold.sources.sinks import write_meta_table

    meta = spark.read.parquet(os.path.join(sf001, "meta_records.parquet"))
    path = fresh_dir(spark, "test_layout")
    write_meta_table(meta, path, partitions=8)
    clustered = spark.read.parquet(path)
    assert sorted(clustered.collect()) == sorted(meta.collect())
    a = sorted(aggregate_values(meta, ["ip.src"], C.INBOUND_PHP_POSTS, 100).collect())
    b = sorted(aggregate_values(clustered, ["ip.src"], C.INBOUND_PHP_POSTS, 100).collect())
    assert a == b
    ranges = []
    for f in glob.glob(f"{path}/*.parquet"):
        md = pq.ParquetFile(f).metadata
        col = md.schema.names.index("key")
        for i in range(md.num_row_groups):
            st = md.row_group(i).column(col).statistics
            ranges.append((st.min, st.max))
    assert len({lo for lo, _ in ranges}) > 1


def test_alerts_come_once_whatever_the_order(spark, tmp_path):
    cond = (eq("a", "1") | eq("b", "1")) & exists("c")
    schema = "request_id bigint, seq bigint, session_id bigint, key string, value string, id1 bigint, id2 bigint"
    # Made-up records in four deliveries: (session, key, value, meta id).
    deliveries = [
        [(1, "c", "x", 9), (2, "a", "1", 5), (2, "c", None, 1), (3, "b", "1", 4), (3, "c", "y", 6), (4, "a", "2", 1), (4, "c", "z", 2)],
        [(1, "b", "1", 12), (2, "c", "x", 3), (3, "a", "1", 8)],
        [(1, "a", "1", 10), (3, "c", "y", 6), (1, "b", "1", 12)],
        [(3, "b", "1", 4)],
    ]
    want = [{3: 6}, {1: 12, 2: 5, 3: 6}, {1: 10, 2: 5, 3: 6}, {1: 10, 2: 5, 3: 6}]
    for i, (rows, alerts) in enumerate(zip(deliveries, want, strict=True)):
        spark.createDataFrame([(i, n, s, k, v, m, m) for n, (s, k, v, m) in enumerate(rows)], schema).write.parquet(f"{tmp_path}/in/{i}")
        alert_stream(meta_stream(spark, f"{tmp_path}/in/*"), cond, f"{tmp_path}/alerts", f"{tmp_path}/state").awaitTermination()
        assert {r.session_id: r.complete_id1 for r in read_alerts(spark, f"{tmp_path}/alerts").collect()} == alerts
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 4  # three alerts, and one with a lower id
