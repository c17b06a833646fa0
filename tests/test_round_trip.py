"""Encoding meta records as store bodies and decoding them gives the records back."""

import os

import pytest

from metafold.operators import fold_sessions, session_runs
from metafold.sources.responses import decode_query_responses
from tests import bruteforce as ref


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_of_encoded_records_is_identity(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(path, "meta_records.parquet")).collect()]
    once = {(r["request_id"], r["seq"]): r for r in rows}
    bodies = ref.encode(list(once.values()))
    requests = spark.createDataFrame(
        [(rid, "query", "select *", "u") for rid in bodies], "request_id bigint, msg string, query string, url string"
    )
    responses = spark.createDataFrame(
        [(rid, 1, 200, b, None) for rid, b in bodies.items()],
        "request_id bigint, attempt int, status int, body string, error string",
    )
    meta, quarantine = decode_query_responses(requests, responses)
    assert quarantine.count() == 0
    got = sorted((r.request_id, r.id1, r.session_id, r.key, r.value) for r in meta.collect())
    want = sorted(
        (r["request_id"], r["id1"], r["session_id"], r["key"], r["value"])
        for r in once.values()
        if r["value"] is not None
    )
    assert got == want
    # Decoding renumbers positions but keeps their order within each response.
    order = {}
    for r in meta.orderBy("request_id", "seq").collect():
        order.setdefault(r.request_id, []).append(r.id1)
    for rid, ids in order.items():
        src = [r["id1"] for r in sorted(once.values(), key=lambda r: r["seq"]) if r["request_id"] == rid and r["value"] is not None]
        assert ids == src


def test_last_value_pivot_equals_run_fold_on_contiguous_sessions(spark):
    schema = "request_id bigint, seq bigint, session_id bigint, key string, value string, id1 bigint, id2 bigint"
    rows = []
    for sid in range(6):
        for j, (k, v) in enumerate([("ip.src", f"10.0.0.{sid}"), ("action", "GET"), ("action", f"POST{sid}")]):
            seq = sid * 3 + j
            rows.append((0, seq, sid, k, v, seq, seq))
    meta = spark.createDataFrame(rows, schema)
    pivot = {r.session_id: (r.ip_src, r.action) for r in fold_sessions(meta, ["ip.src", "action"], all_sessions=True).collect()}
    runs = {r.session_id: (r.meta.get("ip.src"), r.meta.get("action")) for r in session_runs(meta).collect()}
    assert pivot == runs
    assert pivot[3] == ("10.0.0.3", "POST3")
