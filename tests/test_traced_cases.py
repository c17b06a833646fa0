"""Hand-traced behaviour on one small response, plus edge cases of decoding and folding."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from metafold.functions import eq, eq_int, exists, time_between
from metafold.operators import (
    carry_forward,
    collapse_response,
    count_by_key,
    fold_sessions,
    matching_sessions,
    meta_pairs,
    pivot_collect,
    pivot_first,
    pivot_last,
    query_sessions,
    session_maps,
    session_runs,
    top_values,
    value_counts,
)
from metafold.sources.responses import decode_query_responses, decode_value_responses

# A made-up response: a repeated key (action), a session (7) that crosses
# envelopes and comes back after session 8, and a last session (9).
BODY = json.dumps(
    [
        {"flags": 0, "results": {"fields": [
            {"id1": 1, "id2": 1, "group": 7, "type": "ip.src", "value": "10.0.0.1"},
            {"id1": 2, "id2": 2, "group": 7, "type": "action", "value": "GET"},
            {"id1": 3, "id2": 3, "group": 7, "type": "action", "value": "POST"},
            {"id1": 4, "id2": 4, "group": 8, "type": "ip.src", "value": "10.0.0.2"}]}},
        {"flags": 0, "results": {"fields": [
            {"id1": 5, "id2": 5, "group": 8, "type": "service", "value": 80},
            {"id1": 6, "id2": 6, "group": 7, "type": "time", "value": 1577836800},
            {"id1": 7, "id2": 7, "group": 9, "type": "ip.src", "value": "10.0.0.3"}]}},
    ]
)

REQ_SCHEMA = "request_id bigint, msg string, query string, url string"
RESP_SCHEMA = "request_id bigint, attempt int, status int, body string, error string"


def decode(spark, bodies):
    reqs = spark.createDataFrame([(i, "query", "select *", "u") for i in range(len(bodies))], REQ_SCHEMA)
    resps = spark.createDataFrame([(i, 1, 200, b, None) for i, b in enumerate(bodies)], RESP_SCHEMA)
    return decode_query_responses(reqs, resps)


@pytest.fixture(scope="module")
def meta(spark):
    rows, quarantine = decode(spark, [BODY])
    assert quarantine.count() == 0
    return rows.cache()


def test_decoding_orders_records_and_keeps_number_text(meta):
    got = [(r.seq, r.session_id, r.key, r.value) for r in meta.orderBy("seq").collect()]
    assert got[4] == ((1 << 32) + 0, 8, "service", "80")
    assert got[5][3] == "1577836800"
    assert [r[1] for r in got] == [7, 7, 7, 8, 8, 7, 9]


def test_session_runs_emit_every_run(meta):
    got = {(r.run, r.session_id): dict(r.meta) for r in session_runs(meta).collect()}
    assert got == {
        (1, 7): {"ip.src": "10.0.0.1", "action": "POST"},
        (2, 8): {"ip.src": "10.0.0.2", "service": "80"},
        (3, 7): {"time": "1577836800"},
        (4, 9): {"ip.src": "10.0.0.3"},
    }


def test_carry_forward_inherits_earlier_keys(meta):
    got = {r.run: (r.session_id, dict(r.meta)) for r in carry_forward(meta).collect()}
    assert got[1] == (7, {"ip.src": "10.0.0.1", "action": "POST"})
    assert got[2] == (8, {"ip.src": "10.0.0.2", "action": "POST", "service": "80"})
    assert got[3] == (7, {"ip.src": "10.0.0.2", "action": "POST", "service": "80", "time": "1577836800"})
    assert got[4] == (9, {"ip.src": "10.0.0.3", "action": "POST", "service": "80", "time": "1577836800"})


def test_pivots_last_first_and_all(meta):
    keys = ["action", "ip.src", "service", "time"]
    last = {r.session_id: tuple(r)[1:] for r in pivot_last(meta, keys).collect()}
    assert last == {
        7: ("POST", "10.0.0.1", None, "1577836800"),
        8: (None, "10.0.0.2", "80", None),
        9: (None, "10.0.0.3", None, None),
    }
    first = {r.session_id: r.action for r in pivot_first(meta, keys).collect()}
    assert first[7] == "GET"
    lists = {r.session_id: r.action for r in pivot_collect(meta, keys, all_sessions=True).collect()}
    assert lists == {7: ["GET", "POST"], 8: [], 9: []}


def test_collapse_pairs_and_key_counts(meta):
    (row,) = collapse_response(meta).collect()
    assert dict(row.meta) == {"ip.src": "10.0.0.3", "action": "POST", "service": "80", "time": "1577836800"}
    assert meta_pairs(meta).count() == 7
    counts = {r.key: r["count"] for r in count_by_key(meta).collect()}
    assert counts == {"ip.src": 3, "action": 2, "service": 1, "time": 1}


def test_predicates_any_value_of_a_repeated_key(meta):
    def ids(cond):
        return sorted(r.session_id for r in matching_sessions(meta, cond).collect())

    assert ids(eq("action", "GET")) == [7]
    assert ids(eq("action", "get")) == []
    assert ids(eq("action", "get", ignore_case=True)) == [7]
    assert ids(eq_int("service", 80) | eq("ip.src", "10.0.0.3")) == [8, 9]
    assert ids(exists("action") & exists("time")) == [7]
    assert ids(time_between(1577836800, 1577836800)) == [7]
    assert ids(time_between(hi=1577836799)) == []


def test_value_counts_and_ties(spark):
    rows = [(s, "ip.src", v) for s, v in [(1, "b"), (2, "a"), (3, "c"), (3, "c"), (4, "c")]]
    m = spark.createDataFrame(
        [(0, i, s, k, v, i, i) for i, (s, k, v) in enumerate(rows)],
        "request_id bigint, seq bigint, session_id bigint, key string, value string, id1 bigint, id2 bigint",
    )
    got = [(r.value, r["count"]) for r in top_values(value_counts(m, ["ip.src"]), 2).orderBy(F.desc("count"), "value").collect()]
    assert got == [("c", 2), ("a", 1)]
    by_records = {r.value: r["count"] for r in value_counts(m, ["ip.src"], unit="records").collect()}
    assert by_records["c"] == 3


def test_bad_arguments_raise(meta):
    with pytest.raises(ValueError):
        query_sessions(meta, [], eq("a", "b"))
    with pytest.raises(ValueError):
        query_sessions(meta, ["ip.src"], None)
    with pytest.raises(ValueError):
        top_values(meta, 0)
    with pytest.raises(ValueError):
        fold_sessions(meta, ["a.b", "a_b"])


def test_folds_give_typed_columns(spark):
    values = [("service", "80"), ("service", " 443"), ("time", "1577836800"), ("size", "1.5"), ("note", "x")]
    m = spark.createDataFrame(
        [(0, i, 1, k, v) for i, (k, v) in enumerate(values)] + [(0, 9, 2, "note", "y")],
        "request_id bigint, seq bigint, session_id bigint, key string, value string",
    )
    types = {"service": "bigint", "time": "timestamp", "size": "double"}
    new_year = dt.datetime(2020, 1, 1)
    first = fold_sessions(m, list(types), "first", all_sessions=True, types=types).orderBy("session_id")
    assert [tuple(r) for r in first.collect()] == [(1, 80, new_year, 1.5), (2, None, None, None)]
    every = fold_sessions(m, ["service"], "all", types={"service": "bigint"})
    assert [tuple(r) for r in every.collect()] == [(1, [80, None])]
    last = query_sessions(m, list(types), exists("note"), types=types)
    assert sorted(tuple(r) for r in last.collect())[0] == (1, None, new_year, 1.5)
    with pytest.raises(ValueError):
        fold_sessions(m, ["service"], types={"size": "double"})


def test_query_sessions_limits_in_store_order(meta):
    got = [r.session_id for r in query_sessions(meta, ["ip.src"], exists("ip.src"), limit=2).collect()]
    assert sorted(got) == [7, 8]
    assert query_sessions(meta, ["ip.src"], exists("ip.src"), limit=0).count() == 0
    assert query_sessions(meta, ["ip.src"], exists("ip.src"), limit=None).count() == 3


@pytest.mark.parametrize(
    "body,rows,bad",
    [
        ('{"flags":0,"results":{"fields":[{"id1":1,"id2":1,"group":"7","type":"a","value":"x"}]}}', 1, 0),
        ("[]", 0, 0),
        ('{"flags":1}', 0, 0),
        ('{"results":{"fields":[]}}', 0, 0),
        ("{oops", 0, 1),
        ("42", 0, 1),
        ('[{"flags":0,"results":{"fields":[{"id1":1,"id2":1,"group":0,"type":"a","value":null}]}}]', 0, 0),
        ('[{"flags":0,"results":{"fields":[{"id1":1,"id2":1,"group":"x","type":"a","value":"v"}]}}]', 0, 1),
    ],
)
def test_decoding_edge_cases(spark, body, rows, bad):
    meta, quarantine = decode(spark, [body])
    assert meta.count() == rows
    assert quarantine.count() == bad


def test_group_zero_is_an_ordinary_session(spark):
    meta, _ = decode(spark, ['{"results":{"fields":[{"id1":1,"id2":1,"group":0,"type":"a","value":"v"}]}}'])
    assert [r.session_id for r in session_maps(meta).collect()] == [0]


def test_values_response_rows_stand_alone(spark):
    body = json.dumps({"results": {"fields": [
        {"type": "ip.src", "value": "10.0.0.1", "count": 5},
        {"type": "ip.src", "value": "10.0.0.2", "count": 3},
        {"type": "service", "value": 80, "count": 8}]}})
    reqs = spark.createDataFrame([(1, "values", None, "u")], REQ_SCHEMA)
    resps = spark.createDataFrame([(1, 1, 200, body, None)], RESP_SCHEMA)
    counts, bad = decode_value_responses(reqs, resps)
    got = sorted(tuple(r) for r in counts.collect())
    assert got == [(1, 0, "ip.src", "10.0.0.1", 5), (1, 1, "ip.src", "10.0.0.2", 3), (1, 2, "service", "80", 8)]
    assert bad.count() == 0


def test_epoch_text_to_timestamp_ignores_session_zone(spark):
    from metafold.functions import epoch_to_timestamp

    df = spark.createDataFrame([("1577836800",), ("x",), ("",), ("2026-mar-05 10:00:00",), ("99999999999999999999",)], "t string")
    got = [r.ts for r in df.select(epoch_to_timestamp("t").alias("ts")).collect()]
    assert got == [dt.datetime(2020, 1, 1), None, None, None, None]


def test_key_lists_per_response_concatenate_to_the_full_lists(spark, meta):
    from metafold.operators import key_lists

    whole = {(r.session_id, r.key): r["values"] for r in key_lists(meta).collect()}
    parts = {}
    for r in sorted(key_lists(meta, per_response=True).collect(), key=lambda r: r.request_id):
        parts.setdefault((r.session_id, r.key), []).extend(r["values"])
    assert parts == whole
    assert whole[(7, "action")] == ["GET", "POST"]


def test_underscore_keys_renames_and_refuses_collisions(spark):
    from pyspark.errors import PySparkException

    from metafold.functions import underscore_keys

    df = spark.createDataFrame([({"ip.src": "a", "action": "b"},)], "m map<string,string>")
    assert df.select(underscore_keys("m").alias("m")).first().m == {"ip_src": "a", "action": "b"}
    clash = spark.createDataFrame([({"a.b": "1", "a_b": "2"},)], "m map<string,string>")
    with pytest.raises(PySparkException):
        clash.select(underscore_keys("m")).collect()


def test_json_lines_sink_writes_one_object_per_line(spark, meta):
    import json

    from metafold.runtime import fresh_dir
    from metafold.sources.sinks import sessions_json, write_json_lines

    out = sessions_json(meta)
    path = fresh_dir(spark, "test_json_lines")
    write_json_lines(out, path)
    written = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in spark.read.text(path).collect())
    expected = sorted(json.dumps(json.loads(r.json), sort_keys=True) for r in out.collect())
    assert written == expected
    assert json.loads([r.json for r in out.collect() if r.session_id == 8][0]) == {"ip.src": "10.0.0.2", "service": "80"}


def test_explode_results_on_odd_bodies(spark):
    from metafold.sources.responses import explode_results

    # Made-up bodies of every shape a store might send.
    bodies = {
        1: '[{"a":1}, 5, {"results":{"fields":[1,2]}}]',
        2: '{"flags":0,"results":{"fields":[{"type":"a"}]}}',
        3: '"just text"',
        4: "[]",
        5: "{oops",
        6: '[{"results":{}}]',
    }
    reqs = spark.createDataFrame([(i, "query", "select *", "u") for i in bodies], REQ_SCHEMA)
    resps = spark.createDataFrame([(i, 1, 200, b, None) for i, b in bodies.items()], RESP_SCHEMA)
    got = sorted(tuple(r) for r in explode_results(reqs, resps).collect())
    assert got == [(1, 0, False, 0), (1, 1, False, 0), (1, 2, True, 2), (2, 0, True, 1), (6, 0, True, 0)]


def test_response_health_outcomes(spark):
    from metafold.sources.responses import response_health

    reqs = spark.createDataFrame([(i, "query", "select *", "u") for i in range(1, 7)], REQ_SCHEMA)
    # Made-up fetch attempts: none for 1, a timeout for 2, a 500 after a good answer for 3,
    # a truncated body for 4, an empty envelope for 5, and a good answer stored twice for 6.
    resps = spark.createDataFrame(
        [
            (2, 1, None, None, "ReadTimeout"),
            (3, 1, 200, '{"results":{"fields":[{"type":"a","value":"x"}]}}', None),
            (3, 2, 500, "<html>error</html>", None),
            (4, 1, 200, '{"results":{"fields":[', None),
            (5, 1, 200, '{"results":{"fields":[]}}', None),
            (6, 1, 200, '[{"results":{"fields":[{"type":"a","value":null},{"type":"b","value":1}]}}]', None),
            (6, 1, 200, '[{"results":{"fields":[{"type":"a","value":null},{"type":"b","value":1}]}}]', None),
        ],
        RESP_SCHEMA,
    )
    got = {r.request_id: (r.attempts, r.outcome, r.records) for r in response_health(reqs, resps).collect()}
    assert got == {
        1: (0, "not_fetched", 0),
        2: (1, "failed", 0),
        3: (2, "failed", 0),
        4: (1, "bad_body", 0),
        5: (1, "empty", 0),
        6: (1, "ok", 2),
    }


def test_quality_checks_on_made_up_records(spark):
    from metafold.operators import check_sessionid_consistency, key_name_collisions, validate_meta_records

    schema = "request_id bigint, seq bigint, session_id bigint, key string, value string, id1 bigint, id2 bigint"
    # Made-up records: session 1 agrees ("+0001"), 2 disagrees, 3 has no sessionid,
    # and a few keys break the naming rules.
    rows = [
        (0, 0, 1, "sessionid", "+0001", 0, 0), (0, 1, 2, "sessionid", "3", 1, 1), (0, 2, 2, "sessionid", "x", 2, 2),
        (0, 3, 3, "ip.src", "a", 3, 3), (0, 4, 3, "Ip.Src", None, 4, 4), (0, 5, 3, "ip_src", "b", 5, 5),
        (0, 6, 3, "ÉTAT", "c", 6, 6), (0, 7, 3, "état", "d", 7, 7), (0, 8, 3, "time", "2026-mar-05", 8, 8),
    ]
    meta = spark.createDataFrame(rows, schema)
    ids = {r.session_id: (r.problem, list(r["values"])) for r in check_sessionid_consistency(meta).collect()}
    assert ids == {2: ("mismatch", ["3", "x"]), 3: ("missing", [])}
    problems = sorted((r.seq, r.problem) for r in validate_meta_records(meta).collect())
    assert problems == [
        (1, "id_mismatch"), (2, "not_integer"), (4, "bad_key"), (4, "null_value"), (5, "bad_key"),
        (6, "bad_key"), (7, "bad_key"), (8, "not_integer"),
    ]
    clashes = {r.column: (list(r["keys"]), r.records) for r in key_name_collisions(meta).collect()}
    assert clashes == {"ip_src": (["Ip.Src", "ip.src", "ip_src"], 3), "état": (["ÉTAT", "état"], 2)}


def test_time_literals(meta):
    from metafold.functions import literal_seconds, time_range

    assert literal_seconds("2020-jan-01 00:00:00") == 1577836800
    assert literal_seconds("2026-MAR-10 00:00:00") == 1773100800
    with pytest.raises(ValueError):
        literal_seconds("2026-xyz-10 00:00:00")
    got = sorted(r.session_id for r in matching_sessions(meta, time_range("2020-jan-01 00:00:00")).collect())
    assert got == [7]
    assert matching_sessions(meta, time_range("2019-dec-31 00:00:00", "2019-dec-31 23:59:59")).count() == 0


def test_a_carried_value_is_sent_once_to_neighbouring_runs(spark):
    rows = [(1, i, i, "first" if i == 0 else "k", str(i), i, i) for i in range(40)]
    table = spark.createDataFrame(rows, "request_id long, seq long, session_id long, key string, value string, id1 long, id2 long")
    carried = carry_forward(table)
    assert {r.run: dict(r.meta) for r in carried.collect()} == {i + 1: {"first": "0"} | ({"k": str(i)} if i else {}) for i in range(40)}
    assert "explode(sequence(shiftright(" in carried._jdf.queryExecution().optimizedPlan().toString()


def test_records_are_moved_once_to_be_carried_forward(spark):
    rows = [(1, i, i // 3, f"k{i % 4}", str(i), i, i) for i in range(40)]
    table = spark.createDataFrame(rows + rows, "request_id long, seq long, session_id long, key string, value string, id1 long, id2 long")
    carried = carry_forward(table, 2)
    latest = lambda end: {f"k{i % 4}": str(i) for i in range(min(end, 40))}
    assert {r.run: dict(r.meta) for r in carried.collect()} == {run: latest(3 * run) for run in range(1, 15)}
    # The steps between the result and the first read of the records.
    plan = carried._jdf.queryExecution().executedPlan().initialPlan().toString()
    above, found, _ = plan.partition("partial_collect_set(struct(seq")
    assert found and above.count("Exchange hashpartitioning") == 1
