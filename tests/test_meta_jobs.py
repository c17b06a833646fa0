"""Every meta-table job equals its reference SQL, on regular and on dirty tables."""

import pytest

from metafold.jobs import counts, exports, operators, quality, remote, sessions, sightings, streams
from tests.sqlcheck import duck, rows

CASES = [
    (counts.aggregate_values, counts.AGGREGATE_VALUES_SQL),
    (counts.aggregate_values_multi, counts.AGGREGATE_VALUES_MULTI_SQL),
    (counts.count_by_key, counts.COUNT_BY_KEY_SQL),
    (counts.key_profile, counts.KEY_PROFILE_SQL),
    (counts.value_counts_records, counts.VALUE_COUNTS_RECORDS_SQL),
    (exports.publish_session_table, exports.PUBLISH_SESSION_TABLE_SQL),
    (exports.session_lists_in_parts, exports.SESSION_LISTS_IN_PARTS_SQL),
    (sightings.attribute_users, sightings.ATTRIBUTE_USERS_SQL),
    (sightings.trace_spread, sightings.TRACE_SPREAD_SQL),
    (sightings.find_values_by_text, sightings.FIND_VALUES_BY_TEXT_SQL),
    (quality.check_sessionid_consistency, quality.CHECK_SESSIONID_CONSISTENCY_SQL),
    (quality.conflicting_values, quality.CONFLICTING_VALUES_SQL),
    (quality.dedupe_meta_records, quality.DEDUPE_META_RECORDS_SQL),
    (quality.key_name_collisions, quality.KEY_NAME_COLLISIONS_SQL),
    (quality.largest_sessions, quality.LARGEST_SESSIONS_SQL),
    (quality.meta_id_bounds, quality.META_ID_BOUNDS_SQL),
    (quality.session_pages, quality.SESSION_PAGES_SQL),
    (quality.split_sessions, quality.SPLIT_SESSIONS_SQL),
    (quality.validate_meta_records, quality.VALIDATE_META_RECORDS_SQL),
    (remote.build_requests, remote.BUILD_REQUESTS_SQL),
    (sessions.collapse_responses, sessions.COLLAPSE_RESPONSE_SQL),
    (sessions.endpoint_activity_sessions, sessions.ENDPOINT_ACTIVITY_SESSIONS_SQL),
    (sessions.epoch_to_ts, sessions.EPOCH_TO_TS_SQL),
    (sessions.filter_exists, sessions.FILTER_EXISTS_SQL),
    (sessions.filter_or, sessions.FILTER_OR_SQL),
    (sessions.filter_time_range, sessions.FILTER_TIME_RANGE_SQL),
    (sessions.lookup_sessions, sessions.LOOKUP_SESSIONS_SQL),
    (sessions.outbound_php_post_ids, sessions.OUTBOUND_PHP_POST_IDS_SQL),
    (sessions.outbound_php_posts_any_case, sessions.OUTBOUND_PHP_POSTS_ANY_CASE_SQL),
    (sessions.pivot_first, sessions.PIVOT_FIRST_SQL),
    (sessions.query_sessions, sessions.QUERY_SESSIONS_SQL),
    (sessions.record_pairs, sessions.META_PAIRS_SQL),
    (sessions.select_all, sessions.SELECT_ALL_SQL),
    (sessions.session_entries, sessions.EXPLODE_ENTRIES_SQL),
    (sessions.session_runs, sessions.SESSION_RUNS_SQL),
    (sessions.session_timeline, sessions.SESSION_TIMELINE_SQL),
    (sessions.typed_session_table, sessions.TYPED_SESSION_TABLE_SQL),
    (streams.stream_session_alerts, streams.STREAM_SESSION_ALERTS_SQL),
    (operators.filter_and, operators.FILTER_AND_SQL),
    (operators.filter_eq, operators.FILTER_EQ_SQL),
    (operators.limit_sessions, operators.LIMIT_SESSIONS_SQL),
    (operators.normalize_key_names, operators.NORMALIZE_KEY_NAMES_SQL),
    (operators.pivot_last, operators.PIVOT_LAST_SQL),
    (operators.session_maps, operators.SESSION_MAPS_SQL),
    (operators.top_values, operators.TOP_VALUES_SQL),
    (operators.value_counts, operators.VALUE_COUNTS_SQL),
    (operators.value_counts_multi, operators.VALUE_COUNTS_MULTI_SQL),
    (operators.select_keys, operators.SELECT_KEYS_SQL),
    (operators.session_ids, operators.SESSION_IDS_SQL),
    (operators.hydrate_sessions, operators.HYDRATE_SESSIONS_SQL),
    (operators.pivot_collect, operators.PIVOT_COLLECT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert rows(job(spark, path).collect()) == duck(path, sql)


def test_value_lists_cover_every_session(spark, sf001):
    want = duck(sf001, "SELECT DISTINCT session_id FROM meta_records WHERE value IS NOT NULL")
    assert rows(operators.pivot_collect(spark, sf001).select("session_id").collect()) == want


def test_aggregate_counts_matching_sessions(spark, sf001):
    from metafold.functions import eq
    from metafold.operators import aggregate_values

    records = [(s, "direction", "inbound" if s < 5 else "outbound") for s in range(1, 8)]
    records += [(s, "ip.src", v) for s, v in [(1, "b"), (1, "b"), (2, "b"), (3, "c"), (4, "a"), (5, "c"), (6, "c")]]
    m = spark.createDataFrame([(0, i, *r) for i, r in enumerate(records)], "request_id bigint, seq bigint, session_id bigint, key string, value string")
    found = aggregate_values(m, "ip.src", eq("direction", "inbound"), size=2)
    assert {r.value: r["count"] for r in found.collect()} == {"b": 2, "a": 1}
    got = counts.aggregate_values(spark, sf001).collect()
    assert 0 < len(got) <= 100
    assert [r["count"] for r in got] == sorted((r["count"] for r in got), reverse=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_counts_are_within_their_errors(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(((r[0], r[1]), r[2]) for r in duck(path, counts.APPROX_VALUE_COUNTS_SQL))
    got = {(r.key, r.value): r.sessions for r in counts.approx_value_counts(spark, path).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert rows(counts.approx_top_values(spark, path).collect()) == duck(path, counts.APPROX_TOP_VALUES_SQL)
    per_key = duck(path, "SELECT key, count(DISTINCT value) FROM meta_records WHERE value IS NOT NULL GROUP BY key")
    est = {r.key: r.distinct_values for r in counts.approx_distinct_values_per_key(spark, path).collect()}
    assert est.keys() == {k for k, _ in per_key}
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in per_key)


def test_top_values_by_sessions(spark, odd):
    from metafold.operators import approx_top_values

    m = spark.read.parquet(f"{odd}/meta_records.parquet")
    small = rows(approx_top_values(m, "ip.src", 100).collect())
    assert small == duck(odd, counts.APPROX_TOP_VALUES_SQL)


def test_small_run_buckets_give_the_same_answers(spark, odd):
    from metafold.operators import session_runs, split_sessions

    m = spark.read.parquet(f"{odd}/meta_records.parquet")
    assert rows(session_runs(m, 2).collect()) == duck(odd, sessions.SESSION_RUNS_SQL)
    assert rows(split_sessions(m, 3).collect()) == duck(odd, quality.SPLIT_SESSIONS_SQL)


def test_json_exports_parse_back_to_maps_and_counts(spark, odd):
    import json

    got = {r.session_id: json.loads(r.json) for r in exports.export_sessions_json(spark, odd).collect()}
    want = {}
    for sid, key, value in duck(odd, sessions.EXPLODE_ENTRIES_SQL):
        want.setdefault(sid, {})[key] = value
    assert got == want
    objects = {r.value: json.loads(r.json) for r in exports.export_value_counts_json(spark, odd).collect()}
    assert objects == {v: {"ip.src": v, "count": n} for _, v, n in duck(odd, counts.AGGREGATE_VALUES_SQL)}
