"""Operators equal plain-Python folds on random small tables, whatever the partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metafold.functions import eq, eq_int, exists, time_between
from metafold.operators import (
    carry_forward,
    fold_sessions,
    matching_sessions,
    session_runs,
    value_counts,
)

SCHEMA = "request_id bigint, seq bigint, session_id bigint, key string, value string, id1 bigint, id2 bigint"
KEYS = ["ip.src", "action", "Action", "service", "time", " service"]
VALUES = [None, "80", "080", "+80", " 80", "POST", "post", "x", "", "1577836800", "10.0.0.1"]
INT = re.compile(r"^[+-]?[0-9]+$")

record = st.tuples(
    st.integers(0, 2), st.integers(0, 7), st.integers(0, 4), st.sampled_from(KEYS), st.sampled_from(VALUES)
)


def _table(raw):
    """One row per (request_id, seq); some rows repeated as exact copies."""
    seen, rows = {}, []
    for req, seq, sid, key, value in raw:
        if (req, seq) not in seen:
            seen[(req, seq)] = (req, seq, sid, key, value, req * 100 + seq, req * 100 + seq)
            rows.append(seen[(req, seq)])
    copies = [r for i, r in enumerate(rows) if i % 3 == 0]
    return rows + copies


def _sessions(rows):
    out = {}
    for r in sorted(set(rows)):
        if r[4] is not None:
            out.setdefault(r[2], []).append(r)
    return out


def _holds(term, recs):
    kind, key, arg = term
    vals = [r[4] for r in recs if r[3] == key]
    if kind == "eq":
        return arg in vals
    if kind == "int":
        return any(INT.match(v) and int(v) == arg for v in vals)
    if kind == "exists":
        return bool(vals)
    return any(INT.match(v) and int(v) >= arg for v in vals)


CONDITIONS = [
    (eq("action", "POST") & eq_int("service", 80), lambda s: _holds(("eq", "action", "POST"), s) and _holds(("int", "service", 80), s)),
    (eq("action", "post") | exists("time"), lambda s: _holds(("eq", "action", "post"), s) or _holds(("exists", "time", None), s)),
    (time_between(lo=1577836800) & exists("ip.src"), lambda s: _holds(("ge", "time", 1577836800), s) and _holds(("exists", "ip.src", None), s)),
]

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40), st.integers(1, 5))
def test_filters_folds_and_counts(spark, raw, parts):
    rows = _table(raw)
    meta = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    sessions = _sessions(rows)
    for cond, check in CONDITIONS:
        got = sorted(r.session_id for r in matching_sessions(meta, cond).collect())
        assert got == sorted(s for s, recs in sessions.items() if check(recs))
    last = {r.session_id: (r.action, r.service) for r in fold_sessions(meta, ["action", "service"], all_sessions=True).collect()}
    def pick(recs, k):
        return ([r[4] for r in sorted(recs) if r[3] == k] or [None])[-1]

    want = {sid: (pick(recs, "action"), pick(recs, "service")) for sid, recs in sessions.items()}
    assert last == want
    counts = {(r.key, r.value): r["count"] for r in value_counts(meta, ["action", "service"]).collect()}
    expect = {}
    for sid, recs in sessions.items():
        for k, v in {(r[3], r[4]) for r in recs if r[3] in ("action", "service")}:
            expect[(k, v)] = expect.get((k, v), 0) + 1
    assert counts == expect


def _runs(rows):
    by_req = {}
    for r in sorted(set(rows)):
        if r[4] is not None:
            by_req.setdefault(r[0], []).append(r)
    out = []
    for req, recs in by_req.items():
        run, prev = 0, object()
        for r in recs:
            if r[2] != prev:
                run += 1
                out.append([req, run, r[2], []])
                prev = r[2]
            out[-1][3].append(r)
    return out


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40), st.integers(1, 5), st.sampled_from([0, 1, 2, 20]))
def test_runs_and_carry_forward(spark, raw, parts, bits):
    rows = _table(raw)
    meta = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    runs = _runs(rows)
    got = {(r.request_id, r.run): (r.session_id, r.records, dict(r.meta)) for r in session_runs(meta, bits).collect()}
    want = {}
    for req, run, sid, recs in runs:
        want[(req, run)] = (sid, len(recs), {r[3]: r[4] for r in recs})
    assert got == want
    carried = {(r.request_id, r.run): (r.session_id, dict(r.meta)) for r in carry_forward(meta, bits).collect()}
    expect, state = {}, {}
    for req, run, sid, recs in runs:
        if run == 1:
            state = {}
        for r in recs:
            state[r[3]] = r[4]
        expect[(req, run)] = (sid, dict(state))
    assert carried == expect
