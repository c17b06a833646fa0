"""Brute-force Python versions of the response decoders, for comparison in tests.

They read a handful of stored rows into plain Python and follow the documented
rules one record at a time.
"""

from __future__ import annotations

import json
import re

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def loads(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def envelopes(body):
    """The envelopes of a body, or None when it is not an envelope or an array of envelopes."""
    doc = loads(body)
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list) and all(isinstance(e, dict) for e in doc):
        return doc
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def group_id(g):
    if isinstance(g, bool):
        return None
    if isinstance(g, int):
        return g
    if isinstance(g, str) and INT_TEXT.match(g):
        return int(g)
    return None


def latest_ok(responses):
    best = {}
    for r in responses:
        if r["status"] != 200:
            continue
        cur = best.get(r["request_id"])
        if cur is None or r["attempt"] > cur["attempt"]:
            best[r["request_id"]] = r
    return best


def latest_any(responses):
    best = {}
    for r in responses:
        cur = best.get(r["request_id"])
        if cur is None or r["attempt"] > cur["attempt"]:
            best[r["request_id"]] = r
    return best


def records(body):
    out = []
    envs = envelopes(body)
    for e, env in enumerate(envs or []):
        res = env.get("results")
        fields = res.get("fields") if isinstance(res, dict) else None
        for f, rec in enumerate(fields or []):
            out.append((e * (1 << 32) + f, rec))
    return out


def ingest_query(requests, responses):
    wanted = {r["request_id"] for r in requests if r["msg"] == "query"}
    rows = []
    for rid, resp in latest_ok(responses).items():
        if rid not in wanted:
            continue
        for seq, rec in records(resp["body"]):
            sid = group_id(rec.get("group"))
            if sid is None or rec.get("type") is None or rec.get("value") is None:
                continue
            rows.append((rid, seq, sid, rec["type"], text(rec["value"]), rec.get("id1"), rec.get("id2")))
    return rows


def ingest_values(requests, responses):
    wanted = {r["request_id"] for r in requests if r["msg"] == "values"}
    rows = []
    for rid, resp in latest_ok(responses).items():
        if rid not in wanted:
            continue
        pos = 0
        for env in envelopes(resp["body"]) or []:
            res = env.get("results")
            for rec in (res.get("fields") if isinstance(res, dict) else None) or []:
                if rec.get("value") is not None:
                    rows.append((rid, pos, rec.get("type"), text(rec["value"]), rec.get("count")))
                pos += 1
    return rows


def health(requests, responses):
    attempts = {}
    for r in responses:
        attempts.setdefault(r["request_id"], set()).add(r["attempt"])
    latest = latest_any(responses)
    out = []
    for q in requests:
        rid = q["request_id"]
        resp = latest.get(rid)
        n = 0
        if resp is None:
            outcome = "not_fetched"
        elif resp["status"] != 200:
            outcome = "failed"
        elif envelopes(resp["body"]) is None:
            outcome = "bad_body"
        else:
            n = len(records(resp["body"]))
            outcome = "ok" if n else "empty"
        out.append((rid, q["msg"], len(attempts.get(rid, ())), outcome, n if outcome == "ok" else 0))
    return out


def encode(meta_rows, per_envelope=3):
    """Bodies a store would send for meta rows: per request, records in seq order, a few per envelope.

    Returns ``{request_id: body}``; values that look like integers are sent as
    JSON numbers and groups alternate between numbers and quoted strings, as
    stores do.
    """
    by_req = {}
    for r in sorted(meta_rows, key=lambda r: (r["request_id"], r["seq"])):
        by_req.setdefault(r["request_id"], []).append(r)
    bodies = {}
    for rid, recs in by_req.items():
        envs = []
        for i in range(0, len(recs), per_envelope):
            fields = []
            for r in recs[i : i + per_envelope]:
                v = r["value"]
                value = int(v) if v is not None and re.fullmatch(r"[1-9][0-9]{0,15}", v) else v
                group = str(r["session_id"]) if r["id1"] % 2 else r["session_id"]
                fields.append({"id1": r["id1"], "id2": r["id2"], "group": group, "type": r["key"], "value": value})
            envs.append({"flags": 0, "results": {"fields": fields}})
        bodies[rid] = json.dumps(envs[0] if len(envs) == 1 else envs)
    return bodies
