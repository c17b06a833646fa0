"""Saved indexes and summaries, connected groups, and sessions stored in parts."""

import json
import os
import random

import pytest

from metafold.functions import eq
from metafold.jobs import sightings
from metafold.operators import matching_sessions
from metafold.operators.graph import connected_groups, earliest_arrivals
from metafold.operators.text_index import search_text_index, write_text_index
from metafold.plans.session_parts import session_parts, write_session_parts
from metafold.plans.daily_summaries import distinct_per_span, write_daily_summaries
from metafold.runtime import fresh_dir
from tests.sqlcheck import duck

META = "request_id bigint, seq bigint, session_id bigint, key string, value string"


def brute_groups(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found, todo = {}, set(near)
    while todo:
        group, edge = set(), {todo.pop()}
        while edge:
            group |= edge
            edge = set().union(*(near[x] for x in edge)) - group
        todo -= group
        found |= {x: (min(group), len(group)) for x in group}
    return found


def test_connected_groups_equal_brute_force(spark):
    rng = random.Random(2)
    name = lambda i: f"é{i:04}"
    links = [(name(i), name(i + 1)) for i in range(200)]  # a long path
    links += [("hub", f"h{i}") for i in range(3000)]  # one node with most of the links
    links += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(160)] + [("alone", "alone")]
    table = spark.createDataFrame([*links, *links[:9], (None, "x")], "a string, b string")
    assert {r.node: (r.first, r.members) for r in connected_groups(table, "a", "b").collect()} == brute_groups(links)
    assert connected_groups(table.limit(0), "a", "b").count() == 0


def test_earliest_arrivals_equal_brute_force(spark):
    rng = random.Random(5)
    events = [(e, rng.randrange(40), {f"n{rng.randrange(60)}" for _ in range(2)}, {f"n{rng.randrange(60)}" for _ in range(2)}) for e in range(90)]
    events += [(1000 + i, 50 + i, {f"c{i}"}, {f"c{i + 1}", "n0"}) for i in range(8)]  # a chain, one step at a time
    events += [(2000, 50, {"n0"}, {"c0"}), (1999, 50, {"n0"}, {"c0", "n0"}), (2001, 5, {"alone"}, {"n1"})]
    reached = {"n0": (-1, None)}
    for at in sorted({e[1] for e in events}):  # all events of a moment start from what was reached before it
        now = [(at, e, node) for e, t, sources, targets in events if t == at and sources & set(reached) for node in targets]
        for at_, e, node in sorted(now):
            reached.setdefault(node, (at_, e))
    del reached["n0"]
    sources = spark.createDataFrame([(n, e, t) for e, t, s, _ in events for n in s] + [(None, 1, 1), ("n0", 5, None)], "node string, event long, at long")
    targets = spark.createDataFrame([(n, e) for e, _, _, d in events for n in d] * 2 + [(None, 1)], "node string, event long")
    assert {r.node: (r["at"], r.event) for r in earliest_arrivals(sources, targets, "n0").collect()} == reached
    assert earliest_arrivals(sources, targets, "nobody").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_address_groups(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    sides = {"ip.src": {}, "ip.dst": {}}
    for r in spark.read.parquet(f"{path}/meta_records.parquet").where("key in ('ip.src', 'ip.dst') and value is not null").collect():
        sides[r.key].setdefault(r.session_id, set()).add(r.value)
    links = {(a, b) for s, sources in sides["ip.src"].items() for a in sources for b in sides["ip.dst"].get(s, ())}
    assert {r.address: (r.group_address, r.members) for r in sightings.address_groups(spark, path).collect()} == brute_groups(links)


def test_index_finds_what_a_scan_finds(spark):
    rng = random.Random(3)
    values = ["".join(rng.choices("abAB.%_é\U0001f600", k=rng.randrange(12))) for _ in range(400)] + ["x" * 20_000 + "needle", "", None, "a"]
    rows = [(0, i, i % 7, "k" if i % 2 else "l", v) for i, v in enumerate(values)]
    index = fresh_dir(spark, "test_text_index")
    write_text_index(spark.createDataFrame(rows, META), index)
    terms = ["a", "B", "É", "ab", ".%", "_", "aab", "abab", "%_é", "Needle", "\U0001f600", "\U0001f600a", "a\U0001f600b", "nothing here"]
    want = {(t, k, v): {s for _, _, s, key, value in rows if (key, value) == (k, v)} for _, _, _, k, v in rows for t in terms if v and t.lower() in v.lower()}
    found = {(r.term, r.key, r.value): r.sessions for r in search_text_index(spark, index, terms).collect()}
    assert found == {name: len(sessions) for name, sessions in want.items()}
    for bad in ([], ["x", ""], ["\0"]):
        with pytest.raises(ValueError):
            search_text_index(spark, index, bad)


def test_lookups_do_not_shuffle_the_stored_parts(spark, odd):
    meta = spark.read.parquet(os.path.join(odd, "meta_records.parquet"))
    table = write_session_parts(meta, buckets=4)
    ids = matching_sessions(meta, eq("direction", "inbound"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = session_parts(ids, table)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("Bucketed: true")]  # the table comes first, read as it is stored
        want = {r.session_id for r in ids.collect()}
        assert {r.session_id for r in found.collect()} == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_weekly_sources_are_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = {(host, day): n for host, day, n in duck(path, sightings.HOST_SOURCES_PER_WEEK_SQL)}
    found = {(r.host, r.last_day): r.sources for r in sightings.host_sources_per_week(spark, path).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_summaries_of_many_values_combine(spark):
    # Made-up sessions of one host on three days, 20,000 sources each, half of them new every day.
    def day(d):
        rows = spark.range(20_000).selectExpr(f"id + {20_000 * d} AS session_id", f"explode(map('alias.host', 'h', 'ip.src', concat('s', id + {10_000 * d}), 'time', '{86_400 * d}')) AS (key, value)")
        return rows.selectExpr("0L AS request_id", "0L AS seq", "*")

    path = fresh_dir(spark, "test_summaries")
    for d in range(3):
        write_daily_summaries(day(d), path)
    for days, want in ((1, [20_000] * 3), (2, [20_000, 30_000, 30_000]), (9, [20_000, 30_000, 40_000])):
        found = [r.estimate for r in distinct_per_span(spark, path, days).orderBy("last_day").collect()]
        assert all(abs(got - n) < 0.05 * n for got, n in zip(found, want, strict=True))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_exported_files_equal_brute_force(spark, data_root, folder):
    path, keys = os.path.join(data_root, folder), ("checksum.src", "checksum.dst")
    wanted = set()
    for (line,) in spark.read.parquet(f"{path}/meta_lines.parquet").select("line").collect():
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if isinstance(record, dict) and record.get("type") in keys and isinstance(record.get("value"), str) and record["value"]:
            wanted.add(record["value"].lower())
    want = {}
    for r in spark.read.parquet(f"{path}/meta_records.parquet").where("key in ('checksum.src', 'checksum.dst') and value is not null").collect():
        if r.value.lower() in wanted:
            want.setdefault((r.value.lower(), r.session_id), set()).add(r.key)
    found = {(r.checksum, r.session_id): r["keys"] for r in sightings.match_exported_files(spark, path).collect()}
    assert found == {k: sorted(v) for k, v in want.items()}


def test_pieces_name_their_value_by_a_short_number(spark):
    index = fresh_dir(spark, "test_piece_numbers")
    write_text_index(spark.createDataFrame([(0, i, i, "k", f"value {i}") for i in range(50)], META), index)
    assert dict(spark.read.parquet(f"{index}/pieces").dtypes)["id"] == "bigint"
    values = spark.read.parquet(f"{index}/values")
    assert values.select("id").distinct().count() == values.count() == 50
