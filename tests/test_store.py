"""The remote store as a table and a stream, read through an injected transport."""

import json

import pytest
from pyspark.sql import functions as F

from metafold.functions import eq, eq_int, exists, time_between
from metafold.sources.store import StoreClient, condition_text, id_ranges, page_records, read_store, register_store
from tests.stores import GrowingStore, MemoryStore

# Made-up records with gaps in their ids and a session that crosses pages.
RECORDS = [(3 * i + i % 2, i // 7, ["device.type", "param.src", "user.src"][i % 3], ["endpoint", "x" * i, "ann", None][i % 4]) for i in range(200)]
ROWS = sorted((i, i, s, k, v) for i, s, k, v in RECORDS if v is not None)


@pytest.mark.parametrize(("page_size", "partitions"), [(1, 3), (7, 8), (1000, 1)])
def test_whole_store_is_read_once(spark, page_size, partitions):
    register_store(spark, "paged", "http://store", MemoryStore(RECORDS), page_size=page_size)
    assert sorted(tuple(r) for r in read_store(spark, "paged", partitions=partitions).collect()) == ROWS
    register_store(spark, "paged", "http://store", MemoryStore([]))
    assert read_store(spark, "paged").count() == 0


@pytest.mark.parametrize("store_filters", [True, False])
def test_the_store_filters_what_it_can(spark, tmp_path, store_filters):
    log = tmp_path / "calls"
    register_store(spark, "filtered", "http://store", MemoryStore(RECORDS, str(log)), page_size=50)
    holding = lambda key, value: {s for _, _, s, k, v in ROWS if (k, v) == (key, value)}
    endpoints, anns = holding("device.type", "endpoint"), holding("user.src", "ann")
    cases = [
        (eq("device.type", "endpoint"), ["param.src", "user.src"], 'select param.src,user.src where device.type="endpoint"', endpoints),
        (eq("device.type", "endpoint") & eq("user.src", "ann"), None, 'select * where device.type="endpoint" && user.src="ann"', endpoints & anns),
        (eq("user.src", "ANN", ignore_case=True), ["user.src"], "select user.src", anns),
        (None, ["user.src"], "select user.src", {r[2] for r in ROWS}),
    ]
    for where, keys, query, sessions in cases:
        log.write_text("")
        table = read_store(spark, "filtered", where, keys, first_id=60, last_id=500, partitions=1, store_filters=store_filters)
        want = [r for r in ROWS if r[2] in sessions and (not keys or r[3] in keys) and 60 <= r[0] <= 500]
        assert sorted(tuple(r) for r in table.collect()) == want
        assert sorted(tuple(r) for r in table.where(F.length("value") > 90).collect()) == [r for r in want if len(r[4]) > 90]
        asked = {json.loads(line)["query"] for line in log.read_text().splitlines()}
        assert asked == ({query} if store_filters else {"select *"})


def test_conditions_as_query_text():
    a, b, c = eq("a.b", "x y"), eq_int("n", 80), exists("c")
    assert condition_text((a | b) & c & (b & a)) == '(a.b="x y" || n=80) && c exists && n=80 && a.b="x y"'
    assert condition_text(a & b | c) == 'a.b="x y" && n=80 || c exists'
    assert [condition_text(a & x) for x in (eq("a", 'say "x"'), eq("a b", "x"), time_between(1, 2))] == [None] * 3


def test_stream_goes_on_where_it_stopped(spark, tmp_path):
    store = GrowingStore(str(tmp_path / "store"))
    register_store(spark, "growing", "http://store", store, page_size=9)

    def follow():
        stream = spark.readStream.format("growing").option("partitions", 3).load()
        stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(once=True).start(f"{tmp_path}/out").awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect())

    for n in (0, 40, 41, 41, 200):
        store.add(RECORDS[len(store_lines(store)) : n])
        assert follow() == [r for r in ROWS if r[0] <= max([i for i, *_ in RECORDS[:n]], default=-1)]


def store_lines(store):
    try:
        return open(store.path).readlines()
    except FileNotFoundError:
        return []


def test_newest_id_and_failures():
    for ids in ([], [0], [5], [1, 2, 900, 70_000]):
        client = StoreClient("http://store", MemoryStore([(i, 1, "k", "v") for i in ids]))
        assert client.newest_id() == max(ids, default=-1)
        assert client.newest_id(max(ids, default=0)) == max(ids, default=0)
    calls = []
    broken = lambda *call: calls.append(call) or (500, "")
    with pytest.raises(OSError):
        StoreClient("http://store", broken, retries=1).ask("select *", 0, 1)
    assert len(calls) == 2 and sum(b - a + 1 for a, b in id_ranges(3, 99, 7)) == 97


def test_values_keep_their_text():
    field = '{"id1": 1, "id2": 2, "group": "7", "type": "k", "value": %s}'
    body = '[{"results": {"fields": [%s]}}, {"flags": 1}]' % ",".join(field % v for v in ("1.50", "1e3", "true", '"x"', "null", '{"a":[1.50,"1"]}'))
    records, last = page_records(body)
    assert [r[4] for r in records] == ["1.50", "1e3", "true", "x", '{"a":[1.50,"1"]}'] and last == 1
    with pytest.raises(ValueError):
        page_records("42")
