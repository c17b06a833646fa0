"""The remote session store as a table and as a stream, read page by page.

The store answers a query with its records in ascending order of meta id, from
the id asked for on, and no more than a page of them; the next page starts after
the last id of the one before.  :func:`register_store` makes it a Spark data
source::

    register_store(spark, "sessions", url, http_transport(auth=(user, password)))
    lines = read_store(spark, "sessions", where=eq("device.type", "endpoint"), keys=["param.src"])
    lines.where(F.length("value") > 1000)                 # what the store can't filter, Spark does
    spark.readStream.format("sessions").load()            # new records as they come

The table has one row per record: ``id1, id2, session_id, key, value``.

Conditions are given to :func:`read_store` and not taken from later ``where``
calls: Spark keeps filters that it pushes to a Python source with the loaded
table, so two differently filtered uses of one table would read the same records.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from metafold.functions.predicates import Condition, Term
from metafold.operators.select import hydrate, matching_sessions
from metafold.sources.remote import Transport, http_transport

RECORDS = "id1 bigint, id2 bigint, session_id bigint, key string, value string"
ARROW_RECORDS = pa.schema([("id1", pa.int64()), ("id2", pa.int64()), ("session_id", pa.int64()), ("key", pa.string()), ("value", pa.string())])
LAST_ID = (1 << 63) - 1


class Written(str):
    """A JSON number as it is written."""


def json_text(value: object) -> str:
    """A parsed JSON value as text, with its numbers as they were written; a string as is inside quotes."""
    if isinstance(value, Written):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def page_params(query: str, first: int, size: int) -> dict[str, str]:
    """Parameters of a request for up to ``size`` records with meta ids from ``first`` on."""
    return {"msg": "query", "query": query, "id1": str(first), "id2": "0", "size": str(size), "force-content-type": "application/json"}


def page_records(body: str) -> tuple[list[tuple], int | None]:
    """The records of an answer, and its last meta id (also of records that are left out).

    Records without a value or an integer session id are left out.  A body that
    is neither an envelope nor an array of them raises ``ValueError``.
    """
    answer = json.loads(body, parse_int=Written, parse_float=Written)
    envelopes = answer if isinstance(answer, list) else [answer]
    if not all(isinstance(e, dict) for e in envelopes):
        raise ValueError("the answer is no envelope")
    fields = [f for e in envelopes for f in (e.get("results") or {}).get("fields") or []]
    records = []
    for f in fields:
        value, group = f.get("value"), str(f.get("group", ""))
        if value is not None and group.lstrip("+-").isdecimal():
            text = str(value) if isinstance(value, str) else json_text(value)
            records.append((int(f["id1"]), int(f.get("id2", f["id1"])), int(group), f.get("type"), text))
    return records, max((int(f["id1"]) for f in fields), default=None)


@dataclass(frozen=True)
class StoreClient:
    """Asks one store for pages of records; a failed call is repeated ``retries`` times, then raises."""

    url: str
    transport: Transport
    page_size: int = 10_000
    timeout: float = 60.0
    retries: int = 2

    def ask(self, query: str, first: int, size: int) -> tuple[list[tuple], int | None]:
        for left in range(self.retries, -1, -1):
            try:
                status, body = self.transport("get", self.url, page_params(query, first, size), self.timeout)
                if status != 200:
                    raise OSError(f"the store answered with status {status}")
                return page_records(body)
            except (OSError, ValueError):
                if not left:
                    raise
        raise AssertionError

    def pages(self, query: str, first: int, last: int = LAST_ID) -> Iterator[list[tuple]]:
        """All records with meta ids from ``first`` to ``last``, a page at a time."""
        while first <= last:
            records, end = self.ask(query, first, self.page_size)
            if end is None:
                return
            yield [r for r in records if r[0] <= last]
            first = end + 1

    def newest_id(self, known: int = -1, query: str = "select *") -> int:
        """The highest meta id in the store, ``known`` if there is none above it.

        Finds it by asking for single records: from ever higher ids on, then by
        halving the gap, so the number of calls grows with the logarithm only.
        """
        low, step = known, 1
        while low + step < LAST_ID and (found := self.ask(query, low + step, 1)[1]) is not None:
            low, step = found, 2 * step
        high = min(low + step, LAST_ID)  # nothing from here on
        while high - low > 1:
            middle = (low + high) // 2
            found = self.ask(query, middle, 1)[1]
            low, high = (low, middle) if found is None else (found, high)
        return low


def id_ranges(first: int, last: int, parts: int) -> list[tuple[int, int]]:
    """``first`` to ``last``, both included, cut into ``parts`` ranges of about the same width."""
    cuts = [first + (last + 1 - first) * i // parts for i in range(parts + 1)]
    return [(a, b - 1) for a, b in zip(cuts, cuts[1:]) if a < b]


class IdRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def term_text(term: Term) -> str | None:
    """A term as query text; None if query text can't say it."""
    key = term.key
    if not key or not all(c.isascii() and (c.isalnum() or c in "._") for c in key) or term.ignore_case:
        return None
    if term.kind == "exists":
        return f"{key} exists"
    if term.kind == "eq_int":
        return f"{key}={term.arg}"
    if term.kind == "eq" and not set('"\\') & set(term.arg):
        return f'{key}="{term.arg}"'
    return None


def condition_text(condition: Condition) -> str | None:
    """A condition as the store's query text; None if any part of it can't be said."""
    if isinstance(condition, Term):
        return term_text(condition)
    parts = [condition_text(part) for part in condition.parts]
    if None in parts:
        return None
    if condition.op == "or":
        return " || ".join(parts)
    return " && ".join(f"({text})" if getattr(part, "op", "") == "or" else text for part, text in zip(condition.parts, parts))


class StoreReader(DataSourceReader):
    """Reads ranges of meta ids side by side, each page after page."""

    def __init__(self, client: StoreClient, query: str = "select *", first: int = 0, last: int = LAST_ID, partitions: int = 1):
        self.client, self.query, self.first, self.last, self.parts = client, query, first, last, partitions

    def partitions(self) -> list[IdRange]:
        last = min(self.last, self.client.newest_id(self.first - 1, self.query))
        return [IdRange(*r) for r in id_ranges(self.first, last, self.parts)] or [IdRange(0, -1)]

    def read(self, partition: IdRange) -> Iterator[pa.RecordBatch]:
        for page in self.client.pages(self.query, partition.first, partition.last):
            if page:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*page, strict=True), ARROW_RECORDS, strict=True)], schema=ARROW_RECORDS)


class StoreStreamReader(DataSourceStreamReader):
    """New records as a stream: offsets are meta ids, so a restart goes on after the last one read."""

    def __init__(self, client: StoreClient, partitions: int, first: int):
        self.client, self.parts, self.known = client, partitions, first - 1

    def initialOffset(self) -> dict:
        return {"next_id": self.known + 1}

    def latestOffset(self) -> dict:
        self.known = self.client.newest_id(self.known)
        return {"next_id": self.known + 1}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        self.known = max(self.known, end["next_id"] - 1)
        return [IdRange(*r) for r in id_ranges(start["next_id"], end["next_id"] - 1, self.parts)]

    def read(self, partition: IdRange) -> Iterator[pa.RecordBatch]:
        return StoreReader(self.client).read(partition)


def register_store(spark: SparkSession, name: str, url: str, transport: Transport | None = None, **client_options) -> None:
    """Makes a session store readable as ``spark.read.format(name)`` and ``spark.readStream.format(name)``.

    Use :func:`read_store` for tables.  Both take the option ``partitions``, the
    number of calls that the store sees at the same time (8 by default), and
    ``firstId``.  ``client_options`` are those of :class:`StoreClient`.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    store = StoreClient(url, transport or http_transport(), **client_options)
    format_name = name

    class SessionStore(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return RECORDS

        def reader(self, schema) -> StoreReader:
            o = self.options
            return StoreReader(store, o.get("query", "select *"), int(o.get("firstId", 0)), int(o.get("lastId", LAST_ID)), int(o.get("partitions", 8)))

        def streamReader(self, schema) -> StoreStreamReader:
            return StoreStreamReader(store, int(self.options.get("partitions", 8)), int(self.options.get("firstId", 0)))

    spark.dataSource.register(SessionStore)


def read_store(
    spark: SparkSession,
    name: str,
    where: Condition | None = None,
    keys: list[str] | None = None,
    first_id: int = 0,
    last_id: int = LAST_ID,
    partitions: int = 8,
    store_filters: bool = True,
) -> DataFrame:
    """A registered store as a table of records: those of ``keys`` (all by default) in sessions where a condition holds.

    The store gets the condition as query text.  If that can't express it, or
    with ``store_filters=False``, Spark reads the records that the condition is
    about as well and finds the sessions itself, with the same result.  Only
    records with meta ids from ``first_id`` to ``last_id`` are returned.
    """
    text = condition_text(where) if where is not None and store_filters else None

    def load(names: list[str] | None, condition: str | None, first: int = 0, last: int = LAST_ID) -> DataFrame:
        plain = names and all(term_text(Term(key, "exists")) for key in names)
        query = f"select {','.join(names) if plain and store_filters else '*'}" + (f" where {condition}" if condition else "")
        rows = spark.read.format(name).options(query=query, firstId=first, lastId=last, partitions=partitions).load()
        return rows.where(F.col("key").isin(names)) if names else rows

    found = load(keys, text, first_id, last_id)
    if where is None or text:
        return found
    return hydrate(found, matching_sessions(load(sorted(where.keys()), None), where)).select(found.columns)
