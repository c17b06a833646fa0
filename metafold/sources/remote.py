"""Fetching from the remote session store on executors.

Requests are rows of a DataFrame (``request_id, verb, url, params``), never a
driver-side list, so a lookup that returns millions of ids fans out across the
cluster.  ``fetch_requests`` runs in ``mapInArrow``: each partition opens one
HTTP session, sends its requests with a timeout and bounded retries, and
yields ``(request_id, attempt, status, body, error, fetched_at)`` rows, one per
attempt, exactly like the stored ``upstream_responses`` table.  The number of
partitions bounds the concurrency against the store.

Fetches are read-only, but a task retry or a second action would call the
store again, so callers save the responses once (``fetch_and_store``) and
decode the saved copy.

The transport is injectable: a callable ``(verb, url, params, timeout) ->
(status, body)`` that raises on transport failure.  The default speaks HTTP
with the ``requests`` package when it is installed, else ``urllib``.
Credentials come from the caller, never from code.
"""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, str, dict, float], tuple[int, str]]

RESPONSE_COLUMNS = "request_id bigint, attempt int, status int, body string, error string, fetched_at timestamp_ntz"
SUPPORTED_VERBS = ("get", "post")


def build_requests(ids: DataFrame, url: str | None = None, verb: str = "get") -> DataFrame:
    """One ``select * where sessionid=N`` request per session id, ids kept distributed.

    ``ids`` has ``session_id`` and, when ``url`` is not given, a ``url`` column.
    Ids are written as plain decimal text (no exponent, no rounding).
    """
    url_col = F.lit(url) if url is not None else F.col("url")
    sid = F.col("session_id").cast("bigint")
    return ids.select(
        sid.alias("session_id"),
        F.lit(verb).alias("verb"),
        url_col.alias("url"),
        F.concat(F.lit("select * where sessionid="), sid.cast("string")).alias("query"),
    )


def query_params(query) -> F.Column:
    """Parameters of a session query: ``msg=query``, the text, and meta ids from 0."""
    return F.create_map(
        F.lit("msg"), F.lit("query"),
        F.lit("query"), query,
        F.lit("id1"), F.lit("0"),
        F.lit("id2"), F.lit("0"),
        F.lit("force-content-type"), F.lit("application/json"),
    )


def values_params(where, field, size) -> F.Column:
    """Parameters of a values request; the store is sent eight times the wanted size."""
    return F.create_map(
        F.lit("msg"), F.lit("values"),
        F.lit("size"), (size.cast("bigint") * 8).cast("string"),
        F.lit("fieldName"), field,
        F.lit("where"), where,
        F.lit("force-content-type"), F.lit("application/json"),
    )


def stored_request_params(requests: DataFrame) -> DataFrame:
    """``(request_id, verb, url, params)`` for stored requests of either message kind.

    A values request stores the size already multiplied by eight, so it is sent
    as stored.
    """
    params = F.when(F.col("msg") == "values", F.create_map(
        F.lit("msg"), F.lit("values"),
        F.lit("size"), F.col("size").cast("string"),
        F.lit("fieldName"), F.col("field_name"),
        F.lit("where"), F.col("where_clause"),
        F.lit("force-content-type"), F.lit("application/json"),
    )).otherwise(query_params(F.col("query")))
    return requests.select("request_id", "verb", "url", params.alias("params"))


def http_transport(auth: tuple[str, str] | None = None, verify: bool = True) -> Transport:
    """An HTTP transport sending parameters in the query string, with optional basic auth."""

    reuse: dict = {}

    def send(verb: str, url: str, params: dict, timeout: float) -> tuple[int, str]:
        try:
            import requests as _requests
        except ImportError:
            _requests = None
        if _requests is not None:
            # One connection pool per task: the closure is unpickled once per task.
            if "session" not in reuse:
                reuse["session"] = _requests.Session()
            session = reuse["session"]
            call = session.get if verb == "get" else session.post
            res = call(url, params=params, auth=auth, verify=verify, timeout=timeout)
            return res.status_code, res.text
        import base64
        import urllib.error
        import urllib.parse
        import urllib.request

        full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
        req = urllib.request.Request(full, method=verb.upper(), data=b"" if verb == "post" else None)
        if auth:
            token = base64.b64encode(f"{auth[0]}:{auth[1]}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as res:
                return res.status, res.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return send


HELD_CHARS = 4 << 20


def _batch(attempts: list[tuple]) -> pa.RecordBatch:
    fields = [("request_id", pa.int64()), ("attempt", pa.int32()), ("status", pa.int32()), ("body", pa.string()), ("error", pa.string()), ("fetched_at", pa.timestamp("us"))]
    columns = zip(*attempts) if attempts else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _fetch_partition(
    transport: Transport, timeout: float, retries: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for i in range(batch.num_rows):
                # Requests may be large too, so only the one being sent is unpacked.
                request_id, row_verb, url, params = (batch.column(name)[i].as_py() for name in ("request_id", "verb", "url", "params"))
                params = dict(params or {})
                verb = (row_verb or "").lower()
                for attempt in range(1, retries + 2):
                    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                    if verb not in SUPPORTED_VERBS:
                        out.append((request_id, attempt, None, None, f"unsupported verb: {row_verb}", now))
                        break
                    try:
                        status, body = transport(verb, url, params, timeout)
                        status = int(status)
                    except Exception as exc:
                        out.append((request_id, attempt, None, None, f"{type(exc).__name__}: {exc}", now))
                        continue
                    out.append((request_id, attempt, status, body, None, now))
                    held += len(body or "")
                    if status < 500:
                        break
                if held > HELD_CHARS:  # bodies are large: pass them on before the batch is through
                    yield _batch(out)
                    out, held = [], 0
            yield _batch(out)
    return run


def fetch_requests(
    requests: DataFrame,
    transport: Transport | None = None,
    timeout: float = 30.0,
    retries: int = 1,
    partitions: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sends every request row from executors; one output row per attempt.

    ``requests`` has ``request_id, verb, url, params`` (a string map).  Only
    ``get`` and ``post`` are sent; another verb gives an error row.  A
    transport failure or a 5xx status is retried up to ``retries`` times.
    Requests are spread over ``partitions`` tasks (by default the cluster's
    default parallelism), which is also the number of concurrent calls the
    store sees.  ``prepare`` may change the request rows before they are sent,
    for instance to join further parameters to them.
    """
    from pyspark import cloudpickle

    # Executors need not have this package installed: the partition function
    # travels by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    send = transport or http_transport()
    rows = requests.select(F.col("request_id").cast("bigint").alias("request_id"), "verb", "url", "params")
    if prepare:
        rows = prepare(rows).select(*rows.columns)
    n = int(partitions) if partitions else requests.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(n)
    return rows.mapInArrow(_fetch_partition(send, timeout, retries), RESPONSE_COLUMNS)


def _url(url: str | None):
    return F.lit(url) if url is not None else F.col("url")


def fetch_query(queries: DataFrame, url: str | None = None, transport: Transport | None = None, **kw) -> DataFrame:
    """Remote query source: ``(request_id, query[, url])`` rows to raw responses for decoding.

    Query text passes through unparsed, with ``msg=query`` and meta ids from 0.
    """
    reqs = queries.select("request_id", F.lit("get").alias("verb"), _url(url).alias("url"),
                          query_params(F.col("query")).alias("params"))
    return fetch_requests(reqs, transport, **kw)


def fetch_values(asks: DataFrame, url: str | None = None, transport: Transport | None = None, **kw) -> DataFrame:
    """Remote counts source: ``(request_id, where, field, size[, url])`` rows, sending ``size * 8``."""
    reqs = asks.select("request_id", F.lit("get").alias("verb"), _url(url).alias("url"),
                       values_params(F.col("where"), F.col("field"), F.col("size")).alias("params"))
    return fetch_requests(reqs, transport, **kw)


def fetch_and_store(requests: DataFrame, path: str, transport: Transport | None = None, **kw) -> DataFrame:
    """Fetches stored requests once, saves every attempt as Parquet at ``path``, and returns the saved copy."""
    fetched = fetch_requests(stored_request_params(requests), transport, **kw)
    fetched.write.mode("errorifexists").parquet(path)
    return requests.sparkSession.read.parquet(path)
