"""Remote answers traced by hand, on made-up bodies."""

import json

import pytest

from metafold.operators.sightings import search_text

ATTEMPTS = "request_id long, attempt int, status int, body string, error string"


def _body(*records):
    return json.dumps([{"results": {"fields": [r]}} for r in records])


REQUESTS = "request_id long, msg string, query string, where_clause string, field_name string, size int"


def test_empty_search_terms_are_refused(spark):
    with pytest.raises(ValueError):
        search_text(spark.createDataFrame([], "session_id long, request_id long, seq long, key string, value string"), ["x", ""])


def test_only_the_request_being_sent_is_unpacked():
    import tracemalloc

    import pyarrow as pa

    from metafold.sources.remote import _fetch_partition

    params = pa.array([[("text", "x" * 200_000)]] * 200, pa.map_(pa.string(), pa.string()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(["get"] * 200), pa.array(["u"] * 200), params], names=["request_id", "verb", "url", "params"])
    tracemalloc.start()
    sent = list(_fetch_partition(lambda *_: (200, ""), 1.0, 0)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(b.num_rows for b in sent) == 200 and peak < 4_000_000
