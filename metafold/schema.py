"""Table layouts shared by every operator.

The core table is ``meta``: one row per meta record, in entity-attribute-value
form.  A session is the set of rows sharing ``session_id``; ``key`` is the meta
key name (dotted, such as ``ip.src``) and ``value`` its text.  The total order of
records is ``(request_id, seq)``: the response a record came from, then its
position in that response.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

META_COLUMNS = ["request_id", "seq", "session_id", "key", "value", "id1", "id2"]

META_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("id1", T.LongType()),
        T.StructField("id2", T.LongType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("verb", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("msg", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("where_clause", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

API_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Stored tables are read with these schemas, never by inference.
TABLE_SCHEMAS = {
    "meta_records": META_SCHEMA,
    "upstream_requests": REQUESTS_SCHEMA,
    "upstream_responses": RESPONSES_SCHEMA,
    "refetched_responses": RESPONSES_SCHEMA,
    "meta_lines": LINES_SCHEMA,
    "api_calls": API_CALLS_SCHEMA,
    "report_calls": API_CALLS_SCHEMA,
}

# Every leaf of a wire record is read as text: a JSON number keeps its digits,
# a quoted number keeps its quotes off, and nothing is lost to a type mismatch.
WIRE_RECORD = T.StructType(
    [
        T.StructField("id1", T.StringType()),
        T.StructField("id2", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("count", T.StringType()),
    ]
)

WIRE_ENVELOPE = T.StructType(
    [
        T.StructField("flags", T.StringType()),
        T.StructField(
            "results",
            T.StructType([T.StructField("fields", T.ArrayType(WIRE_RECORD))]),
        ),
    ]
)

# A body may hold one envelope or an array of them; each element is first kept
# as raw JSON text so that a bad element never hides the good ones.
WIRE_ELEMENTS = T.ArrayType(T.StringType())

# Record position within a response: envelope number * 2^32 + field number.
ENVELOPE_SHIFT = 1 << 32


def record_order() -> Column:
    """The total order of meta records, as one comparable struct."""
    return F.struct(F.col("request_id"), F.col("seq"))
