"""Integer text, JSON text and number text, on made-up values."""

import pytest
from pyspark.sql import functions as F

from metafold.functions.values import integer_value, is_json, keep_number_text
from metafold.sources.responses import parse_bodies


def _column(spark, texts, f):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(f(F.col("t"))).collect()]


def test_integer_text_ends_with_its_digits(spark):
    assert _column(spark, ["80", "80\n", "+7", " 80", "", None], integer_value) == [80, None, 7, None, None, None]


def test_json_is_one_whole_value(spark):
    good = ['{"a":1}', " [1, 2] ", "42", '"x"', "null"]
    bad = ['{"a":1} x', '{"a":1}] x', '{"a":1}} x', '{"a":1},{"b":2}', "{oops", "", None]
    assert _column(spark, good + bad, is_json) == [True] * len(good) + [False] * len(bad)


def test_numbers_keep_their_text(spark):
    texts = ['{"value": 1.50, "id1": 7}', '{"value":1e3}', r'{"value":"a \"value\": 2.5"}']
    assert _column(spark, texts, keep_number_text) == ['{"value": "1.50", "id1": 7}', '{"value":"1e3"}', texts[2]]


@pytest.mark.parametrize(
    ("body", "values"),
    [
        ('{"results":{"fields":[{"value":1.50},{"value":"x"}]}}', ["1.50", "x"]),
        ('{"results":{"fields":[{"value":1}]}} tail', None),
        ("{'results':{'fields':[{'value':1}]}}", None),
        ("[null]", None),
        ("[]", []),
    ],
)
def test_bodies(spark, body, values):
    row = parse_bodies(spark.createDataFrame([(1, body)], "request_id int, body string")).first()
    assert (row.envelopes and [f.value for e in row.envelopes for f in e.results.fields]) == values
