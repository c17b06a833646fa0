"""Data-quality checks on the meta table.

These find what breaks the table's rules (re-delivered records, malformed key
names, ids that disagree) so that a load can quarantine records instead of
failing, and so that wide tables are built from keys that map cleanly to
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.functions.values import integer_decimal, is_integer_text
from metafold.operators.select import non_null
from metafold.schema import META_COLUMNS, record_order

# A well-formed key: lower-case ASCII letters and digits in parts joined by single dots.
KEY_NAME = r"^[a-z0-9]+(\.[a-z0-9]+)*\z"

# Keys whose values must be decimal integer text.
INTEGER_KEYS = ("time", "sessionid", "service")


def dedupe_meta_records(meta: DataFrame) -> DataFrame:
    """Each meta id once: the whole row of its earliest delivery in ``(request_id, seq)`` order."""
    earliest = meta.groupBy("id1").agg(F.min(F.struct(*META_COLUMNS)).alias("_row"))
    return earliest.select(*[F.col(f"_row.{c}").alias(c) for c in META_COLUMNS])


def validate_meta_records(meta: DataFrame) -> DataFrame:
    """One row per record and problem: ``request_id, seq, session_id, key, problem``.

    Problems: ``null_value``, ``bad_key``, ``not_integer`` (an integer key whose
    value is not integer text) and ``id_mismatch`` (a ``sessionid`` value that
    names another session).  A record may have several problems; copies of a
    record give one row.
    """
    value = F.col("value")
    key = F.col("key")
    checks = [
        ("null_value", value.isNull()),
        ("bad_key", ~key.rlike(KEY_NAME)),
        ("not_integer", key.isin(*INTEGER_KEYS) & value.isNotNull() & ~is_integer_text(value)),
        (
            "id_mismatch",
            (key == "sessionid")
            & is_integer_text(value)
            & ~F.coalesce(integer_decimal(value) == F.col("session_id"), F.lit(False)),
        ),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks]),
        lambda p: p.isNotNull(),
    )
    return (
        meta.select("request_id", "seq", "session_id", "key", F.explode(problems).alias("problem"))
        .dropDuplicates(["request_id", "seq", "problem"])
    )


def key_name_collisions(meta: DataFrame) -> DataFrame:
    """Distinct keys that become one column once dots are underscores and case is ignored."""
    per_key = meta.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    column = F.lower(F.translate(F.col("key"), ".", "_"))
    return (
        per_key.withColumn("column", column)
        .groupBy("column")
        .agg(
            F.array_sort(F.collect_list("key")).alias("keys"),
            F.sum("n").cast("bigint").alias("records"),
        )
        .where(F.size("keys") >= 2)
    )


def check_sessionid_consistency(meta: DataFrame) -> DataFrame:
    """Sessions whose ``sessionid`` key is missing or names another id, with the values seen."""
    rows = non_null(meta)
    # Every other key collapses to one NULL per session before the shuffle.
    id_values = rows.select(
        "session_id", F.when(F.col("key") == "sessionid", F.col("value")).alias("idv")
    ).distinct()
    agrees = F.coalesce(integer_decimal(F.col("idv")) == F.col("session_id"), F.lit(False))
    summary = id_values.groupBy("session_id").agg(
        F.count("idv").alias("_ids"),
        F.count_if(F.col("idv").isNotNull() & ~agrees).alias("_bad"),
        F.array_sort(F.collect_list("idv")).alias("values"),
    )
    problem = F.when(F.col("_ids") == 0, F.lit("missing")).when(F.col("_bad") > 0, F.lit("mismatch"))
    return (
        summary.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("session_id", "problem", "values")
    )


def conflicting_values(meta: DataFrame) -> DataFrame:
    """Session keys with two or more distinct values, with first and last values and counts."""
    rows = non_null(meta)
    per_value = rows.groupBy("session_id", "key", "value").agg(
        F.min(record_order()).alias("_first"),
        F.max(record_order()).alias("_last"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        per_value.groupBy("session_id", "key")
        .agg(
            F.min_by("value", "_first").alias("first_value"),
            F.max_by("value", "_last").alias("last_value"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
            F.sum("n").cast("bigint").alias("records"),
        )
        .where(F.col("distinct_values") >= 2)
    )
