"""JSON output in the shape the entry points return.

Sessions become one JSON object per session, its keys as members (absent keys
are simply not there); value counts become ``{"<key>": value, "count": n}``
objects, one per value, never sharing members across rows.  Serialisation is
``to_json`` in the JVM, and files are written as one object per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.operators.sessions import session_maps


def sessions_json(meta: DataFrame) -> DataFrame:
    """``(session_id, json)``: each session's last values as one JSON object."""
    return session_maps(meta).select("session_id", F.to_json(F.col("meta")).alias("json"))


def value_counts_json(counts: DataFrame, key: str) -> DataFrame:
    """``(value, json)``: ``{"<key>": value, "count": n}`` for each counted value of one key."""
    obj = F.struct(F.col("value").alias(key), F.col("count").cast("bigint").alias("count"))
    return counts.select("value", F.to_json(obj).alias("json"))


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Writes one JSON object per line (the ``column`` text) to a new folder."""
    df.select(column).write.mode("errorifexists").text(path)


def write_meta_table(meta: DataFrame, path: str, partitions: int | None = None) -> None:
    """Writes a meta table laid out for key-filtered reads.

    Rows are range-partitioned on ``(key, session_id, request_id, seq)`` and
    sorted the same way within each file, so every Parquet row group covers a
    narrow range of keys and a ``key IN (...)`` filter skips the row groups of
    other keys by their statistics.  Ranging on the full order, not on ``key``
    alone, spreads a key or a session that holds many rows over many files.
    """
    spark = meta.sparkSession
    n = int(partitions) if partitions else int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "session_id", "request_id", "seq"]
    (
        meta.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .parquet(path)
    )
