"""Sessions as lists in parts, stored by session id for repeated lookups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from metafold.operators.sessions import key_lists
from metafold.runtime import fresh_dir


def write_session_parts(meta: DataFrame, buckets: int = 64, path: str | None = None) -> str:
    """Writes ``(session_id, key, request_id, values)`` as a table and returns its name.

    Each part has the values of one key in one response, in record order, so no
    row grows with the session.  The table is bucketed by ``session_id``: a join
    or grouping by it reads each bucket in one task and doesn't shuffle the
    table.  Take more ``buckets`` for a larger table, about one for each 200 MB.
    """
    name = f"session_parts_{uuid.uuid4().hex}"
    rows = key_lists(meta, per_response=True)
    rows.write.bucketBy(buckets, "session_id").sortBy("session_id").option("path", path or fresh_dir(meta.sparkSession, name)).saveAsTable(name)
    return name


def session_parts(ids: DataFrame, table: str) -> DataFrame:
    """All parts of the sessions in ``ids`` from a table written by :func:`write_session_parts`.

    The ids are dealt like the table's buckets, so that only they are shuffled.
    """
    spark = ids.sparkSession
    buckets = int(spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Num Buckets'").first()["data_type"])
    return spark.table(table).join(ids.select("session_id").repartition(buckets, "session_id").distinct(), "session_id", "left_semi")
