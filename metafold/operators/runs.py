"""Order-sensitive folds over runs of adjacent records.

A store streams a response as records grouped by session, but a session may be
split within a response or continue in another one.  A *run* is a maximal
stretch of consecutive records (in ``seq`` order within one response) that
share ``session_id``.

Run numbering must not put a whole response into one task, because one
response, or one group of copies, may hold a large share of all rows.  So:

1. runs are numbered on the id columns alone: copies of a record (same
   ``request_id`` and ``seq``) are merged by a hash aggregation on the map
   side, and the records' keys and values join the run numbers only where a
   fold needs them;
2. records are windowed per ``(request_id, seq >> bucket_bits)``, so a window
   partition never holds more than ``2**bucket_bits`` positions of one
   response;
3. a small table with one row per bucket carries the last session of the
   previous bucket and the number of runs started before it, which stitches
   the buckets of a response together.

Its window runs per response over one row per bucket.  A bucket never spans two
envelopes, so that is at most one row per envelope of a single body.

``session_runs`` writes the run numbers to the shared folder once and reads them
back for each of its branches.  ``carry_forward`` needs every record's value in
order, so it numbers the runs where the records are, in smaller chunks that are
stitched in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.operators.select import non_null
from metafold.runtime import fresh_dir, write_parquet

# Records of one response handled by one window partition: 2^20 positions.
BUCKET_BITS = 20

# Records of one response that are carried forward together: 2^12 positions.
CHUNK_BITS = 12

# Runs whose carried values are kept together: 2^4.
BLOCK_BITS = 4


def run_positions(meta: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """``(request_id, seq, session_id, run, run_start)``: one row per record position.

    Only the three id columns take part, so copies are merged by a hash
    aggregation on longs and the windows sort narrow rows.
    """
    once = (
        meta.select("request_id", "seq", "session_id")
        .groupBy("request_id", "seq")
        .agg(F.min("session_id").alias("session_id"))
        .withColumn("_bucket", F.shiftright(F.col("seq"), int(bucket_bits)))
    )
    w = Window.partitionBy("request_id", "_bucket").orderBy("seq")
    local = once.withColumn("_prev", F.lag("session_id").over(w)).withColumn(
        "_inner",
        F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("session_id")), F.lit(1)).otherwise(F.lit(0)),
    )
    local = local.withColumn(
        "_inner_runs", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    by_bucket = Window.partitionBy("request_id").orderBy("_bucket")
    edges = (
        local.groupBy("request_id", "_bucket")
        .agg(
            F.min_by("session_id", "seq").alias("_first_sid"),
            F.max_by("session_id", "seq").alias("_last_sid"),
            F.sum("_inner").alias("_inner_total"),
        )
        .withColumn("_carry", F.lag("_last_sid").over(by_bucket))
        .withColumn(
            "_first_start",
            F.when(F.col("_carry").isNull() | (F.col("_carry") != F.col("_first_sid")), F.lit(1)).otherwise(F.lit(0)),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_first_start") + F.col("_inner_total")).over(
                    by_bucket.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("request_id", "_bucket", "_first_start", "_offset")
    )
    return (
        local.join(edges, ["request_id", "_bucket"])
        .withColumn("run_start", F.when(F.col("_prev").isNull(), F.col("_first_start")).otherwise(F.col("_inner")))
        .withColumn("run", (F.col("_offset") + F.col("_first_start") + F.col("_inner_runs")).cast("bigint"))
        .select("request_id", "seq", "session_id", "run", "run_start")
    )


def _saved(table: DataFrame, name: str) -> DataFrame:
    return write_parquet(table, fresh_dir(table.sparkSession, name))


def number_runs(meta: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """The records with copies dropped, each with ``run`` (1, 2, ... per response) and ``run_start``."""
    positions = run_positions(meta, bucket_bits).drop("session_id")
    return meta.dropDuplicates(["request_id", "seq"]).join(positions, ["request_id", "seq"])


def _key_values(meta: DataFrame, positions: DataFrame) -> DataFrame:
    """``(request_id, run, key, value)``: the last value of each key within each run.

    The wide records join the run numbers once; copies of a record carry the
    same value, so they need not be dropped for ``max_by``.
    """
    return (
        meta.select("request_id", "seq", "key", "value")
        .join(positions.select("request_id", "seq", "run"), ["request_id", "seq"])
        .groupBy("request_id", "run", "key")
        .agg(F.max_by(F.col("value"), F.col("seq")).alias("value"))
    )


def session_runs(meta: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One row per run: ``request_id, run, session_id, records, meta`` (last value wins in the run)."""
    rows = non_null(meta)
    positions = _saved(run_positions(rows, bucket_bits), "run-positions")
    runs = positions.groupBy("request_id", "run").agg(
        F.min("session_id").alias("session_id"), F.count(F.lit(1)).cast("bigint").alias("records")
    )
    maps = _key_values(rows, positions).groupBy("request_id", "run").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("meta")
    )
    return runs.join(maps, ["request_id", "run"]).select("request_id", "run", "session_id", "records", "meta")


def _chunks(rows: DataFrame) -> DataFrame:
    """``(request_id, _chunk, _before, _ends, _index, _from, _total)``: one row per chunk of a response.

    ``_ends`` runs end in the chunk and ``_before`` in earlier ones.  Only
    chunks in which a run ends need the values of earlier chunks; ``_index``
    numbers these, ``_from`` is the next such number after this chunk.
    """
    seen = rows.groupBy("request_id", "_chunk").agg(F.array_sort(F.collect_set(F.struct("seq", "session_id"))).alias("_seen"))
    changes = F.filter("_seen", lambda r, i: r["session_id"] != F.get("_seen", i - 1)["session_id"])
    sessions = seen.select(
        "request_id",
        "_chunk",
        F.element_at("_seen", 1)["session_id"].alias("_first"),
        F.element_at("_seen", -1)["session_id"].alias("_last"),
        F.size(changes).cast("bigint").alias("_changes"),
    )
    response = Window.partitionBy("request_id")
    w = response.orderBy("_chunk")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    ends_here = F.coalesce(F.lead("_first").over(w) != F.col("_last"), F.lit(True)).cast("bigint")
    needs = (F.col("_ends") > 0).cast("bigint")
    return (
        sessions.withColumn("_ends", F.col("_changes") + ends_here)
        .withColumn("_before", F.coalesce(F.sum("_ends").over(earlier), F.lit(0)))
        .withColumn("_index", F.coalesce(F.sum(needs).over(earlier), F.lit(0)))
        .withColumn("_from", F.col("_index") + needs)
        .withColumn("_total", F.sum(needs).over(response))
        .drop("_first", "_last", "_changes")
    )


def _carried_values(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """``(request_id, _chunk, key, value)``: the latest value of each key before each chunk in which a run ends."""
    w = Window.partitionBy("request_id", "key").orderBy("_chunk")
    return (
        rows.groupBy("request_id", "_chunk", "key")
        .agg(F.max_by("value", "seq").alias("value"))
        .join(chunks.select("request_id", "_chunk", "_from", "_total"), ["request_id", "_chunk"])
        .withColumn("_to", F.coalesce(F.lead("_from").over(w), F.col("_total")) - 1)
        .where(F.col("_from") <= F.col("_to"))
        .select("request_id", F.explode(F.sequence("_from", "_to")).alias("_index"), "key", "value")
        .join(chunks.where(F.col("_ends") > 0).select("request_id", "_index", "_chunk"), ["request_id", "_index"])
        .drop("_index")
    )


def carry_forward(meta: DataFrame, bucket_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per run whose map holds, for every key seen so far in the response, its latest value.

    This is the fold of the web query route: a run inherits each key it lacks
    from earlier runs of the same response.  Nothing carries across responses.
    The records are moved once, to chunks of ``2**bucket_bits`` positions, where
    copies are merged before they are sent.  Each chunk also gets the latest
    values from before it, so its runs are numbered and filled without another
    shuffle.  There, a value is kept once for every block of ``2**BLOCK_BITS``
    neighbouring runs in which it is valid, and each run picks its own.
    """
    rows = non_null(meta).select(
        "request_id", "seq", "session_id", "key", "value", F.shiftright("seq", int(bucket_bits)).alias("_chunk")
    )
    chunks = _saved(_chunks(rows), "run-chunks")
    here = ["request_id", "_chunk"]
    carried = _carried_values(rows, chunks).groupBy(*here).agg(
        F.collect_list(
            F.struct(F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("session_id"), "key", "value")
        ).alias("_carried")
    )
    records = (
        rows.groupBy(*here)
        .agg(F.collect_set(F.struct("seq", "session_id", "key", "value")).alias("_records"))
        .join(chunks.where(F.col("_ends") > 0).select(*here, "_before", "_ends"), here)
        .join(carried, here, "left")
        .select(*here, "_before", "_ends", F.inline(F.concat("_records", F.coalesce("_carried", F.array()))))
    )
    # Carried values have no position: they sort first and count as run 0 of the chunk.
    in_order = Window.partitionBy(*here).orderBy("seq")
    of_key = Window.partitionBy(*here, "key").orderBy("seq")
    starts = F.col("session_id").isNotNull() & ~F.col("session_id").eqNullSafe(F.col("_previous"))
    block = lambda run: F.shiftright(run, BLOCK_BITS)
    blocks = (
        records.withColumn("_previous", F.lag("session_id").over(in_order))
        .withColumn("run", F.sum(starts.cast("bigint")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_until", F.coalesce(F.lead("run").over(of_key) - 1, F.col("_ends")))
        .where(F.col("run") <= F.least("_until", "_ends"))
        .withColumn("_block", F.explode(F.sequence(block(F.col("run")), block(F.col("_until")))))
        .groupBy(*here, "_before", "_block")
        .agg(F.collect_list(F.struct("run", F.col("_until").alias("until"), "session_id", "key", "value")).alias("_values"))
    )
    own = F.filter("_values", lambda v: v["session_id"].isNotNull() & (block(v["run"]) == F.col("_block")))
    runs = F.array_distinct(F.transform(own, lambda v: F.struct(v["run"].alias("_run"), v["session_id"].alias("session_id"))))
    valid = F.filter("_values", lambda v: F.col("_run").between(v["run"], v["until"]))
    entries = F.transform(valid, lambda v: F.struct(v["key"], v["value"]))
    return blocks.select("request_id", "_before", "_values", F.inline(runs)).select(
        "request_id", (F.col("_before") + F.col("_run")).alias("run"), "session_id", F.map_from_entries(entries).alias("meta")
    )


def split_sessions(meta: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Sessions that are not one contiguous block: ``session_id, runs, responses, records``."""
    runs = run_positions(meta, bucket_bits)
    per_response = runs.groupBy("session_id", "request_id").agg(
        F.sum("run_start").alias("runs"), F.count(F.lit(1)).alias("records")
    )
    return (
        per_response.groupBy("session_id")
        .agg(
            F.sum("runs").cast("bigint").alias("runs"),
            F.count(F.lit(1)).cast("bigint").alias("responses"),
            F.sum("records").cast("bigint").alias("records"),
        )
        .where(F.col("runs") > 1)
    )


def limit_runs(meta: DataFrame, n: int | None, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Records of the first ``n`` runs of each response; ``None`` or negative keeps all."""
    runs = number_runs(non_null(meta), bucket_bits)
    if n is None or n < 0:
        return runs
    return runs.where(F.col("run") <= int(n))
