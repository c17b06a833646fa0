"""Near-duplicate vectors: sign hashing by random hyperplanes, exact cosines, connected components.

Vectors that point the same way lie on the same side of most hyperplanes.  Each
of several tables groups the vectors by their sides of a few hyperplanes; all
pairs of a group are compared by their cosine.  A pair is counted in the first
table that brings it together, so no pair needs to be written.  Equal vectors
are merged before and compared as one, so exact copies cost no comparisons
however many there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.grouping import candidate_groups, components
from metafold.llm.simhash import forest
from metafold.runtime import fresh_dir, write_parquet

GROUP = 2048  # vectors on the same sides, on average: larger groups need fewer tables, each of which moves all vectors
BLOCK = 8192


def plan_tables(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table, so that groups stay small, and the tables that find a pair at the threshold with the wanted chance."""
    planes = min(24, math.ceil(math.log2(max(rows / GROUP, 1))))
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same))) if planes else 1


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def sides(unit: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """(vectors, tables) numbers whose bits tell the sides of each table's hyperplanes."""
    normals = np.random.default_rng(unit.shape[1]).standard_normal((tables * planes, unit.shape[1]))  # fewer tables have the same first rows
    bits = (unit @ normals.T > 0).reshape(len(unit), tables, planes)
    return bits @ (1 << np.arange(planes))


def count_links(copies: np.ndarray, parts: np.ndarray, vectors: np.ndarray, table: int, planes: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a group: links, copies included, that no earlier table finds, and the first row reachable by them.

    The rows are compared with all others some at a time, so that memory stays bounded however many are linked.
    """
    n = len(vectors)
    across = parts.min() != parts.max()
    unit = unit_vectors(vectors)
    earlier = sides(unit, planes, table).T
    counts, root = np.zeros(n, np.int64), np.arange(n)
    step = max(1, (1 << 21) // n)
    for at in range(0, n, step):
        linked = unit[at : at + step] @ unit.T >= threshold
        linked[np.arange(len(linked)), np.arange(at, at + len(linked))] = False
        if across:
            linked &= parts[at : at + step, None] != parts
        left, right = np.nonzero(linked)
        left += at
        for side in earlier:
            fresh = side[left] != side[right]
            left, right = left[fresh], right[fresh]
        if len(left):
            counts += np.bincount(left, copies[right], n).astype(np.int64)
            root = forest(n, np.concatenate([np.arange(n), left]), np.concatenate([root, right]))
    return counts, root


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, recall: float = 0.97) -> DataFrame:
    """``(id, n_links, component)``: one row for each row of ``vectors``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``threshold``; ``component`` is the smallest id reachable by links, the
    own id included.  No pair below the threshold is linked; of those at it,
    the share ``recall`` is found, of closer pairs more.  Vectors that are
    null, zero or have null or non-finite components, and those of another
    length than the other, are not linked.  A repeated row counts once.  Ids
    are whole numbers.  Tables of up to ``GROUP`` vectors are compared whole.
    """
    spark = vectors.sparkSession
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"  # half as much to move
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("id").isNotNull() & sound
    content = F.when(usable, F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))  # 128 bits
    rows = rows.withColumn("content", content)
    owners = write_parquet(rows.select("id", "content"), fresh_dir(spark, "vector-owners"))
    kinds = owners.where("content is not null").distinct().groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    kinds = write_parquet(kinds, fresh_dir(spark, "vector-kinds"))
    distinct = rows.join(kinds.select("content", F.col("first").alias("id"), "copies"), ["content", "id"]).distinct()
    planes, tables = plan_tables(kinds.count(), threshold, recall)

    @F.arrow_udf("array<bigint>")
    def keys(column: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(column).to_numpy()
        out = np.empty((len(column), tables), np.int64)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            out[own] = sides(unit_vectors(column.take(pa.array(own)).flatten().to_numpy().reshape(-1, size)), planes, tables)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * tables, pa.int32()), pa.array(out.ravel()))

    @F.arrow_udf("array<struct<id:bigint,n:bigint,root:bigint>>")
    def links(members: pa.Array, table: pa.Array) -> pa.Array:
        out = []
        for group, number in zip(members, table.to_pylist(), strict=True):
            flat = group.values
            ids = flat.field("id").to_numpy()
            own = flat.field("vector").flatten().to_numpy().reshape(len(ids), -1)
            n, root = count_links(flat.field("copies").to_numpy(), flat.field("part").to_numpy(), own, number, planes, threshold)
            out.append([{"id": ids[i], "n": n[i], "root": ids[root[i]]} for i in np.flatnonzero(n)])
        return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64()), ("root", pa.int64())])))

    spread = distinct.select("id", "copies", "vector", F.posexplode(keys("vector")).alias("table", "side"))
    keyed = spread.select(F.struct("table", "side", F.size("vector").alias("length")).alias("key"), "id", "copies", "vector", "table")
    groups = candidate_groups(keyed, "key", "id", BLOCK)
    found = write_parquet(groups.select(F.inline(links("members", F.col("members")[0]["table"]))), fresh_dir(spark, "vector-links"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).where("a != b"))
    named = kinds.join(counts.withColumnRenamed("id", "first"), "first", "left").join(joined.withColumnRenamed("id", "first"), "first", "left")
    named = named.select("content", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component"))
    linked = owners.join(named, "content", "left")
    return linked.select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "id").alias("component"))
