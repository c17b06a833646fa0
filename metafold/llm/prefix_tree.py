"""The tree of conversation beginnings: which first turns are shared, and how much text that would save.

A conversation is written as the codes of its turns, one after the other; the
code of a turn stands for all turns up to it, so it names a node of the tree.
The tree is peeled from its deepest level: conversations that end there are
merged with what is left of deeper ones, and without its last turn every node
takes part in the level above, together with the sums of its subtree.

Most beginnings are shared by few conversations, whose part of the tree is
peeled within a task.  Only beginnings that very many different conversations
share are peeled by Spark, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from metafold.runtime import fresh_dir, write_parquet

DIGEST = 16  # bytes
CODE = DIGEST + 4  # bytes a turn: a digest, and the size of the text
GROUP_BYTES = 1 << 20  # codes that a task peels together, or FEW conversations if they are longer
FEW = 50
WIDE = 100_000  # children; nodes with more are joined apart, and there can't be many of them
SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]


def path(turns: Column) -> Column:
    """The codes of all turns of a conversation, an array of ``(role, text)``; null roles and texts read as empty."""

    def add(before: Column, turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.sha2(F.concat_ws(":", F.hex(F.substring(before, -CODE, DIGEST)), F.length(role), role, text), 256)
        return F.concat(before, F.unhex(F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.octet_length(text)), 8, "0"))))

    return F.coalesce(F.aggregate(turns, F.unhex(F.lit("")), add), F.unhex(F.lit("")))


def node_id(path: Column) -> Column:
    """The name of the node where a path ends: hexadecimal digits, none for the root."""
    return F.lower(F.hex(F.substring(path, -CODE, DIGEST)))


def peel(rows: list[tuple[bytes, object, int]], top: int) -> Iterator[tuple]:
    """All nodes of ``top`` or more turns above some different conversations, deepest first.

    Takes ``(path, smallest id, conversations)`` and gives ``(path, depth,
    smallest id, conversations, children, leaves, saved bytes)``, where the path
    may go on below the node.
    """
    ended: dict[int, list] = {}
    for path, low, n in rows:
        ended.setdefault(len(path) // CODE, []).append((path, low, n, 0, 0, 0))
    left: list = []
    for depth in range(max(ended), top - 1, -1):
        nodes: dict[bytes, list] = {}
        last = CODE * (depth - 1)
        for path, low, *sums in ended.get(depth, []) + left:
            node = nodes.setdefault(path[last : last + DIGEST] if depth else b"", [path, low, 0, 0, 0, 0])
            if low is not None and (node[1] is None or low < node[1]):
                node[1] = low
            for i, x in enumerate(sums, 2):
                node[i] += x
        left = []
        for path, low, n, children, leaves, saved in nodes.values():
            size = int.from_bytes(path[last + DIGEST : last + CODE]) if depth else 0
            leaves, saved = max(leaves, 1), saved + (n - 1) * size
            yield path, depth, low, n, children, leaves, saved
            left.append((path, low, n, 1, leaves, saved))


def peel_groups(groups: DataFrame) -> DataFrame:
    """Peels groups of conversations that share their first ``top`` turns, each within a task.

    ``above`` is the path of the parent for the node that a group hangs on.
    """
    id_type = groups.schema["first_id"].dataType
    fields = [("node", pa.string()), ("parent", pa.string()), ("depth", pa.int32()), ("first_id", to_arrow_type(id_type)), *[(c, pa.int64()) for c in SUMS], ("above", pa.binary())]
    schema = pa.schema(fields)

    def nodes(rows: list, top: int) -> Iterator[tuple]:
        for path, depth, *found in peel(rows, top):
            at = CODE * (depth - 1)
            parent = None if not depth else path[max(at - CODE, 0) : at - CODE + DIGEST].hex() if depth > 1 else ""
            yield path[at : at + DIGEST].hex() if depth else "", parent, depth, *found, path[:at] if depth == top and depth else None

    def peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, done = [], None, []
        for batch in batches:
            for top, path, low, n in zip(*[batch.column(c).to_pylist() for c in ("top", "path", "first_id", "n_convs")], strict=True):
                now = (top, path[: CODE * top])
                if now != key and held:
                    done += nodes(held, key[0])
                    held = []
                key = now
                held.append((path, low, n))
                if len(done) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
                    done = []
        done += nodes(held, key[0]) if held else []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)

    key = F.substring("path", F.lit(1), F.col("top") * CODE)
    dealt = groups.withColumn("key", key).repartition("top", "key").sortWithinPartitions("top", "key").select("top", "path", "first_id", "n_convs")
    sums = ",".join(f"{c} bigint" for c in SUMS)
    return dealt.mapInArrow(peeled, f"node string, parent string, depth int, first_id {id_type.simpleString()}, {sums}, above binary")


def prefix_tree(chats: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct sequence of first turns, from the root (no turns) on.

    ``chats`` has one row per conversation: its id and ``turns``, an array of
    structs with ``role`` and ``text`` (null: empty), itself null or empty for
    a conversation without turns.  A repeated row is one more conversation.

    Columns: ``node`` (see :func:`node_id`) and ``parent`` (null for the root);
    ``depth`` in turns; ``first_id``, the smallest id of the node's
    conversations, and ``parent_first_id``; ``n_convs``, the conversations that
    begin so; ``n_children``; ``n_leaves``, nodes without children in the
    subtree, the node itself included; and ``saved_bytes``, the text that is
    stored more than once in the subtree.  Null ids count as conversations but
    are no one's smallest id.  An empty table has no nodes.

    Takes a few small jobs for each turn that very many different conversations
    have in common from their first one on; other turns cost no job.
    """
    folder = fresh_dir(chats.sparkSession, "prefix-tree")
    ended = chats.select(path(F.col(turns_col)).alias("path"), F.col(id_col).alias("first_id")).groupBy("path").agg(F.min("first_id").alias("first_id"), F.count("*").alias("n_convs"))
    rest = write_parquet(ended, f"{folder}/ended")
    groups, shared = [], []  # what tasks peel, and what ends at or below each widely shared beginning
    while True:
        depth = len(shared)
        rest = rest.where(F.octet_length("path") >= CODE * depth).withColumn("key", F.substring("path", 1, CODE * depth))
        many = rest.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.octet_length("path")).alias("size")).where((F.col("n") > FEW) & (F.col("size") > GROUP_BYTES))
        many = write_parquet(many.select("key", F.lit(True).alias("many")), f"{folder}/many/{depth}")  # at most one for each GROUP_BYTES
        if many.isEmpty():
            groups.append(rest.select(F.lit(depth).alias("top"), "path", "first_id", "n_convs"))
            break
        marked = write_parquet(rest.join(many, "key", "left").drop("key"), f"{folder}/marked/{depth}")
        groups.append(marked.where("many is null").select(F.lit(depth).alias("top"), "path", "first_id", "n_convs"))
        rest = marked.where("many").drop("many")
        shared.append(rest)
    every = groups[0]
    for group in groups[1:]:
        every = every.unionByName(group)
    peeled = write_parquet(peel_groups(every), f"{folder}/peeled")
    found, below = peeled.drop("above"), None
    none = F.lit(0).cast("bigint")
    for depth in range(len(shared) - 1, -1, -1):
        rows = shared[depth].where(F.octet_length("path") == CODE * depth).select("path", "first_id", "n_convs", *[none.alias(c) for c in SUMS[1:]])
        hung = peeled.where((F.col("depth") == depth + 1) & F.col("above").isNotNull()).withColumnRenamed("above", "path")
        if below is not None:
            hung = hung.select("path", "first_id", *SUMS).unionByName(below.withColumn("path", F.substring("path", 1, CODE * depth)).select("path", "first_id", *SUMS))
        rows = rows.unionByName(hung.select("path", "first_id", "n_convs", F.lit(1).cast("bigint").alias("n_children"), "n_leaves", "saved_bytes"))
        size = F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("bigint") if depth else none
        nodes = rows.groupBy("path").agg(F.min("first_id").alias("first_id"), *[F.sum(c).alias(c) for c in SUMS])
        nodes = nodes.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("saved_bytes", F.col("saved_bytes") + (F.col("n_convs") - 1) * size)
        below = write_parquet(nodes, f"{folder}/shared/{depth}")
        parent = node_id(F.substring("path", 1, CODE * (depth - 1))) if depth else F.lit(None).cast("string")
        found = found.unionByName(below.select(node_id(F.col("path")).alias("node"), parent.alias("parent"), F.lit(depth).alias("depth"), "first_id", *SUMS))
    return with_parents(found)


def with_parents(nodes: DataFrame) -> DataFrame:
    """Adds each node's parent and its smallest id.

    A node can have a large share of all others as its children, so the few with
    more than ``WIDE`` are sent to every task (at most one for each ``WIDE`` rows
    of the table), and only the rest are joined by a shuffle.
    """
    parents = nodes.where("n_children > 0").select(F.col("node").alias("_id"), F.struct("first_id").alias("_found"), "n_children")
    wide = parents.where(F.col("n_children") > WIDE).select(F.col("_id").alias("parent"), F.col("_found").alias("_wide"))
    narrow = parents.where(F.col("n_children") <= WIDE).select(F.col("_id").alias("_key"), F.col("_found").alias("_narrow"))
    found = nodes.join(F.broadcast(wide), "parent", "left")
    # Children of wide nodes and the root look for nothing, each under a name of its own.
    key = F.when(F.col("parent").isNull() | F.col("_wide").isNotNull(), F.concat(F.lit("-"), "node")).otherwise(F.col("parent"))
    found = found.withColumn("_key", key).join(narrow, "_key", "left")
    return found.withColumn("parent_first_id", F.coalesce("_wide", "_narrow")["first_id"]).select("node", "parent", "first_id", "parent_first_id", F.col("depth").cast("bigint").alias("depth"), *SUMS)


def id_digests(members: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """``(key, sha256)``: the digest of each key's ids in ascending order, joined by commas.

    The ids of a key pass through one task in order and are never held together,
    so a key may have any number of them.  Null ids are left out.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            keys, ids = batch.column(0), batch.column(1)
            runs = pc.run_end_encode(keys)
            done, begin = [], 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                told = ",".join(map(str, ids[begin:end].to_pylist())).encode()
                if value == key:
                    state.update(b"," + told)
                else:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = value, hashlib.sha256(told)
                begin = end
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in done], "sha256": [d for _, d in done]}, schema)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "sha256": [state.hexdigest()]}, schema)

    schema = pa.schema([("key", pa.string()), ("sha256", pa.string())])
    rows = members.select(F.col(key_col).alias("key"), F.col(id_col).alias("id")).where("id is not null")
    return rows.repartition("key").sortWithinPartitions("key", "id").mapInArrow(digests, "key string, sha256 string")


def tree_digests(chats: DataFrame) -> DataFrame:
    """The tree over ``chats`` (``conv_id``, ``turns``) with a digest of the ids that end at each node."""
    ends = id_digests(chats.select(node_id(path(F.col("turns"))).alias("node"), "conv_id"), "node", "conv_id")
    found = prefix_tree(chats).join(ends.withColumnRenamed("key", "node"), "node", "left")
    return found.select(
        F.col("first_id").alias("conv_id"),
        "depth",
        F.col("parent_first_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
