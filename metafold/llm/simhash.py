"""SimHash near-duplicates: 64-bit fingerprints that differ in a few bits.

The distance of a fingerprint to a fixed reference fingerprint (a pivot)
changes by at most as many bits as the fingerprint itself.  Pairs whose
distances to any pivot lie further apart are discarded before they are
compared.  The first pivot already deals the fingerprints out: only those that
agree in a half of their bits and lie near each other by that pivot meet in a
task; there a table of distances to all pivots leaves the few pairs to verify.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.llm.grouping import candidate_groups, components
from metafold.runtime import fresh_dir, write_parquet

SHINGLE = 3
MAX_BITS = 2
SEED = 42
BLOCK = 2048
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority bits of the XXH64 hashes of all word shingles; 0 for a text without words."""
    words = text.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    majority = (seen @ BITS_OF_BYTE).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def near_pairs(prints: np.ndarray, parts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of a group within ``max_bits``: pivots first, then the fingerprints themselves."""
    order = np.argsort(np.bitwise_count(prints ^ PIVOTS[0]), kind="stable")
    prints, parts = prints[order], parts[order]
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    last = np.searchsorted(table[:, 0], table[:, 0] + max_bits, "right")
    across = parts.min() != parts.max()
    left, right = [], []
    for i in range(len(prints) - 1):
        near = np.arange(i + 1, last[i])
        for pivot in range(1, len(PIVOTS)):
            if len(near) < 8:
                break
            near = near[np.abs(table[near, pivot] - table[i, pivot]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[i]) <= max_bits]
        near = near[parts[near] != parts[i]] if across else near
        left.append(np.full(len(near), i))
        right.append(near)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def banded(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(key, print)`` such that fingerprints within ``max_bits`` share a key.

    The 64 bits are cut into ``2 * max_bits`` blocks, of which two close
    fingerprints agree in at least half.  Their distances to the first pivot
    fall into the same cell or the next one.
    """
    blocks = max(2, 2 * max_bits)
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen) for chosen in combinations(range(blocks), blocks - max(1, max_bits))]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x)
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(signed(mask)).alias("bits")) for i, mask in enumerate(masks)])
    cell = F.floor(F.bit_count(F.col("print").bitwiseXOR(signed(int(PIVOTS[0])))) / (max_bits + 1)).cast("int")
    spread = prints.select("print", F.explode(bands).alias("b"), cell.alias("cell")).select("print", "b", F.explode(F.array("cell", F.col("cell") + 1)).alias("cell"))
    return spread.select(F.struct("b.band", "b.bits", "cell").alias("key"), "print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, print, component)`` of every row: its fingerprint, and the smallest id among all near copies it reaches.

    Texts are cut at ASCII white space, A-Z in lower case, into shingles of
    ``shingle`` words (a shorter text is one).  Two texts are linked if their
    fingerprints differ in at most ``max_bits`` bits.  Null texts and those
    without words have the fingerprint zero and are linked like any other.
    Equal fingerprints are compared once, however many rows have them.
    """
    spark = docs.sparkSession

    @F.arrow_udf("bigint")
    def prints_of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0 for t in texts.cast(pa.large_binary())], pa.int64())

    table = write_parquet(docs.select(F.col(id_col).alias("id"), prints_of(F.col(text_col)).alias("print")), fresh_dir(spark, "fingerprints"))
    distinct = table.groupBy("print").agg(F.min("id").alias("first"))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(members: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(members).to_numpy()
        flat = members.flatten()
        prints, parts = flat.field("print").to_numpy().view(np.uint64), flat.field("part").to_numpy()
        a, b, counts = [], [], []
        for end, size in zip(np.cumsum(sizes), sizes, strict=True):
            own = prints[end - size : end]
            root = forest(size, *near_pairs(own, parts[end - size : end], max_bits))
            linked = np.flatnonzero(root != np.arange(size))
            a.append(own[linked])
            b.append(own[root[linked]])
            counts.append(len(linked))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x).view(np.int64)) if x else pa.array([], pa.int64()) for x in (a, b)], names=["a", "b"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pairs)

    groups = candidate_groups(banded(distinct.select("print"), max_bits), "key", "print", BLOCK)
    joined = components(groups.select(F.inline(links("members"))))
    # A component is named by a fingerprint so far; the smallest id of all its fingerprints is wanted.
    rooted = distinct.join(joined, F.col("print") == joined["id"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    rooted = write_parquet(rooted, fresh_dir(spark, "fingerprint-roots"))
    lowest = write_parquet(rooted.groupBy("root").agg(F.min("first").alias("component")), fresh_dir(spark, "fingerprint-components"))
    named = write_parquet(rooted.join(lowest, "root").select("print", "component"), fresh_dir(spark, "fingerprint-names"))
    return table.join(named, "print").select("id", "print", "component")


def as_hex(column: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def remove_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; see :func:`near_duplicates`.

    Rows that repeat an id count as one document and stay or go together.
    """
    found = near_duplicates(docs, id_col=id_col, **options)
    kept = found.where(F.col("id").eqNullSafe(F.col("component"))).select(F.col("id").alias("_kept")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")
