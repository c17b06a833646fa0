"""Removal of long passages that occur more than once in a corpus, by suffix arrays.

A passage is a string of ``length`` bytes.  Every passage has one anchor, the
128 bytes in it with the lowest hash, so equal passages have equal anchors.
Consecutive starts with the same anchor form a stretch, and only stretches
whose anchor occurs again anywhere can hold a repeated passage.  Stretches that
occur again as a whole are settled by their digests.  One copy of each of the
others goes to shards of about a megabyte, an anchor to one shard; each shard
gets a suffix array, where equal passages are neighbours with a long common
prefix.  An anchor with too many stretches for one suffix array is spread over
several, in one shard or more; those also hand on the hashes of their passages
in order, which are looked up in each other's by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.suffix_array import MAX_BYTES, common_prefixes, suffix_ranks
from metafold.llm.text import PAD, mix, pieces
from metafold.runtime import fresh_dir, write_parquet

LENGTH = 400
ANCHOR = 128
SECTION = 1 << 20  # starts looked at together
SHARD_BYTES = 1 << 20
STRETCHES = 1024  # of one anchor that is not spread
PASSAGES = 1 << 19  # that meet in one lookup across shards
BYTE_HASHES = np.random.default_rng(400).integers(0, 2**64, 256, np.uint64)
END = 0xFE  # closes a stretch in a shard; never a byte of UTF-8
NO_ZERO = bytes([0xFF, *range(1, 256)])


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    h = left * np.uint64(0x9E3779B97F4A7C15)
    h += right
    h ^= h >> np.uint64(31)
    return h


def passage_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the ANCHOR bytes, and of the ``length`` bytes, from every position that has them."""
    h, size, at, whole = BYTE_HASHES[data], 1, 0, None
    anchors = h
    while size <= length:
        if size == ANCHOR:
            anchors = h
        if length & size:  # the passage's parts have the sizes of its binary digits, smallest first
            part = h[at:]
            whole = part if whole is None else joined(whole[: len(part)], part)
            at += size
        size *= 2
        if size <= length:
            h = joined(h[: -size // 2], h[size // 2 :])
    return anchors, whole


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor hash and digest of each stretch in some texts of up to SECTION starts."""
    if len(data) < length:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.uint64, np.uint64))
    anchors, whole = passage_hashes(data, length)
    places = np.arange(len(anchors), dtype=np.uint64)
    at = (lowest((anchors & ~np.uint64((1 << 21) - 1)) | places, length - ANCHOR + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
    change = np.zeros(len(at) + 1, np.int64)
    long = np.diff(offsets) >= length
    change[offsets[:-1][long]] += 1
    change[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(change)[:-1] > 0
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1] | (at[1:] != at[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | fresh[1:]
    first, end = np.flatnonzero(fresh), np.flatnonzero(last)
    anchor = anchors[at[first]]
    shape = (at[first] - first) * (length + 1) + end - first
    return first, end - first + 1, anchor, mix(joined(joined(whole[first], whole[end]), joined(anchor, shape.astype(np.uint64))))


def find_stretches(length: int):
    """All stretches of the texts, as a function for ``mapInArrow`` over (id, check, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text"), SECTION):
                for begin in range(0, max(piece.size - length + 1, 0), SECTION):  # more than one only for a very long text
                    end = min(piece.size, begin + SECTION + length - 1)
                    first, n, anchor, digest = stretches(piece.data[begin:end], np.clip(piece.offsets - begin, 0, end - begin), length)
                    first = first + begin
                    row = np.searchsorted(piece.offsets, first, "right") - 1
                    rows = pa.array(row + piece.first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(rows), batch.column("check").take(rows), pa.array(first - piece.offsets[row], pa.int32()), pa.array(n, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64))],
                        ["id", "check", "start", "n", "anchor", "digest"],
                    )

    return run


def shard_repeats(members: list[dict], length: int, buckets: int) -> tuple[list[dict], list[dict]]:
    """Repeated passages among one shard's stretches, and what it hands on of anchors that other shards have too."""
    text = b"".join(m["text"].translate(NO_ZERO) + bytes([END]) for m in members)
    data = np.frombuffer(text + bytes(PAD), np.uint8)
    counts = np.array([m["n"] for m in members])
    starts = np.append(0, np.cumsum(counts + length))[:-1]  # a stretch has n + length - 1 bytes and its end
    here, before, prefix = common_prefixes(data, suffix_ranks(data), starts, counts)
    repeated = np.zeros(len(data), np.bool_)
    long = prefix >= length
    repeated[here[long]] = repeated[before[long]] = True
    hits = []
    for member, start, n in zip(members, starts, counts, strict=True):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated[start : start + n].view(np.int8), [0]])))
        hits += [{"digest": member["digest"], "at": int(a), "n": int(b - a)} for a, b in edges.reshape(-1, 2)]
    passages = []
    spread = np.repeat([m["spread"] for m in members], counts)
    if spread.any():
        by_position = np.lexsort((here,))
        here, long = here[by_position], long[by_position]
        own = np.flatnonzero(spread & ~long)  # one of each kind: the first in suffix order
        hashes = passage_hashes(data, length)[1][here[own]]
        member = np.repeat(np.arange(len(members)), counts)[own]
        digests = np.array([m["digest"] for m in members])[member]
        order = np.argsort(hashes)
        bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
        for b in np.unique(bucket):
            some = order[bucket[order] == b]
            passages.append({"bucket": int(b), "hashes": hashes[some].tobytes(), "digests": digests[some].tobytes(), "places": (here[own] - starts[member])[some].astype(np.int32).tobytes()})
    return hits, passages


def across_shards(shards: list[dict]) -> list[dict]:
    """The passages that more than one shard has, found by binary search in all shards' sorted hashes."""
    every = np.sort(np.concatenate([np.frombuffer(s["hashes"], np.uint64) for s in shards]))
    hits = []
    for shard in shards:
        own = np.frombuffer(shard["hashes"], np.uint64)
        again = np.flatnonzero(np.searchsorted(every, own, "right") - np.searchsorted(every, own, "left") > 1)
        digests, places = np.frombuffer(shard["digests"], np.int64)[again], np.frombuffer(shard["places"], np.int32)[again]
        order = np.lexsort((places, digests))
        digests, places = digests[order], places[order]
        fresh = np.ones(len(order), np.bool_)
        fresh[1:] = (digests[1:] != digests[:-1]) | (np.diff(places) != 1)
        begin = np.flatnonzero(fresh)
        sizes = np.diff(np.append(begin, len(order)))
        hits += [{"digest": int(d), "at": int(p), "n": int(n)} for d, p, n in zip(digests[begin], places[begin], sizes, strict=True)]
    return hits


HITS = "array<struct<digest:bigint,at:int,n:int>>"


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``(id, check, spans)`` of the texts that repeat something; spans may overlap.  ``check`` is a hash of the text."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("check"), F.col(text_col).alias("text")).where("text is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    saved = lambda df, name: write_parquet(df, fresh_dir(spark, f"repeats-{name}"))

    found = saved(texts.mapInArrow(find_stretches(length), f"id {id_type}, check bigint, start int, n int, anchor bigint, digest bigint"), "stretches")
    again = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("digest") != F.max("digest")).alias("mixed")).where("times > 1")
    again = saved(found.join(saved(again.drop("times"), "anchors"), "anchor"), "candidates")
    kinds = again.where("mixed").groupBy("digest").agg(F.min("anchor").alias("anchor"), F.count("*").alias("times"), F.min(F.struct("id", "check", "start", "n")).alias("copy"))
    kinds = saved(kinds, "kinds")
    settled = again.where("not mixed").unionByName(again.where("mixed").join(kinds.where("times > 1").select("digest"), "digest", "left_semi"))

    # Shards for the stretches that differ although they share an anchor.
    total, passages = kinds.agg(F.sum(F.col("copy")["n"] + length), F.sum(F.col("copy")["n"])).first()
    shards = (total or 0) // SHARD_BYTES + 1
    buckets = (passages or 0) // PASSAGES + 1
    most = max(1, min(STRETCHES, MAX_BYTES // 2 // (2 * length)))  # a stretch has less than twice the passage's bytes
    frequent = saved(kinds.groupBy("anchor").count().where(F.col("count") > most).select("anchor", F.ceil(F.col("count") / most).cast("int").alias("parts")), "frequent")
    dealt = kinds.join(frequent, "anchor", "left").select(
        "copy", F.struct(F.pmod(F.xxhash64("anchor", F.pmod("digest", F.coalesce("parts", F.lit(1)))), F.lit(shards)).alias("shard"), F.col("parts").isNotNull().alias("spread"), "anchor", "digest", F.col("copy.start").alias("start"), F.col("copy.n").alias("n")).alias("cut")
    )
    cuts = dealt.groupBy("copy.id", "copy.check").agg(F.collect_list("cut").alias("cuts"))

    @F.arrow_udf("array<binary>")
    def cut_out(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.cast(pa.large_binary()), cuts, strict=True):
            data = text.as_buffer().to_pybytes()
            out.append([data[c["start"] : c["start"] + c["n"] + length - 1] for c in own.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    @F.arrow_udf(f"struct<hits:{HITS},passages:array<struct<bucket:int,hashes:binary,digests:binary,places:binary>>>")
    def repeats(shards: pa.Array) -> pa.Array:
        out = []
        for shard in shards:
            hits, passages, held, size = [], [], [], 0
            members = sorted(shard.as_py(), key=lambda m: (m["anchor"], m["digest"]))
            for i, member in enumerate(members):
                held.append(member)
                size += len(member["text"]) + 1
                last = i + 1 == len(members)
                if last or (size > MAX_BYTES // 2 and (member["spread"] or members[i + 1]["anchor"] != member["anchor"])):
                    more = shard_repeats(held, length, buckets)
                    hits, passages, held, size = hits + more[0], passages + more[1], [], 0
            out.append({"hits": hits, "passages": passages})
        hit = pa.struct([("digest", pa.int64()), ("at", pa.int32()), ("n", pa.int32())])
        passage = pa.struct([("bucket", pa.int32()), ("hashes", pa.binary()), ("digests", pa.binary()), ("places", pa.binary())])
        return pa.array(out, pa.struct([("hits", pa.list_(hit)), ("passages", pa.list_(passage))]))

    @F.arrow_udf(HITS)
    def meet(shards: pa.Array) -> pa.Array:
        return pa.array([across_shards(s.as_py()) for s in shards], pa.list_(pa.struct([("digest", pa.int64()), ("at", pa.int32()), ("n", pa.int32())])))

    own = cuts.select(F.col("id").alias("_id"), F.col("check").alias("_check"), "cuts")
    strips = texts.join(own, F.col("id").eqNullSafe(F.col("_id")) & (F.col("check") == F.col("_check"))).select(F.inline(F.arrays_zip("cuts", cut_out("text", "cuts").alias("strips")))).toDF("cut", "strip")
    member = F.struct(F.col("cut.anchor"), F.col("cut.spread"), F.col("cut.digest"), F.col("cut.n"), F.col("strip").alias("text"))
    sharded = strips.groupBy("cut.shard").agg(F.collect_list(member).alias("members"))
    looked = saved(sharded.select(repeats("members").alias("r")).select("r.*"), "shards")
    met = looked.select(F.inline("passages")).groupBy("bucket").agg(F.collect_list(F.struct("hashes", "digests", "places")).alias("shards"))
    hits = looked.select(F.inline("hits")).unionByName(met.select(F.inline(meet("shards"))))
    placed = hits.join(kinds.where("times = 1"), "digest").select("copy.id", "copy.check", (F.col("copy.start") + F.col("at")).alias("start"), "n")

    every = settled.select("id", "check", "start", "n").unionByName(placed)
    return every.groupBy("id", "check").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` of every row: its text as UTF-8 without repeated passages.

    A byte goes if any ``length`` bytes around it also start somewhere else in
    the corpus, the same text included.  That is judged on the texts as they
    are, so every copy of a passage goes.  ``n_spans`` counts the maximal
    removed runs.  ``kept`` is binary, since a passage can begin or end within
    a character.  Null texts read as empty; texts shorter than ``length`` stay
    whole.  Rows that repeat both id and text count as copies of each other.
    ``length`` must be at least twice ANCHOR.
    """
    spans = repeated_spans(docs, id_col, text_col, length).withColumnRenamed("id", "_id")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("_check", F.xxhash64("text"))
    marked = texts.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("_check") == F.col("check")), "left")

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def strip(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.cast(pa.large_binary()), spans, strict=True):
            if not own.is_valid:
                out.append(None)
                continue
            data, kept, last, n = text.as_buffer().to_pybytes(), [], 0, 0
            for start, end in sorted(zip(own.values.field("start").to_pylist(), own.values.field("end").to_pylist(), strict=True)):
                if start > last or not n:
                    kept.append(data[last:start])
                    n += 1
                last = max(last, end)
            kept = b"".join([*kept, data[last:]])
            out.append({"n_removed": len(data) - len(kept), "n_spans": n, "kept": kept})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    touched = F.when(F.col("spans").isNotNull(), F.col("text"))  # other texts needn't leave the JVM
    done = marked.select("id", "text", strip.asNondeterministic()(touched, F.col("spans")).alias("s"))
    zero = F.lit(0).cast("bigint")
    return done.select(
        "id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("s.n_removed", zero).alias("n_removed"),
        F.coalesce("s.n_spans", zero).alias("n_spans"),
        F.coalesce("s.kept", F.col("text").cast("binary")).alias("kept"),
    )
