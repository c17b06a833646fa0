"""URL filter: host and path rules behind a sorted array of 64-bit digests.

The rules' digests are written in order to a file that Spark copies to every
machine.  Tasks map the file into memory, so its size is bounded by disk and
all tasks of a machine share its pages.  A URL is judged by looking up each
domain it belongs to with each path prefix that rules have; a digest that
matches is confirmed against the stored rule text.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.runtime import fresh_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ENTRY = np.dtype([("digest", "<i8"), ("start", "<i8"), ("size", "<i4"), ("block", "<i4")])
SEED = 42  # as Spark's xxhash64 has it


class RuleIndex(NamedTuple):
    entries: str  # name of the file with one ENTRY for each rule, by digest
    texts: str  # name of the file with the rules' texts
    path_sizes: list[int]  # lengths of the rules' paths
    host_size: int  # length of the longest host


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def build_index(rules: DataFrame) -> RuleIndex:
    """Writes the index of rules with the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    Paths start with ``/``.  Rows with a null are left out; a rule given with
    both verdicts blocks.  The driver streams the sorted rules to the shared
    folder and never holds more than a few thousand.
    """
    spark = rules.sparkSession
    whole = rules.select(F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), F.length("path").alias("path_size"), F.length("host").alias("host_size"), (F.col("verdict") == "block").cast("int").alias("block")).dropna()
    sizes = whole.groupBy("path_size").agg(F.max("host_size")).collect()  # few: paths are short
    ordered = whole.groupBy("rule").agg(F.max("block").alias("block")).select(F.xxhash64("rule").alias("digest"), "rule", "block").orderBy("digest", "rule")

    folder, name = fresh_dir(spark, "url-rules"), uuid.uuid4().hex
    paths = [f"{folder}/{name}.{part}" for part in ("entries", "texts")]
    hadoop = [spark._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    files = [p.getFileSystem(spark._jsc.hadoopConfiguration()).create(p) for p in hadoop]
    start, held = 0, []

    def flush() -> None:
        files[0].write(bytearray(np.array([h[0] for h in held], ENTRY).tobytes()))
        files[1].write(bytearray(b"".join(h[1] for h in held)))
        held.clear()

    for row in ordered.toLocalIterator():
        text = row.rule.encode()
        held.append(((row.digest, start, len(text), row.block), text))
        start += len(text)
        if len(held) == 4096:
            flush()
    flush()
    for f in files:
        f.close()
    for p in paths:
        spark.sparkContext.addFile(p)
    return RuleIndex(f"{name}.entries", f"{name}.texts", sorted(r[0] for r in sizes), max((r[1] for r in sizes), default=0))


def mapped(name: str, kind: np.dtype | type) -> np.ndarray:
    """A file of the index as a read-only array that the system loads page by page."""
    path = SparkFiles.get(name)
    with open(path, "rb") as f:
        empty = not f.read(1)
    return np.zeros(0, kind) if empty else np.memmap(path, kind, "r")


def look_up(index: RuleIndex, hosts: list[str], paths: list[str]) -> pa.Array:
    """``struct<rule, block>`` of the longest rule that fits each URL, null for none."""
    entries, texts = mapped(index.entries, ENTRY), mapped(index.texts, np.uint8)
    tried, urls = [], []
    for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        ends = [path[:n] for n in index.path_sizes if n <= len(path)]
        if len(host) > index.host_size:  # only its last labels can be a rule's host
            host = host[len(host) - index.host_size - 1 :].partition(".")[2]
        while host and ends:
            tried += [host + end for end in ends]
            urls += [i] * len(ends)
            host = host.partition(".")[2]
    digests = np.array([xxhash.xxh64_intdigest(t.encode(), SEED) for t in tried], np.uint64).view(np.int64)
    best: dict[int, tuple[int, str, bool]] = {}
    all_digests = entries["digest"]
    first = np.searchsorted(all_digests, digests)
    near = np.minimum(first, max(len(entries) - 1, 0))
    for k in np.flatnonzero(all_digests[near] == digests) if len(entries) else ():
        at = first[k]
        while at < len(entries) and all_digests[at] == digests[k]:  # rules that share a digest stand together
            entry = entries[at]
            if texts[entry["start"] : entry["start"] + entry["size"]].tobytes() == tried[k].encode():
                best[urls[k]] = max(best.get(urls[k], (-1, "", False)), (len(tried[k]), tried[k], bool(entry["block"])))
            at += 1
    found = [best.get(i) for i in range(len(hosts))]
    return pa.array([f and {"rule": f[1], "block": f[2]} for f in found], pa.struct([("rule", pa.string()), ("block", pa.bool_())]))


def judge(pages: DataFrame, index: RuleIndex, url_col: str = "url", out_col: str = "url_verdict", default: str = "allow") -> DataFrame:
    """``pages`` with ``out_col``, a struct of host, path, rule and verdict.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest fitting rule decides, and ``default`` applies without one.
    Null URLs and those without ``://`` have an empty host and path and no
    rule.  An existing column ``out_col`` is replaced.
    """

    @F.arrow_udf("struct<rule:string,block:boolean>")
    def find(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return look_up(index, hosts.to_pylist(), paths.to_pylist())

    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    found = pages.withColumn(out_col, F.struct(host.alias("host"), path.alias("path"), find.asNondeterministic()(host, path).alias("found")))
    rule = F.col(out_col)["found"]
    verdict = F.when(rule["block"], F.lit("block")).when(~rule["block"], F.lit("allow")).otherwise(F.lit(default))
    return found.withColumn(out_col, F.struct(F.col(out_col)["host"].alias("host"), F.col(out_col)["path"].alias("path"), rule["rule"].alias("rule"), verdict.alias("verdict")))
