"""Stretches of a text that repeat with a period, such as a list printed over and over.

A run is a stretch of words in which words ``period`` apart are equal, with the
smallest such period, that no neighbouring word continues.  Each run holds a
Lyndon word as long as its period, for the order of the words or for its
reverse, that is the longest one from its place on.  So there are two candidates
a word, and each is extended in both directions by longest common extensions
from the suffix trees of the text and of its reversal.

Trees are built only where a run can be: all words of a run of ``M`` words or
more that repeats ``r`` times lie in groups of ``M (r - 1) / r`` words that occur
twice in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.llm.suffix_tree import Extensions, suffix_tree, tour
from metafold.llm.text import mix, pieces, span_hashes, words

NOT_SPACE = bytes(int(c != 32 and not 9 <= c <= 13) for c in range(256))
PIECE_BYTES = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def next_smaller(ranks: list[int]) -> np.ndarray:
    """For every place the next one with a smaller rank, or the end."""
    following = [len(ranks)] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        j, own = i + 1, ranks[i]
        while j < len(ranks) and ranks[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following, np.int64)


def find_runs(sequence: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a sequence, by start and period."""
    n, ids = len(sequence), {}
    symbols = [ids.setdefault(word, len(ids) + 1) for word in sequence]
    tree = suffix_tree([*symbols, 0])
    suffixes, lows = tour(tree)
    forward = Extensions(suffixes, lows)
    backward = Extensions(*tour(suffix_tree([*symbols[::-1], 0])))
    ranks = np.empty(n + 1, np.int64)
    ranks[tour(tree, reverse=True)[0]] = np.arange(n + 1)
    at = np.arange(n)
    roots = np.unique(np.concatenate([np.stack([at, next_smaller(r[:n].tolist()) - at], 1) for r in (forward.ranks, ranks)]), axis=0)
    begin, period = roots[roots[:, 1] * min_repeats <= n].T
    right = forward.common(begin, begin + period)
    left = backward.common(n - begin, n - begin - period)
    found = np.stack([begin - left, left + period + right, period], 1)
    found = found[(found[:, 1] >= min_words) & (found[:, 1] >= min_repeats * period)]
    return [tuple(run) for run in np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]].tolist()]


def repeated_stretches(hashes: np.ndarray, rows: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Maximal stretches within a row in which every word is in a group of ``size`` words that the stretch holds twice."""
    steps = size.bit_length() - 1  # groups of a power of two, not above size
    group = 1 << steps
    grams = hashes.copy()
    for k in range(steps):
        grams[: -(1 << k)] = mix(grams[: -(1 << k)] * np.uint64(0x9E3779B97F4A7C15) + grams[1 << k :]) if len(grams) > 1 << k else 0
    places, units = np.arange(len(hashes)), rows
    while len(places) >= group:
        whole = np.flatnonzero((units[group - 1 :] == units[: 1 - group or None]) & (places[group - 1 :] - places[: 1 - group or None] == group - 1))
        keys = mix(grams[places[whole]] ^ mix(units[whole].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(whole), np.bool_)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        edges = np.zeros(len(places) + 1, np.int64)
        edges[whole[twice]] += 1
        edges[whole[twice] + group] -= 1
        kept = np.cumsum(edges)[:-1] > 0
        places_left, old = places[kept], units[kept]
        fresh = np.ones(len(places_left), np.bool_)
        fresh[1:] = (np.diff(places_left) != 1) | (np.diff(old) != 0)
        units_left = np.cumsum(fresh)
        done = len(places_left) == len(places)
        places, units = places_left, units_left
        if done:
            bounds = np.append(np.flatnonzero(fresh), len(places))
            yield from zip(places[bounds[:-1]].tolist(), (places[bounds[1:] - 1] + 1).tolist(), strict=True)
            return


def runs_of_texts(texts: pa.Array, min_words: int, min_repeats: int) -> Iterator[tuple[int, list, bytes]]:
    """Number of words, runs and collapsed text of each row."""
    for piece in pieces(texts, PIECE_BYTES):
        found = words(piece, NOT_SPACE)
        runs: dict[int, list] = {}
        data = piece.data.tobytes()
        size = -(-min_words * (min_repeats - 1) // min_repeats)
        for a, b in repeated_stretches(span_hashes(piece.data, found.starts, found.ends), found.rows, size):
            row = int(found.rows[a])
            sequence = [data[s:e] for s, e in zip(found.starts[a:b].tolist(), found.ends[a:b].tolist(), strict=True)]
            offset = a - int(found.bounds[row])
            runs.setdefault(row, []).extend((start + offset, length, period) for start, length, period in find_runs(sequence, min_words, min_repeats))
        for row in range(piece.rows):
            kept = data[piece.offsets[row] : piece.offsets[row + 1]].split()
            n, own = len(kept), runs.get(row, [])
            if own:
                edges = np.zeros(n + 1, np.int64)
                for start, length, period in own:
                    edges[start + period] += 1
                    edges[start + length] -= 1
                kept = [kept[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            yield n, own, b" ".join(kept)


def collapse_runs(docs: DataFrame, text_col: str = "text", out_col: str = "periodic", min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """``docs`` with ``out_col``, the periodic runs of each whole text and the text without their repetitions.

    A struct of ``n_words``; ``runs``, an array of ``(start, length, period)`` in
    words, by start and period, of all runs of at least ``min_words`` words and
    ``min_repeats`` (two or more) periods; and ``collapsed``, the words that no
    run repeats, joined by spaces: the first period of a run stays unless another
    run drops it.  Words are separated by ASCII white space.  Null and empty
    texts have no words, and an existing column ``out_col`` is replaced.  Only
    stretches that may hold a run need memory, about 1 KB for each of their words.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run has at least two words and two periods")

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        counts, runs, collapsed = zip(*runs_of_texts(texts, min_words, min_repeats), strict=True) if len(texts) else ((), (), ())
        listed = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs], FOUND.field("runs").type)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], fields=list(FOUND))

    return docs.withColumn(out_col, found.asNondeterministic()(F.col(text_col)))  # run once, not for each use


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length for its period; of equal ones the first by start, then period.  Null without runs."""
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Sums up the runs of each document: doc_id, n_runs, the most repeated run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", F.col("periodic.runs").alias("runs"), F.col("periodic.collapsed").alias("collapsed"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    best = found.withColumn("best", most_repeated(F.col("runs")))
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
