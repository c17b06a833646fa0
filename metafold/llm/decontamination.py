"""Benchmark decontamination: find test passages that occur verbatim in training text.

Each shard of training text (a few megabytes of whole documents) gets a suffix
array over its words.  Every suffix of every test item is looked up in it by
binary search, which gives all places where the item's next ``window`` words
occur; places that continue each other are joined to the longest verbatim
match.  Shards are independent, so the training text is read once and never
shuffled, whatever the number of copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.text import mix, pieces, span_hashes, words

WINDOW = 10
SHARD_BYTES = 4 << 20

MATCHES = "array<struct<item_id:string,item_word:int,word:int,n_words:int>>"


class TestItems(NamedTuple):
    """Windows of the test items: rows of ``window`` word hashes, zero after the end of a short item."""

    ids: list[str | None]
    windows: np.ndarray  # (n, window) uint64
    sizes: np.ndarray  # words in each window
    items: np.ndarray  # index into ids
    positions: np.ndarray  # first word of the window in its item
    kinds: np.ndarray  # windows of the same words share a number
    samples: np.ndarray  # one window for each such number
    before: np.ndarray  # the word before the window in its item, zero for none
    after: np.ndarray  # the word after it
    lead: int  # number of words that every window has at least, 2 at most
    leads: np.ndarray  # sorted hashes of those first words


def sort_keys(columns: np.ndarray) -> np.ndarray:
    """Rows of 64-bit numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(columns.astype(">u8")).view(f"S{8 * columns.shape[1]}").ravel()


def lead_hashes(hashes: np.ndarray, lead: int) -> np.ndarray:
    """Hash of the ``lead`` words from each word on (the last one has no follower)."""
    if lead == 1:
        return hashes
    follower = np.append(hashes[1:], np.uint64(0)) if len(hashes) else hashes
    return mix(hashes * np.uint64(3) + follower)


def test_windows(item_ids: list[str | None], texts: list[str | None], window: int = WINDOW) -> TestItems:
    """All windows of the items; an item of fewer words is one window, an item without words has none."""
    rows, sizes, items, positions = [], [], [], []
    at = 0
    for piece in pieces(pa.array(texts, pa.string()), SHARD_BYTES, lower=True):
        found = words(piece)
        hashes = span_hashes(piece.data, found.starts, found.ends)
        for row in range(piece.rows):
            own = hashes[found.bounds[row] : found.bounds[row + 1]]
            if len(own):
                padded = np.concatenate([own, np.zeros(max(0, window - len(own)), np.uint64)])
                each = np.lib.stride_tricks.sliding_window_view(padded, window)
                rows.append(each)
                sizes.append(np.full(len(each), min(window, len(own))))
                items.append(np.full(len(each), at + row))
                positions.append(np.arange(len(each)))
        at += piece.rows
    empty = np.zeros(0, np.int64)
    windows = np.concatenate(rows) if rows else np.zeros((0, window), np.uint64)
    lengths = np.concatenate(sizes) if sizes else empty
    lead = min(2, int(lengths.min())) if len(lengths) else 2
    firsts = windows[:, 0] if lead == 1 else mix(windows[:, 0] * np.uint64(3) + windows[:, 1])
    position = np.concatenate(positions) if positions else empty
    _, samples, kinds = np.unique(sort_keys(windows), return_index=True, return_inverse=True)
    goes_on = np.append(position[1:] > 0, False)[: len(position)]  # the next window is of the same item
    before, after = np.zeros(len(position), np.uint64), np.zeros(len(position), np.uint64)
    before[1:][goes_on[:-1]], after[:-1][goes_on[:-1]] = windows[:-1, 0][goes_on[:-1]], windows[1:, -1][goes_on[:-1]]
    return TestItems(item_ids, windows, lengths, np.concatenate(items) if items else empty, position, kinds, samples, before, after, lead, np.unique(firsts))


def collect_tests(items: DataFrame, id_col: str, text_col: str, window: int, block_bytes: int) -> Iterator[TestItems]:
    """The test items in blocks of up to ``block_bytes`` of text; the driver holds one at a time."""
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    for row in items.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t")).toLocalIterator():
        if ids and size + len(row.t or "") > block_bytes:
            yield test_windows(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(row.i)
        texts.append(row.t)
        size += len(row.t or "")
    yield test_windows(ids, texts, window)


class SuffixArray(NamedTuple):
    places: np.ndarray  # word positions in suffix order
    keys: np.ndarray  # their first words as sortable bytes


def suffix_array(hashes: np.ndarray, ends: np.ndarray, tests: TestItems) -> SuffixArray:
    """Suffixes of a shard's words, sorted by their first ``window`` words and ending with their document.

    Suffixes that begin as no test window does are left out; no search can meet them.
    """
    window = tests.windows.shape[1]
    first = lead_hashes(hashes, tests.lead)
    seen = np.zeros(1 << 20, np.bool_)
    seen[tests.leads >> np.uint64(44)] = True
    places = np.flatnonzero(seen[first >> np.uint64(44)])
    if len(places):
        near = np.minimum(np.searchsorted(tests.leads, first[places]), len(tests.leads) - 1)
        places = places[tests.leads[near] == first[places]]
    padded = np.concatenate([hashes, np.zeros(window, np.uint64)])
    columns = np.stack([np.where(places + k < ends[places], padded[places + k], np.uint64(0)) for k in range(window)], axis=1)
    keys = sort_keys(columns)
    order = np.argsort(keys, kind="stable")
    return SuffixArray(places[order], keys[order])


def search(array: SuffixArray, tests: TestItems) -> tuple[np.ndarray, np.ndarray]:
    """All (word position, kind of test window) pairs where the window's words occur."""
    windows = tests.windows[tests.samples]
    absent = np.arange(windows.shape[1]) >= tests.sizes[tests.samples][:, None]
    low = np.searchsorted(array.keys, sort_keys(windows), "left")
    high = np.searchsorted(array.keys, sort_keys(np.where(absent, np.uint64(0xFFFFFFFFFFFFFFFF), windows)), "right")
    counts = np.maximum(high - low, 0)
    kind = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
    return array.places[low[kind] + within], kind


def match_edges(kind: np.ndarray, text_word: np.ndarray, tests: TestItems, item_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an occurrence and a test window of its kind where a match begins or ends.

    ``text_word`` and ``item_word`` are the words next to them on that side, zero
    for none: the match goes on if they are equal.  Only pairs where it doesn't
    are listed, so long repetitions of a word give few.
    """
    order = np.lexsort((item_word, tests.kinds))
    names, codes = np.unique(item_word, return_inverse=True)
    keys = tests.kinds[order] * len(names) + codes[order]
    code = np.minimum(np.searchsorted(names, text_word), len(names) - 1)
    begin, end = np.searchsorted(keys, kind * len(names)), np.searchsorted(keys, (kind + 1) * len(names))
    goes_on = (text_word > 0) & (names[code] == text_word)
    skip = np.where(goes_on, np.searchsorted(keys, kind * len(names) + code), end)
    skipped = np.where(goes_on, np.searchsorted(keys, kind * len(names) + code, "right"), end) - skip
    counts = end - begin - skipped
    which = np.repeat(np.arange(len(kind)), counts)
    at = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return which, order[at + np.where(at >= skip[which], skipped[which], 0)]


def match_shard(tests: TestItems, texts: pa.Array) -> pa.Array:
    """(n_words, n_hit, matches) of every text; matches are maximal and in word order."""
    out = []
    for piece in pieces(texts, SHARD_BYTES, lower=True):
        found = words(piece)
        hashes = span_hashes(piece.data, found.starts, found.ends)
        begins, ends = found.bounds[found.rows], found.bounds[found.rows + 1]
        place, kind = search(suffix_array(hashes, ends, tests), tests) if len(tests.sizes) and len(hashes) else (np.zeros(0, np.int64),) * 2
        size = tests.sizes[tests.samples[kind]]
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + size, -1)
        hit = np.cumsum(cover)[:-1] > 0
        n_words = np.diff(found.bounds)
        total = np.concatenate([[0], np.cumsum(hit)])
        n_hit = total[found.bounds[1:]] - total[found.bounds[:-1]]
        # Every match has one window where it begins and one where it ends, in the same order.
        position, length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        item = position
        if len(place):
            before = np.where(place > begins[place], hashes[place - 1], 0)
            after = np.where(place + size < ends[place], hashes[np.minimum(place + size, len(hashes) - 1)], 0)
            edges = []
            for text_word, item_word in ((before, tests.before), (after, tests.after)):
                which, window = match_edges(kind, text_word, tests, item_word)
                order = np.lexsort((place[which], place[which] - tests.positions[window], tests.items[window]))
                edges.append((which[order], window[order]))
            (first, window), (last, _) = edges
            item, position, length = tests.items[window], tests.positions[window], place[last] + size[last] - place[first]
            place = place[first]
            order = np.argsort(place, kind="stable")
            place, item, position, length = place[order], item[order], position[order], length[order]
        matches = pa.StructArray.from_arrays(
            [
                pa.array(tests.ids, pa.string()).take(pa.array(item, pa.int64())),
                pa.array(position, pa.int32()),
                pa.array(place - found.bounds[found.rows[place]], pa.int32()),
                pa.array(length, pa.int32()),
            ],
            names=["item_id", "item_word", "word", "n_words"],
        )
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(place, found.bounds), pa.int32()), matches)
        out.append(pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), lists], names=["n_words", "n_hit", "matches"]))
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("word", pa.int32()), ("n_words", pa.int32())])))])
    return pa.concat_arrays([x.cast(kind) for x in out]) if out else pa.array([], kind)


def matcher(tests: Broadcast):
    """A column function from text to ``struct<n_words, n_hit, matches>``."""

    @F.arrow_udf(f"struct<n_words:bigint,n_hit:bigint,matches:{MATCHES}>")
    def found(texts: pa.Array) -> pa.Array:
        return match_shard(tests.value, texts)

    return found.asNondeterministic()  # so that Spark runs it once, not again for each use


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    out_col: str = "benchmark_matches",
    window: int = WINDOW,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """``docs`` with a column of the test passages each text repeats.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A passage counts if ``window`` consecutive words of an item occur in
    a row; an item of fewer words counts as a whole.  ``out_col`` is a struct:
    ``n_words`` of the text, ``n_hit`` words inside a passage, and ``matches``,
    the longest verbatim matches with item, first word in the item, first word
    in the text and length in words.

    Null and empty texts have no words and no matches; items without words
    match nothing; without items nothing matches.  An item with a null id is
    searched like any other, and its matches have a null item.  Repeated items
    each report their own matches.  An existing column ``out_col`` is replaced.
    Test items reach the tasks in blocks of ``block_bytes``, one pass over the
    text for each.
    """
    spark = docs.sparkSession
    parts = []
    for i, block in enumerate(collect_tests(items, item_id_col, item_text_col, window, block_bytes)):
        parts.append(matcher(spark.sparkContext.broadcast(block))(F.col(text_col)))
    if len(parts) == 1:
        return docs.withColumn(out_col, parts[0])
    found = docs.withColumn(out_col, F.array(*parts))
    spans = F.flatten(F.transform(out_col, lambda x: x["matches"]))
    return found.withColumn(out_col, F.struct(F.col(out_col)[0]["n_words"].alias("n_words"), covered_words(spans).alias("n_hit"), spans.alias("matches")))


def covered_words(matches):
    """Number of words inside at least one match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    step = lambda acc, m: F.struct((acc["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(acc["end"], m["a"]))).cast("bigint").alias("n"), F.greatest(acc["end"], m["b"]).alias("end"))
    return F.aggregate(ordered, start, step, lambda acc: acc["n"])


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no passage of an item, with their own columns; see :func:`benchmark_matches`."""
    mark = "_benchmark_matches"
    found = benchmark_matches(docs, items, out_col=mark, **options)
    return found.where(F.col(mark)["n_hit"] == 0).drop(mark)
