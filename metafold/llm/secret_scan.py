"""Secrets in text: pattern rules, and the entropy of random-looking strings for what no rule names.

Passwords and keys that a generator made use their characters almost evenly.  A
window slides over every long string of letters, digits and ``+/_=-``; the
Shannon entropy of its characters is kept up to date from the one that leaves and
the one that enters.  How much entropy is suspicious depends on which characters
the string draws from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold.llm.text import pieces, words

KINDS = ["assign", "access", "hex", "entropy"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Texts without any of these hold nothing that a rule finds.
RULE_HINT = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{16}"

STRING_BYTES = bytes(int(48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c in b"+/_=-") for c in range(256))
PIECE_BYTES = 1 << 20
WINDOW = 20  # characters
LANE = 256  # windows that one count follows; longer strings are cut for speed

#: Least entropy of a window, in bits a character, by the characters that the whole string draws from.  20 random
#: characters have about 3.4, 3.8 and 4.0; words run together have less than 3.7.
LEAST_ENTROPY = {"hex": 3.1, "one case": 3.75, "both cases": 3.95}

#: Random-looking strings that are no secrets: UUIDs, digests that name their algorithm, and placeholders.
ALLOWED = (
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}",
    r"(?i:sha(1|224|256|384|512)|md5)[-_=].*",
    r"(?i:.*(example|sample|placeholder|changeme|0123456789|1234567890|abcdefgh|qwerty).*)",
)


def highest_entropy(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The entropy of the most even window of each ``data[start:end]``, in bits a character; all hold a window at least."""
    counted = np.arange(WINDOW + 1)
    weights = np.round(counted * np.log2(np.maximum(counted, 1)) * (1 << 32)).astype(np.int64)  # whole numbers add up exactly
    step = np.diff(weights)  # what one more of a character adds
    windows = ends - starts - WINDOW + 1
    parts = -(-windows // LANE)
    owner = np.repeat(np.arange(len(starts)), parts)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    at, left = starts[owner] + part * LANE, np.minimum(windows[owner] - part * LANE, LANE)
    counts, total, lanes = np.zeros((len(owner), 128), np.int8), np.zeros(len(owner), np.int64), np.arange(len(owner))

    def enter(which: np.ndarray, place: np.ndarray) -> None:
        symbol = data[place]
        total[which] += step[counts[which, symbol]]
        counts[which, symbol] += 1

    for k in range(WINDOW):
        enter(lanes, at + k)
    least = total.copy()
    for k in range(1, int(left.max(initial=0))):
        lanes = lanes[left[lanes] > k]
        symbol = data[at[lanes] + k - 1]
        counts[lanes, symbol] -= 1
        total[lanes] -= step[counts[lanes, symbol]]
        enter(lanes, at[lanes] + k + WINDOW - 1)
        least[lanes] = np.minimum(least[lanes], total[lanes])
    lowest = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(lowest, owner, least)
    return np.log2(WINDOW) - lowest / (1 << 32) / WINDOW


def random_strings(texts: pa.Array, allowed: re.Pattern) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of strings that look random and are not allowed; code points, end exclusive."""
    for piece in pieces(texts, PIECE_BYTES):
        found = words(piece, STRING_BYTES)
        long = np.flatnonzero(found.ends - found.starts >= WINDOW)
        starts, ends, rows = found.starts[long], found.ends[long], found.rows[long]
        data = piece.data[: piece.size]
        holds = lambda which: np.diff(np.concatenate([[0], np.cumsum(which)])[np.stack([starts, ends], 1)], axis=1)[:, 0]
        digit, upper, lower = holds((data >= 48) & (data <= 57)), holds((data >= 65) & (data <= 90)), holds((data >= 97) & (data <= 122))
        in_hex = digit + holds(((data | 32) >= 97) & ((data | 32) <= 102))
        limits = np.where(in_hex == ends - starts, LEAST_ENTROPY["hex"], np.where((upper > 0) & (lower > 0), LEAST_ENTROPY["both cases"], LEAST_ENTROPY["one case"]))
        mixed = np.flatnonzero((digit > 0) & (upper + lower > 0))  # neither plain words nor plain numbers
        hit = mixed[highest_entropy(data, starts[mixed], ends[mixed]) >= limits[mixed]]
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(hit) else None
        for i in hit:
            if not allowed.fullmatch(bytes(data[starts[i] : ends[i]]).decode()):
                origin = points[piece.offsets[rows[i]]]
                yield piece.first + int(rows[i]), int(points[starts[i]] - origin), int(points[ends[i]] - origin)


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all rule matches; code points, end exclusive."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found + [(kind, *m.span()) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]


def find_spans(texts: pa.Array, allowed: re.Pattern) -> list[list[tuple[str, int, int]]]:
    """All spans of each text by start and kind; random strings only where they touch no rule's find."""
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, RULE_HINT), False).to_numpy(zero_copy_only=False)):
        spans[row] = rule_spans(texts[row].as_py())
    by_rule = [len(own) for own in spans]
    for row, start, end in random_strings(texts, allowed):
        if not any(a < end and start < b for _, a, b in spans[row][: by_rule[row]]):
            spans[row].append(("entropy", start, end))
    for own in spans:
        own.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return spans


def find(docs: DataFrame, text_col: str = "text", out_col: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``out_col``, the secrets of each whole text.

    An array of ``(kind, start, end)`` by start, then kind, in code points with
    the end exclusive.  Kinds: ``assign``, a value of 12 characters or more given
    to a password, secret, token or API key; ``access``, an access key id;
    ``hex``, 16 or more hexadecimal digits; and ``entropy``, any other string of
    letters and digits that looks random.  ``allowed`` are patterns of whole
    strings that are never reported for their entropy.  Null and empty texts hold
    nothing.  An existing column ``out_col`` is replaced.
    """
    pattern = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)", re.ASCII)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in own] for own in find_spans(texts, pattern)], kind)

    return docs.withColumn(out_col, spans.asNondeterministic()(F.col(text_col)))  # run once, not for each use


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
