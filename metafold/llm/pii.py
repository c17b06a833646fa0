"""Personal data: pattern rules, and a linear-chain CRF over word shapes for what they miss.

The rules find e-mail addresses, IP addresses, payment cards and international
phone numbers.  The CRF labels words by their shape and their neighbours'
shapes; it is trained from a small table of labelled texts and decoded by
Viterbi for many word sequences at a time.  All personal data handled here has
a digit or an ``@``, so only the neighbourhoods of such words are decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.sampling import about_per_class
from metafold.llm.text import pieces, span_hashes, words

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind:string,start:int,end:int,rule:boolean>>"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PHONE_LIKE = re.compile(r"\+?[ ().0-9-]+")

NOT_SPACE = bytes(int(c > 32) for c in range(256))
PIECE_BYTES = 1 << 20
#: Upper-case, lower-case (with all non-ASCII) and digit bytes by their class; others stand for themselves.
SHAPE = bytes(ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c >= 128 else ord("9") if 48 <= c <= 57 else c for c in range(256))
SHAPES = 1 << 12
NEAR = 4  # words on either side of one with a digit or @
LABELS = 1 + 2 * len(KINDS)  # outside; then first word and further word of each kind


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether a string of digits ends in its Luhn check digit."""
    doubled = [int(c) * 2 for c in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """The condition that a span of each kind meets besides its pattern."""
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    number = digits(text)
    if kind == "card":
        return 13 <= len(number) <= 19 and luhn(number)
    if kind == "phone":
        return 9 <= len(number) <= 15
    return True


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``, so that long runs of other characters cost nothing."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all rule matches by kind and position; code points, end exclusive."""
    found = [("email", a, b) for a, b in emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return found


class Chains(NamedTuple):
    """Word sequences, one after the other."""

    shapes: np.ndarray  # (words, 3): shape of the word before, the word, and the word after
    starts: np.ndarray  # code points within the row
    ends: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray  # sequence i has the words bounds[i]:bounds[i + 1]


def chains(texts: pa.Array) -> Iterator[tuple[int, Chains]]:
    """For bounded pieces of the column: its first row, and its sequences of words around digits and ``@``."""
    for piece in pieces(texts, PIECE_BYTES):
        found = words(piece, NOT_SPACE)
        data = piece.data[: piece.size]
        marks = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])
        hit = np.flatnonzero(marks[found.ends] > marks[found.starts])
        near = np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(near, np.maximum(hit - NEAR, found.bounds[found.rows[hit]]), 1)
        np.add.at(near, np.minimum(hit + NEAR + 1, found.bounds[found.rows[hit] + 1]), -1)
        kept = np.flatnonzero(np.cumsum(near)[:-1] > 0)
        if not len(kept):
            continue
        starts, ends, rows = found.starts[kept], found.ends[kept], found.rows[kept]
        # Letters in a row count once, so that a word's length doesn't matter.
        shape = np.frombuffer(piece.data.tobytes().translate(SHAPE), np.uint8)
        fresh = np.ones(len(shape), np.bool_)
        fresh[1:] = (shape[1:] != shape[:-1]) | (shape[1:] == 57)
        fresh[found.starts] = True
        fresh[piece.size :] = True
        moved = np.concatenate([[0], np.cumsum(fresh)])
        h = (span_hashes(shape[fresh], moved[starts], moved[ends]) >> np.uint64(52)).astype(np.int64)
        fresh_chain = np.ones(len(kept), np.bool_)
        fresh_chain[1:] = (np.diff(kept) != 1) | (np.diff(rows) != 0)
        bounds = np.append(np.flatnonzero(fresh_chain), len(kept))
        before, after = np.append(0, h[:-1]), np.append(h[1:], 0)
        before[bounds[:-1]] = 0
        after[bounds[1:] - 1] = 0
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        origin = points[piece.offsets[rows]]
        yield piece.first, Chains(np.stack([before, h, after], 1), points[starts] - origin, points[ends] - origin, rows, bounds)


class TaggerModel(NamedTuple):
    emissions: np.ndarray  # (3, SHAPES, LABELS)
    transitions: np.ndarray  # (LABELS, LABELS), from and to


def padded(bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of some sequences as a rectangle, and where it is filled."""
    sizes = bounds[which + 1] - bounds[which]
    steps = np.arange(sizes.max())
    filled = steps < sizes[:, None]
    return np.where(filled, bounds[which][:, None] + steps, 0), filled


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(shapes: np.ndarray, labels: np.ndarray, filled: np.ndarray, steps: int, rate: float, decay: float) -> TaggerModel:
    """Maximum likelihood with an L2 term by AdaGrad; gradients come from the forward-backward sums."""
    n, length = filled.shape
    emissions, transitions = np.zeros((3, SHAPES, LABELS)), np.zeros((LABELS, LABELS))
    seen = [np.full(emissions.shape, 1e-8), np.full(transitions.shape, 1e-8)]
    truth = np.eye(LABELS)[labels] * filled[..., None]
    pair = filled[:, 1:] & filled[:, :-1]
    true_pairs = np.zeros_like(transitions)
    np.add.at(true_pairs, (labels[:, :-1][pair], labels[:, 1:][pair]), 1)
    for _ in range(steps):
        score = sum(emissions[k][shapes[..., k]] for k in range(3)) * filled[..., None]
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, length):
            step = log_sum(forward[:, t - 1, :, None] + transitions, 1) + score[:, t]
            forward[:, t] = np.where(filled[:, t, None], step, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = log_sum(transitions + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(filled[:, t + 1, None], step, 0)
        total = log_sum(forward[:, -1], 1)
        slope = truth - np.exp(forward + backward - total[:, None, None]) * filled[..., None]
        by_shape = np.zeros_like(emissions)
        for k in range(3):
            np.add.at(by_shape[k], shapes[..., k][filled], slope[filled])
        by_pair = true_pairs.copy()
        for t in range(1, length):
            joint = forward[:, t - 1, :, None] + transitions + (score[:, t] + backward[:, t] - total[:, None])[:, None, :]
            by_pair -= np.exp(joint[pair[:, t - 1]]).sum(0)
        for weights, gradient, sums in ((emissions, by_shape, seen[0]), (transitions, by_pair, seen[1])):
            gradient = gradient - decay * weights
            sums += gradient**2
            weights += rate * gradient / np.sqrt(sums)
    return TaggerModel(emissions, transitions)


def word_labels(found: Chains, spans: list[list[tuple[str, int, int]]]) -> np.ndarray:
    """The label of each word under the spans of its row."""
    labels = np.zeros(len(found.rows), np.int64)
    for row in np.unique(found.rows):
        own = np.flatnonzero(found.rows == row)
        for kind, start, end in spans[row]:
            inside = own[(found.starts[own] < end) & (found.ends[own] > start)]
            labels[inside] = 2 + 2 * KINDS.index(kind)
            labels[inside[:1]] = 1 + 2 * KINDS.index(kind)
    return labels


def train(labelled: DataFrame, text_col: str = "text", spans_col: str = "spans", max_texts: int = 1500, steps: int = 40) -> TaggerModel:
    """A tagger from a small labelled table: texts, and an array of ``(kind, start, end)`` for each.

    Reads at most ``max_texts`` rows.  Rows with a null text are left out, a
    null array means that the text holds nothing, and an empty table gives a
    model that finds nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(spans_col).alias("spans")).where("text is not null").orderBy(F.xxhash64("text")).limit(max_texts).collect()
    shapes, labels = [], []
    texts, spans = [r.text for r in rows], [[(s["kind"], s["start"], s["end"]) for s in r.spans or []] for r in rows]
    for first, found in chains(pa.array(texts, pa.string())):
        tags = word_labels(found, spans[first:])
        for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            for at in range(a, b, 24):  # long sequences are learned in parts
                shapes.append(found.shapes[at : min(b, at + 24)])
                labels.append(tags[at : min(b, at + 24)])
    if not labels:
        outside = np.zeros((LABELS, LABELS))
        outside[:, 0] = 1.0
        return TaggerModel(np.zeros((3, SHAPES, LABELS)), outside)
    order = sorted(range(len(labels)), key=lambda i: labels[i].max() == 0)[: 4 * max_texts]
    sizes = np.array([len(labels[i]) for i in order])
    where, filled = padded(np.append(0, np.cumsum(sizes)), np.arange(len(order)))
    return fit(np.concatenate([shapes[i] for i in order])[where], np.concatenate([labels[i] for i in order])[where] * filled, filled, steps, rate=0.5, decay=0.1)


def viterbi(model: TaggerModel, found: Chains) -> np.ndarray:
    """The most likely label of every word; sequences of like length are decoded together."""
    labels = np.zeros(len(found.rows), np.int64)
    order = np.argsort(np.diff(found.bounds), kind="stable")
    for at in range(0, len(order), 1024):
        where, filled = padded(found.bounds, order[at : at + 1024])
        best = sum(model.emissions[k][found.shapes[where[:, 0], k]] for k in range(3))
        back = np.zeros((*where.shape, LABELS), np.int8)
        for t in range(1, where.shape[1]):
            score = best[:, :, None] + model.transitions
            back[:, t] = np.where(filled[:, t, None], score.argmax(1), np.arange(LABELS))
            step = score.max(1) + sum(model.emissions[k][found.shapes[where[:, t], k]] for k in range(3))
            best = np.where(filled[:, t, None], step, best)
        label = best.argmax(1)
        for t in range(where.shape[1] - 1, -1, -1):
            labels[where[filled[:, t], t]] = label[filled[:, t]]
            label = back[np.arange(len(label)), t, label]
    return labels


def tagged_spans(model: TaggerModel, texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
    """(row, kind, start, end) of the tagger's plausible finds."""
    for first, found in chains(pa.array(texts, pa.string())):
        labels = viterbi(model, found)
        chain = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
        inside = np.flatnonzero(labels)
        goes_on = np.zeros(len(inside), np.bool_)
        goes_on[1:] = (np.diff(inside) == 1) & (labels[inside[1:]] % 2 == 0) & ((labels[inside[1:]] - 1) // 2 == (labels[inside[:-1]] - 1) // 2) & (np.diff(chain[inside]) == 0)
        begins = np.flatnonzero(~goes_on)
        for a, b in zip(inside[begins], inside[np.append(begins[1:], len(inside)) - 1], strict=True) if len(inside) else ():
            row, kind = first + int(found.rows[a]), KINDS[(int(labels[a]) - 1) // 2]
            start, end = int(found.starts[a]), int(found.ends[b])
            text = texts[row][start:end]
            core = text.strip("\"'<>[]{},;:!?*#%&$|.")
            start += text.find(core)
            shape = {"email": DOMAIN.search(core), "phone": PHONE_LIKE.fullmatch(core), "card": CARD.fullmatch(core), "ip": IP.fullmatch(core)}[kind]
            if core and shape and plausible(kind, core):
                yield row, kind, start, start + len(core)


def find_spans(model: TaggerModel | None, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text, by kind and start; the tagger's only where they touch no rule's."""
    spans: list[list[tuple[str, int, int, bool]]] = [[] for _ in range(len(texts))]
    which = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
    held = texts.take(pa.array(which)).to_pylist()
    for row, text in zip(which, held, strict=True):
        spans[row] = [(*s, True) for s in rule_spans(text)]
    for i, kind, start, end in tagged_spans(model, held) if model else ():
        if not any(a < end and start < b for _, a, b, _ in spans[which[i]]):
            spans[which[i]].append((kind, start, end, False))
    for row in which:
        spans[row].sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return spans


def find(docs: DataFrame, model: TaggerModel | None, text_col: str = "text", out_col: str = "pii") -> DataFrame:
    """``docs`` with ``out_col``, the personal data of each whole text.

    An array of ``(kind, start, end, rule)``, by kind (e-mail, IP, card, phone)
    and start, in code points with the end exclusive; ``rule`` tells the rules'
    finds from the tagger's.  Without a model only the rules apply.  Null and
    empty texts hold nothing.  An existing column ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))
        return pa.array([[dict(zip(("kind", "start", "end", "rule"), s, strict=True)) for s in row] for row in find_spans(shared.value, texts)], kind)

    return docs.withColumn(out_col, spans.asNondeterministic()(F.col(text_col)))  # run once, not for each use


def redact(docs: DataFrame, model: TaggerModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, such as ``[EMAIL]``; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        found = find_spans(shared.value, texts)
        which = [row for row, spans in enumerate(found) if spans]
        replaced = []
        for row in which:
            text, out, last = texts[row].as_py(), [], 0
            for start, end, kind in sorted((a, b, kind) for kind, a, b, _ in found[row]):
                if start >= last:
                    out += [text[last:start], f"[{kind.upper()}]"]
                last = max(last, end)
            replaced.append("".join([*out, text[last:]]))
        changed = np.zeros(len(texts), np.bool_)
        changed[which] = True
        return pc.replace_with_mask(texts, pa.array(changed), pa.array(replaced, texts.type))

    return docs.withColumn(text_col, cleaned.asNondeterministic()(F.col(text_col)))


def rule_labelled(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_texts: int = 1500) -> DataFrame:
    """A small labelled table from a corpus: about ``max_texts`` texts with a digit or ``@``, and the rules' finds in them."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(text_col).rlike("[0-9@]").alias("marked"))
    sample, _ = about_per_class(rows.where("marked"), "marked", "id", max_texts, 2)
    return find(sample.select("text"), None, out_col="spans")
